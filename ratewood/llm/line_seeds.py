"""Generate candidate pairs of similar lines from shared character n-grams.

Editing a fifth of a line changes its SimHash substantially, but leaves substrings between the edits
intact. Short lines are joined on pigeonhole segments, which has no false negatives. Longer lines
are joined on *seeds*: fixed-width n-grams selected by the hash of their prefix, so that similar
lines select the same ones. Each seed is an additional, independent chance to match.

In a large corpus, most lines that share a seed have little else in common. Each seed therefore
carries a *sketch* of its line, a bitmap of much shorter n-grams, which filters out these false
positives inside the join. Such pairs are never shuffled or stored, and their text is never fetched.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.operators.joins import broadcast_materialised_if_small, salted_join
from ratewood.workspace import Stage, session_settings, create_local_df, staging

# Use small slices because a few lines are very common and each may be compared with many others.
sliced_join = partial(salted_join, rows_per_slice=1000)

# Minimum line length -> (seed width, sketch n-gram width, fraction of the edit budget that a sketch
# tolerates when edits are scattered). Longer lines would share narrow n-grams by chance, and a full
# budget of scattered edits would leave few of their seeds intact.
_LENGTH_CLASSES = {
    32: (8, 3, 1.0),
    48: (10, 4, 0.85),
    80: (13, 5, 0.7),
    160: (16, 6, 0.65),
    800: (16, 9, 0.6),
}
MIN_SEEDED_LENGTH = min(_LENGTH_CLASSES)

_SEEDS_PER_LINE = 24

_NGRAMS_PER_SKETCH = 192
_SKETCH_COLUMNS = [f"bits{i}" for i in range(4)]
_SKETCH_BITS = 64 * len(_SKETCH_COLUMNS)

# N-grams are batched into one row to amortise the cost of looking up their line's aggregation group.
_NGRAMS_PER_CHUNK = 8

# Number of lines whose seeds a task aggregates in memory before falling back to sort-based
# aggregation. Spark's default of 128 is intended for much larger groups.
_IN_MEMORY_AGG_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536"
}

# Seeds take more space than their source text, so they are shuffled in batches.
_N_PARTS = 6

# A seed is a hot key if it reaches this count in a 1-in-N sample of lines. This only affects how its
# pairs are found, not which pairs are found.
_CROWD_SIGHTINGS, _CROWD_SAMPLING = 4, 32


def allowed_edits_sql(length: str, min_similarity: float) -> str:
    """Return SQL for the maximum edit distance of similar lines, given the longer one's length."""
    return f"int({1 - min_similarity}D * {length} + 1e-9)"


def find_similar_short_pairs(
    variant_texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Return all similar variants ``a``, ``b`` shorter than `MIN_SEEDED_LENGTH`.

    The longer line is split into one more segment than its edit budget. At least one segment is
    then intact, and its shift is bounded by the number of segments on either side (Li et al., 2011).
    The result may contain duplicate pairs.
    """
    segment_specs = []
    for length in range(1, MIN_SEEDED_LENGTH):
        max_edits = int((1 - min_similarity) * length + 1e-9)
        for i in range(max_edits + 1):
            start, stop = (
                length * boundary // (max_edits + 1) for boundary in (i, i + 1)
            )
            segment_specs += [
                (
                    length - length_diff,
                    length,
                    i,
                    start + shift + 1,
                    stop - start,
                    length_diff == shift == 0,
                )
                for length_diff in range(max_edits + 1)
                for shift in range(-i, i + 1)
                if abs(shift + length_diff) <= max_edits - i
            ]
    schema = "n int, longer int, no int, at int, width int, own boolean"
    segment_specs = F.broadcast(
        create_local_df(variant_texts.sparkSession, segment_specs, schema)
    )
    segments = variant_texts.withColumn("n", F.length("wording")).join(
        segment_specs, "n"
    )
    select_exprs = (
        "xxhash64(longer, no, substr(wording, at, width))",
        "variant",
        "wording",
    )
    longer = (
        segments.filter("own").selectExpr(*select_exprs).toDF("key", "a", "a_wording")
    )
    shorter = segments.selectExpr(*select_exprs).toDF("key", "b", "b_wording")
    max_edits_sql = allowed_edits_sql("length(a_wording)", min_similarity)
    joined = sliced_join(shorter, longer.hint("shuffle_hash"), "key", ["b"])
    is_ordered = "(length(b_wording) < length(a_wording) OR b_wording < a_wording)"
    is_similar = f"levenshtein(a_wording, b_wording, {max_edits_sql}) >= 0"
    return joined.filter(f"{is_ordered} AND {is_similar}").select("a", "b")


def find_seed_candidates(
    lines: DataFrame, min_similarity: float, materialise: Stage
) -> tuple[DataFrame, DataFrame]:
    """Self-join lines, given as ``digest``, ``words`` and ``wording``, on their infrequent seeds.

    Returns:
        The candidate digest pairs ``a < b``, and the hot-key seed rows, which are left for
        `pair_with_leaders` and `pair_across_groups`. Each seed row has its ``key``, its ``first``
        and ``last`` position, and the ``digest``, length ``n`` and sketch of its line.
    """
    with staging(lines.sparkSession) as materialise_temp:
        with session_settings(lines.sparkSession, _IN_MEMORY_AGG_CONF):
            seeded_lines = materialise_temp(_compute_line_seeds(lines, min_similarity))
        seeds = seeded_lines.selectExpr("*", "inline(seeds)").drop("seeds")
        hot_keys = find_hot_keys(seeds, _CROWD_SAMPLING, materialise_temp)
        pair_batches = []
        is_candidate = f"a.digest < b.digest AND {seeds_match_sql(min_similarity)}"
        for i in range(_N_PARTS):
            batch = seeds.filter(f"pmod(key, {_N_PARTS}) = {i}").join(
                hot_keys, "key", "left_anti"
            )
            joined = batch.alias("a").join(batch.hint("shuffle_hash").alias("b"), "key")
            pair_batches.append(
                materialise_temp(
                    _select_distinct_digest_pairs(joined.filter(is_candidate))
                )
            )
        pairs = materialise(reduce(DataFrame.union, pair_batches).distinct())
        return pairs, materialise(seeds.join(hot_keys, "key", "left_semi"))


def find_hot_keys(
    keyed: DataFrame, sample_interval: int, materialise: Stage
) -> DataFrame:
    """Return each frequent ``key``, estimated from one in every ``sample_interval`` digests."""
    sample_counts = (
        keyed.filter(f"pmod(digest, {sample_interval}) = 0").groupBy("key").count()
    )
    hot_keys = sample_counts.filter(f"count >= {_CROWD_SIGHTINGS}").select("key")
    return broadcast_materialised_if_small(materialise(hot_keys))


def pair_with_leaders(hot_key_rows: DataFrame, match_condition: str) -> DataFrame:
    """Pair each line with each key's lowest-digest line, which connects most near-duplicates."""
    line = F.struct("digest", *hot_key_rows.drop("key", "digest").columns)
    leaders = hot_key_rows.groupBy("key").agg(F.min(line).alias("min"))
    return _join_on_hot_keys(
        hot_key_rows,
        leaders.select("key", "min.*"),
        "a.digest != b.digest",
        match_condition,
    )


def pair_across_groups(
    hot_key_rows: DataFrame, roots: DataFrame, match_condition: str, materialise: Stage
) -> DataFrame:
    """Pair lines that share a key but not a ``root``, without self-joining its largest group."""
    with_roots = hot_key_rows.join(roots.hint("shuffle_hash"), "digest", "left")
    with_roots = materialise(
        with_roots.withColumn("root", F.coalesce("root", "digest"))
    )
    group_sizes = with_roots.groupBy("key", "root").count()
    largest_groups = group_sizes.groupBy("key").agg(
        F.expr("max_by(root, struct(count, root)) AS largest")
    )
    with_largest = with_roots.join(largest_groups.hint("shuffle_hash"), "key")
    outside_largest = with_largest.filter("root != largest")
    return _join_on_hot_keys(
        with_largest,
        outside_largest,
        "a.root < b.root OR a.root = a.largest",
        match_condition,
    )


def _compute_line_seeds(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Compute the ``seeds``, sketch bitmap and threshold factor ``room`` of each distinct line.

    The more n-grams two lines share, the more bits are unset in both bitmaps. The product of their
    ``room`` values is the expected number of such bits after randomly scattered edits. Clustered
    edits, such as a replaced word, change fewer n-grams and leave more bits unset.
    """
    agg_exprs = "collect_list(seed) AS packed", *(
        f"bit_or({name}) AS {name}" for name in _SKETCH_COLUMNS
    )
    change_rate_cases = " ".join(
        f"WHEN {ngram_width} THEN {1 - (1 - edit_fraction * (1 - min_similarity)) ** ngram_width}D"
        for _, ngram_width, edit_fraction in _LENGTH_CLASSES.values()
    )
    unset_bits = _count_unset_bits_sql(_SKETCH_COLUMNS)
    threshold_factor = f"float(sqrt({unset_bits} * pow({unset_bits} / {_SKETCH_BITS}, CASE run_width {change_rate_cases} END)))"
    position = f"int(seed & {(1 << 32) - 1})"
    unpacked_seed = f"struct(int(shiftright(seed, 32)) AS key, {position} AS first, {position} AS last)"
    is_key_boundary = "no -> get(keys, no) IS DISTINCT FROM get(keys, no - 1)"
    key_boundaries = f"filter(sequence(0, size(keys)), {is_key_boundary})"
    merged_seeds = """transform(slice(bounds, 2, size(bounds)), (stop, no) -> struct(
        keys[stop - 1] AS key, found[bounds[no]].first AS first, found[stop - 1].last AS last))"""
    return (
        _select_ngrams(_assign_length_classes(lines, min_similarity))
        .groupBy("digest", "n", "run_width")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*", f"transform(sort_array(packed), seed -> {unpacked_seed}) AS found"
        )
        .selectExpr("*", "found.key AS keys")
        .selectExpr("*", "size(array_distinct(keys)) < size(keys) AS repeats")
        .selectExpr("*", f"if(repeats, {key_boundaries}, NULL) AS bounds")
        .selectExpr("*", f"if(repeats, {merged_seeds}, found) AS seeds")
        .selectExpr(
            "digest", "n", "seeds", *_SKETCH_COLUMNS, f"{threshold_factor} AS room"
        )
    )


def _assign_length_classes(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return one row per distinct line and length class, with hash thresholds for n-gram sampling.

    A pair is joined in the class of its longer line, so a line is assigned to the classes of all
    its possible matches. Repetitive lines have few distinct n-grams and get a higher sampling rate.
    """
    class_boundaries = [*_LENGTH_CLASSES, 1 << 31]
    class_exprs = (
        f"""if(n >= {low} - {allowed_edits_sql(str(low), min_similarity)} AND n < {high},
            struct({seed_width} AS seed_width, {ngram_width} AS run_width), NULL)"""
        for (low, (seed_width, ngram_width, _)), high in zip(
            _LENGTH_CLASSES.items(), class_boundaries[1:]
        )
    )
    distinct_words_length = "length(concat_ws(' ', array_distinct(words))) AS variety"
    hash_range_per_ngram = f"coalesce({1 << 32} DIV nullif(variety, 0), {1 << 32})"
    return (
        lines.selectExpr("digest", "wording", distinct_words_length)
        .repartition("digest")
        .distinct()
        # A fixed-width encoding allows slicing an n-gram without scanning from the line's start.
        .selectExpr(
            "*",
            "length(wording) AS n",
            "ifnull(encode(wording, 'UTF-32'), x'') AS codes",
        )
        .selectExpr(
            "*", f"{_NGRAMS_PER_SKETCH} * {hash_range_per_ngram} AS sketched_below"
        )
        .selectExpr("*", f"{_SEEDS_PER_LINE} * {hash_range_per_ngram} AS seeded_below")
        .selectExpr("*", f"inline(array_compact(array({', '.join(class_exprs)})))")
    )


def _select_ngrams(lines: DataFrame) -> DataFrame:
    """Return the sketch of each chunk of adjacent n-grams, with each ``seed`` in it, or null.

    N-grams with low hashes are added to the sketch, and those with the lowest also start a seed.
    A seed is packed into a long, with its key in the upper 32 bits and its position in the lower.
    """
    offsets = range(_NGRAMS_PER_CHUNK)
    hashes = (
        f"xxhash64(substr(codes, byte + {4 * i + 1}, run_bytes)) AS hash{i}"
        for i in offsets
    )
    ranks = (
        f"if({i} <= n_later, shiftrightunsigned(hash{i}, 32), sketched_below) AS rank{i}"
        for i in offsets
    )
    bits = (
        f"shiftleft(if(rank{i} < sketched_below, 1L, 0L), int(hash{i} & 63)) AS bit{i}"
        for i in offsets
    )
    sketch = (
        " | ".join(
            f"if(hash{i} & {_SKETCH_BITS - 64} = {64 * col_index}, bit{i}, 0L)"
            for i in offsets
        )
        + f" AS {name}"
        for col_index, name in enumerate(_SKETCH_COLUMNS)
    )
    seed_start_mask = " | ".join(
        f"if(rank{i} < seeded_below, {1 << i}, 0)" for i in offsets
    )
    offsets_by_mask = [
        [i for i in offsets if mask >> i & 1] for mask in range(1 << len(offsets))
    ]
    seed_key = (
        "shiftright(xxhash64(run_width, substr(codes, 4 * at + 1, 4 * seed_width)), 32)"
    )
    return (
        lines.selectExpr(
            "*", "greatest(n - run_width, 0) AS last", "4 * run_width AS run_bytes"
        )
        .selectExpr("*", f"explode(sequence(0, last, {len(offsets)})) AS first")
        .selectExpr("*", "4 * first AS byte", "last - first AS n_later")
        .selectExpr("*", *hashes)
        .selectExpr("*", *ranks)
        .selectExpr("*", *bits)
        .selectExpr("*", *sketch, f"{seed_start_mask} AS starts")
        .selectExpr(
            "*",
            f"explode_outer(from_json('{offsets_by_mask}', 'array<array<int>>')[starts]) no",
        )
        .selectExpr("*", "first + no AS at")
        .selectExpr(
            "*",
            f"if(at + seed_width <= n, shiftleft({seed_key}, 32) | at, NULL) AS seed",
        )
        .selectExpr("digest", "n", "run_width", *_SKETCH_COLUMNS, "seed")
    )


def _count_unset_bits_sql(bitmap_exprs: list[str]) -> str:
    return f"({_SKETCH_BITS} - {' - '.join(f'bit_count({bits})' for bits in bitmap_exprs)})"


def _join_on_hot_keys(
    left: DataFrame, right: DataFrame, pair_filter: str, match_condition: str
) -> DataFrame:
    """Join on hot keys and return digest pairs whose rows ``a``, ``b`` meet both SQL conditions."""
    left = left.select("key", F.struct(*left.drop("key").columns).alias("a"))
    right = right.select("key", F.struct(*right.drop("key").columns).alias("b"))
    joined = sliced_join(left, right.hint("shuffle_hash"), "key", ["a"])
    return _select_distinct_digest_pairs(
        joined.filter(f"({pair_filter}) AND ({match_condition})")
    )


def seeds_match_sql(min_similarity: float) -> str:
    """Return SQL testing that ``a`` and ``b`` have matching sketches and an alignable seed.

    The seed positions must be alignable within the edit budget. Sketches do not record n-gram
    frequency, so the sketch check is skipped when both lines repeat the seed.
    """
    max_edits = allowed_edits_sql("greatest(a.n, b.n)", min_similarity)
    unset_bits = _count_unset_bits_sql(
        [f"a.{name} | b.{name}" for name in _SKETCH_COLUMNS]
    )
    return f"""({unset_bits} + 1 > a.room * b.room OR a.first < a.last AND b.first < b.last)
        AND abs(a.n - b.n) <= {max_edits}
        AND 2L * (a.first - b.last) <= a.n - b.n + {max_edits}
        AND 2L * (a.last - b.first) >= a.n - b.n - {max_edits}"""


def _select_distinct_digest_pairs(joined: DataFrame) -> DataFrame:
    ordered_digests = (
        "least(a.digest, b.digest) AS a",
        "greatest(a.digest, b.digest) AS b",
    )
    return joined.selectExpr(*ordered_digests).distinct()
