"""Remove duplicate and near-duplicate lines across a corpus, using only DataFrame operations.

Each line is reduced to a *variant*: the SimHash of its normalised words and a hash of the word
sequence. Exact duplicates collapse to one variant before any join. Candidate pairs come from
joining fingerprints on pigeonhole blocks and, for more distant lines, from joining on shared
character n-grams (`line_seeds`). Text is only re-read for short lines and lines with a candidate
match. A lower bound prunes most dissimilar pairs before the edit distance is computed
(`line_bounds`). Verified pairs form connected components, and the first line of each is kept.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewood.llm import line_bounds, line_seeds
from ratewood.llm.components import connected_components
from ratewood.llm.documents import (
    document_key,
    repartition_if_few_row_groups,
    join_document_attributes,
)
from ratewood.llm.line_seeds import sliced_join
from ratewood.workspace import Stage, stage, staging, get_compute_partition_count

_PROBE_CHARS = 12

# Segments spanning more probe steps than this overlap little, so their length is used as the bound.
_STEPS_PER_PIECE = 6

# Below this length, the exact edit distance is cheaper to compute than its bounds.
_BOUNDED_LENGTH = 200

# The equivalent threshold for pairs expected to be dissimilar, where upper bounds do not help.
_UNLIKELY_PAIR_BOUND_LENGTH = 1500

# Bigrams are only counted for lines whose distinct words total at most this many characters.
_MAX_BIGRAM_VARIETY = 2000

# The largest value a packed 4-bit counter can hold without setting the long's sign bit.
_HASHES_PER_CHUNK = 7

# Hot block keys are detected from a 1-in-N sample of lines.
_BLOCK_SAMPLING = 4

_PAIRS_PER_TILE = 10_000


def remove_repeated_lines(
    docs: DataFrame,
    max_distance: int = 3,
    min_similarity: float = 0.8,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first line of each connected component of similar lines, by id and then position.

    Text is split on line feeds. Lines are normalised to lower-case alphanumeric tokens joined by
    spaces. Two lines match if one minus their edit distance divided by the longer length is at
    least ``min_similarity``. Retained lines are unchanged, and lines with no words are always kept.

    Recall is exact for lines under 32 characters, and for lines whose fingerprints of distinct
    words differ in at most ``max_distance`` bits. Other matches require one of about two dozen
    n-grams of 8 to 16 characters to be intact, along with a third to half of the shorter n-grams,
    so a match can be missed when edits are spread densely over the whole line.

    No rows are dropped: text may become empty, and null text stays null. Null ids sort first.
    Rows with the same id and text are treated as one document and all get the same result.

    Args:
        count_as: Optional name of an output column for the number of lines removed.

    Returns:
        The input rows with deduplicated ``text`` and all other columns unchanged.
    """
    with staging(docs.sparkSession) as keep:
        lines = keep(_fingerprint_lines(docs))
        variants = keep(lines.groupBy("fingerprint", "digest", "n").count())
        simhash_pairs, hot_blocks = _find_simhash_candidates(
            variants, max_distance, keep
        )
        candidates, hot_seeds = line_seeds.find_seed_candidates(
            _hash_lines(docs), min_similarity, keep
        )
        candidates, hot_key_rows = candidates.union(
            simhash_pairs
        ), hot_seeds.unionByName(hot_blocks, allowMissingColumns=True)

        is_short = f"n < {line_seeds.MIN_SEEDED_LENGTH}"
        paired_digests = hot_key_rows.select("digest").union(
            candidates.selectExpr("explode(array(a, b))")
        )
        digests = variants.filter(f"count > 1 OR {is_short}")
        digests = digests.selectExpr("digest", f"{is_short} AS in_doubt")
        digests = digests.union(paired_digests.selectExpr("digest", "true"))
        digests = digests.groupBy("digest").agg(F.max("in_doubt").alias("in_doubt"))
        candidate_lines = sliced_join(
            lines, digests.hint("shuffle_hash"), "digest", ["place"]
        )
        candidate_lines = keep(
            candidate_lines.withColumn("variant", F.struct("fingerprint", "digest"))
        )

        wordings = keep(_get_variant_texts(docs, candidate_lines.filter("in_doubt")))
        roots = _groups(
            candidates, hot_key_rows, wordings, max_distance, min_similarity, keep
        )
        removals = stage(_find_lines_to_remove(candidate_lines, roots))
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), line_nos), no -> lines[no])"
    text = F.expr(
        f"if(line_nos IS NULL, row.text, array_join({retained_lines}, '\\n'))"
    )
    row = F.col("row").withField("text", text)
    if count_as:
        row = row.withField(
            count_as, F.expr("bigint(coalesce(array_size(line_nos), 0))")
        )
    lines = F.when(F.col("line_nos").isNotNull(), F.split("row.text", "\n"))
    docs_with_removals = join_document_attributes(docs, removals).withColumn(
        "lines", lines
    )
    return docs_with_removals.select(row.alias("row")).select("row.*")


def normalised_words(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(r"[\p{LD}\p{M}]+"), 0)


def _counter_low_bits_mask(width: int) -> str:
    """Return a SQL long literal with the lowest bit of each ``width``-bit counter set."""
    return f"{sum(1 << bit for bit in range(0, 64, width))}L"


def with_simhash(rows: DataFrame) -> DataFrame:
    """Replace the ``hashes`` array with its SimHash ``fingerprint``, or null if it is empty.

    A fingerprint bit is set if it is set in more than half of the hashes. The other columns must
    uniquely identify the row. Bits are counted in parallel using counters packed into longs: 4-bit
    counters for each chunk of hashes, then 8-bit counters for the whole array. Longer arrays need
    16- or 32-bit counters and are split into 2 or 4 ``part``s.
    """
    keys = rows.drop("hashes").columns
    mask_cases = " ".join(
        f"WHEN {width} THEN {_counter_low_bits_mask(width)}" for width in (8, 16, 32)
    )
    counter_layout = (
        "if(n < 128, 8, if(n < 32768, 16, 32)) AS width",
        f"CASE width {mask_cases} END AS ones",
    )
    passthrough_cols = [*keys, "n", "ones", "part"]
    offsets = range(_HASHES_PER_CHUNK)

    hashes = (f"coalesce(get(hashes, first + {i}), 0) AS hash{i}" for i in offsets)
    chunk_counts = (
        " + ".join(
            f"(shiftright(hash{i}, {bit}) & {_counter_low_bits_mask(4)})"
            for i in offsets
        )
        + f" AS tally{bit}"
        for bit in range(4)
    )
    counters = (
        f"sum(shiftright(tally{bit % 4}, part + {bit & 4}) & ones * {_HASHES_PER_CHUNK}) AS c{bit}"
        for bit in range(8)
    )
    # Adding this bias sets a counter's second-highest bit if and only if the count exceeds n / 2.
    bias = "(shiftleft(1L, width - 2) - 1 - nullif(n, 0) div 2) * ones AS bias"
    majority_bits = (
        f"shiftleft(shiftright(c{bit} + bias, width - 2) & ones, {bit})"
        for bit in range(8)
    )
    return (
        rows.selectExpr("*", "size(hashes) AS n", *counter_layout)
        .selectExpr("*", "explode_outer(sequence(0, width - 8, 8)) AS part")
        .selectExpr(
            "*",
            f"explode_outer(sequence(0, greatest(n - 1, 0), {len(offsets)})) AS first",
        )
        .selectExpr(*passthrough_cols, *hashes)
        .selectExpr(*passthrough_cols, *chunk_counts)
        .groupBy(*keys, "n", "part")
        .agg(*map(F.expr, counters))
        .selectExpr("*", *counter_layout, bias)
        .groupBy(*keys)
        .agg(
            F.expr(
                f"bit_or(shiftleft({' | '.join(majority_bits)}, part)) AS fingerprint"
            )
        )
    )


def choose_blocks_per_key(n_fingerprints: int, max_distance: int) -> int:
    """Choose enough blocks for keys to outnumber fingerprints, so collisions stay rare at scale."""
    key_bits = n_fingerprints.bit_length() + 2
    return max(math.ceil(max_distance * key_bits / (64 - key_bits)), 2)


def _build_block_masks(max_distance: int, key_blocks: int) -> list[str]:
    n_blocks = max_distance + key_blocks
    blocks = [sum(1 << bit for bit in range(i, 64, n_blocks)) for i in range(n_blocks)]
    masks = [sum(combination) for combination in combinations(blocks, key_blocks)]
    return [f"{mask - (mask >> 63 << 64)}L" for mask in masks]


def _with_block_keys(rows: DataFrame, masks: list[str]) -> DataFrame:
    masked = rows.selectExpr("*", f"explode(array({', '.join(masks)})) AS mask")
    return masked.selectExpr("xxhash64(mask, fingerprint & mask) AS key", *rows.columns)


def near_fingerprints(
    distinct: DataFrame,
    max_distance: int,
    key_blocks: int,
    name: str = "fingerprint",
    skipped: DataFrame | None = None,
) -> DataFrame:
    """Return unique pairs ``a < b`` whose fingerprints differ in at most ``max_distance`` bits.

    Such a pair matches on at least ``key_blocks`` of the ``max_distance + key_blocks`` blocks, so
    one hash table is built per combination of that many blocks. A pair is only emitted from the
    first table in which it collides.

    Args:
        name: The column that identifies a row in the result.
        skipped: Join ``key`` values to exclude because the caller finds their pairs separately.
    """
    masks = _build_block_masks(max_distance, key_blocks)
    keyed = _with_block_keys(
        distinct.selectExpr(f"{name} AS name", "fingerprint"), masks
    )
    if skipped is not None:
        keyed = keyed.join(skipped, "key", "left_anti")
    joined = keyed.alias("a").join(keyed.hint("shuffle_hash").alias("b"), "key")
    diff_bits = "(a.fingerprint ^ b.fingerprint)"
    first_mask = f"CASE {' '.join(f'WHEN {diff_bits} & {mask} = 0 THEN {mask}' for mask in masks)} END"
    return (
        joined.filter(f"a.name < b.name AND bit_count({diff_bits}) <= {max_distance}")
        .filter(f"key = xxhash64({first_mask}, a.fingerprint & {first_mask})")
        .selectExpr("a.name AS a", "b.name AS b")
    )


def _find_simhash_candidates(
    variants: DataFrame, max_distance: int, keep: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return digest pairs ``a < b`` with near fingerprints, and rows of keys too hot to join."""
    key_blocks = choose_blocks_per_key(variants.count(), max_distance)
    keyed = _with_block_keys(
        variants.drop("count"), _build_block_masks(max_distance, key_blocks)
    )
    hot_keys = line_seeds.find_hot_keys(keyed, _BLOCK_SAMPLING, keep)
    pairs = near_fingerprints(variants, max_distance, key_blocks, "digest", hot_keys)
    return keep(pairs), keep(keyed.join(hot_keys, "key", "left_semi"))


def _count_occurrences_sql(part: str, line: str) -> str:
    removed_bytes = f"octet_length({line}) - octet_length(replace({line}, {part}))"
    return f"({removed_bytes}) DIV octet_length({part})"


def _bigram_counts_sql(line: str) -> str:
    """Return SQL for a line's character bigram counts, or null unless its words are repetitive."""
    distinct_words = f"concat_ws(' ', '', array_distinct(split({line}, ' ')), '')"
    bigrams = ", ".join(
        f"regexp_extract_all(substr(words, {start}), '..', 0)" for start in (1, 2)
    )
    count = _count_occurrences_sql("pair", line)
    return f"""transform(array({distinct_words}), words -> if(
        length(words) <= least(length({line}) DIV 2, {_MAX_BIGRAM_VARIETY}),
        map_from_entries(transform(array_union({bigrams}), pair -> struct(pair, {count}))),
        NULL))[0]"""


def _bigram_counts_differ_sql(a_counts: str, b_counts: str, max_edits: str) -> str:
    """Return SQL testing whether bigram counts differ by more than ``max_edits`` can explain.

    The inputs come from `_bigram_counts_sql`. The result is null if either is null.
    """

    def has_surplus(x: str, y: str) -> str:
        surplus = (
            f"map_zip_with({x}, {y}, (pair, m, n) -> greatest(m - coalesce(n, 0), 0))"
        )
        return f"reduce(map_values({surplus}), 0L, (m, n) -> m + n) > 2 * {max_edits}"

    return f"({has_surplus(a_counts, b_counts)} OR {has_surplus(b_counts, a_counts)})"


def similar(
    a: str,
    b: str,
    min_similarity: float,
    counts: tuple[str, str] | None = None,
    likely: bool = True,
    postpone: bool = False,
) -> Column:
    """Test whether two normalised lines have at least the given edit similarity.

    Edit distance takes quadratic time, so cheaper bounds decide most pairs. The length difference
    is a lower bound, and the sum of edit distances between words at the same position is an upper
    bound. For a tighter upper bound, both lines are split wherever a short probe from the first is
    found in the second, and the segment distances are summed. Segment size grows with the square
    root of the length, which balances search cost against edit distance cost. Repetitive lines with
    different words are rejected by bigram counts, since one edit changes at most two bigrams. Long
    lines are also checked by character counts. The exact distance exits early once it exceeds the
    edit budget, so lines that match near the start are compared in reverse.

    Args:
        counts: Columns with the precomputed `_bigram_counts_sql` of both lines, if available.
        likely: Whether most pairs are expected to match. Affects performance, not the result.
        postpone: Skip the exact distance and return null for long lines that no bound decides.
    """
    max_edits = line_seeds.allowed_edits_sql(
        f"greatest(length({a}), length({b}))", min_similarity
    )
    word_distance = "(x, y) -> if(x <=> y, 0, coalesce(levenshtein(x, y), length(coalesce(x, y)) + 1))"
    word_upper_bound = f"reduce(zip_with(split({a}, ' '), split({b}, ' '), {word_distance}), 0, (x, y) -> x + y)"
    segments = f"substr({a}, cut.i, i - cut.i)", f"substr({b}, cut.j, j - cut.j)"
    step = f"int(2 * sqrt(length({a})))"

    def add_segment_cost(x: str, y: str) -> str:
        max_length = f"greatest(length({x}), length({y}))"
        cost = f"if({max_length} > {_STEPS_PER_PIECE} * {step}, {max_length}, levenshtein({x}, {y}))"
        return f"cut.edits + if({x} = {y}, 0, {cost})"

    running_edits = add_segment_cost(*segments)
    total_edits = add_segment_cost(f"substr({a}, cut.i)", f"substr({b}, cut.j)")
    probe_position = f"array(locate(substr({a}, i, {_PROBE_CHARS}), {b}, cut.j))"
    segment_upper_bound = f"""aggregate(
        sequence(1, length({a}), {step}),
        struct(1 AS i, 1 AS j, 0 AS edits),
        (cut, i) -> transform({probe_position}, j -> if(j = 0, cut, struct(i, j, {running_edits} AS edits)))[0],
        cut -> {total_edits})"""

    char_surplus = f"greatest({_count_occurrences_sql('letter', a)} - {_count_occurrences_sql('letter', b)}, 0)"
    distinct_chars = f"array_distinct(regexp_extract_all({a}, '.', 0))"
    min_insertions = f"greatest(length({b}) - length({a}), 0L)"
    char_lower_bound = f"reduce({distinct_chars}, {min_insertions}, (edits, letter) -> edits + {char_surplus})"
    is_expensive = f"length({a}) >= {_UNLIKELY_PAIR_BOUND_LENGTH}"

    a_counts, b_counts = counts or map(_bigram_counts_sql, (a, b))
    is_long = (
        f"length({a}) >= {_BOUNDED_LENGTH if likely else _UNLIKELY_PAIR_BOUND_LENGTH}"
    )
    matches_near_start = (
        f"contains({b}, substr({a}, int(length({a}) DIV 4), {_PROBE_CHARS}))"
    )
    return F.expr(f"""CASE
            WHEN {a} = {b} THEN true
            WHEN abs(length({a}) - length({b})) > {max_edits} THEN false
            WHEN {_bigram_counts_differ_sql(a_counts, b_counts, max_edits)} THEN false
            WHEN {is_long} AND ({word_upper_bound} <= {max_edits} OR {segment_upper_bound} <= {max_edits}) THEN true
            WHEN {is_expensive} AND {char_lower_bound} > {max_edits} THEN false
            WHEN {is_expensive} AND {postpone} THEN NULL
            WHEN {matches_near_start} THEN levenshtein(reverse({a}), reverse({b}), {max_edits}) >= 0
            ELSE levenshtein({a}, {b}, {max_edits}) >= 0
        END""")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each line's ``words``, its normalised text ``wording`` and that text's ``digest``."""
    return (
        repartition_if_few_row_groups(docs.select(document_key(), "text"))
        .sortWithinPartitions("doc.doc_id", "doc.text_hash")
        .selectExpr("doc.*", "posexplode(split(text, '\\n')) AS (line_no, line)")
        .withColumn("words", normalised_words(F.col("line")))
        .selectExpr("*", "concat_ws(' ', words) AS wording")
        .selectExpr("*", "xxhash64(wording) AS digest")
    )


def _fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return ``place``, ``fingerprint``, ``digest`` and length ``n`` for each line with a word.

    Lines from duplicate rows are distinguished only by a generated id. Rows are sorted first so
    that the ids are deterministic across task retries.
    """
    hashed = _hash_lines(docs).selectExpr(
        "monotonically_increasing_id() AS occurrence",
        "doc_id",
        "text_hash",
        "line_no",
        "digest",
        "length(wording) AS length",
        "array_distinct(transform(words, word -> xxhash64(word))) AS hashes",
    )
    lines = with_simhash(hashed).filter("fingerprint IS NOT NULL")
    position = "struct(struct(doc_id, text_hash) AS doc, line_no) AS place"
    return lines.selectExpr(position, "fingerprint", "digest", "length AS n")


def _get_variant_texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each ``variant``'s normalised ``wording`` and bigram ``counts``, from one line."""
    representatives = lines.groupBy("variant").agg(F.min("place").alias("place"))
    lines_by_doc = representatives.groupBy("place.doc").agg(
        F.collect_list(F.struct("variant", "place.line_no")).alias("wanted")
    )
    return (
        join_document_attributes(docs.select("doc_id", "text"), lines_by_doc, "inner")
        .selectExpr("wanted", "split(row.text, '\\n') AS lines")
        .selectExpr(
            "inline(transform(wanted, w -> struct(w.variant, lines[w.line_no] AS line)))"
        )
        .select(
            "variant",
            F.array_join(normalised_words(F.col("line")), " ").alias("wording"),
        )
        .dropDuplicates(["variant"])
        .withColumn("counts", F.expr(_bigram_counts_sql("wording")))
    )


def _groups(
    candidates: DataFrame,
    hot_key_rows: DataFrame,
    wordings: DataFrame,
    max_distance: int,
    min_similarity: float,
    keep: Stage,
) -> DataFrame:
    """Find connected components of similar lines among short lines, candidates and hot keys.

    Each line is first compared with its lowest-digest candidate and with the leaders of its hot
    seeds and blocks. Remaining pairs are only compared if they are still in different components,
    which avoids an all-pairs comparison within a cluster of near-duplicates. Most of those pairs
    are dissimilar, so they are pruned by lower bounds first. Exact edit distances for long lines
    are computed last, and skipped where cheaper edges have already merged their components.
    """
    is_near = f"bit_count(a.fingerprint ^ b.fingerprint) <= {max_distance}"
    match_condition = f"{line_seeds.seeds_match_sql(min_similarity)} OR {is_near}"
    min_digest_pairs = candidates.groupBy("b").agg(F.min("a").alias("a"))
    initial_pairs = keep(
        line_seeds.pair_with_leaders(hot_key_rows, match_condition)
        .unionByName(min_digest_pairs)
        .distinct()
    )
    edges = _verified(initial_pairs, wordings, min_similarity).select("a", "b")
    edges = edges.union(line_seeds.find_similar_short_pairs(wordings, min_similarity))
    roots = connected_components(edges, keep)

    remaining_pairs = line_seeds.pair_across_groups(
        hot_key_rows, _key_roots_by_digest(roots), match_condition, keep
    )
    remaining_pairs = (
        remaining_pairs.union(_filter_cross_group_pairs(candidates, roots))
        .distinct()
        .join(initial_pairs, ["a", "b"], "left_anti")
    )
    remaining_pairs = keep(
        _prune_by_lower_bounds(keep(remaining_pairs), wordings, min_similarity)
    )
    edges = keep(_verified(remaining_pairs, wordings, min_similarity, True, True))
    roots = connected_components(
        edges.filter("settled").select("a", "b").union(roots), keep
    )

    deferred_pairs = edges.filter("settled IS NULL").selectExpr(
        "a.digest AS a", "b.digest AS b"
    )
    if deferred_pairs.isEmpty():
        return roots
    edges = _verified(
        keep(_filter_cross_group_pairs(deferred_pairs, roots)),
        wordings,
        min_similarity,
        False,
    )
    return connected_components(edges.select("a", "b").union(roots), keep)


def _key_roots_by_digest(roots: DataFrame) -> DataFrame:
    return roots.selectExpr("node.digest", "root.digest AS root")


def _filter_cross_group_pairs(digests: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the digest pairs ``a``, ``b`` whose lines are in different components."""
    for side in "ab":
        side_roots = _key_roots_by_digest(roots).toDF(side, f"{side}_root")
        digests = digests.join(side_roots.hint("shuffle_hash"), side, "left")
    return digests.filter("coalesce(a_root, a) != coalesce(b_root, b)").select("a", "b")


def _join_pair_lines(digests: DataFrame, lines: DataFrame) -> DataFrame:
    """Join materialised digest pairs to both lines' columns, prefixed with ``a_`` and ``b_``.

    Pairs are hash-partitioned over a square grid, with one line choosing the row and the other the
    column. A line is shuffled once per ``tile`` that needs it, however many pairs use it there.
    """
    n_tasks = max(
        get_compute_partition_count(digests.sparkSession),
        digests.count() / _PAIRS_PER_TILE,
    )
    grid_size = math.ceil(math.sqrt(n_tasks))
    tile = (
        f"pmod(hash(a), {grid_size}) * {grid_size} + pmod(hash(b), {grid_size}) AS tile"
    )
    pairs = digests.selectExpr(tile, "a AS a_digest", "b AS b_digest")
    tile_digests = pairs.selectExpr(
        "tile", "explode(array(a_digest, b_digest)) AS digest"
    ).distinct()
    lines = lines.join(tile_digests.hint("shuffle_hash"), "digest")
    pairs, lines = (df.repartitionById(grid_size**2, "tile") for df in (pairs, lines))
    for side in "ab":
        renames = {name: f"{side}_{name}" for name in lines.drop("tile").columns}
        side_lines = lines.withColumnsRenamed(renames)
        pairs = pairs.join(side_lines.hint("shuffle_hash"), ["tile", f"{side}_digest"])
    return pairs


def _prune_by_lower_bounds(
    digests: DataFrame, wordings: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the materialised digest pairs ``a``, ``b`` that no lower bound rules out."""
    paired_digests = digests.selectExpr("explode(array(a, b)) AS digest").distinct()
    lines = wordings.select("variant.digest", "wording", "counts")
    planes = line_bounds.compute_bit_planes(
        lines.join(paired_digests.hint("shuffle_hash"), "digest")
    )
    lines = lines.drop("wording").join(planes.hint("shuffle_hash"), "digest")
    max_edits = line_seeds.allowed_edits_sql("greatest(a_n, b_n)", min_similarity)
    pairs = _join_pair_lines(digests, lines).selectExpr("*", f"{max_edits} AS allowed")
    pairs = pairs.filter(
        f"{_bigram_counts_differ_sql('a_counts', 'b_counts', 'allowed')} IS NOT TRUE"
    )
    within_bound = line_bounds.filter_by_edit_lower_bound(
        pairs, ["tile", "a_digest", "b_digest"]
    )
    return within_bound.selectExpr("a_digest AS a", "b_digest AS b")


def _verified(
    digests: DataFrame,
    wordings: DataFrame,
    min_similarity: float,
    likely: bool = True,
    postpone: bool = False,
) -> DataFrame:
    """Return the variants ``a``, ``b`` of the materialised digest pairs whose lines are `similar`.

    ``settled`` is true for verified pairs. Deferred pairs are also returned, with it set to null.
    """
    pairs = _join_pair_lines(digests, wordings.select("variant.digest", "*"))
    count_cols = "a_counts", "b_counts"
    is_similar = similar(
        "a_wording", "b_wording", min_similarity, count_cols, likely, postpone
    )
    # Filter with explode, since a separate filter and projection would evaluate the check twice.
    settled = F.explode(F.array_remove(F.array(is_similar), False))
    return pairs.select("a_variant", "b_variant", settled).toDF("a", "b", "settled")


def _find_lines_to_remove(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the ``line_nos`` to remove per ``doc``: all but the first line of each component."""
    first_position = F.min("place").alias("place")
    variants = lines.groupBy("variant").agg(first_position)
    variants_with_roots = variants.join(
        roots.toDF("variant", "root"), "variant", "left"
    )
    retained = variants_with_roots.groupBy(F.coalesce("root", "variant")).agg(
        first_position
    )
    duplicates = lines.join(retained, "place", "left_anti")
    return duplicates.groupBy("place.doc").agg(
        F.collect_set("place.line_no").alias("line_nos")
    )
