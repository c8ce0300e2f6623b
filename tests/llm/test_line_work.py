"""Tests that line deduplication avoids redundant computation. All lines are synthetic."""

import random

import xxhash
from pyspark.sql import functions as F

from ratewood.llm import line_dedup, line_seeds
from ratewood.workspace import create_local_df, stage, staging
from tests.llm import brute_force
from tests.llm.support import documents, generate_text


def forbid_edit_distance(monkeypatch, column):
    original_expr = F.expr

    def raise_on_edit_distance(sql):
        for operand in column, f"reverse({column})":
            sql = sql.replace(
                f"levenshtein({operand},", f"levenshtein(string(raise_error({column})),"
            )
        return original_expr(sql)

    monkeypatch.setattr(F, "expr", raise_on_edit_distance)


def is_similar(a, b):
    shorter, longer = sorted((a, b), key=len)
    return brute_force.is_within_edit_distance(longer, shorter, len(longer) // 5)


def cluster_with_all_candidates(spark, lines):
    """Map line numbers to cluster roots. Line 0 is a dummy that is compared first and never matches."""
    lines_df = create_local_df(
        spark, enumerate(["z" * 40, *lines]), "digest long, wording string"
    )
    counts_sql = f"{line_dedup._bigram_counts_sql('wording')} AS counts"
    variants_df = lines_df.selectExpr(
        "struct(0L AS fingerprint, digest) variant", "wording", counts_sql
    )
    pairs = [(a, b) for b in range(len(lines) + 1) for a in range(b)]
    columns = (
        "key",
        "digest",
        "fingerprint",
        "n",
        "first",
        "last",
        "room",
        *line_seeds._SKETCH_COLUMNS,
    )
    large_buckets_df = create_local_df(
        spark, [], ", ".join(f"{name} long" for name in columns)
    )
    with staging(spark) as materialize:
        candidates_df = create_local_df(spark, pairs, "a long, b long")
        roots_df = line_dedup._groups(
            candidates_df,
            large_buckets_df,
            materialize(variants_df),
            3,
            0.8,
            materialize,
        )
        return {node.digest: root.digest for node, root in roots_df.collect()}


def test_seeds_and_sketches_tokenize_once(spark, capsys):
    lines_df = line_dedup._hash_lines(stage(documents(spark, [generate_text(0, 40)])))
    line_seeds._compute_line_seeds(lines_df, 0.8).explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1


def test_seeds_and_sketches_use_lowest_hash_shingles(spark):
    texts = [
        f"{generate_text(n, 150, ['an', 'é', '語', 'cor'])[:n]}x"
        for n in range(200, 217)
    ]
    texts += [" ".join([generate_text(n, 6)] * 30)[:n] + "x" for n in range(400, 409)]
    lines_df = line_dedup._hash_lines(documents(spark, texts))
    rows_by_length = {
        row.n: row for row in line_seeds._compute_line_seeds(lines_df, 0.8).collect()
    }
    for text in texts:
        hash_step, seed_positions, sketch = (
            (1 << 32) // len(" ".join(set(text.split()))),
            {},
            0,
        )
        for pos in range(len(text) - 5):
            shingle_hash = xxhash.xxh64_intdigest(
                text[pos : pos + 6].encode("utf-32-be"), 42
            )
            sketch |= (shingle_hash >> 32 < 192 * hash_step) << shingle_hash % 256
            if shingle_hash >> 32 < 24 * hash_step and pos + 16 <= len(text):
                seed_positions.setdefault(text[pos : pos + 16], []).append(pos)
        row = rows_by_length[len(text)]
        assert sorted(seed[1:] for seed in row.seeds) == [
            (offsets[0], offsets[-1]) for offsets in seed_positions.values()
        ]
        assert sum(row[f"bits{i}"] % (1 << 64) << 64 * i for i in range(4)) == sketch


def test_transitively_connected_long_lines_skip_edit_distance(spark, monkeypatch):
    words = generate_text("original", 300).split()
    lines_with_typos = (
        " ".join(word + "xyz" * (i % 3 == offset) for i, word in enumerate(words))
        for offset in (0, 1)
    )
    lines = [" ".join(words), *lines_with_typos]
    assert not is_similar(*lines[1:])
    forbid_edit_distance(monkeypatch, "a_wording")
    assert cluster_with_all_candidates(spark, lines) == {2: 1, 3: 1}


def test_deferred_pairs_are_resolved_by_edit_distance(spark):
    line = generate_text("line", 300)
    other = generate_text("other", 330)
    shifted = "a b " + "".join(
        "x" if pos % 8 == 0 else char for pos, char in enumerate(line)
    )
    lines = [line, shifted, other[: len(line)]]
    pairs_df = create_local_df(
        spark, [(line, b) for b in lines[1:]], "a string, b string"
    )
    assert (
        pairs_df.select(line_dedup.similar("a", "b", 0.8, postpone=True)).collect()
        == [(None,)] * 2
    )
    assert [is_similar(line, b) for b in lines[1:]] == [True, False]
    assert cluster_with_all_candidates(spark, lines) == {2: 1}


def test_character_count_bound_rejects_long_lines_only_beyond_max_edits(
    spark, monkeypatch
):
    rng = random.Random(0)
    line = "".join(rng.choices("abé語", k=1600))
    within_limit = "x " + "".join(
        f"{line[pos : pos + 4]}{'x' * (pos > 4)}" for pos in range(0, 1600, 4)
    )
    over_limit = f"{within_limit}x"
    assert is_similar(line, within_limit) and not is_similar(line, over_limit)

    def compare_both_orders(other):
        pairs_df = create_local_df(
            spark, [(line, other), (other, line)], "a string, b string"
        )
        return [
            row[0]
            for row in pairs_df.select(line_dedup.similar("a", "b", 0.8)).collect()
        ]

    assert compare_both_orders(within_limit) == [True, True]
    forbid_edit_distance(monkeypatch, "a")
    assert compare_both_orders(over_limit) == [False, False]
