"""Tests for the cost of finding similar lines. All lines are synthetic."""

from ratewood.llm import line_dedup
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    count_shuffles_with_column,
)


def dedup_and_count_comparisons(spark, monkeypatch, lines):
    """Return the indices of the retained lines and the number of seed-matched pairs compared."""
    pair_counts = []
    original_verified = line_dedup._verified

    def spy_verified(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    deduped = collect_by_id(line_dedup.remove_repeated_lines(documents(spark, lines)))
    return sorted(doc_id for doc_id, row in deduped.items() if row.text), sum(
        pair_counts
    )


def test_common_phrase_and_many_near_duplicates_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    phrase = generate_text("phrase", 8)
    original = generate_text("original", 40).split()
    distinct_lines = [
        f"{generate_text(i, 24)} {phrase} {generate_text(i + 0.5, 24)}"
        for i in range(400)
    ]
    near_duplicates = [
        " ".join([*original[: i % 40], f"x{i}", *original[i % 40 :]])
        for i in range(400)
    ]

    kept_ids, n_comparisons = dedup_and_count_comparisons(
        spark, monkeypatch, distinct_lines + near_duplicates
    )

    assert kept_ids == list(range(401))
    assert n_comparisons < 4000


def test_large_buckets_find_all_matches_without_shuffling_text_per_pair(
    spark, monkeypatch
):
    passage = generate_text("passage", 20)
    original = generate_text("original", 81)
    shared_suffix_lines = [
        f"{generate_text(i, 7 + i % 6)} {passage}" for i in range(200)
    ]
    lines = [*shared_suffix_lines, *(f"{original} x{i}" for i in range(200))]
    original_near_fingerprints = line_dedup.near_fingerprints
    original_verified = line_dedup._verified
    pair_counts, shuffle_counts = [], []

    def spy_near_fingerprints(*args):
        pairs_df = original_near_fingerprints(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    def spy_verified(*args):
        edges_df = original_verified(*args)
        shuffle_counts.append(count_shuffles_with_column(edges_df, "a_wording"))
        return edges_df

    monkeypatch.setattr(line_dedup, "near_fingerprints", spy_near_fingerprints)
    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    actual = collect_by_id(line_dedup.remove_repeated_lines(documents(spark, lines)))

    expected = brute_force.deduplicate_lines(dict(enumerate(lines[:201])))
    assert [actual[i].text for i in range(400)] == [*expected.values(), *[""] * 199]
    assert 10 < list(expected.values()).count("") < 190
    assert sum(pair_counts) < 1000 and shuffle_counts == [0, 0]
