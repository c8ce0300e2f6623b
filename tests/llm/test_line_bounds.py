import random

from pyspark.sql import functions as F

from ratewood.llm import line_dedup
from ratewood.workspace import create_local_df
from tests.llm import brute_force
from tests.llm.support import generate_text


def test_long_lines_repeating_different_words_skip_edit_distance(spark, monkeypatch):
    # The repeated words are synthetic.
    pairs = [("erat " * 600, "tare " * 600), ("enäüzu " * 400, "der " * 700)]
    full_distance_sql = "ELSE levenshtein(a, b,"
    original_expr = F.expr

    def raise_on_edit_distance(sql):
        assert full_distance_sql in sql
        return original_expr(
            sql.replace(
                full_distance_sql, "ELSE levenshtein(string(raise_error(a)), b,"
            )
        )

    with monkeypatch.context() as patch:
        patch.setattr(F, "expr", raise_on_edit_distance)
        is_similar = line_dedup.similar("a", "b", 0.8)
    results = (
        create_local_df(spark, pairs, "a string, b string").select(is_similar).collect()
    )
    assert results == [(False,), (False,)]


def test_long_lines_repeating_a_typo_skip_edit_distance(spark, monkeypatch):
    # The repeated words and their typos are synthetic.
    pairs = [("anshonder " * 500 + "erat " * 500, "anshomder " * 500 + "erat " * 500)]
    original_expr = F.expr

    def raise_on_edit_distance(sql):
        for operand in "a", "reverse(a)":
            sql = sql.replace(
                f"levenshtein({operand},", "levenshtein(string(raise_error(a)),"
            )
        return original_expr(sql)

    with monkeypatch.context() as patch:
        patch.setattr(F, "expr", raise_on_edit_distance)
        is_similar = line_dedup.similar("a", "b", 0.8)
    assert create_local_df(spark, pairs, "a string, b string").select(
        is_similar
    ).first() == (True,)


def test_similarity_matches_edit_distance_for_repeated_words_and_shared_passages(spark):
    # The lines are synthetic.
    rng, pairs = random.Random(0), []
    for i in range(150):
        words = generate_text(i, 5, ["a", "aa", "é", "語", "\U00020000"]).split()
        runs = [
            [word for word in words for _ in range(rng.randint(3, 14))] for _ in "ab"
        ]
        pairs.append(tuple(map(" ".join, runs)))
        passage, order = generate_text(i, 25), rng.choice([1, -1])
        unique_parts = (generate_text(f"{side}{i}", 5 + i % 12) for side in "ab")
        pairs.append(tuple(" ".join([passage, part][::order]) for part in unique_parts))
    similarity_cols = (
        line_dedup.similar("a", "b", 0.8, likely=likely) for likely in (True, False)
    )
    results = (
        create_local_df(spark, pairs, "a string, b string")
        .select("*", *similarity_cols)
        .collect()
    )
    for a, b, *actual in results:
        shorter, longer = sorted((a, b), key=len)
        assert (
            actual
            == [brute_force.is_within_edit_distance(longer, shorter, len(longer) // 5)]
            * 2
        )
    assert 0.2 < sum(row[2] for row in results) / len(pairs) < 0.8
