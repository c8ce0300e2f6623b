"""Tests for the block-based lower bound on edit distance. All lines and edits are synthetic."""

import random

from ratewood.llm import line_dedup
from ratewood.workspace import create_local_df
from tests.llm import brute_force
from tests.llm.support import generate_text
from tests.llm.test_line_seeds import dedup_and_count_comparisons


def apply_random_edits(line, n_edits, rng):
    """Return the line with `n_edits` random edits applied, either scattered or in bursts."""
    max_burst = rng.choice([1, 1, 3, 8, 100])
    edit_types = [(0, 1), (1, 0), (1, 1)]
    edit_types = rng.sample(edit_types, rng.randint(1, 3))
    while n_edits:
        n, (deleted, inserted) = min(rng.randint(1, max_burst), n_edits), rng.choice(
            edit_types
        )
        pos = min(max(rng.randint(-5, len(line) + 5), 0), len(line) - deleted * n)
        line = line[:pos] + "z" * inserted * n + line[pos + deleted * n :]
        n_edits = n_edits - n
    return line


def test_pruning_keeps_all_pairs_within_max_edit_distance(spark):
    rng, lines = random.Random(0), []
    for i in range(1500):
        line = generate_text(i, 160, ["an", "é", "語", "cor", "\U00020001", "qui"])[
            : 1 + i % 500
        ]
        lines += [line, apply_random_edits(line, len(line) // 5, rng)]
    pairs = [(i, i ^ 1) for i in range(len(lines))]
    lines_df = create_local_df(spark, enumerate(lines), "digest long, wording string")
    counts_sql = f"{line_dedup._bigram_counts_sql('wording')} AS counts"
    variants_df = lines_df.selectExpr(
        "struct(digest) AS variant", "wording", counts_sql
    )

    remaining_df = line_dedup._prune_by_lower_bounds(
        create_local_df(spark, pairs, "a long, b long"), variants_df, 0.8
    )

    assert sorted(remaining_df.collect()) == pairs


def test_lines_sharing_a_passage_skip_edit_distance(spark, monkeypatch):
    passage = generate_text("passage", 38)
    lines = [
        f"{generate_text(i, 20)} {passage} {generate_text(i + 0.5, 20)}"
        for i in range(40)
    ]
    lines.append(lines[-1].replace("an", "on"))
    expected = brute_force.deduplicate_lines(dict(enumerate(lines)))

    kept_ids, n_comparisons = dedup_and_count_comparisons(spark, monkeypatch, lines)

    assert (
        kept_ids
        == [doc_id for doc_id, text in expected.items() if text]
        == list(range(40))
    )
    assert n_comparisons < 100
