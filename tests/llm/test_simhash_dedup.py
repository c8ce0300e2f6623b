import random
from itertools import combinations
from math import comb

import pyarrow as pa
import pytest

from ratewood.llm import components, queries, simhash_dedup
from ratewood.llm.components import connected_components
from ratewood.llm.simhash_dedup import drop_near_copies, fingerprint, moves_to_anchors
from ratewood.workspace import create_local_df, staging
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    make_fingerprint_clusters,
    documents,
    generate_text,
    count_shuffles_with_column,
)


@pytest.mark.parametrize(
    "text",
    ["", " \t", "One", "A b\x0bC", "É a\xa0b c d e", generate_text(1, 40_000)],
    ids=len,
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode(), 4) % (
        1 << 64
    ) == brute_force.document_fingerprint(text)


def test_anchors_form_a_perfect_code():
    assert all(len(moves) == 1 for moves in moves_to_anchors(1))
    assert sum(map(len, moves_to_anchors(3))) == sum(comb(31, n) for n in range(4))


@pytest.mark.parametrize(
    ("max_distance", "homes_per_slice"), [(1, 1000), (4, 1000), (5, 10)]
)
def test_anchor_search_finds_all_near_duplicate_pairs(
    spark, monkeypatch, max_distance, homes_per_slice
):
    monkeypatch.setattr(simhash_dedup, "_HOMES_PER_SLICE", homes_per_slice)
    fingerprints_df, fingerprints = make_fingerprint_clusters(spark)
    expected = {
        tuple(sorted(pair))
        for pair in brute_force.find_near_duplicate_pairs(fingerprints, max_distance)
    }
    assert (
        set(simhash_dedup.near_fingerprints(fingerprints_df, max_distance).collect())
        == expected
    )


def test_task_reduces_edges_to_one_per_node_and_preserves_components():
    rng = random.Random(0)
    edges = [
        *combinations(range(-40, 0), 2),
        *(rng.sample(range(500), 2) for _ in range(400)),
    ]
    batches = pa.table(list(zip(*edges)), ["a", "b"]).to_batches(100)
    spanning_edges = pa.Table.from_batches(
        simhash_dedup.spanning_links(batches)
    ).to_pylist()
    expected = brute_force.components(range(-40, 500), edges)
    assert spanning_edges == [
        {"a": root, "b": node} for node, root in expected.items() if node != root
    ]


def test_connected_components_on_chain_star_and_random_graph(spark, monkeypatch):
    monkeypatch.setattr(components, "ROWS_PER_SLICE", 390)
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(100)] + [
        (999, node) for node in range(800, 999)
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(100)]
    expected = brute_force.components(range(1000), edges)
    with staging(spark) as materialize:
        roots = connected_components(
            create_local_df(spark, edges, "a long, b long"), materialize
        ).collect()
    assert sorted(roots) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    text = generate_text(1, 3000)
    texts = [text, f"{text} more", text.upper(), text, generate_text(2, 50), None, " "]
    deduplicated_df = drop_near_copies(
        documents(spark, texts, doc_id=[3, 9, None, 3, 5, 7, 6])
    )
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (3, text),
        (5, texts[4]),
        (6, " "),
    ]
    assert count_shuffles_with_column(deduplicated_df.select("*"), "(row|first)") == 1


def test_query_matches_all_pairs_comparison(spark, corpus, corpus_rows):
    fingerprints = {
        doc_id: brute_force.document_fingerprint(row["text"])
        for doc_id, row in corpus_rows.items()
    }
    roots = brute_force.components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 4)
    )
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    }
    assert collect_by_id(queries.near_copies(spark, corpus)) == expected
