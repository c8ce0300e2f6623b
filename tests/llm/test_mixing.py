from collections import Counter

import pytest

from ratewood.llm import queries
from ratewood.llm.mixing import cycled_weights, mix_sources, named_weights
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    count_shuffles_with_column,
)

SOURCE_WEIGHTS = {"web": 3, "books": 2, None: 1}


@pytest.fixture(scope="module")
def docs(spark):
    texts = [generate_text(i, i % 37) for i in range(600)]
    return documents(spark, texts, source=["web", "books", None, "web", "spam"] * 120)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, named_weights(SOURCE_WEIGHTS), block_words=10)


def test_every_prefix_approximates_source_weights(mix):
    pieces = mix.pieces.join(mix.rows, "row_no").collect()
    blocks = brute_force.group_rows(
        pieces, lambda piece: piece.slot, lambda piece: piece.offset
    )
    block_counts, n_partial_blocks = Counter(), 0
    for n_blocks, block in enumerate(blocks.values(), 1):
        (source,) = {piece.source for piece in block}
        ends = [piece.offset + piece.length for piece in block]
        assert [piece.offset for piece in block] == [0, *ends[:-1]]
        n_partial_blocks += ends[-1] != 10
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - n_blocks * SOURCE_WEIGHTS[name] / 6) < 6
            for name in SOURCE_WEIGHTS
        )
    assert (
        n_partial_blocks <= len(SOURCE_WEIGHTS)
        and block_counts.keys() == SOURCE_WEIGHTS.keys()
    )


def test_documents_are_read_in_order_once_per_epoch(mix):
    pieces = mix.pieces.collect()
    by_doc_epoch = brute_force.group_rows(
        pieces, lambda p: (p.doc_id, p.epoch), lambda p: p.slot
    )
    for (doc_id, epoch), doc_pieces in by_doc_epoch.items():
        assert [piece.start for piece in doc_pieces] == [
            0,
            *(p.start + p.length for p in doc_pieces[:-1]),
        ]
        assert (
            not epoch
            or sum(piece.length for piece in by_doc_epoch[doc_id, 0]) == doc_id % 37
        )


def test_whole_document_counts_match_usage(docs, mix):
    usage = mix.usage().filter("size > 0").collect()
    expected = Counter(
        {row.doc.doc_id: int(row.taken / row.size + 0.5) for row in usage}
    )
    mixed_df = mix.documents()
    mixed_rows = mixed_df.collect()
    assert Counter(row.doc_id for row in mixed_rows) == expected
    assert set(mixed_rows) < set(docs.collect())
    assert count_shuffles_with_column(mixed_df, "row") == 0


def test_whole_documents_repeat_across_epochs(docs):
    mix = mix_sources(
        docs, named_weights(SOURCE_WEIGHTS), budget=1.9, max_epochs=3, seed=5
    )
    usage = mix.usage().filter("size > 0").collect()
    expected = Counter(
        {row.doc.doc_id: int(row.taken / row.size + 0.5) for row in usage}
    )
    assert Counter(row.doc_id for row in mix.documents().collect()) == expected
    assert set(expected.values()) == {0, 1, 2, 3}


def test_mix_depends_on_seed_but_not_on_partitioning(docs, mix):
    def collect_pieces(df, seed):
        pieces_df = mix_sources(
            df, named_weights(SOURCE_WEIGHTS), block_words=10, seed=seed
        ).pieces
        return set(pieces_df.drop("row_no").collect())

    assert (
        collect_pieces(docs.repartition(3), 0)
        == set(mix.pieces.drop("row_no").collect())
        != collect_pieces(docs, 1)
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = documents(
        spark, ["a b", "a b", None], doc_id=[1, 1, None], source=["x", "x", "y"]
    )
    usage_df = mix_sources(docs, cycled_weights(1), budget=9, max_epochs=3).usage()
    assert sorted(usage_df.select("target", "taken").collect()) == [
        (0, 0),
        (12, 6),
        (12, 6),
    ]


def test_query_meets_capped_targets(spark, corpus, corpus_rows):
    actual = collect_by_id(queries.source_mix(spark, corpus))
    sizes = Counter()
    sampled_words = Counter()
    for doc_id, row in corpus_rows.items():
        assert (
            actual[doc_id].taken
            <= 2 * actual[doc_id].size
            == 2 * len(brute_force.split_words(row["text"]))
        )
        sizes[row["source"]] += actual[doc_id].size
        sampled_words[row["source"]] += actual[doc_id].taken
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = brute_force.compute_source_targets(sizes, weights, 1.5, 2)
    assert any(targets[source] == 2 * sizes[source] for source in sizes)
    for row in actual.values():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert sampled_words == pytest.approx(targets, abs=0.5)
