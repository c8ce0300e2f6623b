import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratewood.llm import packing, queries, tokens
from ratewood.llm.packing import DeficitRoundRobin, assemble_sequences, pack_documents
from ratewood.llm.tokens import BatchTokenizer
from tests.llm import brute_force
from tests.llm.support import documents, generate_text

WORD_BPE_PATH = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)
BYTE_BPE_PATH = WORD_BPE_PATH.with_name("byte_bpe_50k.json")

EDGE_CASE_STRINGS = [
    *" \n\x0b\x1c\xa0.,!'sßÿÉİΣJ̌7",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
    "Word",
]


@pytest.fixture(
    scope="module", params=[WORD_BPE_PATH, BYTE_BPE_PATH], ids=lambda path: path.stem
)
def both_tokenizers(request):
    batch_tokenizer = BatchTokenizer(request.param.read_text("utf-8"), end_id=1)
    assert batch_tokenizer.by_word == (request.param == WORD_BPE_PATH)
    return batch_tokenizer, Tokenizer.from_file(str(request.param))


def ids_of(row):
    return list(np.frombuffer(row.ids, "<u4"))


def collect_in_output_order(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=200)
def test_batch_encoding_matches_per_text_encoding(both_tokenizers, texts):
    batch_tokenizer, reference_tokenizer = both_tokenizers
    ids, offsets = batch_tokenizer.encode(pa.array(texts))
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert [list(text_ids) for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_encodes_words_beyond_cache_capacity(monkeypatch):
    monkeypatch.setattr(tokens, "_STEMS_REMEMBERED", 150)
    batch_tokenizer = BatchTokenizer(WORD_BPE_PATH.read_text("utf-8"), end_id=1)
    reference_tokenizer = Tokenizer.from_file(str(WORD_BPE_PATH))
    for text in (
        generate_text(1, 100),
        generate_text(2, 100),
        f"{generate_text(2, 100)} {generate_text(1, 100)}.",
        "",
    ):
        ids, _ = batch_tokenizer.encode(pa.array([text]))
        assert list(ids) == [
            *reference_tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_sharded_packing_matches_sequential_round_robin(spark, monkeypatch):
    sources = ["big"] * 40 + [None] * 15 + ["rare"] * 2
    docs = documents(
        spark, [generate_text(i, i % 9 * 4) for i in range(57)], source=sources
    )
    weights = {"big": 3.0, None: 4.1, "rare": 0.05}

    pieces = collect_in_output_order(
        pack_documents(docs, WORD_BPE_PATH, 1, window=32, weights=weights)
    )

    schedule = [piece.queue for piece in pieces for _ in range(piece.length)]
    lengths = [schedule.count(queue) for queue in range(3)]
    quanta = DeficitRoundRobin(lengths, list(weights.values()), 32).quanta
    assert schedule == brute_force.deficit_round_robin(
        lengths, quanta, packing.CREDIT_PER_TOKEN
    )
    monkeypatch.setattr(packing, "_SHARD_TOKENS", len(schedule) // 13)
    sharded_df = pack_documents(
        docs.repartition(2), WORD_BPE_PATH, 1, window=32, weights=weights
    )
    assert collect_in_output_order(sharded_df) == pieces


def test_many_sources_get_proportional_share_of_every_window(spark):
    sizes = [10 * (i % 3 + 1) for i in range(201)]
    texts = ["a " * (size - 1) for size in sizes]
    sources = [None, *map(str, range(200))]
    pieces_df = pack_documents(
        documents(spark, texts, source=sources), WORD_BPE_PATH, 1, window=804
    )
    windows = [Counter() for _ in range(5)]
    for piece in pieces_df.collect():
        windows[piece.sequence_id][piece.doc_id] += piece.length
    assert windows == [{doc_id: size // 5 for doc_id, size in enumerate(sizes)}] * 5


def test_small_sources_share_a_queue_and_duplicate_rows_are_all_packed(spark):
    texts = ["a b c", "a b c", "d", None]
    sources = ["x", "x", "y", "z"]
    docs = documents(spark, texts, doc_id=[1, 1, None, 2], source=sources)
    pieces = pack_documents(
        docs, WORD_BPE_PATH, 70_000, window=4, max_queues=2
    ).collect()
    by_document = brute_force.group_rows(
        pieces, lambda p: (p.queue, p.doc_place), lambda p: p.start
    )
    reassembled = [
        (doc_pieces[0].queue, sum(map(ids_of, doc_pieces), []))
        for doc_pieces in by_document.values()
    ]
    assert sorted((queue, len(ids)) for queue, ids in reassembled) == [
        (0, 4),
        (0, 4),
        (1, 1),
        (1, 2),
    ]
    assert {ids[-1] for _, ids in reassembled} == {70_000}


@pytest.mark.parametrize(("n_words", "last"), [(11, 4), (10, 8)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, n_words, last):
    pieces_df = pack_documents(
        documents(spark, ["a " * n_words]), WORD_BPE_PATH, 1, window=8
    )
    first, second = map(
        ids_of, assemble_sequences(pieces_df, 8, 7).orderBy("sequence_id").collect()
    )
    assert first + second == ([first[0]] * n_words + [1] + [7] * 8)[: 8 + last]


def test_query_packs_every_token_once_with_consistent_source_mix(
    spark, corpus, corpus_rows
):
    pieces, tokenizer = queries.packed_pieces(spark, corpus), Tokenizer.from_file(
        str(WORD_BPE_PATH)
    )
    pieces, tokens_by_source, position = collect_in_output_order(pieces), Counter(), 0
    by_document = brute_force.group_rows(pieces, lambda p: p.doc_id, lambda p: p.start)
    for doc_id, row in corpus_rows.items():
        ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        start = 0
        for piece in by_document[doc_id]:
            crc = zlib.crc32(np.array(ids[start : start + piece.length], "<u4"))
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (
                start,
                crc,
                len(ids),
            )
            start += piece.length
        assert start == len(ids)
        tokens_by_source[row["source"]] += start

    windows = [Counter() for _ in range(pieces[-1].sequence_id + 1)]
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        position += piece.length
        windows[piece.sequence_id][corpus_rows[piece.doc_id]["source"]] += piece.length
    shares = {
        source: 2048 * total / position for source, total in tokens_by_source.items()
    }
    for window in windows[:-1]:
        assert window.total() == 2048 and window == pytest.approx(
            shares, abs=len(shares)
        )
