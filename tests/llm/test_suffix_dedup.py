import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewood.llm import queries, suffix_dedup, suffix_sorting
from ratewood.llm.suffix_dedup import remove_repeated_passages
from ratewood.llm.suffix_sorting import DIFFERENCE_COVERS, SuffixSorter
from tests.llm import brute_force
from tests.llm.support import collect_by_id, documents, generate_text


def assert_matches_brute_force(spark, texts, window, **options):
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, texts), window, **options)
    )
    for doc_id, (spans, remaining_bytes) in enumerate(
        brute_force.remove_repeated_spans(texts, window)
    ):
        assert (
            [tuple(span) for span in actual[doc_id].spans],
            actual[doc_id].kept,
        ) == (spans, remaining_bytes)


def assert_sorted_with_ties(text, depth):
    suffixes = np.arange(len(text) - depth + 1)
    blocks = list(SuffixSorter(np.frombuffer(text, np.uint8), depth).blocks(suffixes))
    order, is_tied = map(np.concatenate, zip(*blocks))
    windows = [text[offset : offset + depth] for offset in order]
    assert sorted(order) == list(suffixes)
    assert windows == sorted(windows)
    neighbors = zip([None, *windows], windows, [*windows[1:], None])
    assert list(is_tied) == [
        current in (previous, following) for previous, current, following in neighbors
    ]
    return len(blocks)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a" * 37, b"ab" * 50, b"\0" * 130]),
        max_size=25,
    ),
    st.sampled_from([16, 21, 127, 128, 400]),
)
@settings(deadline=None, max_examples=60)
def test_sorts_suffixes_with_long_common_prefixes(parts, depth):
    assert_sorted_with_ties(b"".join(parts).ljust(depth, b"a"), depth)


def test_suffixes_are_sorted_across_blocks(monkeypatch):
    monkeypatch.setattr(suffix_sorting, "_BLOCK_SUFFIXES", 256)
    text = f"{generate_text(1, 100)} {generate_text(2, 200)} {generate_text(1, 100)}".encode()
    assert assert_sorted_with_ties(text, 400) > 4


def test_removes_window_length_repeats_and_keeps_shorter_ones(spark):
    long_text = generate_text(1, 90)[:400]
    short_text = generate_text(2, 90)[:399]
    split_text = generate_text(3, 90)[:400]
    texts = [
        *(f"<{long_text}>", f"[{long_text}]", f"<{short_text}>", f"[{short_text}]"),
        *(split_text, split_text[:200], split_text[200:]),
        *(
            f"{generate_text(4, 80)} | {generate_text(4, 80)}",
            "x" * 400,
            "y" * 401,
            "é" * 300 + "è",
            None,
            "",
        ),
        f"{generate_text(5, 30_000)} {long_text} {generate_text(6, 100)}",
        "ab" * 100_000,
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_skewed_buckets_are_split_down_to_single_windows(spark):
    passage = generate_text(0, 12)
    texts = [
        f"{generate_text(i, 5)} {passage} {generate_text(-i - 0.5, 5)}"
        for i in range(1, 150)
    ]
    assert_matches_brute_force(
        spark, [*texts, *[generate_text(999, 30)] * 40], 32, bucket_bytes=64
    )


def test_skewed_bucket_of_periodic_text_is_not_split_at_every_byte(spark, monkeypatch):
    # The periodic texts are synthetic test data.
    texts = [
        f"{generate_text(i, 3)} {'erat ' * (300 + i)}{generate_text(i + 0.5, 3)}"
        for i in range(40)
    ]
    run_counts = []
    original_slices = suffix_dedup._slices

    def spy_slices(pieces_df, runs_df):
        run_counts.append(runs_df.count())
        return original_slices(pieces_df, runs_df)

    monkeypatch.setattr(suffix_dedup, "_slices", spy_slices)
    assert_matches_brute_force(spark, texts, 400, bucket_bytes=20_000)
    assert sum(run_counts) < 1000


def test_query_reports_digests_of_deduplicated_text(spark, corpus, corpus_rows):
    actual = collect_by_id(queries.repeated_passages(spark, corpus))
    texts = [row["text"] for row in corpus_rows.values()]
    expected = brute_force.remove_repeated_spans(texts, 400)
    assert actual.keys() == corpus_rows.keys()
    for doc_id, text, (spans, remaining_bytes) in zip(corpus_rows, texts, expected):
        n_bytes = len(text.encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        assert actual[doc_id][1:] == (
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            digest,
        )
