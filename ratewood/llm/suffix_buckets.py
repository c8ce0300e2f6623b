"""Per-partition steps of passage deduplication: assign suffixes to buckets and sort each bucket.

The *anchor* of a suffix is its minimizer: the smallest hash among the fixed-length substrings in
its first ``window`` bytes. Suffixes that share those bytes have the same anchor, so all occurrences
of a repeat fall in one bucket. Consecutive suffixes usually share an anchor too, and such a *run*
is shuffled as a single slice of text.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from ratewood.llm.arrays import (
    chunks,
    get_bytes_and_offsets,
    concat_ranges,
    find_run_boundaries,
)
from ratewood.llm.suffix_sorting import SuffixSorter

_SCAN_CHUNK_BYTES = 1 << 16
_SORT_BYTES = 1 << 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class _AnchorFinder:
    """Computes the anchors of a byte range using a polynomial rolling hash modulo 2**64."""

    def __init__(self, window: int, anchor_bytes: int):
        size = _SCAN_CHUNK_BYTES + window
        self._length = anchor_bytes
        self._choices = window - anchor_bytes + 1
        self._powers = np.cumprod(np.full(size, _HASH_MULTIPLIER, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
        )
        self._inverses *= np.uint64(_HASH_MULTIPLIER)
        self._places = np.arange(size, dtype=np.uint64)
        self._place_bits = np.uint64((1 << size.bit_length()) - 1)

    def changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix offsets at which the anchor position changes, and their anchors."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self._length :] - prefix_sums[: -self._length]
        hashes *= self._inverses[: len(hashes)]
        minimizers = hashes & ~self._place_bits | self._places[: len(hashes)]
        width = 1
        while step := min(width, self._choices - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        starts = find_run_boundaries(minimizers)[:-1]
        return starts, hashes[minimizers[starts] & self._place_bits].view(np.int64)


def find_runs(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split the ``data`` of each ``piece`` into runs that cover every window exactly once.

    ``uses`` counts the positions in a run at which its anchor is selected; periodic text has
    more than one.
    """
    finder = _AnchorFinder(window, anchor_bytes)
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["data"])
        for low in range(0, len(data) - window + 1, _SCAN_CHUNK_BYTES):
            high = min(low + _SCAN_CHUNK_BYTES, len(data) - window + 1)
            change_offsets, anchors = finder.changes(data[low : high + window - 1])
            starts = np.union1d(
                low + change_offsets, offsets[slice(*offsets.searchsorted([low, high]))]
            )
            rows = offsets.searchsorted(starts, "right") - 1
            stops = np.minimum(np.r_[starts[1:], high], offsets[rows + 1] - window + 1)
            is_nonempty = starts < stops
            if not is_nonempty.any():
                continue
            starts = starts[is_nonempty]
            rows = rows[is_nonempty]
            stops = stops[is_nonempty]
            anchors = anchors[change_offsets.searchsorted(starts - low, "right") - 1]
            bounds = np.union1d(find_run_boundaries(rows), find_run_boundaries(anchors))
            first_indices = bounds[:-1]
            last_indices = bounds[1:] - 1
            yield pa.record_batch(
                {
                    "piece": batch["piece"].take(rows[first_indices]),
                    "offset": starts[first_indices] - offsets[rows[first_indices]],
                    "n_bytes": stops[last_indices] - starts[first_indices] + window - 1,
                    "anchor": anchors[first_indices],
                    "uses": np.diff(bounds),
                }
            )


def _regroup_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch slices that are sorted by anchor so that no anchor is split across tables."""
    pending = []
    for chunk in chunks(batches, "data", _SORT_BYTES):
        anchors = chunk["anchor"].to_numpy()
        last_group_start = find_run_boundaries(anchors)[-2]
        if last_group_start or (
            pending and pending[-1]["anchor"][0].as_py() != anchors[0]
        ):
            yield pa.Table.from_batches([*pending, chunk.slice(0, last_group_start)])
            pending = []
        pending.append(chunk.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)


def find_repeats(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of each bucket and yield the spans covered by repeated windows.

    Identical slices are deduplicated before sorting, and all their windows count as repeated.
    """
    for bucket in _regroup_by_anchor(batches):
        slices = bucket["data"].combine_chunks().dictionary_encode()
        slice_ids = slices.indices.to_numpy()
        text, offsets = get_bytes_and_offsets(slices.dictionary)
        n_suffixes = np.maximum(np.diff(offsets) - window + 1, 0)
        suffixes = concat_ranges(offsets[:-1], n_suffixes)

        is_repeated = np.zeros(len(text), bool)
        is_repeated[suffixes] = np.repeat(np.bincount(slice_ids) > 1, n_suffixes)
        for block, equals_neighbour in SuffixSorter(text, window).blocks(suffixes):
            is_repeated[block[equals_neighbour]] = True

        starts, stops = _find_covered_spans(is_repeated, window)
        span_offsets = starts.searchsorted(offsets)
        n_spans = np.diff(span_offsets)[slice_ids]
        span_indices = concat_ranges(span_offsets[slice_ids], n_spans)
        rows = np.repeat(np.arange(len(slice_ids)), n_spans)
        yield pa.record_batch(
            {
                "piece": bucket["piece"].combine_chunks().take(rows),
                "offset": starts[span_indices] - offsets[slice_ids[rows]],
                "n_bytes": stops[span_indices] - starts[span_indices],
            }
        )


def thin_out(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate windows within each chunk of slices, which may hold only part of a bucket.

    Spans with null ``data`` are covered by repeated windows. Spans with ``data`` contain each
    distinct window once, and only these still need comparing with the rest of the bucket.
    """
    for chunk in chunks(batches, "data", _SORT_BYTES):
        text, offsets = get_bytes_and_offsets(chunk["data"])
        suffixes = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
        )
        is_repeated, is_first = np.zeros((2, len(text)), bool)
        for block in SuffixSorter(text, window).classes(suffixes):
            is_repeated[block.suffixes[block.tied]] = True
            is_first[
                np.minimum.reduceat(block.suffixes, np.flatnonzero(block.opens))
            ] = True

        for mask in is_repeated, is_first:
            starts, stops = _find_covered_spans(mask, window)
            rows = offsets.searchsorted(starts, "right") - 1
            data = (text[start:stop].tobytes() for start, stop in zip(starts, stops))
            yield pa.record_batch(
                {
                    "piece": chunk["piece"].take(rows),
                    "offset": starts - offsets[rows],
                    "n_bytes": stops - starts,
                    "data": pa.array(
                        data if mask is is_first else [None] * len(rows), "binary"
                    ),
                }
            )


def _find_covered_spans(mask: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of each run of windows flagged in ``mask``."""
    starts, stops = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
    return starts, stops + window - 1
