"""Depth-limited blockwise suffix sorting with a difference cover (Karkkainen, 2007).

A difference cover modulo ``period`` is a set of residues such that any two positions can be shifted
into it by a common offset less than ``period``. Only the suffixes at cover positions are ranked up
front. Two suffixes that share their first ``period`` bytes can then be compared with two rank
lookups, regardless of the length of their common prefix. Blocks of suffixes can therefore be sorted
one at a time, without holding a full suffix array or a rank for every suffix in memory.
"""

from collections.abc import Iterator

import numpy as np

# Minimal difference covers, keyed by period.
DIFFERENCE_COVERS = {8: (0, 1, 2, 4), 64: (0, 1, 2, 5, 14, 16, 34, 42, 59)}
MIN_DEPTH = 2 * min(DIFFERENCE_COVERS)

_WORD_BYTES = 8
_BLOCK_SUFFIXES = 1 << 15
_SAMPLES_PER_BLOCK = 32


class _EquivalenceClasses:
    """Partially sorted suffixes, grouped into classes that have compared equal so far."""

    def __init__(self, suffixes: np.ndarray, is_class_start: np.ndarray | None = None):
        self.suffixes = suffixes
        self.opens = (
            np.arange(len(suffixes)) == 0 if is_class_start is None else is_class_start
        )

    @property
    def numbers(self) -> np.ndarray:
        return np.cumsum(self.opens) - 1

    @property
    def tied(self) -> np.ndarray:
        return ~(self.opens & np.r_[self.opens[1:], True])

    def refine(self, keys: np.ndarray) -> None:
        """Sort each class by ``keys`` and split it where they differ. Reorders ``keys`` too."""
        splits = (keys[1:] != keys[:-1]) & ~self.opens[1:]
        if not splits.any():
            return
        class_ids = self.numbers
        needs_sort = np.zeros(class_ids[-1] + 1, bool)
        needs_sort[class_ids[1:][splits]] = True
        indices = np.flatnonzero(needs_sort[class_ids])
        sorted_indices = indices[np.lexsort((keys[indices], class_ids[indices]))]
        self.suffixes[indices], keys[indices] = (
            self.suffixes[sorted_indices],
            keys[sorted_indices],
        )
        self.opens[1:] |= keys[1:] != keys[:-1]


class SuffixSorter:
    """Sorts the suffixes of a text by their first ``depth`` bytes."""

    def __init__(self, text: np.ndarray, depth: int):
        self._depth = depth
        self._period = period = max(
            size for size in DIFFERENCE_COVERS if 2 * size <= depth
        )
        self._ranked_bytes = (depth // period - 1) * period

        n_periods = len(text) // period + 1
        padded = np.zeros((n_periods + 1) * period + _WORD_BYTES, np.uint8)
        padded[: len(text)] = text
        self._words = np.ndarray(
            len(padded) - _WORD_BYTES + 1, ">u8", padded, strides=1
        )

        cover = np.array(DIFFERENCE_COVERS[period])
        residues = np.arange(period)
        in_cover = np.isin((residues[:, None] + residues) % period, cover)
        self._offsets = (in_cover[:, None] & in_cover).argmax(axis=2)
        self._cover_size = len(cover)
        self._place_in_cover = np.searchsorted(cover, residues)
        self._ranks = self._rank_sample(
            (np.arange(n_periods)[:, None] * period + cover).ravel()
        )

    def blocks(self, suffixes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array in blocks, each with a mask of suffixes equal to a neighbour.

        Each of ``suffixes`` must start at least ``depth`` bytes before the end of the text.
        """
        return ((block.suffixes, block.tied) for block in self.classes(suffixes))

    def classes(self, suffixes: np.ndarray) -> Iterator[_EquivalenceClasses]:
        """Yield the same blocks as `blocks`, each as equivalence classes of equal suffixes."""
        prefixes = self._word_at(suffixes)
        sample = np.sort(prefixes[:: _BLOCK_SUFFIXES // _SAMPLES_PER_BLOCK])
        block_ids = np.searchsorted(
            sample[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK], prefixes
        )
        for block_id in np.flatnonzero(np.bincount(block_ids)):
            block = self._sort_by_first_period(suffixes[block_ids == block_id])
            self._settle_ties(block)
            yield block

    def _word_at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)

    def _sample_no(self, positions: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(positions, self._period)
        return periods * self._cover_size + self._place_in_cover[residues]

    def _sort_by_first_period(self, suffixes: np.ndarray) -> _EquivalenceClasses:
        classes = _EquivalenceClasses(suffixes)
        for offset in range(0, self._period, _WORD_BYTES):
            classes.refine(self._word_at(classes.suffixes + offset))
        return classes

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the cover's suffixes by prefix doubling; whole-period shifts stay in the cover."""
        classes = self._sort_by_first_period(sample)
        prefix_len = self._period
        ranks = np.full(len(sample) + self._depth, -1, np.int32)
        while True:
            sample_indices = self._sample_no(classes.suffixes)
            ranks[sample_indices] = classes.numbers
            step = min(prefix_len, self._ranked_bytes - prefix_len)
            if not step:
                return ranks
            classes.refine(
                ranks[sample_indices + step // self._period * self._cover_size]
            )
            prefix_len += step

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first period, returning -1, 0 or 1 each."""
        offsets = self._offsets[left % self._period, right % self._period]
        ranks = [self._ranks[self._sample_no(side + offsets)] for side in (left, right)]
        signs = np.sign(ranks[0] - ranks[1])
        # Ranks cover less than the depth so that no offset reads past it; compare the rest directly.
        for offset in range(self._ranked_bytes, self._depth, _WORD_BYTES):
            offset = min(offset, self._depth - _WORD_BYTES)
            tied = np.flatnonzero(signs == 0)
            a = self._word_at(left[tied] + offset)
            b = self._word_at(right[tied] + offset)
            signs[tied] = (a > b).astype(np.int32) - (a < b)
        return signs

    def _settle_ties(self, block: _EquivalenceClasses) -> None:
        """Three-way quicksort all tied classes at once, pivoting on the middle suffix of each."""
        indices = np.flatnonzero(block.tied)
        while len(indices):
            ties = _EquivalenceClasses(block.suffixes[indices], block.opens[indices])
            bounds = np.flatnonzero(np.r_[ties.opens, True])
            pivots = np.repeat(
                ties.suffixes[(bounds[:-1] + bounds[1:]) // 2], np.diff(bounds)
            )
            non_pivots = np.flatnonzero(ties.suffixes != pivots)
            signs = np.zeros(len(indices), np.int32)
            signs[non_pivots] = self._compare(
                ties.suffixes[non_pivots], pivots[non_pivots]
            )
            ties.refine(signs)
            block.suffixes[indices], block.opens[indices] = ties.suffixes, ties.opens
            indices = indices[ties.tied & (signs != 0)]
