"""Histogram-based split finding, as NumPy operations used by the Spark tree training jobs.

With label ``claims / exposure`` and weight ``exposure``, a split reduces the weighted squared error
by ``W_on * W_off / W * (rate_on - rate_off)^2``. Sums of exposure and claims by node and slot are
therefore sufficient statistics for training, and they can be merged across tasks.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ratewood.models.batches import find_run_starts

MIN_GAIN = 1e-9
TIE_TOLERANCE = 1e-9
LEAF = -1


class SlotLayout(NamedTuple):
    """Slot offsets per feature. Categorical features come first; the rest use ordered bins."""

    slot_columns: Sequence[str]
    first_slots: np.ndarray
    width: int
    n_categorical: int

    def feature_of(self, slots: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_slots, slots, side="right") - 1

    def sets(
        self, row_slots: np.ndarray, split_slots: np.ndarray, feature: np.ndarray
    ) -> np.ndarray:
        """Return whether each row's slot activates its split slot.

        Categorical slots must match exactly. An ordered bin also activates all lower bins.
        """
        if self.n_categorical == len(self.first_slots):
            return row_slots == split_slots
        return (row_slots == split_slots) | (
            (feature >= self.n_categorical) & (row_slots > split_slots)
        )


class Points(NamedTuple):
    """The cells sampled for one tree that have not yet reached a leaf.

    Attributes:
        cell: Column index into the (features, cells) slot array shared by all trees.
        node: Index of the cell's node within the tree's current level.
    """

    cell: np.ndarray
    node: np.ndarray
    exposure: np.ndarray
    claims: np.ndarray

    @classmethod
    def at_root(cls, exposure: np.ndarray, claims: np.ndarray) -> "Points":
        sampled_cells = np.flatnonzero(exposure > 0)
        return cls(
            sampled_cells,
            np.zeros_like(sampled_cells),
            exposure.take(sampled_cells),
            claims.take(sampled_cells),
        )


class Histogram(NamedTuple):
    """Exposure and claim sums by ``key = node * width + slot``, sorted by ascending key."""

    key: np.ndarray
    exposure: np.ndarray
    claims: np.ndarray

    def plus(self, other: "Histogram") -> "Histogram":
        key, exposure, claims = map(np.concatenate, zip(self, other, strict=True))
        return sum_by_key(key[None], exposure, claims)


class TreeLevel(NamedTuple):
    """The nodes at one depth. The k-th node that splits has children 2k (off) and 2k + 1 (on)."""

    slot: np.ndarray
    rate: np.ndarray
    child_rates: np.ndarray


def build_histogram(points: Points, slots: np.ndarray, layout: SlotLayout) -> Histogram:
    keys = slots.take(points.cell, axis=1)
    keys += points.node * layout.width
    return sum_by_key(keys, points.exposure, points.claims)


def sum_by_key(keys: np.ndarray, exposure: np.ndarray, claims: np.ndarray) -> Histogram:
    """Sum exposure and claims by key. The n-th values count towards every key in ``keys[:, n]``."""
    is_sparse = keys.max() > 8 * keys.size
    unique_keys, bins = (
        np.unique(keys, return_inverse=True) if is_sparse else (None, keys)
    )
    bins = bins.reshape(keys.shape)
    claim_indices = np.flatnonzero(claims > 0)
    exposure_sums = np.bincount(bins.ravel(), np.tile(exposure, len(keys)))
    claim_bins = bins.take(claim_indices, axis=1).ravel()
    claim_sums = np.bincount(
        claim_bins, np.tile(claims[claim_indices], len(keys)), exposure_sums.size
    )
    nonempty_bins = np.flatnonzero(exposure_sums > 0)
    nonempty_keys = unique_keys[nonempty_bins] if is_sparse else nonempty_bins
    return Histogram(
        nonempty_keys,
        exposure_sums[nonempty_bins],
        claim_sums[nonempty_bins].astype(float),
    )


def choose_splits(histogram: Histogram, layout: SlotLayout) -> TreeLevel:
    """Select each node's best split with gain above `MIN_GAIN`. Near ties go to the lowest slot."""
    node, slot = np.divmod(histogram.key, layout.width)
    (off_exposure, on_exposure), (off_claims, on_claims) = _compute_split_sums(
        histogram, node, slot, layout
    )
    exposure = off_exposure + on_exposure
    with np.errstate(all="ignore"):
        off_rate = off_claims / off_exposure
        on_rate = on_claims / on_exposure
        gain = off_exposure / exposure * on_exposure * (on_rate - off_rate) ** 2
    gain[np.isnan(gain)] = 0
    best_gain = np.maximum.reduceat(gain, find_run_starts(node))
    tied_indices = np.flatnonzero(gain >= best_gain[node] * (1 - TIE_TOLERANCE))
    best_indices = tied_indices[find_run_starts(node[tied_indices])]
    split_indices = best_indices[best_gain > MIN_GAIN]
    return TreeLevel(
        slot=np.where(best_gain > MIN_GAIN, slot[best_indices], LEAF),
        rate=(off_claims[best_indices] + on_claims[best_indices])
        / exposure[best_indices],
        child_rates=np.column_stack(
            (off_rate[split_indices], on_rate[split_indices])
        ).ravel(),
    )


def _compute_split_sums(
    histogram: Histogram, node: np.ndarray, slot: np.ndarray, layout: SlotLayout
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the (off, on) sums of exposure and of claims for a split at each histogram entry."""
    feature = layout.feature_of(slot)
    group_ids = node * len(layout.first_slots) + feature
    numeric_slices = []
    if layout.n_categorical < len(layout.first_slots):
        group_bounds = pairwise([*find_run_starts(group_ids), group_ids.size])
        numeric_slices = [
            slice(*bounds)
            for bounds in group_bounds
            if feature[bounds[0]] >= layout.n_categorical
        ]
    split_sums = []
    for values in (histogram.exposure, histogram.claims):
        # Subtracting a dominant level from the total would cause catastrophic cancellation.
        total = np.bincount(group_ids, values)[group_ids]
        is_dominant = values > total / 2
        off_sums = np.where(
            is_dominant,
            np.bincount(group_ids, values * ~is_dominant)[group_ids],
            total - values,
        )
        on_sums = values.copy()
        for group_slice in numeric_slices:
            off_sums[group_slice] = np.append(0, values[group_slice][:-1]).cumsum()
            on_sums[group_slice] = values[group_slice][::-1].cumsum()[::-1]
        split_sums.append((off_sums, on_sums))
    return split_sums


def route_to_children(
    points: Points, slots: np.ndarray, node_slots: np.ndarray, layout: SlotLayout
) -> Points:
    """Route points to their child nodes, dropping those that have reached a leaf."""
    is_split = node_slots != LEAF
    if not is_split.all():
        active_indices = np.flatnonzero(is_split.take(points.node))
        points = Points(*(values.take(active_indices) for values in points))
    feature = layout.feature_of(node_slots).take(points.node)
    row_slots = slots.take(feature * slots.shape[1] + points.cell)
    child = (2 * np.cumsum(is_split) - 2).take(points.node)
    child += layout.sets(row_slots, node_slots.take(points.node), feature)
    return points._replace(node=child)


def build_tree_arrays(levels: Sequence[TreeLevel]) -> dict[str, np.ndarray]:
    """Flatten a trained tree into breadth-first arrays matching the forest's tree table schema."""
    final_leaf_rates = levels[-1].child_rates
    slots = np.concatenate(
        [*(level.slot for level in levels), np.full(final_leaf_rates.size, LEAF)]
    )
    on_children = 2 * np.cumsum(slots != LEAF)
    return {
        "slots": slots.astype(np.int32),
        "off_children": np.where(slots == LEAF, LEAF, on_children - 1).astype(np.int32),
        "on_children": np.where(slots == LEAF, LEAF, on_children).astype(np.int32),
        "rates": np.concatenate([*(level.rate for level in levels), final_leaf_rates]),
    }
