"""Rate cards: a forest's precomputed predictions for every combination of levels.

With a rate card, scoring is one hash lookup per row in the JVM, regardless of the number of trees.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.functions.values import literal_array
from ratewood.models.encoder import UNSEEN_SLOT, Encoder, slot_column
from ratewood.models.splitting import LEAF
from ratewood.models.walking import NODE_ARRAYS

MAX_CARD_CELLS = 500_000
TREES_PER_TASK = 1000

_BYTES_PER_COLUMN = 32


class _FeatureAxis(NamedTuple):
    """One feature's axis in a rate card: an index per level, plus a final one for unseen levels."""

    feature: str
    first_slot: int
    n_levels: int
    stride: int

    @property
    def place(self) -> str:
        return f"int(cell_no DIV {self.stride} % {self.n_levels + 1})"

    @property
    def share_of_cell_no(self) -> str:
        slot = slot_column(self.feature)
        index_expr = (
            f"if({slot} = {UNSEEN_SLOT}, {self.n_levels}, {slot} - {self.first_slot})"
        )
        return f"{self.stride}L * {index_expr}"


def _get_card_shape(encoder: Encoder) -> list[int]:
    return [count + 1 for count in encoder.level_counts.values()]


def _build_axes(encoder: Encoder) -> list[_FeatureAxis]:
    return [
        _FeatureAxis(
            name,
            encoder.first_slots[name],
            count,
            math.prod(_get_card_shape(encoder)[i + 1 :]),
        )
        for i, (name, count) in enumerate(encoder.level_counts.items())
    ]


def get_card_size(encoder: Encoder) -> int:
    return math.prod(_get_card_shape(encoder))


@dataclass(frozen=True)
class RateCard:
    """Lookup table from row-major ``cell_no`` to ``prediction``, at most `MAX_CARD_CELLS` rows."""

    encoder: Encoder
    rates: DataFrame

    @classmethod
    def of_trees(cls, encoder: Encoder, trees: DataFrame, n_trees: int) -> "RateCard":
        # Sum the trees in order so that a reloaded forest matches the original bit for bit.
        sorted_df = trees.coalesce(n_trees // TREES_PER_TASK + 1).sortWithinPartitions(
            "tree_no"
        )
        totals = sorted_df.select(*NODE_ARRAYS).mapInArrow(
            partial(_sum_leaf_rates, _get_card_shape(encoder)),
            "cell_no long, total double",
        )
        mean = F.expr(f"sum(total) / {n_trees} AS prediction")
        return cls(encoder, totals.groupBy("cell_no").agg(mean))

    def look_up(self, encoded_df: DataFrame, name: str) -> DataFrame:
        """Add the rate of each encoded row, treating unseen levels as all-zero one-hot vectors."""
        cell_no = " + ".join(
            axis.share_of_cell_no for axis in _build_axes(self.encoder)
        )
        card_df = F.broadcast(self.rates.toDF("_cell_no", name))
        return encoded_df.join(card_df, F.expr(f"{cell_no} = _cell_no"), "left").drop(
            "_cell_no"
        )

    def tariff(self) -> DataFrame:
        """Return the known cells keyed by level strings, so rows can be joined without encoding."""
        axes = _build_axes(self.encoder)
        levels = self.encoder.levels
        level_cols = [
            literal_array(levels[axis.feature], "string")[F.expr(axis.place)].alias(
                axis.feature
            )
            for axis in axes
        ]
        is_known = " AND ".join(f"{axis.place} < {axis.n_levels}" for axis in axes)
        return self.rates.filter(is_known).select(*level_cols, "prediction")

    @property
    def tariff_bytes(self) -> float:
        """Estimated size of the `tariff`; infinite if the vocabulary is too large to inline."""
        if not self.encoder.is_listed:
            return math.inf
        mean_lengths = [
            sum(len(level.encode()) for level in levels if level) / max(len(levels), 1)
            for levels in self.encoder.levels.values()
        ]
        row_bytes = sum(mean_lengths) + _BYTES_PER_COLUMN * (len(mean_lengths) + 1)
        return math.prod(self.encoder.level_counts.values()) * row_bytes


def _sum_leaf_rates(
    shape: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the leaf rates of the given trees for every cell of a rate card.

    Cells are not traversed individually. A node's off branch fills the node's entire region of the
    card, and its on branch then overwrites one level's slice, so the cost is about one write per
    leaf.
    """
    slot_coords = [
        (axis, index) for axis, size in enumerate(shape) for index in range(size - 1)
    ]
    all_levels = slice(None)
    total = np.zeros(shape)
    leaf_rates = np.empty(shape)
    for batch in batches:
        for tree in zip(*batch.columns, strict=True):
            slots, off, on, rates = (array.values.to_numpy().tolist() for array in tree)
            stack = [(0, (all_levels,) * len(shape))]
            while stack:
                node, region = stack.pop()
                while slots[node] != LEAF:
                    axis, index = slot_coords[slots[node]]
                    if region[axis] in (all_levels, index):
                        stack.append(
                            (on[node], (*region[:axis], index, *region[axis + 1 :]))
                        )
                    node = off[node]
                leaf_rates[region] = rates[node]
            total += leaf_rates
    yield pa.record_batch({"cell_no": np.arange(total.size), "total": total.ravel()})
