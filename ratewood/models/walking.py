"""Executor-side forest inference: traverse every tree for a batch of encoded rows."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewood.models.batches import find_run_starts, stack_columns
from ratewood.models.splitting import LEAF, SlotLayout

# A tree is four arrays with one entry per node. Traversal starts at node 0 and follows the "on"
# child if the row sets the node's slot, otherwise the "off" child, until the slot is LEAF.
NODE_ARRAYS = ("slots", "off_children", "on_children", "rates")

_PAIRS_PER_CHUNK = 1 << 15


class Traversal(NamedTuple):
    """The decision paths of a batch of rows through a forest. Arrays have shape (rows, trees).

    Attributes:
        nodes: For each depth, the forest-wide index of the node reached after at most that many
            splits. Trees are ordered by tree number.
    """

    rows: pa.Table
    nodes: list[np.ndarray]
    node_rates: np.ndarray
    tree_numbers: np.ndarray

    def rates(self, depth: int = -1) -> np.ndarray:
        """Return the rate of the node reached at ``depth``, which defaults to the leaf."""
        return self.node_rates[self.nodes[depth]]

    def leaf_numbers(self) -> np.ndarray:
        return self.nodes[-1] - self.nodes[0]

    def leaf_depths(self) -> np.ndarray:
        return sum(node_ids != self.nodes[-1] for node_ids in self.nodes)


# Maps a traversal to output columns, each an array with one value or one list of values per row.
TraversalSummariser = Callable[[Traversal], Mapping[str, np.ndarray]]


class ForestTraverser:
    """Traverses the trees of one forest, concatenated into flat node arrays."""

    def __init__(self, trees: pa.Table, layout: SlotLayout, max_depth: int) -> None:
        trees = trees.sort_by("tree_no")
        node_counts = pc.list_value_length(trees["slots"]).to_numpy()
        slots, off_children, on_children, self._rates = (
            pc.list_flatten(trees[n]).to_numpy() for n in NODE_ARRAYS
        )
        self._roots = np.cumsum(node_counts) - node_counts
        children = (
            np.column_stack((off_children, on_children))
            + np.repeat(self._roots, node_counts)[:, None]
        )
        leaves = np.flatnonzero(slots == LEAF)
        children[leaves] = leaves[:, None]
        self._children = children
        self._slots = slots
        self._features = layout.feature_of(slots)
        self._tree_numbers = trees["tree_no"].to_numpy()
        self._layout, self._max_depth = layout, max_depth

    def summarise(
        self, rows: pa.Table, summariser: TraversalSummariser, schema: pa.Schema
    ) -> pa.Table:
        """Summarise each row in chunks that fit the CPU cache. Returns nulls without trees."""
        if not self._roots.size or not rows.num_rows:
            return pa.table(
                {field.name: pa.nulls(rows.num_rows, field.type) for field in schema}
            )
        chunk_size = _PAIRS_PER_CHUNK // self._roots.size + 1
        slot_matrix = np.ascontiguousarray(
            stack_columns(rows, self._layout.slot_columns).T
        )
        summaries = [
            summariser(
                self._walk(
                    rows.slice(start, chunk_size),
                    slot_matrix[start : start + chunk_size],
                )
            )
            for start in range(0, rows.num_rows, chunk_size)
        ]
        columns = [
            _to_arrow(np.concatenate([s[name] for s in summaries]))
            for name in schema.names
        ]
        return pa.table(columns, schema.names).cast(schema)

    def _walk(self, rows: pa.Table, slot_matrix: np.ndarray) -> Traversal:
        """Traverse the trees once for each run of consecutive rows with identical slots."""
        run_starts = find_run_starts(slot_matrix.T)
        slot_matrix = slot_matrix[run_starts]
        row_offsets = np.arange(0, slot_matrix.size, slot_matrix.shape[1])[:, None]
        nodes = [np.tile(self._roots, (len(slot_matrix), 1))]
        for _ in range(self._max_depth):
            features = self._features.take(nodes[-1])
            row_slots = slot_matrix.take(row_offsets + features)
            split_slots = self._slots.take(nodes[-1])
            is_on = self._layout.sets(row_slots, split_slots, features)
            nodes.append(self._children.take(2 * nodes[-1] + is_on))
        if run_starts.size < rows.num_rows:
            run_lengths = np.diff(run_starts, append=rows.num_rows)
            nodes = [node_ids.repeat(run_lengths, axis=0) for node_ids in nodes]
        return Traversal(rows, nodes, self._rates, self._tree_numbers)


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())
