"""Trains whole trees in parallel, for the common case where rows aggregate into few cells.

A single pass sums each tree's resample per cell, then a shuffle sends each task the sums for a few
trees. That pass is shared by all depths, forest sizes and folds, and the remaining work does not
scale with the row count. `ratewood.models.growing_by_level` trains the same trees from any number
of cells.

Both modules take encoded samples (see `ratewood.models.bootstrap`) with two extra integer columns.
Separate forests are trained for each ``segment``. Within a segment, forest ``member`` is trained
on the rows whose ``part`` is in ``memberships[member]``.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewood.models.batches import (
    arrow_schema,
    rechunk_batches,
    pack_rows,
    find_run_starts,
    stack_columns,
    unpack_rows,
)
from ratewood.models.bootstrap import IdentitySampler, BootstrapSampler
from ratewood.models.forest import TREE_DDL
from ratewood.models.splitting import (
    SlotLayout,
    TreeLevel,
    Points,
    choose_splits,
    route_to_children,
    build_histogram,
    build_tree_arrays,
)

TRAINED_TREE_DDL = f"segment int, member int, {TREE_DDL}"
DRAWS_PER_CHUNK = 1 << 20

# Target size of the sums per training task. More cells mean more tasks rather than larger ones.
TASK_BYTES = 16 << 20

_BYTES_PER_CELL_AND_TREE = 16

# Chunks of sorted cells: keys of shape (columns, cells) and sums of shape (cells, 2, trees + 1).
_CellSums = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TreeTrainingConfig:
    """Tree training parameters passed to each task."""

    layout: SlotLayout
    memberships: Sequence[Sequence[int]]
    n_trees: int
    max_depth: int
    bootstrap: bool

    def resampler(self) -> BootstrapSampler:
        return (
            BootstrapSampler(self.n_trees)
            if self.bootstrap
            else IdentitySampler(self.n_trees)
        )

    def chunks(
        self, batches: Iterable[pa.RecordBatch], scale: int = 1
    ) -> Iterator[pa.Table]:
        """Rechunk samples so that each chunk's draws take a few megabytes, times ``scale``."""
        return rechunk_batches(
            batches, scale * DRAWS_PER_CHUNK // max(self.n_trees, 16) + 1
        )


def train_per_tree(
    samples: DataFrame, growth: TreeTrainingConfig, n_cells: int, *, salted: bool
) -> DataFrame:
    """Train trees and return one `TRAINED_TREE_DDL` row per segment, member and tree.

    Each training task reads one row per cell, regardless of the number of samples. Members share
    a task's sums, unless there are too few trees to keep all cores busy.

    Args:
        samples: Partitioned so that each cell is in one partition, or in several if ``salted``.
        n_cells: Upper bound on the number of (part, cell) combinations in any one segment.
    """
    n_cores = samples.sparkSession.sparkContext.defaultParallelism
    min_blocks = math.ceil(
        n_cells * growth.n_trees * _BYTES_PER_CELL_AND_TREE / TASK_BYTES
    )
    blocks = np.array_split(
        np.arange(growth.n_trees), min(growth.n_trees, max(n_cores, min_blocks))
    )
    members = range(len(growth.memberships))
    groups = (
        [[member] for member in members] if len(blocks) < n_cores else [list(members)]
    )

    cell = ["segment", *growth.layout.slot_columns, "part"]
    ddl = ", ".join(
        [*(f"{name} long" for name in [*cell, "draw_key", "block"]), "sums binary"]
    )

    def aggregate_cells(
        df: DataFrame, agg_fn: Callable, tree_blocks: list[np.ndarray]
    ) -> DataFrame:
        return df.sortWithinPartitions(*cell, "draw_key").mapInArrow(
            lambda batches: _to_tree_block_batches(
                _merge_boundary_cells(agg_fn(growth, cell, batches)), cell, tree_blocks
            ),
            ddl,
        )

    if salted:
        partial_sums = aggregate_cells(
            samples, _aggregate_resampled_cells, [np.arange(growth.n_trees)]
        )
        cell_sums = aggregate_cells(
            partial_sums.repartition(*cell), _aggregate_partial_sums, blocks
        )
    else:
        cell_sums = aggregate_cells(samples, _aggregate_resampled_cells, blocks)
    n_tasks = max(n_cores, len(blocks) * len(groups))
    schema = arrow_schema(TRAINED_TREE_DDL)
    task_expr = (
        f"((segment * {len(blocks)} + block) * {len(groups)} + member) % {n_tasks}"
    )
    return (
        cell_sums.selectExpr("*", f"explode(sequence(0, {len(groups) - 1})) AS member")
        .selectExpr("*", f"int({task_expr}) AS task")
        .repartitionById(n_tasks, "task")
        .groupBy("task", "segment", "block", "member")
        .applyInArrow(
            lambda table: _grow_block(growth, blocks, groups, schema, table),
            TRAINED_TREE_DDL,
        )
    )


def _aggregate_resampled_cells(
    growth: TreeTrainingConfig, cell: list[str], batches: Iterable[pa.RecordBatch]
) -> _CellSums:
    """Sum resampled exposure and claims per cell and tree; append the totals without resampling."""
    resampler = growth.resampler()
    for chunk in growth.chunks(batches):
        keys = stack_columns(chunk, [*cell, "draw_key"])
        copies = chunk["copies"].to_numpy()
        volumes = np.column_stack((chunk["exposure"], chunk["claims"]))
        starts = find_run_starts(keys[:-1])
        resampled_sums = resampler.sum_runs(keys[-1], copies, volumes, starts)
        raw_sums = np.add.reduceat(copies[:, None] * volumes, starts)[:, :, None]
        yield keys[:, starts], np.concatenate((resampled_sums, raw_sums), axis=2)


def _aggregate_partial_sums(
    growth: TreeTrainingConfig, cell: list[str], batches: Iterable[pa.RecordBatch]
) -> _CellSums:
    """Combine the partial sums from each cell's salted partitions."""
    for chunk in growth.chunks(batches):
        keys = stack_columns(chunk, [*cell, "draw_key"])
        starts = find_run_starts(keys[:-1])
        yield keys[:, starts], np.add.reduceat(_unpack_sums(chunk), starts)


def _merge_boundary_cells(chunks: _CellSums) -> _CellSums:
    """Merge cells that span chunk boundaries by buffering the last cell of each chunk."""
    pending = None
    for keys, sums in chunks:
        if pending and np.array_equal(pending[0][:-1], keys[:-1, :1]):
            sums[:1] += pending[1]
        elif pending:
            yield pending
        if len(sums) > 1:
            yield keys[:, :-1], sums[:-1]
        pending = keys[:, -1:], sums[-1:]
    if pending:
        yield pending


def _to_tree_block_batches(
    chunks: _CellSums, cell: list[str], blocks: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per cell and tree block; ``sums`` ends with the totals without resampling."""
    for keys, sums in chunks:
        for block, trees in enumerate(blocks):
            block_sums = np.concatenate(
                (sums[:, :, trees[0] : trees[-1] + 1], sums[:, :, -1:]), axis=2
            )
            columns = [*keys, np.full(len(block_sums), block), pack_rows(block_sums)]
            yield pa.record_batch(columns, [*cell, "draw_key", "block", "sums"])


def _unpack_sums(table: pa.Table) -> np.ndarray:
    return unpack_rows(table["sums"]).reshape(table.num_rows, 2, -1)


def _grow_block(
    growth: TreeTrainingConfig,
    blocks: list[np.ndarray],
    groups: list[list[int]],
    schema: pa.Schema,
    table: pa.Table,
) -> pa.Table:
    """Train one block of trees for one group of members, using the sums of one segment."""
    # Sum in a fixed order so that the trees are reproducible bit for bit.
    sort_cols = (*growth.layout.slot_columns, "part", "draw_key")
    table = table.sort_by([(name, "ascending") for name in sort_cols])
    segment = table["segment"][0].as_py()
    tree_numbers = blocks[table["block"][0].as_py()]
    all_slots = stack_columns(table, growth.layout.slot_columns)
    sums_by_tree = _unpack_sums(table).T
    trees = []
    for member in groups[table["member"][0].as_py()]:
        train_idx = np.flatnonzero(
            np.isin(table["part"].to_numpy(), growth.memberships[member])
        )
        if not train_idx.size:
            continue
        starts = find_run_starts(all_slots[:, train_idx])
        slots = all_slots.take(train_idx[starts], axis=1)
        for tree_no, sums in zip(tree_numbers, sums_by_tree[:-1], strict=True):
            train_sums = sums.take(train_idx, axis=1)
            if not train_sums[0].any():
                # A resample of very few rows can be empty; fall back to training on all of them.
                train_sums = sums_by_tree[-1].take(train_idx, axis=1)
            points = Points.at_root(*np.add.reduceat(train_sums, starts, axis=1))
            nodes = build_tree_arrays(_build_tree_levels(points, slots, growth))
            trees.append(
                {"segment": segment, "member": member, "tree_no": tree_no, **nodes}
            )
    return pa.Table.from_pylist(trees, schema)


def _build_tree_levels(
    points: Points, slots: np.ndarray, growth: TreeTrainingConfig
) -> list[TreeLevel]:
    layout = growth.layout
    levels = [choose_splits(build_histogram(points, slots, layout), layout)]
    while len(levels) < growth.max_depth and levels[-1].child_rates.size:
        points = route_to_children(points, slots, levels[-1].slot, layout)
        levels.append(choose_splits(build_histogram(points, slots, layout), layout))
    return levels
