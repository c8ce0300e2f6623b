"""Level-wise tree training, for numeric features or data with too many cells for a single task.

Each pass over the stored samples routes them to the active nodes of every tree of every member and
builds histograms by node and slot. A shuffle merges the partial histograms by node block and
selects the splits. Only the selected splits are collected to the driver.

Samples should be partitioned and sorted by the feature with the most slots. Each of its slots then
produces one histogram entry per node overall instead of one per chunk, which would approach one
entry per sample and tree.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ratewood.models.batches import arrow_schema, find_run_starts, stack_columns
from ratewood.models.growing import TRAINED_TREE_DDL, TreeTrainingConfig
from ratewood.models.splitting import (
    Histogram,
    TreeLevel,
    Points,
    choose_splits,
    route_to_children,
    sum_by_key,
    build_tree_arrays,
)
from ratewood.operators import joins
from ratewood.workspace import checkpoint, get_compute_partition_count

# Number of histogram entries a task may buffer before flushing.
MAX_HELD_SUMS = 4_000_000
SUMS_PER_BLOCK = 1 << 17

# Larger chunks than usual pre-aggregate more samples into each histogram entry before merging.
_CHUNK_SCALE = 8

_BYTES_PER_SPLIT = 4

_BLOCK_DDL = "member long, tree_no long, block long"
_HISTOGRAM_DDL = (
    f"{_BLOCK_DDL}, key array<long>, exposure array<double>, claims array<double>"
)
_LEVEL_DDL = (
    f"{_BLOCK_DDL}, slot array<long>, rate array<double>, child_rates array<double>"
)


class _TreeKey(NamedTuple):
    member: int
    tree_no: int


class _TrainingState(NamedTuple):
    """Split slots by depth for each active tree, and the trees that skip resampling."""

    splits: dict[_TreeKey, list[np.ndarray]]
    undrawn: set[_TreeKey]


def train_level_wise(
    samples: DataFrame, growth: TreeTrainingConfig, segment: int, n_rows: int
) -> DataFrame:
    """Train one segment's trees and return a `TRAINED_TREE_DDL` row per member and tree.

    Trees are trained in groups sized to stay within the broadcast limit even if every node splits.
    """
    spark = samples.sparkSession
    segment_samples = samples.filter(samples.segment == segment)
    max_splits = min(1 << growth.max_depth, 2 * n_rows)
    group_size = max(joins.BROADCAST_BYTES // (_BYTES_PER_SPLIT * max_splits), 1)
    tree_keys = list(
        map(_TreeKey._make, np.ndindex(len(growth.memberships), growth.n_trees))
    )
    tree_dfs = []
    for start in range(0, len(tree_keys), group_size):
        trees = [
            {"segment": segment, **tree._asdict(), **build_tree_arrays(levels)}
            for tree, levels in _train_tree_group(
                segment_samples, growth, tree_keys[start : start + group_size]
            ).items()
            if levels
        ]
        table = pa.Table.from_pylist(trees, arrow_schema(TRAINED_TREE_DDL))
        tree_dfs.append(checkpoint(spark.createDataFrame(table, TRAINED_TREE_DDL)))
    return reduce(DataFrame.union, tree_dfs)


def _train_tree_group(
    samples: DataFrame, growth: TreeTrainingConfig, tree_keys: list[_TreeKey]
) -> dict[_TreeKey, list[TreeLevel]]:
    trees, active_trees, full_data_trees = (
        {tree: [] for tree in tree_keys},
        set(tree_keys),
        set(),
    )
    while active_trees:
        splits = {
            tree: [np.int32(level.slot) for level in trees[tree]]
            for tree in active_trees
        }
        broadcast_state = samples.sparkSession.sparkContext.broadcast(
            _TrainingState(splits, full_data_trees)
        )
        next_levels = _next_levels(samples, growth, broadcast_state)
        broadcast_state.unpersist()
        # A resample of very few rows can be empty; retry that tree on all rows.
        active_trees -= next_levels.keys() | full_data_trees
        full_data_trees = full_data_trees | active_trees
        for tree, level in next_levels.items():
            trees[tree].append(level)
            if level.child_rates.size and len(trees[tree]) < growth.max_depth:
                active_trees.add(tree)
    return trees


def _next_levels(
    samples: DataFrame, growth: TreeTrainingConfig, progress: Broadcast
) -> dict[_TreeKey, TreeLevel]:
    """Compute the next level of every active tree in a single pass over the samples."""
    layout = growth.layout
    schema = arrow_schema(_LEVEL_DDL)
    group_cols = [*_TreeKey._fields, "block"]

    def choose_block_splits(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        histogram = reduce(Histogram.plus, map(_aggregate_histogram_batch, batches))
        key_offset = histogram.key[0] - histogram.key[0] % layout.width
        level = choose_splits(
            histogram._replace(key=histogram.key - key_offset), layout
        )
        row = {
            name: value.as_py()
            for name, value in zip(group_cols, group_key, strict=True)
        }
        yield pa.RecordBatch.from_pylist([row | level._asdict()], schema)

    blocks = (
        samples.mapInArrow(partial(_sum_nodes, growth, progress), _HISTOGRAM_DDL)
        .repartition(get_compute_partition_count(samples.sparkSession), *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(choose_block_splits, _LEVEL_DDL)
        .collect()
    )
    levels = {}
    for tree, tree_blocks in groupby(
        sorted(blocks), key=lambda block: _TreeKey(*block[:2])
    ):
        arrays = zip(*(block[len(group_cols) :] for block in tree_blocks), strict=True)
        levels[tree] = TreeLevel(*map(np.concatenate, arrays))
    return levels


def _sum_nodes(
    growth: TreeTrainingConfig, progress: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route a partition's samples to each tree's active nodes and aggregate by node and slot."""
    layout = growth.layout
    resampler = growth.resampler()
    buffers = defaultdict(list)
    splits, full_data_trees = progress.value
    for chunk in growth.chunks(batches, _CHUNK_SCALE):
        slots = stack_columns(chunk, layout.slot_columns)
        unique_slots = [
            np.unique(feature_slots, return_inverse=True) for feature_slots in slots
        ]
        volumes = np.array([chunk["exposure"], chunk["claims"]])
        copies, parts = chunk["copies"].to_numpy(), chunk["part"].to_numpy()
        member_volumes = [
            volumes * np.isin(parts, member_parts)
            for member_parts in growth.memberships
        ]
        resample_counts = resampler.draw(chunk["draw_key"].to_numpy(), copies)
        for tree, levels in splits.items():
            sample_weights = (
                copies if tree in full_data_trees else resample_counts[:, tree.tree_no]
            )
            points = Points.at_root(*(sample_weights * member_volumes[tree.member]))
            for node_slots in levels:
                points = route_to_children(points, slots, node_slots, layout)
            if not points.cell.size:
                continue
            buffers[tree] += _compute_feature_histograms(
                points, unique_slots, layout.width
            )
            if (
                sum(histogram.key.size for histogram in buffers[tree]) * len(splits)
                > MAX_HELD_SUMS
            ):
                yield _to_histogram_batch(
                    tree, _merge_histograms(buffers.pop(tree)), layout.width
                )
    yield from (
        _to_histogram_batch(tree, _merge_histograms(histograms), layout.width)
        for tree, histograms in buffers.items()
    )


def _compute_feature_histograms(
    points: Points, unique_slots: list[tuple[np.ndarray, np.ndarray]], width: int
) -> Iterator[Histogram]:
    """Yield one histogram per feature, covering only the slots present in the chunk.

    Args:
        unique_slots: Per feature, the chunk's distinct slots and each sample's index into them.
    """
    claim_indices = np.flatnonzero(points.claims > 0)
    claims = points.claims.take(claim_indices)
    n_nodes = points.node.max() + 1
    for slots, inverse_indices in unique_slots:
        bins = inverse_indices.take(points.cell)
        bins += points.node * slots.size
        if n_nodes * slots.size > bins.size:
            histogram = sum_by_key(bins[None], points.exposure, points.claims)
        else:
            exposure_sums = np.bincount(bins, points.exposure)
            claim_sums = np.bincount(
                bins.take(claim_indices), claims, exposure_sums.size
            )
            nonempty_bins = np.flatnonzero(exposure_sums > 0)
            histogram = Histogram(
                nonempty_bins,
                exposure_sums[nonempty_bins],
                claim_sums[nonempty_bins].astype(float),
            )
        node, slot_index = np.divmod(histogram.key, slots.size)
        yield histogram._replace(key=node * width + slots.take(slot_index))


def _merge_histograms(histograms: list[Histogram]) -> Histogram:
    key, exposure, claims = map(np.concatenate, zip(*histograms, strict=True))
    return sum_by_key(key[None], exposure, claims)


def _to_histogram_batch(
    tree: _TreeKey, histogram: Histogram, width: int
) -> pa.RecordBatch:
    """Convert a histogram to `_HISTOGRAM_DDL` rows, one per block.

    A block holds a single node, or several if they fit within `SUMS_PER_BLOCK` entries.
    """
    keys_per_block = max(SUMS_PER_BLOCK // width, 1) * width
    starts = find_run_starts(histogram.key // keys_per_block)
    blocks = histogram.key[starts] // keys_per_block
    offsets = np.append(starts, histogram.key.size)
    list_arrays = [pa.ListArray.from_arrays(offsets, values) for values in histogram]
    columns = [
        *(np.full_like(blocks, key_value) for key_value in tree),
        blocks,
        *list_arrays,
    ]
    return pa.record_batch(columns, [*_TreeKey._fields, "block", *Histogram._fields])


def _aggregate_histogram_batch(batch: pa.RecordBatch) -> Histogram:
    key, exposure, claims = (
        pc.list_flatten(batch[name]).to_numpy() for name in Histogram._fields
    )
    return sum_by_key(key[None], exposure, claims)
