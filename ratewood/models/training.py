"""Training of exposure-weighted random forests.

Each tree is trained on a bootstrap sample and evaluates every slot at every node by weighted
squared error. A leaf predicts its total claims divided by its total exposure.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.models.bootstrap import to_samples, to_single_samples
from ratewood.models.encoder import Encoder, slot_column
from ratewood.models.forest import Forest
from ratewood.models.growing import TreeTrainingConfig, train_per_tree
from ratewood.models.growing_by_level import train_level_wise
from ratewood.models.thresholds import Thresholds
from ratewood.operators.cells import cell_totals
from ratewood.operators.joins import look_up
from ratewood.operators.prepare import prepare_training_rows
from ratewood.schema import DEFAULT_SEED, MOTOR_SPEC, RateSpec
from ratewood.workspace import checkpoint, staging

MAX_TASK_CELLS = 500_000
ROWS_PER_TASK = 5_000_000

_SLICES_PER_TASK = 64


@dataclass(frozen=True)
class ForestSettings:
    n_trees: int = 100
    max_depth: int = 6
    bootstrap: bool = True
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.n_trees < 1 or self.max_depth < 1:
            raise ValueError("a forest has at least one tree and a depth of at least 1")

    @classmethod
    def single_tree(cls, max_depth: int) -> "ForestSettings":
        """Return settings for one deterministic greedy tree trained on all rows."""
        return cls(n_trees=1, max_depth=max_depth, bootstrap=False)


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class TrainingSet:
    """Valid rows labelled by ``part``, their totals per part and cell, and the fitted encoder."""

    rows: DataFrame
    cells: DataFrame
    encoder: Encoder
    spec: RateSpec

    @classmethod
    def of(
        cls, rows: DataFrame, spec: RateSpec = MOTOR_SPEC, part: str | None = None
    ) -> "TrainingSet":
        """Build a training set from the valid ``rows``. Without ``part``, all are in part 0."""
        if not spec.categorical:
            raise ValueError("a forest needs at least one categorical feature")
        rows = prepare_training_rows(rows, spec).withColumn(
            "part", F.col(part) if part else F.lit(0)
        )
        cells_df = checkpoint(cell_totals(rows, spec, ["part"]))
        return cls(rows, cells_df, Encoder.fit(cells_df, spec.categorical), spec)

    def with_numeric(self, features: Sequence[str]) -> "TrainingSet":
        """Return a copy with the same rows and encoder but different numeric features."""
        return replace(self, spec=replace(self.spec, numeric=tuple(features)))

    def fit(
        self, settings: ForestSettings = DEFAULT_FOREST, *, by_row: bool = False
    ) -> Forest:
        """Fit a forest on part 0. With ``by_row``, each row's key seeds its bootstrap draws."""
        forest = self._grow(settings, [[0]], by_row=by_row)
        return forest.with_trees(forest.trees.drop("segment", "member"))

    def fit_members(
        self, settings: ForestSettings, memberships: Sequence[Sequence[int]]
    ) -> Forest:
        """Fit one forest per list of parts, keyed by ``member``, sharing passes over the data."""
        forest = self._grow(settings, memberships)
        return forest.with_trees(forest.trees.drop("segment"), by="member")

    def fit_per_level(self, settings: ForestSettings, feature: str) -> Forest:
        """Fit a separate forest for each level of a feature, using only that level's rows."""
        segment_column = slot_column(feature)
        forest = self._grow(settings, [[0]], segment=segment_column)
        trees_df = forest.trees.drop("member").withColumnRenamed(
            "segment", segment_column
        )
        return forest.with_trees(trees_df, by=segment_column)

    def _grow(
        self,
        settings: ForestSettings,
        memberships: Sequence[Sequence[int]],
        segment: str = "0",
        by_row: bool = False,
    ) -> Forest:
        """Train each segment per tree if its cells fit in one task, and level-wise otherwise."""
        spec, segment = self.spec, f"{segment} AS segment"
        thresholds = Thresholds.fit(
            self.rows, self.encoder, spec.numeric, spec.max_bins
        )
        size_params = settings.n_trees, settings.max_depth
        config = TreeTrainingConfig(
            thresholds.layout, memberships, *size_params, settings.bootstrap
        )
        cells_df = self.encoder.encode(self.cells).selectExpr("*", segment)
        n_cells, n_rows, max_cell_rows = cells_df.selectExpr(
            "count(*)", "coalesce(sum(n_rows), 0)", "coalesce(max(n_rows), 0)"
        ).first()
        parallelism = cells_df.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(parallelism, math.ceil(n_rows / ROWS_PER_TASK))

        # With numeric features nearly every row is a distinct cell, so always train level-wise.
        max_cells = 0 if spec.numeric else MAX_TASK_CELLS
        large_segments, tree_dfs = {}, []
        if n_cells > max_cells:
            large_segments = dict(
                cells_df.groupBy("segment")
                .count()
                .filter(F.col("count") > max_cells)
                .collect()
            )

        def encode_samples(samples_df: DataFrame) -> DataFrame:
            volume_columns = "double(claims) AS claims", "double(exposure) AS exposure"
            columns = (
                segment,
                "part",
                *config.layout.slot_columns,
                *volume_columns,
                "copies",
                "draw_key",
            )
            return thresholds.encode(samples_df).selectExpr(*columns)

        if large_segments:
            samples_df = self._samples(self.rows, settings, by_row)
            with staging(samples_df.sparkSession) as stage:
                samples_df = stage(
                    _partition_by_highest_cardinality(
                        stage(encode_samples(samples_df)), config, n_rows, n_tasks
                    )
                )
                tree_dfs += [
                    train_level_wise(samples_df, config, segment_id, n_rows)
                    for segment_id in large_segments
                ]
        if not large_segments or sum(large_segments.values()) < n_cells:
            rows_per_bucket = max(n_rows // (4 * n_tasks), ROWS_PER_TASK // 100, 1)
            is_salted = settings.bootstrap and max_cell_rows > rows_per_bucket
            if is_salted:
                samples_df = self._samples(self.rows, settings, by_row)
                samples_df = self._in_slices(samples_df, rows_per_bucket, n_tasks)
            else:
                # Cells are too small to benefit from pre-aggregation, so use a single shuffle
                # to both aggregate the rows and co-locate each cell.
                partitioned_df = self.rows.repartition(
                    n_tasks, "part", *spec.categorical
                )
                samples_df = self._samples(partitioned_df, settings, by_row)
            small_segments_df = encode_samples(samples_df).filter(
                ~F.col("segment").isin(*large_segments)
            )
            trees_df = train_per_tree(
                small_segments_df, config, min(n_cells, max_cells), salted=is_salted
            )
            tree_dfs.append(checkpoint(trees_df))
        return Forest(
            *thresholds.keep_used(reduce(DataFrame.union, tree_dfs)), *size_params
        )

    def _samples(
        self, rows: DataFrame, settings: ForestSettings, by_row: bool
    ) -> DataFrame:
        if not settings.bootstrap and not self.spec.numeric:
            return self.cells.selectExpr("*", "1L AS copies", "0L AS draw_key")
        sampler = to_single_samples if by_row else to_samples
        return sampler(rows, ["part", *self.spec.features], self.spec, settings.seed)

    def _in_slices(
        self, samples_df: DataFrame, rows_per_bucket: int, n_tasks: int
    ) -> DataFrame:
        """Repartition samples by cell, salting hot cells that would overload a task."""
        cell_keys = ["part", *self.spec.categorical]
        hot_cells_df = self.cells.filter(F.col("n_rows") > rows_per_bucket)
        hot_cells_df = hot_cells_df.selectExpr(
            *cell_keys, f"n_rows DIV {rows_per_bucket} + 1 AS n_slices"
        )
        salted_df = look_up(samples_df, hot_cells_df, cell_keys)
        return salted_df.repartition(
            n_tasks, *cell_keys, F.pmod("draw_key", "n_slices")
        ).drop("n_slices")


def _partition_by_highest_cardinality(
    samples_df: DataFrame, config: TreeTrainingConfig, n_rows: int, n_tasks: int
) -> DataFrame:
    """Repartition samples by the feature with the most slots, salting hot slots."""
    layout = config.layout
    partition_key = layout.slot_columns[
        np.diff(layout.first_slots, append=layout.width).argmax()
    ]
    rows_per_bucket = n_rows // (_SLICES_PER_TASK * n_tasks) + 1
    hot_slots_df = (
        samples_df.groupBy(partition_key)
        .count()
        .filter(F.col("count") > rows_per_bucket)
    )
    hot_slots_df = hot_slots_df.selectExpr(
        partition_key, f"count DIV {rows_per_bucket} + 1 AS n_slices"
    )
    return (
        look_up(samples_df, checkpoint(hot_slots_df), [partition_key])
        .repartition(n_tasks, partition_key, F.pmod("draw_key", "n_slices"))
        .drop("n_slices")
        .sortWithinPartitions(partition_key, "draw_key")
    )


def fit_forest(
    rows: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
    spec: RateSpec = MOTOR_SPEC,
) -> Forest:
    """Fit the encoder and a forest on the valid ``rows`` and return them as one model."""
    return TrainingSet.of(rows, spec).fit(settings)
