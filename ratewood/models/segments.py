"""Portfolio segmentation using the leaves of a single decision tree."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.models.training import ForestSettings, TrainingSet
from ratewood.models.walking import Traversal
from ratewood.operators.joins import look_up
from ratewood.schema import MOTOR_SPEC, RateSpec
from ratewood.workspace import checkpoint

_LEAF_DDL = "leaf int, leaf_depth int, prediction double"


def _summarise_single_tree(walk: Traversal) -> dict[str, np.ndarray]:
    return {
        "leaf": walk.leaf_numbers()[:, 0],
        "leaf_depth": walk.leaf_depths()[:, 0],
        "prediction": walk.rates()[:, 0],
    }


def segment_portfolio(
    df: DataFrame, max_depth: int = 6, spec: RateSpec = MOTOR_SPEC
) -> DataFrame:
    """Train one greedy tree and return each cell with its leaf's depth, row count and rate."""
    if spec.numeric:
        raise ValueError("a cell has one leaf only if all features are categorical")
    training_set = TrainingSet.of(df, spec)
    tree = training_set.fit(ForestSettings.single_tree(max_depth))
    cells_df = tree.encoder.encode(
        training_set.cells.select(*spec.categorical, "n_rows")
    )
    cell_leaves_df = checkpoint(tree.walk(cells_df, _summarise_single_tree, _LEAF_DDL))
    leaf_sizes_df = cell_leaves_df.groupBy("leaf").agg(
        F.sum("n_rows").alias("leaf_rows")
    )
    segments_df = look_up(cell_leaves_df, checkpoint(leaf_sizes_df), ["leaf"])
    return segments_df.select(
        *spec.categorical, "leaf_depth", "leaf_rows", "prediction"
    )
