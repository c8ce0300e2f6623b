"""Refresh the leaf rates of an existing forest as a cheap alternative to retraining."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.functions.metrics import label_total_aggregates
from ratewood.models.forest import Forest
from ratewood.models.splitting import LEAF
from ratewood.models.walking import Traversal
from ratewood.operators.cells import VOLUME_COLUMNS, sum_columns
from ratewood.operators.prepare import filter_usable_rows
from ratewood.schema import MOTOR_SPEC, RateSpec


def _get_leaf_ids(walk: Traversal) -> dict[str, np.ndarray]:
    """Pack each reached leaf's tree number (high 32 bits) and node number (low) into one ID."""
    return {
        "leaf_ids": (walk.tree_numbers.astype(np.int64) << 32) + walk.leaf_numbers()
    }


def compute_leaf_rates(
    df: DataFrame, forest: Forest, spec: RateSpec = MOTOR_SPEC
) -> DataFrame:
    """Return the row count, exposure, old rate and new rate of every leaf.

    Only usable rows with known levels are counted. A leaf with no rows keeps its old rate.
    """
    if forest.by:
        raise ValueError("leaves are refreshed one forest at a time")
    cell_totals_df = (
        filter_usable_rows(df, spec)
        .groupBy(*forest.encoder.features)
        .agg(*label_total_aggregates(spec))
    )
    leaf_totals_df = (
        forest.walk_cells(
            forest.encoder.known_rows(cell_totals_df),
            _get_leaf_ids,
            "leaf_ids array<bigint>",
        )
        .select(F.explode_outer("leaf_ids").alias("leaf_id"), *VOLUME_COLUMNS)
        .groupBy("leaf_id")
        .agg(*sum_columns(*VOLUME_COLUMNS))
    )
    nodes = F.posexplode(F.arrays_zip("slots", "rates")).alias("node_no", "node")
    return (
        forest.trees.select("tree_no", nodes)
        .filter(F.col("node.slots") == LEAF)
        .withColumn("leaf_id", F.expr("shiftleft(bigint(tree_no), 32) + node_no"))
        .join(leaf_totals_df, "leaf_id", "left")
        .selectExpr(
            "tree_no",
            "node_no",
            "coalesce(n_rows, 0) AS n_rows",
            "coalesce(exposure, 0) AS exposure",
            "node.rates AS old_rate",
            "coalesce(claims / exposure, node.rates) AS new_rate",
        )
    )


def with_leaf_rates(forest: Forest, leaf_rates_df: DataFrame) -> Forest:
    """Return the forest with each leaf set to its ``new_rate``. Internal nodes are unchanged."""
    rate_by_node = F.expr(
        "map_from_entries(collect_list(struct(node_no, new_rate))) AS new_rates"
    )
    updated_rates = F.expr(
        "transform(rates, (rate, node_no) -> coalesce(new_rates[node_no], rate))"
    )
    trees_df = forest.trees.join(
        leaf_rates_df.groupBy("tree_no").agg(rate_by_node), "tree_no", "left"
    )
    return forest.with_trees(
        trees_df.withColumn("rates", updated_rates).drop("new_rates")
    )
