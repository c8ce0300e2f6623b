"""Exact quantile (equal-frequency) banding of numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewood.functions.values import finite_or_null
from ratewood.operators.ordering import with_running_total


def unpivot_numeric_features(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric features into ``feature`` and ``value``, a finite double or null."""
    finite_df = df.select(
        *id_columns, *(finite_or_null(name).alias(name) for name in features)
    )
    return finite_df.unpivot(list(id_columns), list(features), "feature", "value")


def assign_quantile_bands(
    values_df: DataFrame, n_bands: int, *aggregates: Column
) -> DataFrame:
    """Return ``n_rows``, any extra aggregates and a ``band`` for each feature and distinct value.

    ``values_df`` is the output of `unpivot_numeric_features`. The band is
    ``1 + floor(n_bands * count of smaller values / count of all values)``, so ties share a band.
    Missing values go in band 0. Only the distinct values are sorted, not the input rows.
    """
    counts_df = values_df.groupBy("feature", "value").agg(
        F.count("*").alias("n_rows"), F.count("value").alias("n_values"), *aggregates
    )
    band_expr = (
        f"if(value IS NULL, 0, int(1 + {n_bands} * n_values_before DIV n_values_total))"
    )
    return (
        with_running_total(counts_df, ["feature"], "value", "n_values")
        .withColumn("band", F.expr(band_expr))
        .drop("n_values", "n_values_before", "n_values_total")
    )
