"""Joins that choose broadcasting or salting from table size and key skew at run time."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ratewood.functions.values import literal_array, quoted
from ratewood.workspace import checkpoint, get_compute_partition_count

BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 24

ROWS_PER_SLICE = 100_000

# Any key outside the 1000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLES_PER_SLICE = 20


def _field_size_expr(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return f"8L + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, ArrayType):
        return f"24L + coalesce(16L * array_size({name}) + octet_length(string({name})), 0)"
    if isinstance(field.dataType, StructType):
        return f"16L + 8L * {len(field.dataType)} + coalesce(octet_length(string({name})), 0)"
    return "8L"


def fits_broadcast(table: DataFrame) -> bool:
    """Estimate whether a materialised table of scalars, structs and arrays can be broadcast."""
    row_size_expr = " + ".join(
        [str(_ROW_OVERHEAD_BYTES), *map(_field_size_expr, table.schema)]
    )
    return (
        table.selectExpr(f"sum({row_size_expr})").first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_materialised_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a materialised table if it fits, otherwise hint a sort-merge join.

    Use `look_up` instead if the other side may have hot keys.
    """
    return F.broadcast(table) if fits_broadcast(table) else table.hint("merge")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a table so it is computed once, then apply `broadcast_materialised_if_small`."""
    return broadcast_materialised_if_small(checkpoint(table))


def join_null_safe(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``rows``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _estimate_salt_buckets(
    rows: DataFrame, key_hash: Column, rows_per_slice: int
) -> Column | None:
    """Estimate the salt bucket count for each row's key by sampling, or None if no key is hot."""
    sample_df = rows.sample(min(1.0, _SAMPLES_PER_SLICE / rows_per_slice), seed=0)
    samples_per_bucket = min(_SAMPLES_PER_SLICE, rows_per_slice)
    counts_df = (
        sample_df.groupBy(key_hash).count().filter(F.col("count") > samples_per_bucket)
    )
    hot_keys = counts_df.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).collect()
    if not hot_keys:
        return None
    max_buckets = get_compute_partition_count(rows.sparkSession)
    hashes = [hash_value for hash_value, _ in hot_keys]
    bucket_counts = [
        min(max_buckets, math.ceil(count / samples_per_bucket)) for _, count in hot_keys
    ]
    buckets_by_hash = F.map_from_arrays(
        literal_array(hashes, "bigint"), literal_array(bucket_counts, "int")
    )
    return F.when(key_hash.isin(hashes), buckets_by_hash[key_hash]).otherwise(1)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``key``, salting hot keys to mitigate skew.

    For each hot key, ``rows`` are hashed into salt buckets on the ``spread_by`` columns, and the
    matching rows of ``table`` are replicated to every bucket. The result equals the unsalted join.
    """
    n_buckets = _estimate_salt_buckets(rows, F.xxhash64(key), rows_per_slice)
    if n_buckets is None:
        return rows.join(table, key, how)
    salted_df = rows.withColumn(
        "_slice", F.pmod(F.xxhash64(*spread_by), n_buckets).cast("int")
    )
    replicated_df = table.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_slice"], how).drop("_slice")


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join to a materialised table: broadcast it if it fits, otherwise salt hot keys."""
    if fits_broadcast(table):
        return join_null_safe(rows, F.broadcast(table), keys, how)
    join_key = F.struct(*keys).alias("_key")
    hashable_columns = [
        quoted(name)
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]
    keyed_df = rows.select("*", join_key)
    table = (
        table.withColumn("_key", join_key.cast(keyed_df.dtypes[-1][1]))
        .drop(*keys)
        .hint("merge")
    )
    return salted_join(
        keyed_df, table, "_key", hashable_columns, how, ROWS_PER_SLICE
    ).drop("_key")
