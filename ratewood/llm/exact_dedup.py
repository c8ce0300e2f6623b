"""Sort-based exact deduplication of texts, implemented with DataFrame operations only.

Normalised texts are range-partitioned on sampled boundaries into partitions of similar byte size.
Spark's external sort makes equal texts adjacent within a partition, and each text is compared in
full with the previous one, so equality never relies on a hash. A large duplicate group spans
several partitions, and its partial groups are merged afterwards with one more full comparison each.
"""

import math
import string
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewood.functions.values import literal_array
from ratewood.llm.documents import (
    document_key,
    select_distinct_documents,
    text_or_empty,
)
from ratewood.operators.ordering import with_row_index
from ratewood.workspace import checkpoint, stage

KeepStrategy = Literal["smallest", "largest"]

# Caps the range boundaries at 10 MB. With more data, the ranges grow and their sorts spill to disk.
_MAX_RANGES = 100_000
_SAMPLES_PER_RANGE = 40

_PREFIX_BYTES = 32
_HASH_DIGITS = 16
_CONTENT_DIGITS = 2 * _PREFIX_BYTES + _HASH_DIGITS


def find_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", range_bytes: int = 32 << 20
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and mark one row per group to keep.

    Null and empty texts are equal. A null id is kept only if its group has no non-null id. Among
    duplicate rows or rows with the same id, exactly one is kept. Other columns are ignored.

    Args:
        keep: Whether to keep the smallest or the largest id in each group.
        range_bytes: Target bytes of text sorted per task. Does not affect the result.

    Returns:
        One row per input row, with ``doc_id``, the group's retained ``keep_id``, ``group_size``,
        ``kept``, and the ``text_sha256`` of the normalised text.
    """
    groups_df = _groups(docs, keep, range_bytes)
    return groups_df.select(
        "doc.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_copies(
    docs: DataFrame, keep: KeepStrategy = "smallest", range_bytes: int = 32 << 20
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    return select_distinct_documents(
        docs, _groups(docs, keep, range_bytes).filter("kept").select("doc")
    )


def _normalized_content() -> Column:
    text = text_or_empty()
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = F.octet_length(text) == F.length(text)
    return (
        F.when(is_ascii, F.lower(text))
        .otherwise(lowercased)
        .cast("binary")
        .alias("content")
    )


def _range_key() -> Column:
    """Build a fixed-width partitioning key, so that range boundaries need not hold full texts.

    The first hash separates texts with a common prefix; the second salts duplicates of one text.
    """
    prefix = F.rpad(
        F.hex(F.substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"
    )
    hashes = (
        F.lpad(F.hex(F.xxhash64(name)), _HASH_DIGITS, "0")
        for name in ("content", "doc")
    )
    return F.concat(prefix, *hashes).alias("key")


def _sample_range_boundaries(docs: DataFrame, range_bytes: int) -> list[str]:
    """Return evenly spaced range keys from a sample weighted by row size."""
    row_bytes = F.octet_length(text_or_empty()) + _CONTENT_DIGITS
    total_bytes = docs.agg(F.sum(row_bytes)).first()[0]
    if not total_bytes:
        return []
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(max(n_cores, math.ceil(total_bytes / range_bytes)), _MAX_RANGES)
    sample_df = docs.filter(
        F.rand(0) < row_bytes * (n_ranges * _SAMPLES_PER_RANGE / total_bytes)
    )
    keys_df = checkpoint(
        sample_df.select(document_key(), _normalized_content()).select(_range_key())
    )
    step = max(math.ceil(keys_df.count() / n_ranges), 1)
    boundaries_df = with_row_index(keys_df, ["key"]).filter(
        f"row_index > 0 AND row_index % {step} = 0"
    )
    return sorted({row.key for row in boundaries_df.collect()})


def _assign_ranges(df: DataFrame, boundaries: list[str]) -> DataFrame:
    """Add ``range`` by binary search, and flag ``on_edge`` if duplicates may be in another range."""
    boundary_array = literal_array(boundaries, "string")
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def binary_search_step(low: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, low + step - 1) <= F.col("key"), low + step
        ).otherwise(low)

    def matches_boundary(boundary_index: Column) -> Column:
        content_key = F.left("key", F.lit(_CONTENT_DIGITS))
        return F.left(
            F.get(boundary_array, boundary_index), F.lit(_CONTENT_DIGITS)
        ).eqNullSafe(content_key)

    return (
        df.select("*", _range_key())
        .withColumn(
            "range",
            F.aggregate(literal_array(steps, "int"), F.lit(0), binary_search_step),
        )
        .withColumn(
            "on_edge",
            matches_boundary(F.col("range") - 1) | matches_boundary(F.col("range")),
        )
        .drop("key")
    )


def _groups(docs: DataFrame, keep: KeepStrategy, range_bytes: int) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    keep_agg, keep_order = (
        (F.min, F.asc_nulls_last) if keep == "smallest" else (F.max, F.desc)
    )
    boundaries = _sample_range_boundaries(docs, range_bytes)
    ranged_df = _assign_ranges(
        docs.select(document_key(), "doc_id", _normalized_content()), boundaries
    )

    range_window = Window.partitionBy("range").orderBy("content", keep_order("doc_id"))
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range", "run")
    runs_df = stage(
        ranged_df.repartitionById(len(boundaries) + 1, "range")
        .withColumn(
            "kept", ~F.lag("content").over(range_window).eqNullSafe(F.col("content"))
        )
        .withColumn("run", F.count_if("kept").over(cumulative_window))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("content", F.expr("if(kept AND on_edge, content, NULL)"))
        .withColumns(
            {
                "keep_id": keep_agg("doc_id").over(run_window),
                "group_size": F.count("*").over(run_window),
            }
        )
    )

    # Merge runs across range boundaries. Each range has two, so it adds at most two rows here.
    content_window = Window.partitionBy("content")
    merged_df = runs_df.filter("content IS NOT NULL").select(
        "range",
        "run",
        keep_agg("keep_id").over(content_window).alias("united_id"),
        F.sum("group_size").over(content_window).alias("united_size"),
        (
            F.row_number().over(content_window.orderBy(keep_order("keep_id"), "range"))
            == 1
        ).alias("wins"),
    )
    return runs_df.join(F.broadcast(merged_df), ["range", "run"], "left").selectExpr(
        "doc",
        "coalesce(united_id, keep_id) AS keep_id",
        "coalesce(united_size, group_size) AS group_size",
        "kept AND coalesce(wins, true) AS kept",
        "text_sha256",
    )
