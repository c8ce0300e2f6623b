"""Helpers for building document keys and joining computed attributes back to documents."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewood.sources import files

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROW_GROUP_BYTES = 128 << 20


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def document_key() -> Column:
    """Return the ``doc`` key, which sorts by id and identifies a text despite duplicate or null ids.

    The key depends only on the row, so it is deterministic across task retries.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc"
    )


def get_column_ddl(df: DataFrame, *columns: str) -> str:
    """Return the schema DDL for the given columns, so a task can pass through any data type."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.select(*columns).dtypes)


def deterministic_uniform(*cols: Column | str) -> Column:
    """Return a deterministic, hash-based uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def repartition_if_few_row_groups(df: DataFrame) -> DataFrame:
    """Repartition ahead of CPU-heavy work if the input has too few row groups to use all cores."""
    spark, paths = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    row_group_counts = (
        files.size(spark, unquote(path)) // _ROW_GROUP_BYTES + 1 for path in paths
    )
    return (
        df.repartition(n_cores)
        if 0 < len(paths) < n_cores and sum(row_group_counts) < n_cores
        else df
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Return the ``doc`` key and the full row as a ``row`` struct, avoiding column name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def join_document_attributes(
    docs: DataFrame, attributes_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `wrap_rows` output to one narrow attribute row per ``doc``, without sorting the texts."""
    return wrap_rows(docs).join(attributes_df.hint("shuffle_hash"), "doc", how)


def select_distinct_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc`` key is in ``keys_df``, deduplicated by that key."""
    # The join can reuse the deduplication shuffle only if the key types match exactly.
    join_key = F.col("doc").cast(keys_df.schema["doc"].dataType)
    deduped_df = wrap_rows(docs).withColumn("doc", join_key).dropDuplicates(["doc"])
    return deduped_df.join(keys_df.hint("shuffle_hash"), "doc", "left_semi").select(
        "row.*"
    )
