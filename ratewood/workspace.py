"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewood.sources import files

Stage = Callable[[DataFrame], DataFrame]

# Shuffle files are no longer needed once the table has been written.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A cluster must name the folder. Only a local session falls back to a temporary one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="ratewood-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a small DataFrame, such as an aggregate, and truncate its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet so later scans can prune columns and push filters.

    The files are kept for the lifetime of the application. Use `staging` for temporary data that
    no returned DataFrame depends on.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "staged"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a `stage` function whose output is deleted when the context exits."""
    staging_dir = new_scratch_path(spark, "staging")
    try:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{staging_dir}/{uuid.uuid4().hex}"
        )
    finally:
        fs, path = files.resolve_hadoop_path(spark, staging_dir)
        fs.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit, so streams do not leak storage."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def repartition_if_needed(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan that has too few partitions to balance expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *keys)
        if rows.rdd.getNumPartitions() < 2 * parallelism
        else rows
    )


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage with little data.

    Adaptive query execution sizes partitions by bytes and would run such a stage on a few cores.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
