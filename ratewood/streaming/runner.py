"""Shared file sources and query startup for the streaming jobs.

Each job processes micro-batches with the batch operators and tags its writes with the stream ID
and batch number (see `ratewood.sources.tables.write_batch`). The checkpoint is stored inside the
job's output directory, which keeps progress and output consistent.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from ratewood.sources import files, publishing
from ratewood.sources.publishing import Batch
from ratewood.sources.tables import has_external_files
from ratewood.workspace import new_scratch_path, session_settings

BatchHandler = Callable[[DataFrame, Batch], None]

BATCH_BYTES_PER_CORE = 128 << 20

_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Late requests are never dropped, so state is never evicted and must be stored off-heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    Attributes:
        interval: Processing-time trigger interval, such as ``"10 seconds"``. If unset, the stream
            processes the available files and then stops.
        max_files: Maximum number of files per micro-batch. If unset, a batch reads whole files up
            to `BATCH_BYTES_PER_CORE` per core, so a backlog is processed incrementally.
    """

    interval: str | None = None
    max_files: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        file_limit = {"maxFilesPerTrigger": self.max_files}
        byte_limit = {"maxBytesPerTrigger": max_bytes}
        rate_limit = byte_limit if self.max_files is None else file_limit
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        return spark.readStream.options(maxFileAge="36500d", **rate_limit)


AVAILABLE_NOW = Pace()


def _get_or_init_stream_value(
    spark: SparkSession, folder: str, key: str, first_value: object
) -> str:
    """Return a value set on the stream's first run and persisted as the name of an empty file."""
    location = f"{folder}/_checkpoint/{key}"
    if value := next(files.list_names_descending(spark, location), None):
        return value
    files.write_text(spark, f"{location}/{first_value}", "")
    return str(first_value)


def get_initial_batch(spark: SparkSession, folder: str) -> Batch:
    """Return batch 0 of the stream that writes to ``folder``, reserved for its initial state."""
    return Batch(
        _get_or_init_stream_value(spark, folder, "stream", uuid.uuid4().hex), 0
    )


def start(
    stream_df: DataFrame, handle: BatchHandler, folder: str, pace: Pace
) -> StreamingQuery:
    """Start or resume a query that calls ``handle`` on each micro-batch, numbered from 1."""
    stream_id = get_initial_batch(stream_df.sparkSession, folder).stream
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: handle(df, Batch(stream_id, batch_id + 1))
    )
    with session_settings(stream_df.sparkSession, _STATE_STORE_CONFIG):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/_checkpoint"
        )


def start_on_table(
    spark: SparkSession,
    source: str,
    schema: StructType,
    handle: BatchHandler,
    folder: str,
    pace: Pace,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Call `start` on a Parquet file, a Parquet landing directory or a versioned table.

    For a versioned table, the stream reads the versions that are live on its first run and all
    later commits, but never uncommitted writes. Spark fixes source paths at query start, so a
    long-running stream uses a watcher query that runs a catch-up query whenever new files appear.
    """
    live_versions = publishing.get_live_versions(spark, source)
    first_version = int(
        _get_or_init_stream_value(
            spark,
            folder,
            "first-version",
            live_versions[0].number if live_versions else 0,
        )
    )

    def start_query(path: str, trigger_config: Pace) -> StreamingQuery:
        stream_df = trigger_config.reader(spark).schema(schema).parquet(path)
        return start(prepare(stream_df), handle, folder, trigger_config)

    def start_catch_up_query() -> StreamingQuery:
        versions = publishing.list_versions(spark, source)
        names = ",".join(
            version.name for version in versions if version.number >= first_version
        )
        return start_query(
            f"{source}/{{{names}}}" if names else source, Pace(None, pace.max_files)
        )

    def on_new_files(batch_df: DataFrame, batch_id: int) -> None:
        query = start_catch_up_query()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    if files.is_file(spark, source):
        # File sources require a directory or glob, so use a glob that matches only this file.
        return start_query(f"{source[:-1]}[{source[-1]}]", pace)
    if not live_versions and has_external_files(spark, source):
        return start_query(source, pace)
    if not pace.interval:
        return start_catch_up_query()
    marker_glob = publishing.get_marker_glob(source)
    file_streams = (
        AVAILABLE_NOW.reader(spark).text(path) for path in (source, marker_glob)
    )
    watcher = DataFrame.union(*file_streams).writeStream.foreachBatch(on_new_files)
    watcher = watcher.trigger(processingTime=pace.interval)
    return watcher.start(checkpointLocation=new_scratch_path(spark, "watcher"))
