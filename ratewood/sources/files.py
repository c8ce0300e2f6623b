"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def size(spark: SparkSession, location: str) -> int:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.getFileStatus(path).getLen()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def list_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a directory's entry names in descending order, or nothing if it does not exist.

    Names are fetched lazily, since a streaming query creates one entry per micro-batch.
    """
    fs, pattern = resolve_hadoop_path(spark, f"{folder}/*")
    entries = fs.globStatus(pattern) or []
    return (entries[i].getPath().getName() for i in reversed(range(len(entries))))


def list_hidden_entries(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the relative paths of entries whose names begin with ``_`` or ``.``."""
    depth = 1
    while True:
        fs, all_entries_glob = resolve_hadoop_path(spark, folder + "/*" * depth)
        if not fs.globStatus(all_entries_glob):
            return
        _, hidden_entries_glob = resolve_hadoop_path(
            spark, folder + "/*" * (depth - 1) + "/[_.]*"
        )
        for entry in fs.globStatus(hidden_entries_glob):
            yield "/".join(entry.getPath().toString().split("/")[-depth:])
        depth += 1


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
