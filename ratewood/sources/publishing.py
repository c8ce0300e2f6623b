"""Atomic, versioned writes to a directory.

Spark's overwrite mode deletes the old data before the new data exists. Here every write goes to
its own subdirectory and is committed by creating an empty marker file with the same name::

    policies/00000000-full-<uuid>/      full snapshot
    policies/00000001-part-<uuid>/      appended rows
    policies/_published/00000000-full-<uuid>
    policies/_published/00000001-part-<uuid>

Streaming writes also include the stream ID and batch number, so replays can be detected.

Uncommitted writes are never read and concurrent readers are unaffected. Nothing is renamed or
deleted, so this also works on object stores. Each location supports one writer at a time.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from ratewood.sources import files

_MARKER_DIR = "_published"
_VERSION_NAME_PATTERN = re.compile(r"(\d{8})-(full|part)-[0-9a-f]{32}(?:-(\w+)-(\d+))?")


class Batch(NamedTuple):
    """Identifies a micro-batch by stream ID and batch number."""

    stream: str
    number: int


class Version(NamedTuple):
    number: int
    is_full: bool
    path: str
    batch: Batch | None

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def get_marker_glob(location: str) -> str:
    return f"{location}/{_MARKER_DIR}/*"


def is_version_name(name: str) -> bool:
    return _VERSION_NAME_PATTERN.fullmatch(name) is not None


def list_versions(spark: SparkSession, location: str) -> Iterator[Version]:
    """Yield all committed versions, newest first."""
    matches = map(
        _VERSION_NAME_PATTERN.fullmatch,
        files.list_names_descending(spark, f"{location}/{_MARKER_DIR}"),
    )
    for match in filter(None, matches):
        batch = Batch(match[3], int(match[4])) if match[3] else None
        yield Version(
            int(match[1]), match[2] == "full", f"{location}/{match[0]}", batch
        )


def list_stream_versions(
    spark: SparkSession, location: str, stream_id: str
) -> Iterator[Version]:
    """Return the versions committed by the given stream, newest first."""
    return (
        v
        for v in list_versions(spark, location)
        if v.batch and v.batch.stream == stream_id
    )


def get_latest_version(spark: SparkSession, location: str) -> Version | None:
    return next(list_versions(spark, location), None)


def get_live_versions(
    spark: SparkSession, location: str, before: Batch | None = None
) -> list[Version]:
    """Return the latest full snapshot and all subsequent appends, oldest first.

    If ``before`` is given, only earlier batches of the same stream are considered.
    """
    versions = list_versions(spark, location)
    live_versions = []
    if before:
        stream_versions = list_stream_versions(spark, location, before.stream)
        versions = (
            version
            for version in stream_versions
            if version.batch.number < before.number
        )
    for version in versions:
        live_versions.append(version)
        if version.is_full:
            break
    return live_versions[::-1]


@contextmanager
def publishing(
    spark: SparkSession,
    location: str,
    batch: Batch | None = None,
    *,
    is_full: bool = True,
) -> Iterator[str]:
    """Yield the path of a new version, and commit it if the block succeeds."""
    latest = get_latest_version(spark, location)
    version_number = max(
        latest.number + 1 if latest else 0, batch.number if batch else 0
    )
    name = f"{version_number:08d}-{'full' if is_full else 'part'}-{uuid.uuid4().hex}"
    name += f"-{batch.stream}-{batch.number}" if batch else ""
    yield f"{location}/{name}"
    files.write_text(spark, f"{location}/{_MARKER_DIR}/{name}", "")
