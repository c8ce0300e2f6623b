"""Helpers for task functions that process Arrow batches with NumPy."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert Spark DDL to an Arrow schema. Requires a session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``n_rows`` rows, regardless of the Arrow batch size."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while table.num_rows >= n_rows:
            yield table.slice(0, n_rows)
            table = table.slice(n_rows)
        pending = table.to_batches() if table.num_rows else []
    if pending:
        yield pa.Table.from_batches(pending)


def stack_columns(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack integer columns into an array of shape (columns, rows)."""
    return np.array([table[name].to_numpy() for name in columns], dtype=np.int64)


def pack_rows(values: np.ndarray) -> pa.Array:
    """Pack each row of a contiguous array as binary, which Spark shuffles without decoding."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values[0].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def unpack_rows(packed: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `pack_rows` as doubles. Zero-copy if the input has a single chunk."""
    array = packed.chunk(0) if packed.num_chunks == 1 else packed.combine_chunks()
    _, offsets, data = array.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(array.type) else np.int32
    start, stop = np.frombuffer(offsets, offset_type)[
        [array.offset, array.offset + len(array)]
    ]
    return np.frombuffer(data[int(start) : int(stop)]).reshape(len(array), -1)


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. A 2-D array holds one key per column."""
    changed = np.atleast_2d(keys[..., 1:] != keys[..., :-1]).any(axis=0)
    return np.flatnonzero(np.concatenate(([True], changed)))
