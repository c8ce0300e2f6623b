"""Exact substring deduplication: remove every long repeated passage using suffix sorting.

A suffix array is several times the size of its corpus, so it is built one bucket at a time and
never stored. Suffixes are partitioned so that all occurrences of a repeat share a bucket
(`suffix_buckets`). Buckets are counted before any text is shuffled, since a bucket used only once
cannot contain a repeat. The rest are sorted with a difference cover (`suffix_sorting`), and equal
adjacent suffixes identify the repeats. Hashes are used only for partitioning; equality is always
checked on the bytes themselves.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.llm.arrays import chunks
from ratewood.llm.documents import (
    get_column_ddl,
    document_key,
    repartition_if_few_row_groups,
    text_or_empty,
)
from ratewood.llm.suffix_buckets import find_repeats, find_runs, thin_out
from ratewood.llm.suffix_sorting import MIN_DEPTH
from ratewood.operators.joins import salted_join
from ratewood.workspace import Stage, stage, staging

# Each time a hot bucket is split, its runs get shorter by this factor.
_RUN_SHRINKAGE = 16
_TASK_BYTES = 16 << 20
_REMOVAL_CHUNK_BYTES = 4 << 20


def remove_repeated_passages(
    docs: DataFrame, window: int = 400, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    All occurrences are removed, including the first. Texts are compared as UTF-8 bytes. A match
    never crosses a document boundary, but its occurrences may be in the same document and may
    overlap. Only repeats in the input count, not those created by a removal.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Repeated rows
    are duplicates of each other, so both lose their text. Ids may be null or non-unique; other
    columns are ignored.

    Args:
        bucket_bytes: Buckets larger than this are split before sorting. This bounds task memory
            and does not affect the result.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
        ``start`` and ``stop``, and the ``kept`` bytes. ``kept`` is binary because a span boundary
        can split a multi-byte character.
    """
    if window < MIN_DEPTH:
        raise ValueError(f"the window must be at least {MIN_DEPTH} bytes")
    texts_df = docs.select(document_key(), text_or_empty().cast("binary").alias("data"))
    piece_col = F.struct("doc", F.lit(0).cast("long").alias("start")).alias("piece")
    with staging(docs.sparkSession) as keep:
        span_dfs = _find_repeated_spans(
            texts_df.select(piece_col, "data"), window, bucket_bytes, keep
        )
        span_expr = "struct(piece.start + offset AS start, piece.start + offset + n_bytes AS stop)"
        by_document = reduce(DataFrame.union, span_dfs).groupBy("piece.doc")
        spans_df = stage(
            by_document.agg(F.expr(f"sort_array(collect_set({span_expr})) AS spans"))
        )
    joined_df = texts_df.join(spans_df.hint("shuffle_hash"), "doc", "left")
    output_ddl = (
        "n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    )
    return joined_df.select("doc.doc_id", "data", "spans").mapInArrow(
        _remove_spans_from_batches, f"{get_column_ddl(docs, 'doc_id')}, {output_ddl}"
    )


def _find_repeated_spans(
    pieces: DataFrame, window: int, bucket_bytes: int, keep: Stage
) -> Iterator[DataFrame]:
    """Yield DataFrames of the repeated spans in ``pieces``: ``piece``, ``offset``, ``n_bytes``.

    A hot bucket, such as one for a passage found in a third of all documents, is not sorted whole.
    Its identical slices are counted, the distinct slices are sorted in chunks, and each chunk's
    distinct windows are re-bucketed using longer anchors. This reduces periodic text, which longer
    anchors would split at every byte, to a single period first. In the last possible iteration the
    anchor spans the whole window, so each bucket holds a single string.
    """
    span_schema = f"{get_column_ddl(pieces, 'piece')}, offset long, n_bytes long"
    run_schema = f"{span_schema}, anchor long, uses long"
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism

    def find_bucket_repeats(slices_df: DataFrame, n_bytes: int) -> DataFrame:
        partitioned_df = slices_df.select("anchor", "piece", "data")
        partitioned_df = partitioned_df.repartition(
            max(parallelism, n_bytes // _TASK_BYTES), "anchor"
        )
        sorted_df = partitioned_df.sortWithinPartitions("anchor")
        return keep(
            sorted_df.mapInArrow(partial(find_repeats, window=window), span_schema)
        )

    slack = window * 3 // 4
    while True:
        find_runs_fn = partial(find_runs, window=window, anchor_bytes=window - slack)
        runs = keep(
            repartition_if_few_row_groups(pieces).mapInArrow(find_runs_fn, run_schema)
        )
        sizes_df = runs.groupBy("anchor").agg(
            F.expr("sum(uses) uses"), F.expr("sum(n_bytes) size")
        )
        buckets_df = keep(sizes_df.filter("uses > 1").drop("uses"))
        n_bytes, max_size = buckets_df.agg(F.sum("size"), F.max("size")).first()
        slices_df = _slices(
            pieces, salted_join(runs, buckets_df, "anchor", ["piece", "offset"])
        )
        if (max_size or 0) <= bucket_bytes:
            yield find_bucket_repeats(slices_df, n_bytes or 0)
            return

        slices_df, is_hot = keep(slices_df), F.col("size") > bucket_bytes
        yield find_bucket_repeats(slices_df.filter(~is_hot), n_bytes)
        hot_df = slices_df.filter(is_hot)
        agg_exprs = F.min("piece").alias("piece"), F.count("*").alias("copies")
        distinct_df = keep(hot_df.groupBy("anchor", "data").agg(*agg_exprs))
        duplicate_keys_df = distinct_df.filter("copies > 1").select("data")
        duplicates_df = salted_join(
            hot_df, duplicate_keys_df, "data", ["piece"], "left_semi"
        )
        yield duplicates_df.selectExpr(
            "piece", "0L AS offset", "bigint(length(data)) AS n_bytes"
        )
        if not slack:
            yield find_bucket_repeats(distinct_df, distinct_df.count() * window)
            return
        sorted_slices_df = distinct_df.sortWithinPartitions("anchor")
        dedup_fn = partial(thin_out, window=window)
        deduped_df = keep(
            sorted_slices_df.mapInArrow(dedup_fn, f"{span_schema}, data binary")
        )
        yield deduped_df.filter("data IS NULL").drop("data")
        piece_expr = "struct(piece.doc AS doc, piece.start + offset AS start) AS piece"
        pieces = deduped_df.filter("data IS NOT NULL").selectExpr(piece_expr, "data")
        slack //= _RUN_SHRINKAGE


def _slices(pieces: DataFrame, runs: DataFrame) -> DataFrame:
    """Extract the bytes of each run from its piece, returning every run as a new piece."""
    run_col = F.struct("anchor", "size", "offset", "n_bytes")
    runs_by_piece_df = runs.groupBy("piece").agg(F.collect_set(run_col).alias("runs"))
    return pieces.join(runs_by_piece_df.hint("shuffle_hash"), "piece").selectExpr(
        """inline(transform(runs, run -> struct(
            run.anchor AS anchor,
            run.size AS size,
            struct(piece.doc AS doc, piece.start + run.offset AS start) AS piece,
            substring(data, int(run.offset) + 1, int(run.n_bytes)) AS data)))"""
    )


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    for batch in chunks(batches, "data", _REMOVAL_CHUNK_BYTES):
        texts = batch["data"].to_pylist()
        merged = [_merge_spans(spans or []) for spans in batch["spans"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(merged, span_type),
                "kept": pa.array(map(_remove_spans, texts, merged), pa.binary()),
            }
        )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Merge sorted spans that overlap or are adjacent."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["stop"])
        else:
            merged.append((span["start"], span["stop"]))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
