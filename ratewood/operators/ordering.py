"""Ranks, running totals and top-N rows that never sort a whole table or group in one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewood.functions.values import literal_array, quoted, row_hash
from ratewood.workspace import checkpoint, stage, get_compute_partition_count

HISTOGRAM_BITS = 12

# Materialise the remaining candidate keys once they fall below this fraction of the rows scanned.
_MATERIALISE_FRACTION = 1 / 16

# monotonically_increasing_id() stores the partition ID above a row counter of this many bits.
_ROW_COUNTER_BITS = 33


def with_row_index(
    rows: DataFrame, order: Sequence[Column | str], name: str = "row_index"
) -> DataFrame:
    """Add a consecutive, zero-based row index. Only identical rows may tie in ``order``.

    Rows are range-partitioned on the full sort key and indexed in parallel, so a skewed leading
    column is spread over many tasks. The partitions are materialised before they are counted,
    because Spark resamples the range boundaries on every evaluation.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = stage(partitioned.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, _ROW_COUNTER_BITS).cast("int")
    sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    local_index = F.col(name) % (1 << _ROW_COUNTER_BITS)
    return partitioned.withColumn(
        name, literal_array(offsets, "bigint")[partition_id] + local_index
    )


def with_running_total(
    rows: DataFrame, by: Sequence[str], order: str, value_col: str
) -> DataFrame:
    """Add each group's exclusive running sum, ``<value_col>_before``, and ``<value_col>_total``.

    ``order`` must be unique within a group and ``by`` must not be null. Groups are
    range-partitioned and summed in parallel; only one subtotal per partition is combined.
    """
    before_col = f"{value_col}_before"
    total_col = f"{value_col}_total"
    partitioned = rows.repartitionByRange(*by, order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = checkpoint(partitioned)

    def sum_preceding(partition_cols: Sequence[str], sort_key: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_key)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value_col).over(preceding), F.lit(0))

    subtotal_keys = [*by, "_range"]
    subtotals = partitioned.groupBy(*subtotal_keys).agg(
        F.sum(value_col).alias(value_col)
    )
    offsets = subtotals.select(
        *subtotal_keys,
        sum_preceding(by, "_range").alias("_offset"),
        F.sum(value_col).over(Window.partitionBy(*by)).alias(total_col),
    )
    return (
        partitioned.withColumn(before_col, sum_preceding(subtotal_keys, order))
        .join(offsets, subtotal_keys)
        .withColumn(before_col, F.expr(f"{before_col} + _offset"))
        .drop("_range", "_offset")
    )


class _KeyRange(NamedTuple):
    """A contiguous range of the sorted keys, with inclusive bounds."""

    low: int
    high: int
    first_rank: int
    n_rows: int

    @property
    def condition(self) -> str:
        return f"key BETWEEN {self.low}L AND {self.high}L"

    @property
    def shift(self) -> int:
        """The right shift that maps a key to its bucket. Small ranges get one bucket per key."""
        if self.n_rows <= 1 << HISTOGRAM_BITS:
            return 0
        return max((self.high - self.low).bit_length() - HISTOGRAM_BITS, 0)


_FULL_KEY_RANGE = _KeyRange(-(1 << 63), (1 << 63) - 1, 0, 1 << 64)


def find_keys_at_ranks(
    rows: DataFrame, key: Column, get_ranks: Callable[[int], Sequence[int]]
) -> tuple[int, list[int | None]]:
    """Find the exact keys at the requested ranks, without sorting or shuffling the rows.

    Each pass builds a histogram of a few thousand buckets around every target rank and narrows
    the search to one bucket. The full table is scanned two or three times; any later pass reads
    only the remaining candidate keys.

    Args:
        key: Unique, non-null integer.
        get_ranks: Returns the zero-based target ranks, given the row count.

    Returns:
        The row count, and the key at each rank; None for a rank beyond the last row.
    """
    keys_df = rows.select(key.cast("bigint").alias("key"))
    spans = _subdivide_ranges(keys_df, [_FULL_KEY_RANGE])
    n_rows = n_scanned = sum(span.n_rows for span in spans)
    ranks, span_by_rank = get_ranks(n_rows), {}
    while True:
        for rank in ranks:
            span_by_rank |= {
                rank: span
                for span in spans
                if 0 <= rank - span.first_rank < span.n_rows
            }
        unresolved = sorted(
            {span for span in span_by_rank.values() if span.low < span.high}
        )
        if not unresolved:
            break
        keys_df = keys_df.filter(" OR ".join(span.condition for span in unresolved))
        n_remaining = sum(span.n_rows for span in unresolved)
        if n_remaining < _MATERIALISE_FRACTION * n_scanned and any(
            span.shift for span in unresolved
        ):
            keys_df, n_scanned = stage(keys_df), n_remaining
        spans = _subdivide_ranges(keys_df, unresolved)
    if any(span.first_rank != rank for rank, span in span_by_rank.items()):
        raise ValueError(
            "the key is repeated, so the rows cannot be cut at exact sizes"
        )
    return n_rows, [
        span_by_rank[rank].low if rank in span_by_rank else None for rank in ranks
    ]


def _subdivide_ranges(keys_df: DataFrame, spans: list[_KeyRange]) -> list[_KeyRange]:
    """Build a histogram of the keys in each range and return the non-empty buckets."""
    when_clauses = " ".join(
        f"WHEN {span.condition} THEN {i}" for i, span in enumerate(spans)
    )
    shifts = ", ".join(str(span.shift) for span in spans)
    buckets = (
        keys_df.selectExpr("key", f"CASE {when_clauses} END AS span_no")
        .groupBy("span_no", F.expr(f"shiftright(key, array({shifts})[span_no])"))
        .agg(
            F.expr("min(key) AS low"),
            F.expr("max(key) AS high"),
            F.expr("count(*) AS n"),
        )
        .collect()
    )
    if any(bucket.low is None for bucket in buckets):
        raise ValueError("the key must not be null")
    next_ranks = [span.first_rank for span in spans]
    subranges = []
    for span_index, _, low, high, count in sorted(buckets):
        subranges.append(_KeyRange(low, high, next_ranks[span_index], count))
        next_ranks[span_index] += count
    if spans != [_FULL_KEY_RANGE] and next_ranks != [
        span.first_rank + span.n_rows for span in spans
    ]:
        raise RuntimeError("the rows changed between two passes")
    return subranges


def get_latest_per_key(
    rows: DataFrame, key: str, order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls first), plus any ``extra_aggs``.

    Partial aggregation runs before the shuffle, so a key with many versions stays cheap.
    """
    value_cols = [quoted(name) for name in rows.columns if name != key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    grouped = rows.groupBy(key).agg(latest, *extra_aggs)
    return grouped.select(key, "_latest.*", *grouped.columns[2:])


def get_top_n_per_group(
    rows: DataFrame, by: str, order: Sequence[Column], key: str, limit: int, name: str
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order``, then unique ``key``, ranked from 1.

    Groups are salted and ranked first, so the final window sees only the top rows of each salt.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order, key)
        )
        return candidates.withColumn(name, rank).filter(F.col(name) <= limit)

    salt = F.pmod(
        row_hash([key]), F.lit(get_compute_partition_count(rows.sparkSession))
    )
    return take_top_n(take_top_n(rows, by, salt), by)
