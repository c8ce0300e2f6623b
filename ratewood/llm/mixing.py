"""Mix sources to target weights, interleaved so that the weights hold throughout the output.

Each source's documents are reshuffled per epoch, concatenated up to the source's target size, and
split into blocks of equal word count. The van der Corput sequence, mapped through the cumulative
source shares, assigns a source to each output slot, and a source's k-th slot gets its k-th block.
Any contiguous range of the mix is within O(log n) blocks of every source's target share.

Sources, slots and blocks are all DataFrames, and ranks and running totals are range-partitioned,
so neither a very large source nor a very large number of sources ends up in a single partition.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewood.functions.values import literal_array
from ratewood.llm.documents import WORD_PATTERN, document_key, wrap_rows, text_or_empty
from ratewood.operators.joins import broadcast_if_small, look_up, salted_join
from ratewood.operators.ordering import with_row_index, with_running_total
from ratewood.workspace import stage, staging, get_compute_partition_count


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Column:
    """Build a weight expression from a per-source mapping, with a default for unlisted sources."""
    weight_cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*weight_cases, F.lit(float(default_weight)))


def cycled_weights(*weights: float) -> Column:
    """Assign weights cyclically to the sources in code point order, with null last."""
    return literal_array(weights, "double")[
        (F.col("source_no") % len(weights)).cast("int")
    ]


@dataclass(frozen=True)
class MixPlan:
    """The document spans that make up a mix, and their order.

    Attributes:
        rows: One row per input row, with a unique ``row_no``, its ``doc``, ``source`` and ``size``
            in words, and the ``source_size`` and ``target`` of its source.
        pieces: The span of ``length`` words from ``start`` that a ``row_no`` contributes to a block
            in an ``epoch``. The mix is ordered by ``slot``, which has gaps, and then ``offset``.
    """

    docs: DataFrame
    rows: DataFrame
    pieces: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return `rows` with the number of words ``taken`` from each, summed over all epochs."""
        words_taken = self.pieces.groupBy("row_no").agg(F.sum("length").alias("taken"))
        return self.rows.join(words_taken, "row_no", "left").fillna(0, ["taken"])

    def documents(self) -> DataFrame:
        """Return the input rows unchanged, each repeated as many times as the mix samples it.

        A source's final, truncated document is included if at least half of it is used. Duplicate
        rows split their count evenly, with rounding.

        The text is never shuffled: each row only compares its sort key with the last sampled key
        of its source.
        """
        usage_by_doc = self.usage().filter("size > 0").groupBy("source", "doc")
        epochs = usage_by_doc.agg(
            F.expr("int(round(sum(taken) / sum(size))) - 1 AS epoch")
        )
        last_keys = (
            epochs.filter("epoch >= 0")
            .groupBy("source")
            .agg(F.max(_shuffle_key(self.seed)))
        )
        non_empty_docs = wrap_rows(
            self.docs.filter(F.col("text").rlike(WORD_PATTERN))
        ).select("*", "row.source")
        return (
            look_up(
                non_empty_docs,
                stage(last_keys.toDF("source", "last_turn")),
                ["source"],
                "inner",
            )
            .withColumn("epoch", F.col("last_turn.epoch"))
            .withColumn("is_reached", _shuffle_key(self.seed) <= F.col("last_turn"))
            .selectExpr("inline(array_repeat(row, epoch + int(is_reached)))")
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate a word budget across the sources by weight, and schedule their blocks.

    Words are split on ASCII whitespace. Texts that are null or have no words have size 0 and are
    never sampled. A null source is treated as its own source, and duplicate rows as separate
    documents. The result is deterministic for a given seed, regardless of input partitioning.
    Columns other than ``doc_id``, ``text`` and ``source`` are ignored.

    Args:
        weight: An expression over ``source``, its rank ``source_no`` and its ``source_size``, such
            as `named_weights` or ``pow("source_size", 0.7)``. Only sources with a positive weight
            are sampled.
        budget: The size of the mix, as a multiple of the total word count of the input.
        max_epochs: Caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight. If every source is capped, the mix is
            smaller than the budget.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "the budget must not be negative, and epochs and blocks must be positive"
        )
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    row_no = F.monotonically_increasing_id().alias("row_no")
    with staging(docs.sparkSession) as stage_temp:
        doc_sizes = stage_temp(
            docs.select(row_no, document_key(), F.struct("source").alias("key"), size)
        )
        source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        source_sizes = source_sizes.select("*", "key.source")
        sources = with_row_index(
            source_sizes, [F.asc_nulls_last("source")], "source_no"
        )
        sources = sources.withColumn(
            "weight", F.greatest(weight.cast("double"), F.lit(0.0))
        )
        sources = _with_target_sizes(sources, budget, max_epochs)
        sources = sources.selectExpr("*", "bigint(round(target)) AS quota")
        sources = sources.selectExpr("*", f"ceil(quota / {block_words}) AS blocks")
        sources = stage_temp(with_running_total(sources, [], "source_no", "blocks"))
        rows = stage(salted_join(doc_sizes, sources, "key", ["row_no"]))
        slots = _schedule_blocks(sources)
    pieces = (
        _split_into_blocks(rows, max_epochs, block_words, seed)
        .join(slots, "block")
        .drop("block")
    )
    rows = rows.select("row_no", "doc", "source", "size", "source_size", "target")
    return MixPlan(docs, rows, pieces, seed)


def _with_target_sizes(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` size by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    weight = F.col("weight")
    max_words = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * level)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(max_words.cast("double"), weight * level)
            )
        level = next_level


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to every ``block``. Blocks are numbered globally across sources.

    The first 2**k van der Corput points, scaled by 2**k, are a permutation of the integers below
    2**k. Dropping the points past the last block leaves each source exactly one slot per block.
    """
    spark = sources.sparkSession
    sources = sources.filter("blocks > 0")
    n_sources, n_blocks = sources.agg(
        F.count("*"), F.expr("coalesce(sum(blocks), 0)")
    ).first()
    n_bits = max((n_blocks - 1).bit_length(), 1)
    reversed_bits = (
        f"shiftleft(shiftright(id, {bit}) & 1, {n_bits - 1 - bit})"
        for bit in range(n_bits)
    )
    points = spark.range(1 << n_bits).selectExpr(
        "id AS slot", f"{' | '.join(reversed_bits)} AS point"
    )

    # Range-join points to source intervals via a grid with a few cells per source and task.
    cell_width = max(
        math.ceil(n_blocks / (n_sources + 4 * get_compute_partition_count(spark))), 1
    )
    cells = f"sequence(blocks_before div {cell_width}, (blocks_before + blocks - 1) div {cell_width})"
    intervals = sources.selectExpr(
        "source_no", "blocks_before", "blocks", f"explode({cells}) cell"
    )
    slots = (
        points.withColumn("cell", F.expr(f"point div {cell_width}"))
        .join(broadcast_if_small(intervals), "cell")
        .filter("point - blocks_before BETWEEN 0 AND blocks - 1")
        .select("source_no", "slot")
    )
    return with_row_index(slots, ["source_no", "slot"], "block").drop("source_no")


def _shuffle_key(seed: int) -> Column:
    """Build the sort key that orders a source by ``epoch``, then pseudo-randomly by ``doc``."""
    return F.expr(f"struct(epoch, xxhash64({seed}L, epoch, doc) AS draw, doc)")


def _split_into_blocks(
    rows: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source once per epoch, and split its first ``quota`` words into blocks."""
    epoch_rows = (
        rows.withColumn("epoch", F.expr(f"explode(sequence(0, {max_epochs - 1}))"))
        .filter("size > 0 AND epoch * source_size < quota")
        .withColumn("place", F.struct(_shuffle_key(seed).alias("turn"), "row_no"))
        .select("source_no", "place", "size", "quota", "blocks_before")
    )
    with_offsets = with_running_total(epoch_rows, ["source_no"], "place", "size")
    with_offsets = with_offsets.filter("size_before < quota")
    block_nos = f"sequence(size_before div {block_words}, (stop - 1) div {block_words})"
    return (
        with_offsets.withColumn("stop", F.expr("least(size_before + size, quota)"))
        .withColumn("block_no", F.expr(f"explode({block_nos})"))
        .withColumn("first", F.expr(f"greatest(size_before, block_no * {block_words})"))
        .selectExpr(
            "place.row_no",
            "place.turn.doc.doc_id",
            "place.turn.epoch",
            "first - size_before AS start",
            f"least(stop, (block_no + 1) * {block_words}) - first AS length",
            f"first % {block_words} AS offset",
            "blocks_before + block_no AS block",
        )
    )
