"""Pack tokenised documents into context windows that each match the target source mixture.

Each source has a queue, scheduled by deficit round-robin. In every round a queue is credited its
share of a window, emits as many whole tokens as its credit covers, and carries the remainder (its
deficit) into the next round. The resulting token stream is split into windows.

The scheduler state after any number of rounds has a closed form, so each task computes its exact
starting deficits without waiting for earlier tasks. The result matches a single sequential pass
regardless of partitioning. Texts are tokenised once and shuffled once.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewood.llm.arrays import (
    build_binary_array,
    chunks,
    get_bytes_and_offsets,
    find_run_boundaries,
)
from ratewood.llm.documents import (
    get_column_ddl,
    document_key,
    repartition_if_few_row_groups,
    deterministic_uniform,
    text_or_empty,
)
from ratewood.llm.tokens import SharedTokenizer
from ratewood.operators.joins import broadcast_if_small, look_up
from ratewood.operators.ordering import with_row_index
from ratewood.workspace import stage

# Credit is a fixed-point value with this many units per token.
CREDIT_PER_TOKEN = 1 << 16

_ID_BYTES = 4
_TEXT_CHUNK_BYTES = 6 << 20
_ID_CHUNK_BYTES = 4 << 20
_STATES_PER_CHUNK = 1 << 16
_SHARD_TOKENS = 8 << 20

# Bounds the size of the table of start offsets per shard and queue.
_MAX_SHARDS = 50_000


class DeficitRoundRobin:
    """A deficit round-robin schedule for queues of known length. Exhausted queues are skipped."""

    def __init__(self, lengths: Sequence[int], weights: Sequence[float], window: int):
        shares = np.array(weights, np.float64) / (sum(weights) or 1)
        self.lengths = np.array(lengths, np.int64)
        self.quanta = np.ceil(shares * window * CREDIT_PER_TOKEN).astype(np.int64)
        # Adjacent queues with the same length and quantum share a state, so compute it only once.
        self._alike = np.union1d(
            find_run_boundaries(self.lengths), find_run_boundaries(self.quanta)
        )

    def state(
        self, queue: int | np.ndarray, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a queue's emitted token count and deficit after the given number of rounds."""
        length = self.lengths[queue]
        quantum = self.quanta[queue]
        credit = np.minimum(rounds, self._round_of(queue, length - 1) + 1) * quantum
        return np.divmod(
            np.minimum(credit, length * CREDIT_PER_TOKEN), CREDIT_PER_TOKEN
        )

    def turns(self, queue: int, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the queue offset and output offset of each turn that serves a token range."""
        min_turn_tokens = max(self.quanta[queue] // CREDIT_PER_TOKEN, 1)
        rounds = np.unique(
            self._round_of(queue, np.r_[start:stop:min_turn_tokens, stop - 1])
        )
        # Earlier queues have already been served in the same round.
        output_offsets = self._given(0, queue, rounds + 1) + self._given(
            queue, len(self.lengths), rounds
        )
        return self.state(queue, rounds)[0], output_offsets

    def _given(self, start: int, stop: int, rounds: np.ndarray) -> np.ndarray:
        """Sum the tokens emitted by a range of queues after the given number of rounds."""
        counts = np.diff(self._alike.clip(start, stop))
        queues = self._alike[:-1][counts > 0]
        counts = counts[counts > 0]
        emitted = np.zeros_like(rounds)
        step = _STATES_PER_CHUNK // len(rounds) + 1
        for i in range(0, len(queues), step):
            emitted += (
                counts[i : i + step] @ self.state(queues[i : i + step, None], rounds)[0]
            )
        return emitted

    def _round_of(
        self, queue: int | np.ndarray, token_offsets: np.ndarray
    ) -> np.ndarray:
        return ((token_offsets + 1) * CREDIT_PER_TOKEN - 1) // self.quanta[queue]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Tokenise documents and split them into pieces that fill every window except the last.

    Every token belongs to exactly one piece. A null or empty text yields only ``end_id``, and a
    null source is treated as its own source. Duplicate rows are packed separately and can be
    distinguished by ``doc_place``. The result is deterministic for a given seed. Columns other
    than ``doc_id``, ``text`` and ``source`` are ignored.

    Args:
        tokenizer_file: Path to a local ``tokenizers`` JSON file, which is shipped to the executors.
        end_id: The token id appended to each document.
        weights: Positive weight per source; unlisted queues have weight 1. When a queue is
            exhausted, the others fill the windows. By default each source is weighted by its token
            count, so every window has the same mixture as the whole corpus.
        max_queues: By default every source has its own queue. If set, the smallest sources beyond
            the limit share the last queue, and only their combined share of a window is controlled.

    Returns:
        One row per piece, with ``doc_id``, its ``start`` in the document, ``length``,
        ``doc_tokens``, ``sequence_id``, its ``offset`` in the sequence, ``queue``, ``doc_place``
        (the document's offset in that queue), and ``ids`` as little-endian unsigned 32-bit integers.
    """
    has_no_queue = max_queues is not None and max_queues < 1
    if window < 1 or has_no_queue or min((weights or {}).values(), default=1) <= 0:
        raise ValueError(
            "the window, the number of queues and all weights must be positive"
        )
    texts = repartition_if_few_row_groups(
        docs.select(document_key(), "source", text_or_empty().alias("text"))
    )
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file, end_id)
    tokenise = partial(_tokenise_batches, tokenizer=tokenizer)
    passthrough_ddl = get_column_ddl(texts, "doc", "source")
    tokens = stage(
        texts.mapInArrow(tokenise, f"{passthrough_ddl}, doc_tokens long, ids binary")
    )

    queues, lengths, shares = _assign_queues(tokens, weights, max_queues)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = min(max(parallelism, sum(lengths) // _SHARD_TOKENS), _MAX_SHARDS)
    queued = look_up(tokens, queues, ["source"]).withColumn(
        "draw", deterministic_uniform(F.lit(seed), "doc")
    )
    queued = queued.withColumn("shard", F.floor(F.col("draw") * n_shards).cast("int"))

    shard_sizes = queued.groupBy("shard", "queue").agg(
        F.sum("doc_tokens").alias("size")
    )
    running_total = F.sum("size").over(Window.partitionBy("queue").orderBy("shard"))
    shard_starts = shard_sizes.select(
        "shard", "queue", (running_total - F.col("size")).alias("shard_start")
    )

    split_shard = partial(
        _split_into_pieces,
        schedule=DeficitRoundRobin(lengths, shares, window),
        window=window,
    )
    piece_ddl = "start long, length long, doc_tokens long, sequence_id long, offset long, queue int"
    return (
        queued.join(broadcast_if_small(shard_starts), ["shard", "queue"])
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("queue", "draw", "doc")
        .select("doc.doc_id", "queue", "shard_start", "doc_tokens", "ids")
        .mapInArrow(
            split_shard,
            f"{get_column_ddl(docs, 'doc_id')}, {piece_ddl}, doc_place long, ids binary",
        )
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    A short sequence is padded to the window size, unless its length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    ids = F.expr("aggregate(parts, binary(''), (head, part) -> concat(head, part.ids))")
    n_bytes = F.expr(
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {window})) * {_ID_BYTES}"
    )
    padded = F.rpad(ids, n_bytes, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))).alias(
        "ids"
    )
    offsets = F.col("parts.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded)


def _assign_queues(
    tokens: DataFrame, weights: Mapping[str | None, float] | None, max_queues: int
) -> tuple[DataFrame, list[int], list[float]]:
    """Map each ``source`` to a ``queue``, largest first, and collect queue lengths and weights."""
    weight_cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in (weights or {}).items()
    )
    totals = tokens.groupBy("source").agg(F.sum("doc_tokens").alias("n_tokens"))
    totals = totals.withColumn(
        "weight", F.coalesce(*weight_cases, F.lit(None).cast("double"))
    )
    ranked = with_row_index(
        totals, [F.isnull("weight"), F.desc("n_tokens"), "source"], "queue"
    )
    last_queue = max(max_queues - 1, len(weights or ())) if max_queues else None
    sources = ranked.withColumn(
        "queue", F.least("queue", F.lit(last_queue)).cast("int")
    )
    share = F.coalesce(F.max("weight"), F.lit(1.0)) if weights else F.sum("n_tokens")
    queues = sources.groupBy("queue").agg(
        F.sum("n_tokens").alias("length"), share.alias("share")
    )
    queue_stats = queues.toArrow().sort_by("queue")
    return (
        sources.select("source", "queue"),
        queue_stats["length"].to_pylist(),
        queue_stats["share"].to_pylist(),
    )


def _tokenise_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: SharedTokenizer
) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text", _TEXT_CHUNK_BYTES):
        ids, offsets = tokenizer.get().encode(batch["text"])
        columns = {
            "doc_tokens": np.diff(offsets),
            "ids": build_binary_array(ids, offsets),
        }
        yield pa.record_batch(
            {"doc": batch["doc"], "source": batch["source"], **columns}
        )


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], schedule: DeficitRoundRobin, window: int
) -> Iterator[pa.RecordBatch]:
    """Split one shard's documents into scheduled pieces. The input must be sorted by queue."""
    queue_offsets = {}
    for batch in chunks(batches, "ids", _ID_CHUNK_BYTES):
        for run_start, run_stop in pairwise(
            find_run_boundaries(batch["queue"].to_numpy())
        ):
            docs = batch.slice(run_start, run_stop - run_start)
            queue = docs["queue"][0].as_py()
            start = queue_offsets.get(queue, docs["shard_start"][0].as_py())
            doc_offsets = start + np.r_[0, np.cumsum(docs["doc_tokens"].to_numpy())]
            queue_offsets[queue] = doc_offsets[-1]
            yield _pieces(
                docs,
                doc_offsets,
                *schedule.turns(queue, start, doc_offsets[-1]),
                window,
            )


def _pieces(
    docs: pa.RecordBatch,
    doc_offsets: np.ndarray,
    turn_starts: np.ndarray,
    output_offsets: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Split a queue's token range at every document, turn and window boundary."""
    start, stop = doc_offsets[0], doc_offsets[-1]
    # A turn is never longer than a window, so it contains at most one window start.
    window_starts = turn_starts + -output_offsets % window
    window_starts = window_starts[window_starts < np.r_[turn_starts[1:], stop]]
    split_points = np.unique(
        np.clip(np.r_[doc_offsets, turn_starts, window_starts], start, stop)
    )
    piece_starts = split_points[:-1]
    doc_idx, turn_idx = (
        bounds.searchsorted(piece_starts, "right") - 1
        for bounds in (doc_offsets, turn_starts)
    )
    sequence_ids, offsets = np.divmod(
        output_offsets[turn_idx] + piece_starts - turn_starts[turn_idx], window
    )

    id_bytes, _ = get_bytes_and_offsets(docs["ids"])
    ids = id_bytes.view(f"<u{len(id_bytes) // (stop - start)}").astype(f"<u{_ID_BYTES}")
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": piece_starts - doc_offsets[doc_idx],
            "length": np.diff(split_points),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "queue": docs["queue"].take(doc_idx),
            "doc_place": doc_offsets[doc_idx],
            "ids": build_binary_array(ids, split_points - start),
        }
    )
