"""Identify the language of documents with a byte-level recurrent network.

The network is trained on a bounded, class-balanced sample of labelled snippets drawn with Spark.
At inference, tasks classify every byte and mean-pool the probabilities per document. Texts are split
into segments and processed in batches, so any length needs only bounded memory and no shuffle.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.llm.arrays import chunks
from ratewood.llm.byte_gru import PADDING, ByteGru, train_byte_gru
from ratewood.llm.documents import (
    get_column_ddl,
    repartition_if_few_row_groups,
    deterministic_uniform,
    text_or_empty,
)
from ratewood.operators.joins import broadcast_if_small

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SNIPPET_BYTES = 64
_MAX_SNIPPETS_PER_TEXT = 64
_SEGMENT_BYTES = 192
_SEGMENTS_PER_BATCH = 1024
_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. Both are absent if there was no training data."""

    languages: tuple[str, ...]
    network: ByteGru | None

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the most probable ``lang_pred`` and its probability ``score`` per row.

        Predictions depend only on the text, so duplicate rows get the same result and other columns
        are ignored. Text that is null or has no letters is `UNDETERMINED` with score 0, as is all
        text if the model has no languages. Ties go to the first language in code point order.
        """
        text_df = repartition_if_few_row_groups(
            docs.select("doc_id", text_or_empty().alias("text"))
        )
        schema = f"{get_column_ddl(text_df, 'doc_id')}, lang_pred string, score double"
        return text_df.mapInArrow(self._predict_batches, schema)

    def pooled_probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes."""
        segments, text_indices = _split_into_segments(texts, _SEGMENT_BYTES)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_indices), _SEGMENTS_PER_BATCH):
            batch_slice = slice(start, start + _SEGMENTS_PER_BATCH)
            byte_probs = self.network.probabilities(segments[:, batch_slice])
            byte_probs *= np.ascontiguousarray(
                segments[:, batch_slice] != PADDING, np.float32
            )[:, None]
            np.add.at(prob_sums, text_indices[batch_slice], byte_probs.sum(axis=0).T)
        return prob_sums / np.maximum(prob_sums.sum(axis=1, keepdims=True), 1e-30)

    def _predict_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        label_names = pa.array([*self.languages, UNDETERMINED])
        for batch in chunks(batches, "text", _CHUNK_BYTES):
            label_ids = np.full(len(batch), len(self.languages))
            scores = np.zeros(len(batch))
            if self.languages:
                row_indices = pc.indices_nonzero(
                    pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
                )
                texts = (
                    batch["text"].take(row_indices).cast(pa.large_binary()).to_pylist()
                )
                probs = self.pooled_probabilities(texts)
                label_ids[row_indices], scores[row_indices] = probs.argmax(
                    axis=1
                ), probs.max(axis=1)
            columns = {"lang_pred": label_names.take(label_ids), "score": scores}
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


def fit_language_model(
    labelled: DataFrame,
    max_snippets: int = 20_000,
    n_units: int = 8,
    n_updates: int = 300,
    batch_size: int = 64,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Args:
        max_snippets: Maximum size of the training sample. Snippets are drawn from random offsets
            in the texts, and the sample is balanced across languages.
        n_units: Hidden state size per direction. The default suits a handful of languages.
    """
    snippets = _sample_snippets(labelled, max_snippets, seed).collect()
    if not snippets:
        return LanguageModel((), None)
    languages = sorted({row.lang for row in snippets})
    language_to_id = {language: i for i, language in enumerate(languages)}
    data, _ = _split_into_segments(
        [bytes(row.snippet) for row in snippets], _SNIPPET_BYTES
    )
    labels = np.array([language_to_id[row.lang] for row in snippets])
    network = train_byte_gru(data, labels, n_units, n_updates, batch_size, seed)
    return LanguageModel(tuple(languages), network)


def _sample_snippets(labelled: DataFrame, max_snippets: int, seed: int) -> DataFrame:
    valid_df = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    text_df = valid_df.selectExpr("string(lang) AS lang", "binary(text) AS data")
    lang_counts_df = broadcast_if_small(text_df.groupBy("lang").count())
    snippets_per_text = F.lit(max_snippets / max(lang_counts_df.count(), 1)) / F.col(
        "count"
    )

    # Apply stochastic rounding to the fractional number of snippets per text.
    target_count = F.floor(snippets_per_text + deterministic_uniform("text_hash")).cast(
        "int"
    )
    capacity = F.ceil(F.length("data") / (_SNIPPET_BYTES / 2)).cast("int")
    n_starts = F.greatest(F.length("data") - _SNIPPET_BYTES + 1, F.lit(1))
    start = F.floor(deterministic_uniform("text_hash", "no") * n_starts).cast("int")
    return (
        text_df.join(lang_counts_df, "lang")
        .withColumn("text_hash", F.xxhash64(F.lit(seed), "data", "lang"))
        .withColumn(
            "n_snippets", F.least(target_count, capacity, F.lit(_MAX_SNIPPETS_PER_TEXT))
        )
        .filter("n_snippets > 0")
        .withColumn("no", F.expr("explode(sequence(1, n_snippets))"))
        .withColumn("snippet", F.substring("data", start + 1, _SNIPPET_BYTES))
        .select("lang", "snippet", F.xxhash64("no", "text_hash").alias("draw"))
        .orderBy("draw")
        .limit(max_snippets)
    )


def _split_into_segments(
    texts: Sequence[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded, ASCII-lowercased segments (one per column) and each segment's text index."""
    segment_counts = [math.ceil(len(text) / length) for text in texts]
    padded = (
        text.ljust(n * length, bytes([PADDING]))
        for text, n in zip(texts, segment_counts)
    )
    segments = np.frombuffer(b"".join(padded).lower(), np.uint8).reshape(-1, length).T
    return segments, np.repeat(np.arange(len(texts)), segment_counts)
