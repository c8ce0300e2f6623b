"""Build the two feature views used in co-training: text content and page metadata."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.llm.arrays import (
    build_binary_array,
    chunks,
    get_bytes_and_offsets,
    split_words,
)
from ratewood.llm.documents import (
    get_column_ddl,
    document_key,
    repartition_if_few_row_groups,
    text_or_empty,
)

VIEWS = ("content", "metadata")

_BIGRAM_BUCKETS = 251
_CONTENT_WIDTH = _BIGRAM_BUCKETS + 2
_METADATA_BUCKETS = 256
_CHUNK_BYTES = 1 << 18

# Each feature is hashed to a single indicator. Sizes are binned on a log scale.
_METADATA_FEATURES = (
    "source",
    "lang",
    "floor(log2(n_chars))",
    "floor(log2(n_lines))",
    "floor(2 * log2(n_words / n_lines))",
    "lang, floor(6 * log2(try_divide(n_chars, n_words)))",
)


def build_document_views(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc`` key and its `VIEWS`, a few hundred bytes of features.

    The content view holds hashed byte-bigram frequencies and two word repetition ratios, computed
    over the full text. The metadata view encodes only source, language, size and layout.
    """
    input_df = docs.select(
        document_key(), "source", "lang", "n_chars", text_or_empty().alias("text")
    )
    passthrough_ddl = get_column_ddl(input_df, "doc", "source", "lang", "n_chars")
    features_df = repartition_if_few_row_groups(input_df).mapInArrow(
        _featurize_batches,
        f"{passthrough_ddl}, n_words long, n_lines long, content binary",
    )
    bucket_cols = (
        F.expr(f"int(pmod(xxhash64({i}, {feature}), {_METADATA_BUCKETS}))")
        for i, feature in enumerate(_METADATA_FEATURES)
    )
    return features_df.select("doc", "content", F.array(*bucket_cols).alias("metadata"))


def build_view_matrix(batch: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    """Return the feature matrix for a view, with one row per document."""
    column = batch[view]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if view == "content":
        return get_bytes_and_offsets(column)[0].reshape(-1, _CONTENT_WIDTH) / 255
    matrix = np.zeros((len(column), _METADATA_BUCKETS))
    np.put_along_axis(
        matrix,
        column.flatten().to_numpy().reshape(-1, len(_METADATA_FEATURES)),
        1,
        axis=1,
    )
    return matrix


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_features = [
            _featurize_texts(chunk["text"])
            for chunk in chunks([batch], "text", _CHUNK_BYTES)
        ]
        n_words, n_lines, content = map(np.concatenate, zip(*chunk_features))
        content = build_binary_array(
            content.ravel(), np.arange(len(content) + 1) * _CONTENT_WIDTH
        )
        passthrough = batch.drop_columns("text")
        names = [*passthrough.column_names, "n_words", "n_lines", "content"]
        yield pa.record_batch([*passthrough.columns, n_words, n_lines, content], names)


def _featurize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's word count, line count and content features quantized to uint8."""
    n_texts = len(texts)
    data, offsets = get_bytes_and_offsets(texts)
    text_indices = np.repeat(np.arange(n_texts), np.diff(offsets))
    n_lines = np.bincount(text_indices[data == ord("\n")], minlength=n_texts) + 1
    buckets = (data[:-1] * np.uint16(97) + data[1:]) % np.uint16(_BIGRAM_BUCKETS)
    flat_indices = (text_indices[1:] * _BIGRAM_BUCKETS + buckets)[
        text_indices[1:] == text_indices[:-1]
    ]
    bigram_counts = np.bincount(
        flat_indices, minlength=n_texts * _BIGRAM_BUCKETS
    ).reshape(n_texts, -1)

    words, offsets = split_words(texts)
    n_words = np.diff(offsets).astype(np.int64)
    text_word_keys = (
        np.repeat(np.arange(n_texts), n_words) << 32 | words.indices.to_numpy()
    )
    # Count repeats of the previous word (original order) and of any earlier word (sorted order).
    repeat_counts = [
        np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_texts)
        for keys in (text_word_keys, np.sort(text_word_keys))
    ]
    bigram_features = np.sqrt(
        bigram_counts / np.maximum(bigram_counts.sum(axis=1, keepdims=True), 1)
    )
    features = np.c_[
        bigram_features, np.transpose(repeat_counts) / np.maximum(n_words, 1)[:, None]
    ]
    return n_words, n_lines, np.rint(255 * features).astype(np.uint8)
