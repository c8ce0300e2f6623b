"""Word, character and repetition counts computed over full texts."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewood.llm.arrays import chunks, split_words

_WHITESPACE_BYTES = string.whitespace.encode()
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))

# The byte values counted by each field.
_COUNTED_BYTE_SETS = {
    "word_chars": bytes(range(256)).translate(
        None, _WHITESPACE_BYTES + _UTF8_CONTINUATIONS
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
COUNT_FIELDS = (
    "n_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_BYTE_SETS,
)

_REPEAT_WINDOW = 3
_CHUNK_BYTES = 1 << 18


def text_counts(text: Column) -> Column:
    """Return a struct column with the `COUNT_FIELDS` of a non-null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines are
    split on line feeds and blank lines are ignored; ``n_dup_lines`` counts duplicates of an earlier
    line. ``n_repeat_words`` counts the words covered by a trigram that occurs more than once.
    """
    count_udf = F.arrow_udf(
        _count_batch, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )
    # Mark as nondeterministic so that Spark does not re-evaluate the UDF for filters on the counts.
    return count_udf.asNondeterministic()(text)


def _count_batch(texts: pa.Array) -> pa.Array:
    text_chunks = chunks([pa.record_batch({"text": texts})], "text", _CHUNK_BYTES)
    return pa.StructArray.from_arrays(
        np.hstack([_compute_counts(chunk["text"]) for chunk in text_chunks]),
        COUNT_FIELDS,
    )


def _compute_counts(texts: pa.Array) -> np.ndarray:
    words, offsets = split_words(texts)
    n_words = np.diff(offsets)
    per_text_counts = [
        _count_lines_and_bytes(text)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    n_repeat_words = _count_repeat_words(words.indices.to_numpy(), n_words)
    return np.vstack(
        [n_words, n_repeat_words, np.transpose(per_text_counts)], dtype=np.int64
    )


def _count_lines_and_bytes(text: bytes) -> list[int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = (
        len(text) - len(text.translate(None, byte_set))
        for byte_set in _COUNTED_BYTE_SETS.values()
    )
    return [len(lines), len(lines) - len(set(lines)), *counts]


def _count_repeat_words(word_ids: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    text_indices = np.repeat(np.arange(len(n_words)), n_words)
    last_offset = _REPEAT_WINDOW - 1
    starts = np.flatnonzero(text_indices[:-last_offset] == text_indices[last_offset:])
    # Assign collision-free n-gram ids: start from the text index, then encode one word at a time.
    ngram_ids = text_indices[starts]
    for step in range(_REPEAT_WINDOW):
        keys = ngram_ids.astype(np.int64) << 32 | word_ids[starts + step]
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(text_indices), bool)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(text_indices[is_covered], minlength=len(n_words))
