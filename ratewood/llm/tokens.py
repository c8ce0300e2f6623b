"""Batch tokenization using the ``tokenizers`` library."""

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from ratewood.llm.arrays import split_words

# Latin-1 letters, which have no special cases under Unicode normalisation or case folding.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = ".,:;!?#$%&*)"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"

_PROBE_TEXT = f"  It's 42 {_LETTERS}{_TRAILING_PUNCTUATION}\tÉté,\n\nnaïve (Words). x-ray\x0bΟΔΟΣ 語 é "
_WORD_BATCH_SIZE = 256
_TEXT_BATCH_SIZE = 256
_STEMS_REMEMBERED = 1 << 19


class BatchTokenizer:
    """Encodes texts like ``encode(text, add_special_tokens=False)`` and appends ``end_id`` to each.

    A tokenizer that uses an end-of-word suffix and ignores case and whitespace encodes a word the
    same way in any context. For such tokenizers, each distinct word in a batch is encoded once and
    the first half million are cached for later batches, which is several times faster. All other
    tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        n_ids = max(*vocabulary.values(), end_id) + 1
        self.dtype = np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")
        self._end_id = end_id
        self._stems = pa.array([], pa.string())
        self._stem_ids = self._encode_whole(self._stems)

        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(n_ids, bool)
        self.by_word = bool(suffix)
        if suffix:
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = 1
            probe = pa.array([_PROBE_TEXT])
            self.by_word = self._encode_by_word(probe) == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the offsets delimiting each."""
        id_lists = (self.by_word and self._encode_by_word(texts)) or self._encode_whole(
            texts
        )
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        list_type = pa.list_(pa.from_numpy_dtype(self.dtype))
        parts = [pa.array([], list_type)]
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts.slice(start, _TEXT_BATCH_SIZE).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(pa.array([encoding.ids for encoding in encodings], list_type))
        return pa.concat_arrays(parts)

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray | None:
        """Encode stems in batches; return None unless each has exactly one end-of-word token."""
        bounds = np.r_[0 : len(stems) : _WORD_BATCH_SIZE, len(stems)].astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(bounds, stems), " ")
        ids = self._encode_whole(joined).values
        end_offsets = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if len(end_offsets) != len(stems):
            return None
        return pa.ListArray.from_arrays(np.r_[0, end_offsets].astype(np.int32), ids)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray | None:
        """Encode plain words as a lowercase stem plus trailing punctuation, and others as is."""
        words, offsets = split_words(texts.cast(pa.string()))
        distinct_words = words.dictionary
        is_plain = pc.match_substring_regex(distinct_words, _PLAIN_WORD_PATTERN)
        stems = pc.utf8_lower(pc.ascii_rtrim(distinct_words, _TRAILING_PUNCTUATION))
        stems = pa.concat_arrays([self._stems, pc.if_else(is_plain, stems, None)])
        stems = stems.dictionary_encode()[len(self._stems) :]
        punctuation = pc.utf8_ltrim(distinct_words, _LETTERS)
        remainders = pc.if_else(
            is_plain, punctuation, distinct_words
        ).dictionary_encode()

        new_ids = self._encode_stems(stems.dictionary[len(self._stems) :])
        if new_ids is None:
            return None
        stem_ids = pa.concat_arrays([self._stem_ids, new_ids])
        self._stems = stems.dictionary[:_STEMS_REMEMBERED]
        self._stem_ids = stem_ids[:_STEMS_REMEMBERED]

        lookup_table = pa.concat_arrays(
            [stem_ids, self._encode_whole(remainders.dictionary)]
        )
        stem_indices = stems.indices.fill_null(-1).to_numpy()
        remainder_indices = remainders.indices.to_numpy()
        lookup_indices = np.c_[stem_indices, remainder_indices + len(stem_ids)].ravel()
        parts = lookup_table.take(pa.array(lookup_indices, mask=lookup_indices < 0))
        ids_by_word = pa.ListArray.from_arrays(
            parts.offsets.to_numpy()[::2], parts.values
        )
        encoded_words = ids_by_word.take(words.indices)
        return pa.ListArray.from_arrays(
            encoded_words.offsets.to_numpy()[offsets], encoded_words.values
        )


class SharedTokenizer:
    """Broadcasts a tokenizer file to the executors; tasks on the same worker share one instance."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        tokenizer_json = Path(tokenizer_file).read_text("utf-8")
        self._sent = spark.sparkContext.broadcast(
            {"arguments": (tokenizer_json, end_id)}
        )

    def get(self) -> BatchTokenizer:
        """Return the worker's tokenizer, cached until it runs a task without this broadcast."""
        cache = self._sent.value
        if "tokenizer" not in cache:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            cache["tokenizer"] = BatchTokenizer(*cache["arguments"])
        return cache["tokenizer"]
