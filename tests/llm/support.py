"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from functools import reduce
from operator import xor

from ratewood.workspace import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"

_SYLLABLES = "an be cor di em fa gu hi jo ka lu mi no pe qui ra so tu ve wo".split()


def generate_text(seed, n_words, syllables=_SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark, texts, **overrides):
    """Create a documents DataFrame with IDs from 0 and a default language and source.

    Pass a list of values as a keyword argument to override a column.
    """
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [text and len(text) or None for text in texts],
    }
    return create_local_df(
        spark, zip(*(defaults | overrides).values(), strict=True), DOCUMENT_SCHEMA
    )


def make_fingerprint_clusters(spark):
    """Return a DataFrame of clustered signed fingerprints and a signed-to-unsigned mapping."""
    rng = random.Random(0)
    centres = [0, *(rng.getrandbits(64) for _ in range(7))]
    bit_flips = (rng.sample(range(64), rng.randint(0, 5)) for _ in range(1200))
    fingerprints = {
        reduce(xor, (1 << bit for bit in bits), rng.choice(centres))
        for bits in bit_flips
    }
    signed_to_unsigned = {value - (value >> 63 << 64): value for value in fingerprints}
    return (
        create_local_df(spark, zip(signed_to_unsigned), "fingerprint long"),
        signed_to_unsigned,
    )


def count_shuffles_with_column(df, column):
    """Count the Exchange nodes in the physical plan whose input includes ``column``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
