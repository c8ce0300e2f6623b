"""Queries that run each operator on a data directory, as functions of ``(spark, data_dir)``.

The directory contains the ``documents``, ``labels`` and ``pages`` tables as ``<name>.parquet``.
Where an operator outputs text or token ids, its query reports their sizes and digests.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewood.llm.exact_dedup import find_exact_duplicates
from ratewood.llm.html_extraction import extract_main_text
from ratewood.llm.language_id import fit_language_model
from ratewood.llm.line_dedup import remove_repeated_lines
from ratewood.llm.mixing import MixPlan, cycled_weights, mix_sources
from ratewood.llm.packing import pack_documents
from ratewood.llm.quality_classifier import co_train
from ratewood.llm.quality_rules import calibrate_rules
from ratewood.llm.simhash_dedup import find_near_duplicates
from ratewood.llm.suffix_dedup import remove_repeated_passages

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with a budget of 1.5x the corpus, cycling source weights through 5, 2 and 1."""
    return mix_sources(docs, cycled_weights(5, 2, 1), budget=1.5, max_epochs=2)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the segments of packed 2,048-token sequences, with token ids replaced by a CRC-32.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, window=2048
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "queue",
        "doc_place",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is in repeats of 400+ bytes, and a digest of the rest."""
    return remove_repeated_passages(
        read(spark, data_dir, "documents"), window=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability from co-trained text and metadata classifiers."""
    _, scores_df = co_train(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    return scores_df


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words `build_standard_mix` samples per document, with its source's target."""
    usage_df = build_standard_mix(read(spark, data_dir, "documents")).usage()
    return usage_df.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "source"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes its language's calibrated rules."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    results_df = calibrate_rules(docs, labels).verdicts(docs)
    return results_df.selectExpr(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, count_as="n_removed_lines")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    is_held_out = F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, false)")
    docs = read(spark, data_dir, "documents")
    predictions_df = fit_language_model(docs.filter(~is_held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    return find_exact_duplicates(read(spark, data_dir, "documents"), keep="largest")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read(spark, data_dir, "pages"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return clusters_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_manifest` on all documents."""
    return build_packing_manifest(read(spark, data_dir, "documents"))
