"""Helpers for joining human-annotated quality labels to documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.operators.joins import fits_broadcast


def prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop unlabelled documents, but only if a broadcast join can avoid shuffling the texts."""
    ids_df = labels.select("doc_id")
    return (
        docs.join(F.broadcast(ids_df), "doc_id", "left_semi")
        if fits_broadcast(ids_df)
        else docs
    )


def with_labels(df: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Add a ``good`` column to rows keyed by ``doc``, from a table of ``doc_id`` and ``quality``.

    Only quality values 0 and 1 are valid. Duplicate labels count once; conflicting ones are dropped.
    """
    valid_df = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    mean_quality_df = valid_df.groupBy("doc_id").agg(F.avg("quality").alias("mean"))
    consistent_df = mean_quality_df.filter("mean IN (0, 1)").selectExpr(
        "struct(doc_id, 0L)", "mean = 1"
    )
    # Null ids match no label, so salt them with the text hash to avoid skewing a single task.
    join_key = F.expr("struct(doc.doc_id, if(doc.doc_id IS NULL, doc.text_hash, 0L))")
    keyed_df = df.withColumn("_label_key", join_key)
    return keyed_df.join(
        consistent_df.toDF("_label_key", "good"), "_label_key", how
    ).drop("_label_key")
