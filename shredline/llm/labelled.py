"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its doc_id as text, modulo ``folds``. Null without id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> DataFrame:
    """Columns doc_id, text, label, weight of at most ``per_class`` documents of each class.

    Only rows of ``labels`` that are ``usable`` and have the label 0 or 1 count. The sample
    is the same on every run (the smallest hashes of doc_id). ``weight`` restores the
    classes' shares among all usable labels."""
    known = labels.where(usable & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    sizes = dict(known.groupBy("label").count().collect())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = [known.where(F.col("label") == c).orderBy(*order).limit(per_class)
              .withColumn("weight", F.lit(sizes.get(c, 0) / max(1, min(per_class, sizes.get(c, 0))))) for c in (0.0, 1.0)]
    # at most 2 * per_class narrow rows
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
