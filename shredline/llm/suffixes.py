"""Repeated passages, found as groups of suffixes that agree in ``PASSAGE`` words.

A passage repeats where a window of ``PASSAGE`` words also begins in another document. All
suffixes that begin with the same window form one interval of the sorted suffixes; its two
smallest doc_ids tell every document in it which other one comes first. Overlapping windows
of a document join into one passage of full length.

Anchors (see ``anchors``) leave out the windows that cannot repeat, and cut texts into
stretches of windows with one anchor. Equal windows have equal anchors. So copies of a
whole stretch are merged first, and only where an anchor has different stretches are their
windows looked at one by one. Intervals are reduced before they are dealt to tasks, so a
passage that very many documents share does not fill one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shredline.llm.anchors import LAST_ID, keyed, shared_anchors, window_anchors
from shredline.llm.words import gram_hashes, pieces, run_hashes, word_hashes, word_spans
from shredline.session import materialize

PASSAGE = 50
GRAM = 8
STRETCH = "key long, id long, start int, anchor long, content long, windows array<long>"
#: Windows ``first`` to ``last`` of a stretch, and the two smallest doc_ids that have one of them.
RANGES = "array<struct<first: int, last: int, a: long, b: long>>"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of windows with one shared anchor, each window as a hash of its words."""
    for batch in batches:
        keys, ids, wanted = batch.column("key").to_numpy(), batch.column("id").to_numpy(), batch.column("anchors")
        for row, raw, at in pieces(batch.column("text")):
            starts, ends, bounds = word_spans(raw, at)
            words = word_hashes(raw, starts, ends)
            anchor = window_anchors(words, bounds, PASSAGE, GRAM)
            doc = np.repeat(np.arange(row, row + len(at) - 1), np.diff(bounds))
            edge = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])])[:len(anchor)])
            runs = np.searchsorted(doc[edge], np.arange(row, row + len(at)))
            shared = np.zeros(len(edge), bool)
            for i, (a, b) in enumerate(zip(runs, runs[1:]), row):
                shared[a:b] = np.isin(anchor[edge[a:b]].view(np.int64), wanted[i].values.to_numpy())
            first, size = edge[shared], np.diff(np.append(edge, len(anchor)))[shared]
            upto = np.cumsum(size)
            windows = gram_hashes(words, PASSAGE)[np.repeat(first - upto + size, size) + np.arange(int(size.sum()))]
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[doc[first]]), pa.array(ids[doc[first]]), pa.array((first - bounds[doc[first] - row]).astype(np.int32)),
                pa.array(anchor[first].view(np.int64)), pa.array(run_hashes(words, first, first + size + PASSAGE - 1).view(np.int64)),
                pa.ListArray.from_arrays(np.concatenate([[0], upto]).astype(np.int32), pa.array(windows.view(np.int64))),
            ], ["key", "id", "start", "anchor", "content", "windows"])


def _two_smallest(rows: DataFrame, by: str, *others: str) -> DataFrame:
    """For each value of ``by`` the two smallest doc_ids in the columns a and b of its rows,
    where a < b in each row or b is null. Tasks drop all larger ones before they exchange rows."""
    ranked = rows.withColumn("place", F.dense_rank().over(W.partitionBy(by).orderBy("a"))).where("place <= 2")
    second = F.when(F.col("place") == 2, F.col("a")).otherwise(F.col("b"))
    return ranked.groupBy(by).agg(*[F.first(c).alias(c) for c in others], F.min("a").alias("a"), F.min(second).alias("b"))


def _ranges(found: pa.Array) -> pa.Array:
    """Joins neighbouring windows of each row's stretch."""
    sizes = np.diff(found.offsets.to_numpy())
    row = np.repeat(np.arange(len(found)), sizes)
    at, a, b = (found.flatten().field(c).to_numpy() for c in ("at", "a", "b"))
    order = np.lexsort((at, row))
    row, at, a, b = row[order], at[order], a[order], b[order]
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)])[:len(row)])
    last = np.append(first[1:], len(row)) - 1
    least = np.minimum.reduceat(a, first)
    second = np.minimum.reduceat(np.where(a != np.repeat(least, last - first + 1), a, b), first)
    ranges = pa.StructArray.from_arrays([pa.array(c) for c in (at[first], at[last], least, second)], ["first", "last", "a", "b"])
    return pa.ListArray.from_arrays(np.searchsorted(row[first], np.arange(len(found) + 1)).astype(np.int32), ranges)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Columns doc_id, start_word, n_words, other_doc_id, is_copy: the passages of at least
    ``PASSAGE`` words that a document shares with others.

    other_doc_id is the smallest doc_id among all other documents that share a window of the
    passage; is_copy says that it comes before the document's own. A missing doc_id counts
    as larger than all others and comes out as null. Null, empty and short texts have no
    passages; repeats inside one document do not count, and neither do repeated rows."""
    texts = keyed(docs)
    wanted = shared_anchors(texts, PASSAGE, GRAM)
    stretches = materialize(texts.join(wanted.hint("shuffle_hash"), "key").select("key", "id", "text", "anchors").mapInArrow(_stretches, STRETCH))
    distinct = materialize(_two_smallest(
        stretches.select("content", "anchor", "windows", F.col("id").alias("a"), F.lit(None).cast("long").alias("b")), "content", "anchor", "windows")
        .withColumn("n", F.size("windows")))
    # where all documents agree in the whole stretch of an anchor, so do they in its windows
    differing = materialize(distinct.groupBy("anchor").agg(F.min("content").alias("x"), F.max("content").alias("y")).where("x < y").select("anchor"))
    # merged at any size: which side is small enough to broadcast changes with the input
    differing = differing.hint("merge")
    whole = distinct.where("b is not null").select("anchor", "content", "n", "a", "b").join(differing, "anchor", "left_anti").select(
        "content", F.array(F.struct(F.lit(0).alias("first"), (F.col("n") - 1).alias("last"), "a", "b")).cast(RANGES).alias("ranges"))
    mixed = materialize(distinct.select("anchor", "content", "windows", "a", "b").join(differing, "anchor", "left_semi"))
    intervals = materialize(_two_smallest(mixed.select(F.explode(F.array_distinct("windows")).alias("window"), "a", "b"), "window").where("b is not null"))
    joined_windows = F.arrow_udf(_ranges, RANGES)
    parts = (mixed.select("content", F.posexplode("windows").alias("at", "window")).join(intervals, "window")
             .groupBy("content").agg(F.collect_list(F.struct("at", "a", "b")).alias("found")).select("content", joined_windows("found").alias("ranges")))
    matches = stretches.select("content", "key", "id", "start").join(materialize(whole.union(parts)), "content").select(
        "key", "id", F.col("start").alias("from"), F.inline("ranges")).select(
        "key", "id", (F.col("from") + F.col("first")).alias("start"), (F.col("from") + F.col("last") + PASSAGE).alias("stop"),
        F.when(F.col("a") == F.col("id"), F.col("b")).otherwise(F.col("a")).alias("other"))
    by_start = W.partitionBy("key", "id").orderBy("start", "stop")
    reached = F.max("stop").over(by_start.rowsBetween(W.unboundedPreceding, -1))
    fresh = F.when(F.col("start") <= reached, 0).otherwise(1)
    joined = matches.distinct().withColumn("fresh", fresh).withColumn("passage", F.sum("fresh").over(by_start)).groupBy("key", "id", "passage").agg(
        F.min("start").alias("start_word"), F.max("stop").alias("stop"), F.min("other").alias("other"))
    name = lambda c: F.when(F.col(c) != LAST_ID, F.col(c))
    return joined.select(name("id").alias("doc_id"), "start_word", (F.col("stop") - F.col("start_word")).alias("n_words"),
                         name("other").alias("other_doc_id"), (F.col("other") < F.col("id")).alias("is_copy"))


def passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The passages of 50 words and more that documents share with one another."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
