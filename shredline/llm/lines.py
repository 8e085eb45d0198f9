"""Removal of repeated line runs.

A run of lines counts once it holds ``min_words`` words. The copy that comes first (smallest
doc_id, then text, then position) keeps its lines; later copies lose them. What is deleted
are exactly the maximal runs that also stand earlier, short and blank lines included.

To find them it is enough to look at the shortest runs that count: for every line, the one
that begins with it and the one that ends with it. Each line of a longer repeated run lies
in one of these that is inside the run, and so is repeated with it. A line has two such runs
at most, however long the repeated run is, so copies are found in one grouping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shredline.llm.bpe import bound_batches
from shredline.llm.words import pieces, word_hashes, word_spans
from shredline.session import materialize

MIN_WORDS = 3
WORD = r"[^\x20\x09-\x0D]"
#: Stands for a missing doc_id, which so comes after all others.
LAST_ID = (1 << 63) - 1
DOC = ["id", "text_key"]


def _document_key() -> list[Column]:
    """Tells documents apart. Rows with the same doc_id and text are one document."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)), F.xxhash64("text")]


def shortest_runs(raw: np.ndarray, at: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """The runs of lines that hold ``min_words`` words and lose that with their last line, or
    with their first: text, first line, line after the last, and a hash of the run's bytes."""
    breaks = np.flatnonzero(raw == 10)
    # every text has one line more than line feeds; lines are numbered over all texts
    n_breaks = np.searchsorted(breaks, at)
    bounds = n_breaks + np.arange(len(at))
    text = np.repeat(np.arange(len(at) - 1), np.diff(bounds))
    begin, end = np.empty(bounds[-1], np.int64), np.empty(bounds[-1], np.int64)
    first, last = np.zeros(bounds[-1], bool), np.zeros(bounds[-1], bool)
    first[bounds[:-1]], last[bounds[1:] - 1] = True, True
    begin[first], begin[~first] = at[:-1], breaks + 1
    end[last], end[~last] = at[1:], breaks
    starts, _, _ = word_spans(raw, at)
    before, upto = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    line = np.arange(len(begin))
    stop = np.searchsorted(upto, before + min_words)
    start = np.searchsorted(before, upto - min_words, side="right") - 1
    ahead, back = stop < bounds[text + 1], start >= bounds[text]
    # a run that both rules give is taken once
    back[back] = stop[start[back]] != line[back]
    a, b = np.concatenate([line[ahead], start[back]]), np.concatenate([stop[ahead], line[back]])
    return text[a], a - bounds[text[a]], b + 1 - bounds[text[a]], word_hashes(raw, begin[a], end[b])


def _covered(runs: pa.Array) -> pa.Array:
    """The line numbers that each row's runs cover."""
    def lines(found: pa.StructArray) -> np.ndarray:
        line, stop = (found.field(c).to_numpy() for c in ("line", "stop"))
        depth = np.zeros(stop.max() + 1, np.int64)
        np.add.at(depth, line, 1)
        np.add.at(depth, stop, -1)
        return np.flatnonzero(np.cumsum(depth))

    return pa.array([lines(r.values) for r in runs], pa.list_(pa.int32()))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Columns id, text_key, lines: the line numbers (from 0) of every document that belong
    to a later copy of a run with at least ``min_words`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("id").to_numpy(), batch.column("text_key").to_numpy()
            for row, raw, at in pieces(batch.column("text")):
                text, line, stop, content = shortest_runs(raw, at, min_words)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[row + text]), pa.array(keys[row + text]), pa.array(line.astype(np.int32)),
                    pa.array(stop.astype(np.int32)), pa.array(content.view(np.int64))], [*DOC, "line", "stop", "content"])

    runs = materialize(docs.select(*[c.alias(n) for c, n in zip(_document_key(), DOC)], "text").mapInArrow(
        run, "id long, text_key long, line int, stop int, content long"))
    position = F.struct(*DOC, "line")
    firsts = materialize(runs.groupBy("content").agg(F.count("*").alias("copies"), F.min(position).alias("first"))
                         .where("copies > 1").select("content", "first"))
    later = runs.join(firsts, "content").where(position > F.col("first"))
    covered = F.arrow_udf(_covered, "array<int>")
    return later.groupBy(*DOC).agg(F.collect_list(F.struct("line", "stop")).alias("runs")).select(*DOC, covered("runs").alias("lines"))


def _without(texts: pa.Array, lines: pa.Array) -> pa.Array:
    def kept(text: str | None, drop: list[int] | None) -> str | None:
        if not drop or text is None:
            return text
        gone = set(drop)
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)

    return pa.array([kept(t.as_py(), d.as_py()) for t, d in zip(texts, lines)], pa.string())


def _cleaned(docs: DataFrame, min_words: int) -> DataFrame:
    """``docs`` with the columns __lines (deleted line numbers or null) and __text."""
    bound_batches(docs.sparkSession)
    id_, key = _document_key()
    marks = repeated_lines(docs.select("doc_id", "text"), min_words).select(
        F.col("id").alias("__id"), F.col("text_key").alias("__key"), F.col("lines").alias("__lines"))
    without = F.arrow_udf(_without, "string")
    return (docs.withColumns({"__id": id_, "__key": key}).join(marks, ["__id", "__key"], "left")
            .withColumn("__text", without("text", "__lines")))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the later copies of repeated line runs; n_chars, where there is such
    a column, follows the text.

    A document that loses its last word this way was a copy and is dropped. Documents that
    had no words (null, empty, white space) stay as they are. Rows that repeat another in
    doc_id and text get the same answer as it."""
    cleaned = _cleaned(docs, min_words).where(F.col("__lines").isNull() | F.col("__text").rlike(WORD))
    new = {"text": F.col("__text"), "n_chars": F.length("__text").cast("long")}
    return cleaned.select(*[
        F.when(F.col("__lines").isNull(), F.col(f"`{c}`")).otherwise(new[c]).alias(c) if c in new else F.col(f"`{c}`")
        for c in docs.columns])


def line_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: lines, lines deleted as later copies, and the text that is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return _cleaned(docs, MIN_WORDS).select(
        "doc_id", F.size(F.split("text", "\n")).alias("n_lines"),
        F.when(F.col("__lines").isNull(), 0).otherwise(F.size("__lines")).alias("n_removed"), F.col("__text").alias("text"))
