"""Finds the documents that may share passages, by content-selected anchors.

Every window of ``span`` words has an anchor, the smallest hash among its runs of ``gram``
words. Equal windows have equal anchors wherever they stand, and neighbouring windows
mostly share theirs, so a document has few of them. A window whose anchor occurs in no
other document is not repeated; only the others have to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shredline.llm.words import fits, gram_hashes, pieces, sliding, word_hashes, word_spans
from shredline.session import materialize, materialized

#: Stands for a missing doc_id, which so comes after all others.
LAST_ID = (1 << 63) - 1


def window_anchors(words: np.ndarray, bounds: np.ndarray, span: int, gram: int) -> np.ndarray:
    """The anchor of the window at each word; zero where no whole window fits in the text."""
    out = np.zeros(len(words), np.uint64)
    if len(words) >= span:
        least = sliding(np.maximum(gram_hashes(words, gram), np.uint64(1)), span - gram + 1, np.minimum)
        out[:len(least)] = np.where(fits(bounds, span, len(least)), least, np.uint64(0))
    return out


def keyed(docs: DataFrame) -> DataFrame:
    """key, id, text: rows that agree in doc_id and text have one key."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), "text")


def shared_anchors(texts: DataFrame, span: int, gram: int) -> DataFrame:
    """Columns key, anchors: each document's anchors that other documents have as well."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column("key").to_numpy(), batch.column("id").to_numpy()
            for row, raw, at in pieces(batch.column("text")):
                starts, ends, bounds = word_spans(raw, at)
                anchor = window_anchors(word_hashes(raw, starts, ends), bounds, span, gram)
                doc = np.repeat(np.arange(row, row + len(at) - 1), np.diff(bounds))
                first = np.flatnonzero((anchor != 0) & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])])[:len(anchor)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[first].view(np.int64)), pa.array(keys[doc[first]]), pa.array(ids[doc[first]])], ["anchor", "key", "id"])

    with materialized(texts.mapInArrow(run, "anchor long, key long, id long")) as found:
        shared = found.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("anchor")
        return materialize(found.select("anchor", "key").join(shared, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("anchors")))
