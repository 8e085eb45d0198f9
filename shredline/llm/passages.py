"""Removal of repeated passages, found with FM-indexes.

A word is removed if a window of ``WINDOW`` words around it also starts in a document with
a smaller doc_id. Anchors (see ``anchors``) decide which stretches of text can repeat at all
and in which shard they meet: equal windows always land in the same shard. A shard indexes
its distinct stretches, each with the smallest doc_id that has it, and streams them through
the index. The interval of a window holds all its occurrences, so the smallest doc_id of
the interval tells every document whether it comes later.

Copies of a stretch are merged before the shards see them, and a document gets the answers
back by joins that Spark can split, so a passage that a third of all documents share does
not fill one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredline.llm.anchors import keyed, shared_anchors, window_anchors
from shredline.llm.fm_index import FmIndex, window_intervals
from shredline.llm.words import pieces, run_hashes, word_hashes, word_spans
from shredline.session import materialize, materialized

WINDOW = 13
GRAM = 5
#: Words that one index holds, apart from the last shard key's. Its arrays then fit a core's cache.
INDEX_WORDS = 200_000

STRETCH = "anchor long, content long, words binary, id long, key long, start int"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts documents into runs of windows with one shared anchor."""
    for batch in batches:
        keys, ids = batch.column("key").to_numpy(), batch.column("id").to_numpy()
        wanted = batch.column("anchors")
        for row, raw, at in pieces(batch.column("text")):
            starts, ends, bounds = word_spans(raw, at)
            words = word_hashes(raw, starts, ends)
            anchor = window_anchors(words, bounds, WINDOW, GRAM)
            doc = np.repeat(np.arange(row, row + len(at) - 1), np.diff(bounds))
            edge = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])])[:len(anchor)])
            runs = np.searchsorted(doc[edge], np.arange(row, row + len(at)))
            shared = np.zeros(len(edge), bool)
            for i, (a, b) in enumerate(zip(runs, runs[1:]), row):
                shared[a:b] = np.isin(anchor[edge[a:b]].view(np.int64), wanted[i].values.to_numpy())
            first, last = edge[shared], np.append(edge[1:], len(anchor))[shared] + WINDOW - 1
            size = last - first
            upto = np.cumsum(size)
            content = words[np.repeat(first - upto + size, size) + np.arange(int(size.sum()))]
            offsets = np.concatenate([[0], 8 * upto]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor[first].view(np.int64)), pa.array(run_hashes(words, first, last).view(np.int64)),
                pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(content)]),
                pa.array(ids[doc[first]]), pa.array(keys[doc[first]]), pa.array((first - bounds[doc[first] - row]).astype(np.int32)),
            ], ["anchor", "content", "words", "id", "key", "start"])


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads distinct stretches in the order of their anchors. Gives for each one the smallest
    doc_id of every window."""
    held: list[pa.RecordBatch] = []

    def search(table: pa.Table) -> pa.RecordBatch:
        content = table["words"].combine_chunks()
        sizes = pc.binary_length(content).to_numpy().astype(np.int64) // 8
        starts = np.cumsum(sizes + 1) - sizes - 1
        # a zero ends every stretch; no window reaches over it
        symbols = np.zeros(int((sizes + 1).sum()), np.uint64)
        filled = np.ones(len(symbols), bool)
        filled[starts + sizes] = False
        symbols[filled] = np.frombuffer(b"".join(content.to_pylist()), np.uint64)
        index = FmIndex(symbols, WINDOW)
        owner = np.repeat(table["first_id"].to_numpy(), sizes + 1)[index.order]
        smallest = np.minimum.reduceat(owner, index.group_start[:-1])
        where, low = window_intervals(index, symbols, starts, starts + sizes, WINDOW)
        firsts = np.zeros(len(symbols), np.int64)
        firsts[where] = smallest[index.group[low]]
        windows = sizes - WINDOW + 1
        flat = np.repeat(starts - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        offsets = np.concatenate([[0], np.cumsum(windows)]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [table["anchor"].combine_chunks(), table["content"].combine_chunks(), pa.ListArray.from_arrays(offsets, firsts[flat])],
            ["anchor", "content", "firsts"])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.column("words").nbytes for b in held) > 8 * INDEX_WORDS:
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if cut:
                yield search(table.slice(0, cut))
                held = table.slice(cut).to_batches()
    if held:
        yield search(pa.Table.from_batches(held))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Columns key, windows: the first words of each document's windows that also start in a
    document with a smaller doc_id. ``key`` is that of ``anchors.keyed``."""
    texts = keyed(docs)
    wanted = shared_anchors(texts, WINDOW, GRAM)
    cut = texts.join(wanted.hint("shuffle_hash"), "key").select("key", "id", "text", "anchors").mapInArrow(_stretches, STRETCH)
    with materialized(cut) as stretches:
        distinct = stretches.groupBy("anchor", "content").agg(F.min("id").alias("first_id"), F.first("words").alias("words"))
        searched = distinct.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
            _search_shard, "anchor long, content long, firsts array<long>")
        with materialized(searched) as firsts:
            later = stretches.select("anchor", "content", "id", "key", "start").join(firsts, ["anchor", "content"]).select(
                "key", F.filter(F.transform("firsts", lambda f, i: F.when(f < F.col("id"), F.col("start") + i)), lambda w: w.isNotNull()).alias("windows"))
            return materialize(later.where(F.size("windows") > 0).groupBy("key").agg(F.flatten(F.collect_set("windows")).alias("windows")))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_words, n_removed, kept (the words that are left, joined by spaces).

    Null and empty texts have no words. A missing doc_id counts as larger than all others.
    Documents that share a doc_id do not remove each other's words, so repeated rows stay
    alike."""

    def run(texts: pa.Array, windows: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, windows):
            words = (text.as_py() or "").encode().split()  # splits at ASCII white space only
            gone = np.zeros(len(words) + 1, np.int64)
            if found.is_valid:
                at = found.values.to_numpy()
                np.add.at(gone, at, 1)
                np.add.at(gone, at + WINDOW, -1)
            kept = np.cumsum(gone)[:-1] == 0
            rows.append((len(words), int(len(words) - kept.sum()), b" ".join([w for w, k in zip(words, kept.tolist()) if k]).decode()))
        names = ["n_words", "n_removed", "kept"]
        return pa.array([dict(zip(names, r)) for r in rows], pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    cut = F.arrow_udf(run, "n_words long, n_removed long, kept string")
    found = repeated_windows(docs)
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key")).join(found.hint("shuffle_hash"), "key", "left")
    return rows.select("doc_id", cut("text", "windows").alias("r")).select("doc_id", "r.*")


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: words, words removed as repeats, and a digest of what is left."""
    cut = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
