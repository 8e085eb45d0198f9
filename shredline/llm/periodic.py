"""Periodic runs of words inside documents, such as a phrase that a broken page repeats.

A run is a stretch of words with a smallest period: words that far apart are identical. It
holds the period at least twice, has ``min_words`` words or more, and no neighbouring word
extends it. All runs of a document are found, however long or nested they are.

Two suffixes of a text that begin ``d`` words apart and agree in at least ``d`` words show a
stretch of period ``d``. Suffixes are united into classes by falling length of their common
prefix, as Kruskal's algorithm takes edges. Each class keeps its positions in order, and the
smaller class goes into the larger one. Positions that become neighbours there, at a distance
within the common prefix, seed a run. A neighbour in between would have come in earlier with
a shorter period, so each run is seeded with its smallest period.

Positions whose next ``min_words / 2`` words occur once in a document cannot seed a run and
are left out beforehand.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredline.llm.bpe import bound_batches
from shredline.llm.words import mix, pieces, word_hashes, word_spans

MIN_WORDS = 12
#: Comes after every position.
END = 1 << 62
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _suffix_classes(words: np.ndarray, bounds: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that agree with another one of their text in ``shortest`` words or more, in
    suffix order, and the common prefix of each with the one before it (zero: under ``shortest``)."""
    n = len(words)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # a word is another symbol in every text, so nothing agrees across texts or beyond an end
    keys, at = mix(words + mix(text.astype(np.uint64))), np.arange(n)
    slots, length, ahead, ranks = at, 1, 0, []
    while len(at):
        order = np.argsort(keys)
        at, keys = at[order], keys[order]
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank = np.full(n + 1, -1, np.int32) if not ranks else ranks[-1][1].copy()
        rank[at] = slots[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        length += ahead
        ranks.append((length, rank))
        if fresh.all():
            break
        if length == shortest:  # from here on only positions with an equal count
            alike = ~fresh | ~np.append(fresh[1:], True)
            at, slots = at[alike], slots[alike]
        ahead = min(length, shortest - length) if length < shortest else length
        keys = rank[at].astype(np.int64) * (n + 1) + rank[np.minimum(at + ahead, n)] + 1
    if length < shortest:
        return at[:0], at[:0]
    a, b = at[:-1], at[1:]
    common = np.zeros(len(a), np.int64)
    for length, rank in reversed(ranks):
        common += np.where(rank[np.minimum(a + common, n)] == rank[np.minimum(b + common, n)], length, 0)
    return at, np.concatenate([[0], np.where(common < shortest, 0, common)])


def _seeds(at: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Rows position, distance, common prefix of the neighbours that show a period."""
    owner, members, found = list(range(len(at))), [[p] for p in at.tolist()], []

    def find(i: int) -> int:
        while owner[i] != i:
            owner[i] = i = owner[owner[i]]
        return i

    edges = np.flatnonzero(common)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    for i, agree in zip(edges.tolist(), common[edges].tolist()):
        large, small = find(i - 1), find(i)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        owner[small], into, fresh, before = large, members[large], members[small], -1
        for p, after in zip(fresh, [*fresh[1:], END]):
            k = bisect_left(into, p)
            # the neighbours from the other class, not those that came along
            if k and p - into[k - 1] <= agree and into[k - 1] != before:
                found.append((into[k - 1], p - into[k - 1], agree))
            if k < len(into) and into[k] - p <= agree and into[k] < after:
                found.append((p, into[k] - p, agree))
            into.insert(k, p)
            before = p
        members[small] = None
    return np.array(found, np.int64).reshape(-1, 3)


def word_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """Start, length and period of all runs, ordered by start and period. ``words`` holds a
    value for each word of all texts, ``bounds`` where each text begins."""
    start, period, agree = _seeds(*_suffix_classes(words, bounds, -(-min_words // 2))).T
    first = np.isin(start, bounds)
    begins = first | (words[start - 1] != words[start + period - 1])
    start, period, length = start[begins], period[begins], (agree + period)[begins]
    order = np.lexsort((period, start))
    order = order[length[order] >= min_words]
    return start[order], length[order], period[order]


def _collapsed(text: bytes, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> tuple[int, str]:
    """A text's number of words, and those outside the repeats of its runs."""
    words = text.split()  # splits at ASCII white space only
    n = len(words)
    if len(start):
        depth = np.zeros(n + 1, np.int64)
        np.add.at(depth, start + period, 1)
        np.add.at(depth, start + length, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0).tolist()]
    return n, b" ".join(words).decode()


def periodic_runs(text: Column, min_words: int = MIN_WORDS) -> Column:
    """Column: a struct of ``n_words``, ``runs`` (start, length and period of each run, by
    start, then period) and ``collapsed``, the words without the repeats: of every run the
    first period stays. Null and empty texts have no words and no runs."""

    def run(texts: pa.Array) -> pa.Array:
        counts, starts, lengths, periods, sizes, left = [], [], [], [], [], []
        for _, raw, at in pieces(texts):
            word_starts, word_ends, bounds = word_spans(raw, at)
            start, length, period = word_runs(word_hashes(raw, word_starts, word_ends), bounds, min_words)
            cut, data = np.searchsorted(start, bounds), raw.tobytes()
            start = start - np.repeat(bounds[:-1], np.diff(cut))
            for i, (a, b) in enumerate(zip(cut, cut[1:])):
                n, kept = _collapsed(data[at[i]:at[i + 1]], start[a:b], length[a:b], period[a:b])
                counts.append(n)
                left.append(kept)
            sizes.append(np.diff(cut))
            for all_, new in zip((starts, lengths, periods), (start, length, period)):
                all_.append(new)
        none = np.empty(0, np.int64)
        found = pa.StructArray.from_arrays([pa.array(np.concatenate([none, *c])) for c in (starts, lengths, periods)], fields=list(RUNS.value_type))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([none, *sizes]))]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(offsets, found), pa.array(left, pa.string())], ["n_words", "runs", "collapsed"])

    return F.arrow_udf(run, "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")(text)


def run_report(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """For every document: how many runs it has, the longest one (of equal ones the first,
    then that of the smallest period; without runs null), and digests of all runs and of the
    text without their repeats. Repeated rows and rows without doc_id each give a row."""
    bound_batches(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs(F.col("text"), min_words).alias("r")).select("doc_id", "r.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("shorter"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.shorter")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("1000 * -longest.shorter div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
