"""Near-duplicate documents by SimHash and bit-sliced comparison.

A document's fingerprint sums up its word shingles in 64 bits; documents whose
fingerprints differ in at most ``radius`` bits are linked, and linked documents form a
group.

Only distinct fingerprints are compared. Two of them within the radius agree on all but
``radius`` of the eight bytes, so each is filed once for every choice of bytes to leave
out, under the bytes that stay. At radius 2 a file holds at most 2**16 distinct
fingerprints however many documents there are, and exact copies never meet again, so no
task receives an unbounded group and no link is lost. Inside a file the fingerprints are
stored as bit planes: one plane holds the same bit of 64 fingerprints in a word, and one
pass over the planes counts the differing bits of 64 pairs at once in carry-save
counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredline.llm.bpe import bound_batches
from shredline.llm.components import link_components
from shredline.llm.words import text_bytes
from shredline.session import materialize

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: bit ``b`` is set if more than half of its shingles' XXH64
    values have it. ASCII letters count as lower case. No words: zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    stops = ends[size - 1:].tolist()
    for i in range(0, len(starts), 1 << 16):  # long texts in parts: 64 bytes a shingle
        part = range(i, min(i + (1 << 16), len(starts)))
        hashes = np.fromiter((digest(joined[starts[k]:stops[k]], SEED) for k in part), np.uint64, len(part))
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprint(text, shingle: int = SHINGLE_WORDS):
    """Column: the 64-bit SimHash of a text column, as a signed long. Null: as empty."""

    def run(texts: pa.Array) -> pa.Array:
        raw, at = text_bytes(texts)
        data = raw.tobytes()
        out = np.fromiter((text_fingerprint(data[a:b], shingle) for a, b in zip(at, at[1:])), np.uint64, len(texts))
        return pa.array(out.view(np.int64))

    return F.arrow_udf(run, "long")(text)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 planes of the values' bits; value ``i`` is bit ``i % 64`` of word ``i // 64``."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def close_pairs(values: np.ndarray, group: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of values in the same group (groups are runs of equal ``group``) that
    differ in at most ``radius`` bits.

    For each distance ``s`` in the sorted order, all pairs (i, i + s) are counted at once.
    The counters start so that one bit beyond the radius carries out of them; a word of 64
    pairs is abandoned once all its pairs have carried out."""
    planes = bit_planes(values)
    size = planes.shape[1] * 64
    digits = max(1, int(radius).bit_length())
    preset = (1 << digits) - 1 - radius
    left, right = [], []
    runs = np.diff(np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])))
    for s in range(1, int(runs.max(initial=1))):
        together = np.zeros(size, bool)
        together[:len(group) - s] = group[s:] == group[:-s]
        over = ~np.packbits(together, bitorder="little").view(np.uint64)
        live = np.flatnonzero(over != ALL)
        over = over[live]
        count = [np.full(len(live), ALL if preset >> d & 1 else 0, np.uint64) for d in range(digits)]
        words, bits = divmod(s, 64)
        for b in range(64):
            if not len(live):
                break
            near = planes[b].take(live + words, mode="clip") >> np.uint64(bits)
            if bits:
                near |= planes[b].take(live + words + 1, mode="clip") << np.uint64(64 - bits)
            carry = planes[b][live] ^ near
            for d in range(digits):
                count[d], carry = count[d] ^ carry, count[d] & carry
            over = over | carry
            if b % 8 == 7:
                keep = over != ALL
                live, over, count = live[keep], over[keep], [c[keep] for c in count]
        if len(live):
            hits = np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64)
            word, lane = np.nonzero(hits)
            left.append(live[word] * 64 + lane)
            right.append(left[-1] + s)
    none = np.empty(0, np.int64)
    return (np.concatenate(left), np.concatenate(right)) if left else (none, none)


def _compare(radius: int):
    """Reads rows (left_out, kept, fp) sorted by the first two; yields the linked pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), np.int64)

        def pairs(rows: np.ndarray) -> pa.RecordBatch:
            change = np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(1)])
            group = np.cumsum(change)
            crowded = np.bincount(group)[group] > 1
            values, group = rows[crowded, 2], group[crowded]
            a, b = close_pairs(values.view(np.uint64), group, radius) if len(values) else (group, group)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(values[a], values[b])), pa.array(np.maximum(values[a], values[b]))], ["a", "b"])

        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            rows = np.concatenate([rest, rows])
            if not len(rows):
                continue
            # the last file may go on in the next batch
            open_from = int(np.argmax((rows[:, :2] == rows[-1, :2]).all(1)))
            rest = rows[open_from:].copy()
            if open_from:
                yield pairs(np.ascontiguousarray(rows[:open_from]))
        if len(rest):
            yield pairs(np.ascontiguousarray(rest))

    return run


def linked_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs (a, b), a < b, of distinct values of ``fp`` within ``radius`` bits."""
    masks = []
    for left_out in combinations(range(8), radius):
        mask = 0xFFFFFFFFFFFFFFFF
        for byte in left_out:
            mask &= ~(0xFF << 8 * byte)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    filed = fingerprints.select(
        F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("left_out", "kept"), "fp")
    return (filed.repartition("left_out", "kept").sortWithinPartitions("left_out", "kept", "fp")
            .mapInArrow(_compare(radius), "a long, b long").distinct())


def group_documents(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Columns doc_id, fp, component_id for every row of ``docs``: the smallest doc_id that
    can be reached over links, the document's own included.

    Documents without words have fingerprint zero and are linked like any other. Rows with
    a null doc_id belong to their group but never name it; a group of only such rows has a
    null component_id. Repeated rows stay, each with the same answer."""
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")))
    return prints.join(_named_groups(prints, radius), "fp").select("doc_id", "fp", "component_id")


def _named_groups(prints: DataFrame, radius: int) -> DataFrame:
    """fp, component_id for every distinct fingerprint."""
    firsts = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = link_components(linked_fingerprints(firsts.select("fp"), radius))
    rooted = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), "first_id")
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return materialize(rooted.join(names, "root").select("fp", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id.

    Rows that share a doc_id are one document and stay together; rows without a doc_id stay
    only where no row of their group has one."""
    bound_batches(docs.sparkSession)
    key = F.xxhash64("doc_id", "text")
    # fingerprints cost far more than hashes: each text gets its own once
    prints = materialize(docs.select(key.alias("__key"), "doc_id", fingerprint(F.col("text"), shingle).alias("fp")))
    kept = prints.join(_named_groups(prints, radius), "fp").where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("__key").distinct()
    return docs.withColumn("__key", key).join(kept, "__key", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its near-duplicate group."""
    groups = group_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
