"""Phrases whose words stand together more often than they would by chance, per language.

Prefix polynomials (Rabin-Karp) give every n-gram a fingerprint in a few array operations. A
task counts those of a batch, and sends the fingerprints on in packed slices, each with its
count and a pointer to one document that has it. So one frequent phrase makes one entry a
batch, wherever it stands. Only phrases that turn out frequent are looked up in the texts that
their pointers name, checked there, and written out.

A phrase is never more frequent than its parts. Phrases of ``k`` words are therefore counted
after those of ``k - 1`` words, and only where both of its longest parts may be frequent. A
bitmap of fixed size says so; a wrong yes costs time, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shredline.llm.bpe import bound_batches
from shredline.llm.words import gram_hashes, mix, pieces, word_hashes, word_spans
from shredline.session import materialize

MAX_WORDS = 3
MIN_COUNT = 10
#: Percentage of a phrase's occurrences inside one longer phrase at which the longer one replaces it.
INSIDE_PERCENT = 50
TOP = 2000
NO_LANGUAGE = "und"
#: Slots of 64 bits in the bitmap of frequent fingerprints (16 MB).
SLOT_BITS = 21
#: Slices of the fingerprints for each shuffle partition; a task holds one at a time.
SLICES = 8
#: Groups that choose their best phrases before those of a whole language are compared.
SALTS = 256

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Punctuation and line ends, over which no phrase reaches.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
PHRASE_WORD = ~BREAKS & ~np.isin(np.arange(256), list(b" \t"))

SLICE = "slice long, fp binary, proof binary, n binary, doc binary"
COUNTED = "fp long, proof int, n long, doc int"
PART = "struct<l_fp: long, l_proof: int, r_fp: long, r_proof: int>"
PHRASE = f"fp long, proof int, lang string, phrase string, whole long, cuts array<{PART}>"


class Grams:
    """The n-grams of one piece of text."""

    def __init__(self, raw: np.ndarray, at: np.ndarray, languages: np.ndarray):
        self.raw = LOWER[raw]
        self.starts, self.ends, bounds = word_spans(self.raw, at, PHRASE_WORD)
        self.text = np.repeat(np.arange(len(at) - 1), np.diff(bounds))
        # a word is another symbol in every language
        self.words = mix(word_hashes(self.raw, self.starts, self.ends) ^ languages[self.text])
        self.stretch = np.cumsum(BREAKS[self.raw])[self.starts] + self.text
        self.second = mix(self.words + np.uint64(1))

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and proof, a second and shorter one, of the phrases at every word."""
        return gram_hashes(self.words, size), (gram_hashes(self.second, size) >> np.uint64(32)).astype(np.uint32)

    def whole(self, size: int) -> np.ndarray:
        """The words at which a phrase of this size begins."""
        return np.flatnonzero(self.stretch[:len(self.stretch) - size + 1] == self.stretch[size - 1:])


def _maybe(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    return bitmap[fingerprints >> np.uint64(64 - SLOT_BITS)] >> (fingerprints & np.uint64(63)) & np.uint64(1) > 0


def _merged(fp: np.ndarray, proof: np.ndarray, n: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Adds up equal fingerprints; the smallest pointer stays."""
    order = np.lexsort((proof, fp))
    fp, proof, n, doc = fp[order], proof[order], n[order], doc[order]
    first = np.flatnonzero(np.concatenate([[True], (fp[1:] != fp[:-1]) | (proof[1:] != proof[:-1])])[:len(fp)])
    if not len(first):
        return fp, proof, n, doc
    return fp[first], proof[first], np.add.reduceat(n, first), np.minimum.reduceat(doc, first)


def _keyed(docs: DataFrame) -> DataFrame:
    """doc (a 32-bit pointer, which a few documents may share), lang, language, text."""
    lang = F.coalesce(F.col("lang"), F.lit(NO_LANGUAGE))
    return docs.select(F.hash("doc_id", "text").alias("doc"), lang.alias("lang"), F.xxhash64(lang).alias("language"), "text")


def _count(texts: DataFrame, size: int, frequent: DataFrame | None, min_count: int) -> DataFrame:
    """fp, proof, n and doc of all phrases of ``size`` words with at least ``min_count``
    occurrences. With the single words comes a phrase of no words for every language, which
    counts all of its words."""
    spark = texts.sparkSession
    slices = SLICES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bitmap = None if frequent is None else spark.sparkContext.broadcast(_bitmap(frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, languages = batch.column("doc").to_numpy(), batch.column("language").to_numpy().view(np.uint64)
            found = []
            for row, raw, at in pieces(batch.column("text")):
                grams = Grams(raw, at, languages[row:])
                begins, (fp, proof) = grams.whole(size), grams.of(size)
                if bitmap is not None:
                    shorter, _ = grams.of(size - 1)
                    hopeful = _maybe(bitmap.value, shorter)
                    begins = begins[hopeful[begins] & hopeful[begins + 1]]
                else:
                    used, n = np.unique(languages[row:][grams.text], return_counts=True)
                    found.append((used, np.zeros(len(used), np.uint32), n, np.zeros(len(used), np.int32)))
                found.append(_merged(fp[begins], proof[begins], np.ones(len(begins), np.int64), docs[row:][grams.text[begins]]))
            if not found:
                continue
            fp, proof, n, doc = _merged(*map(np.concatenate, zip(*found)))
            # slices are ranges of the upper half of the fingerprint
            slice_ = (fp >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], slice_[1:] != slice_[:-1]])[:len(fp)])
            cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(fp)))], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(slice_[first].astype(np.int64)), cut(fp), cut(proof), cut(n), cut(doc)], ["slice", "fp", "proof", "n", "doc"])

    def merge(table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        fp, proof, n, doc = _merged(joined("fp", np.uint64), joined("proof", np.uint32), joined("n", np.int64), joined("doc", np.int32))
        often = n >= min_count
        return pa.table({"fp": fp[often].view(np.int64), "proof": proof[often].view(np.int32), "n": n[often], "doc": doc[often]})

    return materialize(texts.select("doc", "language", "text").mapInArrow(count, SLICE).groupBy("slice").applyInArrow(merge, COUNTED))


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """One bit for every fingerprint, at most 2 ** ``SLOT_BITS`` rows for the driver."""
    bit = F.expr("shiftleft(1L, cast(fp & 63 as int))")
    rows = frequent.groupBy(F.shiftrightunsigned("fp", 64 - SLOT_BITS).alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << SLOT_BITS, np.uint64)
    bitmap[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def _written_out(texts: DataFrame, frequent: DataFrame, max_words: int) -> DataFrame:
    """The text of frequent phrases, the fingerprint of their language and those of the parts
    on both sides of every cut. Phrases are read where their pointers lead."""
    wanted = frequent.groupBy("doc").agg(F.collect_list("fp").alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, names = batch.column("language").to_numpy().view(np.uint64), batch.column("lang")
            lists = batch.column("wanted")
            for row, raw, at in pieces(batch.column("text")):
                grams = Grams(raw, at, languages[row:])
                data = grams.raw.tobytes()
                sought = lists[row:row + len(at) - 1].flatten().to_numpy().view(np.uint64)
                prints = {size: tuple(c.view(f"i{c.itemsize}") for c in grams.of(size)) for size in range(1, max_words + 1)}
                for size in range(2, max_words + 1):
                    fp, proof = prints[size]
                    begins = grams.whole(size)
                    begins = begins[np.isin(fp[begins].view(np.uint64), sought)]
                    begins = begins[np.unique(fp[begins], return_index=True)[1]]
                    cuts = [(*(c[begins] for c in prints[k]), *(c[begins + k] for c in prints[size - k])) for k in range(1, size)]
                    flat = [np.stack(c, axis=1).ravel() for c in zip(*cuts)]
                    parts = pa.StructArray.from_arrays([pa.array(c) for c in flat], ["l_fp", "l_proof", "r_fp", "r_proof"])
                    spans = zip(grams.starts[begins].tolist(), grams.ends[begins + size - 1].tolist())
                    yield pa.RecordBatch.from_arrays([
                        pa.array(fp[begins]), pa.array(proof[begins]), names.take(pa.array(row + grams.text[begins])),
                        pa.array([b" ".join(data[a:b].split()).decode() for a, b in spans], pa.string()),
                        pa.array(languages[row + grams.text[begins]].view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(len(begins) + 1, dtype=np.int32) * (size - 1), parts),
                    ], ["fp", "proof", "lang", "phrase", "whole", "cuts"])

    return _agreed(texts.join(wanted, "doc").select("language", "lang", "text", "wanted").mapInArrow(run, PHRASE))


def _agreed(found: DataFrame) -> DataFrame:
    """One row for each fingerprint. Where it led to different phrases, their counts would be
    mixed up, so the job stops."""
    one = F.when(F.min("phrase") == F.max("phrase"), F.min("phrase")).otherwise(
        F.raise_error(F.concat(F.lit("one fingerprint for the phrases "), F.min("phrase"), F.lit(" and "), F.max("phrase"))))
    return found.groupBy("fp", "proof").agg(F.first("lang").alias("lang"), one.alias("phrase"), F.first("whole").alias("whole"), F.first("cuts").alias("cuts"))


def _exact_score(a: str, left: str, right: str) -> Column:
    wide = lambda c: f"cast({c} as decimal(15, 0))"
    return F.expr(f"cast(1000000 as decimal(7, 0)) * ({wide(a)} * {wide(a)}) div ({wide(left)} * {wide(right)})")


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
                 inside_percent: int = INSIDE_PERCENT) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    Phrases have 2 to ``max_words`` words between breaks and ``a >= min_count`` occurrences.
    Cut in two, their parts occur ``l`` and ``r`` times; ``1000000 * a * a / (l * r)``, rounded
    down, of the weakest cut is the score. Phrases that stand inside a longer one for
    ``inside_percent`` of their occurrences or more are left out. ``n`` counts the language's
    words. ASCII letters count as lower case. Null texts are empty, a null lang is ``und``;
    repeated rows count each time."""
    bound_batches(docs.sparkSession)
    texts, by_size = _keyed(docs), []
    for size in range(1, max_words + 1):
        by_size.append(_count(texts, size, by_size[-1] if by_size else None, min_count))
    longer = by_size[1]
    for counted in by_size[2:]:
        longer = longer.union(counted)
    counts = by_size[0].union(longer).select("fp", "proof", "n")
    phrases = materialize(_written_out(texts, longer, max_words).join(longer.select("fp", "proof", F.col("n").alias("a")), ["fp", "proof"]))

    count_of = lambda side: counts.select(F.col("fp").alias(f"{side}_fp"), F.col("proof").alias(f"{side}_proof"), F.col("n").alias(side))
    cuts = (phrases.select("fp", "proof", "a", F.posexplode("cuts").alias("cut", "parts")).select("fp", "proof", "a", "cut", "parts.*")
            .join(count_of("l"), ["l_fp", "l_proof"]).join(count_of("r"), ["r_fp", "r_proof"]).withColumn("score", _exact_score("a", "l", "r")))
    weakest = cuts.groupBy("fp", "proof").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w")).select("fp", "proof", "w.score", "w.l", "w.r")
    # a phrase inside a longer one is also inside one with a single word more, at least as often
    long = phrases.where(F.size("cuts") > 1)
    first, last = F.col("cuts")[0], F.element_at("cuts", -1)
    around = long.select(first.r_fp.alias("fp"), first.r_proof.alias("proof"), "a").union(long.select(last.l_fp, last.l_proof, "a"))
    around = around.groupBy("fp", "proof").agg(F.max("a").alias("around"))
    kept = phrases.join(around, ["fp", "proof"], "left").where(F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("a")))

    best = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = kept.join(weakest, ["fp", "proof"]).withColumn("salt", F.pmod("fp", F.lit(SALTS)))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*best))).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = by_size[0].where("proof = 0").select(F.col("fp").alias("whole"), F.col("n"))
    return ranked.join(totals, "whole").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def frequent_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language in the corpus."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
