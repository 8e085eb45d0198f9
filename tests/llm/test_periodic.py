"""Periodic runs against a plain search over all periods, on small invented rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shredline.llm import periodic


def plain_runs(words, min_words):
    """Every maximal stretch of every period, kept where no smaller period fits it."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            inside = words[start:start + length]
            if length >= max(min_words, 2 * period) and not any(inside[q:] == inside[:-q] for q in range(1, period)):
                found.append((start, length, period))
            i = max(i, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_words", [4, 7, 12])
def test_runs_equal_a_plain_search(min_words):
    draw = random.Random(min_words)
    for _ in range(300):
        texts = []
        for _ in range(draw.randint(0, 4)):
            loop = [draw.randrange(5) for _ in range(draw.randint(1, 9))]
            texts.append([draw.randrange(2) for _ in range(draw.randint(0, 40))] + (loop * 9)[:draw.randint(0, 50)] + loop[:2])
        bounds = np.cumsum([0, *map(len, texts)])
        hashes = np.array([w for t in texts for w in t], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        got = list(zip(*(c.tolist() for c in periodic.word_runs(hashes, bounds, min_words))))
        assert got == [(int(b) + s, n, p) for b, t in zip(bounds, texts) for s, n, p in plain_runs(t, min_words)]


LOOP = "buy now and save\n" * 5
TEXTS = [(1, "Start here " + LOOP + "the end"), (2, None), (3, ""), (4, " \t\n"), (5, "a " * 12), (6, "a " * 11), (7, "no repeats in this one"),
         (8, "ä 日本 " * 7), (None, LOOP), (9, LOOP), (9, LOOP), (10, " ".join(map(str, range(3000))) + " x y" * 2000)]


def test_documents_lose_the_repeats_of_runs(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in TEXTS], "doc_id long, text string, runs string").repartition(3)
    rows = docs.select("doc_id", periodic.periodic_runs(F.col("text")).alias("r")).select("doc_id", "r.*").collect()
    got = sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed[-30:]) for r in rows)
    assert got == [
        (0, 20, [(0, 20, 4)], "buy now and save"), (1, 24, [(2, 20, 4)], "rt here buy now and save the end"[-30:]), (2, 0, [], ""), (3, 0, [], ""),
        (4, 0, [], ""), (5, 12, [(0, 12, 1)], "a"), (6, 11, [], " ".join("a" * 11)), (7, 5, [], "no repeats in this one"),
        (8, 14, [(0, 14, 2)], "ä 日本"), (9, 20, [(0, 20, 4)], "buy now and save"), (9, 20, [(0, 20, 4)], "buy now and save"),
        (10, 7000, [(3000, 4000, 2)], (" ".join(map(str, range(3000))) + " x y")[-30:])]


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "z " + "c " * 12), (2, "plain")], "doc_id long, text string")
    first, second = sorted(periodic.run_report(docs).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(first) == (1, 2, 0, 12, 2, 6000, digest("0,12,2\n13,12,1\n"), digest("a b z c"))
    assert tuple(second) == (2, 0, None, None, None, None, digest(""), digest("plain"))
    assert periodic.run_report(docs.limit(0)).collect() == []
