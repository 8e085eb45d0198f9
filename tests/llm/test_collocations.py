"""Collocations against a plain count of all phrases, on small invented rows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shredline.llm import collocations as c

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, max_words, min_count, top):
    """Counts every phrase as a tuple of words, then applies the rules one by one."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for stretch in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", stretch)
            n[lang or "und"] += len(words)
            for k in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {q for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 50 * f[q := p[i:i + k]]}
        found = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["New", "York", "city", "of", "Ünal", "日本", "a", "b", "tea\x1cpot"]
    texts = [(draw.choice(["en", "en", "de", None]), "".join(draw.choice(words) + draw.choice([" ", " ", "\t ", ". ", "\n"]) for _ in range(draw.randint(0, 60))))
             for _ in range(120)]
    return texts + [("en", None), ("en", ""), ("fr", " .,\n"), (None, "one two"), ("en", "new york city hall " * 300)] + [("de", "same row same row")] * 12


@pytest.mark.parametrize("max_words, min_count, top", [(3, 10, 2000), (4, 3, 7), (2, 1, 2000)])
def test_collocations_equal_a_plain_count(spark, rows, max_words, min_count, top):
    docs = spark.createDataFrame([(i // 2, lang, text, "own") for i, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string, doc string")
    got = c.collocations(docs.repartition(3), max_words, min_count, top)
    assert sorted(map(tuple, got.collect())) == plain(rows, max_words, min_count, top)


def test_large_counts_are_scored_exactly(spark):
    big = 3_000_000_000_000
    row = spark.createDataFrame([(big, big + 1, big)], "a long, l long, r long").select(c._exact_score("a", "l", "r")).first()
    assert row[0] == 10 ** 6 * big * big // ((big + 1) * big)


def test_one_fingerprint_for_two_phrases_stops_the_job(spark):
    found = lambda *phrases: spark.createDataFrame([(1, 2, "en", p, 3, []) for p in phrases], c.PHRASE)
    assert [r.phrase for r in c._agreed(found("a b", "a b")).collect()] == ["a b"]
    with pytest.raises(Exception, match="one fingerprint for the phrases a b and c d"):
        c._agreed(found("a b", "c d", "a b")).collect()


def test_no_documents(spark):
    assert c.collocations(spark.createDataFrame([], "doc_id long, lang string, text string")).collect() == []
