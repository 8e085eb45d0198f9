"""Operators on texts against plain versions of the same rules, over small invented rows."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from shredline.llm import bpe, lines, mixture, passages, rules, simhash, suffixes

LONG = " ".join(f"w{i * 7919 % 1009}" for i in range(400))
OTHER = " ".join(f"v{i * 104729 % 2003}" for i in range(120))
#: Copies, near copies, shared passages, odd white space and scripts, missing values, a repeated row.
TEXTS = [
    (1, LONG), (2, LONG), (3, LONG.replace("w0 ", "changed ")), (4, f"{OTHER} {LONG[600:1500]} end"), (5, OTHER),
    (6, ""), (7, None), (8, " \t\n "), (9, "One line here.\nOne line here.\nYes.\nanother"), (10, "One line here.\nYes."),
    (11, "ΣΑΣ İstanbul's ﬁ é́ 日本語 <|endoftext|>x \x1c a b c 12 🙂"), (12, "de " * 200), (None, OTHER), (13, "x"), (13, "x"),
    (14, "The # a$ b%\n\nThe # a$ b%"),
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "own", "own") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, size string, key string").repartition(3)


def words(text):
    return WORD.findall(text or "")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_bpe_equals_the_tokenizers_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    definition = open(path, encoding="utf-8").read()
    encoded = bpe.tokenize_documents(docs, path)
    got = Counter((r.doc_id, tuple(r.ids), r.text2) for r in encoded.withColumn("text2", bpe.decode(encoded["ids"], definition)).collect())
    want = Counter()
    for i, text in TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[i, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    assert got == want


def test_mixture_routes_overlapping_sources():
    taken = mixture.route_words({("a",): 100, ("a", "b"): 50, ("b",): 10}, {"a": 120, "b": 80})
    assert taken == {("a",): 100, ("a", "b"): 90, ("b",): 10} and sum(taken.values()) == 200
    assert mixture.target_words([10, 100, 100], [3, 1, 2], 315) == pytest.approx([20, 295 / 3, 590 / 3])


def test_mixture_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None if i % 5 == 0 else f"s{i % 5}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    from pyspark.sql import functions as F

    mixed = mixture.mix(docs, F.array("source"), mixture.weighted_quotas).collect()
    sizes, taken = Counter(), Counter()
    for r in mixed:
        assert 0 <= r.copies <= mixture.MAX_COPIES and r["size"] == len(r.text.split())
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
    for source, target in mixture.weighted_quotas(dict(sizes)).items():
        assert abs(taken[source] - target) <= 7


def test_passages_equal_brute_force(docs):
    first = {}
    for i, text in sorted((i if i is not None else 1 << 62, t) for i, t in TEXTS if t):
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    want = Counter()
    for i, text in TEXTS:
        w, gone = words(text), set()
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < (i if i is not None else 1 << 62):
                gone.update(range(k, k + 13))
        want[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    assert Counter(tuple(r) for r in passages.remove_repeated_passages(docs).collect()) == want


def test_suffix_array_finds_long_passages_only(docs):
    found = {}
    for r in suffixes.repeated_passages(docs).collect():
        found.setdefault(r.doc_id, []).append(r)
    assert set(found) == {1, 2, 3, 4, 5, None}
    assert found[2][0].n_words == 400 and found[2][0].is_copy and not found[1][0].is_copy


def shared_passages(texts):
    """Every passage of 50 words and more that other documents have, by plain loops."""
    last, having = 1 << 62, {}
    docs = {(last if i is None else i, t) for i, t in texts}
    for i, text in docs:
        w = words(text)
        for k in range(len(w) - 49):
            having.setdefault(tuple(w[k:k + 50]), set()).add(i)
    found = []
    for i, text in docs:
        w, joined = words(text), []
        for k in range(len(w) - 49):
            others = having[tuple(w[k:k + 50])] - {i}
            if others and joined and k <= joined[-1][1]:
                joined[-1][1:] = k + 50, min(joined[-1][2], *others)
            elif others:
                joined.append([k, k + 50, min(others)])
        found += [(None if i == last else i, a, b - a, None if o == last else o, o < i) for a, b, o in joined]
    return Counter(found)


def test_shared_passages_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    fresh = lambda n: " ".join(f"u{x}" for x in rng.integers(0, 1 << 40, n))
    common, phrase, pair = fresh(60), fresh(30), fresh(25)
    texts = TEXTS + [(100 + i, f"{fresh(30)} {common} {fresh(30)}") for i in range(300)]
    # two documents share 55 words, of which 300 others have 30
    texts += [(500 + i, f"{fresh(40)} {phrase} {fresh(40)}") for i in range(300)]
    texts += [(900 + i, f"{fresh(40)} {pair} {phrase} {fresh(40)}") for i in range(2)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    assert Counter(tuple(r) for r in suffixes.repeated_passages(docs).collect()) == shared_passages(texts)


def test_rule_statistics_equal_brute_force(docs):
    want = Counter()
    for i, text in TEXTS:
        w = words(text)
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        often = Counter(windows)
        covered = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)}
        full = [x for x in (text or "").split("\n") if words(x)]
        want[i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(covered)] += 1
    got = rules.text_statistics(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(tuple(r) for r in got.collect()) == want


def test_long_texts_have_no_false_repeats(spark):
    # the 64-bit hashes of the first and the fourth window agree in their lower 44 bits
    text = "q1476337 a b q1755160 a b" + " de" * (1 << 19)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert rules.text_statistics(docs).first().n_repeat_words == 1 << 19


def test_rules_are_learned_from_cells():
    over = rules.Condition("repeat_share", 0.5, True, 0)
    cells = [{f: 0 for f in rules.FEATURES} | {"repeat_share": b, "prune": p, "bad": 10 * b, "good": 90 * (1 - b)} for b in (0, 1) for p in (True, False)]
    assert rules.learn_rules(cells, [over, rules.Condition("repeat_share", 0.5, False, 0)]) == [(over,)]
    assert rules.learn_rules([], []) == []


def test_simhash_groups_equal_brute_force(docs):
    def fingerprint(text):
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[k:k + 3]) for k in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(i, fingerprint(t)) for i, t in TEXTS]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[b] for b, (_, y) in enumerate(prints) if bin(x ^ y).count("1") <= 2) for _, x in prints]
    names = {g: min((i for (i, _), h in zip(prints, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, p - (p >> 63 << 64), names[g]) for (i, p), g in zip(prints, group))
    assert Counter(tuple(r) for r in simhash.group_documents(docs).collect()) == want


def test_bit_sliced_distances():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    values = np.concatenate([base, base[:70] ^ np.uint64(1 << 40), base[:40] ^ np.uint64(5), base[:9] ^ np.uint64(7)])
    a, b = simhash.close_pairs(values, np.zeros(len(values), int))
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    assert set(zip(a.tolist(), b.tolist())) == {(i, j) for i, j in zip(*np.nonzero(near)) if i < j}


def test_line_dedup_keeps_first_copies(docs):
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).where("doc_id in (1, 2, 6, 7, 8, 9, 10)").collect()}
    assert left == {1: LONG, 6: "", 7: None, 8: " \t\n ", 9: "One line here.\nYes.\nanother"}


def test_line_dedup_deletes_whole_runs(spark):
    long = "a line of many words"
    texts = [f"Title\n\n{long}\nYes.\n}}", f"Title\n\n{long}\nYes.\n}}", "a\nb\nc\nd", "x\na\nb\nc\n\ny", f"new\n\n{long}\n\n\nYes.\n}}",
             "a\nb\na\nb\na\nb", "one two\n \nthree\n\n", "one two\n \nthree\n\nfour", f"{long}\n{long}\n{long}", "\n\n", "", "é ü\nö\r\nx", "é ü\nö\r\ny"]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        rows, gone = text.split("\n"), set()
        for a in range(len(rows)):
            for b in range(a + 1, len(rows) + 1):
                run = tuple(rows[a:b])
                if len(words("\n".join(run))) >= 3:
                    if run in seen:
                        gone.update(range(a, b))
                    seen.add(run)
        if gone:
            want[i] = sorted(gone)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.id: sorted(r.lines) for r in lines.repeated_lines(docs).collect()} == want
    assert 1 not in {r.doc_id for r in lines.drop_repeated_lines(docs).collect()}


@pytest.mark.parametrize("operator", [
    simhash.group_documents, simhash.drop_near_duplicates, lines.drop_repeated_lines, passages.remove_repeated_passages,
    suffixes.repeated_passages, rules.text_statistics])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_group_stays(spark):
    same = " ".join(f"w{i}" for i in range(60))
    rows = [(4, same), (2, same), (2, same), (None, same), (7, OTHER), (8, None), (5, ""), (None, "alone " * 9)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, fp int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect()) == [(0, "alone " * 9), (2, same), (2, same), (5, ""), (7, OTHER)]
