"""Learned operators: held-out accuracy on invented rows, and recall of the vector search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shredline.llm import neighbours, quality, toxicity


def test_quality_on_unseen_documents(spark):
    rng = np.random.default_rng(1)
    names = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(240):
        w = rng.choice(names, 150)
        bad = i % 4 == 0
        rows.append((i, " ".join([*w[:75], *(f"{x.upper()}!!" for x in w[75:])]) if bad else " ".join(w), 0 if bad else 1))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = quality.train(table.select("doc_id", "text"), table.select("doc_id", "quality"), F.col("doc_id") % 5 != 0)
    got = table.select("doc_id", "quality", quality.quality_score(model, F.col("text")).alias("score")).collect()
    unseen = [(r.score >= quality.KEEP_FROM) == r.quality for r in got if r.doc_id < 900 and r.doc_id % 5 == 0]
    assert np.mean(unseen) >= 0.95 and all(0 <= r.score <= 1 for r in got) and len(got) == 242


def test_toxicity_on_unseen_documents(spark):
    rng = np.random.default_rng(2)
    names = [f"word{c}{d}" for c in "abcdefghij" for d in "klmnopqrst"]
    rows = []
    for i in range(400):
        w = rng.choice(names, 80).tolist()
        if i % 4 == 0:  # invented insults
            for k in range(5, 75, 10):
                w[k] = str(rng.choice(["zorgling", "zorgish", "blarg"]))
        rows.append((i, " ".join(w), int(i % 4 == 0), "own"))
    table = spark.createDataFrame([*rows, (900, None, None, "own"), (901, "", None, "own")], "doc_id long, text string, toxic int, score string")
    got = toxicity.score_toxicity(table, table.select("doc_id", "toxic"), F.col("doc_id") % 5 != 0).collect()
    unseen = [(r.score >= toxicity.TOXIC_FROM) == r.toxic for r in got if r.doc_id < 900 and r.doc_id % 5 == 0]
    assert np.mean(unseen) >= 0.95 and len(got) == 402
    constant = toxicity.score_toxicity(table, table.select("doc_id", "toxic").limit(0))
    assert {r.score for r in constant.collect()} == {0.5}


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 8))
    vectors[100:140] = vectors[100]  # equal vectors rank by vec_id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8), rows[0]]
    found = neighbours.nearest_neighbours(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = []
    for q in range(0, 900, 20):
        score = (vectors * vectors[q]).sum(1)
        score[q] = -np.inf
        hits.append(len(set(np.lexsort((np.arange(900), -score))[:10].tolist()) & set(got[q])))
    assert np.mean(hits) >= 9 and set(got) == set(range(0, 900, 20)) and all(len(v) == 10 for v in got.values())
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


@pytest.mark.parametrize("n", [1, 19, 21])
def test_small_tables_give_all_neighbours(spark, n):
    vectors = np.random.default_rng(n).normal(size=(n, 6)).tolist()
    table = spark.createDataFrame([*enumerate(vectors), (0, vectors[0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.lit(True), 20).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == ({i: min(20, n - 1) for i in range(n)} if n > 1 else {})


def test_leaves_are_searched_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    filed = spark.range(500).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"), F.lit(7).cast("long").alias("leaf"))
    asked = spark.range(1000, 1800).select(F.col("id").alias("query_id"), F.array(F.lit(1.0)).alias("query"), F.array(F.lit(7).cast("long")).alias("leaves"))
    points, queries = neighbours.in_blocks(filed, asked)
    group = ["leaf", "block", "part"]
    for rows in (points, queries):
        assert max(r["count"] for r in rows.groupBy(*group).count().collect()) < 200
    pairs = points.join(queries, group).select("vec_id", "query_id")
    assert pairs.count() == pairs.distinct().count() == 500 * 800
