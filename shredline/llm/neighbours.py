"""Nearest neighbours by inner product over a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under the leaf it
descends to. A query walks the tree best bin first: a priority queue holds the nodes not
yet opened, and the one whose centre is nearest to the query comes next. How many leaves
it has to visit is calibrated: for a few queries the true neighbours are found over all
vectors, and the visits are widened until the recall is reached.

Leaves are searched in blocks of bounded size, so a leaf that holds a third of all vectors
is shared by many tasks.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shredline.session import materialize

NEIGHBOURS = 20
EVERY = 20
#: Bounds of the samples that fit the tree and calibrate the search.
TREE_SAMPLE = 20_000
CALIBRATION_QUERIES = 200
BRANCHES = 16
LEVELS = 2
RECALL = 0.97
#: Vectors and queries that one task compares at a time.
BLOCK = 8192


@dataclass
class Tree:
    """Centres of each level's nodes; node ``i`` has the children ``i * BRANCHES + j``."""

    levels: list[np.ndarray]

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector descends to."""
        node = np.zeros(len(vectors), np.int64)
        for centres in self.levels:
            children = centres.reshape(-1, BRANCHES, centres.shape[1])
            for parent in np.unique(node):
                rows = np.flatnonzero(node == parent)
                node[rows] = parent * BRANCHES + np.argmin(_distance(vectors[rows], children[parent]), axis=1)
        return node

    def best_first(self, query: np.ndarray, visits: int, sizes: dict[int, int] | None = None, wanted: int = 0) -> list[int]:
        """The first ``visits`` leaves in best-bin-first order, and more of them until they hold
        ``wanted`` vectors. ``sizes``: vectors in each leaf."""
        found: list[int] = []
        queue, held = [(0.0, 0, 0)], 0  # (minus nearness, level, node)
        while queue and (len(found) < visits or held < wanted):
            _, level, node = heapq.heappop(queue)
            if level == len(self.levels):
                found.append(node)
                held += sizes.get(node, 0) if sizes else 0
                continue
            first = node * BRANCHES
            for j, near in enumerate((self.levels[level][first:first + BRANCHES] @ query).tolist()):
                heapq.heappush(queue, (-near, level + 1, first + j))
        return found


def _distance(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(1) - 2 * vectors @ centres.T


def _k_means(vectors: np.ndarray, rng: np.random.Generator, steps: int = 8) -> np.ndarray:
    centres = vectors[rng.integers(0, len(vectors), BRANCHES)] if len(vectors) else np.zeros((BRANCHES, vectors.shape[1]))
    for _ in range(steps if len(vectors) else 0):
        near = np.argmin(_distance(vectors, centres), axis=1)
        for j in np.unique(near):
            centres[j] = vectors[near == j].mean(0)
    return centres


def fit_tree(sample: np.ndarray) -> Tree:
    rng, levels, node = np.random.default_rng(11), [], np.zeros(len(sample), np.int64)
    for level in range(LEVELS):
        levels.append(np.concatenate([_k_means(sample[node == parent], rng) for parent in range(BRANCHES ** level)]))
        node = Tree(levels).leaf(sample)
    return Tree(levels)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best of these vectors for each query, the query's own id left out."""
    out: list[tuple] = []
    for part in range(0, len(queries), 256):
        rough = queries[part:part + 256] @ vectors.T
        for query_id, query, row in zip(query_ids[part:], queries[part:], rough):
            row[ids == query_id] = -np.inf
            # the matrix product may round equal vectors differently: rank what is near the cut anew
            cut = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            near = np.flatnonzero((row >= cut - 1e-9 * (1 + abs(cut)) if np.isfinite(cut) else True) & (row > -np.inf))
            exact = (vectors[near] * query).sum(1)
            best = np.lexsort((ids[near], -exact))[:k]
            out.append((np.full(len(best), query_id), ids[near][best], exact[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    return pa.table({"query_id": columns[0].astype(np.int64), "vec_id": columns[1].astype(np.int64), "score": columns[2].astype(np.float64)})


FOUND = "query_id long, vec_id long, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def in_blocks(filed: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vectors and queries by leaf, block and part. A leaf's vectors are cut into blocks and its
    queries into parts, of about ``BLOCK`` rows each; every block meets every part once."""
    visiting = asked.select("query_id", "query", F.explode("leaves").alias("leaf"))
    pieces = lambda rows, name: rows.groupBy("leaf").count().select("leaf", F.ceil(F.col("count") / BLOCK).alias(name))
    sizes = F.broadcast(pieces(filed, "blocks").join(pieces(visiting.select("leaf"), "parts"), "leaf"))  # one row a leaf
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    points = filed.join(sizes, "leaf").select(
        "leaf", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block"), each("parts").alias("part"), "vec_id", "embedding")
    queries = visiting.join(sizes, "leaf").select(
        "leaf", each("blocks").alias("block"), F.pmod(F.xxhash64("query_id"), F.col("parts")).alias("part"), "query_id", "query")
    return points, queries


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """Columns query_id, rank, vec_id, score: the ``k`` nearest vectors found for each query.

    ``table`` has vec_id and embedding. Vectors that are null, zero, of another length than
    most, or hold null or non-finite numbers take no part, neither do rows without vec_id.
    Equal scores rank by vec_id; repeated rows count once."""
    plain = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(F.col("vec_id").isNotNull() & plain & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query"))
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == lengths["n"])
    order = [F.xxhash64("vec_id"), F.col("vec_id")]
    tree = fit_tree(_matrix(usable.orderBy(*order).limit(TREE_SAMPLE).select("embedding").toArrow()["embedding"]))
    leaf_of = F.arrow_udf(lambda v: pa.array(tree.leaf(_matrix(v))), "long")
    filed = materialize(usable.withColumn("leaf", leaf_of("embedding")))
    visits = _calibrated_visits(filed, tree, order, k, recall)

    sizes = dict(filed.groupBy("leaf").agg(F.countDistinct("vec_id")).collect())
    # one more than k: a query's own vector may be among them
    leaves = F.arrow_udf(lambda v: pa.array([tree.best_first(q, visits, sizes, k + 1) for q in _matrix(v)], pa.list_(pa.int64())), "array<long>")
    asked = materialize(filed.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), leaves("embedding").alias("leaves")))
    points, queries = in_blocks(filed, asked)

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        if not points.num_rows or not queries.num_rows:
            return nearest(np.empty(0), np.empty((0, 1)), np.empty(0), np.empty((0, 1)), k)
        return nearest(points["vec_id"].to_numpy(), _matrix(points["embedding"]), queries["query_id"].to_numpy(), _matrix(queries["query"]), k)

    found = points.groupBy("leaf", "block", "part").cogroup(queries.groupBy("leaf", "block", "part")).applyInArrow(search, FOUND)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(filed: DataFrame, tree: Tree, order: list[Column], k: int, recall: float) -> int:
    """The fewest leaf visits that find the wanted share of true neighbours of some queries."""
    some = filed.where("is_query").orderBy(*order).limit(CALIBRATION_QUERIES).select("vec_id", "embedding").toArrow()
    if not some.num_rows:
        return 1
    query_ids, queries = some["vec_id"].to_numpy(), _matrix(some["embedding"])

    def scan(batches):
        for b in batches:
            if b.num_rows:
                yield from nearest(b["vec_id"].to_numpy(), _matrix(b["embedding"]), query_ids, queries, k).to_batches()

    true = _ranked(filed.select("vec_id", "embedding").mapInArrow(scan, FOUND), k)
    true = true.join(filed.select("vec_id", "leaf").distinct(), "vec_id").select("query_id", "leaf").toArrow()
    place = {i: {leaf: n for n, leaf in enumerate(tree.best_first(q, BRANCHES ** LEVELS), 1)} for i, q in zip(query_ids.tolist(), queries)}
    needed = sorted(place[q][leaf] for q, leaf in zip(true["query_id"].to_pylist(), true["leaf"].to_pylist()))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every twentieth vector its 20 nearest neighbours among all others."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % EVERY == 0)
