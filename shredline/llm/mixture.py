"""Mixing sources to target weights by min-cost flow.

A document can belong to several sources (the same page in two crawls), so documents are
first added up by membership pattern, the set of sources they belong to. Words then flow
from patterns to the sources' quotas. A pattern's first pass over its words is free, each
further pass costs more than the one before, so the cheapest flow fills the quotas with as
little repetition as possible and spreads what is needed. At last, seeded hashes pick the
documents that are taken once more than the others of their pattern.

Spark does all work that grows with the corpus. The driver sees one row for each pattern
and source, which the mixture's weights have to name anyway.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shredline.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Mixing rule: weights repeat over the sources in code point order; the mix holds this
#: share of all words and no document more often than MAX_COPIES times.
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
SEED = 20
#: Documents of a pattern are ordered by hash; the sums of this many hash ranges find the cut.
RANGES = 1 << 14


def target_words(sizes: Sequence[int], weights: Sequence[float], total: float, max_copies: int = MAX_COPIES) -> list[float]:
    """Splits ``total`` by weight. No source gets more than ``max_copies`` times its size;
    what is above goes to the others by weight, until none is above."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_:
        per = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if per * weights[i] > max_copies * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_copies * sizes[i]) if full else per * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def route_words(patterns: Mapping[tuple, int], quotas: Mapping[object, float], max_copies: int = MAX_COPIES) -> dict[tuple, int]:
    """The words to take from each pattern: a min-cost flow by successive cheapest paths.

    Arcs run from the origin to patterns (one for each pass, cost 0, 1, 4, 9, ...), from a
    pattern to its sources, and from sources to the end (their quotas)."""
    arcs: list[list] = []  # [to, room, cost]; arc i ^ 1 is the way back of arc i
    out: dict[object, list[int]] = {}

    def arc(a, b, room: int, cost: int) -> int:
        for node, to, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out.setdefault(node, []).append(len(arcs))
            arcs.append([to, r, c])
        return len(arcs) - 2

    passes = {p: [arc("origin", ("pattern", p), size, k * k) for k in range(max_copies)] for p, size in patterns.items()}
    for p, size in patterns.items():
        for source in p:
            arc(("pattern", p), ("source", source), size * max_copies, 0)
    for source, quota in quotas.items():
        arc(("source", source), "end", round(quota), 0)
    while True:
        cost, came, queue, queued = {"origin": 0}, {}, deque(["origin"]), {"origin"}
        while queue:  # Bellman-Ford: ways back have negative costs
            node = queue.popleft()
            queued.discard(node)
            for i in out.get(node, ()):
                to, room, c = arcs[i]
                if room and cost[node] + c < cost.get(to, float("inf")):
                    cost[to], came[to] = cost[node] + c, i
                    if to not in queued:
                        queue.append(to)
                        queued.add(to)
        if "end" not in came:
            return {p: sum(arcs[i ^ 1][1] for i in ids) for p, ids in passes.items()}
        path, node = [], "end"
        while node != "origin":
            path.append(came[node])
            node = arcs[came[node] ^ 1][0]
        amount = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount


def mix(docs: DataFrame, sources: Column, quotas, seed: int = SEED, max_copies: int = MAX_COPIES) -> DataFrame:
    """``docs`` with the columns size (words), copies (times the document is in the mix) and
    pattern (its sources, sorted).

    ``sources`` gives the array of sources of a document; a null in it is a source of its
    own. ``quotas`` maps {source: words} to {source: words wanted}. Null and empty texts have
    size 0 and are never repeated. Rows that agree in doc_id and text share one decision, so
    reruns agree too. Input columns of the same names are replaced."""
    # __at orders the documents of a pattern at random, the same on every run
    keyed = docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "pattern": F.array_sort(F.array_distinct(sources)),
        "__at": F.xxhash64(F.lit(seed), "doc_id", "text")})
    sized = materialize(keyed.select("pattern", "size", "__at"))
    patterns = {tuple(r[0] or ()): r[1] for r in sized.groupBy("pattern").agg(F.sum("size")).collect()}
    in_source: dict = {}
    for p, size in patterns.items():
        for s in p:
            in_source[s] = in_source.get(s, 0) + size
    routed = route_words(patterns, quotas(in_source), max_copies)
    kind = "pattern array<string>, copies int, extra long"
    plan = docs.sparkSession.createDataFrame(
        [(list(p), *(divmod(routed[p], size) if size else (0, 0))) for p, size in patterns.items()], kind)
    cuts = _cut_points(sized, plan)
    plan = plan.join(cuts, F.col("pattern") == F.col("cut_pattern"), "left").select(
        F.col("pattern").alias("__pattern"), F.col("copies").alias("__copies"), "cut")
    # one row for each pattern
    joined = keyed.join(F.broadcast(plan), F.col("pattern") == F.col("__pattern"), "left")
    more = F.coalesce(F.col("__at") <= F.col("cut"), F.lit(False)).cast("int")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("size", "pattern", "copies")]
    copies = F.when(F.col("size") > 0, F.coalesce("__copies", F.lit(0)) + more).otherwise(F.coalesce("__copies", F.lit(0)).cast("boolean").cast("int"))
    return joined.select(*kept, "size", "pattern", copies.alias("copies"))


def _cut_points(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """For each pattern the hash up to which documents are taken once more, so that their
    words come nearest to ``extra``. Ranges of hashes are added up first; only the
    documents of the range that holds the cut are put in order."""
    extra = F.broadcast(plan.where("extra > 0").select("pattern", "extra"))
    ranged = sized.withColumn("range", F.shiftright("__at", 64 - (RANGES - 1).bit_length()))
    by_range = W.partitionBy("pattern").orderBy("range")
    sums = (ranged.groupBy("pattern", "range").agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(by_range)).join(extra, "pattern"))
    held = sums.where("upto >= extra and upto - words < extra").select(
        "pattern", "range", (F.col("extra") - F.col("upto") + F.col("words")).alias("missing"))
    inside = W.partitionBy("pattern").orderBy("__at").rangeBetween(W.unboundedPreceding, 0)
    # one row for each pattern: the range with its cut
    near = ranged.join(F.broadcast(held), ["pattern", "range"]).withColumn("upto", F.sum("size").over(inside))
    # the document that reaches the cut counts if its middle lies before it
    last = near.where(F.col("upto") - F.col("size") / 2 <= F.col("missing")).groupBy("pattern").agg(F.max("__at").alias("last"))
    bits = (RANGES - 1).bit_length()
    start = F.shiftleft(F.col("range").cast("long"), 64 - bits) - 1
    return held.join(F.broadcast(last), "pattern", "left").select(
        F.col("pattern").alias("cut_pattern"), F.when(F.col("last").isNull(), start).otherwise(F.col("last")).alias("cut"))


def weighted_quotas(in_source: dict) -> dict:
    """Words wanted from each source under the mixing rule above."""
    names = sorted(in_source, key=lambda s: (s is None, s or ""))
    sizes = [in_source[n] for n in names]
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(names))]
    return dict(zip(names, target_words(sizes, weights, SHARE * sum(sizes))))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mixture takes it."""
    mixed = mix(docs, F.array(F.col("source").cast("string")), weighted_quotas)
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))).where(
        "copies > 0").select(*[F.col(f"`{c}`") for c in docs.columns])


def mixture_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: its size, its source's size and target, and the words the mix takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    found: dict = {}

    def quotas(in_source: dict) -> dict:
        found.update({s: (size, target) for (s, size), target in zip(in_source.items(), map(weighted_quotas(in_source).get, in_source))})
        return {s: target for s, (_, target) in found.items()}

    mixed = mix(docs, F.array(F.col("source").cast("string")), quotas)
    sources = spark.createDataFrame([([s], *v) for s, v in found.items()], "pattern array<string>, source_size long, target double")
    return mixed.join(F.broadcast(sources), "pattern").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
