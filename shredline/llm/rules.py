"""Quality rules as a learned decision list.

Sequential covering learns one rule after the other from labelled documents: a rule grows
by the threshold condition that separates bad from good documents best, is pruned on
documents it has not seen, and takes the documents it covers out of the rest. The result
is an ordered list that people can read and change, such as
``symbols_per_word > 0.21 AND repeat_share > 0.4 -> drop``, and it runs as one Spark
conditional expression.

Everything is DataFrame code. All labelled documents count: they are added up by the cells
of a fixed threshold grid, so the driver learns from at most ``BINS ** features * 4`` sums
however many documents are labelled.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shredline.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Cells per feature of the threshold grid, conditions per rule, rules in the list.
BINS = 12
MAX_CONDITIONS = 3
MAX_RULES = 8
#: A rule has to be right about this share of the unseen documents that it covers.
LEAST_PRECISION = 0.9

FEATURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and
    base_failed. Null texts count as empty; input columns of the same names are replaced.

    Each text is worked on within its row, in time that grows a little faster than its
    length, so nothing is shuffled."""
    text = F.coalesce("text", F.lit(""))
    staged = docs.withColumn("__words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    count = F.size("__words")
    # Three-word windows as hash and position; sorted, equal windows become neighbours.
    windows = F.when(count >= 3, F.transform(F.sequence(F.lit(1), count - 2), lambda i: F.struct(
        F.xxhash64(F.get("__words", i - 1), F.get("__words", i), F.get("__words", i + 1)).alias("hash"), i.alias("at"))))
    staged = staged.withColumn("__windows", F.sort_array(F.coalesce(windows, F.expr("cast(array() as array<struct<hash: bigint, at: int>>)"))))
    same = lambda w, i: F.coalesce(w["hash"] == F.get("__windows", i)["hash"], F.lit(False))
    found = F.filter("__windows", lambda w, i: same(w, i - 1) | same(w, i + 1))
    staged = staged.withColumn("__found", F.sort_array(F.transform(found, lambda w: w["at"])))
    # a window adds the words that the one before it does not cover
    covered = F.aggregate(
        F.transform("__found", lambda at, i: F.least(F.lit(3), F.coalesce(at - F.get("__found", i - 1), F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    stats = {
        "n_words": count.cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": covered,
    }
    staged = staged.withColumns(stats).drop("__words", "__windows", "__found")
    return staged.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                             | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


@dataclass(frozen=True)
class Condition:
    """``feature`` lies above ``threshold`` (or not above it)."""

    feature: str
    threshold: float
    above: bool
    bin: int

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def covers(self, cell: dict) -> bool:
        return (cell[self.feature] > self.bin) == self.above

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(cells: list[dict], rule: Rule) -> list[dict]:
    return [c for c in cells if all(x.covers(c) for x in rule)]


def _totals(cells: list[dict]) -> tuple[int, int]:
    """Bad and good documents in the cells."""
    return sum(c["bad"] for c in cells), sum(c["good"] for c in cells)


def _best_condition(cells: list[dict], conditions: list[Condition]) -> Condition | None:
    """The condition with the largest information gain for bad documents, if any gains."""
    bad, good = _totals(cells)
    tally: dict[tuple[str, int], list[int]] = {}
    for c in cells:  # one pass over the cells, then sums over bins
        for f in FEATURES:
            t = tally.setdefault((f, c[f]), [0, 0])
            t[0] += c["bad"]
            t[1] += c["good"]

    def gain(x: Condition) -> float:
        inside = [t for (f, bin_), t in tally.items() if f == x.feature and (bin_ > x.bin) == x.above]
        b, g = sum(t[0] for t in inside), sum(t[1] for t in inside)
        return b * (log2(b / (b + g)) - log2(bad / (bad + good))) if b else 0.0

    best = max(conditions, key=gain, default=None)
    return best if best and gain(best) > 0 else None


def learn_rules(cells: list[dict], conditions: list[Condition]) -> list[Rule]:
    """Sequential covering over grid cells. A cell has a bin for each feature, the numbers of
    bad and good documents, and whether they serve to grow or to prune rules."""
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        grow, prune = ([c for c in cells if c["prune"] is p] for p in (False, True))
        rule: Rule = ()
        while all(_totals(grow)) and len(rule) < MAX_CONDITIONS and (best := _best_condition(grow, conditions)):
            rule = (*rule, best)
            grow = _covered(grow, (best,))

        def worth(r: Rule) -> float:
            b, g = _totals(_covered(prune, r))
            return (b - g) / (b + g) if b + g else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        b, g = _totals(_covered(prune, rule))
        if not rule or not b or b < LEAST_PRECISION * (b + g):
            break
        rules.append(rule)
        cells = [c for c in cells if not all(x.covers(c) for x in rule)]
    return rules


def fit_rules(stats: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learns when to drop a document from ``text_statistics`` and quality labels (0: bad).
    Without labels of both classes there are no rules."""
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    rated = materialize(stats.where(~F.col("base_failed")).join(known, "doc_id").select(
        "bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prune"), *[F.expr(e).alias(f) for f, e in FEATURES.items()]))
    # thresholds between the quantiles of each class, so that the rarer one shapes the grid too
    shares = [i / (BINS // 2) for i in range(BINS // 2)]
    quantiles = rated.groupBy("bad").agg(*[F.percentile_approx(f, shares, 1000).alias(f) for f in FEATURES]).collect()
    grid = {f: sorted({v for row in quantiles for v in row[f]})[:BINS - 1] for f in FEATURES}
    bins = [sum((F.when(F.col(f) > t, 1).otherwise(0) for t in grid[f]), F.lit(0)).alias(f) for f in FEATURES]
    cells = rated.select("bad", "prune", *bins).groupBy("prune", *FEATURES).agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    conditions = [Condition(f, t, above, i) for f in FEATURES for i, t in enumerate(grid[f]) for above in (True, False)]
    return learn_rules([r.asDict() for r in cells.collect()], conditions)


def verdict(rules: list[Rule]) -> Column:
    """The list as one ordered expression: false for a document that a rule drops."""
    out = F.lit(True)
    for rule in reversed(rules):
        every = rule[0].column()
        for condition in rule[1:]:
            every = every & condition.column()
        out = F.when(every, False).otherwise(out)
    return out


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's statistics, whether it fails the base rules, and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    stats = materialize(text_statistics(docs).drop("text"))
    rules = fit_rules(stats, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        (~F.col("base_failed") & verdict(rules)).alias("kept"))
