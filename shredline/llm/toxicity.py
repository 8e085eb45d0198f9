"""Toxicity by gradient-boosted trees over dense features, with isotonic calibration.

The features are rates that do not depend on a document's length or language: how dense
the words of a toxic lexicon are, how many of them stand near a second-person pronoun,
capitals, punctuation, and obfuscated spellings. The lexicon is learned from the labelled
sample. It holds whole words and stems (the first ``STEM_BYTES`` bytes), so that inflected
forms which the sample lacks are still recognised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shredline.llm.labelled import fold, training_sample
from shredline.llm.words import IS_WORD, mix, pieces, word_hashes, word_spans
from shredline.session import materialize

#: Bounds of the sample for fitting (documents of each class) and of the lexicon.
DOCS_PER_CLASS = 2500
LEXICON_SIZE = 4096
#: A lexicon entry's share of the words in toxic documents is at least this many times its
#: share in the others.
LEAST_ODDS = 10.0
STEM_BYTES = 4
#: Words on either side that count as near.
NEAR = 6
TOXIC_FROM = 0.3
FOLDS = 4
HELD_OUT = 2
FEATURES = ["word_density", "stem_density", "word_count", "stem_count", "near_you", "capitals", "loud", "punctuation", "obfuscated"]

#: Second-person pronouns of English, German, French and Spanish.
PRONOUNS = ["you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "euer",
            "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "ti", "tus", "usted", "ustedes", "vosotros"]

#: Letters, digits and all non-ASCII bytes make up a token.
IN_TOKEN = np.zeros(256, bool)
IN_TOKEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_LETTER = IN_TOKEN.copy()
IS_LETTER[48:58] = False


def tokens(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the lower-cased tokens and of their stems, and each text's first token.
    A token no longer than a stem has no stem (zero)."""
    lower = LOWER[raw]
    starts, ends, bounds = word_spans(lower, at, IN_TOKEN)
    words = word_hashes(lower, starts, ends)
    stems = np.where(ends - starts > STEM_BYTES, mix(word_hashes(lower, starts, np.minimum(ends, starts + STEM_BYTES))), 0)
    return words, stems.astype(np.uint64), bounds


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every token and stem of the sample with the token that follows it."""
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for row, raw, at in pieces(batch.column("text")):
            words, stems, bounds = tokens(raw, at)
            label = np.repeat(labels[row:row + len(at) - 1], np.diff(bounds))
            following = np.append(words[1:], 0).astype(np.uint64)
            for entries in (words, stems):
                real = entries != 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(entries[real].view(np.int64)), pa.array(following[real].view(np.int64)), pa.array(label[real])],
                    ["entry", "following", "label"])


def learn_lexicon(sample: DataFrame) -> np.ndarray:
    """Sorted hashes of the words and stems that mark toxic documents.

    Copies of one document repeat its words in the same contexts, so occurrences count once
    for each word that follows; a rare word does not become toxic by being copied."""
    found = sample.select("text", "label").mapInArrow(_entries, "entry long, following long, label double")
    contexts = lambda c: F.approx_count_distinct(F.when(F.col("label") == c, F.col("following"))).cast("double")
    counts = materialize(found.groupBy("entry").agg(contexts(1.0).alias("toxic"), contexts(0.0).alias("clean")))
    entries, toxic, clean = counts.agg(F.count("*"), F.sum("toxic"), F.sum("clean")).first()
    if not entries:
        return np.empty(0, np.uint64)
    # log-likelihood ratio against an entry that occurs as often in either class; the bound
    # leaves few entries to chance among all that are tried
    both, share = F.col("toxic") + F.col("clean"), toxic / (toxic + clean)
    part = lambda c, p: F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (both * p))).otherwise(0.0)
    evidence = 2 * (part("toxic", share) + part("clean", 1 - share)) if 0 < share < 1 else F.lit(0.0)
    odds = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ((clean + 1) / (toxic + 1))
    rows = (counts.where((evidence >= 3 * np.log(entries)) & (odds >= LEAST_ODDS))
            .orderBy(F.desc("toxic"), "entry").limit(LEXICON_SIZE).select("entry").collect())
    return np.sort(np.array([r[0] for r in rows], np.int64).view(np.uint64))


def _token_hashes(words: list[str]) -> np.ndarray:
    raw = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.sort(tokens(raw, np.array([0, len(raw)]))[0])


def _member(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    if not len(members):
        return np.zeros(len(values), bool)
    return members[np.minimum(np.searchsorted(members, values), len(members) - 1)] == values


def text_features(raw: np.ndarray, at: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text; a text without tokens has zeros."""
    n = len(at) - 1
    words, stems, bounds = tokens(raw, at)
    doc = np.repeat(np.arange(n), np.diff(bounds))
    per_text = lambda flags, of: np.bincount(of[flags], minlength=n).astype(float)
    hit, stem_hit = _member(words, lexicon), _member(stems, lexicon)
    you = _member(words, _token_hashes(PRONOUNS))
    close = np.zeros(len(words), bool)
    for step in range(1, NEAR + 1):
        beside = doc[step:] == doc[:-step]
        close[step:] |= you[:-step] & beside
        close[:-step] |= you[step:] & beside
    count = np.maximum(1, np.diff(bounds))
    size = np.maximum(1, np.diff(at))
    of_byte = np.repeat(np.arange(n), np.diff(at))
    # a digit or sign between two letters, as in b4d or b*d; hyphens and apostrophes are usual there
    odd = IS_WORD[raw] & ~IS_LETTER[raw] & ~np.isin(raw, np.frombuffer(b"-'._/", np.uint8))
    letter = IS_LETTER[raw]
    hidden = np.zeros(len(raw), bool)
    hidden[1:-1] = odd[1:-1] & letter[:-2] & letter[2:]
    either = hit | stem_hit
    return np.stack([
        per_text(hit, doc) / count, per_text(stem_hit, doc) / count, np.log1p(per_text(hit, doc)), np.log1p(per_text(stem_hit, doc)),
        per_text(either & close, doc) / count, per_text((raw >= 65) & (raw <= 90), of_byte) / size,
        per_text((raw == 33) | (raw == 63), of_byte) / size, per_text(IS_WORD[raw] & ~IN_TOKEN[raw], of_byte) / size,
        per_text(hidden, of_byte) / count], axis=1)


def features(text: Column, lexicon: np.ndarray) -> Column:
    """Column: the features of a text column as an array of doubles. Null: as empty."""

    def run(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([np.empty((0, len(FEATURES))), *(text_features(raw, at, lexicon) for _, raw, at in pieces(texts))])
        return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, len(FEATURES), dtype=np.int32), rows.ravel())

    return F.arrow_udf(run, "array<double>")(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """``docs`` with a column score: how likely the document is toxic, from 0 to 1.

    The trees learn on one half of the labelled sample; the isotonic map from their output
    to a probability on the other. With labels of one class only, or none, every document
    gets that class, or 0.5. Null and empty texts have features of zero and are scored
    like any other. A column score of ``docs`` is replaced."""
    sample = materialize(training_sample(docs, labels, "toxic", F.lit(True) if usable is None else usable, DOCS_PER_CLASS))
    lexicon = learn_lexicon(sample)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    # at most 2 * DOCS_PER_CLASS rows of nine numbers: few partitions are enough
    known = materialize(sample.select(array_to_vector(features(F.col("text"), lexicon)).alias("__x"), "label", "weight",
                                      half.alias("half")).coalesce(2))
    classes = {tuple(r) for r in known.select("half", "label").distinct().collect()}
    labels_seen = {label for _, label in classes}
    if len(labels_seen) < 2:
        return docs.withColumn("score", F.lit(labels_seen.pop() if labels_seen else 0.5))
    if len(classes) < 4:  # too few documents for two halves with both classes
        return _ranked(docs, lexicon, known, known)
    return _ranked(docs, lexicon, known.where("half = 0"), known.where("half = 1"))


def _ranked(docs: DataFrame, lexicon: np.ndarray, to_fit: DataFrame, to_calibrate: DataFrame) -> DataFrame:
    trees = GBTClassifier(featuresCol="__x", labelCol="label", weightCol="weight", maxIter=12, maxDepth=3, seed=7,
                          predictionCol="__class").fit(to_fit).setRawPredictionCol("__raw").setProbabilityCol("__chance")
    toxic = vector_to_array("__chance")[1]
    isotonic = IsotonicRegression(featuresCol="__toxic", labelCol="label", weightCol="weight", predictionCol="__score").fit(
        trees.transform(to_calibrate).withColumn("__toxic", toxic))
    scored = trees.transform(docs.withColumn("__x", array_to_vector(features(F.col("text"), lexicon)))).withColumn("__toxic", toxic)
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "score"]
    return isotonic.transform(scored).select(*kept, F.col("__score").alias("score"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score; one fold in four is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), fold(FOLDS) != HELD_OUT)
    return scored.select("doc_id", F.coalesce(fold(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
