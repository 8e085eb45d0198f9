"""Document quality by attention-based multiple-instance learning.

Only whole documents are labelled, but junk often fills just a part of one. So a document
is a bag of passages of ``PASSAGE_WORDS`` words. Every passage is encoded into a small
vector, a gated attention layer weighs the passages, and the weighted sum of the vectors
gives the document's score. The attention weights are learned from the document labels
alone, by gradient descent on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredline.llm.bpe import bound_batches
from shredline.llm.labelled import fold, training_sample
from shredline.llm.words import gram_hashes, pieces, word_hashes, word_spans

PASSAGE_WORDS = 64
#: Bounds of the sample for fitting: documents of each class, and passages of one document
#: (evenly spread over it). Scoring always reads every passage.
DOCS_PER_CLASS = 3000
SAMPLE_PASSAGES = 48
#: A document is kept if its score reaches this.
KEEP_FROM = 0.3
FOLDS = 5

#: Byte classes whose shares describe a passage.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&|<>", b"'\"()-_/\\", b"\n\r\t", bytes(range(128, 256)))
CLASS_OF = np.zeros(256, np.int64)
for _i, _members in enumerate(CLASSES, 1):
    CLASS_OF[list(_members)] = _i
WIDTH = len(CLASSES) + 6


def passage_features(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each passage, and the first passage of each text. A text
    without words is one passage of zeros."""
    starts, ends, bounds = word_spans(raw, at)
    counts = np.maximum(1, -(-np.diff(bounds) // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(counts)])
    total = int(first[-1])
    doc = np.repeat(np.arange(len(counts)), np.diff(bounds))
    of_word = first[doc] + (np.arange(len(starts)) - bounds[doc]) // PASSAGE_WORDS
    out = np.zeros((total, WIDTH))
    if not len(starts):
        return out, first
    words = np.bincount(of_word, minlength=total)
    some = np.maximum(words, 1)
    # a word's passage has the bytes up to the next word; a text's first word also those before it
    filled = np.diff(bounds) > 0
    begins = np.zeros(len(raw), np.int64)
    begins[starts] = 1
    begins[starts[bounds[:-1][filled]]] = 0
    begins[at[:-1][filled]] = 1
    in_text = np.repeat(filled, np.diff(at))
    of_byte = of_word[np.cumsum(begins)[in_text] - 1]
    shares = np.bincount(of_byte * (len(CLASSES) + 1) + CLASS_OF[raw[in_text]], minlength=total * (len(CLASSES) + 1))
    shares = shares.reshape(total, -1)
    out[:, :len(CLASSES)] = shares[:, 1:] / np.maximum(1, shares.sum(1, keepdims=True))
    hashes = word_hashes(raw, starts, ends)
    length = np.bincount(of_word, ends - starts, total) / some
    capital = np.bincount(of_word, CLASS_OF[raw[starts]] == 1, total) / some
    same = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])])
    pairs = gram_hashes(hashes, 2)
    fresh = np.zeros(len(starts))
    fresh[np.unique(np.append(pairs, hashes[-1]) ^ doc.astype(np.uint64), return_index=True)[1]] = 1
    out[:, len(CLASSES):] = np.stack([
        np.log1p(words), length / 10, capital, np.bincount(of_word, same, total) / some,
        np.bincount(of_word, fresh, total) / some, np.log1p(length)], axis=1)
    return out, first


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder E, attention V, U, w, and output c; the last row of E and last entry of c are biases."""

    mean: np.ndarray
    scale: np.ndarray
    params: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p = self.params
        code = np.tanh(x @ p["E"][:-1] + p["E"][-1])
        left, gate = np.tanh(code @ p["V"]), sigmoid(code @ p["U"])
        weight = (left * gate) @ p["w"]
        sizes = np.diff(first)
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, first[:-1]), sizes))
        weight /= np.repeat(np.add.reduceat(weight, first[:-1]), sizes)
        bag = np.add.reduceat(code * weight[:, None], first[:-1])
        return {"code": code, "left": left, "gate": gate, "weight": weight, "bag": bag,
                "score": sigmoid(bag @ p["c"][:-1] + p["c"][-1])}

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.forward((features - self.mean) / self.scale, first)["score"]


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, weights: np.ndarray,
        hidden: int = 12, steps: int = 250, rate: float = 0.03) -> AttentionModel:
    """Fits the encoder, the attention and the output together (Adam on the log loss)."""
    rng = np.random.default_rng(7)
    shapes = {"E": (WIDTH + 1, hidden), "V": (hidden, 8), "U": (hidden, 8), "w": (8,), "c": (hidden + 1,)}
    params = {k: rng.normal(0, 0.3, s) for k, s in shapes.items()}
    model = AttentionModel(features.mean(0), features.std(0) + 1e-3, params)
    x = (features - model.mean) / model.scale
    sizes, weights = np.diff(first), weights / weights.sum()
    m1, m2 = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1):
        f = model.forward(x, first)
        error = (f["score"] - labels) * weights
        grad = {"c": np.append(f["bag"].T @ error, error.sum())}
        on_bag = np.repeat(error[:, None] * params["c"][:-1], sizes, axis=0)
        on_weight = (f["code"] * on_bag).sum(1)
        mean = np.add.reduceat(f["weight"] * on_weight, first[:-1])
        on_logit = f["weight"] * (on_weight - np.repeat(mean, sizes))
        grad["w"] = (f["left"] * f["gate"]).T @ on_logit
        spread = on_logit[:, None] * params["w"]
        on_left = spread * f["gate"] * (1 - f["left"] ** 2)
        on_gate = spread * f["left"] * f["gate"] * (1 - f["gate"])
        grad["V"], grad["U"] = f["code"].T @ on_left, f["code"].T @ on_gate
        on_code = (on_bag * f["weight"][:, None] + on_left @ params["V"].T + on_gate @ params["U"].T) * (1 - f["code"] ** 2)
        grad["E"] = np.concatenate([x.T @ on_code, on_code.sum(0)[None]])
        for k, g in grad.items():
            g = g + 1e-4 * params[k]
            m1[k] = 0.9 * m1[k] + 0.1 * g
            m2[k] = 0.99 * m2[k] + 0.01 * g * g
            params[k] = params[k] - rate * (m1[k] / (1 - 0.9 ** step)) / (np.sqrt(m2[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def _sampled_passages(batches):
    for batch in batches:
        texts, out = batch.column("text"), []
        for _, raw, at in pieces(texts):
            features, first = passage_features(raw, at)
            for a, b in zip(first, first[1:]):
                pick = np.linspace(a, b - 1, min(SAMPLE_PASSAGES, b - a)).astype(int)
                out.append(features[pick].ravel().tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(out, pa.list_(pa.float64())), batch.column("label"), batch.column("weight")], ["passages", "label", "weight"])


def train(docs: DataFrame, labels: DataFrame, usable=None) -> AttentionModel | float:
    """Fits the model on a bounded sample. With labels of one class only, or none, the
    answer is a constant: that class, or 0.5."""
    usable = F.lit(True) if usable is None else usable
    sample = training_sample(docs, labels, "quality", usable, DOCS_PER_CLASS)
    rows = sample.select("text", "label", "weight").mapInArrow(
        _sampled_passages, "passages array<double>, label double, weight double").toArrow()
    y = rows["label"].to_numpy()
    if len(set(y.tolist())) < 2:
        return float(y[0]) if len(y) else 0.5
    bags = rows["passages"].combine_chunks()
    first = np.concatenate([[0], np.cumsum(np.diff(bags.offsets.to_numpy()) // WIDTH)])
    return fit(bags.flatten().to_numpy().reshape(-1, WIDTH), first, y, rows["weight"].to_numpy())


def quality_score(model: AttentionModel | float, text):
    """Column: the quality of a text column from 0 to 1, over all its passages. Null: as empty."""

    def run(texts: pa.Array) -> pa.Array:
        if isinstance(model, float):
            return pa.array(np.full(len(texts), model))
        scores = [model.score(*passage_features(raw, at)) for _, raw, at in pieces(texts)]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return F.arrow_udf(run, "double")(text)


def keep_good_documents(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` without those whose quality score is under ``keep_from``. Null texts are scored
    as empty ones."""
    bound_batches(docs.sparkSession)
    return docs.where(quality_score(train(docs, labels), F.col("text")) >= keep_from)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score; one fold in five is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), fold(FOLDS) != 0)
    return docs.select("doc_id", F.coalesce(fold(FOLDS) == 0, F.lit(False)).alias("held_out"),
                       quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int"))
