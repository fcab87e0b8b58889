"""Toxicity by a chain of linear classifiers.

The chain predicts several categories in order. Each model is a logistic regression on the
words of a text and its general statistics, and on the probabilities of the categories before
it. For training, those probabilities come from models that have not seen the row (out-of-fold
predictions), so later models learn how far earlier ones can be trusted.

The words, and beginnings of words, are the ones whose presence tells most about a category among
the labelled rows.
Fitting uses at most ``SAMPLE`` labelled rows, chosen by a hash of their ids; every whole text is
scored. Null and empty texts have no words and get the score of an empty text. A category whose
labels are all alike gets their value everywhere, and 0 without labels.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityzones.llm import hashing, tables
from cityzones.llm.quality import STATISTICS, statistics
from cityzones.llm.workers import frugal

SAMPLE = 20_000
WORDS = 200
FOLDS = 3
RIDGE = 0.1
BEGINNING_BYTES = 6


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and of their beginnings, row by row, and the rows' bounds among them."""
    words, at, _, _ = hashing.hash_words(data, bounds, hashing.ALPHANUMERIC)
    begun, _, _, _ = hashing.hash_words(data, bounds, hashing.ALPHANUMERIC, most_bytes=BEGINNING_BYTES)
    return np.column_stack([words, begun]).ravel(), 2 * at


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and beginnings of each text, as hashes."""
    for batch in batches:
        for row, data, bounds in hashing.slices(batch["text"]):
            words, at = _terms(data, bounds)
            own = [np.unique(words[a:b]).view(np.int64) for a, b in zip(at[:-1], at[1:])]
            yield pa.record_batch({"marks": batch["marks"].slice(row, len(own)),
                                   "words": pa.array(own, pa.list_(pa.int64()))})


def features(column: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """Statistics and presence of the vocabulary's words, one row per text."""
    out = [np.zeros((0, len(vocabulary)))]
    for _, data, bounds in hashing.slices(column):
        present = np.zeros((len(bounds) - 1, len(vocabulary)))
        words, at = _terms(data, bounds)
        if len(vocabulary):
            place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[place] == words)
            present[np.searchsorted(at, known, "right") - 1, place[known]] = 1
        out.append(present)
    return np.column_stack([statistics(column), np.concatenate(out)])


def _design(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in features(batch["text"], vocabulary).astype(np.float32)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "marks": batch["marks"],
                                   "features": pa.array(rows, pa.binary())})
    return run


def fit_logistic(x: np.ndarray, y: np.ndarray, used: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Ridge-penalised weights by Newton's method from the ``used`` rows; the first, for the
    constant, is free. Rows are taken in blocks, so the sample is never copied whole."""
    weights, penalty = np.zeros(x.shape[1] + 1), np.full(x.shape[1] + 1, ridge)
    penalty[0] = 1e-6
    own = y[used]
    if len(own) == 0 or own.min() == own.max():
        weights[0] = 30 if len(own) and own[0] else -30
        return weights
    for _ in range(25):
        slope, bend = -penalty * weights, np.diag(penalty)
        for at in range(0, len(x), 1000):
            rows = np.flatnonzero(used[at:at + 1000]) + at
            block = np.column_stack([np.ones(len(rows)), x[rows]])
            p = 1 / (1 + np.exp(-np.clip(block @ weights, -30, 30)))
            slope += block.T @ (y[rows] - p)
            bend += (block * (p * (1 - p))[:, None]).T @ block
        step = np.linalg.solve(bend, slope)
        weights += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def predict(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30)))


class Chain:
    """Logistic models in order, each fed with the probabilities of those before it."""

    def __init__(self, x: np.ndarray, marks: np.ndarray, folds: int = FOLDS):
        self.centre, self.scale = np.zeros(x.shape[1]), np.ones(x.shape[1])
        if len(x):
            general = slice(0, len(STATISTICS))
            self.centre = x.mean(0, dtype=float)
            self.scale[general] = np.maximum(x[:, general].std(0, dtype=float), 1e-3)
        n, own = x.shape[1], np.empty((len(x), x.shape[1] + marks.shape[1]), np.float32)
        np.divide(np.subtract(x, self.centre.astype(np.float32), out=own[:, :n]), self.scale.astype(np.float32), out=own[:, :n])
        fold = np.arange(len(x)) % folds
        self.models = []
        for k, column in enumerate(marks.T):
            known = own[:, :n + k]
            self.models.append(fit_logistic(known, column, fold >= 0))
            for f in range(folds):
                own[fold == f, n + k] = predict(fit_logistic(known, column, fold != f), known[fold == f])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """One column of probabilities per category."""
        x = (x - self.centre) / self.scale
        for model in self.models:
            x = np.column_stack([x, predict(model, x)])
        return x[:, x.shape[1] - len(self.models):]


def _score(vocabulary: np.ndarray, chain: Chain):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                found = chain.predict(features(part["text"].fill_null(""), vocabulary))
                yield pa.record_batch({"row": part["row"], "text": part["text"],
                                       "probabilities": pa.array(list(found), pa.list_(pa.float64()))})
    return run


def _vocabulary(sample: DataFrame, n_categories: int, size: int) -> np.ndarray:
    """For each category, the words with the largest log-likelihood ratio, as sorted hashes."""
    marked = [F.sum(F.col("marks")[k]).alias(f"m{k}") for k in range(n_categories)]
    total = sample.agg(F.count("*").alias("n"), *marked).first()
    words = sample.mapInArrow(frugal(_words), "marks array<int>, words array<long>").select("marks", F.explode("words").alias("word")) \
        .groupBy("word").agg(F.count("*").alias("n"), *marked).where("n >= 5")
    chosen: set[int] = set()
    for k in range(n_categories if total["n"] else 0):
        rate = (total[f"m{k}"] or 0) / total["n"]
        if 0 < rate < 1:
            inside, among = F.col(f"m{k}"), F.col(f"m{k}") / F.col("n")
            gain = F.when(inside > 0, inside * F.log(among / rate)).otherwise(0) \
                + F.when(among < 1, (F.col("n") - inside) * F.log((1 - among) / (1 - rate))).otherwise(0)
            chosen |= {r[0] for r in words.orderBy(gain.desc(), "word").limit(size).select("word").collect()}
    return np.sort(np.array(sorted(chosen), np.int64).view(np.uint64))


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int = SAMPLE,
                   words: int = WORDS, output: str = "probabilities") -> DataFrame:
    """``docs`` with an array of probabilities, one for each category in the chain's order.

    The array is in the column ``output``; one that has this name already is replaced. ``labels``
    holds doc_id and a 0/1 column for each category; rows with a null are left out. The ``sample``
    labelled rows with the smallest hashes of their ids are learned from."""
    docs = docs.drop(output)
    marks = labels.select("doc_id", F.array(*(F.col(c).cast("int") for c in categories)).alias("marks")) \
        .where(F.col("doc_id").isNotNull() & ~F.exists("marks", lambda x: x.isNull()))
    place, n = F.xxhash64("doc_id"), marks.count()
    # Without most of the others, the sort that takes the smallest hashes stays small on any table.
    near = marks.where(place < F.lit(2**65 * sample // n - 2**63)) if n > 2 * sample else marks
    chosen = near.orderBy(place, "doc_id", "marks").limit(sample)
    rows = tables.stored(tables.texts(docs).join(F.broadcast(chosen), "doc_id"), "labelled")
    vocabulary = _vocabulary(rows, len(categories), words)
    known = rows.mapInArrow(frugal(_design(vocabulary)), "doc_id long, marks array<int>, features binary") \
        .orderBy("doc_id", "marks").toArrow()
    width = len(STATISTICS) + len(vocabulary)
    x = np.frombuffer(b"".join(known["features"].to_pylist()), np.float32).reshape(-1, width)
    chain = Chain(x, np.array(known["marks"].to_pylist(), float).reshape(len(x), len(categories)))
    # The text travels once, beside the other columns.
    row = F.struct(*(docs[c] for c in docs.columns if c != "text"))
    scored = docs.select(row.alias("row"), "text")
    scored = scored.mapInArrow(frugal(_score(vocabulary, chain)),
                               T.StructType([*scored.schema, T.StructField("probabilities", T.ArrayType(T.DoubleType()))]))
    return scored.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns),
                         F.col("probabilities").alias(output))


def label_marks(labels: DataFrame) -> DataFrame:
    """The chain's two categories from the table of labels: junk, then toxic."""
    return labels.select("doc_id", (F.col("quality") == 0).cast("int").alias("junk"), "toxic")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``: score, and predicted 1 where toxic is likelier."""
    docs = tables.read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, label_marks(tables.read_table(spark, data_dir, "labels")), ["junk", "toxic"])
    toxic = F.col("probabilities")[1]
    return scored.select("doc_id", toxic.alias("score"), (toxic >= 0.5).cast("int").alias("predicted"),
                         F.col("probabilities")[0].alias("junk_score"))
