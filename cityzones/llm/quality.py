"""Quality score of documents: regularised quadratic discriminant analysis.

Each document becomes a vector of transformed statistics of its whole text: length, kinds of
characters, repetition of words and lines. Either class gets its own mean and covariance, which
is shrunk towards the diagonal of the pooled one. The score is the posterior probability of the
good class, from the difference of two Mahalanobis log-densities.

Null and empty texts have all statistics zero and get the score of that vector. Without labels
of both classes, every score is the share of good labels (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.llm import hashing, tables

SHRINKAGE = 0.1
_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,", "line": b"\n",
          "space": b" \t", "symbol": b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"}
STATISTICS = ("bytes", "words", "word_length", *_KINDS, "distinct_words", "commonest_word", "distinct_lines",
              "symbol_words")


def statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text: logarithms of sizes, square roots of shares."""
    out = []
    newline = np.ones(256, bool)
    newline[10] = False
    for _, data, bounds in hashing.slices(column):
        words, at, first, end = hashing.hash_words(data, bounds)
        lines, lines_at, _, _ = hashing.hash_words(data, bounds, newline)
        size, count = np.diff(bounds), np.diff(at)
        table = np.zeros((len(size), len(STATISTICS)))
        table[:, 0], table[:, 1] = np.log1p(size), np.log1p(count)
        table[:, 2] = np.log1p(size / np.maximum(count, 1))
        for k, kind in enumerate(_KINDS.values(), 3):
            among = np.zeros(256, bool)
            among[list(kind)] = True
            upto = np.concatenate([[0], np.cumsum(among[data])])
            table[:, k] = np.sqrt((upto[bounds[1:]] - upto[bounds[:-1]]) / np.maximum(size, 1))
            if len(words) and kind == _KINDS["symbol"]:
                marked = np.concatenate([[0], np.cumsum(upto[end] > upto[first])])
                table[:, -1] = np.sqrt((marked[at[1:]] - marked[at[:-1]]) / np.maximum(count, 1))
        for i in np.flatnonzero(count).tolist():
            _, times = np.unique(words[at[i]:at[i + 1]], return_counts=True)
            own = lines[lines_at[i]:lines_at[i + 1]]
            table[i, -4:-1] = np.sqrt([len(times) / count[i], times.max() / count[i],
                                       len(np.unique(own)) / max(len(own), 1)])
        out.append(table)
    return np.concatenate(out) if out else np.zeros((0, len(STATISTICS)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = statistics(batch["text"])
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * table.shape[1], pa.int32()),
                                          pa.array(table.ravel()))
        yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": values})


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class: the number of rows, the sums of the statistics and of their products."""
    sums = np.zeros((2, 1 + len(STATISTICS), 1 + len(STATISTICS)))
    for batch in batches:
        x = np.column_stack([np.ones(len(batch)), np.stack(batch["statistics"].to_numpy(zero_copy_only=False))]) \
            if len(batch) else np.zeros((0, sums.shape[1]))
        good = batch["good"].to_numpy(zero_copy_only=False).astype(bool)
        for k in (0, 1):
            sums[k] += x[good == k].T @ x[good == k]
    yield pa.record_batch({"place": pa.array(np.arange(sums.size), pa.int32()), "value": pa.array(sums.ravel())})


class Discriminant:
    """Two Gaussians with the Cholesky factors of their shrunk covariances."""

    def __init__(self, moments: np.ndarray, shrinkage: float = SHRINKAGE):
        counts = moments[:, 0, 0]
        self.share = float(counts[1] / counts.sum()) if counts.sum() else 0.5
        self.fitted = bool((counts > 0).all())
        if not self.fitted:
            return
        self.means = moments[:, 0, 1:] / counts[:, None]
        scatters = moments[:, 1:, 1:] - counts[:, None, None] * self.means[:, :, None] * self.means[:, None, :]
        pooled = np.maximum(np.diag(scatters.sum(0) / counts.sum()), 1e-6)
        covariances = (1 - shrinkage) * scatters / counts[:, None, None] + shrinkage * np.diag(pooled)
        self.factors = np.linalg.cholesky(covariances)

    def score(self, x: np.ndarray) -> np.ndarray:
        if not self.fitted:
            return np.full(len(x), self.share)
        density = []
        for mean, factor in zip(self.means, self.factors):
            distance = (np.linalg.solve(factor, (x - mean).T) ** 2).sum(0)
            density.append(-distance / 2 - np.log(np.diag(factor)).sum())
        odds = density[1] - density[0] + np.log(self.share / (1 - self.share))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _score(model: Discriminant):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["statistics"].to_numpy(zero_copy_only=False))
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(model.score(x))})
    return run


def score_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Probability that each document is good: doc_id, score.

    ``labels`` holds doc_id and ``good`` (0 or 1) of documents to learn from, all of which
    count; rows with a null are left out."""
    measured = tables.stored(tables.texts(docs).mapInArrow(_measure, "doc_id long, statistics array<double>"),
                             "statistics")
    moments = measured.join(labels.where("good in (0, 1)").select("doc_id", "good"), "doc_id") \
        .select("statistics", F.col("good").cast("int")).mapInArrow(_moments, "place int, value double") \
        .groupBy("place").agg(F.sum("value")).collect()
    table = np.zeros((2, 1 + len(STATISTICS), 1 + len(STATISTICS)))
    for place, value in moments:
        table.flat[place] = value
    return measured.mapInArrow(_score(Discriminant(table, shrinkage)), "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = tables.read_table(spark, data_dir, "labels").where(~held_out) \
        .select("doc_id", F.col("quality").alias("good"))
    return score_quality(tables.read_table(spark, data_dir, "documents"), labels) \
        .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
