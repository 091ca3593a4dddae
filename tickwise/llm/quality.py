"""Text quality: a regularised quadratic discriminant over document statistics.

Each class of labelled texts is a normal distribution of a dozen transformed statistics.
Its mean and covariance come from sums over all labelled rows. The covariances are shrunk
towards the pooled one, and that towards its diagonal. A text is scored by the difference of
its log-densities, which the cached inverse Cholesky factors give as Mahalanobis distances.
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.frames import utf8
from tickwise.session import ship_package

#: Shares of the pooled covariance in a class's own one, and of the diagonal in both.
POOLED, DIAGONAL = 0.5, 0.1
#: Least variance of a statistic, so that constant ones do no harm.
FLOOR = 1e-3

SPACE, DIGIT, UPPER, LOWER, MARK = 0, 1, 2, 3, 4
KIND = np.full(256, 5, np.uint8)  # other symbols; bytes beyond ASCII count as letters
KIND[[9, 10, 11, 12, 13, 32]] = SPACE
KIND[48:58], KIND[65:91], KIND[97:123], KIND[128:] = DIGIT, UPPER, LOWER, LOWER
KIND[list(b".,;:'\"()-?")] = MARK


def log_odds(part: float, whole: float) -> float:
    return float(np.log((part + 0.5) / (whole - part + 0.5)))


def describe(text: bytes) -> list[float]:
    """The statistics of a whole text in UTF-8, each a logarithm of a size or of a share's odds."""
    codes = np.frombuffer(text, np.uint8)
    kinds = np.bincount(KIND[codes], minlength=6).tolist()
    ink, letters = len(text) - kinds[SPACE], kinds[UPPER] + kinds[LOWER]
    words, lines = text.split(), text.split(b"\n")
    doubled = int(np.count_nonzero(codes[1:] == codes[:-1]))
    return [float(np.log1p(len(words))), float(np.log((ink + 1) / (len(words) + 1))), float(np.log((len(words) + 1) / len(lines))),
            log_odds(kinds[UPPER], letters), log_odds(kinds[DIGIT], ink), log_odds(kinds[MARK], ink), log_odds(kinds[5], ink),
            log_odds(doubled, max(0, len(text) - 1)), log_odds(len(set(words)), len(words)),
            log_odds(sum(map(eq, words, words[1:])), len(words)), log_odds(len(set(zip(words, words[1:]))), len(words)),
            log_odds(len(set(lines)), len(lines))]


class QualityModel(NamedTuple):
    """For class 0 and 1: mean, inverse Cholesky factor of the covariance, and log-density at the mean with the prior."""
    means: list[np.ndarray]
    factors: list[np.ndarray]
    peaks: list[float]

    def margins(self, stats: np.ndarray) -> np.ndarray:
        """Log-density of class 1 minus that of class 0, for each row."""
        low, high = (peak - 0.5 * np.square((stats - mean) @ factor.T).sum(axis=1)
                     for mean, factor, peak in zip(self.means, self.factors, self.peaks))
        return high - low


def statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) of every row of ``docs`` (doc_id, text); a null text counts as empty."""
    ship_package(docs.sparkSession)

    def read(batches):
        for batch in batches:
            stats = [describe(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(read, "doc_id bigint, stats array<double>")


def matrix(stats: pa.Array) -> np.ndarray:
    return stats.flatten().to_numpy().reshape(len(stats), -1)


def train(labelled: DataFrame) -> QualityModel | None:
    """Learn from all rows (stats, quality); those whose quality is neither 0 nor 1 are ignored.

    None if a class has no rows: there is nothing to tell apart.
    """
    ship_package(labelled.sparkSession)

    def add_up(batches):
        totals = {}
        for batch in batches:
            quality = batch.column("quality").to_numpy(zero_copy_only=False)
            for label in np.unique(quality).tolist():
                rows = matrix(batch.column("stats").filter(pa.array(quality == label)))
                rows = np.hstack([np.ones((len(rows), 1)), rows])
                totals[label] = totals.get(label, 0) + rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([t.ravel() for t in totals.values()], pa.list_(pa.float64()))],
                                         ["quality", "sums"])

    sums = (labelled.where("quality in (0, 1)").select("stats", F.col("quality").cast("int").alias("quality"))
            .mapInArrow(add_up, "quality int, sums array<double>").select("quality", F.posexplode("sums"))
            .groupBy("quality", "pos").agg(F.sum("col").alias("total")))
    found = {0: [], 1: []}
    for quality, _, total in sorted(sums.collect()):  # one row for each pair of statistics and class
        found[quality].append(total)
    if not found[0] or not found[1]:
        return None
    counts, means, spreads = [], [], []
    for label in (0, 1):
        size = int(np.sqrt(len(found[label])))
        total = np.array(found[label]).reshape(size, size)
        counts.append(total[0, 0])
        means.append(total[0, 1:] / total[0, 0])
        spreads.append(total[1:, 1:] / total[0, 0] - np.outer(means[label], means[label]))
    pooled = np.average(spreads, axis=0, weights=counts)
    factors, peaks = [], []
    for count, spread in zip(counts, spreads):
        shrunk = (1 - POOLED) * spread + POOLED * pooled
        shrunk = (1 - DIAGONAL) * shrunk + np.diag(DIAGONAL * np.diag(shrunk) + FLOOR)
        factors.append(np.linalg.inv(np.linalg.cholesky(shrunk)))
        peaks.append(float(np.log(np.diag(factors[-1])).sum() + np.log(count / sum(counts))))
    return QualityModel(means, factors, peaks)


def score(described: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score, predicted) of every row (doc_id, stats): the probability of class 1, and the likelier class.

    Without a model, every score is 0.5 and class 1 is predicted.
    """
    ship_package(described.sparkSession)

    def judge(batches):
        for batch in batches:
            margin = model.margins(matrix(batch.column("stats"))) if model and len(batch) else np.zeros(len(batch))
            scores = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return described.select("doc_id", "stats").mapInArrow(judge, "doc_id bigint, score double, predicted int")
