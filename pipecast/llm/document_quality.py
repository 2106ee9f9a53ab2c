"""Document quality by regularised quadratic discriminant analysis.

Each text is described by a few statistics on a logarithmic scale. Good and poor
documents each get a normal distribution over them, whose covariance is shrunk
towards the common one and its diagonal. A text's score is the probability of the
good class, from the difference of both log densities.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.llm.staging import staged
from pipecast.sources.tables import read_table

#: Least score of a document that counts as good.
GOOD = 0.7
#: Weights of the common covariance and of its diagonal in a class's covariance.
COMMON, DIAGONAL = 0.1, 0.1
#: Smallest variance of a statistic.
FLOOR = 1e-2
#: Labelled documents are held out of training if crc32(doc_id as text) modulo FOLDS is HELD_OUT.
FOLDS, HELD_OUT = 4, 2

SIGNS = [ord(c) for c in "#*$%&|<>~^=_{}[]\\@"]
MARKS = [ord(c) for c in "!?"]
UPPER, LOWER, DIGITS = (slice(ord(a), ord(b) + 1) for a, b in ("AZ", "az", "09"))
N_STATISTICS = 9


def statistics(text: bytes | None) -> list[float]:
    """The statistics of a UTF-8 text, each a logarithm of smoothed counts."""
    text = text or b""
    n = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line]
    upper, lower = int(n[UPPER].sum()), int(n[LOWER].sum())
    ratio = lambda a, b, usual, weight=5: math.log((a + weight * usual) / (b + weight))
    return [
        ratio(len(text), len(words), 6),
        ratio(int(n[SIGNS].sum()), len(words), 0.05),
        ratio(int(n[MARKS].sum()), len(words), 0.05),
        ratio(upper, upper + lower, 0.03, 50),
        ratio(int(n[DIGITS].sum()), len(text), 0.02, 50),
        ratio(len(set(words)), len(words), 0.8, 20) + 0.1 * math.log1p(len(words)),
        ratio(sum(map(operator.eq, words, words[1:])), len(words), 0.02, 20),
        ratio(len(lines) - len(set(lines)), len(lines), 0.05),
        ratio(len(lines), len(words), 0.05, 20),
    ]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([statistics(t.as_py()) for t in batch.column(1)]).reshape(-1)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(values), N_STATISTICS).cast(pa.list_(pa.float64()))
        yield pa.record_batch([batch.column(0), lists], ["doc_id", "statistics"])


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row of ``documents``."""
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(_measured, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Mean, inverse Cholesky factor and constant of the poor and the good class."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        density = [
            c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, c in zip(self.means, self.factors, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, 1 + N_STATISTICS + N_STATISTICS**2))
    for batch in batches:
        x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
        good = batch.column(1).to_numpy(zero_copy_only=False)
        for k in (0, 1):
            own = x[good == k]
            total[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
    yield pa.record_batch([pa.array([total.ravel().tolist()])], ["sums"])


def fit_quality(measured: DataFrame, labels: DataFrame, common: float = COMMON, diagonal: float = DIAGONAL) -> QualityModel:
    """The model of all labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor; others are
    ignored). Only sums over documents reach the driver. A class without
    examples gets the common distribution.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality")
    partial = measured.join(known, "doc_id").select("statistics", "quality").mapInArrow(_sums, "sums array<double>")
    added = partial.select(F.posexplode("sums").alias("k", "v")).groupBy("k").agg(F.sum("v").alias("v")).collect()
    sums = np.zeros(2 * (1 + N_STATISTICS + N_STATISTICS**2))
    for row in added:
        sums[row.k] = row.v
    sums = sums.reshape(2, -1)

    def moments(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = s[1 : 1 + N_STATISTICS] / max(s[0], 1)
        return mean, s[1 + N_STATISTICS :].reshape(N_STATISTICS, -1) / max(s[0], 1) - np.outer(mean, mean)

    everyone = moments(sums.sum(axis=0))
    classes = [moments(s) if s[0] else everyone for s in sums]
    weights = (sums[:, 0] + 1) / (sums[:, 0].sum() + 2)
    pooled = sum(w * c for w, (_, c) in zip(weights, classes))
    factors, constants = [], []
    for weight, (_, own) in zip(weights, classes):
        shrunk = (1 - common - diagonal) * own + common * pooled + diagonal * np.diag(np.diag(pooled))
        root = np.linalg.cholesky(shrunk + FLOOR * np.eye(N_STATISTICS))
        factors.append(np.linalg.inv(root))
        constants.append(math.log(weight) - np.log(np.diag(root)).sum())
    return QualityModel(np.array([m for m, _ in classes]), np.array(factors), np.array(constants))


def held_out():
    """Whether a document's label stays out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def score_statistics(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of measured documents."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
            yield pa.record_batch([batch.column(0), pa.array(model.scores(x))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")


def classify_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1: good).

    One row per row of ``documents``, repeated rows included. Null and empty texts
    are scored by their statistics like others. A row without doc_id is scored and
    never held out. Empty tables give an empty result.
    """
    measured = staged(document_statistics(documents), "document-statistics")
    scored = score_statistics(measured, fit_quality(measured, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the model counts as good, unchanged."""
    model = fit_quality(staged(document_statistics(documents), "document-statistics"), labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics((t.as_py() or "").encode()) for t in batch.column("text")]).reshape(-1, N_STATISTICS)
            yield batch.filter(pa.array(model.scores(x) >= GOOD))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents of a folder of tables, learned from its labels."""
    return classify_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
