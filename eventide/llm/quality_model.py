"""A quality score from regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed statistics of its text. Each class has a
mean and a covariance, shrunk towards its diagonal, and a score is the difference of the two
log densities, computed with Cholesky factors made once. Means and covariances come from sums
over all labelled rows, so nothing is sampled.

Defined results: a null text counts as empty, and an empty text gets a score like any other;
labels other than 0 and 1 are left out; with fewer than two rows of a class, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from eventide.llm.batches import append_columns, stored, table
from eventide.llm.line_rules import MARK_RUN, inspect
from eventide.session import ship_python_code

UPPER, DIGITS = bytes(range(65, 91)), b"0123456789"
STATISTICS = ("words", "word_length", "variety", "repeated", "repeated_lines", "symbols", "mark_runs",
              "upper", "digits", "stops", "lost_lines")


def statistics(text: bytes | None) -> list[float]:
    """The document's statistics: logarithms of sizes, square roots of shares."""
    text = text or b""
    n_words, size, symbols, repeated_lines, repeated, lost, _ = inspect(text)
    words, length = n_words or 1, len(text) or 1
    shares = [len(set(text.split())) / words, repeated / words, repeated_lines / (text.count(b"\n") + 1),
              symbols / words, len(MARK_RUN.findall(text)) / words,
              (length - len(text.translate(None, UPPER))) / length, (length - len(text.translate(None, DIGITS))) / length,
              text.count(b".") / words, lost]
    return [np.log1p(n_words), np.log1p(size / words), *np.sqrt(shares)]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column for each of ``STATISTICS`` in place of the text."""
    def compute(values: list[bytes | None]) -> list:
        return list(np.array([statistics(v) for v in values], np.float64).reshape(-1, len(STATISTICS)).T)

    return append_columns(docs, text, [StructField(s, DoubleType()) for s in STATISTICS], compute, drop=(text,))


class QuadraticDiscriminant:
    """Two Gaussian classes; ``fit`` takes a table of statistics and a 0/1 label column."""

    def __init__(self, shrinkage: float = 0.1, floor: float = 1e-3):
        self.shrinkage, self.floor = shrinkage, floor
        self.classes: list[tuple[np.ndarray, np.ndarray, float]] = []

    def fit(self, rows: DataFrame, label: str) -> "QuadraticDiscriminant":
        n = len(STATISTICS)
        pairs = [(i, j) for i in range(n) for j in range(i, n)]
        sums = {r[label]: r for r in rows.where(F.col(label).isin(0, 1)).groupBy(label).agg(
            F.count("*").alias("n"), *(F.sum(s).alias(s) for s in STATISTICS),
            *(F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"p{i}_{j}") for i, j in pairs)).collect()}
        if any(k not in sums or sums[k]["n"] < 2 for k in (0, 1)):
            return self
        total = sum(r["n"] for r in sums.values())
        for r in (sums[0], sums[1]):
            mean = np.array([r[s] for s in STATISTICS]) / r["n"]
            spread = np.zeros((n, n))
            for i, j in pairs:
                spread[i, j] = spread[j, i] = r[f"p{i}_{j}"] / r["n"] - mean[i] * mean[j]
            own = np.maximum(np.diag(spread), 0) + self.floor
            spread = (1 - self.shrinkage) * spread + np.diag(own - (1 - self.shrinkage) * np.diag(spread))
            factor = np.linalg.cholesky(spread)
            constant = np.log(r["n"] / total) - np.log(np.diag(factor)).sum()
            self.classes.append((mean, np.linalg.inv(factor), constant))
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """How likely class 1 is; the log-density difference per statistic, squashed."""
        if not self.classes:
            return np.full(len(x), 0.5)
        low, high = (constant - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(1) for mean, inverse, constant in self.classes)
        return 1 / (1 + np.exp(-np.clip((high - low) / len(STATISTICS), -500, 500)))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "quality") -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for all of ``docs(doc_id, text)``.

    ``labels(doc_id, label)`` teach the model, but for rows that ``held_out`` marks.
    """
    ship_python_code()
    rows = stored(with_statistics(docs.select("doc_id", "text")).withColumn("held_out", held_out), "text-statistics")
    model = QuadraticDiscriminant().fit(rows.where(~F.col("held_out")).join(labels.select("doc_id", label), "doc_id"), label)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(np.column_stack([batch.column(s).to_numpy() for s in STATISTICS]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores)],
                                             names=["doc_id", "held_out", "score"])

    return (rows.mapInArrow(run, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids, chosen by checksum, never teaches."""
    return score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"),
                         F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
