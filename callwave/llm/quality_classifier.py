"""A quality classifier: regularised quadratic discriminant over document statistics.

Each class of documents is a normal distribution over a few transformed counts of the text. Its
covariance is shrunk towards its own diagonal, so that few labelled documents are enough. The score
comes from the difference of the two log densities, each of which needs one product with the
inverse Cholesky factor that the fit has kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwave.llm.exchange import row_schema
from callwave.llm.statistics import text_counts
from callwave.llm.words import slices
from callwave.sources.tables import read_table
from callwave.workspace import saved

_CAPITALS, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"


def _features(column: pa.Array) -> np.ndarray:
    """A row for each text: logarithms of its counts in relation to its length."""
    c = text_counts(column)
    words, chars = c.n_words + 1, c.word_chars + 1
    shares = [
        c.of("#*$%&|<>") / words, c.of("!?") / words, c.of(".,;:") / words, c.of("\n") / words,
        c.of(_CAPITALS) / chars, c.of(_DIGITS) / chars, c.n_repeat_words / words, 1 - c.n_distinct_words / words,
    ]
    return np.column_stack([np.log(words), np.log(chars / words), *(np.log(s + 0.02) for s in shares)])


def with_features(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The columns named in ``keep`` and ``features`` of every whole text; null is empty."""
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "features": pa.array(list(_features(batch["text"])), pa.list_(pa.float64()))})

    return rows.mapInArrow(measure, row_schema(rows, features=T.ArrayType(T.DoubleType()))).select("row.*", "features")


@dataclass(frozen=True)
class Discriminant:
    """For each class: log of its share, mean, and inverse Cholesky factor of its covariance."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray], ...]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row, 0.5 if no class was learned."""
        if len(self.classes) < 2:
            return np.full(len(x), 0.5)
        low, high = (share + np.log(np.diag(root)).sum() - 0.5 * (((x - mean) @ root.T) ** 2).sum(1) for share, mean, root in self.classes)
        return 1 / (1 + np.exp(np.clip(low - high, -500, 500)))


def fit_discriminant(examples: DataFrame, label_col: str = "label", shrinkage: float = 0.1) -> Discriminant:
    """Learn from all rows with ``features`` and a label of 0 or 1; others are left out.

    Spark sums the products of features for each class; only those sums, two rows, reach the driver.
    A class without rows leaves the discriminant undecided.
    """
    size = len(_features(pa.array([""]))[0])
    x = [F.get("features", i) for i in range(size)]
    sums = [F.sum(a).alias(f"s{i}") for i, a in enumerate(x)] + [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(size) for j in range(i + 1)]
    classes = []
    for row in examples.where(F.col(label_col).isin(0, 1)).groupBy(F.col(label_col).cast("int").alias("label")).agg(F.count("*").alias("n"), *sums).orderBy("label").collect():
        mean = np.array([row[f"s{i}"] for i in range(size)]) / row["n"]
        products = np.array([[row[f"p{max(i, j)}_{min(i, j)}"] for j in range(size)] for i in range(size)]) / row["n"]
        spread = products - np.outer(mean, mean)
        shrunk = (1 - shrinkage) * spread + np.diag(shrinkage * np.diag(spread) + 1e-2)
        classes.append((float(np.log(row["n"])), mean, np.linalg.inv(np.linalg.cholesky(shrunk))))
    return Discriminant(tuple(classes))


def score_quality(featured: DataFrame, model: Discriminant) -> DataFrame:
    """Replace ``features`` by ``score``, the probability of class 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch["features"].to_pylist(), float).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "score": model.score(x)})

    rows = featured.select(F.struct(*[c for c in featured.columns if c != "features"]).alias("row"), "features")
    return rows.mapInArrow(score, row_schema(rows, score=T.DoubleType())).select("row.*", "score")


def held_out(id_col: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """Whether a row belongs to the fold that no model learns from; a null id never does."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fold."""
    featured = saved(with_features(read_table(spark, root, "documents")))
    labels = read_table(spark, root, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(featured, fit_discriminant(featured.join(labels, "doc_id")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
