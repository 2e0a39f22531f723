"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

Only the leading eigenvectors of the covariance are needed, so the covariance itself is never built. A
few vectors span a subspace; a pass over the data multiplies them by the covariance. A Chebyshev
polynomial of such products damps the unwanted part of the spectrum, QR and the Rayleigh-Ritz step turn
the subspace into approximate eigenvectors, and their residuals certify them or call for another cycle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwave.llm.exchange import row_schema
from callwave.sources.tables import read_table
from callwave.workspace import saved

_ROWS = 4096  # vectors in one block
_TASK = 1 << 22  # entries that are worth a task of their own in each pass


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with the exact ``sums`` of each dimension and the ``total`` variance; the
    leading ``values`` and ``vectors`` (columns) of the covariance. ``residual`` is the largest error of
    an eigenvector against the first value, ``identity_error`` the largest error of the whitened covariance."""

    n: int
    sums: np.ndarray
    total: float
    values: np.ndarray
    vectors: np.ndarray
    residual: float
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Centre, project and scale rows; a component without variance is 0."""
        with np.errstate(divide="ignore"):
            return (x - self.sums / max(self.n, 1)) @ np.where(self.values > 0, self.vectors / np.sqrt(self.values), 0)


def whole_vectors(rows: DataFrame, vector_col: str, scale: int = 256) -> DataFrame:
    """Add ``x``, the whole numbers floor(scale * entry); drop vectors that are null or hold a null or
    an entry that isn't finite."""
    entries = F.transform(vector_col, lambda c: c.cast("double"))
    bad = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return rows.where(F.col(vector_col).isNotNull() & ~bad).withColumn("x", F.transform(entries, lambda c: F.floor(c * scale)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` entries; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _blocks(vectors: DataFrame, size: int, count: int) -> DataFrame:
    """Many vectors packed into one cell each, in the smallest type that holds them, and saved.

    Every pass starts a task for each partition, so few vectors are kept in few partitions; a single one
    also needs no shuffle to add up its sums.
    """
    tasks = -(-size * count // _TASK)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                x = _matrix(batch["x"].slice(at, _ROWS), size)
                kind = np.promote_types(np.min_scalar_type(x.min(initial=0)), np.min_scalar_type(x.max(initial=0)))
                kind = kind if kind.kind in "iu" else np.dtype(np.int64)
                yield pa.RecordBatch.from_pydict({"kind": pa.array([kind.str]), "block": pa.array([x.astype(kind).tobytes()], pa.binary())})

    return saved(vectors.coalesce(tasks).mapInArrow(pack, "kind string, block binary")).coalesce(tasks)


def _summed(blocks: DataFrame, size: int, measure, columns: int, kind: str = "double") -> np.ndarray:
    """The sum over all blocks of ``measure(block)``, a matrix of ``columns``. Tasks add up their blocks and
    Spark adds up the rows of those sums, so that one matrix reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for k, b in zip(batch["kind"].to_pylist(), batch["block"].to_pylist(), strict=True):
                part = measure(np.frombuffer(b, k).reshape(-1, size))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *(pa.array(c) for c in total.T)], ["i", *(f"c{j}" for j in range(columns))])

    names = [f"c{j}" for j in range(columns)]
    sums = blocks.mapInArrow(add, "i long, " + ", ".join(f"{c} {kind}" for c in names)).groupBy("i").agg(*[F.sum(c).alias(c) for c in names])
    rows = sums.toArrow().sort_by("i")
    return np.column_stack([rows[c].to_numpy() for c in names])


def fit_whitening(
    vectors: DataFrame, components: int = 4, extra: int = 28, degree: int = 8, tolerance: float = 1e-13, cycles: int = 50, seed: int = 0
) -> Whitening | None:
    """The leading ``components`` of the covariance of the distinct vectors in ``x`` (arrays of whole
    numbers); None if there are none.

    The subspace has ``extra`` more columns, and each cycle makes ``degree`` passes over the data. The
    iteration ends when the residuals are below ``tolerance`` times the largest value, or when rounding
    keeps them from falling any further. Vectors that are shorter than the longest end in zeros.
    """
    distinct = saved(vectors.select("x").distinct())
    size, count = distinct.agg(F.max(F.size("x")), F.count("*")).first()
    if not size:
        return None
    blocks = _blocks(distinct, size, count)
    counted = _summed(blocks, size, lambda x: np.column_stack([x.sum(0, dtype=np.int64), np.full(size, len(x), np.int64)]), 2, "long")
    sums, n = counted[:, 0], int(counted[0, 1])
    mean, width, wanted = sums / n, min(size, components + extra), min(size, components)

    def product(q: np.ndarray) -> np.ndarray:
        def times(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)

        return _summed(blocks, size, times, q.shape[1]) / n

    total = float(_summed(blocks, size, lambda x: ((x - mean) ** 2).sum(0)[:, None], 1).sum()) / n
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, width)))[0]
    before = np.inf
    for _ in range(cycles):
        image = product(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        residual = float(np.linalg.norm(image - q * values, axis=0)[:wanted].max()) / max(values[0], 1e-300)
        if residual <= tolerance or width == size or residual < 1e-11 and residual > before / 4:
            break
        before = residual
        # three-term recurrence of the Chebyshev polynomial that stays small from 0 to the least Ritz value
        half = max(values[-1], values[0] * 1e-12) / 2
        rate = first = half / (values[0] - half)
        old, now = q, (image - half * q) * (first / half)
        for _ in range(degree - 2):
            following = 1 / (2 / first - rate)
            old, now = now, (product(now) - half * now) * (2 * following / half) - rate * following * old
            rate = following
        q = np.linalg.qr(now)[0]
    values = np.where(values > values[0] * 1e-12, values, 0)[:wanted]
    found = Whitening(n, sums, total, values, q[:, :wanted], residual, 0.0)

    def spread(x: np.ndarray) -> np.ndarray:
        y = found.project(x)
        return y.T @ y

    error = np.abs(_summed(blocks, size, spread, wanted) / n - np.diag((values > 0).astype(float))).max()
    return Whitening(n, sums, total, values, q[:, :wanted], residual, float(error))


def whiten(vectors: DataFrame, model: Whitening | None, keep: Sequence[str] = ("vec_id",)) -> DataFrame:
    """Project the vectors in ``x`` on each component; one row for each input row and component.

    Returns the columns named in ``keep``, ``component`` (from 1), ``n``, ``deviation`` (the exact sum over
    dimensions of (n * x - sum) ** 2), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error``. A component without variance gives 0. Without a model there are no rows.
    Repeated rows give the same values; kept columns may be null.
    """
    rows = vectors.select(F.struct(*keep).alias("row"), "x")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None:
                return
            size, k = len(model.sums), len(model.values)
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                x = _matrix(part["x"], size)
                each = np.repeat(np.arange(len(x)), k)
                share = model.values / model.total if model.total else np.zeros(k)
                yield pa.RecordBatch.from_pydict({
                    "row": part["row"].take(pa.array(each)), "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    "n": np.full(len(each), model.n), "deviation": ((model.n * x - model.sums) ** 2).sum(1)[each],
                    "whitened": model.project(x).ravel(), "explained": np.tile(share, len(x)), "identity_error": np.full(len(each), model.identity_error),
                })

    long, double = T.LongType(), T.DoubleType()
    schema = row_schema(rows, component=T.IntegerType(), n=long, deviation=long, whitened=double, explained=double, identity_error=double)
    return rows.mapInArrow(project, schema).select("row.*", *schema.fieldNames()[1:])


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding on the four leading components of all distinct ones."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"), "embedding")
    return whiten(vectors, fit_whitening(vectors))
