"""Whitening of vectors: uncorrelated components of variance one, the strongest first.

The components come from a QR decomposition of the centred vectors by shifted Cholesky passes. Each
pass adds up the Gram matrix of the rows in Spark, factors it on the caller's side and takes the
factor out of the rows by a triangular solve; what is left is closer to orthonormal each time. The
product of the factors, R, holds the scatter of all rows without ever squaring its condition.
The singular vectors of R are the components, its squared singular values their variances.

Only sums leave the tasks: per pass one matrix of d x d numbers for vectors of d entries.

Vectors that are null or empty, or hold entries that are null or not finite, take no part. Neither
do vectors of another length than the most common one (of equally common ones the longest).
Components without variance are left out, so equal vectors or an empty table give none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temblor.llm.groups import map_groups
from temblor.llm.staging import staged

MAX_PASSES = 8
_UNIT = np.finfo(float).eps / 2


class Whitening(NamedTuple):
    """Components of ``n`` vectors, and the exact facts that they were centred by.

    The mean is ``base + offsets / n``: ``base`` is one of the vectors and ``offsets`` the sums of
    the others' differences from it, which are exact for whole numbers. Row k of ``axes`` is a unit
    vector and ``variances[k]`` the variance along it; ``total`` is the variance in all directions.
    """

    n: int
    base: np.ndarray
    offsets: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float


def is_usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, lambda x: bad(x.cast("double"))),
                      F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _centred(rows: np.ndarray, n: int, base: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (rows - base).astype(float) - offsets / n


def _added(partial: DataFrame, width: int) -> np.ndarray:
    """Add up the matrix rows ``i, row`` that the tasks sent."""
    def total(group: pa.RecordBatch) -> dict:
        return {"i": np.repeat(group.column("i").to_numpy()[:1], width), "j": np.arange(width),
                "x": _matrix(group.column("row"), width).sum(axis=0)}

    sums = map_groups(partial, ["i"], total, "i long, j long, x double").toPandas()
    return sums.sort_values(["i", "j"])["x"].to_numpy().reshape(width, width)


def _gram(vectors: DataFrame, width: int, n: int, base: np.ndarray, offsets: np.ndarray,
          turn: np.ndarray) -> np.ndarray:
    """The Gram matrix of the centred rows after ``turn`` has been applied to them."""
    side = turn.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((side, side))
        for batch in batches:
            rows = _centred(_matrix(batch.column(0), width), n, base, offsets) @ turn
            sums += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(side)), pa.array(list(sums), pa.list_(pa.float64()))], ["i", "row"])

    return _added(vectors.mapInArrow(run, "i long, row array<double>"), side)


def _offsets(vectors: DataFrame, width: int, base: np.ndarray) -> np.ndarray:
    """The sum of all vectors' differences from ``base``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(width)
        for batch in batches:
            sums += (_matrix(batch.column(0), width) - base).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(sums)], ["i", "s"])

    sums = vectors.mapInArrow(run, "i long, s double").groupBy("i").agg(F.sum("s").alias("s"))
    return np.array([r.s for r in sorted(sums.collect())])


def common_length(df: DataFrame, vector: Column) -> int:
    """The most common length of the usable vectors; 0 if there are none."""
    counts = df.where(is_usable(vector)).groupBy(F.size(vector).alias("size")).count()
    best = counts.orderBy(F.desc("count"), F.desc("size")).first()
    return best["size"] if best else 0


def fit(df: DataFrame, vector: Column) -> Whitening | None:
    """Find the components of the distinct vectors of a column of whole numbers or doubles.

    Copies of a vector count once. None if there is no vector.
    """
    width = common_length(df, vector)
    if not width:
        return None
    vectors = staged(df.where(is_usable(vector) & (F.size(vector) == width))
                     .select(vector.alias("v")).distinct(), "whitening-vectors")
    n, base = vectors.agg(F.count("v"), F.min("v")).first()
    base = np.array(base)
    offsets = _offsets(vectors, width, base)

    factor, turn = np.eye(width), np.eye(width)
    gram = _gram(vectors, width, n, base, offsets, turn)
    for step in range(MAX_PASSES):
        # Done when the rows are orthonormal in every direction that they have at all.
        if step and np.abs(gram @ gram - gram).max() < 1e-12:
            break
        size = np.linalg.norm(gram, 2)
        if not size:
            break
        shift = 11 * (n * width + width * (width + 1)) * _UNIT * size if step == 0 else 0.0
        try:
            upper = np.linalg.cholesky(gram + shift * np.eye(width)).T
        except np.linalg.LinAlgError:  # The rows lack a direction.
            shift = 11 * (n * width + width * (width + 1)) * _UNIT * size
            upper = np.linalg.cholesky(gram + shift * np.eye(width)).T
        factor = upper @ factor
        turn = np.linalg.solve(factor, np.eye(width))
        gram = _gram(vectors, width, n, base, offsets, turn)
    # What the last pass still found off orthonormal belongs to the factor.
    scale, sides = np.linalg.eigh(gram)
    _, lengths, axes = np.linalg.svd(
        np.sqrt(np.maximum(scale, 0))[:, None] * (sides.T @ factor))
    has_variance = lengths > max(n, width) * 2 * _UNIT * max(lengths[0], 1e-300)
    variances = lengths ** 2 / n
    return Whitening(n, base, offsets, axes[has_variance], variances[has_variance],
                     float(variances.sum()))


def add_whitened(df: DataFrame, vector: Column, model: Whitening | None, components: int,
                 out_col: str = "whitened") -> DataFrame:
    """Add the first ``components`` whitened values of each vector, or null for vectors that take
    no part. A column that already has the name ``out_col`` is replaced."""
    df = df.drop(out_col)
    if model is None:
        return df.withColumn(out_col, F.lit(None).cast("array<double>"))
    width = len(model.base)
    turn = (model.axes[:components] / np.sqrt(model.variances[:components])[:, None]).T

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        rows = _centred(np.stack(vectors), model.n, model.base, model.offsets) @ turn
        return pd.Series(list(rows))

    fits = is_usable(vector) & (F.size(vector) == width)
    filler = F.array_repeat(F.lit(0), width).cast(df.select(vector).schema[0].dataType)
    return df.withColumn(out_col, F.when(fits, project(F.when(fits, vector).otherwise(filler))))


def identity_error(df: DataFrame, vector: Column, model: Whitening, components: int) -> float:
    """The largest difference between the covariance of the whitened distinct vectors of ``df``
    and the identity."""
    width = len(model.base)
    vectors = df.where(is_usable(vector) & (F.size(vector) == width)).select(
        vector.alias("v")).distinct()
    turn = (model.axes[:components] / np.sqrt(model.variances[:components])[:, None]).T
    gram = _gram(vectors, width, model.n, model.base, model.offsets, turn) / model.n
    return float(np.abs(gram - np.eye(len(gram))).max(initial=0.0))
