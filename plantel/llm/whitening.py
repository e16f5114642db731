"""Embedding whitening by Golub-Kahan-Lanczos bidiagonalisation.

Embeddings are put on an integer grid, so that equal vectors are recognised
and their sums are exact.  The fit uses each distinct vector once.  Centred
on their mean, the vectors are the rows of a matrix X that stays distributed.

The bidiagonalisation alternates products Xv and X'u.  A left vector u has an
entry for every row, so it is never stored: each is a known combination of
columns, u = Xw, and one pass over the rows gives Xw and X'(Xw) together.
Both kinds of vectors are reorthogonalised against all earlier ones, the left
ones through the products that were kept.  When a start is used up (repeated
deviations), the process goes on from a new direction, so it ends with one
small bidiagonal matrix for all of X.  Its singular value decomposition gives
every component and its deviation to double precision.

The passes are as many as the vectors have dimensions, whatever the rows;
each task returns a few numbers per dimension.

Vectors that are null or hold null or non-finite numbers are left out, and so
are numbers too large for the grid.  All vectors must have the same length;
of several lengths, the most frequent one is whitened (the longest of those
that tie) and the others are left out.  Components along which the vectors do
not vary are not returned, so a table with fewer than two distinct vectors
gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantel.session import cut_lineage

STEPS_PER_UNIT = 64
SHIFT = 1_000_000
# Grid values must leave room for their sums.
LARGEST = 2.0**40
# Vectors in a block.
BLOCK_ROWS = 4096
# Part of a vector's length that rounding may leave where there should be nothing.
ROUNDING = 1e-13
# Deviations below this share of the largest one are rounding, not variation.
NO_VARIATION = 1e-11


@dataclass
class Whitening:
    """A fitted transformation: one column of ``components`` and one deviation for each component."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray


def on_grid(embedding: str) -> Column:
    """The vector as whole numbers, or null if it can't be used."""
    values = F.col(embedding).cast("array<double>")
    usable = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST / STEPS_PER_UNIT))
    return F.when(usable, F.transform(values, lambda c: F.floor(c * STEPS_PER_UNIT) + SHIFT))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean; the whole part is taken off first, so little is rounded."""
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def in_blocks(points: DataFrame) -> DataFrame:
    """Vectors ``x`` packed many to a row, as every pass over them reads them whole."""

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [matrix(batch.column("x").slice(start, BLOCK_ROWS)).tobytes() for start in range(0, batch.num_rows, BLOCK_ROWS)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(blocks, pa.binary())})

    return points.select("x").mapInArrow(packed, "block binary")


def _sums_over(blocks: DataFrame, length: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> dict[int, object]:
    """Add up ``measure(x)``, an array of numbers, over the matrices of all blocks; results by place in the array."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = sum(measure(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, length)) for block in batch.column("block")).ravel()
                yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(total)), pa.int32()), "value": total})

    value = "double" if kind == "double" else "long"
    table = blocks.mapInArrow(partial, f"place int, value {value}").groupBy("place").agg(F.sum(F.col("value").cast(kind)).alias("value")).toArrow()
    return dict(zip(table.column("place").to_pylist(), table.column("value").to_pylist()))


def _in_order(sums: dict[int, float]) -> np.ndarray:
    return np.array([sums[place] for place in range(len(sums))])


def _free_of(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its parts along the orthonormal ``basis``; twice is enough."""
    for _ in range(2 if basis else 0):
        known = np.array(basis)
        vector = vector - known.T @ (known @ vector)
    return vector


def bidiagonalise(products: Callable[[np.ndarray], np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors V (columns) and upper bidiagonal B with X V = U B for orthonormal U; X maps all else to nothing.

    ``products(w)`` returns X'(Xw) for a combination ``w`` of columns, followed by the square of Xw's length.
    """
    random = np.random.default_rng(length)
    right: list[np.ndarray] = []
    left: list[np.ndarray] = []  # w of every u = Xw
    back: list[np.ndarray] = []  # X'u of every u
    b = np.zeros((length, length))
    beta = scale = 0.0
    while len(right) < length:
        step = len(right)
        if not beta:
            # Start from an image: parts that X maps to nothing would swell the combinations.
            start = _free_of(random.standard_normal(length), right)
            v = _free_of(np.array(products(start)[:-1]), right)
            if np.linalg.norm(v) <= ROUNDING * scale**2 * length:
                break
        v = v / np.linalg.norm(v)
        right.append(v)
        w = v - beta * left[-1] if beta else v
        # Take off the parts of Xw along earlier left vectors, which X'u shows without a pass.
        for _ in range(2 if left else 0):
            w = w - np.array(back) @ w @ np.array(left)
        *image, square = products(w)
        alpha = square**0.5
        scale = max(scale, alpha)
        beta = 0.0
        # A longer combination of columns brings more rounding into Xw.
        if alpha > ROUNDING * scale * max(1.0, np.linalg.norm(w)):
            b[step, step] = alpha
            left.append(w / alpha)
            back.append(np.array(image) / alpha)
            v = _free_of(back[-1] - alpha * v, right)
            norm = np.linalg.norm(v)
            if norm > ROUNDING * scale and step + 1 < length:
                b[step, step + 1] = beta = norm
        else:
            left.append(np.zeros(length))
            back.append(np.zeros(length))
    return np.array(right).reshape(-1, length).T, b[: len(right), : len(right)]


def fit_whitening(blocks: DataFrame, length: int) -> Whitening | None:
    """Fit on ``blocks`` of distinct grid vectors of one ``length``; None if they do not vary."""
    totals = _sums_over(blocks, length, lambda x: np.append(x.sum(axis=0), len(x)), "decimal(38,0)")
    if not totals:
        return None
    *sums, n = (int(totals[place]) for place in range(length + 1))
    sums = np.array(sums)

    def products(w: np.ndarray) -> np.ndarray:
        def image(x: np.ndarray) -> np.ndarray:
            rows = centred(x, n, sums)
            left = rows @ w
            return np.append(rows.T @ left, left @ left)

        return _in_order(_sums_over(blocks, length, image))

    right, b = bidiagonalise(products, length)
    if not len(b):
        return None
    _, deviations, turned = np.linalg.svd(b)
    varying = deviations > NO_VARIATION * deviations[0]
    shares = deviations**2 / (deviations**2).sum()
    return Whitening(n, sums, (right @ turned.T)[:, varying], deviations[varying] / n**0.5, shares[varying])


def whiten(vectors: DataFrame, components: int, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The first ``components`` whitened coordinates of every usable vector, one row each.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (distinct vectors),
    ``deviation`` (sum over dimensions of (n x - S)^2, S being the sums; null
    beyond the range of a long), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the covariance of
    the whitened points is from the identity, at most).
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), on_grid(embedding).alias("x")).filter("size(x) > 0")
    rows = cut_lineage(rows, spark, "grid-vectors")
    usual = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], schema)
    rows = rows.filter(F.size("x") == usual.length)
    points = cut_lineage(in_blocks(rows.select("x").distinct()), spark, "distinct-vectors")
    fitted = fit_whitening(points, usual.length)
    if fitted is None:
        return spark.createDataFrame([], schema)

    n, sums = fitted.n, fitted.sums
    kept = min(components, len(fitted.deviations))
    scaled = fitted.components[:, :kept] / fitted.deviations[:kept]
    shares = fitted.explained[:kept]
    covariance = _in_order(_sums_over(points, usual.length, lambda x: (z := centred(x, n, sums) @ scaled).T @ z)) / n
    error = float(np.abs(covariance - np.eye(kept).ravel()).max())
    whole, rest = sums // n, sums - sums // n * n

    def coordinates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("x"))
            z = centred(x, n, sums) @ scaled
            fits = (centred(x, n, sums) ** 2).sum(axis=1) * float(n) ** 2 < 2.0**63 * (1 - 1e-9)
            exact = (((x - whole) * n - rest) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_pydict({
                "vec_id": pa.array(np.repeat(batch.column("vec_id").to_numpy(zero_copy_only=False), kept), pa.int64(), from_pandas=True),
                "component": pa.array(np.tile(np.arange(1, kept + 1), len(x)), pa.int32()),
                "n": np.full(z.size, n),
                "deviation": pa.array(np.repeat(exact, kept), mask=np.repeat(~fits, kept)),
                "whitened": z.ravel(),
                "explained": np.tile(shares, len(x)),
                "identity_error": np.full(z.size, error),
            })

    return rows.mapInArrow(coordinates, schema)
