"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalization.

The centred vectors, one a row, are a tall matrix X that only tasks see. Each step multiplies
it by a direction v and its transpose by u = Xv, in one pass, and makes both orthogonal to all
earlier ones. Every u lies in the column space of X, so it is kept as the d coefficients that
give it, and its products with the others follow from Xᵀu: nothing as long as the table is
stored or sent. The steps reduce X to a small bidiagonal matrix, whose singular vectors and
values give the principal components and the deviations along them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from streamledger.llm.tables import written

BLOCK_BYTES = 4 << 20
TOLERANCE = 1e-13


class Whitening(NamedTuple):
    """What whitens a vector: `(vector - sums / rows) @ directions.T / deviations`.

    `directions` are unit vectors, one a row, by falling deviation; `explained` is the share of
    all variance along each. `identity_error` is the largest entry of the whitened vectors'
    covariance minus the identity, measured over the distinct vectors."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector is not NULL and holds neither NULL nor infinite or undefined entries."""
    odd = lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf"))
    return vectors.where(F.col(f"`{vector_col}`").isNotNull() & ~F.exists(F.col(f"`{vector_col}`"), odd))


def _centred(block: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Vectors minus their mean. Its whole part goes first, which is exact for whole numbers."""
    mean = sums / rows
    base = np.round(mean)
    rest = (sums - base.astype(sums.dtype) * rows) / rows
    return (block - base.astype(block.dtype)) - rest


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes, about BLOCK_BYTES at a time, which later passes read without decoding."""
    for batch in batches:
        values = batch.column("vector").flatten().to_numpy()
        size = len(values) // max(batch.num_rows, 1)
        step = max(1, BLOCK_BYTES // (8 * max(size, 1))) * size
        parts = [values[i : i + step].tobytes() for i in range(0, len(values), max(step, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["block"])


def _summed(blocks: DataFrame, kind: str, size: int, measure: Callable[[np.ndarray], np.ndarray], whole: bool = False) -> np.ndarray:
    """The sum of `measure(vectors)` over all blocks: an array whose length does not follow the
    number of vectors. Each task adds up its own blocks first."""
    number = "long" if whole else "double"

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("block"):
                part = measure(np.frombuffer(block.as_buffer(), kind).reshape(-1, size))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["parts"])

    parts = blocks.mapInArrow(emit, f"parts array<{number}>").select(F.posexplode("parts").alias("at", "part"))
    found = parts.groupBy("at").agg(F.sum("part").alias("total")).collect()  # as many rows as `measure` gives numbers
    return np.array([r.total for r in sorted(found)], np.int64 if whole else np.float64)


def _without(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of a vector that is orthogonal to the rows of `basis`; twice, against rounding."""
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
    return vector


def bidiagonalize(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, tolerance: float = TOLERANCE, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest singular values of X, with their right singular vectors as rows.

    `multiply(a)` is Xᵀ(Xa). After the wanted triplets have converged, a fresh direction that
    is orthogonal to all before looks for what the first one could not reach, such as a second
    vector of an equal singular value. The search ends when such a start adds nothing."""
    random = np.random.default_rng(seed)
    right, coefficients, images = (np.zeros((0, size)) for _ in range(3))
    bidiagonal = np.zeros((size, size + 1))
    v, beta, first, scale = None, 0.0, 0, 0.0
    for step in range(size):
        if v is None:
            v = _without(random.standard_normal(size), right)
            v /= np.linalg.norm(v)
            beta, first = 0.0, step
        right = np.vstack([right, v])
        a = v - (beta * coefficients[-1] if beta else 0.0)
        image = multiply(a)
        for _ in range(2):  # u against all earlier ones, by their products with Xᵀu
            shared = coefficients @ image
            a, image = a - coefficients.T @ shared, image - images.T @ shared
        alpha = np.sqrt(max(a @ image, 0.0))
        scale = max(scale, alpha)
        if alpha <= 1e-9 * scale or not alpha:  # X maps this direction to what is known
            alpha, a, image = 0.0, np.zeros(size), np.zeros(size)
        else:
            a, image = a / alpha, image / alpha
        coefficients, images = np.vstack([coefficients, a]), np.vstack([images, image])
        after = _without(image - alpha * v, right)
        beta = float(np.linalg.norm(after))
        bidiagonal[step, step], bidiagonal[step, step + 1] = alpha, beta
        left, values, turned = np.linalg.svd(bidiagonal[: step + 1, : step + 1])
        ended = beta <= 1e-12 * scale
        own = np.flatnonzero((left[first:] ** 2).sum(axis=0) > 0.5)  # triplets of the present start
        needed = [*range(min(wanted, step + 1)), *own[:1]]
        if ended or (step + 1 >= wanted and (beta * np.abs(left[-1, needed])).max() <= tolerance * values[0]):
            bidiagonal[step, step + 1] = 0.0
            if first and step + 1 >= wanted and own.size and own[0] >= wanted:
                break
            v = None
        else:
            v = after / beta
    return values[:wanted], (turned @ right)[:wanted]


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 16) -> Whitening:
    """Principal components of the distinct vectors, and the deviations along them.

    Each distinct vector counts once, so copies don't pull the components towards them. Rows
    that `usable` leaves out are not read; vectors of another length than most are left out
    too. There are at most as many components as directions in which the vectors differ, none
    if all are equal. For vectors of whole numbers, `sums` are exact.
    """
    whole = isinstance(vectors.schema[vector_col].dataType, ArrayType) and isinstance(vectors.schema[vector_col].dataType.elementType, IntegralType)
    number, kind = ("long", "int64") if whole else ("double", "float64")
    own = usable(vectors, vector_col).select(F.col(f"`{vector_col}`").cast(f"array<{number}>").alias("vector"))
    common = own.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common.size if common else 0
    if not size:
        return Whitening(0, np.zeros(0, kind), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    blocks = written(own.where(F.size("vector") == size).distinct().mapInArrow(_blocks, "block binary"), "distinct_vectors")

    totals = _summed(blocks, kind, size, lambda x: np.append(x.sum(axis=0), x.dtype.type(len(x))), whole)
    rows, sums = int(totals[-1]), totals[:-1]
    variance = _summed(blocks, kind, size, lambda x: (_centred(x, rows, sums) ** 2).sum(axis=0)).sum() / rows

    def multiply(a: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            x = _centred(x, rows, sums)
            return x.T @ (x @ a)

        return _summed(blocks, kind, size, both)

    if not variance:
        return Whitening(rows, sums, np.zeros((0, size)), np.zeros(0), np.zeros(0), 0.0)
    values, directions = bidiagonalize(multiply, size, min(components, size))
    found = values > 1e-9 * values[0]
    directions, deviations = directions[found], values[found] / np.sqrt(rows)
    whitener = (directions / deviations[:, None]).T

    def spread(x: np.ndarray) -> np.ndarray:
        white = _centred(x, rows, sums) @ whitener
        return (white.T @ white).ravel()

    covariance = _summed(blocks, kind, size, spread).reshape(len(deviations), -1) / rows
    return Whitening(rows, sums, directions, deviations, deviations**2 / variance, float(np.abs(covariance - np.eye(len(deviations))).max()))


def whiten(vectors: DataFrame, by: Whitening, vector_col: str = "embedding") -> DataFrame:
    """The usable rows of `vectors` with `whitened`, an array of one number for each component:
    over the vectors that `by` was fitted on, these have variance 1 and no correlation.

    Equal rows are kept. Vectors of another length than those fitted are left out. A column
    named `whitened` is replaced; an empty table gives an empty result.
    """
    own = usable(vectors.select(*[F.col(f"`{c}`") for c in vectors.columns if c != "whitened"]), vector_col)
    own = own.where(F.size(f"`{vector_col}`") == len(by.sums))
    kind = by.sums.dtype
    whitener = (by.directions / by.deviations[:, None]).T
    names = own.columns

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("_vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            white = _centred(x, by.rows, by.sums) @ whitener
            offsets = pa.array(np.arange(len(white) + 1, dtype=np.int32) * whitener.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))], ["_row", "whitened"])

    cast = "array<long>" if kind == np.int64 else "array<double>"
    packed = own.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), F.col(f"`{vector_col}`").cast(cast).alias("_vector"))
    schema = packed.select("_row", F.expr("cast(null as array<double>)").alias("whitened")).schema
    return packed.mapInArrow(emit, schema).select("_row.*", "whitened")
