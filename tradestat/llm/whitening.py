"""Whiten embeddings: uncorrelated components of equal spread, the widest directions first.

The covariance matrix is never formed, since squaring loses half of the digits.  Centred rows are
reduced to a triangle block by block (QR); triangles of all tasks are stacked and reduced again, until
one is left that is as good as all rows.  Reflections turn this triangle into a bidiagonal matrix.  Its singular
values come from the differential qd algorithm with shifts, which keeps every digit of small ones too, and each
direction from the twisted factorisation that fits its value best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.session import materialize

EPSILON = np.finfo(float).eps
ROWS_IN_BLOCK = 4096
TASKS_BETWEEN = 32  # tasks that join the triangles of all others before the last one joins theirs
LARGEST = 1e12


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, the line above it, and the orthogonal matrix that turns right singular vectors back.

    ``matrix`` is square.
    """
    a, size = matrix.astype(float), matrix.shape[1]
    right = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray:
        """The reflection that leaves only the first entry of ``x``."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for i in range(size):
        v = mirror(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i + 2 < size:
            v = mirror(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, by shifted qd steps.

    A shift may not exceed the smallest value; a step with too large a shift turns negative and is
    repeated with a smaller one, at last with none.
    """
    q, e = (diagonal**2).tolist(), (above**2).tolist()
    found, moved, least = [], 0.0, 0.0
    tiny = 1e-200 * max(q) or 1.0  # stands for zero where it would divide
    while q:
        if len(q) == 1 or e[-1] <= EPSILON**2 * (moved + q[-1]):
            found.append(moved + q.pop())
            e = e[: len(q) - 1] if q else []
            least = min(q, default=0.0)
            continue
        for share in (0.99, 0.8, 0.4, 0.1, 0.0):
            shift = share * least
            new_q, new_e, d = [], [], q[0] - shift
            lowest = d
            for i, x in enumerate(e):
                if d < 0:
                    break
                new_q.append(d + x or tiny)
                ratio = q[i + 1] / new_q[-1]
                new_e.append(x * ratio)
                d = d * ratio - shift
                lowest = min(lowest, d)
            if d >= 0:
                break
        q, e, least = [*new_q, d], new_e, lowest
        moved += shift
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, square: float) -> np.ndarray:
    """The right singular vector of a bidiagonal matrix for one of its squared singular values.

    The shifted matrix is factorised from the top and from the bottom; both meet at the row where
    least is left over.
    """
    size = len(diagonal)
    d, b, db = diagonal**2, above**2, diagonal[:-1] * above
    from_top, from_bottom = np.full(size, -square), np.full(size, -square)
    down, up = np.zeros(size - 1), np.zeros(size - 1)
    tiny = EPSILON**2 * max(d.max(), square)

    def safe(pivot: float) -> float:
        return pivot if abs(pivot) > tiny else tiny

    for i in range(size - 1):
        pivot = safe(from_top[i] + d[i])
        down[i] = db[i] / pivot
        from_top[i + 1] += b[i] * (from_top[i] / pivot)
    from_bottom[-1] += d[-1]
    for i in range(size - 2, -1, -1):
        pivot = safe(from_bottom[i + 1] + b[i])
        up[i] = db[i] / pivot
        from_bottom[i] += d[i] * (from_bottom[i + 1] / pivot)
    meet = int(np.argmin(np.abs(from_top + from_bottom + square)))
    vector = np.zeros(size)
    vector[meet] = 1.0
    for i in range(meet - 1, -1, -1):
        vector[i] = -down[i] * vector[i + 1]
    for i in range(meet, size - 1):
        vector[i + 1] = -up[i] * vector[i]
    return vector / np.linalg.norm(vector)


def widest_directions(triangle: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``number`` unit right singular vectors as rows, and their squared singular values.

    Values that are equal, or nearly so, can give one direction twice.  Then the directions found so far
    are taken out of the matrix, and what is left is solved anew.  Directions along which
    the rows do not differ are left out.
    """
    size = triangle.shape[1]
    directions, squares = np.zeros((0, size)), []
    smallest = (size * EPSILON) ** 2 * (triangle**2).sum()
    while len(squares) < min(number, size):
        rest = triangle - (triangle @ directions.T) @ directions
        diagonal, above, right = bidiagonal(rest)
        for turn, square in enumerate(squared_singular_values(diagonal, above)[: min(number, size) - len(squares)]):
            if square <= smallest:
                return directions, np.array(squares)
            vector = right @ twisted_vector(diagonal, above, square)
            overlap = directions @ vector
            if turn and np.abs(overlap).max() > 1e-10:
                break
            vector -= directions.T @ overlap
            directions = np.vstack([directions, vector / np.linalg.norm(vector)])
            squares.append(square)
    return directions, np.array(squares)


@dataclass(frozen=True)
class Whitening:
    """Mean and widest directions of ``count`` vectors.

    ``sums`` are the exact sums of each dimension if the vectors are whole numbers; ``variances`` belong to
    ``directions``, ``total`` is the variance of all dimensions together.
    """

    count: int
    sums: list
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors less their mean; whole numbers lose no digit to a large mean."""
        sums = np.array(self.sums)
        whole = sums // self.count
        return (vectors - whole) - (sums - whole * self.count) / self.count

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions.T / np.sqrt(self.variances)


def usable(vectors: DataFrame, vector_column: str) -> DataFrame:
    """Rows whose vector can take part.

    Left out are vectors that are null or empty, that hold null, non-finite or huge components (over 1e12), and
    those of another length than most.
    """
    vector = F.col(vector_column)
    unfit = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) > LARGEST))
    rows = vectors.where(vector.isNotNull() & (F.size(vector) > 0) & ~unfit)
    length = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size(vector) == (length["length"] if length else 0))


def _triangles(rows: DataFrame, model: Whitening | None = None) -> DataFrame:
    """The rows of each task reduced to a triangle; with ``model``, they are centred first."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        triangle = None
        for batch in batches:
            for at in range(0, len(batch), ROWS_IN_BLOCK):
                block = np.stack(batch["row"].iloc[at : at + ROWS_IN_BLOCK].to_numpy())
                block = model.centred(block) if model else block
                triangle = np.linalg.qr(block if triangle is None else np.vstack([triangle, block]), mode="r")
        if triangle is not None:
            yield pd.DataFrame({"row": list(triangle)})

    return rows.mapInPandas(of_batches, "row array<double>")


def fit(vectors: DataFrame, components: int = 8, vector_column: str = "embedding") -> Whitening | None:
    """Learn a whitening from all rows, which must be :func:`usable`; None if there are none.

    The driver gets one triangle, as wide as the vectors are long.
    """
    rows = vectors.select(F.col(vector_column).alias("row"))
    sums = rows.select(F.posexplode("row").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("sum"), F.count("x").alias("rows"))
    found = sorted(sums.collect())  # one row for each dimension
    if not found:
        return None
    size, count = len(found), found[0]["rows"]
    mean = Whitening(count, [r["sum"] for r in found], np.zeros((0, size)), np.zeros(0), 0.0)
    joined = _triangles(_triangles(_triangles(rows, mean).repartition(TASKS_BETWEEN)).repartition(1))
    triangle = np.stack([r["row"] for r in joined.collect()])
    square = np.zeros((size, size))
    square[: len(triangle)] = triangle
    directions, squares = widest_directions(square, components)
    return Whitening(count, mean.sums, directions, squares / count, float((square**2).sum() / count))


def whitened(vector: Column, model: Whitening) -> Column:
    """The vector's whitened components, as many as the model has directions."""

    @F.pandas_udf("array<double>")
    def projected(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(model.whitened(np.stack(vectors.to_numpy()))))

    return projected(vector)


def identity_error(rows: DataFrame, whitened_column: str) -> float:
    """The largest entry, in absolute value, of the whitened rows' covariance less the identity."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = np.stack(batch["row"].to_numpy())
                yield pd.DataFrame({"product": [(values.T @ values).ravel()], "rows": [len(values)]})

    sums = rows.select(F.col(whitened_column).alias("row")).mapInPandas(products, "product array<double>, rows long")
    entries = sums.select("rows", F.posexplode("product").alias("place", "x"))
    found = sorted(entries.groupBy("place").agg((F.sum("x") / F.sum("rows")).alias("mean")).collect())
    side = round(len(found) ** 0.5)
    return float(np.abs(np.array([r["mean"] for r in found]).reshape(side, side) - np.eye(side)).max(initial=0.0))


def whiten(
    vectors: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding"
) -> tuple[DataFrame, Whitening | None]:
    """``id, component, vector, whitened, explained, identity_error`` for each usable row and component, and the model.

    Components are numbered from 1, the one with the largest variance first; ``explained`` is its share of the
    variance of all dimensions.  There are fewer than asked for if the vectors are shorter or do
    not differ in so many directions.  Rows that are not :func:`usable` are left out; repeated rows count each.
    An empty table gives no rows.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    rows = materialize(usable(rows, "vector"))
    model = fit(rows, components, "vector")
    if model is None or not len(model.variances):
        number, share = F.lit(None).cast("int"), F.lit(None).cast("double")
        names = {"component": number, "whitened": share, "explained": share, "identity_error": share}
        empty = rows.where("false").withColumns(names)
        return empty.select("id", "component", "vector", "whitened", "explained", "identity_error"), model
    projected = materialize(rows.select("id", "vector", whitened(F.col("vector"), model).alias("whitened")))
    shares = F.array(*(F.lit(float(x / model.total)) for x in model.variances))
    error = identity_error(projected, "whitened")
    return projected.select("id", "vector", F.posexplode("whitened").alias("place", "whitened")).select(
        "id",
        (F.col("place") + 1).alias("component"),
        "vector",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    ), model
