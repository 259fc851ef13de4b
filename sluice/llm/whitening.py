"""Whitening of vectors: components of the covariance, each scaled to variance one.

The centred scatter of all vectors is factored by Cholesky with pivoting.
One-sided Jacobi rotations then make the columns of the triangular factor
orthogonal: their squared lengths are the eigenvalues and their directions the
components.  The scatter itself is never decomposed, so small eigenvalues keep
their digits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.blocks import is_whole
from sluice.sources.tables import materialize, new_run_dir


def pivoted_cholesky(matrix: np.ndarray, tolerance: float = 1e-14) -> np.ndarray:
    """F with F F' = matrix, its columns by falling pivot; what is left below the tolerance counts as zero."""
    left = matrix.copy()
    columns: list[np.ndarray] = []
    least = tolerance * len(matrix) * max(left.diagonal().max(initial=0.0), 0.0)
    while len(columns) < len(matrix):
        pivot = int(np.argmax(left.diagonal()))
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        # this row is done; rounding must not bring it back
        left[pivot, :] = left[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(matrix)).T


def rotate_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor with its columns made orthogonal; every round rotates disjoint pairs of them."""
    turned = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order = np.arange(turned.shape[1])
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(max(1, len(order) - 1)):
            one, other = order[:len(order) // 2], order[len(order) // 2:][::-1]
            x, y = turned[:, one], turned[:, other]
            a, b, c = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            scale = np.sqrt(a * b)
            apart = np.abs(c) > 1e-16 * scale
            worst = max(worst, float((np.abs(c)[apart] / scale[apart]).max(initial=0.0)))
            half = (b - a) / (2 * np.where(apart, c, 1.0))
            tangent = np.where(apart, np.where(half < 0, -1.0, 1.0) / (np.abs(half) + np.hypot(half, 1.0)), 0.0)
            cosine = 1 / np.hypot(tangent, 1.0)
            turned[:, one], turned[:, other] = cosine * (x - tangent * y), cosine * (y + tangent * x)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst < 2e-16 * len(factor):
            break
    return turned


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, largest first, and their unit eigenvectors as rows."""
    turned = rotate_columns(pivoted_cholesky(covariance))
    values = (turned * turned).sum(0)
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > 0]
    return values[order], (turned[:, order] / np.sqrt(values[order])).T


def scatter(vectors: DataFrame, column: str, group: str) -> DataFrame:
    """(group, n, sums, scatter): number of vectors, their sum and their centred scatter, per value of ``group``.

    Each task centres on the mean of its own vectors.  Parts are then merged by
    rows of the matrix, so one task holds a row of each part and, at the end, one
    matrix.
    """
    def part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict = {}
        for batch in batches:
            groups = batch.column(group).to_numpy(zero_copy_only=False)
            for g in np.unique(groups).tolist():
                rows = batch.column(column).filter(pa.array(groups == g)).flatten().to_numpy().reshape((groups == g).sum(), -1)
                n, sums = len(rows), rows.sum(0)
                around = rows - sums / n
                matrix = around.T @ around
                if g in parts:
                    before, total, held = parts[g]
                    gap = sums / n - total / before
                    matrix += held + np.outer(gap, gap) * (n * before / (n + before))
                    n, sums = n + before, sums + total
                parts[g] = n, sums, matrix
        for g, (n, sums, matrix) in parts.items():
            rows = len(matrix)
            yield pa.RecordBatch.from_arrays(
                [pa.array([g] * rows, batch_type), pa.array(range(rows), pa.int32()), pa.array([n] * rows, pa.int64()),
                 pa.array([sums.tolist()] * rows, pa.list_(value_type)), pa.array(matrix.tolist(), pa.list_(pa.float64()))],
                [group, "row", "n", "sums", "line"])

    kind = vectors.schema[column].dataType.elementType.simpleString()
    value_type = pa.int64() if kind == "bigint" else pa.float64()
    batch_type = pa.int32()
    columns = f"n long, sums array<{kind}>"

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("n", kind="stable")
        n, sums, lines = rows["n"].to_numpy(), np.stack(rows["sums"]), np.stack(rows["line"])
        total, whole = n.sum(), sums.sum(0)
        gaps = sums / n[:, None] - whole / total
        at = rows["row"].iloc[0]
        line = lines.sum(0) + (n[:, None] * gaps[:, at:at + 1] * gaps).sum(0)
        return pd.DataFrame({group: [rows[group].iloc[0]], "row": [at], "n": [total], "sums": [whole], "line": [line]})

    parts = vectors.select(group, column).mapInArrow(part, f"{group} int, row int, {columns}, line array<double>")
    return (parts.groupBy(group, "row").applyInPandas(merge, f"{group} int, row int, {columns}, line array<double>")
            .groupBy(group).agg(F.max("n").alias("n"), F.max("sums").alias("sums"),
                                F.sort_array(F.collect_list(F.struct("row", "line")))["line"].alias("scatter")))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) for every usable vector.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers below 2**52;
    other columns are ignored.  ``whitened`` holds up to ``components`` values,
    largest variance first, and ``explained`` their shares of the whole variance.
    Components without variance can't be scaled and are left out.
    ``deviation`` is the exact squared distance from the mean times n squared,
    ``identity_error`` how far the covariance of all whitened vectors is from the
    identity at most.  Vectors that are NULL, empty or hold NULL or non-finite
    numbers give no row; repeated rows and rows without vec_id count like any
    other.  Vectors of each length are whitened among themselves.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "whitening")
    vectors = (vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>").alias("vector"))
               .filter(is_whole("vector")).withColumn("length", F.size("vector")))
    bases = {}
    for row in materialize(scatter(vectors, "vector", "length"), f"{folder}/scatter").toLocalIterator():
        values, directions = principal_components(np.array(row["scatter"]) / row["n"])
        bases[row["length"]] = (row["n"], np.array(row["sums"], np.int64), values[:components], directions[:components],
                                values[:components] / np.trace(np.array(row["scatter"]) / row["n"]))
    shared = spark.sparkContext.broadcast(bases)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == length))
                n, sums, values, directions, explained = shared.value[length]
                x = rows.column("vector").flatten().to_numpy().reshape(rows.num_rows, length)
                farthest = n * int(np.abs(x).max()) + int(np.abs(sums).max())
                # whole numbers of any size where 64 bits might not do
                away = (n * x - sums) if farthest ** 2 * length < 1 << 63 else n * x.astype(object) - sums.astype(object)
                white = (away.astype(np.float64) / n) @ directions.T / np.sqrt(values)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), rows.column("length"), pa.array([n] * len(x), pa.int64()),
                     pa.array([str(d) for d in (away * away).sum(1).tolist()], pa.string()),
                     pa.array(white.tolist(), pa.list_(pa.float64())), pa.array([explained.tolist()] * len(x), pa.list_(pa.float64()))],
                    ["vec_id", "length", "n", "deviation", "whitened", "explained"])

    white = materialize(vectors.mapInArrow(project, "vec_id long, length int, n long, deviation string, whitened array<double>, explained array<double>"),
                        f"{folder}/whitened")
    errors = {row["length"]: float(np.abs(np.array(row["scatter"]) / row["n"] - np.eye(len(row["scatter"]))).max())
              for row in scatter(white.filter(F.size("whitened") > 0), "whitened", "length").toLocalIterator()}
    error = spark.createDataFrame(list(errors.items()), "length int, identity_error double")
    return (white.join(F.broadcast(error), "length", "left")
            .select("vec_id", "n", F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened", "explained", "identity_error"))
