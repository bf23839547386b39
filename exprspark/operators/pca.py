"""Principal components: exact (MLlib) and randomized (distributed block Krylov iteration).

Both fit on centred rows, never scaled.  Axes are signed so their entry of
largest magnitude is positive.  Projection always centres with the fitted mean
first: MLlib's ``PCAModel.transform`` does not.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exprspark.functions.numeric import parse_number

# Default number of principal components.
N_COMPONENTS = 500

# Features whose sums travel and are added together in the randomized fit.
FEATURE_BLOCK = 1024
# Largest residual of a component, as a share of its variance, and most passes over the rows.
RESIDUAL = 0.005
MAX_PASSES = 100
# Multiples of the sought components that the search space may hold before it is condensed.
SPACE = 4

PCA_SCHEMA = T.StructType([
    T.StructField("component", T.IntegerType()),
    T.StructField("variance", T.DoubleType()),
    T.StructField("axis", T.ArrayType(T.DoubleType())),
    T.StructField("mean", T.ArrayType(T.DoubleType())),
])


def _shape_and_mean(rows: DataFrame, col: str) -> tuple[int, int, np.ndarray]:
    vec = rows.select(array_to_vector(F.col(col).cast("array<double>")).alias("v"))
    st = vec.select(Summarizer.metrics("mean", "count").summary(F.col("v")).alias("s")).first().s
    mean = np.asarray(st.mean.toArray(), dtype=float)
    return int(st["count"]), mean.size, mean


def _check_k(k: int, n: int, p: int) -> None:
    if k > n or k > p:
        raise ValueError(f"k={k} exceeds the number of rows ({n}) or features ({p})")


def _signed(axes: np.ndarray) -> np.ndarray:
    """Flip each column so its entry of largest magnitude is positive."""
    idx = np.argmax(np.abs(axes), axis=0)
    signs = np.sign(axes[idx, np.arange(axes.shape[1])])
    signs[signs == 0] = 1.0
    return axes * signs


def _lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as one Arrow column."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(np.ascontiguousarray(rows).ravel()))


def _result(spark: SparkSession, variances, axes: np.ndarray, mean: np.ndarray) -> DataFrame:
    k = axes.shape[1]
    return spark.createDataFrame(pa.table({
        "component": pa.array(np.arange(k, dtype=np.int32)), "variance": pa.array(np.asarray(variances, float)[:k]),
        "axis": _lists(axes.T), "mean": _lists(np.broadcast_to(mean, (k, len(mean))))}), PCA_SCHEMA)


def fitted(fit: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and axes (features x components) of a fit, as NumPy arrays of the model's size; both are empty without components."""
    found = fit.orderBy("component").select("axis", "mean").toArrow().combine_chunks()
    if not found.num_rows:
        return np.zeros(0), np.zeros((0, 0))
    axes = found.column("axis").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(found.num_rows, -1)
    return np.asarray(found.column("mean")[0].as_py(), float), axes.T


def gene_loadings(spark: SparkSession, genes: list[str], fit: DataFrame) -> DataFrame:
    """A fit as the model table ``gene_id, mean, loadings``, one row per gene."""
    mean, axes = fitted(fit)
    return spark.createDataFrame(pa.table({"gene_id": pa.array(genes, pa.string()), "mean": pa.array(mean), "loadings": _lists(axes)}),
                                 "gene_id string, mean double, loadings array<double>")


def _centred(rows: DataFrame, col: str, mean: np.ndarray) -> DataFrame:
    """Rows minus the mean, with the mean broadcast once rather than written into the plan."""
    bc = rows.sparkSession.sparkContext.broadcast(np.asarray(mean, dtype=float))

    def centre(batches):
        mu = bc.value
        for b in batches:
            x = np.vstack(b["v"].to_numpy()).astype(float) if len(b) else np.zeros((0, mu.size))
            yield pd.DataFrame({"x": list(x - mu)})

    return rows.select(F.col(col).cast("array<double>").alias("v")).mapInPandas(centre, "x array<double>")


def pca_fit(rows: DataFrame, k: int = N_COMPONENTS, col: str = "features") -> DataFrame:
    """Exact PCA of ``rows[col]``: variance (divisor n - 1), unit axis and mean per component.

    MLlib forms the p x p covariance of the centred rows from distributed partial
    sums and decomposes it on the driver, so this suits up to a few thousand
    features; use ``pca_fit_randomized`` beyond that.
    """
    spark = rows.sparkSession
    n, p, mean = _shape_and_mean(rows, col)
    _check_k(k, n, p)
    centred = _centred(rows, col, mean).select(array_to_vector("x").alias("x"))
    model = PCA(k=k, inputCol="x", outputCol="y").fit(centred)
    total = centred.select(Summarizer.variance(F.col("x")).alias("v")).first().v.toArray().sum()
    variances = np.asarray(model.explainedVariance.toArray()) * total
    axes = _signed(model.pc.toArray())
    return _result(spark, variances, axes, mean)


def _gram_times(centred: DataFrame, basis: np.ndarray) -> np.ndarray:
    """X^T X Q for the centred rows; partial sums are added on the executors, block of features by block."""
    bq = centred.sparkSession.sparkContext.broadcast(basis)
    p, width = basis.shape

    def partial(batches):
        q = bq.value
        acc = np.zeros((p, width))
        for b in batches:
            if b.num_rows:
                x = b.column("x").flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1)
                acc += x.T @ (x @ q)
        starts = range(0, p, FEATURE_BLOCK)
        yield pa.record_batch([pa.array(starts, pa.int32()), pa.array([acc[i:i + FEATURE_BLOCK].tobytes() for i in starts], pa.binary())],
                              names=["start", "sums"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for start, part in zip(b.column("start").to_pylist(), b.column("sums").to_pylist()):
                part = np.frombuffer(part)
                sums[start] = sums[start] + part if start in sums else part
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                              names=["start", "sums"])

    schema = "start int, sums binary"
    found = centred.mapInArrow(partial, schema).repartition("start").mapInArrow(add, schema).toArrow()
    out = np.zeros((p, width))
    for start, part in zip(found.column("start").to_pylist(), found.column("sums").to_pylist()):
        out[start:start + FEATURE_BLOCK] = np.frombuffer(part).reshape(-1, width)
    bq.unpersist()
    return out


def _new_directions(block: np.ndarray, space: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal columns of ``space``."""
    scale = np.linalg.norm(block, axis=0).max(initial=0)
    for _ in range(2):  # the second time removes what rounding left
        block = block - space @ (space.T @ block)
        u, size, _ = np.linalg.svd(block, full_matrices=False)
        block = u[:, size > 1e-10 * scale]
        scale = 1.0
    return block


def pca_fit_randomized(rows: DataFrame, k: int = N_COMPONENTS, col: str = "features",
                       oversample: int = 10, seed: int = 42, residual: float = RESIDUAL) -> DataFrame:
    """Randomized PCA by block Krylov iteration (Musco and Musco, 2015).

    Each pass broadcasts a block of directions and multiplies it with X^T X on the executors.  All
    blocks so far span the space in which components are sought.  Passes end when every
    component's residual is at most ``residual`` of its variance, which bounds the error of the
    variance whatever the spectrum, or when the space holds every direction of the rows.  Rows
    never leave the executors; the Spark driver holds only matrices of the model's size.
    """
    spark = rows.sparkSession
    n, p, mean = _shape_and_mean(rows, col)
    _check_k(k, n, p)
    width = min(k + oversample, p, n)
    centred = _centred(rows, col, mean).cache()
    none = np.zeros((p, 0))
    block = _new_directions(_gram_times(centred, np.random.default_rng(seed).standard_normal((p, width))), none)
    space, image = none, none  # orthonormal directions, and what X^T X makes of them
    vals, axes = np.zeros(0), none
    for _ in range(MAX_PASSES):
        if not block.shape[1]:
            break
        space, image = np.hstack([space, block]), np.hstack([image, _gram_times(centred, block)])
        small = space.T @ image
        vals, turn = np.linalg.eigh((small + small.T) / 2)
        turn = turn[:, ::-1][:, :width]
        vals = np.maximum(vals[::-1][:width], 0)
        axes = space @ turn
        off = image @ turn - axes * vals
        if (np.linalg.norm(off[:, :k], axis=0) <= residual * vals[:k] + 1e-12 * vals.max(initial=0)).all():
            break
        if space.shape[1] + width > SPACE * width:
            space, image = axes, image @ turn
        block = _new_directions(off, space)
    centred.unpersist()
    # Rows with fewer directions than components have zero variance along any others.
    if axes.shape[1] < k:
        axes = np.hstack([axes, _new_directions(np.random.default_rng(seed).standard_normal((p, k - axes.shape[1])), axes)])
        vals = np.append(vals, np.zeros(k))
    return _result(spark, vals[:k] / max(n - 1, 1), _signed(axes[:, :k]), mean)


def transformed(x: np.ndarray, transform: str) -> np.ndarray:
    """Feature values as the projection sees them: ``log`` is sign(x) * ln(1 + |x|), ``none`` changes nothing."""
    if transform == "none":
        return x
    if transform != "log":
        raise ValueError(f"unknown transform {transform!r}")
    return np.sign(x) * np.log1p(np.abs(x))


@dataclass
class Projection:
    """A saved projection on the executors: loadings, gap values and their share, and each gene's place."""

    shared: Broadcast
    places: DataFrame
    transform: str


def load_projection(model_pca: DataFrame, transform: str = "none") -> Projection:
    """Read a saved projection once, for any number of ``pca_project_cells``."""
    model = model_pca.orderBy("gene_id").toPandas()
    mean = model["mean"].to_numpy(float)
    loadings = np.vstack(model["loadings"]).astype(float) if len(model) else np.zeros((0, 0))
    fill = transformed(model["fill"].to_numpy(float), transform) if "fill" in model else mean
    spark = model_pca.sparkSession
    places = spark.createDataFrame([(g, i) for i, g in enumerate(model["gene_id"])], "gene_id string, place int")
    return Projection(spark.sparkContext.broadcast((loadings, fill, (fill - mean) @ loadings)), places, transform)


def pca_project_cells(cells: DataFrame, model_pca: DataFrame | Projection, samples: DataFrame | None = None,
                      transform: str = "none") -> DataFrame:
    """Project samples given as long gene cells onto a saved projection.

    ``cells(sample_id, gene_id, value)``: each value becomes a number and is transformed as it
    was for the fit.  A gene the sample lacks, or whose value is unusable, takes the column
    ``fill`` of ``model_pca`` (a value before the transform) or, without that column, the model
    mean, and so adds nothing.  ``samples(sample_id)`` lists the samples to return, also those
    without any gene of the model; by default those of ``cells``.

    A sample's numbers are gathered into one row, and each batch of rows is multiplied with the
    loadings.  Only the model passes through the driver: genes x dimensions.
    """
    model = model_pca if isinstance(model_pca, Projection) else load_projection(model_pca, transform)
    shared, transform = model.shared, model.transform

    found = (cells.join(model.places, "gene_id").withColumn("number", parse_number("value"))
             .where(F.col("number").isNotNull()).groupBy("sample_id")
             .agg(F.collect_list("place").alias("places"), F.collect_list("number").alias("numbers")))
    samples = cells.select("sample_id") if samples is None else samples.select("sample_id")
    rows = samples.distinct().join(found, "sample_id", "left")

    def project(batches):
        # Numbers are read where Arrow put them, so that a task holds little more than one batch.
        w, fills, base = shared.value
        for b in batches:
            sizes = np.array([len(at) if at.is_valid else 0 for at in b.column("places")], int)
            places, numbers = (b.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("places", "numbers"))
            pcs = np.empty((b.num_rows, len(base)))
            for i, end in enumerate(np.cumsum(sizes)):
                at, x = places[end - sizes[i]:end], transformed(numbers[end - sizes[i]:end], transform)
                pcs[i] = base + (x - fills[at]) @ w[at]
            yield pa.record_batch([b.column("sample_id"), _lists(pcs), pa.array(len(fills) - sizes)], names=["sample_id", "pcs", "n_filled"])

    return rows.mapInArrow(project, "sample_id string, pcs array<double>, n_filled long")


def project_vectors(rows: DataFrame, fit: DataFrame, col: str = "features") -> DataFrame:
    """Project dense vectors with a fitted ``pca_fit`` result: pcs = (x - mean) . axes."""
    mean, axes = fitted(fit)
    bc = rows.sparkSession.sparkContext.broadcast((mean, axes))
    others = [c for c in rows.columns if c != col]
    schema = T.StructType([f for f in rows.schema.fields if f.name != col]
                          + [T.StructField("pcs", T.ArrayType(T.DoubleType()))])

    def project(batches):
        mu, w = bc.value
        for b in batches:
            x = np.vstack(b[col].to_numpy()).astype(float) if len(b) else np.zeros((0, mu.size))
            out = b[others].copy()
            out["pcs"] = list((x - mu) @ w) if len(b) else []
            yield out

    return rows.mapInPandas(project, schema)
