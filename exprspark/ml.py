"""The cluster model as Spark ML stages, to combine, save and tune with Spark's own tools.

``cluster_pipeline()`` chains ``ExpressionProjection`` and ``MixtureClassifier``.  ``PercentCorrect``
rates the predictions of any classifier, Spark's own included.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCol, HasLabelCol, HasOutputCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprspark.operators import evaluate as ev
from exprspark.operators import mixture as mx
from exprspark.operators import pca
from exprspark.session import written


def _array(df: DataFrame, name: str) -> Column:
    """A column of vectors or arrays as arrays of doubles."""
    return vector_to_array(name) if isinstance(df.schema[name].dataType, VectorUDT) else F.col(name).cast("array<double>")


class _TableWriter(MLWriter):
    def __init__(self, model: _TableModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        for name, df in self.model.tables.items():
            df.write.parquet(os.path.join(path, name))


class _TableReader(MLReader):
    def __init__(self, kind: type[_TableModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> _TableModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.kind({name: self.sparkSession.read.parquet(os.path.join(path, name)) for name in self.kind.TABLES})
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class _TableModel(Model, MLReadable, MLWritable):
    """A fitted model whose state is a few tables, saved as Parquet beside its parameters."""

    TABLES: tuple[str, ...] = ()

    def __init__(self, tables: dict[str, DataFrame]):
        super().__init__()
        self.tables = tables

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls)


class _ProjectionParams(HasInputCol, HasOutputCol, HasSeed):
    k = Param(Params._dummy(), "k", "most principal components", TypeConverters.toInt)
    transformation = Param(Params._dummy(), "transformation", "what happens to features first: none or log", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(k=pca.N_COMPONENTS, transformation="none", seed=42, inputCol="features", outputCol="pcs")


class ExpressionProjection(Estimator, _ProjectionParams, DefaultParamsReadable, DefaultParamsWritable):
    """Randomized principal components of the training rows; ``k`` is lowered to what they allow."""

    @keyword_only
    def __init__(self, *, k=None, transformation=None, seed=None, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ExpressionProjectionModel:
        shape = self.getOrDefault("transformation")
        rows = written(dataset.select(_shaped(_array(dataset, self.getInputCol()), shape).alias("x")), "projection-rows")
        first = rows.first()
        if first is None:
            raise ValueError("no rows to fit")
        k = min(self.getOrDefault("k"), rows.count(), len(first.x))
        fit = pca.pca_fit_randomized(rows, k, "x", seed=self.getSeed())
        return self._copyValues(ExpressionProjectionModel({"axes": written(fit, "axes")}))


def _shaped(values: Column, shape: str) -> Column:
    if shape not in ("none", "log"):
        raise ValueError(f"unknown transform {shape!r}")
    return values if shape == "none" else F.transform(values, lambda x: F.signum(x) * F.log1p(F.abs(x)))


class ExpressionProjectionModel(_TableModel, _ProjectionParams):
    """Projects rows with the mean and axes that were learned."""

    TABLES = ("axes",)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = dataset.sparkSession.sparkContext.broadcast(pca.fitted(self.tables["axes"]))

        @F.pandas_udf("array<double>")
        def project(features: pd.Series) -> pd.Series:
            mean, axes = model.value
            return pd.Series(list((np.vstack(features) - mean) @ axes) if len(features) else [])

        values = _shaped(_array(dataset, self.getInputCol()), self.getOrDefault("transformation"))
        return dataset.withColumn(self.getOutputCol(), project(values))


class _MixtureParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    idCol = Param(Params._dummy(), "idCol", "column that names the samples", TypeConverters.toString)
    clusters = Param(Params._dummy(), "clusters", "most components of the mixture", TypeConverters.toInt)
    sigma = Param(Params._dummy(), "sigma", "noise width of every component", TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(idCol="sample_id", clusters=mx.N_CLUSTERS, sigma=mx.SIGMA, seed=42,
                         featuresCol="pcs", labelCol="class_id", predictionCol="prediction")


class MixtureClassifier(Estimator, _MixtureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Stick-breaking mixture of the training points; labels only name its components afterwards."""

    @keyword_only
    def __init__(self, *, clusters=None, sigma=None, seed=None, idCol=None, featuresCol=None, labelCol=None, predictionCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MixtureClassifierModel:
        sigma = self.getOrDefault("sigma")
        points = written(dataset.select(F.col(self.getOrDefault("idCol")).alias("sample_id"), _array(dataset, self.getFeaturesCol()).alias("pcs"),
                                        F.col(self.getLabelCol()).cast("int").alias("class_id")), "mixture-points")
        fit = mx.mixture_fit(points, self.getOrDefault("clusters"), sigma, seed=self.getSeed())
        components = written(mx.used_components(fit.components).select("k", "a", "b", "mean"), "components")
        assigned = mx.assign_clusters(points, components, sigma).join(points.select("sample_id", "class_id"), "sample_id")
        names = written(ev.cluster_label_map(assigned.where("class_id is not null"), components), "label-map")
        return self._copyValues(MixtureClassifierModel({"components": components, "label_map": names}))


class MixtureClassifierModel(_TableModel, _MixtureParams):
    """Adds each row's likeliest component (``cluster``) and the class of that component."""

    TABLES = ("components", "label_map")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ks, weights, means = mx.load_components(self.tables["components"]).value
        classes = {r.k: r.class_id for r in self.tables["label_map"].collect()}
        model = dataset.sparkSession.sparkContext.broadcast((ks, weights, means, self.getOrDefault("sigma")))

        @F.pandas_udf("int")
        def cluster(points: pd.Series) -> pd.Series:
            ks, weights, means, sigma = model.value
            if not len(points):
                return pd.Series([], dtype="int32")
            x = np.vstack(points)
            scores = np.stack([w - ((x - m) ** 2).sum(1) / (2 * sigma**2) for w, m in zip(weights, means)])
            return pd.Series(ks[scores.argmax(0)])

        named = F.create_map(*[F.lit(v) for k, c in classes.items() for v in (k, c)])
        found = dataset.withColumn("cluster", cluster(_array(dataset, self.getFeaturesCol())))
        return found.withColumn(self.getPredictionCol(), named[F.col("cluster")].cast("double"))


class PercentCorrect(Evaluator, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Percentage of labelled rows whose prediction equals their label, to two decimals; NaN without such rows.

    It takes the output of any classifier, so that Spark's tuning tools can choose parameters by it.
    """

    @keyword_only
    def __init__(self, *, labelCol=None, predictionCol=None):
        super().__init__()
        self._setDefault(labelCol="class_id", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _evaluate(self, dataset: DataFrame) -> float:
        rows = dataset.where(F.col(self.getLabelCol()).isNotNull())
        right = F.col(self.getPredictionCol()).eqNullSafe(F.col(self.getLabelCol()))
        n, correct = rows.agg(F.count("*"), F.count_if(right)).first()
        return round(100 * correct / n, 2) if n else float("nan")

    def isLargerBetter(self) -> bool:
        return True


def cluster_pipeline(k: int = pca.N_COMPONENTS, transform: str = "none", clusters: int = mx.N_CLUSTERS,
                     sigma: float = mx.SIGMA, seed: int = 42) -> Pipeline:
    """Projection and mixture for rows ``sample_id, features, class_id``."""
    return Pipeline(stages=[ExpressionProjection(k=k, transformation=transform, seed=seed),
                            MixtureClassifier(clusters=clusters, sigma=sigma, seed=seed)])


__all__ = ["ExpressionProjection", "ExpressionProjectionModel", "MixtureClassifier", "MixtureClassifierModel", "PercentCorrect",
           "cluster_pipeline"]
