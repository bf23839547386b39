"""Choosing a model for the chunk cohort, and judging it beside other classifiers."""

from __future__ import annotations

import math
import os
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprspark.functions.labels import CLASS_IDS
from exprspark.ml import ExpressionProjection, MixtureClassifier, PercentCorrect, cluster_pipeline
from exprspark.operators import cleaning as cl
from exprspark.plans.chunk_reports import ChunkCohort
from exprspark.session import scratch_path, written

# Values that are tried in every combination.
TRANSFORMS = ("log", "none")
DIMENSIONS = (8, 500)
SIGMAS = (0.1, 1.0)
# Components and regularisation of the supervised classifier.
SUPERVISED_DIMENSIONS = 8
SUPERVISED_PENALTY = 0.01


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Model inputs of all splits, and the genes with their training means."""
    cc = ChunkCohort(spark, root)
    labelled = cl.encode_cancer_labels(cc.labels())
    cells = cc.split_cells()
    genes = written(cl.model_input_genes(cells, labelled), "model-genes")
    return written(cl.prepare_model_inputs(cells, labelled, genes), "model-inputs"), genes


def tune_cluster_model(spark: SparkSession, root: str, out: str | None = None, transforms: tuple[str, ...] = TRANSFORMS,
                       dimensions: tuple[int, ...] = DIMENSIONS, sigmas: tuple[float, ...] = SIGMAS, seed: int = 42) -> DataFrame:
    """Train every combination on the training split, choose by validation accuracy, score the choice once on test.

    Candidates with the same projection share its fit.  The chosen model is saved in ``out`` (``genes``
    with their fill values, and ``pipeline``) and read back before it scores test.
    """
    out = out or scratch_path(spark, "chosen-model")
    inputs, genes = _inputs(spark, root)
    train, val, test = (inputs.where(F.col("split") == s) for s in ("train", "val", "test"))
    rate = PercentCorrect()
    tried = []
    for transform, k in product(transforms, dimensions):
        projection = ExpressionProjection(k=k, transformation=transform, seed=seed).fit(train)
        points = written(projection.transform(inputs), "projected")
        for sigma in sigmas:
            mixture = MixtureClassifier(sigma=sigma, seed=seed).fit(points.where("split = 'train'"))
            accuracy = rate.evaluate(mixture.transform(points.where("split = 'val'")))
            tried.append(((-math.inf if math.isnan(accuracy) else accuracy), transform, k, sigma, PipelineModel([projection, mixture])))
    best = min(range(len(tried)), key=lambda i: (-tried[i][0], *tried[i][1:4]))
    genes.write.parquet(os.path.join(out, "genes"))
    tried[best][4].save(os.path.join(out, "pipeline"))
    final = rate.evaluate(PipelineModel.load(os.path.join(out, "pipeline")).transform(test))
    return spark.createDataFrame(
        [(transform, k, float(sigma), None if math.isinf(accuracy) else accuracy, i == best,
          final if i == best and not math.isnan(final) else None) for i, (accuracy, transform, k, sigma, _) in enumerate(tried)],
        "transform string, k int, sigma double, val_accuracy double, chosen boolean, test_accuracy double")


def compare_classifiers(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Confusion counts on validation and test of the cluster model, a logistic regression and the most frequent class."""
    inputs, _ = _inputs(spark, root)
    train, held_out = inputs.where("split = 'train'"), inputs.where("split != 'train'")
    mixture = cluster_pipeline(seed=seed).fit(train).transform(held_out)

    projection = ExpressionProjection(k=SUPERVISED_DIMENSIONS, transformation="log", seed=seed).fit(train)
    as_vectors = (projection.transform(x).withColumn("vector", array_to_vector("pcs")) for x in (train, held_out))
    learned, judged = as_vectors
    regression = LogisticRegression(featuresCol="vector", labelCol="class_id", regParam=SUPERVISED_PENALTY)
    supervised = Pipeline(stages=[regression]).fit(learned).transform(judged)

    counts = train.groupBy("class_id").count().orderBy(F.desc("count"), "class_id").first()
    majority = held_out.withColumn("prediction", F.lit(counts.class_id if counts else None))

    found = None
    for name, df in (("mixture", mixture), ("supervised", supervised), ("majority", majority)):
        rows = df.select(F.lit(name).alias("classifier"), "split", "class_id", F.col("prediction").cast("int").alias("predicted_id"))
        found = rows if found is None else found.unionByName(rows)
    keys = ["classifier", "split", "class_id", "predicted_id"]
    ids = sorted(CLASS_IDS.values())
    grid = spark.createDataFrame(list(product(("mixture", "supervised", "majority"), ("val", "test"), ids, ids)),
                                 "classifier string, split string, class_id int, predicted_id int")
    return grid.join(found.groupBy(*keys).agg(F.count("*").alias("n")), keys, "left").select(*keys, F.coalesce("n", F.lit(0)).alias("n_samples"))
