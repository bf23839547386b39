"""The cluster model as Spark ML stages."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from exprspark.ml import MixtureClassifier, PercentCorrect, cluster_pipeline
from exprspark.plans import model_selection


@pytest.fixture(scope="module")
def groups(spark):
    """Three groups of samples in 12 features, 16 each."""
    rng = np.random.default_rng(4)
    centres = rng.normal(scale=6, size=(3, 12))
    rows = [(f"s{i:02d}", [float(v) for v in centres[i % 3] + rng.normal(scale=0.3, size=12)], i % 3, "kept") for i in range(48)]
    return spark.createDataFrame(rows, "sample_id string, features array<float>, class_id int, note string").repartition(3).cache()


def test_a_saved_pipeline_scores_as_before(spark, groups, tmp_path):
    train, new = groups.where("sample_id < 's36'"), groups.where("sample_id >= 's36'")
    pipeline = cluster_pipeline(k=4, transform="log", clusters=12, sigma=0.5)
    pipeline.save(str(tmp_path / "untrained"))
    model = Pipeline.load(str(tmp_path / "untrained")).fit(train)
    model.save(str(tmp_path / "model"))
    back = PipelineModel.load(str(tmp_path / "model"))
    columns = ["sample_id", "note", "pcs", "cluster", "prediction"]
    scored = sorted(back.transform(new).select(*columns).collect())
    assert len(scored) == 12 and scored == sorted(model.transform(new).select(*columns).collect())
    assert PercentCorrect().evaluate(back.transform(new)) == 100.0
    assert back.stages[0].getOrDefault("transformation") == "log" and back.stages[1].getOrDefault("sigma") == 0.5
    assert back.transform(new.where("false")).count() == 0


def test_accuracy_of_a_foreign_classifier(spark, groups):
    rows = groups.withColumn("v", array_to_vector(groups.features.cast("array<double>")))
    found = LogisticRegression(featuresCol="v", labelCol="class_id").fit(rows).transform(rows)
    assert PercentCorrect().evaluate(found) == 100.0
    judged = spark.createDataFrame([(0, 0.0), (1, 0.0), (2, 2.0), (None, 1.0), (1, None), (1, 1.0), (0, 2.0)], "class_id int, prediction double")
    assert PercentCorrect().evaluate(judged) == 50.0 and np.isnan(PercentCorrect().evaluate(judged.where("false")))


def test_sparks_own_tuning_chooses_a_noise_width(groups):
    points = VectorAssembler(inputCols=["a", "b"], outputCol="pcs").transform(
        groups.selectExpr("sample_id", "class_id", "cast(features[0] as double) a", "cast(features[1] as double) b"))
    mixture = MixtureClassifier(clusters=6)
    grid = ParamGridBuilder().addGrid(mixture.sigma, [0.5, 400.0]).build()
    tuned = TrainValidationSplit(estimator=mixture, estimatorParamMaps=grid, evaluator=PercentCorrect(), trainRatio=0.7, seed=3).fit(points)
    assert tuned.bestModel.getOrDefault("sigma") == 0.5 and tuned.validationMetrics[0] > tuned.validationMetrics[1]


def test_the_best_candidate_alone_scores_test(spark, data_dir, tmp_path):
    rows = model_selection.tune_cluster_model(spark, f"{data_dir}/sf0.1", str(tmp_path / "chosen"), dimensions=(8,), sigmas=(0.1,)).collect()
    assert [r.transform for r in rows] == ["log", "none"] and [r.chosen for r in rows].count(True) == 1
    best = next(r for r in rows if r.chosen)
    assert best.val_accuracy == max(r.val_accuracy for r in rows) and best.test_accuracy >= 85
    assert all(r.test_accuracy is None for r in rows if not r.chosen)


def test_classifiers_judge_the_same_samples(spark, data_dir):
    rows = model_selection.compare_classifiers(spark, f"{data_dir}/sf0.1").collect()
    assert len(rows) == 54
    sizes = {c: {(s, k): sum(r.n_samples for r in rows if (r.classifier, r.split, r.class_id) == (c, s, k)) for s in ("val", "test") for k in range(3)}
             for c in ("mixture", "supervised", "majority")}
    assert sizes["mixture"] == sizes["supervised"] == sizes["majority"] and sum(sizes["majority"].values()) > 20
    for c in ("mixture", "supervised"):
        for s in ("val", "test"):
            own = [r for r in rows if (r.classifier, r.split) == (c, s)]
            assert sum(r.n_samples for r in own if r.class_id != r.predicted_id) <= 0.15 * sum(r.n_samples for r in own)
    assert len({r.predicted_id for r in rows if r.classifier == "majority" and r.n_samples}) == 1
