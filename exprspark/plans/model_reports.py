"""Scoring a delivery with a saved projection and mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprspark.functions.labels import class_id
from exprspark.operators import evaluate as ev
from exprspark.operators import mixture as mx
from exprspark.operators import pca
from exprspark.plans.delivery_reports import _ingest
from exprspark.session import scratch_path
from exprspark.sources.models import load_model, save_model, tables_equal
from exprspark.sources.tables import Cohort


def _projected(spark: SparkSession, root: str, model_pca: DataFrame | None = None, transform: str = "none"):
    c, d, ing = _ingest(spark, root)
    cells = ing.gene_cells().select("sample_id", F.col("row_key").alias("gene_id"), "value")
    points = pca.pca_project_cells(cells, c.model_pca if model_pca is None else model_pca,
                                   ing.chunks.select("sample_id"), transform)
    return c, ing, points


def pca_project(spark: SparkSession, root: str) -> DataFrame:
    """Every ingested sample projected on the saved axes after centring with the saved mean."""
    _, _, points = _projected(spark, root)
    return points


def stick_breaking_weights(spark: SparkSession, root: str) -> DataFrame:
    """Inclusive and standard mixture weights of the saved sticks."""
    return mx.stick_breaking_weights(Cohort(spark, root).model_components)


def component_log_density(spark: SparkSession, root: str, sigma: float = mx.SIGMA) -> DataFrame:
    """Log density and weighted score of every projected sample under every saved component."""
    c, _, points = _projected(spark, root)
    return mx.component_log_density(points, c.model_components, sigma)


def mixture_log_likelihood(spark: SparkSession, root: str, sigma: float = mx.SIGMA) -> DataFrame:
    """Per-sample log likelihood under the saved mixture and the total over samples."""
    c, _, points = _projected(spark, root)
    return mx.mixture_log_likelihood(points, c.model_components, sigma)


def assign_clusters(spark: SparkSession, root: str, sigma: float = mx.SIGMA) -> DataFrame:
    """Posterior component probabilities and the likeliest component per sample."""
    c, _, points = _projected(spark, root)
    return mx.assign_clusters(points, c.model_components, sigma).drop("loglik")


def score_delivery(spark: SparkSession, root: str, sigma: float = mx.SIGMA, model: str | None = None) -> DataFrame:
    """Ingested samples with sheet label, cluster, probability, log likelihood and filled genes.

    Scores with the cohort's own model tables, or with those that training saved in the folder
    ``model``; the latter bring their own feature transform, gap values and ``sigma``.
    """
    if model is None:
        c, ing, points = _projected(spark, root)
        components = c.model_components
    else:
        saved = load_model(spark, model, ["model_pca", "gene_fill", "model_components", "params"])
        params = saved["params"].first()
        sigma, components = params.sigma, saved["model_components"]
        _, ing, points = _projected(spark, root, saved["model_pca"].join(saved["gene_fill"], "gene_id"), params.transform)
    assigned = mx.assign_clusters(points, components, sigma)
    return (points.select("sample_id", "n_filled").join(assigned, "sample_id")
            .join(ing.sheet.select("sample_id", "cancer"), "sample_id", "left")
            .select("sample_id", "cancer", "cluster", "prob", "loglik", "n_filled"))


def classify_new_samples(spark: SparkSession, root: str, out: str | None = None,
                         sigma: float = mx.SIGMA) -> DataFrame:
    """Score a delivery with the saved model, write the scores and return them as written."""
    out = out or scratch_path(spark, "scored-samples")
    score_delivery(spark, root, sigma).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def _labelled_assignments(spark: SparkSession, root: str):
    c = Cohort(spark, root)
    scored = score_delivery(spark, root)
    labelled = (scored.withColumn("class_id", class_id("cancer")).filter(F.col("class_id").isNotNull())
                .select("sample_id", "cluster", "class_id"))
    return c, labelled


def cluster_label_map(spark: SparkSession, root: str) -> DataFrame:
    """Majority class of the labelled samples assigned to each saved component."""
    c, labelled = _labelled_assignments(spark, root)
    return ev.cluster_label_map(labelled, c.model_components)


def cluster_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of labelled samples whose cluster's majority class is their own."""
    c, labelled = _labelled_assignments(spark, root)
    labelled = labelled.cache()
    return ev.cluster_accuracy(labelled, ev.cluster_label_map(labelled, c.model_components))


def cluster_label_contingency(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the saved model against sheet labels, with shares per cluster."""
    return ev.cluster_label_contingency(score_delivery(spark, root))


def mixture_elbo(spark: SparkSession, root: str, sigma: float = mx.SIGMA) -> DataFrame:
    """Variational objective of the saved mixture over the projected delivery."""
    c, _, points = _projected(spark, root)
    return mx.mixture_elbo(points, c.model_components, sigma)


def model_roundtrip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write both saved model tables, read them back, check equality and return the components."""
    c = Cohort(spark, root)
    folder = folder or scratch_path(spark, "model")
    save_model(folder, {"model_pca": c.model_pca, "model_components": c.model_components})
    back = load_model(spark, folder, ["model_pca", "model_components"])
    for name in ("model_pca", "model_components"):
        if not tables_equal(getattr(c, name), back[name]):
            raise RuntimeError(f"{name} changed in the round trip")
    return back["model_components"]
