"""Cluster evaluation: majority label map, accuracy and contingency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cluster_label_map(assigned: DataFrame, components: DataFrame) -> DataFrame:
    """Majority class of the labelled samples of each component (ties to the lowest id).

    ``assigned(sample_id, cluster, class_id)``: labelled samples only.  A
    component with none takes the overall majority class with zero counts.
    """
    counts = assigned.groupBy("cluster", "class_id").agg(F.count(F.lit(1)).alias("n"))
    best = Window.partitionBy("cluster").orderBy(F.desc("n"), F.asc("class_id"))
    top = (counts.withColumn("_r", F.row_number().over(best))
           .withColumn("n_samples", F.sum("n").over(Window.partitionBy("cluster")))
           .filter(F.col("_r") == 1)
           .select(F.col("cluster").alias("k"), "class_id", "n_samples", F.col("n").alias("n_majority")))
    overall = (assigned.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), F.asc("class_id")).limit(1).collect())
    fallback = F.lit(overall[0].class_id if overall else None).cast("int")
    return (components.select("k").distinct().join(top, "k", "left")
            .select(F.col("k").cast("int"), F.coalesce("class_id", fallback).cast("int").alias("class_id"),
                    F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"),
                    F.coalesce("n_majority", F.lit(0)).cast("long").alias("n_majority")))


def cluster_accuracy(assigned: DataFrame, label_map: DataFrame) -> DataFrame:
    """Share of labelled samples whose cluster's class equals their own, in percent."""
    pred = assigned.join(label_map.select(F.col("k").alias("cluster"), F.col("class_id").alias("predicted")),
                         "cluster", "left")
    agg = pred.agg(F.count(F.lit(1)).alias("n_total"),
                   F.sum((F.col("predicted") == F.col("class_id")).cast("long")).alias("n_correct"))
    return agg.select(F.col("n_total").cast("long"),
                      F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"),
                      F.when(F.col("n_total") > 0, F.round(
                          F.coalesce("n_correct", F.lit(0)).cast("decimal(38,6)") * 100 / F.col("n_total"), 2))
                      .cast("double").alias("accuracy"))


def cluster_label_contingency(classified: DataFrame) -> DataFrame:
    """Per cluster and label as written: samples and the share of the cluster they make up."""
    counts = classified.groupBy("cluster", "cancer").agg(F.count(F.lit(1)).alias("n_samples"))
    total = F.sum("n_samples").over(Window.partitionBy("cluster"))
    return counts.select(F.col("cluster").cast("int"), "cancer", F.col("n_samples").cast("long"),
                         (F.col("n_samples") / total).alias("share"))
