"""Spark-native jobs for gene-expression cohorts.

The package turns a delivery of per-sample expression files and a sample sheet
into validated long tables, annotated chunk matrices, stratified splits, PCA
projections and stick-breaking Gaussian mixture clusters.  Every operator is a
``DataFrame -> DataFrame`` function (or a small job built from them), so Catalyst
plans the work and the same code runs on a laptop and on a large cluster.
"""

__all__ = ["session"]
