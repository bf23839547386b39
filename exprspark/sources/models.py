"""Saving and loading fitted model tables as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprspark.sources.tables import MODEL_COMPONENTS, MODEL_PCA

MODEL_TABLES = {"model_pca": MODEL_PCA, "model_components": MODEL_COMPONENTS}


def save_model(folder: str, tables: dict[str, DataFrame], mode: str = "errorifexists") -> None:
    """Write each model table to ``folder/<name>.parquet``."""
    for name, df in tables.items():
        df.write.mode(mode).parquet(os.path.join(folder, f"{name}.parquet"))


def load_model(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """Read model tables back, with their explicit schemas where known."""
    out = {}
    for name in names:
        path = os.path.join(folder, f"{name}.parquet")
        schema = MODEL_TABLES.get(name)
        out[name] = (spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path))
    return out


def tables_equal(left: DataFrame, right: DataFrame) -> bool:
    """True when both tables hold the same rows, repeats counted (arrays compared in order)."""
    cols = left.columns
    a = left.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    b = right.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
