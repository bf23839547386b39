"""Explicit schemas and readers for the cohort tables.

Every job reads its inputs with a fixed schema, so no type is inferred from the
data and a drifting file fails loudly instead of silently changing a column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per delivered file of the expression delivery tree.
FILE_INDEX = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

# One row per physical line of every delivered file.
FILE_LINES = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# The data portal's sample sheet.
SAMPLE_SHEET = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("case_id", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("tissue_type", T.StringType()),
    T.StructField("tumor_descriptor", T.StringType()),
    T.StructField("specimen_type", T.StringType()),
    T.StructField("preservation_method", T.StringType()),
    T.StructField("cancer", T.StringType()),
])

# One row per line of the annotated wide CSV chunks.
CHUNK_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# A saved projection of the gene axis.
MODEL_PCA = T.StructType([
    T.StructField("gene_id", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("loadings", T.ArrayType(T.DoubleType())),
])

# A saved stick-breaking Gaussian mixture.
MODEL_COMPONENTS = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("a", T.DoubleType()),
    T.StructField("b", T.DoubleType()),
    T.StructField("mean", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "file_index": FILE_INDEX,
    "file_lines": FILE_LINES,
    "sample_sheet": SAMPLE_SHEET,
    "chunk_lines": CHUNK_LINES,
    "model_pca": MODEL_PCA,
    "model_components": MODEL_COMPONENTS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Cohort:
    """The tables of one cohort folder, read lazily with explicit schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
