"""The sample sheet: cleaning, duplicate checks, label audit and the metadata join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprspark.functions.labels import ATTRIBUTE_COLUMNS, class_id, trimmed_class_id

SHEET_COLUMNS = ["file_id", "file_name", "case_id", "project_id", *ATTRIBUTE_COLUMNS]


class SheetConflictError(ValueError):
    """Two sheet rows share a file id but disagree on an attribute."""


def sample_sheet_clean(sample_sheet: DataFrame, check: bool = True) -> DataFrame:
    """Key and five attributes per sample; exact copies collapse, conflicts raise.

    The error gives the number of conflicting ids and names the first five.
    """
    clean = (sample_sheet.select(F.col("file_id").alias("sample_id"), *ATTRIBUTE_COLUMNS).distinct())
    if check:
        bad = clean.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        if total := bad.count():
            ids = ", ".join(repr(r.sample_id) for r in bad.orderBy("sample_id").limit(5).collect())
            raise SheetConflictError(f"sample sheet lists conflicting rows for {total} file id(s), first {ids}")
    return clean


def sheet_duplicate_ids(sample_sheet: DataFrame) -> DataFrame:
    """File ids on two or more sheet rows, with how many distinct rows they have."""
    per_row = sample_sheet.groupBy(*SHEET_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (per_row.groupBy("file_id")
            .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .filter(F.col("n_rows") >= 2)
            .select("file_id", F.col("n_rows").cast("long"), F.col("n_distinct").cast("long"),
                    (F.col("n_distinct") > 1).alias("conflicting")))


def label_audit(sample_sheet: DataFrame) -> DataFrame:
    """Sheet labels as written: how many samples, the class they map to, and the near miss."""
    clean = sample_sheet_clean(sample_sheet)
    return (clean.groupBy("cancer").agg(F.count(F.lit(1)).alias("n_samples"))
            .select("cancer", "n_samples", class_id("cancer").alias("class_id"),
                    trimmed_class_id("cancer").alias("trimmed_match")))


def attach_metadata(samples: DataFrame, sheet_clean: DataFrame) -> DataFrame:
    """Left join of sheet attributes onto ``samples(sample_id)``; in_sheet marks a match."""
    sheet = sheet_clean.withColumn("in_sheet", F.lit(True))
    return (samples.select("sample_id").join(sheet, "sample_id", "left")
            .select("sample_id", F.coalesce("in_sheet", F.lit(False)).alias("in_sheet"), *ATTRIBUTE_COLUMNS))
