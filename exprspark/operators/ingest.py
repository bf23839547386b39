"""Stage one: accepted files become long annotated cells, numbered into chunks.

The canonical output is a long table ``cells(chunk_id, sample_id, row_pos,
row_key, value)``: five attribute cells per sample (row_pos 0-4) followed by one
cell per gene row on the gene axis (row_pos = 5 + gene_pos).  Keeping genes as
rows, not columns, means the schema never depends on how many samples or genes a
cohort has; wide layouts are produced only on export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprspark.functions.labels import ATTRIBUTE_COLUMNS, ATTRIBUTE_ROWS
from exprspark.functions.numeric import parse_number
from exprspark.operators.delivery import Delivery
from exprspark.operators.ordering import global_rank, measured, value_list

# Samples per chunk of the ingest.
CHUNK_SIZE = 500

CELL_COLUMNS = ["chunk_id", "sample_id", "row_pos", "row_key", "value"]


def chunk_assignment(samples: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Rank ``samples(sample_id, ...)`` by id from 1 and cut them into chunks of ``size``."""
    ranked = global_rank(samples, ["sample_id"], "rank")
    return ranked.withColumn("chunk_id", (F.floor((F.col("rank") - 1) / F.lit(size)) + 1).cast("int"))


class Ingest:
    """The ingest of one delivery in one validation mode."""

    def __init__(self, delivery: Delivery, sheet_clean: DataFrame, strict: bool = False,
                 chunk_size: int = CHUNK_SIZE):
        self.delivery = delivery
        self.sheet = sheet_clean
        self.strict = strict
        self.chunk_size = chunk_size
        self._chunks = None
        self._axis = None

    @property
    def axis(self) -> DataFrame:
        """The mode's gene axis (gene_pos, gene_id)."""
        if self._axis is None:
            self._axis = measured(self.delivery.axis(self.strict).select("gene_pos", "gene_id"))
        return self._axis

    @property
    def chunks(self) -> DataFrame:
        """One row per ingested sample: winning path, rank and chunk id."""
        if self._chunks is None:
            self._chunks = measured(chunk_assignment(self.delivery.winners(self.strict), self.chunk_size))
        return self._chunks

    def gene_cells(self) -> DataFrame:
        """Cells of the winning files' gene rows that are on the axis."""
        rows = self.delivery.rows_of(self.chunks.select("path", "chunk_id"))
        return (rows.join(self.axis, "gene_id")
                .select("chunk_id", "sample_id", (F.col("gene_pos") + len(ATTRIBUTE_ROWS)).cast("int").alias("row_pos"),
                        F.col("gene_id").alias("row_key"), F.col("tpm").alias("value"), "gene_pos"))

    def attribute_cells(self) -> DataFrame:
        """Five sheet attribute cells per ingested sample (NULL values when unlisted)."""
        annotated = self.chunks.select("sample_id", "chunk_id").join(self.sheet, "sample_id", "left")
        pairs = F.array(*[F.struct(F.lit(r).alias("row_key"), F.col(c).alias("value"))
                          for r, c in zip(ATTRIBUTE_ROWS, ATTRIBUTE_COLUMNS)])
        return (annotated.select("chunk_id", "sample_id", F.posexplode(pairs).alias("row_pos", "cell"))
                .select("chunk_id", "sample_id", F.col("row_pos").cast("int"),
                        F.col("cell.row_key").alias("row_key"), F.col("cell.value").alias("value")))

    def cells(self) -> DataFrame:
        """All cells of the ingest: attribute rows above gene rows."""
        return self.attribute_cells().unionByName(self.gene_cells().drop("gene_pos"))


def chunk_counts(ingest: Ingest) -> DataFrame:
    """Per chunk: samples, accepted files of those samples, and the id range."""
    accepted = (ingest.delivery.accepted(ingest.strict).groupBy("sample_id")
                .agg(F.count(F.lit(1)).alias("n_files")))
    return (ingest.chunks.join(accepted, "sample_id")
            .groupBy("chunk_id")
            .agg(F.count(F.lit(1)).alias("n_samples"),
                 F.sum("n_files").cast("long").alias("n_accepted_files"),
                 F.min("sample_id").alias("first_sample"),
                 F.max("sample_id").alias("last_sample")))


def sample_qc_summary(ingest: Ingest) -> DataFrame:
    """Per ingested sample: gene coverage, unusable values, zeros and total expression."""
    axis_len = ingest.axis.count()
    num = ingest.gene_cells().withColumn("number", parse_number("value"))
    per = num.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_genes"),
        F.sum(F.col("number").isNull().cast("long")).alias("n_unusable"),
        F.sum((F.col("number") == 0).cast("long")).alias("n_zero"),
        F.coalesce(F.sum("number"), F.lit(0.0)).alias("total_tpm"))
    return (ingest.chunks.select("sample_id").join(per, "sample_id", "left")
            .join(ingest.sheet.select("sample_id", "cancer"), "sample_id", "left")
            .select("sample_id", "cancer",
                    F.coalesce("n_genes", F.lit(0)).cast("long").alias("n_genes"),
                    (F.lit(axis_len) - F.coalesce("n_genes", F.lit(0))).cast("long").alias("n_missing_genes"),
                    F.coalesce("n_unusable", F.lit(0)).cast("long").alias("n_unusable"),
                    F.coalesce("n_zero", F.lit(0)).cast("long").alias("n_zero"),
                    F.coalesce("total_tpm", F.lit(0.0)).cast("double").alias("total_tpm")))


def gene_completeness_report(ingest: Ingest) -> DataFrame:
    """Per axis gene: samples with a number, with an unusable cell, and with no cell."""
    n_samples = F.lit(ingest.chunks.count()).cast("long")
    num = ingest.gene_cells().withColumn("number", parse_number("value"))
    per = num.groupBy("gene_pos").agg(
        F.sum(F.col("number").isNotNull().cast("long")).alias("n_numeric"),
        F.sum(F.col("number").isNull().cast("long")).alias("n_unusable"))
    return (ingest.axis.join(per, "gene_pos", "left")
            .select("gene_pos", "gene_id",
                    F.coalesce("n_numeric", F.lit(0)).cast("long").alias("n_numeric"),
                    F.coalesce("n_unusable", F.lit(0)).cast("long").alias("n_unusable"))
            .withColumn("n_missing", n_samples - F.col("n_numeric") - F.col("n_unusable"))
            .withColumn("complete", F.col("n_numeric") == n_samples))


def explicit_gaps(cells: DataFrame, samples: DataFrame, axis: DataFrame, extra: list[str]) -> DataFrame:
    """Add a NULL cell for every axis gene a sample lacks.

    Gaps are found per sample with ``array_except`` against the axis id list, so
    only the missing pairs are generated, never the full sample-by-gene grid.
    ``samples`` carries ``sample_id`` plus the ``extra`` columns to copy onto gaps.
    """
    axis_ids = value_list(axis, "gene_id")
    have = cells.groupBy("sample_id").agg(F.collect_list("gene_id").alias("have"))
    missing = (samples.join(have, "sample_id", "left")
               .select("sample_id", *extra, F.explode(F.array_except(
                   axis_ids, F.coalesce("have", F.array().cast("array<string>")))).alias("gene_id")))
    gaps = (missing.join(axis, "gene_id")
            .select("sample_id", *extra, "gene_pos", "gene_id", F.lit(None).cast("string").alias("value")))
    return cells.select("sample_id", *extra, "gene_pos", "gene_id", "value").unionByName(gaps)


def pivot_gene_matrix(ingest: Ingest) -> DataFrame:
    """Gene by sample matrix: per axis gene, values of all samples in sample-id order."""
    samples = ingest.chunks.select("sample_id", "rank")
    cells = (ingest.gene_cells().join(samples, "sample_id")
             .select("sample_id", "rank", "gene_pos", F.col("row_key").alias("gene_id"), "value"))
    full = explicit_gaps(cells, samples, ingest.axis, ["rank"])
    present = cells.groupBy("gene_pos").agg(F.count(F.lit(1)).alias("n_present"))
    per_gene = full.groupBy("gene_pos", "gene_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "value"))).alias("cells"))
    return (per_gene.join(present, "gene_pos", "left")
            .select("gene_pos", "gene_id", F.coalesce("n_present", F.lit(0)).cast("long").alias("n_present"),
                    F.transform("cells", lambda c: c["value"]).alias("tpm")))


def samples_without_data(delivery: Delivery, ingest: Ingest, sheet_clean: DataFrame) -> DataFrame:
    """Sheet samples with no ingested file, with the cause and how many files they have."""
    reasons = delivery.structural_reasons(ingest.strict if ingest.strict else False)
    per = reasons.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min((F.col("reason") == "no_data").cast("int")).alias("all_no_data"))
    missing = sheet_clean.join(ingest.chunks.select("sample_id"), "sample_id", "left_anti")
    return (missing.join(per, "sample_id", "left")
            .select("sample_id",
                    F.when(F.col("n_files").isNull(), F.lit("no_file"))
                    .when(F.col("all_no_data") == 1, F.lit("no_data"))
                    .otherwise(F.lit("rejected")).alias("cause"),
                    F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"), "cancer"))


def files_without_sheet_row(delivery: Delivery, sample_sheet: DataFrame) -> DataFrame:
    """Delivered sample ids with no sheet row, their file count and first arrival."""
    listed = sample_sheet.select(F.col("file_id").alias("sample_id"))
    return (delivery.files.join(listed, "sample_id", "left_anti").groupBy("sample_id")
            .agg(F.count(F.lit(1)).alias("n_files"), F.min("modified_at").alias("first_seen")))


def dedupe_sample_files(delivery: Delivery, strict: bool = False) -> DataFrame:
    """Every accepted file, flagged kept when it has the greatest path of its sample."""
    acc = delivery.accepted(strict).select("path", "sample_id")
    per = measured(acc.groupBy("sample_id").agg(F.max("path").alias("last"), F.count(F.lit(1)).alias("n_accepted")))
    return (acc.join(per, "sample_id")
            .select("path", "sample_id", (F.col("path") == F.col("last")).alias("kept"), "n_accepted"))


def approx_matrix_shape(delivery: Delivery, rsd: float = 0.008) -> DataFrame:
    """Approximate distinct samples and genes over all gene rows, plus the exact row count.

    HyperLogLog++ with relative standard deviation ``rsd`` keeps two standard
    deviations under 2 %, in one pass with fixed-size state.
    """
    return delivery.gene_rows.agg(
        F.approx_count_distinct("sample_id", rsd).cast("long").alias("n_samples_approx"),
        F.approx_count_distinct("gene_id", rsd).cast("long").alias("n_genes_approx"),
        F.count(F.lit(1)).cast("long").alias("n_rows_exact"))
