"""Reports over a raw delivery and its sample sheet (stage one).

Every function takes a session and the folder holding the cohort tables and
returns a DataFrame; none collects rows to the driver beyond model-sized checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprspark.operators import delivery as dl
from exprspark.operators import ingest as ig
from exprspark.operators import sheet as sh
from exprspark.sources.tables import Cohort


def _delivery(spark: SparkSession, root: str) -> tuple[Cohort, dl.Delivery]:
    c = Cohort(spark, root)
    return c, dl.Delivery(c.file_index, c.file_lines)


def _ingest(spark: SparkSession, root: str, strict: bool = False) -> tuple[Cohort, dl.Delivery, ig.Ingest]:
    c, d = _delivery(spark, root)
    return c, d, ig.Ingest(d, sh.sample_sheet_clean(c.sample_sheet), strict=strict)


def discover_sample_files(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue of delivered sample files with sample ids, depth, size and arrival."""
    return dl.discover_sample_files(Cohort(spark, root).file_index)


def first_file_per_sample(spark: SparkSession, root: str) -> DataFrame:
    """The least path per sample folder, before validation."""
    return dl.first_file_per_sample(Cohort(spark, root).file_index)


def limit_first_samples(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` sample ids in byte order."""
    return dl.limit_first_samples(Cohort(spark, root).file_index, n)


def parse_expression_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every gene row of every sample file, columns resolved by header name."""
    _, d = _delivery(spark, root)
    return d.gene_rows.drop("file")


def required_column_check(spark: SparkSession, root: str) -> DataFrame:
    """Required header columns each sample file lacks."""
    _, d = _delivery(spark, root)
    head = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    req = F.array(*[F.lit(x) for x in dl.REQUIRED_COLUMNS])
    missing = F.filter(req, lambda x: ~F.array_contains(head, x))
    return (d.headers.select("path", "sample_id", missing.alias("missing"),
                             (F.array_contains(head, dl.GENE_ID) & F.array_contains(head, dl.MEASURE)).alias("has_measure"))
            .withColumn("strict_ok", F.size("missing") == 0))


def file_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected sample files with their reason, in default and in strict mode."""
    _, d = _delivery(spark, root)
    return d.rejects(False).select(F.lit(False).alias("strict"), "path", "sample_id", "reason").unionByName(
        d.rejects(True).select(F.lit(True).alias("strict"), "path", "sample_id", "reason"))


def gene_axis(spark: SparkSession, root: str) -> DataFrame:
    """The gene axis of each mode, from the least qualifying path."""
    _, d = _delivery(spark, root)
    return d.axis(False).unionByName(d.axis(True))


def gene_order_check(spark: SparkSession, root: str) -> DataFrame:
    """Per file: gene ids in line order against the strict gene axis."""
    _, d = _delivery(spark, root)
    return d.order_check()


def dedupe_sample_files(spark: SparkSession, root: str) -> DataFrame:
    """Accepted files, the last path per sample marked kept."""
    _, d = _delivery(spark, root)
    return ig.dedupe_sample_files(d)


def approx_matrix_shape(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct samples and genes of a raw delivery, exact row count."""
    _, d = _delivery(spark, root)
    return ig.approx_matrix_shape(d)


def sample_sheet_clean(spark: SparkSession, root: str) -> DataFrame:
    """Sheet key and attributes, exact copies collapsed; conflicting rows raise."""
    return sh.sample_sheet_clean(Cohort(spark, root).sample_sheet)


def sheet_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """File ids listed more than once in the sheet and whether the copies agree."""
    return sh.sheet_duplicate_ids(Cohort(spark, root).sample_sheet)


def label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sheet labels as written, the class they map to and their trimmed near miss."""
    return sh.label_audit(Cohort(spark, root).sample_sheet)


def files_without_sheet_row(spark: SparkSession, root: str) -> DataFrame:
    """Delivered sample ids that the sheet does not list."""
    c, d = _delivery(spark, root)
    return ig.files_without_sheet_row(d, c.sample_sheet)


def ingest_cells(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Annotated long cells of the ingest, numbered into chunks (not written)."""
    _, _, ing = _ingest(spark, root, strict)
    return ing.cells()


def attach_sample_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Sheet attributes left-joined onto the ingested samples."""
    _, _, ing = _ingest(spark, root)
    return sh.attach_metadata(ing.chunks, ing.sheet)


def samples_without_data(spark: SparkSession, root: str) -> DataFrame:
    """Sheet samples with no accepted expression file, with the cause."""
    _, d, ing = _ingest(spark, root)
    return ig.samples_without_data(d, ing, ing.sheet)


def chunk_assignment(spark: SparkSession, root: str, size: int = ig.CHUNK_SIZE) -> DataFrame:
    """Ingested samples ranked by id and numbered into chunks of ``size``."""
    _, d = _delivery(spark, root)
    return ig.chunk_assignment(d.winners(False), size).select("sample_id", "rank", "chunk_id")


def chunk_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest chunk: samples, accepted files and the id range."""
    _, _, ing = _ingest(spark, root)
    return ig.chunk_counts(ing)


def sample_qc_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ingested sample: coverage, unusable values, zeros and total expression."""
    _, _, ing = _ingest(spark, root)
    return ig.sample_qc_summary(ing)


def gene_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per axis gene: samples with a number, an unusable cell or no cell."""
    _, _, ing = _ingest(spark, root)
    return ig.gene_completeness_report(ing)


def pivot_gene_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Gene by sample matrix of the ingest as one array per gene."""
    _, _, ing = _ingest(spark, root)
    return ig.pivot_gene_matrix(ing)
