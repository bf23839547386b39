"""Reports over annotated chunks of an earlier cohort (stage two inputs)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprspark.functions.labels import ATTRIBUTE_ROWS
from exprspark.functions.numeric import parse_number
from exprspark.operators import chunks as ch
from exprspark.operators import cleaning as cl
from exprspark.operators import split as sp
from exprspark.operators.ordering import measured
from exprspark.sources.tables import Cohort


class ChunkCohort:
    """Chunk lines of one folder with the scanned cells shared by every report."""

    def __init__(self, spark: SparkSession, root: str):
        lines = Cohort(spark, root).chunk_lines
        # Header lines and cells feed the catalogue, labels, split and assembly; keep them once computed.
        self.headers = lines.filter(F.col("line_no") == 0).persist(StorageLevel.MEMORY_AND_DISK)
        self.cells = ch.scan_matrix_chunks(lines, self.headers).persist(StorageLevel.MEMORY_AND_DISK)
        self._labels = None
        self._split = None

    def labels(self) -> DataFrame:
        if self._labels is None:
            self._labels = measured(ch.chunk_labels(self.headers, self.cells))
        return self._labels

    def merged(self, samples: DataFrame | None = None) -> DataFrame:
        return ch.merge_chunk_rows(self.headers, self.cells, samples)

    def split(self, seed: int = sp.SEED) -> DataFrame:
        if seed != sp.SEED:
            return sp.stratified_split(self.labels(), seed=seed)
        if self._split is None:
            self._split = measured(sp.stratified_split(self.labels(), seed=seed))
        return self._split

    def split_cells(self) -> DataFrame:
        members = self.split().filter(F.col("split").isNotNull())
        return self.merged(members).join(members.select("sample_id", "split"), "sample_id").select(
            "split", "sample_id", "row_key", "value")


def scan_matrix_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Long cells of all chunks."""
    return ChunkCohort(spark, root).cells


def sample_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Sample header cells of all chunks, metadata-looking names skipped, repeats kept."""
    return ch.sample_catalog(Cohort(spark, root).chunk_lines)


def filter_sample_ids(spark: SparkSession, root: str) -> DataFrame:
    """Header cells the metadata-keyword filter removes, with the keyword."""
    return ch.filter_sample_ids(Cohort(spark, root).chunk_lines)


def chunk_labels(spark: SparkSession, root: str) -> DataFrame:
    """Sample to cancer label lookup from the chunks' Cancer rows."""
    return ChunkCohort(spark, root).labels()


def chunk_sample_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per chunk file: header ids, kept samples, lines, gene lines, label row."""
    return ch.chunk_sample_counts(Cohort(spark, root).chunk_lines)


def merge_chunk_rows(spark: SparkSession, root: str) -> DataFrame:
    """All row keys for all catalogued samples, gaps explicit."""
    return ChunkCohort(spark, root).merged()


def select_split_samples(spark: SparkSession, root: str, ids: list[str] | None = None) -> DataFrame:
    """Cells of requested sample ids; ids no chunk holds are ignored.

    Without ``ids`` the validation members of the stratified split are
    requested, plus one id that no chunk holds.
    """
    cc = ChunkCohort(spark, root)
    if ids is None:
        wanted = (cc.split().filter(F.col("split") == "val").select("sample_id")
                  .unionByName(spark.createDataFrame([("no-such-sample",)], "sample_id string")))
    else:
        wanted = spark.createDataFrame([(i,) for i in dict.fromkeys(ids)], "sample_id string")
    return cc.merged(wanted).join(wanted.distinct(), "sample_id", "left_semi")


def stratified_split(spark: SparkSession, root: str, seed: int = sp.SEED) -> DataFrame:
    """Exact 70/15/15 split of the chunk samples by label."""
    return ChunkCohort(spark, root).split(seed)


def stratified_holdout(spark: SparkSession, root: str, fraction: float = sp.HOLDOUT_FRACTION,
                       seed: int = sp.SEED) -> DataFrame:
    """Exact seeded two-way holdout of the chunk samples by label."""
    return sp.stratified_holdout(ChunkCohort(spark, root).labels(), fraction, seed)


def coerce_expression_values(spark: SparkSession, root: str) -> DataFrame:
    """Gene cells of all chunks with numbers and single-precision features."""
    return cl.coerce_expression_values(ChunkCohort(spark, root).cells)


def encode_cancer_labels(spark: SparkSession, root: str) -> DataFrame:
    """Chunk samples whose label maps to a class id."""
    return cl.encode_cancer_labels(ChunkCohort(spark, root).labels())


def drop_incomplete_genes(spark: SparkSession, root: str) -> DataFrame:
    """Per gene row key: labelled samples with a usable number; kept when all have one."""
    cc = ChunkCohort(spark, root)
    return cl.drop_incomplete_genes(cc.merged(), cl.encode_cancer_labels(cc.labels()))


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One single-precision vector per labelled chunk sample over the complete genes."""
    cc = ChunkCohort(spark, root)
    return cl.feature_vectors(cc.merged(), cl.encode_cancer_labels(cc.labels()))


def prepare_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of all splits over the genes complete on train, gaps filled with train means."""
    cc = ChunkCohort(spark, root)
    return cl.prepare_model_inputs(cc.split_cells(), cl.encode_cancer_labels(cc.labels()))


def split_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every split member over all row keys (the stage-two matrices, not written)."""
    return ChunkCohort(spark, root).split_cells()


def matrix_shape(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Per split: samples, gene row keys and gene keys complete over the split."""
    cells = split_cells(spark, root) if cells is None else cells
    genes = cells.filter(~F.col("row_key").isin(*ATTRIBUTE_ROWS)).withColumn("number", parse_number("value"))
    per_split = genes.groupBy("split").agg(F.countDistinct("sample_id").alias("n_samples"),
                                           F.countDistinct("row_key").alias("n_rows"))
    per_key = genes.groupBy("split", "row_key").agg(F.count("number").alias("n_num"))
    complete = (per_key.join(per_split.select("split", "n_samples"), "split")
                .filter(F.col("n_num") == F.col("n_samples")).groupBy("split")
                .agg(F.count(F.lit(1)).alias("n_complete")))
    return (per_split.join(complete, "split", "left")
            .select("split", F.col("n_samples").cast("long"), F.col("n_rows").cast("long"),
                    F.coalesce("n_complete", F.lit(0)).cast("long").alias("n_complete")))


def split_summary_by_cancer(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Per split and label: samples and mean numeric expression over their gene cells."""
    cc = ChunkCohort(spark, root)
    cells = cc.split_cells() if cells is None else cells
    labels = cc.split().filter(F.col("split").isNotNull())
    genes = cells.filter(~F.col("row_key").isin(*ATTRIBUTE_ROWS)).withColumn("number", parse_number("value"))
    means = genes.join(labels.select("sample_id", "cancer"), "sample_id").groupBy("split", "cancer").agg(
        F.avg("number").alias("mean_tpm"))
    counts = labels.groupBy("split", "cancer").agg(F.count(F.lit(1)).alias("n_samples"))
    return counts.join(means, ["split", "cancer"], "left").select(
        "split", "cancer", F.col("n_samples").cast("long"), "mean_tpm")
