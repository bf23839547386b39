"""Parsing and validation of a delivery of per-sample expression files.

A delivery arrives as two tables: ``file_index`` (one row per file) and
``file_lines`` (one row per physical line).  A sample file is a ``.tsv`` file;
its folder's last component is the sample id.  Line 1 is the tab-separated
header, lines 0 and 2-5 are preamble and read-count summaries, and every other
non-empty line is a gene row.  Columns are resolved by header name, so files with
reordered columns parse correctly.

Files are judged by aggregates keyed by file (partial aggregation on the map
side, so a very large file never lands whole in one task) and rejected files are
removed by anti joins.  Reasons, first that applies wins:

``no_data``         no header line or no gene rows
``missing_columns`` header lacks ``gene_id`` or ``tpm_unstranded`` (strict: also ``gene_name``)
``malformed``       a gene row's field count differs from the header's
``duplicate_gene``  a gene id occurs on two gene rows
``gene_order``      strict only: gene ids in line order differ from the gene axis
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exprspark.functions.paths import folder_depth, is_sample_file, sample_id_of, sample_path
from exprspark.operators.ordering import measured, ordinal_within

# Header columns: the gene key, its name and the measure that is kept.
GENE_ID = "gene_id"
GENE_NAME = "gene_name"
MEASURE = "tpm_unstranded"
REQUIRED_COLUMNS = [GENE_ID, GENE_NAME, MEASURE]

# Zero-based line numbers that are never gene rows: preamble and read-count summaries.
HEADER_LINE = 1
SKIPPED_LINES = [0, 2, 3, 4, 5]

# A gene id counts as shared if more than one file in so many has it.
SHARED_GENE = 10

REASONS = ["no_data", "missing_columns", "malformed", "duplicate_gene", "gene_order"]


def sample_files(file_index: DataFrame) -> DataFrame:
    """Sample files of the index with path, sample id and folder depth."""
    return (file_index.filter(is_sample_file("file_name"))
            .select("folder", "file_name",
                    sample_path().alias("path"),
                    sample_id_of().alias("sample_id"),
                    folder_depth().alias("depth"),
                    "size_bytes", "modified_at"))


def discover_sample_files(file_index: DataFrame) -> DataFrame:
    """Catalogue of sample files: path, sample id, depth, size, arrival and files per sample."""
    files = sample_files(file_index)
    # A sample may hold a large share of all files, so their number is joined by broadcast while it is small.
    per_sample = measured(files.groupBy("sample_id").agg(F.count(F.lit(1)).alias("files_in_sample")))
    return (files.join(per_sample, "sample_id")
            .select("path", "sample_id", "depth", "size_bytes", "modified_at", "files_in_sample"))


def first_file_per_sample(file_index: DataFrame) -> DataFrame:
    """Per sample id, the least path among its sample files (before any validation)."""
    return (sample_files(file_index).groupBy("sample_id")
            .agg(F.min("path").alias("path"), F.count(F.lit(1)).alias("n_files")))


def limit_first_samples(file_index: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` distinct sample ids in byte order, ranked from 1."""
    ids = sample_files(file_index).select("sample_id").distinct().orderBy("sample_id").limit(n)
    # At most n rows reach this window: n is the caller's bound.
    return ids.select("sample_id", F.row_number().over(Window.orderBy("sample_id")).cast("int").alias("rank"))


def _text() -> Column:
    """A line without the carriage return that ends it."""
    return F.regexp_replace("line", r"\r\z", "")


def _run(c: str) -> Column:
    """The run of 64 consecutive numbers that a number is in."""
    return F.floor(F.col(c) / 64).cast("long")


def _distinct(c: str) -> Column:
    """How many different numbers of one run a group holds."""
    return F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.col(c), F.lit(64)).cast("int"))))


class Delivery:
    """Parsed view of one delivery.

    Facts about files are small beside the lines and are written once computed, so that joins broadcast
    them and the lines stay where they were read.  With ``persist`` the parsed gene rows are kept (memory,
    spilling to disk), because a job reads them several times: for the reasons, the gene axis and the
    cells.  A lost executor's blocks are rebuilt from the lineage.
    """

    def __init__(self, file_index: DataFrame, file_lines: DataFrame, persist: bool = True):
        self.file_index = file_index
        self.file_lines = file_lines
        self.persist = persist
        self.kept = []
        self._accepted = {}

    def _keep(self, df: DataFrame) -> DataFrame:
        if self.persist:
            self.kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def release(self) -> None:
        """Drop the kept tables; a long-running job calls this when it is done with the delivery."""
        while self.kept:
            self.kept.pop().unpersist()

    @cached_property
    def files(self) -> DataFrame:
        return sample_files(self.file_index)

    @cached_property
    def _heads(self) -> DataFrame:
        """One row per sample file: its number, header fields (NULL when the file has no line 1) and runs of lines with copies."""
        name = ["folder", "file_name"]
        lines = self.file_lines.filter(is_sample_file("file_name"))
        head = (lines.filter(F.col("line_no") == HEADER_LINE).dropDuplicates(name)
                .select(*name, F.split(_text(), "\t", -1).alias("header")))
        copied = (lines.groupBy(*name, _run("line_no").alias("run")).agg(F.count("line_no").alias("n"), _distinct("line_no").alias("lines"))
                  .filter(F.col("n") > F.col("lines")).groupBy(*name).agg(F.collect_list("run").alias("copied")))
        return measured(self.files.select(*name, "path", "sample_id", "modified_at").join(head, name, "left").join(copied, name, "left")
                        .withColumn("file", F.monotonically_increasing_id()))

    @property
    def headers(self) -> DataFrame:
        """One row per sample file: its header fields (NULL when the file has no line 1)."""
        return self._heads.select("path", "sample_id", "header")

    @cached_property
    def gene_rows(self) -> DataFrame:
        """Every gene row of every sample file, fields resolved by header name; ``file`` numbers the files.

        Repeated copies of a line count once.  Only runs of lines that hold copies are shuffled to drop them.
        """
        def place(name: str):
            return F.nullif(F.array_position("header", name).cast("int"), F.lit(0))
        heads = measured(self._heads.select("folder", "file_name", "file", "copied", place(GENE_ID).alias("gene_at"), place(MEASURE).alias("tpm_at"),
                                            F.size("header").cast("int").alias("header_fields")))
        rows = (self.file_lines.filter(~F.col("line_no").isin(HEADER_LINE, *SKIPPED_LINES))
                .join(heads, ["folder", "file_name"])
                .withColumn("again", F.coalesce(F.array_contains("copied", _run("line_no")), F.lit(False))))
        once = rows.filter(~F.col("again")).unionByName(rows.filter("again").dropDuplicates(["file", "line_no"]))
        return self._keep(once.withColumn("text", _text()).filter(F.col("text") != "").withColumn("fields", F.split("text", "\t", -1))
                .select(sample_path().alias("path"), sample_id_of().alias("sample_id"), "line_no",
                        F.try_element_at("fields", F.col("gene_at")).alias("gene_id"),
                        F.try_element_at("fields", F.col("tpm_at")).alias("tpm"),
                        F.size("fields").cast("int").alias("n_fields"), "header_fields", "file"))

    def rows_of(self, files: DataFrame) -> DataFrame:
        """The gene rows of ``files(path, ...)``, with the other columns of ``files``."""
        numbered = measured(files.join(self._heads.select("path", "file"), "path").drop("path"))
        return self.gene_rows.join(numbered, "file")

    @cached_property
    def facts(self) -> DataFrame:
        """One row per sample file with everything the reasons need, except gene order."""
        rows = self.gene_rows
        stats = rows.groupBy("file").agg(
            F.count(F.lit(1)).alias("n_gene_rows"), F.min("line_no").alias("first_row"), F.max("line_no").alias("last_row"),
            F.max((F.col("n_fields") != F.col("header_fields")).cast("int")).alias("malformed"))
        # Gene ids that many files share get numbers, so that sets of them are bits and need no shuffle to be compared.
        # Their table grows with the genes of a file, not with the files; only rows with other ids are shuffled.
        shared = F.col("n") * SHARED_GENE > self._heads.count()
        genes = measured(rows.filter(F.col("gene_id").isNotNull()).groupBy("gene_id").agg(F.count(F.lit(1)).alias("n")).filter(shared)
                         .select("gene_id", F.monotonically_increasing_id().alias("gene")))
        dupes = (rows.select("file", "gene_id").join(genes, "gene_id", "left")
                 .groupBy("file", _run("gene").alias("run"), F.when(F.col("gene").isNull(), F.col("gene_id")).alias("other"))
                 .agg(F.count("gene_id").alias("n"), F.coalesce(_distinct("gene"), F.lit(1)).alias("genes"))
                 .filter(F.col("n") > F.col("genes")).select("file").distinct()
                 .withColumn("duplicate", F.lit(True)))
        h = F.col("header")
        return measured(self._heads.join(stats, "file", "left").join(dupes, "file", "left")
                .select("file", "path", "sample_id", "modified_at", h.isNotNull().alias("has_header"),
                        F.coalesce("n_gene_rows", F.lit(0)).alias("n_gene_rows"), "first_row", "last_row",
                        (h.isNotNull() & F.array_contains(h, GENE_ID)).alias("has_gene_id"),
                        (h.isNotNull() & F.array_contains(h, GENE_NAME)).alias("has_gene_name"),
                        (h.isNotNull() & F.array_contains(h, MEASURE)).alias("has_measure"),
                        (F.coalesce("malformed", F.lit(0)) == 1).alias("malformed"),
                        F.coalesce("duplicate", F.lit(False)).alias("duplicate")))

    def _base_reason(self, strict: bool):
        missing = ~F.col("has_gene_id") | ~F.col("has_measure")
        if strict:
            missing = missing | ~F.col("has_gene_name")
        return (F.when(~F.col("has_header") | (F.col("n_gene_rows") == 0), F.lit("no_data"))
                .when(missing, F.lit("missing_columns"))
                .when(F.col("malformed"), F.lit("malformed"))
                .when(F.col("duplicate"), F.lit("duplicate_gene")))

    def structural_reasons(self, strict: bool) -> DataFrame:
        """Per sample file, the first reason other than gene order (NULL when none)."""
        return self.facts.select("path", "sample_id", "modified_at",
                                 self._base_reason(strict).alias("reason"))

    def axis(self, strict: bool) -> DataFrame:
        """The gene axis: gene rows, in line order, of the least qualifying path."""
        ok = self.structural_reasons(strict).filter(F.col("reason").isNull())
        first = ok.agg(F.min("path").alias("path"))
        rows = self.rows_of(first).select("path", "line_no", "gene_id")
        ranked = ordinal_within(rows, ["path"], "line_no", "gene_pos")
        return ranked.select(F.lit(strict).alias("strict"), "gene_pos", "gene_id",
                             F.col("path").alias("source_path"))

    @cached_property
    def positioned_rows(self) -> DataFrame:
        """Gene rows ``file, gene_id, pos`` with their 0-based position among the file's gene rows.

        Where no line is missing between a file's gene rows, line numbers give the position; only other files are shuffled.
        """
        whole = F.col("last_row") - F.col("first_row") + 1 == F.col("n_gene_rows")
        spans = measured(self.facts.filter(F.col("n_gene_rows") > 0).select("file", "first_row", whole.alias("whole")))
        rows = self.gene_rows.select("file", "line_no", "gene_id").join(spans, "file")
        gaps = ordinal_within(rows.filter(~F.col("whole")).select("file", "line_no", "gene_id"), ["file"], "line_no", "pos")
        return (rows.filter("whole").select("file", "gene_id", (F.col("line_no") - F.col("first_row")).alias("pos"))
                .unionByName(gaps.select("file", "gene_id", "pos")))

    def order_check(self, axis: DataFrame | None = None) -> DataFrame:
        """Per file with a gene_id column and gene rows: comparison with the (strict) axis."""
        axis = self.axis(True) if axis is None else axis
        ax = measured(axis.select(F.col("gene_pos").alias("pos"), F.col("gene_id").alias("axis_id")))
        axis_len = F.lit(ax.count()).cast("long")
        eligible = self.facts.filter(F.col("has_gene_id") & (F.col("n_gene_rows") > 0)).select("file", "path", "sample_id")
        cmp = self.positioned_rows.join(ax, "pos", "left").withColumn(
            "same", F.coalesce(F.col("gene_id") == F.col("axis_id"), F.lit(False)))
        per_file = cmp.groupBy("file").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.col("same").cast("long")).alias("n_matching"),
            F.min(F.when(~F.col("same"), F.col("pos"))).alias("min_bad"))
        out = (eligible.join(per_file, "file").withColumn("axis_len", axis_len)
               .withColumn("same_order", (F.col("n_rows") == F.col("n_matching")) & (F.col("n_rows") == F.col("axis_len")))
               .withColumn("first_mismatch", F.when(~F.col("same_order"), F.least(
                   F.col("min_bad"), F.when(F.col("n_rows") < F.col("axis_len"), F.col("n_rows"))).cast("int"))))
        return out.select("path", "sample_id", "n_rows", "n_matching",
                          "axis_len", "same_order", "first_mismatch")

    def rejects(self, strict: bool) -> DataFrame:
        """Rejected sample files of one mode with their first reason."""
        base = self.structural_reasons(strict)
        if not strict:
            return base.filter(F.col("reason").isNotNull())
        order = self.order_check(self.axis(True)).select("path", "same_order")
        judged = base.join(order, "path", "left").withColumn(
            "reason", F.coalesce("reason", F.when(~F.coalesce("same_order", F.lit(False)), F.lit("gene_order"))))
        return judged.filter(F.col("reason").isNotNull()).drop("same_order")

    def accepted(self, strict: bool) -> DataFrame:
        """Sample files without a reject row in that mode."""
        if strict not in self._accepted:
            self._accepted[strict] = measured(self.files.join(self.rejects(strict).select("path"), "path", "left_anti"))
        return self._accepted[strict]

    def winners(self, strict: bool) -> DataFrame:
        """One accepted file per sample: the greatest path."""
        return self.accepted(strict).groupBy("sample_id").agg(F.max("path").alias("path"))
