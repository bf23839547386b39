"""Annotated wide CSV chunks read back into long cells.

A chunk's line 0 is an empty cell followed by sample ids; the next lines are the
five attribute rows and then one row per gene, keyed by their first cell.  Each
line is split into cells by a regular expression and exploded against its file's
header, so a chunk of any width becomes ``(chunk_file, row_pos, row_key,
sample_id, value)`` rows without ever making samples into columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprspark.functions.csv import split_csv_line
from exprspark.functions.labels import ATTRIBUTE_ROWS, METADATA_KEYWORDS, first_keyword
from exprspark.operators.ordering import measured, value_list

# Cell texts that stand for a missing value in a chunk.
NULL_TOKENS = ["", "NA", "NaN", "n/a", "NULL", "null"]

# Only files named chunk_<anything>.csv are chunks.
CHUNK_PREFIX = "chunk_"
CHUNK_SUFFIX = ".csv"


def chunk_files(chunk_lines: DataFrame) -> DataFrame:
    """Lines of the files that are chunks, with their cells split."""
    name = F.col("file_name")
    return (chunk_lines.filter(name.startswith(CHUNK_PREFIX) & name.endswith(CHUNK_SUFFIX))
            .select(F.col("file_name").alias("chunk_file"), "line_no", split_csv_line("line").alias("cells")))


def chunk_headers(chunk_lines: DataFrame) -> DataFrame:
    """One row per header sample cell: (chunk_file, position from 1, sample_id)."""
    head = chunk_files(chunk_lines).filter(F.col("line_no") == 0)
    return (head.select("chunk_file", F.posexplode("cells").alias("position", "sample_id"))
            .filter(F.col("position") >= 1).withColumn("position", F.col("position").cast("int")))


def _null_token(c, tokens):
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def scan_matrix_chunks(chunk_lines: DataFrame, header_lines: DataFrame | None = None,
                       null_tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Long cells of all chunks: one row per data line and header column.

    ``header_lines`` are the lines 0, if the caller already has them.  Cells that read like one of
    ``null_tokens`` are NULL.
    """
    headers = (chunk_files(chunk_lines if header_lines is None else header_lines).filter(F.col("line_no") == 0)
               .select("chunk_file", F.slice("cells", 2, 1 << 30).alias("ids")))
    body = chunk_files(chunk_lines).filter(F.col("line_no") > 0)
    cells = (body.join(headers, "chunk_file")
             .select("chunk_file", "line_no", F.element_at("cells", 1).alias("row_key"), "cells",
                     F.posexplode("ids").alias("j", "sample_id")))
    return cells.select("chunk_file", (F.col("line_no") - 1).cast("int").alias("row_pos"), "row_key",
                        "sample_id", _null_token(F.try_element_at("cells", (F.col("j") + 2).cast("int")), null_tokens).alias("value"))


def sample_catalog(chunk_lines: DataFrame) -> DataFrame:
    """Header sample cells that are not metadata names; an id in two chunks gives two rows."""
    return chunk_headers(chunk_lines).filter(first_keyword("sample_id").isNull())


def filter_sample_ids(chunk_lines: DataFrame) -> DataFrame:
    """Header cells removed by the metadata-keyword filter, with the keyword that hit."""
    return (chunk_headers(chunk_lines).withColumn("keyword", first_keyword("sample_id"))
            .filter(F.col("keyword").isNotNull()).select("chunk_file", "sample_id", "keyword"))


def chunk_labels(chunk_lines: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Per catalogued sample, its Cancer cell as written; the greatest chunk name wins."""
    cells = scan_matrix_chunks(chunk_lines) if cells is None else cells
    cancer = (cells.filter(F.col("row_key") == "Cancer").groupBy("sample_id")
              .agg(F.max_by("value", "chunk_file").alias("cancer")))
    ids = sample_catalog(chunk_lines).select("sample_id").distinct()
    return ids.join(cancer, "sample_id", "left")


def chunk_sample_counts(chunk_lines: DataFrame) -> DataFrame:
    """Per chunk file: header ids, kept samples, lines, gene lines and whether labels exist."""
    lines = chunk_files(chunk_lines)
    head = lines.filter(F.col("line_no") == 0).select(
        "chunk_file", (F.size("cells") - 1).cast("long").alias("n_header_ids"))
    kept = sample_catalog(chunk_lines).groupBy("chunk_file").agg(F.count(F.lit(1)).alias("n_samples"))
    key = F.element_at("cells", 1)
    body = lines.filter(F.col("line_no") > 0).groupBy("chunk_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((~key.isin(*ATTRIBUTE_ROWS)).cast("long")).alias("n_gene_rows"),
        F.max((key == "Cancer").cast("int")).alias("cancer_rows"))
    return (head.join(kept, "chunk_file", "left").join(body, "chunk_file", "left")
            .select("chunk_file", "n_header_ids",
                    F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_gene_rows", F.lit(0)).cast("long").alias("n_gene_rows"),
                    (F.coalesce("cancer_rows", F.lit(0)) == 1).alias("has_cancer_row")))


def merge_chunk_rows(chunk_lines: DataFrame, cells: DataFrame | None = None,
                     samples: DataFrame | None = None) -> DataFrame:
    """Every row key for every catalogued sample, gaps explicit.

    A sample's cells come from the chunk with the greatest file name among those
    holding it.  Row keys a chunk lacks are found once per chunk (not per sample)
    and then given to that chunk's samples, so only the gaps are generated.
    ``samples`` optionally restricts the result to some sample ids.
    """
    cells = scan_matrix_chunks(chunk_lines) if cells is None else cells
    ids = sample_catalog(chunk_lines).select("sample_id", "chunk_file")
    if samples is not None:
        ids = ids.join(samples.select("sample_id").distinct(), "sample_id", "left_semi")
    home = ids.groupBy("sample_id").agg(F.max("chunk_file").alias("chunk_file"))
    keys = measured(cells.select("row_key").distinct())
    all_keys = value_list(keys, "row_key")
    chunk_keys = cells.select("chunk_file", "row_key").distinct().groupBy("chunk_file").agg(
        F.collect_list("row_key").alias("have"))
    gaps = (home.join(chunk_keys, "chunk_file", "left")
            .select("sample_id", F.explode(F.array_except(
                all_keys, F.coalesce("have", F.array().cast("array<string>")))).alias("row_key"))
            .select("sample_id", "row_key", F.lit(None).cast("string").alias("value"),
                    F.lit(False).alias("present")))
    found = (cells.join(home, ["sample_id", "chunk_file"], "left_semi")
             .select("sample_id", "row_key", "value", F.lit(True).alias("present")))
    return found.unionByName(gaps)


__all__ = ["METADATA_KEYWORDS", "NULL_TOKENS", "chunk_headers", "chunk_labels", "chunk_sample_counts",
           "filter_sample_ids", "merge_chunk_rows", "sample_catalog", "scan_matrix_chunks"]
