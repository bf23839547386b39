"""Spark jobs against independent DuckDB statements of their results, on two table folders."""

from __future__ import annotations

import os

import pytest

from exprspark.plans import chunk_reports as cr
from exprspark.plans import delivery_reports as dr
from exprspark.plans import model_reports as mr
from exprspark.plans import reference_sql as ref

from .conftest import duck_for, duck_rows, rows_of

CASES = [
    (dr.discover_sample_files, ref.SAMPLE_FILE_CATALOG_SQL),
    (dr.first_file_per_sample, ref.FIRST_FILE_PER_SAMPLE_SQL),
    (dr.limit_first_samples, ref.FIRST_SAMPLE_FOLDERS_SQL),
    (dr.parse_expression_lines, ref.PARSED_GENE_ROWS_SQL),
    (dr.required_column_check, ref.REQUIRED_COLUMNS_SQL),
    (dr.file_reject_report, ref.FILE_REJECTS_SQL),
    (dr.gene_axis, ref.GENE_AXES_SQL),
    (dr.gene_order_check, ref.GENE_ORDER_SQL),
    (dr.dedupe_sample_files, ref.ACCEPTED_FILE_DEDUPE_SQL),
    (dr.sample_sheet_clean, ref.CLEAN_SHEET_SQL),
    (dr.sheet_duplicate_ids, ref.SHEET_DUPLICATES_SQL),
    (dr.label_audit, ref.LABEL_AUDIT_SQL),
    (dr.files_without_sheet_row, ref.UNLISTED_FOLDERS_SQL),
    (dr.attach_sample_metadata, ref.SAMPLE_METADATA_SQL),
    (dr.samples_without_data, ref.SHEET_SAMPLES_WITHOUT_DATA_SQL),
    (dr.chunk_assignment, ref.CHUNK_NUMBERS_SQL),
    (dr.chunk_counts, ref.CHUNK_TOTALS_SQL),
    (dr.sample_qc_summary, ref.SAMPLE_QC_SQL),
    (dr.gene_completeness_report, ref.GENE_COMPLETENESS_SQL),
    (mr.stick_breaking_weights, ref.STICK_WEIGHTS_SQL),
    (cr.scan_matrix_chunks, ref.CHUNK_CELLS_SQL),
    (cr.sample_catalog, ref.CHUNK_CATALOG_SQL),
    (cr.filter_sample_ids, ref.CHUNK_KEYWORD_HITS_SQL),
    (cr.chunk_labels, ref.CHUNK_LABELS_SQL),
    (cr.chunk_sample_counts, ref.CHUNK_FILE_COUNTS_SQL),
    (cr.encode_cancer_labels, ref.CHUNK_CLASS_LABELS_SQL),
    (cr.coerce_expression_values, ref.CHUNK_NUMBERS_SQL_CELLS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    got = job(spark, root)
    want = duck_rows(duck_for(root), sql, got.columns)
    assert rows_of(got) == want
