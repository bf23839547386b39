"""Annotated wide chunks read back into long cells, catalogued and merged."""

from __future__ import annotations

import pytest

from exprspark.operators import chunks as ch
from exprspark.sources.tables import CHUNK_LINES

CHUNK_1 = [
    ",s01,s02",
    "Tissue Type,Tumor,Tumor",
    "Tumor Descriptor,Primary,Recurrence",
    'Specimen Type,Marrow,"Blood, whole"',
    "Preservation Method,Frozen,Fresh",
    "Cancer,AML,ALL",
    "G1.1,1.5,1.5",
    "G2.7,0.0,NA",
    "G3.2,20.25,20.25",
]
CHUNK_2 = [",s03,Cancer_9", "Tissue Type,Normal,Tumor", "Tumor Descriptor,,", "Specimen Type,Blood,Blood",
           "Preservation Method,Frozen,Frozen", "Cancer,Normal,AML", "G1.1,2,3", "G2.7,1,bad"]
CHUNK_3 = [",s04", "Tissue Type,Tumor", "Tumor Descriptor,Primary", "Specimen Type,Marrow",
           "Preservation Method,Frozen", "G1.1,4", "G2.7,5", "G3.2,6"]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, i, x) for name, ls in [("chunk_1.csv", CHUNK_1), ("chunk_2.csv", CHUNK_2),
                                          ("chunk_3.csv", CHUNK_3), ("other.csv", CHUNK_1)]
            for i, x in enumerate(ls)]
    return spark.createDataFrame(rows, CHUNK_LINES)


def test_scan_gives_one_cell_per_line_and_sample(lines):
    cells = ch.scan_matrix_chunks(lines)
    one = cells.filter("chunk_file = 'chunk_1.csv'").collect()
    assert len(one) == 16
    got = {(r.sample_id, r.row_key): r.value for r in one}
    assert got[("s02", "Specimen Type")] == "Blood, whole"
    assert got[("s02", "G2.7")] is None
    assert cells.filter("chunk_file = 'other.csv'").count() == 0


def test_catalog_filter_and_labels(lines):
    assert {r.sample_id for r in ch.sample_catalog(lines).collect()} == {"s01", "s02", "s03", "s04"}
    assert [(r.sample_id, r.keyword) for r in ch.filter_sample_ids(lines).collect()] == [("Cancer_9", "cancer")]
    labels = {r.sample_id: r.cancer for r in ch.chunk_labels(lines).collect()}
    assert labels == {"s01": "AML", "s02": "ALL", "s03": "Normal", "s04": None}


def test_chunk_file_counts(lines):
    got = {r.chunk_file: (r.n_header_ids, r.n_samples, r.n_rows, r.n_gene_rows, r.has_cancer_row)
           for r in ch.chunk_sample_counts(lines).collect()}
    assert got == {"chunk_1.csv": (2, 2, 8, 3, True), "chunk_2.csv": (2, 1, 7, 2, True),
                   "chunk_3.csv": (1, 1, 7, 3, False)}
