"""End-to-end jobs over small invented tables, against results worked out by hand."""

from __future__ import annotations

import math
import os

import pytest

from exprspark.functions.labels import ATTRIBUTE_ROWS
from exprspark.plans import delivery_reports, model_reports
from exprspark.sources.tables import CHUNK_LINES, MODEL_COMPONENTS, MODEL_PCA

from .conftest import rows_of
from .delivery_fixture import files, tables

SAMPLES = ["s 12+x", "s01", "s02", "s03", "s04", "s05", "s07"]


@pytest.fixture(scope="module")
def cohort(spark, tmp_path_factory):
    """The invented delivery, a chunk of 20 alike samples and a model of two components."""
    root = str(tmp_path_factory.mktemp("cohort"))
    index, lines, sheet = tables(spark)
    ids = [f"a{i:02d}" for i in range(20)]
    chunk = [["", *ids], *[[a] + ["AML" if a == "Cancer" else "x"] * 20 for a in ATTRIBUTE_ROWS],
             ["G1", *["2"] * 20], ["G2", *["NA"] * 20]]
    found = {
        "file_index": index, "file_lines": lines, "sample_sheet": sheet,
        "chunk_lines": spark.createDataFrame([("chunk_1.csv", i, ",".join(x)) for i, x in enumerate(chunk)], CHUNK_LINES),
        "model_pca": spark.createDataFrame(
            [("G1.1", 1.5, [1.0, 0.0]), ("G2.7", 0.0, [0.0, 1.0]), ("G3.2", 20.25, [0.0, 0.0])], MODEL_PCA),
        "model_components": spark.createDataFrame([(0, 2.0, 2.0, [0.0, 0.0]), (1, 2.0, 2.0, [1.0, 1.0])], MODEL_COMPONENTS),
    }
    for name, df in found.items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_matrix_of_a_delivery(spark, cohort):
    shape = delivery_reports.approx_matrix_shape(spark, cohort).first()
    assert tuple(shape) == (10, 3, 33)
    got = {r.gene_id: (r.n_present, r.tpm) for r in delivery_reports.pivot_gene_matrix(spark, cohort).collect()}
    assert got["G1.1"] == (7, ["1.5"] * 6 + ["2.5"])
    assert got["G3.2"] == (6, ["20.25"] * 4 + [None, "20.25", "21.25"])


def test_scores_of_a_saved_model(spark, cohort, tmp_path):
    points = {r.sample_id: (r.pcs, r.n_filled) for r in model_reports.pca_project(spark, cohort).collect()}
    assert points == {s: ([1.0, 1.0] if s == "s07" else [0.0, 0.0], int(s == "s04")) for s in SAMPLES}
    density = {r.k: r.log_density for r in model_reports.component_log_density(spark, cohort).collect() if r.sample_id == "s07"}
    peak = -math.log(2 * math.pi * 0.01)
    assert density == {0: pytest.approx(peak - 100), 1: pytest.approx(peak)}
    scored = {r.sample_id: (r.cancer, r.cluster, r.n_filled)
              for r in model_reports.classify_new_samples(spark, cohort, str(tmp_path / "scores")).collect()}
    assert scored["s07"] == (None, 1, 0) and scored["s04"] == ("aml", 0, 1) and len(scored) == 7
    shares = {(r.cluster, r.cancer): (r.n_samples, r.share) for r in model_reports.cluster_label_contingency(spark, cohort).collect()}
    assert shares == {(1, None): (1, 1.0), (0, None): (2, pytest.approx(1 / 3)),
                      **{(0, c): (1, pytest.approx(1 / 6)) for c in ("AML", "ALL", "Normal", "aml")}}
    assert rows_of(model_reports.model_roundtrip(spark, cohort, str(tmp_path / "model"))) == [
        (0, 2.0, 2.0, (0.0, 0.0)), (1, 2.0, 2.0, (1.0, 1.0))]


def test_file_and_sample_lists_of_a_delivery(spark, cohort):
    catalogue = {r.path: (r.sample_id, r.depth, r.files_in_sample) for r in delivery_reports.discover_sample_files(spark, cohort).collect()}
    assert len(catalogue) == 12 and "s09/notes.txt" not in catalogue
    assert catalogue["s07/b.tsv"] == ("s07", 1, 2) and catalogue["z/s 12+x/a.tsv"] == ("s 12+x", 2, 1)
    first = {r.sample_id: (r.path, r.n_files) for r in delivery_reports.first_file_per_sample(spark, cohort).collect()}
    assert len(first) == 11 and first["s07"] == ("s07/a.tsv", 2)
    assert rows_of(delivery_reports.limit_first_samples(spark, cohort, 3)) == [("s 12+x", 1), ("s01", 2), ("s02", 3)]
    missing = {r.path: (r.missing, r.has_measure, r.strict_ok) for r in delivery_reports.required_column_check(spark, cohort).collect()}
    assert missing["s01/a.tsv"] == ([], True, True) and missing["s05/a.tsv"] == (["gene_name"], True, False)
    assert missing["s06/a.tsv"] == (["tpm_unstranded"], False, False) and len(missing["s08/a.tsv"][0]) == 3
    kept = {r.path: (r.kept, r.n_accepted) for r in delivery_reports.dedupe_sample_files(spark, cohort).collect()}
    assert len(kept) == 8 and kept["s07/a.tsv"] == (False, 2) and kept["s07/b.tsv"] == (True, 2)


def test_sheet_and_quality_reports_of_a_delivery(spark, cohort):
    unlisted = {r.sample_id: (r.n_files, r.first_seen.day) for r in delivery_reports.files_without_sheet_row(spark, cohort).collect()}
    assert unlisted == {"s05": (1, 9), "s06": (1, 10), "s07": (2, 11), "s10": (1, 15), "s11": (1, 16), "s 12+x": (1, 17)}
    attached = {r.sample_id: r for r in delivery_reports.attach_sample_metadata(spark, cohort).collect()}
    assert set(attached) == set(SAMPLES) and attached["s02"].specimen_type == "Blood, whole" and attached["s07"].cancer is None
    assert rows_of(delivery_reports.chunk_counts(spark, cohort)) == [(1, 7, 8, "s 12+x", "s07")]
    quality = {r.sample_id: tuple(r)[1:] for r in delivery_reports.sample_qc_summary(spark, cohort).collect()}
    assert quality["s04"] == ("aml", 2, 1, 0, 1, 1.5) and quality["s07"] == (None, 3, 0, 0, 0, 24.75)
    complete = {r.gene_id: tuple(r)[2:] for r in delivery_reports.gene_completeness_report(spark, cohort).collect()}
    assert complete == {"G1.1": (7, 0, 0, True), "G2.7": (7, 0, 0, True), "G3.2": (6, 0, 1, False)}
    labels = {r.cancer: r.class_id for r in delivery_reports.label_audit(spark, cohort).collect()}
    assert labels == {"AML": 0, "ALL": 1, "Normal": 2, "aml": None}
