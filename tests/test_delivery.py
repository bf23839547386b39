"""Parsing and validation of per-sample files, on an invented delivery."""

from __future__ import annotations

import pytest

from exprspark.operators import delivery as dl
from exprspark.operators import ingest as ig
from exprspark.operators import sheet as sh
from exprspark.sources.tables import FILE_INDEX, FILE_LINES

from .delivery_fixture import tables


@pytest.fixture(scope="module")
def delivery(spark):
    index, lines, sheet = tables(spark)
    return dl.Delivery(index, lines), sheet


def test_reasons_default_and_strict(delivery):
    d, _ = delivery
    default = {r.path: r.reason for r in d.rejects(False).collect()}
    assert default == {"s06/a.tsv": "missing_columns", "s08/a.tsv": "no_data",
                       "s10/a.tsv": "malformed", "s11/a.tsv": "duplicate_gene"}
    strict = {r.path: r.reason for r in d.rejects(True).collect()}
    assert strict == {**default, "s03/a.tsv": "gene_order", "s04/a.tsv": "gene_order",
                      "s05/a.tsv": "missing_columns"}


def test_columns_resolved_by_name_and_crlf_removed(delivery):
    d, _ = delivery
    rows = {(r.path, r.gene_id): r.tpm for r in d.gene_rows.collect()}
    assert rows[("s02/a.tsv", "G3.2")] == "20.25"
    assert rows[("z/s 12+x/a.tsv", "G1.1")] == "1.5"
    # the repeated physical line counts once
    assert sum(1 for p, _ in rows if p == "s01/a.tsv") == 3


def test_axis_and_order_check(delivery):
    d, _ = delivery
    axis = [(r.gene_pos, r.gene_id, r.source_path) for r in d.axis(True).orderBy("gene_pos").collect()]
    assert axis == [(0, "G1.1", "s01/a.tsv"), (1, "G2.7", "s01/a.tsv"), (2, "G3.2", "s01/a.tsv")]
    chk = {r.path: (r.n_rows, r.n_matching, r.same_order, r.first_mismatch) for r in d.order_check().collect()}
    assert chk["s03/a.tsv"] == (3, 1, False, 0)
    assert chk["s04/a.tsv"] == (2, 2, False, 2)
    assert chk["s01/a.tsv"] == (3, 3, True, None)


def test_ingest_keeps_last_file_and_annotates(delivery):
    d, sheet = delivery
    ing = ig.Ingest(d, sh.sample_sheet_clean(sheet))
    cells = {(r.sample_id, r.row_key): r.value for r in ing.cells().collect()}
    assert cells[("s07", "G1.1")] == "2.5"  # b.tsv wins over a.tsv
    assert cells[("s05", "Cancer")] is None  # unlisted sample keeps NULL attributes
    assert cells[("s02", "Specimen Type")] == "Blood, whole"
    assert ("s04", "G3.2") not in cells
    samples = {r.sample_id for r in ing.chunks.collect()}
    assert samples == {"s01", "s02", "s03", "s04", "s05", "s07", "s 12+x"}
    wo = {r.sample_id: r.cause for r in ig.samples_without_data(d, ing, ing.sheet).collect()}
    assert wo == {"s08": "no_data"}


def test_chunk_numbering(spark):
    samples = spark.createDataFrame([(f"s{i}",) for i in range(5)], "sample_id string")
    got = {r.sample_id: r.chunk_id for r in ig.chunk_assignment(samples, size=2).collect()}
    assert sorted(got.values()) == [1, 1, 2, 2, 3]
    assert got["s4"] == 3


def test_sheet_conflict_raises(spark):
    _, _, sheet = tables(spark)
    bad = sheet.unionByName(spark.createDataFrame(
        [("s01", "a.tsv", "c1", "P", "Tumor", "Primary", "Marrow", "Frozen", "ALL")], sheet.schema))
    with pytest.raises(sh.SheetConflictError, match="s01"):
        sh.sample_sheet_clean(bad)
    dup = {r.file_id: (r.n_rows, r.conflicting) for r in sh.sheet_duplicate_ids(bad).collect()}
    assert dup == {"s01": (2, True), "s08": (2, False)}


def long_delivery(spark, blank=None, again=None):
    """One invented file of 300 gene rows, its lines spread over four partitions, some delivered twice."""
    index, _, _ = tables(spark)
    text = ["", "gene_id\tgene_name\ttpm_unstranded", "", "", "", ""] + [f"G{i}\tn\t{i}" for i in range(300)]
    if blank:
        text.insert(blank, "")
    if again:
        text[again] = text[6]
    lines = [("s01", "a.tsv", i, x) for i, x in enumerate(text)]
    copies = [lines[i] for i in (1, 70, 71, 71, 299)]
    return dl.Delivery(index.where("folder = 's01'"), spark.createDataFrame(lines + copies, FILE_LINES).repartition(4))


def test_lines_without_copies_stay_where_they_were_read(spark):
    index, _, _ = tables(spark)
    header = spark.createDataFrame([("s01", "a.tsv", 1, "gene_id\tgene_name\ttpm_unstranded")], FILE_LINES)
    # Each line names the partition that it is in.
    body = (spark.range(6, 306).selectExpr("'s01' as folder", "'a.tsv' as file_name", "int(id) as line_no").repartition(4, "line_no")
            .selectExpr("folder", "file_name", "line_no", "concat('G', line_no, '\tn\t', pmod(hash(line_no), 4)) as line"))
    rows = dl.Delivery(index.where("folder = 's01'"), header.unionByName(body)).gene_rows
    assert rows.selectExpr("tpm", "spark_partition_id() as p").distinct().groupBy("tpm").count().where("count > 1").isEmpty()


@pytest.mark.parametrize("blank", [None, 100])
def test_copies_and_blank_lines_do_not_move_a_gene(spark, blank):
    d = long_delivery(spark, blank)
    assert d.gene_rows.count() == 300
    assert sorted((r.pos, r.gene_id) for r in d.positioned_rows.collect()) == [(i, f"G{i}") for i in range(300)]
    assert [(r.n_rows, r.n_matching, r.same_order) for r in d.order_check().collect()] == [(300, 300, True)]


def test_a_gene_far_from_its_repetition_is_found(spark):
    assert [r.reason for r in long_delivery(spark, again=290).rejects(False).collect()] == ["duplicate_gene"]


def test_lines_stay_in_place_however_small_joins_must_be(spark):
    """Facts about files reach the lines by broadcast also when Spark itself would shuffle both sides."""
    index, lines, _ = tables(spark)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        d = dl.Delivery(index, lines, persist=False)
        rows = d.rows_of(d.files.select("path"))
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)


def test_a_repeated_gene_that_no_other_file_has_is_found(spark):
    head = ["", "gene_id\tgene_name\ttpm_unstranded", "", "", "", "", "G1\tn\t1", "G2\tn\t2"]
    files = {f"s{i:02d}": head + (["own\tn\t3"] * 2 if i == 7 else [f"own{i}\tn\t3"]) for i in range(3 * dl.SHARED_GENE)}
    index = spark.createDataFrame([(f, "a.tsv", 1, None) for f in files], FILE_INDEX)
    lines = spark.createDataFrame([(f, "a.tsv", i, x) for f, text in files.items() for i, x in enumerate(text)], FILE_LINES)
    assert [(r.path, r.reason) for r in dl.Delivery(index, lines).rejects(False).collect()] == [("s07/a.tsv", "duplicate_gene")]
