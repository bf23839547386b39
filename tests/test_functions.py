"""Column functions: numeric cleaning, CSV cells, labels and the keyword filter."""

from __future__ import annotations

import math

from exprspark.functions import class_id, csv_cell, first_keyword, parse_number, split_csv_line, to_feature, trimmed_class_id


def test_numeric_cleaning_table(spark):
    cases = {
        "1.5": 1.5, " 1.5 ": 1.5, "\t7.25\t": 7.25, "0": 0.0, "-2": -2.0, "1e3": 1000.0, "1E3": 1000.0,
        "": None, "NA": None, "NaN": None, "abc": None, "1d": None, "0x1p3": None, "1_000": None,
        "1,5": None, "inf": None, "Infinity": None, "1e40": None, "1.5\r": None, "1.5\n": None, "1.5\u2028": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: (r.n, r.f) for r in df.select("v", parse_number("v").alias("n"),
                                                to_feature(parse_number("v")).alias("f")).collect()}
    for text, want in cases.items():
        n, f = got[text]
        assert n == want, text
        if want is not None:
            assert math.isclose(f, want, rel_tol=1e-6)


def test_csv_split_and_quote_round_trip(spark):
    cells = ["", "a", "Blood, whole", 'say "hi"', " padded ", None, "x\r\ny"]
    df = spark.createDataFrame([(cells,)], "c array<string>")
    from pyspark.sql import functions as F
    line = df.select(F.array_join(F.transform("c", csv_cell), ",").alias("line"))
    back = line.select(split_csv_line("line").alias("cells")).first().cells
    assert back == ["", "a", "Blood, whole", 'say "hi"', " padded ", "", "x\r\ny"]


def test_split_keeps_empty_cells(spark):
    df = spark.createDataFrame([(",a,,b,",), ("",), ('"q,1",2',)], "line string")
    got = [r.c for r in df.select(split_csv_line("line").alias("c")).collect()]
    assert got == [["", "a", "", "b", ""], [""], ["q,1", "2"]]


def test_labels_and_keywords(spark):
    df = spark.createDataFrame([("AML",), ("ALL",), ("Normal",), ("aml",), (" AML ",), (None,), ("CML",)], "c string")
    rows = df.select("c", class_id("c").alias("a"), trimmed_class_id("c").alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [(0, 0), (1, 1), (2, 2), (None, 0), (None, 0), (None, None), (None, None)]
    kw = spark.createDataFrame([("Cancer_9",), ("cancer_x",), ("Gene_ID",), ("s01",), ("Tissue Type",)], "s string")
    assert [r.k for r in kw.select(first_keyword("s").alias("k")).collect()] == [
        "cancer", "cancer", "gene_id", None, "tissue type"]


def test_cells_of_any_length_are_split(spark):
    long = "x" * 1_000_000
    rows = [(f'a,"{long}",b',), (f'"stray,{long},c',), (f'"{long[:500_000]}""{long[:499_000]}",d',)]
    got = [r.c for r in spark.createDataFrame(rows, "line string").select(split_csv_line("line").alias("c")).collect()]
    assert got == [["a", long, "b"], ['"stray', long, "c"], [f'{long[:500_000]}"{long[:499_000]}', "d"]]
