"""Exact stratified splits: quota sizes, reproducibility and independence of layout."""

from __future__ import annotations

import pytest

from exprspark.operators.split import SplitError, stratified_holdout, stratified_split


def _labels(spark, sizes):
    rows = [(f"{c}{i:03d}", c) for c, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "sample_id string, cancer string")


def _counts(df):
    out = {}
    for r in df.groupBy("cancer", "split").count().collect():
        out.setdefault(r.cancer, {})[r.split] = r["count"]
    return {c: (v.get("train", 0), v.get("val", 0), v.get("test", 0)) for c, v in out.items()}


@pytest.mark.parametrize("sizes,want", [
    ({"AML": 100, "ALL": 60, "Normal": 40}, {"AML": (70, 15, 15), "ALL": (42, 9, 9), "Normal": (28, 6, 6)}),
    ({"AML": 11, "ALL": 7, "Normal": 5}, {"AML": (8, 1, 2), "ALL": (5, 1, 1), "Normal": (3, 1, 1)}),
    ({"AML": 10, "ALL": 10, "Normal": 10}, {"AML": (7, 1, 2), "ALL": (7, 1, 2), "Normal": (7, 2, 1)}),
    ({"AML": 12, "ALL": 7, "Normal": 1}, {"AML": (8, 2, 2), "ALL": (5, 1, 1), "Normal": (1, 0, 0)}),
])
def test_quota_sizes(spark, sizes, want):
    assert _counts(stratified_split(_labels(spark, sizes))) == want


def test_strict_mode_rejects_single_sample_class(spark):
    with pytest.raises(SplitError):
        stratified_split(_labels(spark, {"AML": 12, "ALL": 7, "Normal": 1}), strict=True)


def test_membership_fixed_by_seed_not_layout(spark):
    labels = _labels(spark, {"AML": 40, "ALL": 25, "Normal": 9})
    a = {r.sample_id: r.split for r in stratified_split(labels).collect()}
    shuffled = labels.orderBy("cancer", "sample_id", ascending=False).repartition(7)
    b = {r.sample_id: r.split for r in stratified_split(shuffled).collect()}
    assert a == b
    c = {r.sample_id: r.split for r in stratified_split(labels, seed=7).collect()}
    assert a != c


def test_null_labels_and_holdout(spark):
    labels = _labels(spark, {"AML": 10, "ALL": 10}).unionByName(
        spark.createDataFrame([("x1", None)], "sample_id string, cancer string"))
    split = {r.sample_id: r.split for r in stratified_split(labels).collect()}
    assert split["x1"] is None
    side = stratified_holdout(labels, 0.3)
    got = {(r.cancer, r.side): r["count"] for r in side.groupBy("cancer", "side").count().collect()}
    assert got[("AML", "holdout")] + got[("ALL", "holdout")] == 6
    assert got[(None, None)] == 1
