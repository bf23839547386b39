"""Mixing by target weights, and the whole pipeline over a small folder."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from exprspark.llm import mixing


def shared_out(total, weights, most):
    """Budgets by weight, what a full child can't take going to the others again and again."""
    given, open_ = dict.fromkeys(weights, 0.0), set(weights)
    while open_:
        level = (total - sum(given[c] for c in weights if c not in open_)) / sum(weights[c] for c in open_)
        full = {c for c in open_ if most[c] <= level * weights[c]}
        if not full:
            return given | {c: level * weights[c] for c in open_}
        given |= {c: most[c] for c in full}
        open_ -= full
    return given


def test_shortages_go_to_siblings_first(spark):
    rng = random.Random(3)
    leaves = [(f"d{d}", lang, f"s{s}", rng.choice([0, 5, 100, 4000])) for d in range(3) for lang in ("en", "de", "xx") for s in range(3)]
    total = 1.5 * sum(x[3] for x in leaves)
    frame = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    got = {(r.domain, r.lang, r.source): r.budget for r in mixing.leaf_budgets(frame, total, max_epochs=2).collect()}

    def tokens(*path):
        return float(sum(x[3] for x in leaves if x[:len(path)] == path))

    want = dict.fromkeys(got, 0.0)
    domains = {d: tokens(d) for d in {x[0] for x in leaves} if tokens(d)}
    for d, a in shared_out(total, {d: t**0.7 for d, t in domains.items()}, {d: 2 * t for d, t in domains.items()}).items():
        langs = {x: tokens(d, x) for x in ("en", "de", "xx") if tokens(d, x)}
        share = {x: mixing.TARGETS["lang"].get(x, mixing.UNLISTED) for x in langs}
        for lang, b in shared_out(a, share, {x: 2 * t for x, t in langs.items()}).items():
            own = {s: tokens(d, lang, s) for s in ("s0", "s1", "s2") if tokens(d, lang, s)}
            for s, c in shared_out(b, {s: t**0.7 for s, t in own.items()}, {s: 2 * t for s, t in own.items()}).items():
                want[d, lang, s] = c
    assert got == pytest.approx(want)


def test_each_leaf_takes_a_prefix_of_its_last_epoch(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7), ["en", "de", None][i % 3], f"src{i % 4}" if i % 5 else None, 0)
                                  for i in range(600)], "doc_id long, text string, lang string, source string, n_chars long")
    counted = mixing.count_documents(docs)
    plan = mixing.mixing_plan(counted, total=1500.0)
    rows = (counted.join(plan.drop("tokens"), mixing.LEVELS).withColumn("times", mixing.times_used())
            .withColumn("turn", mixing.turn(F.col("epochs"), F.col("doc_id"))).collect())
    assert len(rows) == 600
    for leaf in plan.collect():
        own = sorted((r for r in rows if (r.domain, r.lang, r.source) == (leaf.domain, leaf.lang, leaf.source)), key=lambda r: r.turn)
        used = sum(r.times * r.tokens for r in own)
        assert leaf.budget - 1 <= used < leaf.budget + 7  # the document in which the budget ends is whole
        assert [r.times for r in own] == sorted((r.times for r in own), reverse=True)
    mixed = mixing.mix(docs.withColumns({"domain": F.lit(1), "epochs": F.lit(2)}))
    assert mixed.select("doc_id").distinct().count() == 600 and mixed.columns[-2:] == ["domain", "epochs"]
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixing_reaches_the_target_weights(spark):
    rows = [(i, "w " * 10, "en" if i < 40 else "de", "src0", 20) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    used = {r.lang: r["count"] * 10 for r in mixing.mix(docs).groupBy("lang").count().collect()}
    assert used == {"en": 1500, "de": 600}
    plan = mixing.mixing_plan(mixing.count_documents(docs), min_epochs=1)
    shares = {r.lang: (r.target, r.reached) for r in mixing.shares_reached(plan).collect()}
    assert shares["en"] == pytest.approx((5 / 7, 5 / 7)) and shares["de"] == pytest.approx((2 / 7, 2 / 7))
    # With two epochs at most, English ends at 800 tokens and German stays whole.
    plan = mixing.mixing_plan(mixing.count_documents(docs), min_epochs=1, max_epochs=2)
    assert {r.lang: r.budget for r in plan.collect()} == pytest.approx({"en": 800, "de": 600})


def test_pipeline_over_a_small_folder(spark, docs_of, tmp_path):
    rng = random.Random(5)
    clean = [" ".join("".join(rng.choice("aeilnrst") for _ in range(6)) for _ in range(80)) for _ in range(60)]
    # The insult and the password are made up for the test.
    texts = [f"{t} you worthless clown" if i % 4 == 0 else t for i, t in enumerate(clean)]
    texts += [clean[1] + " again", clean[2] + " password=abcdefgh99", None, ""]
    docs = docs_of(texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.select("doc_id", F.lit(1).alias("quality"), F.col("text").contains("clown").cast("int").alias("toxic")).write.parquet(
        str(tmp_path / "labels.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in out.collect()}
    assert kept == {i for i, t in enumerate(texts[:60], 1) if "clown" not in t} | {63, 64}
    assert out.where("not exact").count() == 0
    (tmp_path / "none").mkdir()
    for name in ("documents", "labels"):
        spark.read.parquet(str(tmp_path / f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
