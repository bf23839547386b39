"""Exact, seeded, stratified splits.

``sampleBy`` only approximates class shares, so splits here use quotas: from N
labelled samples hold out H = ceil(f N); class c holds out floor(n_c H / N), and
the places left over go one each to the largest remainders n_c H mod N (ties by
label in byte order).  Members are ranked inside their class by
``md5(seed:sample_id)``, which makes membership depend only on the seed and the
ids, never on row order or partitioning.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exprspark.operators.ordering import rank_within

# Fraction of labelled samples held out, then the share of the holdout that is test.
HOLDOUT_FRACTION = 0.3
TEST_SHARE = 0.5
SEED = 42


class SplitError(ValueError):
    """A class is too small to be split in strict mode."""


def _ceil_frac(n, frac: Fraction):
    """ceil(n * frac) in exact integer arithmetic on a Column."""
    p, q = frac.numerator, frac.denominator
    return F.floor((n * F.lit(p) + F.lit(q - 1)) / F.lit(q)).cast("long")


def _largest_remainder(classes: DataFrame, size_col: str, total_col: str, part_col: str, out: str) -> DataFrame:
    """Allocate ``part`` places over classes of ``size`` out of ``total`` by largest remainder.

    ``classes`` has one row per class, so the unpartitioned window below sees one
    row per label, never per sample.
    """
    prod = F.col(size_col) * F.col(part_col)
    c = (classes.withColumn("_base", F.when(F.col(total_col) > 0, F.floor(prod / F.col(total_col))).otherwise(0).cast("long"))
         .withColumn("_rem", F.when(F.col(total_col) > 0, prod % F.col(total_col)).otherwise(0)))
    everything = Window.partitionBy(F.lit(0))
    order = Window.orderBy(F.desc("_rem"), F.asc("cancer"))
    c = (c.withColumn("_left", F.col(part_col) - F.sum("_base").over(everything))
         .withColumn("_order", F.row_number().over(order)))
    return (c.withColumn(out, (F.col("_base") + (F.col("_order") <= F.col("_left")).cast("long")).cast("long"))
            .drop("_base", "_rem", "_left", "_order"))


def _ranked(labelled: DataFrame, seed: int) -> DataFrame:
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("sample_id")))
    return rank_within(labelled.withColumn("_h", h).withColumn("_b", F.substring("_h", 1, 4)),
                       ["cancer"], ["_h", "sample_id"], "_rank", "_b").drop("_h", "_b")


def _class_sizes(labelled: DataFrame, fraction: float) -> DataFrame:
    counts = labelled.groupBy("cancer").agg(F.count(F.lit(1)).alias("n_c"))
    total = Window.partitionBy(F.lit(0))
    counts = counts.withColumn("n_all", F.sum("n_c").over(total))
    return counts.withColumn("h_all", _ceil_frac(F.col("n_all"), Fraction(str(fraction))))


def stratified_quotas(labels: DataFrame, fraction: float = HOLDOUT_FRACTION,
                      test_share: float = TEST_SHARE) -> DataFrame:
    """Per class: size, holdout and test counts of the two-step quota rule."""
    labelled = labels.filter(F.col("cancer").isNotNull())
    c = _largest_remainder(_class_sizes(labelled, fraction), "n_c", "n_all", "h_all", "h_c")
    c = c.withColumn("t_all", _ceil_frac(F.col("h_all"), Fraction(str(test_share))))
    return _largest_remainder(c, "h_c", "h_all", "t_all", "t_c")


def _check_strict(quotas: DataFrame) -> None:
    tiny = quotas.filter(F.col("n_c") == 1)
    if total := tiny.count():
        first = [r.cancer for r in tiny.select("cancer").orderBy("cancer").limit(5).collect()]
        raise SplitError(f"{total} class(es) with a single sample cannot be split, first {first}")


def stratified_split(labels: DataFrame, seed: int = SEED, fraction: float = HOLDOUT_FRACTION,
                     test_share: float = TEST_SHARE, strict: bool = False) -> DataFrame:
    """Train / val / test split of ``labels(sample_id, cancer)``; NULL labels get a NULL split."""
    labels = labels.select("sample_id", "cancer").distinct()
    quotas = stratified_quotas(labels, fraction, test_share)
    if strict:
        _check_strict(quotas)
    labelled = labels.filter(F.col("cancer").isNotNull())
    ranked = _ranked(labelled, seed).join(
        F.broadcast(quotas.select("cancer", "h_c", "t_c")), "cancer")  # one row per label
    split = (F.when(F.col("_rank") <= F.col("t_c"), F.lit("test"))
             .when(F.col("_rank") <= F.col("h_c"), F.lit("val")).otherwise(F.lit("train")))
    done = ranked.select("sample_id", "cancer", split.alias("split"))
    unlabelled = labels.filter(F.col("cancer").isNull()).select(
        "sample_id", "cancer", F.lit(None).cast("string").alias("split"))
    return done.unionByName(unlabelled)


def stratified_holdout(labels: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED) -> DataFrame:
    """Two-way seeded holdout keeping each label's share exactly; NULL labels get NULL."""
    if not 0 < fraction < 1:
        raise ValueError("fraction must lie strictly between 0 and 1")
    labels = labels.select("sample_id", "cancer").distinct()
    labelled = labels.filter(F.col("cancer").isNotNull())
    quotas = _largest_remainder(_class_sizes(labelled, fraction), "n_c", "n_all", "h_all", "h_c")
    ranked = _ranked(labelled, seed).join(F.broadcast(quotas.select("cancer", "h_c")), "cancer")
    side = F.when(F.col("_rank") <= F.col("h_c"), F.lit("holdout")).otherwise(F.lit("keep"))
    done = ranked.select("sample_id", "cancer", side.alias("side"))
    return done.unionByName(labels.filter(F.col("cancer").isNull()).select(
        "sample_id", "cancer", F.lit(None).cast("string").alias("side")))
