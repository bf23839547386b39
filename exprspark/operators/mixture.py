"""Stick-breaking Gaussian mixture: weights, scoring, objective and variational fit.

The model has concentration alpha ~ Gamma(1, 1), stick fractions
beta_k ~ Beta(1, alpha), means mu_k ~ N(0, I) and observations
x ~ N(mu_k, sigma^2 I) with sigma = 0.1 by default.  Scoring a saved model is
NumPy over Arrow batches against the broadcast K x D means (model-sized,
never a join partner), then Spark SQL over the per-sample score arrays.  Fitting is coordinate-ascent variational
inference (Blei and Jordan, 2006): each iteration broadcasts the K x D state,
computes responsibilities and sufficient statistics on the executors with NumPy
over Arrow batches, sums them with one aggregate, and updates the state on the
driver.  The state is model-sized whatever the number of samples.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Observation noise and number of mixture components.
SIGMA = 0.1
N_CLUSTERS = 200
MAX_ITER = 200
TOLERANCE = 1e-6

# Rows per partition of the cached points during the fit.
ROWS_PER_PARTITION = 100_000


def stick_breaking_weights(components: DataFrame) -> DataFrame:
    """Per component: beta = a / (a + b), the inclusive and the standard weights.

    ``inclusive`` multiplies a stick by the remainders up to and including its
    own, then normalises; ``standard`` uses the remainders before it and gives
    the last component what is left, so it sums to 1 as is.  Products are sums
    of logarithms over a window on the K component rows.
    """
    # The remainder comes from b itself, because a fraction close to 1 rounds to 1.
    both = F.col("a") + F.col("b")
    c = components.select("k", (F.col("a") / both).alias("beta"), (F.log("b") - F.log(both)).alias("_rest"))
    by_k = Window.orderBy("k")
    upto = by_k.rowsBetween(Window.unboundedPreceding, 0)
    before = by_k.rowsBetween(Window.unboundedPreceding, -1)
    log_rest = F.col("_rest")
    c = (c.withColumn("_incl", F.col("beta") * F.exp(F.sum(log_rest).over(upto)))
         .withColumn("_prior", F.exp(F.coalesce(F.sum(log_rest).over(before), F.lit(0.0))))
         .withColumn("_last", F.col("k") == F.max("k").over(Window.partitionBy(F.lit(0)))))
    total = F.sum("_incl").over(Window.partitionBy(F.lit(0)))
    return c.select("k", "beta", (F.col("_incl") / total).alias("weight_inclusive"),
                    F.when(F.col("_last"), F.col("_prior"))
                    .otherwise(F.col("beta") * F.col("_prior")).alias("weight_standard"))


def load_components(components: DataFrame) -> Broadcast:
    """The K components ordered by k, sent to the executors: ids, ln standard weights and the K x D means.

    Scoring functions take the result in place of the table, so that a stream loads its model once.
    """
    w = stick_breaking_weights(components).join(components.select("k", "mean"), "k").orderBy("k").collect()
    ks = np.asarray([int(r.k) for r in w], dtype=np.int32)
    lnw = np.asarray([math.log(r.weight_standard) if r.weight_standard > 0 else -1e300 for r in w], dtype=float)
    means = np.asarray([r.mean for r in w], dtype=float).reshape(len(w), -1)
    return components.sparkSession.sparkContext.broadcast((ks, lnw, means))


def _scores(points: DataFrame, components: DataFrame | Broadcast, sigma: float) -> DataFrame:
    """Per sample the array of (k, log_density, score) over all components.

    The K x D means are broadcast once and every Arrow batch of samples is
    scored with NumPy, one component at a time, so the plan stays small however
    many components and dimensions the model has.
    """
    bc = components if isinstance(components, Broadcast) else load_components(components)
    log_norm = math.log(2 * math.pi * sigma ** 2)

    def score(batches):
        ks, lnw, means = bc.value
        for b in batches:
            ids = b["sample_id"]
            if not len(b):
                yield pd.DataFrame({"sample_id": ids, "k": [], "log_density": [], "score": []})
                continue
            x = np.vstack(b["pcs"].to_numpy()).astype(float)
            ld = np.empty((len(x), len(ks)))
            for j in range(len(ks)):
                diff = x - means[j]
                ld[:, j] = -(x.shape[1] / 2) * log_norm - (diff * diff).sum(1) / (2 * sigma ** 2)
            sc = ld + lnw[None, :]
            yield pd.DataFrame({"sample_id": ids, "k": [ks] * len(x),
                                "log_density": list(ld), "score": list(sc)})

    scored = points.select("sample_id", F.col("pcs").cast("array<double>").alias("pcs")).mapInPandas(
        score, "sample_id string, k array<int>, log_density array<double>, score array<double>")
    return scored.select("sample_id", F.arrays_zip("k", "log_density", "score").alias("comp"))


def component_log_density(points: DataFrame, components: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """One row per sample and component: Gaussian log density and weighted score."""
    return (_scores(points, components, sigma).select("sample_id", F.explode("comp").alias("c"))
            .select("sample_id", F.col("c.k").alias("k"), F.col("c.log_density").alias("log_density"),
                    F.col("c.score").alias("score")))


def _with_loglik(points: DataFrame, components: DataFrame | Broadcast, sigma: float) -> DataFrame:
    s = _scores(points, components, sigma).withColumn("s", F.transform("comp", lambda c: c["score"]))
    mx = F.array_max("s")
    lse = mx + F.log(F.aggregate(F.transform("s", lambda x: F.exp(x - mx)), F.lit(0.0), lambda a, b: a + b))
    return s.withColumn("loglik", lse)


def mixture_log_likelihood(points: DataFrame, components: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Per sample log-sum-exp of the scores (stable under underflow) and the table total."""
    ll = _with_loglik(points, components, sigma).select("sample_id", "loglik").cache()
    total = ll.agg(F.sum("loglik").alias("total_loglik")).first().total_loglik
    return ll.withColumn("total_loglik", F.lit(total).cast("double"))


def assign_clusters(points: DataFrame, components: DataFrame | Broadcast, sigma: float = SIGMA) -> DataFrame:
    """Posterior probabilities per component, the likeliest component (lowest k on ties) and its probability."""
    s = _with_loglik(points, components, sigma)
    probs = F.transform("s", lambda x: F.exp(x - F.col("loglik")))
    cluster = (F.array_position("s", F.array_max("s")) - 1).cast("int")
    ks = F.transform("comp", lambda c: c["k"])
    return (s.withColumn("probs", probs).withColumn("_i", cluster)
            .select("sample_id", F.element_at(ks, F.col("_i") + 1).alias("cluster"),
                    F.element_at("probs", F.col("_i") + 1).alias("prob"), "probs", "loglik"))


# ---------------------------------------------------------------- variational fit

def digamma(x: float) -> float:
    """The digamma function by recurrence and its asymptotic series (x > 0)."""
    r = 0.0
    while x < 6.0:
        r -= 1.0 / x
        x += 1.0
    f = 1.0 / (x * x)
    return r + math.log(x) - 0.5 / x - f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))


def _expected_log_sticks(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """u_k = E ln beta_k and g_k = E ln(1 - beta_k); the last stick is 1, so u_K = 0."""
    u = np.array([digamma(x) - digamma(x + y) for x, y in zip(a, b)])
    g = np.array([digamma(y) - digamma(x + y) for x, y in zip(a, b)])
    u[-1] = 0.0
    g[-1] = 0.0
    return u, g


def _estep_stats(points: DataFrame, state: dict, sigma: float) -> np.ndarray:
    """Summed responsibilities, weighted sums and log normalisers over all points."""
    spark = points.sparkSession
    bc = spark.sparkContext.broadcast(state)
    kk, d = state["m"].shape

    def stats(batches):
        st = bc.value
        m, v, elw = st["m"], st["v"], st["elw"]
        n_k = np.zeros(kk)
        s_k = np.zeros((kk, d))
        z_sum = 0.0
        count = 0
        const = -(d / 2) * math.log(2 * math.pi * sigma ** 2)
        for b in batches:
            if not len(b):
                continue
            x = np.vstack(b["pcs"].to_numpy()).astype(float)
            sq = (x * x).sum(1)[:, None] - 2 * x @ m.T + (m * m).sum(1)[None, :]
            s = elw[None, :] + const - (np.maximum(sq, 0) + d * v[None, :]) / (2 * sigma ** 2)
            mx = s.max(1, keepdims=True)
            z = mx[:, 0] + np.log(np.exp(s - mx).sum(1))
            r = np.exp(s - z[:, None])
            n_k += r.sum(0)
            s_k += r.T @ x
            z_sum += z.sum()
            count += len(x)
        yield pd.DataFrame({"stats": [np.concatenate([n_k, s_k.ravel(), [z_sum, count]])]})

    out = (points.select("pcs").mapInPandas(stats, "stats array<double>")
           .select(Summarizer.sum(array_to_vector("stats")).alias("t")).first().t.toArray())
    bc.unpersist()
    return out


def _elbo(z_sum: float, a, b, u, g, alpha: float, m, v, d: int) -> float:
    """Collapsed objective: data term plus stick, mean and concentration prior terms."""
    lnb = np.array([math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y) for x, y in zip(a[:-1], b[:-1])])
    sticks = np.sum(math.log(alpha) + lnb - (a[:-1] - 1) * u[:-1] - (b[:-1] - alpha) * g[:-1])
    means = -0.5 * np.sum(d * (v - 1 - np.log(v)) + (m * m).sum(1))
    return float(z_sum - alpha + sticks + means)


class MixtureFit:
    """Result of ``mixture_fit``: component table, parameters and the loss per iteration."""

    def __init__(self, components: DataFrame, alpha: float, sigma: float, trace: list[tuple[int, float, float]]):
        self.components = components
        self.alpha = alpha
        self.sigma = sigma
        self.trace = trace

    def loss_trace(self, every: int = 10) -> DataFrame:
        spark = self.components.sparkSession
        rows = [(i, loss, elbo) for i, loss, elbo in self.trace if i % every == 0]
        return spark.createDataFrame(rows, "iteration int, loss double, elbo double")


COMPONENT_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("a", T.DoubleType()),
    T.StructField("b", T.DoubleType()),
    T.StructField("mean", T.ArrayType(T.DoubleType())),
    T.StructField("mean_var", T.DoubleType()),
    T.StructField("n_k", T.DoubleType()),
])


# Fewest samples, in expectation, that make a component part of a fitted model.
LEAST_SAMPLES = 0.5


def used_components(components: DataFrame) -> DataFrame:
    """The components of a fit that hold samples; the largest one stays in any case."""
    most = components.agg(F.max("n_k")).first()[0]
    return components.where(F.col("n_k") >= min(LEAST_SAMPLES, most or 0.0))


def mixture_fit(points: DataFrame, n_clusters: int = N_CLUSTERS, sigma: float = SIGMA,
                max_iter: int = MAX_ITER, tol: float = TOLERANCE, seed: int = 42) -> MixtureFit:
    """Fit the truncated stick-breaking mixture to ``points(sample_id, pcs)``.

    Initial means are the points with the lowest seeded hash (one per component,
    as far as there are points); unused components start at the prior mean.
    Iterations stop when the objective changes by less than ``tol`` relatively.
    """
    spark = points.sparkSession
    pts = points.select("sample_id", F.col("pcs").cast("array<double>").alias("pcs"))
    n_rows = pts.count()
    pts = pts.repartition(max(1, -(-n_rows // ROWS_PER_PARTITION))).cache()
    seeds = (pts.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), "sample_id"))).orderBy("_h", "sample_id")
             .limit(n_clusters).select("pcs").collect())
    if not seeds:
        raise ValueError("no points to fit")
    d = len(seeds[0].pcs)
    kk = n_clusters
    m = np.zeros((kk, d))
    m[: len(seeds)] = np.asarray([s.pcs for s in seeds], dtype=float)
    v = np.full(kk, 1e-12)
    a = np.ones(kk)
    alpha = 1.0
    b = np.full(kk, alpha)
    trace = []
    prev = None
    n = 0
    for it in range(max_iter):
        u, g = _expected_log_sticks(a, b)
        elw = u + np.concatenate([[0.0], np.cumsum(g)[:-1]])
        t = _estep_stats(pts, {"m": m, "v": v, "elw": elw}, sigma)
        n_k, s_k, z_sum, n = t[:kk], t[kk:kk + kk * d].reshape(kk, d), t[-2], int(round(t[-1]))
        if it > 0:
            elbo = _elbo(z_sum, a, b, u, g, alpha, m, v, d)
            trace.append((it - 1, -elbo / max(n, 1), elbo))
            if prev is not None and abs(elbo - prev) <= tol * max(abs(prev), 1.0):
                break
            prev = elbo
        v = 1.0 / (1.0 + n_k / sigma ** 2)
        m = (v / sigma ** 2)[:, None] * s_k
        a = 1.0 + n_k
        later = np.concatenate([np.cumsum(n_k[::-1])[::-1][1:], [0.0]])
        b = alpha + later
        _, g_new = _expected_log_sticks(a, b)
        alpha = (kk - 1) / (1.0 - g_new[:-1].sum())
        b = alpha + later
    pts.unpersist()
    rows = [(k, float(a[k]), float(b[k]), [float(x) for x in m[k]], float(v[k]), float(n_k[k])) for k in range(kk)]
    comps = spark.createDataFrame(rows, COMPONENT_SCHEMA)
    return MixtureFit(comps, float(alpha), sigma, trace)


def mixture_elbo(points: DataFrame, components: DataFrame, sigma: float = SIGMA,
                 alpha: float | None = None) -> DataFrame:
    """Objective of a saved mixture over ``points(sample_id, pcs)``.

    A saved model stores only (a, b, mean), so the variational mean variance is
    taken from the conjugate update with N_k = a_k - 1, and alpha, unless given,
    from its optimum for the saved sticks.  One pass over the points.
    """
    c = components.orderBy("k").collect()
    a = np.array([r.a for r in c], dtype=float)
    b = np.array([r.b for r in c], dtype=float)
    m = np.array([r.mean for r in c], dtype=float)
    kk, d = m.shape
    u, g = _expected_log_sticks(a, b)
    if alpha is None:
        alpha = (kk - 1) / (1.0 - g[:-1].sum())
    v = 1.0 / (1.0 + np.maximum(a - 1, 0) / sigma ** 2)
    elw = u + np.concatenate([[0.0], np.cumsum(g)[:-1]])
    pts = points.select("sample_id", F.col("pcs").cast("array<double>").alias("pcs"))
    t = _estep_stats(pts, {"m": m, "v": v, "elw": elw}, sigma)
    z_sum, n = t[-2], int(round(t[-1]))
    elbo = _elbo(z_sum, a, b, u, g, alpha, m, v, d)
    spark = points.sparkSession
    return spark.createDataFrame(
        [(n, kk, d, float(alpha), float(z_sum), elbo, -elbo / max(n, 1))],
        "n_samples long, n_components int, dims int, alpha double, data_term double, elbo double, loss double")
