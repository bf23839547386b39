"""PCA, stick weights, mixture scoring, the variational fit and evaluation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from exprspark.operators import evaluate as ev
from exprspark.operators import mixture as mx
from exprspark.operators import pca


def _vectors(spark, rows):
    return spark.createDataFrame([(f"s{i}", 0, [float(x) for x in r]) for i, r in enumerate(rows)],
                                 "sample_id string, class_id int, features array<double>")


def test_pca_small_case(spark):
    train = _vectors(spark, [[12, 20, 5], [8, 20, 5], [10, 21, 5], [10, 19, 5]])
    fit = pca.pca_fit(train, 2).orderBy("component").collect()
    assert np.allclose(fit[0].mean, [10, 20, 5])
    assert np.allclose(fit[0].axis, [1, 0, 0]) and np.allclose(fit[1].axis, [0, 1, 0])
    assert math.isclose(fit[0].variance, 8 / 3) and math.isclose(fit[1].variance, 2 / 3)
    held = _vectors(spark, [[11, 22, 9]])
    assert np.allclose(pca.project_vectors(held, pca.pca_fit(train, 2)).first().pcs, [1, 2])


def test_pca_rejects_too_many_components(spark):
    with pytest.raises(ValueError):
        pca.pca_fit(_vectors(spark, [[1, 2], [3, 4]]), 3)


def test_randomized_pca_agrees_with_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 30)) * np.linspace(5, 0.5, 30)
    df = _vectors(spark, x)
    fit = pca.pca_fit_randomized(df, 5, seed=1).orderBy("component").collect()
    xc = x - x.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(xc.T))
    order = np.argsort(vals)[::-1][:5]
    for j, r in enumerate(fit):
        assert math.isclose(r.variance, vals[order[j]], rel_tol=0.01)
        assert abs(np.dot(r.axis, vecs[:, order[j]])) > 0.99
    axes = np.array([r.axis for r in fit])
    assert np.allclose(axes @ axes.T, np.eye(5), atol=1e-6)


@pytest.mark.parametrize("k", [6, 40])
def test_randomized_pca_keeps_its_bound_on_a_flat_spectrum(spark, k):
    x = np.random.default_rng(11).normal(size=(300, 1000))
    fit = pca.pca_fit_randomized(_vectors(spark, x), k).orderBy("component").collect()
    exact = np.linalg.svd(x - x.mean(0), compute_uv=False)[:k] ** 2 / 299
    assert np.allclose([r.variance for r in fit], exact, rtol=0.01)
    axes = np.array([r.axis for r in fit])
    assert np.allclose(axes @ axes.T, np.eye(k), atol=1e-6)


def test_randomized_pca_of_rows_that_do_not_vary(spark):
    fit = pca.pca_fit_randomized(_vectors(spark, [[1.0, 2.0, 3.0]] * 4), 2).collect()
    assert [r.variance for r in fit] == [0, 0] and np.isclose(np.dot(fit[0].axis, fit[1].axis), 0)


def _components(spark, sticks, means):
    rows = [(k, float(a), float(b), [float(x) for x in m]) for k, ((a, b), m) in enumerate(zip(sticks, means))]
    return spark.createDataFrame(rows, "k int, a double, b double, mean array<double>")


def test_stick_breaking_weights(spark):
    comps = _components(spark, [(1, 1), (1, 1), (1, 1)], [[0], [0], [0]])
    got = [(r.weight_inclusive, r.weight_standard) for r in mx.stick_breaking_weights(comps).orderBy("k").collect()]
    assert np.allclose(got, [(4 / 7, 0.5), (2 / 7, 0.25), (1 / 7, 0.25)])
    comps = _components(spark, [(1, 4), (1, 1), (1, 1)], [[0], [0], [0]])
    got = [(r.weight_inclusive, r.weight_standard) for r in mx.stick_breaking_weights(comps).orderBy("k").collect()]
    assert np.allclose(got, [(8 / 23, 0.2), (10 / 23, 0.4), (5 / 23, 0.4)])


def test_scoring_matches_closed_form(spark):
    # Standard weights 4/7, 2/7, 1/7 from sticks 4/7 and 2/3.
    comps = _components(spark, [(4, 3), (2, 1), (1, 1)], [[0, 0], [1, 0], [0, 1]])
    pts = spark.createDataFrame([("p0", [0.0, 0.0]), ("p1", [0.5, 0.0]), ("p2", [0.5, 0.5]), ("p3", [100.0, 0.0])],
                                "sample_id string, pcs array<double>")
    ll = {r.sample_id: r.loglik for r in mx.mixture_log_likelihood(pts, comps).collect()}
    assert math.isclose(ll["p0"], 2.207677, abs_tol=1e-5)
    assert math.isclose(ll["p1"], -9.886858, abs_tol=1e-5)
    assert math.isclose(ll["p2"], -22.232707, abs_tol=1e-5)
    assert math.isclose(ll["p3"], -490048.485470, rel_tol=1e-9)
    asg = {r.sample_id: r for r in mx.assign_clusters(pts, comps).collect()}
    assert [asg[p].cluster for p in ["p0", "p1", "p2", "p3"]] == [0, 0, 0, 1]
    assert np.allclose(asg["p2"].probs, [0.571429, 0.285714, 0.142857], atol=1e-6)
    assert np.allclose(asg["p1"].probs, [2 / 3, 1 / 3, 0], atol=1e-6)
    labelled = spark.createDataFrame([("p0", 0, 0), ("p1", 0, 0), ("p2", 0, 2), ("p3", 1, 1)],
                                     "sample_id string, cluster int, class_id int")
    lm = ev.cluster_label_map(labelled, comps)
    acc = ev.cluster_accuracy(labelled, lm).first()
    assert (acc.n_total, acc.n_correct, acc.accuracy) == (4, 3, 75.0)
    assert {r.k: r.class_id for r in lm.collect()} == {0: 0, 1: 1, 2: 0}


def test_fit_objective_rises_and_recovers_planted_classes(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0.0, 0.0], [3.0, 0.0], [0.0, 3.0]])
    rows = [(f"s{i}", [float(x) for x in centres[i % 3] + rng.normal(scale=0.05, size=2)], i % 3) for i in range(60)]
    pts = spark.createDataFrame([(s, p) for s, p, _ in rows], "sample_id string, pcs array<double>")
    fit = mx.mixture_fit(pts, n_clusters=10, sigma=0.1, max_iter=60, tol=1e-12)
    elbos = [e for _, _, e in fit.trace]
    assert all(b >= a - 1e-6 * abs(a) for a, b in zip(elbos, elbos[1:]))
    comps = fit.components.select("k", "a", "b", "mean")
    asg = mx.assign_clusters(pts, comps).join(
        spark.createDataFrame([(s, c) for s, _, c in rows], "sample_id string, class_id int"), "sample_id")
    acc = ev.cluster_accuracy(asg, ev.cluster_label_map(asg, comps)).first()
    assert acc.accuracy == 100.0


def test_projection_keeps_samples_without_genes_of_the_model(spark):
    model = spark.createDataFrame([("G1", 1.0, [1.0, 0.0]), ("G2", 2.0, [0.0, 2.0])], "gene_id string, mean double, loadings array<double>")
    cells = spark.createDataFrame([("s1", "G1", "3"), ("s1", "G2", "NA"), ("s2", "G9", "5")], "sample_id string, gene_id string, value string")
    samples = spark.createDataFrame([("s1",), ("s2",), ("s3",)], "sample_id string")
    got = {r.sample_id: (r.pcs, r.n_filled) for r in pca.pca_project_cells(cells, model, samples).collect()}
    assert got == {"s1": ([2.0, 0.0], 1), "s2": ([0.0, 0.0], 2), "s3": ([0.0, 0.0], 2)}
    # With a fill value, gaps count as that value; numbers and fills are transformed alike.
    filled = model.selectExpr("*", "0.0D as fill")
    got = pca.pca_project_cells(cells, filled, samples, "log").where("sample_id = 's1'").first()
    assert np.allclose(got.pcs, [math.log(4) - 1, -4.0])


def test_only_components_with_samples_score_new_ones(spark):
    # Two far groups and eight components: held-out points lie nearer to the prior mean than to either group.
    rng = np.random.default_rng(8)
    x = np.array([[9.0, 0.0], [0.0, 9.0]])[np.arange(20) % 2] + rng.normal(scale=0.05, size=(20, 2))
    points = spark.createDataFrame([(f"s{i}", [float(v) for v in r]) for i, r in enumerate(x)], "sample_id string, pcs array<double>")
    fit = mx.mixture_fit(points, n_clusters=8)
    used = mx.used_components(fit.components)
    assert fit.components.count() == 8 and all(max(r.mean) > 8 for r in used.collect())
    new = spark.createDataFrame([("n1", [4.0, 0.0]), ("n2", [0.0, 4.0])], "sample_id string, pcs array<double>")
    means = {r.k: r.mean for r in used.collect()}
    got = {r.sample_id: int(np.argmax(means[r.cluster])) for r in mx.assign_clusters(new, used).collect()}
    assert got == {"n1": 0, "n2": 1}


def test_weights_stay_exact_when_a_stick_rounds_to_one(spark):
    comps = _components(spark, [(1e300, 1), (1, 1), (1, 1)], [[0], [0], [0]])
    got = [(r.weight_inclusive, r.weight_standard) for r in mx.stick_breaking_weights(comps).orderBy("k").collect()]
    assert np.allclose([w for w, _ in got], [8 / 11, 2 / 11, 1 / 11])
    assert [w for _, w in got] == pytest.approx([1, 5e-301, 5e-301], rel=1e-9, abs=0)


def test_objective_of_one_component_by_hand(spark):
    # One component holds two points (a = 1 + 2); its stick is 1, so only data and mean terms remain.
    comps = _components(spark, [(3, 1), (1, 1)], [[0.3], [0.0]])
    points = spark.createDataFrame([("p", [0.3]), ("q", [0.4])], "sample_id string, pcs array<double>")
    got = mx.mixture_elbo(points, comps, alpha=1.0).first()
    v = 1 / (1 + 2 / 0.01)
    # Beta(3, 1): E ln b = psi(3) - psi(4) = -1/3, E ln(1 - b) = psi(1) - psi(4) = -11/6.
    near = [-1 / 3 - math.log(2 * math.pi * 0.01) / 2 - (d * d + v) / 0.02 for d in (0.0, 0.1)]
    far = [-11 / 6 - math.log(2 * math.pi * 0.01) / 2 - (x * x + 1) / 0.02 for x in (0.3, 0.4)]
    data = sum(math.log(math.exp(n) + math.exp(f)) for n, f in zip(near, far))
    sticks = math.log(1.0) + math.lgamma(3) - math.lgamma(4) - 2 * (-1 / 3)
    means = -0.5 * (v - 1 - math.log(v) + 0.09)
    assert got.data_term == pytest.approx(data)
    assert got.elbo == pytest.approx(data - 1.0 + sticks + means) and got.loss == pytest.approx(-got.elbo / 2)


def test_loss_is_reported_every_tenth_iteration(spark):
    points = spark.createDataFrame([(f"s{i}", [float(i % 4), float(i % 3)]) for i in range(30)], "sample_id string, pcs array<double>")
    fit = mx.mixture_fit(points, n_clusters=15, sigma=0.5, max_iter=32, tol=0)
    rows = fit.loss_trace(10).orderBy("iteration").collect()
    assert [r.iteration for r in rows] == [0, 10, 20, 30]
    assert all(r.loss == pytest.approx(-r.elbo / 30) for r in rows)
    assert all(b.loss <= a.loss + 1e-9 for a, b in zip(rows, rows[1:]))
