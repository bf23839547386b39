"""Searches over embeddings against brute force, with odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from exprspark.llm import near_vectors, nearest, vectors


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(1)
    v = rng.standard_normal((400, 24)).astype(np.float32)
    v[100:200] = v[:100] + 0.1 * rng.standard_normal((100, 24))
    v[200:260] = v[0]
    v[260:300] = v[1] + 0.02 * rng.standard_normal((40, 24))
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0] * 23 + [float("inf")], [None] + [1.0] * 23, [1.0, 2.0]]
    unit = v.astype(float) / np.linalg.norm(v.astype(float), axis=1, keepdims=True)
    return rows, [(400 + i, x) for i, x in enumerate(odd)], unit @ unit.T


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, v array<float>")


def test_nearest_equal_brute_force(spark, made_up, monkeypatch):
    rows, odd, cosine = made_up
    monkeypatch.setattr(nearest, "SHARD", 150)
    monkeypatch.setattr(nearest, "QUERIES", 9)
    usable = vectors.usable(table(spark, rows + odd), "id", "v")
    assert usable.count() == 401  # of the odd ones, only the short vector has a direction
    got = nearest.nearest(usable, usable.where("id % 10 = 0 and id < 400"), factor=1.0).collect()
    for q in range(0, 400, 10):
        own = [(r.vec_id, r.score) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])]
        order = sorted((i for i in range(400) if i != q), key=lambda i: (-round(cosine[q, i], 9), i))[:5]
        assert [i for i, _ in own] == order
        assert np.allclose([s for _, s in own], cosine[q, order])
    assert nearest.nearest(usable.limit(0), usable).count() == 0


@pytest.mark.parametrize("rows", [2_000, 20_000, 200_000, 2_000_000])
def test_close_pairs_share_a_cap_at_any_table_size(rows):
    rng = np.random.default_rng(rows)
    one, other = (vectors.directions(rng.standard_normal((2000, 64))) for _ in range(2))
    other = vectors.directions(other - (other * one).sum(axis=1, keepdims=True) * one)
    codes = near_vectors.codes_for(rows)
    books = near_vectors.books_needed(64, codes, 0.9)
    a, b = (near_vectors.caps(v, codes, books) for v in (one, 0.9 * one + np.sqrt(0.19) * other))
    assert np.mean((a[:, :, None] == b[:, None, :]).any(axis=(1, 2))) > 0.995


def test_near_duplicates_equal_brute_force(spark, made_up, monkeypatch):
    rows, odd, cosine = made_up
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    linked = cosine >= 0.9
    np.fill_diagonal(linked, False)
    root = np.arange(400)
    for _ in range(400):
        lower = np.minimum(root, np.where(linked, root, 400).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    got = {r.id: r for r in near_vectors.near_duplicate_vectors(table(spark, rows + odd)).collect()}
    assert len(got) == 407
    exact = [got[i].n_links == linked[i].sum() for i in range(400)]
    assert all(got[i].n_links <= linked[i].sum() for i in range(400)) and np.mean(exact) > 0.97
    assert np.mean([got[i].component_id == root[i] for i in range(400)]) > 0.97
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(400, 407))
    assert near_vectors.near_duplicate_vectors(table(spark, [])).count() == 0
