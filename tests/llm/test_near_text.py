"""Near-duplicate documents and connected components against brute force."""

from __future__ import annotations

import random

import numpy as np

from exprspark.llm import near_text
from exprspark.llm.components import connected_components


def word_sets(texts, width):
    out = []
    for t in texts:
        w = (t or "").encode().lower().split()
        n = min(width, len(w))
        out.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    return out


def brute(texts, width, percent=80):
    sets = word_sets(texts, width)
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [(i + 1, len(s), find(i) + 1, find(i) == i) for i, s in enumerate(sets)]


def made_up_texts(seed=3):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([3, 12, 80, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 6])):
            base = list(base)
            for _ in range(max(1, len(base) // 80)):
                base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    return texts + [texts[0].upper(), texts[1].replace(" ", "\n\t "), None, "", " \n ", "one", "ONE", "é x y", "a b"]


def test_groups_equal_brute_force(docs_of):
    texts = made_up_texts()
    for width in (4, 5):
        got = near_text.near_duplicates(docs_of(texts), width=width).collect()
        assert sorted(map(tuple, got)) == brute(texts, width)


def test_blocks_of_one_large_group_agree(docs_of, monkeypatch):
    texts = [" ".join(f"w{(i if k == i % 97 else k)}" for k in range(100)) for i in range(40)] + made_up_texts(5)
    monkeypatch.setattr(near_text, "BLOCK_DOCS", 7)
    got = near_text.near_duplicates(docs_of(texts), width=4).collect()
    assert sorted(map(tuple, got)) == brute(texts, 4)


def test_shared_counts_and_estimate():
    rng = np.random.default_rng(0)
    pool = rng.integers(0, 2**63, 900).astype(np.uint64)
    sets = [np.unique(rng.choice(pool, 500)) for _ in range(6)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    got = near_text.shared_counts(sets)
    off = ~np.eye(6, dtype=bool)
    assert np.array_equal(got[off], np.array(want)[off])
    packed = np.array([near_text.pack(near_text.minima(s)) for s in sets])
    true = want[0][1] / (len(sets[0]) + len(sets[1]) - want[0][1])
    assert abs(near_text.estimate(packed)[0, 1] - true) < near_text.ESTIMATE_SLACK


def test_empty_table_and_duplicates_dropped(docs_of):
    assert near_text.near_duplicates(docs_of([])).count() == 0
    docs = docs_of(["a b c d e f g", None, "a b c d e f g", "other words here"])
    assert sorted(r.doc_id for r in near_text.drop_near_duplicates(docs).collect()) == [1, 2, 4]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    links = chain + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (2, 1)]
    random.Random(1).shuffle(links)
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
