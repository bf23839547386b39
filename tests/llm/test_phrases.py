"""Phrases against plain counting, and the tiled pair counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from exprspark.llm import phrases


def plain_collocations(rows, min_count, top, longest=4):
    """Ranked phrases by counting every sequence of words."""
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for k in range(1, longest + 1):
                for i in range(len(own) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(own[i:i + k])] += 1
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        ranked = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(found)


def test_phrases_equal_plain_counting(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = ["the", "The", "cat", "sat", "on", "a", "mat", "été", "ÉTÉ", "dog", "x|y", "\x85", "rare"]
    weights = [30, 5, 9, 8, 8, 12, 6, 3, 1, 5, 2, 1, 1]
    rows = [(rng.choice(["en", "en", "de", None]), "".join(w + rng.choice([" "] * 12 + ["\t", "  ", ". ", ",", "\n", " ! "])
                                                          for w in rng.choices(vocabulary, weights, k=rng.randrange(60)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("en", " \t "), ("en", "..,"), ("xx", "once only"), *[("en", "new york city hall. ")] * 40,
             ("en", "la " * 3000)]
    docs = spark.createDataFrame([(i, *r, 1, "z") for i, r in enumerate(rows)], "doc_id long, lang string, text string, n long, word string")
    for block in (phrases.BLOCK_CHARS, 900):
        monkeypatch.setattr(phrases, "BLOCK_CHARS", block)
        for min_count, top in ((30, 2000), (3, 25)):
            got = sorted(tuple(r) for r in phrases.collocations(docs.repartition(3), min_count=min_count, top=top).collect())
            assert got == plain_collocations(rows, min_count, top)


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    big = 3 * 10**18
    words = spark.createDataFrame([(1, "en", "a", big, [big], [big], "a"), (2, "en", "b", big + 1, [big + 1], [big + 1], "b")],
                                  "id long, lang string, phrase string, n long, starts array<long>, ends array<long>, last string")
    pair = spark.createDataFrame([(1, "en", "a b", big - 1, [big, big - 1], [big + 1, big - 1], "b", 1, 2)],
                                 "id long, lang string, phrase string, n long, starts array<long>, ends array<long>, last string, left long, right long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: ([words, pair], spark.createDataFrame([("en", 7)], "lang string, total long")))
    found = phrases.collocations(words, max_words=2).first()
    assert found.score == 2_000_000 * (big - 1) // (2 * big + 1) == 999_999


@pytest.mark.parametrize("size", [5, 1500, 3_000_000])
def test_pair_counts_of_dense_and_sparse_tiles(size):
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.zipf(1.3, 300_000) - 1, size - 1) for _ in range(2))
    a, b, n, which = phrases.count_pairs(left, right, size)
    assert Counter(zip(left.tolist(), right.tolist())) == dict(zip(zip(a.tolist(), b.tolist()), n.tolist()))
    assert (a[which] == left).all() and (b[which] == right).all()


def test_empty_tables_have_no_phrases(spark, docs_of):
    assert phrases.collocations(docs_of(["a b"]).where("false")).isEmpty()
    assert phrases.collocations(docs_of([None, "", "one two"])).isEmpty()
