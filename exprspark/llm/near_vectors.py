"""Near-duplicate embeddings, found by spherical caps around structured random directions."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprspark.llm.common import local_components, map_groups, meetings, save, table
from exprspark.llm.components import connected_components
from exprspark.llm.vectors import directions, matrix, usable

LEAST_COSINE = 0.9
# Share of pairs of just the least cosine that may be missed; closer pairs are missed more rarely.
MISSED = 0.001
# Caps of each codebook that a vector belongs to, and vectors of a cap on average.
CAPS, CAP_SIZE = 4, 100
# Random pairs on which the miss rate of a codebook is measured.
TRIALS = 1000
# Vectors compared with one another at once.
BLOCK = 512


@lru_cache(maxsize=32)
def codebook(size: int, codes: int, book: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and two codes of random unit vectors, one for each half of the dimensions."""
    rng = np.random.default_rng([size, book])
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    halves = [directions(rng.standard_normal((codes, n))) * math.sqrt(n) for n in (size - size // 2, size // 2) if n]
    return turn, halves[0], halves[1] if len(halves) > 1 else np.zeros((codes, 0))


def caps(unit: np.ndarray, codes: int, books: int = 1) -> np.ndarray:
    """Numbers of the ``CAPS`` nearest caps of each codebook, one row for each unit vector.

    A cap's direction joins one word of each code, so a codebook has ``codes ** 2`` caps.  The
    nearest ones join words that are among the best ``CAPS`` of their own code.
    """
    out = []
    for book in range(books):
        turn, first, second = codebook(unit.shape[1], codes, book)
        turned = unit @ turn
        split = first.shape[1]
        near = []
        for products in (turned[:, :split] @ first.T, turned[:, split:] @ second.T):
            best = np.argsort(-products, axis=1, kind="stable")[:, :CAPS]
            near.append((best, np.take_along_axis(products, best, axis=1)))
        (i, x), (j, y) = near
        both = (x[:, :, None] + y[:, None, :]).reshape(len(unit), -1)
        best = np.argsort(-both, axis=1, kind="stable")[:, :CAPS]
        out.append(book * codes**2 + np.take_along_axis(i, best // CAPS, axis=1) * codes
                   + np.take_along_axis(j, best % CAPS, axis=1))
    return np.concatenate(out, axis=1)


@lru_cache(maxsize=32)
def books_needed(size: int, codes: int, least: float) -> int:
    """How many codebooks miss at most ``MISSED`` of the pairs whose cosine is ``least``.

    Codebooks are turned at random, so each misses any such pair with the same probability,
    whatever the data, and independently of the others.
    """
    if size == 1:
        return 1
    rng = np.random.default_rng(size)
    one, other = (directions(rng.standard_normal((TRIALS, size))) for _ in range(2))
    other = directions(other - (other * one).sum(axis=1, keepdims=True) * one)
    a, b = caps(one, codes), caps(least * one + math.sqrt(max(0.0, 1 - least**2)) * other, codes)
    apart = TRIALS - int((a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).sum())
    return math.ceil(math.log(MISSED) / math.log((apart + 1) / (TRIALS + 2)))


def codes_for(rows: int) -> int:
    """Words of each code at which a cap holds ``CAP_SIZE`` of ``rows`` vectors on average."""
    return max(16, math.ceil(math.sqrt(rows * CAPS / CAP_SIZE)))


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and group them.

    ``vectors`` holds ``id`` and ``v``.  Returns ``id, n_links, component_id`` for every row: how
    many other vectors are linked directly, and the smallest id reachable.  Vectors without a
    direction (see ``usable``) link with nothing; rows of equal id and vector count as copies.

    The number of codebooks follows the number of vectors, so that at any size at most
    ``MISSED`` of the pairs at ``least`` are missed.
    Equal vectors are compared once and counted as often as they occur.  Vectors that share a
    cap are compared in double precision, in blocks when there are many; a pair that shares
    several caps counts in the one of smallest number.  Blocks return counts and links to a
    smallest member, never all pairs.
    """
    copies = save(usable(vectors, "id", "v").groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    codes = codes_for(copies.count())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("v")
            found: list[np.ndarray | None] = [None] * len(lists)
            sizes = np.array([len(v) for v in lists])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                unit = directions(np.array(lists.take(pa.array(rows)).to_pylist()))
                for row, own in zip(rows, caps(unit, codes, books_needed(int(size), codes, least))):
                    found[row] = own
            yield pa.record_batch([batch.column("id"), batch.column("copies"), lists, pa.array(found, pa.list_(pa.int64()))],
                                  names=["id", "copies", "v", "caps"])

    decoded = save(copies.select("id", "copies", "v").mapInArrow(
        decode, copies.select("id", "copies", "v", F.array(F.lit(0).cast("long")).alias("caps")).schema), "caps")
    # Vectors of different length never meet.
    member = decoded.select("id", F.explode("caps").alias("cap"), F.xxhash64(F.size("v"), "cap").alias("g"))
    sizes = (member.groupBy("g").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("g", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (member.join(sizes, "g").withColumn("own", own)
             .select("id", "cap", "own", F.explode(meetings("g", "own", "blocks")).alias("meeting")))
    rows = dealt.join(decoded, "id")

    def compare(group: pa.Table) -> tuple:
        group = group.sort_by("id")
        ids, block = group.column("id").to_numpy(), group.column("own").to_numpy()
        unit = directions(matrix(group, "v"))
        linked = unit @ unit.T >= least
        np.fill_diagonal(linked, False)
        if block.min() != block.max():  # pairs within a block meet where it meets itself
            linked &= block[:, None] != block
        some = np.flatnonzero(linked.any(axis=1))
        if not len(some):
            return ids[:0], ids[:0], ids[:0]
        ids, linked = ids[some], linked[np.ix_(some, some)]
        root = ids[local_components(linked)]
        # Pairs that also share a cap of smaller number are counted there.
        lower = [[c for c in own if c < cap] for own, cap in zip(group.column("caps").take(pa.array(some)).to_pylist(),
                                                                 group.column("cap").take(pa.array(some)).to_pylist())]
        names = {c: i for i, c in enumerate(sorted({c for own in lower for c in own}))}
        held = np.zeros((len(some), len(names)), np.float32)
        for row, own in enumerate(lower):
            held[row, [names[c] for c in own]] = 1
        counted = linked & (held @ held.T == 0)
        return ids, root, counted @ group.column("copies").to_numpy()[some]

    found = save(map_groups(rows, "meeting", compare, "id long, root long, n long"), "links")
    group = connected_components(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    whole = (copies.join(links, "id", "left").join(group, "id", "left")
             .select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return vectors.join(whole, "v", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all ``embeddings`` by cosine; vectors without a direction stand alone."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("v"))
    return (near_duplicate_vectors(vectors).withColumnRenamed("id", "vec_id")
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
