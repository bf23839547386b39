"""Nearest neighbours of many queries by vantage-point trees, one for each shard of the vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exprspark.llm.common import map_groups, save, table
from exprspark.llm.vectors import directions, matrix, usable

NEIGHBOURS = 5
# Vectors under one tree, queries that search it together, and vectors of a leaf.
SHARD, QUERIES, LEAF = 20_000, 4_000, 128
# Share of the triangle inequality's bound that is respected; 1 restores exact search.
FACTOR = 0.9
QUERY_STEP = 50


class VantageTree:
    """A vantage-point tree over unit vectors that many queries search at once."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points = points
        self.root = self._build(np.arange(len(points)), leaf)

    def _build(self, rows: np.ndarray, leaf: int):
        if len(rows) <= leaf:
            return rows
        # The point farthest from an arbitrary one sees the others at more varied distances.
        far = self._distance(self.points[rows[:1]], rows)[0].argmax()
        apart = self._distance(self.points[rows[far]][None], rows)[0]
        radius = np.median(apart)
        near = apart <= radius
        if near.all():
            return rows
        return rows[far], radius, self._build(rows[near], leaf), self._build(rows[~near], leaf)

    def _distance(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * (queries @ self.points[rows].T)))

    def search(self, queries: np.ndarray, k: int, factor: float = FACTOR) -> np.ndarray:
        """Row numbers of the ``k`` nearest points of each query, in no order; -1 where there are fewer.

        Each query first visits the leaf on its own side of every vantage point.  A second walk
        visits the subtrees that may hold a nearer point, judged by ``factor`` times the distance
        of the farthest one kept.
        """
        n = len(queries)
        best = np.full((n, k), np.inf)
        found = np.full((n, k), -1)
        home = np.full(n, -1)

        def look(node: np.ndarray, active: np.ndarray) -> None:
            apart = np.concatenate([best[active], self._distance(queries[active], node)], axis=1)
            rows = np.concatenate([found[active], np.broadcast_to(node, (len(active), len(node)))], axis=1)
            first = np.argpartition(apart, k - 1, axis=1)[:, :k]
            best[active] = np.take_along_axis(apart, first, axis=1)
            found[active] = np.take_along_axis(rows, first, axis=1)

        def walk(node, active: np.ndarray, descend: bool) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                if descend:
                    home[active] = node[0]
                else:
                    active = active[home[active] != node[0]]
                if len(active):
                    look(node, active)
                return
            point, radius, near, far = node
            apart = self._distance(queries[active], np.array([point]))[:, 0]
            if descend:
                walk(near, active[apart <= radius], True)
                walk(far, active[apart > radius], True)
                return
            slack = factor * best[active].max(axis=1) + 1e-9
            walk(near, active[apart - slack <= radius], False)
            slack = factor * best[active].max(axis=1) + 1e-9
            walk(far, active[apart + slack >= radius], False)

        for descend in (True, False):
            walk(self.root, np.arange(n), descend)
        return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, factor: float = FACTOR) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query, itself left out.

    Both inputs hold ``id`` and ``v`` (see ``usable``).  Returns ``query_id, rank, vec_id,
    score``; equal scores rank by id, and vectors of another length than the query's are no
    candidates.  Of equal vectors only the ``k + 1`` smallest ids can rank, so a vector with
    very many copies costs no more than any other.

    Every shard of vectors meets every block of queries in a task of its own, which holds one
    tree and returns ``k`` rows per query.
    """
    copies = Window.partitionBy("v").orderBy("id")
    single = save(vectors.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
                  .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    shards = max(1, math.ceil(single.count() / SHARD))
    blocks = max(1, math.ceil(queries.count() / QUERIES))

    def meeting(shard, block):
        return F.xxhash64(F.size("v"), shard, block)

    own = F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int")
    asked = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    rows = (single.select(F.lit(None).cast("long").alias("query"), "ids", "v",
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
            .withColumn("meeting", meeting(own, F.col("other")))
            .unionByName(queries.select(F.col("id").alias("query"), F.lit(None).cast("array<long>").alias("ids"), "v",
                                        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("other"),
                                        F.col("id"))
                         .withColumn("meeting", meeting(F.col("other"), asked)).drop("id")).drop("other"))

    def search(group: pa.Table) -> tuple:
        unit = directions(matrix(group, "v"))
        query = group.column("query").to_numpy()
        asks = ~np.isnan(query) if query.dtype.kind == "f" else np.ones(len(query), bool)
        query = np.array([q for q in group.column("query").to_pylist() if q is not None], np.int64)
        ids = [i for i in group.column("ids").to_pylist() if i is not None]
        none = np.zeros(0, np.int64)
        if not len(query) or not ids:
            return none, none, none.astype(np.float64)
        points, asked = unit[~asks], unit[asks]
        rows = VantageTree(points).search(asked, min(k + 1, len(points)), factor)
        out = []
        for q, near in enumerate(rows):
            near = near[near >= 0]
            # One sum per pair, so that equal vectors get equal scores wherever they are found.
            score = (points[near] * asked[q]).sum(axis=1)
            out.append(sorted((-s, i, query[q]) for s, n in zip(score, near) for i in ids[n] if i != query[q])[:k])
        flat = [x for part in out for x in part]
        return (np.array([x[2] for x in flat], np.int64), np.array([x[1] for x in flat], np.int64),
                -np.array([x[0] for x in flat], np.float64))

    found = map_groups(rows, "meeting", search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.least("score", F.lit(1.0)).alias("score")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours in ``embeddings`` of every vector whose id is divisible by 50."""
    vectors = usable(table(spark, folder, "embeddings"))
    return nearest(vectors, vectors.where(F.col("id") % QUERY_STEP == 0))
