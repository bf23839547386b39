"""Near-duplicate documents by b-bit MinHash signatures over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprspark.llm.common import local_components, map_groups, meetings, save, table
from exprspark.llm.components import connected_components

BANDS, BAND_ROWS = 24, 4
HASHES = BANDS * BAND_ROWS
# Low bits kept of each minimum; 16 of them fill one 64-bit word.
KEPT_BITS = 4
LANES = np.uint64(0x1111111111111111)
# Documents compared with one another at once.
BLOCK_DOCS = 256
# An estimate from 96 minima is off by more than this once in a million pairs.
ESTIMATE_SLACK = 0.25
# Shingles of one step of the minima and columns of one step of the intersections.
STEP = 8192
MULTIPLIERS = np.random.default_rng(1).integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit digests of the text's runs of ``width`` words.

    Words are separated by ASCII white space and compared with A-Z in lower case.  A text
    of fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    mixed = np.full(n, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + each[k:k + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def minima(digests: np.ndarray) -> np.ndarray:
    """The minimum of each of the ``HASHES`` hash functions over a non-empty set."""
    short = (digests >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(short), STEP):
        np.minimum(lowest, (short[start:start + STEP, None] * MULTIPLIERS).min(axis=0), out=lowest)
    return lowest


def pack(lowest: np.ndarray) -> np.ndarray:
    """The kept low bits of the minima, packed into 64-bit words."""
    lanes = (lowest & np.uint32(2**KEPT_BITS - 1)).astype(np.uint64).reshape(-1, 64 // KEPT_BITS)
    return (lanes << np.arange(0, 64, KEPT_BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def estimate(packed: np.ndarray) -> np.ndarray:
    """Estimated similarity of all pairs of packed signatures.

    Bit counts give the share of unequal lanes; lanes of unrelated sets still agree by
    chance once in ``2**KEPT_BITS``, which the estimate takes out.
    """
    unequal = np.zeros((len(packed), len(packed)), np.uint16)
    for word in packed.T:
        diff = word[:, None] ^ word[None, :]
        diff |= diff >> np.uint64(2)
        diff |= diff >> np.uint64(1)
        unequal += np.bitwise_count(diff & LANES)
    chance = 2.0**-KEPT_BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One long per band, different for equal minima in different bands."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in lowest.reshape(BANDS, BAND_ROWS).T:
        key = (key ^ (key >> np.uint64(31))) * MIX + column
    return ((key ^ (key >> np.uint64(29))) * MIX).view(np.int64)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sorted sets."""
    n = len(sets)
    if n == 2:
        common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[len(sets[0]), common], [common, len(sets[1])]], np.float64)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    repeated = times > 1  # what a single set holds adds to no intersection
    number = np.cumsum(repeated) - 1
    kept = repeated[column]
    owner, column = owner[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((n, n), np.float64)
    for start in range(0, int(repeated.sum()), STEP):
        lo, hi = np.searchsorted(column, [start, start + STEP])
        held = np.zeros((n, STEP), np.float32)
        held[owner[lo:hi], column[lo:hi] - start] = 1
        total += held @ held.T
    return total


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` % of their union.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row: the size of the set,
    the smallest id reachable over links (itself included), and whether that is its own id.
    Null and empty texts have no shingles and link with nothing.  Ids are unique longs.

    Documents with equal sets are first reduced to one.  Those that agree on all minima of a
    band become candidates, and the candidates of a group are compared in blocks: packed low
    bits of the minima rule out pairs far below the threshold, and full sets decide the rest.
    Blocks return links to a smallest member only, never all pairs, so no limit on the size
    of a group is needed.  A pair right at the threshold is missed about three times in a
    million.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, packed, bands = [], [], [], []
            for text in batch.column("text").to_pylist():
                digests = shingles(text, width)
                sizes.append(len(digests))
                if len(digests):
                    lowest = minima(digests)
                    same.append(xxhash.xxh3_128_digest(digests.tobytes()))
                    packed.append(pack(lowest).tobytes())
                    bands.append(band_keys(lowest))
                else:
                    same.append(None)
                    packed.append(None)
                    bands.append(None)
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                                   pa.array(packed, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                  names=["id", "n_shingles", "same", "packed", "bands"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = save(texts.mapInArrow(sign, "id long, n_shingles long, same binary, packed binary, bands array<long>"),
                  "signatures")
    first = signed.where("same is not null").groupBy("same").agg(F.min("id").alias("id"))
    single = save(signed.join(first.select("id"), "id", "left_semi").select("id", "packed", "bands"), "distinct-sets")

    band = single.select("id", F.explode("bands").alias("band"))
    shared = band.groupBy("band").agg(F.min("id").alias("root"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = connected_components(band.join(shared.select("band", "root"), "band").select("id", "root"))
    links = _confirmed(texts, single, groups, width, percent)
    found = connected_components(links)

    part = (first.join(found, "id", "left")
            .select("same", F.coalesce("component", "id").alias("component")))
    return (signed.join(part, "same", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _confirmed(texts: DataFrame, single: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents of the same candidate group, decided on full sets."""
    member = groups.select("id", F.col("component").alias("g")).union(
        groups.select(F.col("component").alias("id"), F.col("component").alias("g")).distinct())
    blocks = member.groupBy("g").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (member.join(blocks, "g").withColumn("own", own)
             .select("id", F.explode(meetings("g", "own", "blocks")).alias("meeting")))
    rows = dealt.join(single.select("id", "packed"), "id").join(texts, "id")

    def compare(group: pa.Table) -> tuple:
        ids = group.column("id").to_numpy()
        packed = np.frombuffer(b"".join(group.column("packed").to_pylist()), np.uint64).reshape(len(ids), -1)
        near = estimate(packed) >= percent / 100 - ESTIMATE_SLACK
        np.fill_diagonal(near, False)
        hopeful = np.flatnonzero(near.any(axis=1))
        if not len(hopeful):
            return ids[:0], ids[:0]
        ids = ids[hopeful]
        order = np.argsort(ids)
        ids, hopeful = ids[order], hopeful[order]
        sets = [shingles(text, width) for text in group.column("text").take(pa.array(hopeful)).to_pylist()]
        both = shared_counts(sets)
        size = np.array([len(s) for s in sets], np.float64)
        linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
        root = ids[local_components(linked & near[np.ix_(hopeful, hopeful)])]
        return ids[ids != root], root[ids != root]

    return map_groups(rows, "meeting", compare, "id long, root long")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``, by 80 % of common four-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), width=4)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document of smallest id of each near-duplicate group, with all its columns."""
    return docs.join(near_duplicates(docs).where("kept"), "doc_id", "left_semi")
