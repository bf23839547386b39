"""Passages that repeat across documents, found by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprspark.llm.common import map_groups, table

# A word ends a chunk when the rolling hash of the 16 bytes up to its end is below this share.
CUT_SHARE = 1 / 5
# Shortest repeat that counts, in words between its first and last cut.  A repeat of more than
# 50 words loses about ten to the chunks at its edges, and more than 25 once in fifty times.
MIN_WORDS = 25
# Chunk pairs among which a recurring one marks a text that says the same words over and over.
# A longer stretch of recurring pairs is compared as a whole.
NEARBY = 8
GEAR = np.random.default_rng(7).integers(0, 2**16, 256, dtype=np.uint16)
WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
MIX = np.uint64(0x9E3779B97F4A7C15)


def cuts(raw: np.ndarray) -> np.ndarray:
    """Byte offsets at which chunks end: word ends chosen by a gear hash of what stands before.

    A cut depends on 16 bytes only, so text inserted elsewhere never moves it.
    """
    rolled = GEAR[raw]
    for width in (1, 2, 4, 8):  # after each step the hash covers twice as many bytes
        earlier = np.zeros_like(rolled)
        earlier[width:] = rolled[:-width] << np.uint16(width)
        rolled = rolled + earlier
    white = WHITE[raw]
    ends = np.flatnonzero(white[1:] & ~white[:-1])  # last byte of each word but the last
    return ends[rolled[ends] < 2**16 * CUT_SHARE] + 1


def chunk_pairs(text: str | None) -> tuple[np.ndarray, ...]:
    """Each chunk with the one before it: digest, first and end word, whether it recurs, and its stretch.

    Pairs in a long stretch of recurring ones carry the stretch's number, others -1.  Each such
    stretch follows as a row of its own, with the digest of all its text and ``recurs`` false.
    The start and end of the text count as cuts; a text without a cut is one chunk.
    """
    data = " ".join((text or "").split()).encode()
    raw = np.frombuffer(data, np.uint8)
    at = np.concatenate([[0], cuts(raw), [len(data)]]) if len(data) else np.zeros(1, np.int64)
    at = np.unique(at)
    if len(at) < 2:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(bool), none
    bounds = at.tolist()
    digests = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b].strip()) for a, b in zip(bounds, bounds[1:])),
                          np.uint64, len(bounds) - 1)
    words = np.concatenate([[0], np.cumsum(raw == 32)])[np.minimum(at, len(raw))]
    words[-1] += 1
    if len(digests) == 1:
        return digests.view(np.int64), words[:1], words[1:], np.zeros(1, bool), np.full(1, -1)
    both = (digests[:-1] ^ (digests[:-1] >> np.uint64(31))) * MIX + digests[1:]
    recurs = np.zeros(len(both), bool)
    for lag in range(1, min(NEARBY, len(both) - 1) + 1):
        recurs[lag:] |= both[lag:] == both[:-lag]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], recurs, [False]]).astype(np.int8))).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] > NEARBY]
    stretch = np.full(len(both), -1)
    for number, (start, end) in enumerate(edges):
        stretch[start:end] = number
    whole = np.fromiter((xxhash.xxh3_64_intdigest(data[bounds[a]:bounds[b + 1]].strip()) for a, b in edges), np.uint64, len(edges))
    return (np.concatenate([both, whole]).view(np.int64), np.concatenate([words[:-2], words[edges[:, 0]]]),
            np.concatenate([words[2:], words[edges[:, 1] + 1]]),
            np.concatenate([stretch >= 0, np.zeros(len(edges), bool)]), np.concatenate([stretch, np.arange(len(edges))]))


def pair_table(docs: DataFrame) -> DataFrame:
    """``pair, doc_id, first_word, end_word, recurs, stretch`` of all chunk pairs of the whole texts."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                found = [chunk_pairs(text) for text in part.column(1).to_pylist()]
                ids = np.repeat(part.column(0).to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
                pair, first, end, recurs, stretch = (np.concatenate(c) for c in zip(*found))
                yield pa.record_batch([pa.array(pair), pa.array(ids), pa.array(first.astype(np.int32)),
                                       pa.array(end.astype(np.int32)), pa.array(recurs),
                                       pa.array(stretch.astype(np.int32))],
                                      names=["pair", "doc_id", "first_word", "end_word", "recurs", "stretch"])

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(work, "pair long, doc_id long, first_word int, end_word int, recurs boolean, stretch int"))


def _joined(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    # Numbers of the passages that sorted ranges join to; one that overlaps none before it starts a new one.
    fresh = np.ones(len(first), bool)
    fresh[1:] = first[1:] >= np.maximum.accumulate(end)[:-1]
    return np.cumsum(fresh) - 1


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs`` that other documents hold too.

    Texts are cut into chunks whose bounds depend on the words around them alone.  A chunk
    repeats with its predecessor when another document holds both in a row; neighbouring
    repeats join to passages of at least ``min_words`` words.  Where a text says the same few words
    over and over, chance matches are told from copies by comparing the whole stretch.

    A passage is reported in parts, one for each run of chunks first held by the same document, so that
    every part stays somewhere.  Returns ``doc_id``, ``first_word`` and ``end_word`` (numbers of words
    split at white space, end exclusive; parts share the chunk at which they meet),
    ``first_doc_id`` (the smallest id that holds the part's chunk pairs) and
    ``kept`` (true where that is the document itself, so that one copy stays).
    """
    pairs = pair_table(docs)
    shared = (pairs.groupBy("pair").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
              .where("first_doc_id < last").drop("last"))

    def join(group: pa.Table) -> tuple:
        first, end, source, recurs, stretch = (group.column(c).to_numpy() for c in (
            "first_word", "end_word", "first_doc_id", "recurs", "stretch"))
        # A stretch copied as a whole stands for its pairs.
        stays = ~(recurs & np.isin(stretch, stretch[~recurs & (stretch >= 0)]))
        order = np.lexsort((end, first))
        order = order[stays[order]]
        first, end, source, recurs = (c[order] for c in (first, end, source, recurs))
        passage = _joined(first, end)
        # Recurring pairs alone prove nothing, but may fill gaps in a passage made mostly of others.
        stays = ~recurs | (np.bincount(passage, recurs) < 0.5 * np.bincount(passage))[passage]
        first, end, source = first[stays], end[stays], source[stays]
        if not len(first):
            return (first,) * 4
        passage = _joined(first, end)
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        long = np.maximum.reduceat(end, starts) - first[starts] >= min_words
        parts = np.flatnonzero((np.diff(passage, prepend=-1) != 0) | (np.diff(source, prepend=source[0]) != 0))
        ends = np.maximum.reduceat(end, parts)
        parts, ends = parts[long[passage[parts]]], ends[long[passage[parts]]]
        return np.full(len(parts), group.column("doc_id")[0].as_py()), first[parts], ends, source[parts]

    found = pairs.join(shared, "pair").drop("pair")
    return (map_groups(found, "doc_id", join, "doc_id long, first_word int, end_word int, first_doc_id long")
            .withColumn("kept", F.col("doc_id") == F.col("first_doc_id")))


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the passages that are not kept, words joined by one space where one was cut."""
    out = (passages.where("not kept").groupBy(F.col("doc_id").alias("_id"))
           .agg(F.sort_array(F.collect_list(F.struct("first_word", "end_word"))).alias("_cut")))
    words = F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " ")
    left = F.filter(words, lambda word, at: ~F.exists("_cut", lambda c: (at >= c.first_word) & (at < c.end_word)))
    return (docs.join(out, docs.doc_id == out["_id"], "left")
            .withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.array_join(left, " ")))
            .select(*docs.columns))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents of ``documents`` hold."""
    return repeated_passages(table(spark, folder, "documents"))
