"""Phrases whose words keep company: counts of word sequences, and how firmly each one holds together.

Counting goes level by level.  Words that are frequent enough get ids in the order of their
frequency; neighbouring ids are counted as pairs; frequent pairs get ids again, and neighbouring
pairs, which share a word, make phrases of three words, and so on.  A phrase can only be frequent
if both of its shorter parts are, so every level works on what the one before it kept.

Blocks of text are counted on their own.  Their counts meet in buckets, packed as sorted arrays, so
that a distinct pair of a block travels as a few bytes and not as a row.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exprspark.llm.common import blocks_of, map_groups, save, table

# Characters of text whose words are numbered and counted together; a longer text is a block of its own.
BLOCK_CHARS = 16_000_000
# Least text of a task in characters, where the table has so much.
TASK_CHARS = 8_000_000
# Longest phrase in words, least number of occurrences, and phrases reported per language.
MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
# A phrase is dropped if a longer one around it occurs at least this often, in percent of its own count.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
# Ids per side of a tile of pair counts, and the share of its cells that makes direct addressing pay.
TILE_BITS = 10
DENSE_SHARE = 1 / 8
# Buckets per shuffle partition in which the counts of all blocks meet.
BUCKETS = 4
ZSTD_LEVEL = 3
MIX = np.uint64(0x9E3779B97F4A7C15)
# A block's row of a bucket: the keys of its phrases in order, their counts, and the number of the first
# one in the block.  One more row, with neither, holds the block's text as numbers of its phrases; if it has
# ``places``, the text's numbers follow frequency, which packs better, and these are the phrases' own numbers.
COUNTED = "block long, bucket long, first int, keys binary, counts binary, codes binary, places binary"
# Parts in which a language's phrases are ranked before the best of all parts are.
RANK_PARTS = 256

# Bytes of lower-cased text: tabs separate words like spaces, and 0xFF, which UTF-8 never uses, marks the end of a piece.
SIGNS = bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r", b" " + b"\xff" * 10)


def word_codes(texts: list[str]) -> tuple[np.ndarray, list[str]]:
    """The words of ``texts`` as numbers of distinct words, -1 between pieces, and the distinct words."""
    raw = b"\xff".join(t.encode() for t in texts).lower().translate(SIGNS).replace(b"\xff", b" \xff ") + b" "
    while b"  " in raw:
        raw = raw.replace(b"  ", b" ")
    raw = raw.lstrip(b" ")
    offsets = np.concatenate([[0], np.flatnonzero(np.frombuffer(raw, np.uint8) == 32) + 1])
    coded = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                  [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw)]).dictionary_encode()
    words = coded.dictionary.to_pylist()
    codes = coded.indices.to_numpy().astype(np.int32)
    if b"\xff " in words:
        end = words.index(b"\xff ")
        codes = np.where(codes == end, -1, codes - (codes > end)).astype(np.int32)
        del words[end]
    return codes, [w[:-1].decode() for w in words]


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes: first all lowest bytes, then all next ones, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), ZSTD_LEVEL)


def unpack(data: bytes, dtype: type = np.int64) -> np.ndarray:
    """What ``pack`` made of integers of type ``dtype``."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def pack_words(words: list[bytes]) -> bytes:
    """Words as compressed bytes; UTF-8 never holds the byte between them."""
    return zstandard.compress(b"\xff".join(words), ZSTD_LEVEL)


def unpack_words(data: bytes) -> list[bytes]:
    """What ``pack_words`` made of words."""
    return zstandard.decompress(data).split(b"\xff")


def _counted(block: int, bucket: np.ndarray, packed: Callable[[int, int], bytes], counts: np.ndarray, codes: np.ndarray,
             places: np.ndarray | None = None) -> tuple:
    # The columns of ``COUNTED`` for one block, whose phrases are in the order of their buckets.
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(starts[1:], len(bucket))
    rows = len(starts) + 1
    keys, numbers, text, own = np.full((4, rows), None, object)
    for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        keys[i], numbers[i] = packed(start, end), pack(counts[start:end])
    text[-1], own[-1] = pack(codes), None if places is None else pack(places)
    return (np.full(rows, block), np.append(bucket[starts], -1), np.append(starts, -1).astype(np.int32), keys, numbers, text, own)


def word_table(docs: DataFrame, buckets: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The words of ``docs`` counted in blocks of one language each: ``COUNTED``, ``lang`` and the block's number of ``words``.

    The keys are language and word with a space between them.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for held in blocks_of(batches, "text", BLOCK_CHARS):
            texts: dict[str, list[str]] = {}
            for lang, text in zip(held.column("lang").to_pylist(), held.column("text").to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                codes, words = word_codes(own)
                keys = [f"{lang} {w}".encode() for w in words]
                bucket = np.fromiter(map(zlib.crc32, keys), np.int64, len(keys)) % buckets
                order = np.argsort(bucket, kind="stable")
                inside = codes[codes >= 0]
                counts = np.bincount(inside, minlength=len(keys))
                common = np.argsort(-counts, kind="stable")
                rank = np.append(np.argsort(common), -1).astype(np.int32)  # the last entry serves for -1
                columns = _counted(block, bucket[order], lambda a, b: pack_words([keys[i] for i in order[a:b]]),
                                   counts[order], rank[codes], np.argsort(order)[common].astype(np.int32))
                rows = len(columns[0])
                yield pa.record_batch([*map(pa.array, columns[:3]), *(pa.array(c, pa.binary()) for c in columns[3:]),
                                       pa.array([lang] * rows, pa.string()), pa.array([None] * (rows - 1) + [len(inside)], pa.int64())],
                                      names=["block", "bucket", "first", "keys", "counts", "codes", "places", "lang", "words"])
                block += 1

    source = docs.where(F.length(text_col) > 0).select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    # One task reads several small parts of the table, so that its blocks fill up.
    chars = source.agg(F.sum(F.length("text"))).first()[0] or 0
    source = source.coalesce(1 + chars // TASK_CHARS)
    return source.mapInArrow(work, f"{COUNTED}, lang string, words long")


def count_pairs(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers below ``size``: left, right, count, and which of them each given pair is.

    Numbers follow frequency, so most pairs fall into a few tiles of the pair matrix.  Those are
    counted by direct addressing; what is left over is sorted and counted as coordinates.
    """
    across = (size >> TILE_BITS) + 1
    tile = (left >> TILE_BITS) * across + (right >> TILE_BITS)
    filled, held = np.unique(tile, return_counts=True) if across > 2000 else (np.arange(across**2), np.bincount(tile, minlength=across**2))
    which = np.empty(len(left), np.int64)
    rest = np.ones(len(left), bool)
    found: list[tuple[np.ndarray, ...]] = []
    known = 0
    low = (1 << TILE_BITS) - 1
    for dense in filled[held >= DENSE_SHARE * (1 << 2 * TILE_BITS)].tolist():
        inside = np.flatnonzero(tile == dense)
        cell = (left[inside] & low) << TILE_BITS | right[inside] & low
        counts = np.bincount(cell, minlength=1 << 2 * TILE_BITS)
        cells = np.flatnonzero(counts)
        number = np.cumsum(counts > 0) - 1
        which[inside] = known + number[cell]
        rest[inside] = False
        top, side = divmod(dense, across)
        found.append(((top << TILE_BITS) + (cells >> TILE_BITS), (side << TILE_BITS) + (cells & low), counts[cells]))
        known += len(cells)
    keys, at, counts = np.unique(left[rest] * size + right[rest], return_inverse=True, return_counts=True)
    which[rest] = known + at
    found.append((keys // size, keys % size, counts))
    return (*(np.concatenate(x) for x in zip(*found)), which)


def _keys(packed: list[bytes], words: bool) -> pa.Array:
    return pa.array([w for p in packed for w in unpack_words(p)], pa.binary()) if words else \
        pa.array(np.concatenate([unpack(p) for p in packed]))


def _frequent(words: bool, min_count: int, buckets: int, last: bool) -> Callable[[pa.Table], tuple]:
    # The keys of a bucket that are frequent over all blocks, with ids in the order of their counts;
    # then, unless this is the last level, one row for every block, which says which of its phrases have one.
    def count(group: pa.Table) -> tuple:
        parts = [_keys([data], words) for data in group.column("keys").to_pylist()]
        coded = pa.concat_arrays(parts).dictionary_encode()
        at = coded.indices.to_numpy()
        counts = np.concatenate([unpack(c) for c in group.column("counts").to_pylist()])
        order = np.argsort(at, kind="stable")
        totals = np.add.reduceat(counts[order], np.flatnonzero(np.diff(at[order], prepend=-1)))
        often = np.flatnonzero(totals >= min_count)
        often = often[np.argsort(-totals[often], kind="stable")]
        ids = np.full(len(totals), -1)
        # Buckets take turns, so that ids follow frequency in the whole corpus too, as nearly as buckets are alike.
        ids[often] = np.arange(len(often)) * buckets + group.column("bucket")[0].as_py()
        keys = coded.dictionary.take(pa.array(often))
        keys = np.array([k.decode() for k in keys.to_pylist()], object) if words else keys.to_numpy()

        own = ids[at]
        held = np.flatnonzero(own >= 0)
        starts = np.cumsum([0, *map(len, parts)])
        cuts = np.searchsorted(held, starts).tolist()
        blocks = np.flatnonzero(np.diff(cuts)) if not last else np.zeros(0, np.int64)
        first = group.column("first").to_pylist()
        codes, known = np.full((2, len(often) + len(blocks)), None, object)
        for row, i in enumerate(blocks.tolist(), len(often)):
            mine = held[cuts[i]:cuts[i + 1]]
            codes[row], known[row] = pack(mine - starts[i] + first[i]), pack(own[mine])
        none = np.full(len(blocks), -1)
        return (np.append(ids[often], none), np.append(keys, np.full(len(blocks), None, object) if words else none),
                np.append(totals[often], none), np.append(np.full(len(often), -1), group.column("block").to_numpy()[blocks]), codes, known)

    return count


def _longer(buckets: int, last: bool) -> Callable[[pa.Table], tuple]:
    # A block's text in ids of this level, and from it the pairs that make up the next level.
    # The last level needs no text.
    def pair(group: pa.Table) -> tuple:
        text = group.column("codes").is_valid()
        codes, places = (group.filter(text).column(c)[0].as_py() for c in ("codes", "places"))
        codes = unpack(codes, np.int32)
        if places is not None:
            codes = np.append(unpack(places, np.int32), -1)[codes]
        known = group.filter(pc.invert(text))
        code, ids = (np.concatenate([np.zeros(0, np.int64), *map(unpack, known.column(c).to_pylist())]) for c in ("known", "ids"))
        order = np.argsort(ids)
        place = np.full(max(codes.max(initial=0), code.max(initial=0)) + 2, -1)  # the last entry serves for -1
        place[code[order]] = np.arange(len(order))
        ids = ids[order]
        line = place[codes]
        line = line[(line >= 0) | (np.append(-1, line[:-1]) >= 0)]  # one gap is as good as many
        left, right = line[:-1], line[1:]
        pairs = np.flatnonzero((left >= 0) & (right >= 0))
        a, b, n, which = count_pairs(left[pairs], right[pairs], len(ids) + 1)
        keys = ids[a] << 32 | ids[b]
        bucket = ((keys.view(np.uint64) * MIX >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((keys, bucket))
        keys = keys[order]
        longer = np.full(0 if last else len(left), -1, np.int32)
        if not last:
            longer[pairs] = np.argsort(order)[which]
        return _counted(group.column("block")[0].as_py(), bucket[order], lambda start, end: pack(keys[start:end]), n[order], longer)

    return pair


def frequent_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> tuple[list[DataFrame], DataFrame]:
    """All phrases of up to ``max_words`` words that occur at least ``min_count`` times in their language.

    Returns one table per length, and the number of words ``total`` per ``lang``.  A table has ``id``
    (low for frequent phrases), ``lang``, ``phrase``, its count ``n``, the counts of its ``starts``
    and ``ends`` of one word, two words and so on, its ``last`` word and, from two words on, the ids
    ``left`` and ``right`` of the phrases without its last and its first word.  There may be up to
    two billion frequent phrases of each length.
    """
    buckets = BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = save(word_table(docs, buckets), "phrase-words")
    totals = rows.groupBy("lang").agg(F.coalesce(F.sum("words"), F.lit(0)).alias("total"))
    levels: list[DataFrame] = []
    for length in range(1, max_words + 1):
        words = not levels
        kind = "string" if words else "long"
        found = save(map_groups(rows.where("bucket >= 0").select("block", "bucket", "first", "keys", "counts"), "bucket",
                                _frequent(words, min_count, buckets, length == max_words),
                                f"id long, key {kind}, n long, block long, known binary, ids binary"), "phrase-ids")
        ranked = found.where("id >= 0")
        if words:
            word = F.substring_index("key", " ", -1)
            levels.append(ranked.select("id", F.expr("left(key, length(key) - length(substring_index(key, ' ', -1)) - 1)").alias("lang"),
                                        word.alias("phrase"), "n", F.array("n").alias("starts"), F.array("n").alias("ends"), word.alias("last")))
        else:
            first = levels[-1].select(F.col("id").alias("left"), "lang", F.col("phrase").alias("_start"), "starts")
            second = levels[-1].select(F.col("id").alias("right"), "ends", "last")
            parts = ranked.select("id", "n", F.shiftright("key", 32).alias("left"), F.col("key").bitwiseAND(0xFFFFFFFF).alias("right"))
            levels.append(save(parts.join(first, "left").join(second, "right").select(
                "id", "lang", F.concat_ws(" ", "_start", "last").alias("phrase"), "n",
                F.concat("starts", F.array("n")).alias("starts"), F.concat("ends", F.array("n")).alias("ends"),
                "last", "left", "right"), "phrases"))
        if length < max_words:
            known = found.where("id < 0").select("block", "known", "ids")
            text = rows.where("codes is not null").select("block", "codes", "places")
            rows = save(map_groups(known.unionByName(text, allowMissingColumns=True), "block", _longer(buckets, length + 1 == max_words), COUNTED), "phrase-pairs")
    return levels, totals


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases per language by how firmly they hold together.

    Words are what stands between spaces and tabs, with A-Z in lower case; phrases never span a
    full stop, comma, colon, semicolon, question or exclamation mark or line break.  A phrase that
    occurs ``a`` times scores ``2000000 a / (l + r)``, rounded down, where ``l`` and ``r`` count its two
    parts at the cut that gives the lowest score.  Phrases that mostly occur within a longer one are
    left out.  Documents without a language count as ``und``; null and empty texts hold no words;
    repeated rows count each time.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` is the number of words of the language.
    """
    levels, totals = frequent_phrases(docs, max_words, min_count)
    scored = []
    for length, phrases in enumerate(levels[1:], 2):
        if length < max_words:
            around = levels[length].select(F.explode(F.array("left", "right")).alias("id"), F.col("n").alias("_around"))
            phrases = (phrases.join(around.groupBy("id").agg(F.max("_around").alias("_around")), "id", "left")
                       .where(F.coalesce(100 * F.col("_around") < COVERED_PERCENT * F.col("n"), F.lit(True))))
        # Decimal products stay exact beyond 64 bits.
        cuts = F.array(*[F.expr(
            f"named_struct('score', (cast(n as decimal(38,0)) * {SCORE_SCALE}) div (cast(starts[{k - 1}] as decimal(38,0)) + ends[{length - k - 1}]), "
            f"'k', {k}, 'l', starts[{k - 1}], 'r', ends[{length - k - 1}])") for k in range(1, length)])
        scored.append(phrases.select("lang", "phrase", F.col("n").alias("a"), F.array_min(cuts).alias("cut")))
    found = scored[0]
    for more in scored[1:]:
        found = found.unionByName(more)
    found = found.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    for keys in (["lang", part], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of ``documents`` that hold together, for each language."""
    return collocations(table(spark, folder, "documents"))
