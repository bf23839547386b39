"""Alignment of two tokenizers over the same texts: where their tokens end together, and which ids match.

Texts are aligned in blocks of some million characters.  What a block needs to know about the
whole corpus (how often each pair of ids is linked) is looked up by its distinct pairs, so the
join grows with the blocks and not with the tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprspark.llm.bpe import byte_letters
from exprspark.llm.common import blocks_of, map_groups, save, table

# Characters of text in a block; a longer text is a block of its own.
BLOCK_CHARS = 3_000_000
# Words in one lane of the merge.  Long documents take several lanes, which run side by side.
LANE_WORDS = 256
# Distinct words whose ids a worker remembers before it starts afresh; this bounds memory, not work.
REMEMBERED = 400_000
# Distinct words that one call of a tokenizer gets.
BATCH_WORDS = 10_000
# A space after anything but white space starts a new word for both tokenizers, so both end a token before it.
WORDS = re.compile(r"(?<=\S) ")


class Tokens(NamedTuple):
    """The ids of many words one after another, and how many each word has."""

    ids: np.ndarray
    sizes: np.ndarray


class TokenizerPair:
    """Ids of words under a byte-level BPE file (A) and a sentencepiece model (B).

    Every word stands for itself with one space before it, which B adds on its own.
    """

    def __init__(self, definition_a: bytes, definition_b: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_buffer(definition_a)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=definition_b)
        letters = byte_letters()
        special = {t["id"] for t in json.loads(definition_a)["added_tokens"]}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = token.encode() if i in special else bytes(letters[c] for c in token)
        self.space = self.b.piece_to_id("▁")
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("tokens of this model span words")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in x], np.int64) for x in (self.bytes_a, self.bytes_b))
        # Each id as text with the sign that follows it: a comma, or what ends its side of a group.
        self.written = pa.array([f"{i}{end}" for size, ends in ((len(self.bytes_a), ",|"), (len(pieces), ",;"))
                                 for i in range(size) for end in ends], pa.large_string())
        self.forget()

    def ids(self, words: list[str]) -> tuple[np.ndarray, Tokens, Tokens, np.ndarray]:
        """Places of ``words`` in what follows: the A ids and the B ids of all words known so far, and for
        each whether both stand for exactly its bytes."""
        if len(self.places) > REMEMBERED:
            self.forget()
        new = [w for w in words if w not in self.places]
        if new:
            raw = [f" {w}".encode() for w in new]
            same = np.ones(len(new), bool)
            for side, encode, tokens in ((0, self._encode_a, self.bytes_a), (1, self._encode_b, self.bytes_b)):
                lists = [ids for at in range(0, len(new), BATCH_WORDS) for ids in encode(new[at:at + BATCH_WORDS])]
                sizes = np.fromiter(map(len, lists), np.int64, len(lists))
                ids = np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum())
                self.known[side] = Tokens(*map(np.append, self.known[side], (ids, sizes)))
                spelled = (b"".join(map(tokens.__getitem__, ids)) for ids in lists)
                same &= np.fromiter(map(eq, spelled, raw), bool, len(raw))
            self.same = np.append(self.same, same)
            self.places.update(zip(new, range(len(self.places), len(self.same))))
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)), *self.known, self.same

    def forget(self) -> None:
        """Start afresh with no known words."""
        none = np.zeros(0, np.int64)
        self.places: dict[str, int] = {}
        self.known = [Tokens(none, none), Tokens(none, none)]
        self.same = np.zeros(0, bool)

    def _encode_a(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]

    def _encode_b(self, words: list[str]) -> list[list[int]]:
        # The library gives an empty text no tokens, not even its space.
        return [ids or [self.space] for ids in self.b.encode(words, num_threads=1)]


_PAIRS: dict[str, TokenizerPair] = {}


def tokenizer_pair(definition_a: bytes, definition_b: bytes) -> TokenizerPair:
    """The worker's tokenizers; they outlive the task."""
    key = hashlib.sha256(definition_a + definition_b).hexdigest()
    if key not in _PAIRS:
        _PAIRS.clear()
        _PAIRS[key] = TokenizerPair(definition_a, definition_b)
    return _PAIRS[key]


def _spread(tokens: Tokens, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # The ids of the words numbered ``at`` one after another, and where each word ends.
    starts, own = np.cumsum(tokens.sizes) - tokens.sizes, tokens.sizes[at]
    ends = np.cumsum(own)
    return tokens.ids[np.repeat(starts[at] - ends + own, own) + np.arange(own.sum())], ends


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, lanes_a: np.ndarray, lanes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens of A and of B that end together, found by merging all lanes in lockstep.

    ``ends`` are the byte offsets at which tokens end, ``lanes`` the positions after the last
    token of each lane.  Both sides of a lane end at the same byte.  Every step compares one
    token of A and one of B in each lane that is still open, notes those that end together and
    moves past the one that ends first.
    """
    at_a, at_b = (np.concatenate([[0], x[:-1]]) for x in (lanes_a, lanes_b))
    stop = lanes_a
    keep = at_a < stop
    at_a, at_b, stop = at_a[keep], at_b[keep], stop[keep]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(at_a):
        end_a, end_b = ends_a[at_a], ends_b[at_b]
        both = end_a == end_b
        found.append((at_a[both], at_b[both]))
        at_a = at_a + (end_a <= end_b)
        at_b = at_b + (end_b <= end_a)
        keep = at_a < stop
        if not keep.all():
            at_a, at_b, stop = at_a[keep], at_b[keep], stop[keep]
    if not found:
        return (np.zeros(0, np.int64),) * 2
    linked_a, linked_b = (np.sort(np.concatenate(x)) for x in zip(*found))
    return linked_a, linked_b


def align_texts(texts: list[str | None], pair: TokenizerPair) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], np.ndarray]:
    """Align a block of texts.

    Returns per text the numbers of A tokens, B tokens and links and the written groups; then
    all links in order, each as id of A and id of B.
    """
    words: list[str] = []
    n_words = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        if text:
            own = WORDS.split(text)
            n_words[i] = len(own)
            words += own
    coded = pa.array(words, pa.large_string()).dictionary_encode()
    places, known_a, known_b, same = pair.ids(coded.dictionary.to_pylist())
    at = places[coded.indices.to_numpy()]
    owner = np.repeat(np.arange(len(texts)), n_words)
    # A text with a word that either side spells otherwise has no tokens at all.
    whole = np.bincount(owner[~same[at]], minlength=len(texts)) == 0
    at, n_words = at[whole[owner]], n_words * whole
    (ids_a, word_a), (ids_b, word_b) = _spread(known_a, at), _spread(known_b, at)
    last = np.cumsum(n_words)
    first = last - n_words
    # Lanes end with their document or after so many of its words.
    place = np.arange(len(at)) - np.repeat(first, n_words)
    lane_ends = np.union1d(np.flatnonzero(place % LANE_WORDS == LANE_WORDS - 1), last[n_words > 0] - 1)
    linked_a, linked_b = common_ends(np.cumsum(pair.sizes_a[ids_a]), np.cumsum(pair.sizes_b[ids_b]),
                                     word_a[lane_ends], word_b[lane_ends])
    stop_a, stop_b = (np.concatenate([[0], x])[last] for x in (word_a, word_b))
    n_links = np.diff(np.searchsorted(linked_a, stop_a), prepend=0)

    # In writing, a group's A tokens stand before its B tokens.
    cut_a, cut_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
    cut_a[linked_a] = cut_b[linked_b] = True
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    codes = np.empty(len(ids_a) + len(ids_b), np.int64)
    codes[np.arange(len(ids_a)) + np.concatenate([[0], linked_b + 1])[group_a]] = 2 * ids_a + cut_a
    codes[np.arange(len(ids_b)) + np.append(linked_a + 1, 0)[group_b]] = 2 * (len(pair.bytes_a) + ids_b) + cut_b
    signs = pair.written.take(pa.array(codes))
    offsets = np.frombuffer(signs.buffers()[1], np.int64)[signs.offset:signs.offset + len(signs) + 1]
    data = signs.buffers()[2]
    ends = offsets[stop_a + stop_b] if len(codes) else np.zeros(len(texts), np.int64)
    text = memoryview(data) if data is not None else memoryview(b"")
    groups = [str(text[a:max(a, b - 1)], "ascii") for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
    return (np.diff(stop_a, prepend=0), np.diff(stop_b, prepend=0), n_links, groups,
            np.stack([ids_a[linked_a], ids_b[linked_b]]))


def align_tokens(docs: DataFrame, file_a: str, file_b: str, text_col: str = "text") -> DataFrame:
    """Align the tokens of ``file_a`` (byte-level BPE) and ``file_b`` (sentencepiece) in each whole text.

    Both tokenizers read the text with one space before it; strings of special tokens are plain
    text.  Where tokens of both end at the same byte, a group ends and the two tokens are linked.

    Two kinds of rows come back, in blocks.  Documents have ``doc_id, n_a, n_b, n_links``,
    ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of A and of B, group by group) and ``links`` (for each
    link in order, the number of its pair in the block, as packed 32-bit integers).  Pairs have
    their number ``pair``, the ids ``a`` and ``b``, and ``n``, their links in the block.

    Null and empty texts, and texts that a tokenizer changes, have no tokens.  Repeated rows and
    rows without an id count each as a document; other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast([open(path, "rb").read() for path in (file_a, file_b)])
    names = ["block", "doc_id", "n_a", "n_b", "n_links", "groups", "links", "pair", "a", "b", "n"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*shared.value)
        block = TaskContext.get().partitionId() << 32
        for held in blocks_of(batches, "text", BLOCK_CHARS):
            n_a, n_b, n_links, groups, links = align_texts(held.column("text").to_pylist(), pair)
            distinct, at, n = np.unique(links[0] << 32 | links[1], return_inverse=True, return_counts=True)
            ends = np.cumsum(n_links)
            packed = [at[e - m:e].astype(np.int32).tobytes() for e, m in zip(ends, n_links)]
            docs_, pairs = len(groups), len(distinct)
            yield pa.record_batch([pa.array(np.full(docs_, block)), held.column("doc_id").combine_chunks(),
                                   *map(pa.array, (n_a, n_b, n_links)), pa.array(groups, pa.string()),
                                   pa.array(packed, pa.binary()), pa.nulls(docs_, pa.int32()), pa.nulls(docs_, pa.int32()),
                                   pa.nulls(docs_, pa.int32()), pa.nulls(docs_, pa.int64())], names=names)
            yield pa.record_batch([pa.array(np.full(pairs, block)), *(pa.nulls(pairs, pa.int64()) for _ in range(4)),
                                   pa.nulls(pairs, pa.string()), pa.nulls(pairs, pa.binary()),
                                   pa.array(np.arange(pairs, dtype=np.int32)), pa.array((distinct >> 32).astype(np.int32)),
                                   pa.array((distinct & 0xFFFFFFFF).astype(np.int32)), pa.array(n)], names=names)
            block += 1

    return docs.select(F.col("doc_id").cast("long"), F.col(text_col).alias("text")).mapInArrow(
        work, "block long, doc_id long, n_a long, n_b long, n_links long, groups string, links binary, "
              "pair int, a int, b int, n long")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair ``a, b`` is linked in the corpus (``count``), and whether no pair of its ``b`` is linked more (``best``)."""
    counted = aligned.where("pair is not null").groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = counted.groupBy("b").agg(F.max("count").alias("most"))  # one row for each id of B
    return counted.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, keep: tuple[str, ...] = ("n_a", "n_b", "n_links")) -> DataFrame:
    """Per document of a saved alignment: ``n_best``, its links that are the best of their B id, and ``count_sum``.

    ``keep`` names further columns of the documents to return.
    """
    looked_up = aligned.where("pair is not null").join(link_counts(aligned), ["a", "b"])
    rows = looked_up.select("block", "pair", "count", "best").unionByName(
        aligned.where("pair is null").select("block", "doc_id", *keep, "links"), allowMissingColumns=True)

    def score(group: pa.Table) -> tuple:
        number = group.column("pair").to_numpy()
        pairs = ~np.isnan(number)
        counts, best = np.zeros((2, int(pairs.sum())), np.int64)
        at = number[pairs].astype(np.int64)
        counts[at] = group.column("count").to_numpy()[pairs]
        best[at] = group.column("best").to_numpy()[pairs].astype(np.int64)
        own = group.filter(pa.array(~pairs))
        links = [np.frombuffer(x, np.int32) for x in own.column("links").to_pylist()]
        return (*(np.array(own.column(c).to_pylist(), object) for c in ("doc_id", *keep)),
                np.array([best[x].sum() for x in links], np.int64), np.array([counts[x].sum() for x in links], np.int64))

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.select("doc_id", *keep).schema)
    return map_groups(rows, "block", score, f"{kept}, n_best long, count_sum long")


def document_alignments(spark: SparkSession, folder: str, file_a: str | None = None, file_b: str | None = None) -> DataFrame:
    """Alignment of two tokenizers over ``documents``, with digests of the groups.

    By default those of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in $TOKENIZER_DIR.
    """
    file_a = file_a or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    file_b = file_b or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = save(align_tokens(table(spark, folder, "documents"), file_a, file_b)
                   .withColumn("groups_sha256", digest).drop("groups"), "token-links")
    return score_links(aligned, ("n_a", "n_b", "n_links", "groups_sha256")).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
