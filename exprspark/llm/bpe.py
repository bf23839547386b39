"""Byte-level BPE over whole texts, encoded fragment by fragment between certain cuts."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from exprspark.llm.common import table

WHITE = b" \t\n\r\x0b\x0c"
# How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Fragments whose ids a worker remembers before it starts afresh; this bounds memory, not work.
REMEMBERED = 400_000


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


# Longest fragment in bytes that the fast merger gets; its split pattern needs a stack as deep as a run of spaces.
LONG_FRAGMENT = 20_000


class Fragments(dict):
    """Packed ids of fragments, merged when first asked for; ``whole`` merges long ones."""

    def __init__(self, merger: tiktoken.Encoding, whole: Callable[[str], list[int]]):
        super().__init__()
        self.merge, self.whole = merger.encode_ordinary, whole

    def __missing__(self, fragment: bytes) -> bytes:
        merge = self.merge if len(fragment) <= LONG_FRAGMENT else self.whole
        ids = self[fragment] = array("i", merge(fragment.decode("utf-8"))).tobytes()
        return ids


class FragmentCoder:
    """Encodes and decodes texts as the ``tokenizers`` library does with a byte-level BPE file.

    The file must number its tokens in the order of their merges; ``tiktoken`` then merges the
    fragments to the same ids, several times faster.

    Two neighbouring bytes that no vocabulary token holds side by side can never be merged,
    so a cut between them is certain.  Cuts are made where such a pair ends in ASCII white
    space that follows something else: there the library's split pattern, which looks ahead
    over white space but never back, also reads both sides as it reads the whole.  Fragments
    are therefore encoded on their own, each distinct one once, and their ids concatenated.
    Special tokens in a text are split off first, as the library does.
    """

    def __init__(self, definition: str):
        self.definition, self.library = definition, None
        read = json.loads(definition)
        vocab, letters = read["model"]["vocab"], byte_letters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in read["model"]["merges"]]
        ids = [vocab[left + right] for left, right in merges]
        if ids != sorted(ids) or read["normalizer"] or read["pre_tokenizer"]["type"] != "ByteLevel" \
                or read["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("not a byte-level BPE tokenizer with ids in merge order")
        special = {t["content"]: t["id"] for t in read["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in vocab.items() if t not in special}
        self.merger = tiktoken.Encoding("fragments", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = {t.encode("utf-8"): np.int32(i).tobytes() for t, i in special.items()}
        self.pieces = {i: t for t, i in ranks.items()} | {i: t.encode("utf-8") for t, i in special.items()}
        merged = {pair for token in ranks for pair in zip(token, token[1:])}
        # Bytes after which white space may belong to the same token: no cut there.
        bound = bytes(sorted({a for a, b in merged if b in WHITE and a not in WHITE}))
        more = rb"(?:(?<=[%b])[%b]+[^%b]*)*" % (re.escape(bound), WHITE, WHITE) if bound else b""
        self.fragment = re.compile(rb"[%b]*[^%b]+%b|[%b]+" % (WHITE, WHITE, more, WHITE))
        self.specials = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") if self.special else None
        self.uncertain = re.compile(rb"[%b\0] |\0" % (WHITE + re.escape(bound)))
        self.known = Fragments(self.merger, self._whole)

    def _whole(self, fragment: str) -> list[int]:
        if self.library is None:
            self.library = Tokenizer.from_str(self.definition)
            self.library.encode_special_tokens = True  # texts are split at special tokens before
            self.library.no_truncation()
            self.library.no_padding()
        return self.library.encode(fragment, add_special_tokens=False).ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers; null counts as empty."""
        out = []
        for text in texts:
            if len(self.known) > REMEMBERED:
                self.known = Fragments(self.merger, self._whole)
            raw = (text or "").encode("utf-8")
            if self.specials is None or not self.specials.search(raw):
                out.append(b"".join(map(self.known.__getitem__, self._cut(raw))))
            else:
                out.append(b"".join(self.special[part] if part in self.special
                                    else b"".join(map(self.known.__getitem__, self._cut(part)))
                                    for part in self.specials.split(raw)))
        return out

    def _cut(self, raw: bytes) -> list[bytes]:
        """Fragments of a text, from one certain cut to the next."""
        if self.uncertain.search(raw):
            return self.fragment.findall(raw)
        return raw.replace(b" ", b"\0 ").split(b"\0")  # every space follows something it never joins

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, np.int32).tolist())).decode("utf-8", "replace")


_CODERS: dict[int, FragmentCoder] = {}


def coder(definition: str) -> FragmentCoder:
    """The worker's coder for a tokenizer definition; it outlives the task."""
    key = hash(definition)
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = FragmentCoder(definition)
    return _CODERS[key]


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default that of ``byte_bpe_50k.json`` in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """An Arrow column of integer lists from packed ids."""
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, text_col: str = "text",
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode each whole text and decode its ids again.

    Returns the columns ``keep`` with ``ids`` (array of int) and ``decoded`` (the text that the
    ids stand for).  Null and empty texts have no ids and decode to the empty string.  The
    tokenizer file is read once by the caller and sent to the workers.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_definition(tokenizer_file))
    source = docs.select(*keep, F.col(text_col).alias("_text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                packed = own.encode(part.column("_text").to_pylist())
                yield pa.record_batch([*(part.column(c) for c in keep), id_lists(packed),
                                       pa.array(map(own.decode, packed), pa.string())],
                                      names=[*keep, "ids", "decoded"])

    schema = source.select(*keep, F.array(F.lit(0)).alias("ids"), F.lit("").alias("decoded")).schema
    return source.mapInArrow(work, schema)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its number of tokens and digests of its ids and decoded text."""
    coded = encode_documents(table(spark, folder, "documents"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_corpus(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``ids`` of each text and ``exact``: whether they decode to it again."""
    coded = encode_documents(docs, keep=("doc_id", "source", "text"))
    return coded.select("doc_id", "source", "ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))
