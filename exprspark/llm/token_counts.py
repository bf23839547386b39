"""Token counts of whole texts, for budgets and length limits, without keeping any ids."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprspark.llm.common import table

# Characters of text that one call of the tokenizer gets.
BATCH_CHARS = 1_000_000
# Longer texts are split at safe boundaries into pieces of about this size.
PIECE_CHARS = 50_000
# A single space between two letters or digits.  Word patterns start a new word there, text
# normalisation never joins what stands on its two sides, and no special token spans it.
SAFE = re.compile(r"(?<=\w) (?=\w)")
# Longest text, in tokens, that counts as within the limit.
TOKEN_LIMIT = 2048


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """A text in pieces whose token counts add up to its own; every piece but the first starts with a space.

    A piece ends at the first safe boundary after ``size`` characters.  A text without one stays whole.
    """
    start = 0
    while len(text) - start > size and (cut := SAFE.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _json_counter(definition: bytes) -> Callable[[list[str]], list[int]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: list(map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False)))


def _model_counter(definition: bytes) -> Callable[[list[str]], list[int]]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    if any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size())):
        raise ValueError("tokens of this model span words, so texts cannot be split")
    # A later piece gives up its space, because the model puts one before every text.
    return lambda texts: list(map(len, model.encode(texts, num_threads=1)))


_COUNTERS: dict[str, tuple[bytes, Callable]] = {}


def counter(path: str, definition: bytes) -> Callable[[list[str]], list[int]]:
    """The worker's function from texts to token counts; it outlives the task."""
    if path not in _COUNTERS or _COUNTERS[path][0] != definition:
        _COUNTERS[path] = definition, (_model_counter if path.endswith(".model") else _json_counter)(definition)
    return _COUNTERS[path][1]


def text_lengths(texts: list[str | None], count: Callable[[list[str]], list[int]], bare: bool,
                 batch_chars: int = BATCH_CHARS, piece_chars: int = PIECE_CHARS) -> np.ndarray:
    """Token counts of ``texts``, counted in batches of about equal size.

    ``bare`` drops the space that starts a later piece, for models that add it themselves.
    """
    totals = np.zeros(len(texts), np.int64)
    owners: list[int] = []
    batch: list[str] = []
    held = 0

    def flush() -> None:
        np.add.at(totals, owners, count(batch))
        owners.clear()
        batch.clear()

    for i, text in enumerate(texts):
        for number, piece in enumerate(pieces(text or "", piece_chars)):
            owners.append(i)
            batch.append(piece[1:] if bare and number else piece)
            held += len(piece)
            if held >= batch_chars:
                flush()
                held = 0
    if batch:
        flush()
    return totals


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """The columns ``keep`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of each whole text.

    ``tokenizer_file`` is a ``.json`` file of the ``tokenizers`` library or a ``.model`` file of
    ``sentencepiece``, read once by the caller and sent to the workers.  No begin, end or padding
    tokens are counted and nothing is cut off.  Null and empty texts have no tokens; repeated rows
    are counted each; other columns play no part.
    """
    with open(tokenizer_file, "rb") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    bare = tokenizer_file.endswith(".model")
    source = docs.select(*keep, F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                         F.col(text_col).alias("_text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer_file, definition.value)
        for batch in batches:
            lengths = text_lengths(batch.column("_text").to_pylist(), count, bare)
            yield pa.record_batch([*(batch.column(c) for c in (*keep, "n_bytes")), pa.array(lengths)],
                                  names=[*keep, "n_bytes", "n_tokens"])

    schema = source.select(*keep, "n_bytes", F.lit(0).cast("long").alias("n_tokens")).schema
    return source.mapInArrow(work, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document of ``documents``; by default by ``word_bpe_49k.json`` in $TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(table(spark, folder, "documents"), path)
