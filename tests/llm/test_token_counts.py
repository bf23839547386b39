"""Token counts against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from exprspark.llm import token_counts

LONG = "Größe d'un été, 1234 don't  stop!\n" * 3000
TEXTS = ["", None, "It's HERE   now", "été ́x", "<|endoftext|> a <|startoftext|>b", "a b\tc\n\nd",
         " lead and trail ", "x" * 60_000, " " * 60_000, LONG, LONG.replace(" ", "  "), "日本語 と 한국어 " * 500, "It's HERE   now"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_those_of_whole_texts(spark, docs_of, name):
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        want = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in TEXTS]
    else:
        want = list(map(len, sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(name)).encode([t or "" for t in TEXTS])))
    docs = docs_of(TEXTS).selectExpr("*", "1 as n_tokens", "2 as n_bytes", "3 as _text")
    got = sorted(token_counts.count_tokens(docs, tokenizer_path(name)).collect())
    assert [r.n_tokens for r in got] == want
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in TEXTS]
    assert [r.over_limit for r in got] == [n > 2048 for n in want]


def test_pieces_split_long_texts_only_where_words_part():
    assert list(token_counts.pieces("ab cd  ef gh", 2)) == ["ab", " cd  ef", " gh"]
    assert list(token_counts.pieces("ab- cd", 1)) == ["ab- cd"]
    count = token_counts.counter(tokenizer_path("word_bpe_49k.json"), open(tokenizer_path("word_bpe_49k.json"), "rb").read())
    whole = token_counts.text_lengths(TEXTS, count, False, piece_chars=10**9)
    assert (token_counts.text_lengths(TEXTS, count, False, batch_chars=50, piece_chars=7) == whole).all()


def test_an_empty_table_has_no_counts(spark, docs_of):
    counts = token_counts.count_tokens(docs_of(["a"]).where("false"), tokenizer_path("word_bpe_49k.json"))
    assert counts.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"] and counts.isEmpty()
