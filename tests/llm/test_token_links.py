"""Alignment of two tokenizers against a plain merge of whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from exprspark.llm import token_links
from exprspark.llm.bpe import byte_letters

TEXTS = ["Hello there, world!", "", None, "a  b\n c\n  d \t e", " lead", "trail ", "two  ", "▁ marks", "x ▁", "naïve 日本語 😀 text",
         "<|endoftext|> and <s> stay text", "<0x41>", "   ", " ", "\n", "the cat and the dog " * 700, "the cat \x1c the", "z" * 3000,
         " " * 5000 + "end", "Hello there, world!"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_alignment(texts):
    """Groups, links and scores by whole-text encoding and a merge with two pointers."""
    a = Tokenizer.from_file(path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    letters = byte_letters()
    found = []
    for text in texts:
        groups, links = [], []
        if text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            raw_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
            raw_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
            if b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
                end_a = end_b = i = j = 0
                own_a, own_b = [], []
                while i < len(ids_a) or j < len(ids_b):
                    if end_a <= end_b:
                        end_a += len(raw_a[i])
                        own_a.append(ids_a[i])
                        i += 1
                    else:
                        end_b += len(raw_b[j])
                        own_b.append(ids_b[j])
                        j += 1
                    if end_a == end_b:
                        groups.append((own_a, own_b))
                        links.append((own_a[-1], own_b[-1]))
                        own_a, own_b = [], []
        found.append((groups, links))
    counts = Counter(link for _, links in found for link in links)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    for groups, links in found:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
               sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
               hashlib.sha256(written.encode()).hexdigest() if written else "")


def test_alignment_equals_a_plain_merge(spark, docs_of, tmp_path, monkeypatch):
    docs = docs_of(TEXTS).selectExpr("*", "1 as block", "2 as n", "3 as a", "'x' as links")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    for block, lane in ((100, 3), (token_links.BLOCK_CHARS, token_links.LANE_WORDS)):
        monkeypatch.setattr(token_links, "BLOCK_CHARS", block)
        monkeypatch.setattr(token_links, "LANE_WORDS", lane)
        got = sorted(token_links.document_alignments(spark, str(tmp_path)).collect())
        assert [tuple(r)[1:] for r in got] == list(plain_alignment(TEXTS))


def test_groups_are_written_in_order(spark, docs_of):
    aligned = token_links.align_tokens(docs_of(["Hello"]), path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))
    a = Tokenizer.from_file(path("byte_bpe_50k.json")).encode(" Hello").ids
    b = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model")).encode("Hello")
    assert aligned.where("doc_id = 1").first().groups == f"{a[0]}|{b[0]}" and len(a) == len(b) == 1


def test_tables_without_tokens(spark, docs_of):
    files = path("byte_bpe_50k.json"), path("piece_bpe_32k.model")
    empty = token_links.score_links(token_links.align_tokens(docs_of(["a"]).where("false"), *files))
    assert empty.isEmpty() and empty.columns == ["doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum"]
    rows = token_links.score_links(token_links.align_tokens(docs_of([None, ""]).selectExpr("null as doc_id", "text"), *files)).collect()
    assert [tuple(r) for r in rows] == [(None, 0, 0, 0, 0, 0)] * 2
