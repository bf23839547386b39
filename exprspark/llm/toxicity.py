"""Toxic text scores that see through disguised spellings."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprspark.llm.common import table

# Letters that digits and signs stand for in disguised spellings.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
SIGNS = re.escape("".join(STANDS_FOR))
# Single characters set apart by spaces, and a quick test for them.
SINGLE = rf"(?:[^\W_]|[{SIGNS}])"
SPACED = re.compile(rf"(?<!\S){SINGLE}(?:\s{SINGLE}(?!\S)){{3,}}")
MAYBE_SPACED = re.compile(rf"\s{SINGLE}\s{SINGLE}\s")
# Words that mix letters with signs, have marks between letters, or letters held down.
DISGUISED = re.compile(rf"(?:[a-z][^\s]*[{SIGNS}]|[{SIGNS}][^\s]*[a-z]|[a-z][.\-_]+[a-z]|([^\W\d_])\1\1)")
HELD_DOWN = re.compile(r"(.)\1\1")
TRAILING = "!?.,;:*|+()'\""
WORD = re.compile(r"[^\W\d_]+")
DOUBLED = re.compile(r"(.)\1+")
# One character for all that a sign may confuse; words that look different differ in any disguise.
LOOKS = str.maketrans({**dict.fromkeys("aeioul0134!|*@", "a"), **dict.fromkeys("bg689", "b"), "2": "z", "5": "s", "$": "s",
                       "7": "t", "+": "t", "(": "c", **dict.fromkeys(".-_,;:?)'\"", None)})
# Symbols of the language model: a gap, a to z, and any other letter.
SYMBOLS = 28
CLASS = np.zeros(256, np.int64)
CLASS[[*range(97, 123)]] = CLASS[[*range(65, 91)]] = np.arange(1, 27)
CLASS[128:] = 27
# Log costs of the channel: a letter held down, a mark that means nothing or a gap, a sign for a letter or a gap.
HELD, MARK, MARK_GAP, SIGN, SIGN_GAP = -1.0, -0.1, -2.5, -0.5, -6.0
# Labelled rows that the classifier is fitted on.
TRAINING_ROWS = 20_000
# A word counts as evidence when chance would set the classes this far apart once in 15,000 words.
EVIDENCE = 16.0
# Words whose reading a worker remembers before it starts afresh; this bounds memory, not work.
REMEMBERED = 400_000


def count_letters(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probabilities of each symbol after each two, over all texts.

    Every task counts its own texts, and Spark adds at most ``SYMBOLS ** 3`` counts a task.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    k = CLASS[np.frombuffer(f"  {text}  ".encode(), np.uint8)]
                    seen += np.bincount((k[:-2] * SYMBOLS + k[1:-1]) * SYMBOLS + k[2:], minlength=SYMBOLS ** 3)
        at = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(at), pa.array(seen[at])], names=["code", "n"])

    found = docs.select(text_col).mapInArrow(work, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    counts = np.full(SYMBOLS ** 3, 0.1)
    for row in found.collect():  # at most one row per three symbols
        counts[row.code] += row.n
    counts = counts.reshape(-1, SYMBOLS)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def look(text: str) -> str:
    """What a lower-case text has in common with all its disguises."""
    return DOUBLED.sub(r"\1", text.translate(LOOKS))


def disguised(word: str) -> bool:
    """Whether a lower-case word may hide another one."""
    return (HELD_DOWN if word.rstrip(TRAILING).isalpha() else DISGUISED).search(word) is not None


class Restorer:
    """Decodes disguised spellings, and finds the words of the restored texts.

    ``wanted`` limits the words that ``words`` reports.  Only these are also looked for in words
    split by spaces, whose parts may be words themselves.
    """

    def __init__(self, letters: np.ndarray, wanted: dict | None = None):
        self.after = letters.tolist()
        self.wanted = wanted
        self.known: dict[str, tuple[str, ...]] = {}
        self.looks = {look(w) for w in wanted or ()}
        self.starts = {w[:n] for w in self.looks for n in range(1, len(w) + 1)}
        self.opens: dict[str, tuple[str, str, bool]] = {}
        self.inner: set[str] = set()  # parts with which no wanted word begins

    def restore(self, text: str | None) -> str:
        """The text in lower case, one space between words, with disguised words spelt plainly."""
        return " ".join(self.decode(w) if disguised(w) else w for w in self._joined((text or "").lower()).split())

    def words(self, text: str | None) -> set[str]:
        """Distinct words of the restored text; a doubled letter counts as one."""
        found: set[str] = set()
        lowered = (text or "").lower()
        joined, parts = self._joined(lowered), lowered.split()
        for word in set(parts if joined is lowered else joined.split()):
            read = self.known.get(word)
            if read is None:
                read = self._read(word)
            if read:
                found.update(read)
        if self.looks:
            self._add_split(parts, found)
        return found

    def _add_split(self, parts: list[str], found: set[str]) -> None:
        # Follows parts for as long as together they look like the start of a wanted word; where they
        # look like all of it, the letter model decides whether they are one word.  Parts without letters
        # or signs for letters are passed over.
        for at in [i for i, part in enumerate(parts) if part not in self.inner]:
            seen, _, begins = self.opens.get(parts[at]) or self._look(parts[at])
            if not begins or len(seen) == 1 and self._said_again(seen, parts, at):
                continue
            for end in range(at + 1, len(parts)):
                whole, bare, _ = self.opens.get(parts[end]) or self._look(parts[end])
                if not whole:
                    continue
                # A doubled letter counts as one across the gap, too.
                same = bare is whole
                whole = seen + (whole[1:] if whole[0] == seen[-1] else whole)
                bare = whole if same else seen + (bare[1:] if bare[:1] == seen[-1] else bare)
                if bare in self.looks or whole in self.looks:
                    run = " ".join(parts[at:end + 1])
                    read = self.known.get(run)
                    if read is None:
                        words = (DOUBLED.sub(r"\1", w) for w in WORD.findall(self.decode(run)))
                        read = self.known[run] = tuple(w for w in words if w in self.wanted)
                    found.update(read)
                seen = whole
                if seen not in self.starts:
                    break

    def _said_again(self, letter: str, parts: list[str], at: int) -> bool:
        # Where a letter is said again and again, a word starts at the last one.
        for i in range(at + 1, len(parts)):
            seen = (self.opens.get(parts[i]) or self._look(parts[i]))[0]
            if seen:
                return seen == letter
        return False

    def _look(self, part: str) -> tuple[str, str, bool]:
        # The look of a part with and without the signs at its end, which may be letters or
        # punctuation, and whether a wanted word may begin with it.
        if len(self.opens) > REMEMBERED:
            self.opens.clear()
            self.inner.clear()
        whole = look(part)
        bare = look(part.rstrip(TRAILING)) if part[-1] in TRAILING else whole
        self.opens[part] = out = whole, bare, whole in self.starts
        if not out[2]:
            self.inner.add(part)
        return out

    def _joined(self, text: str) -> str:
        # Runs of single characters in a lower-case text read as words; without any, the same text.
        if MAYBE_SPACED.search(f" {text} "):
            return SPACED.sub(lambda run: self.decode(run.group(0)), text)
        return text

    def _read(self, word: str) -> tuple[str, ...]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        bare = word.rstrip(TRAILING)
        if bare.isalpha() and not HELD_DOWN.search(bare):
            read = [bare]
        else:
            read = WORD.findall(self.decode(word) if disguised(word) else word)
            if self.wanted is not None:
                read += WORD.findall(word)  # a plain word beside signs counts as well
        read = [DOUBLED.sub(r"\1", w) for w in read]
        self.known[word] = out = tuple(w for w in read if self.wanted is None or w in self.wanted)
        return out

    def decode(self, run: str) -> str:
        """The likeliest plain spelling of a run, by Viterbi over the readings of each character.

        A state is the last two symbols.  A letter may repeat the one before it, a sign may
        stand for its letters or end the word, and a mark or space may be a gap or nothing.
        """
        best = {(0, 0): 0.0}
        steps: list[dict] = []
        for c in run.rstrip(TRAILING):
            options = self._readings(c)
            now: dict[tuple[int, int], float] = {}
            came: dict[tuple[int, int], tuple] = {}
            for state, score in best.items():
                row = self.after[state[0] * SYMBOLS + state[1]]
                for symbol, letter, cost in options:
                    if symbol is None or symbol == state[1] != 0 and letter == c:
                        value, to = score + (cost if symbol is None else HELD), state
                        if value > now.get(to, -math.inf):
                            now[to], came[to] = value, (state, "")
                    if symbol is not None and (symbol or state[1]):
                        value, to = score + cost + row[symbol], (state[1], symbol)
                        if value > now.get(to, -math.inf):
                            now[to], came[to] = value, (state, letter)
                    elif symbol == 0 and score + cost > now.get(state, -math.inf):
                        now[state], came[state] = score + cost, (state, "")
            best = now
            steps.append(came)
        state = max(best, key=lambda s: best[s] + self.after[s[0] * SYMBOLS + s[1]][0])
        out = []
        for came in reversed(steps):
            state, letter = came[state]
            out.append(letter)
        return "".join(reversed(out))

    @staticmethod
    def _readings(c: str) -> list[tuple[int | None, str, float]]:
        if "a" <= c <= "z":
            return [(ord(c) - 96, c, 0.0)]
        if c.isalpha():
            return [(27, c, 0.0)]
        plain = [(ord(x) - 96, x, SIGN) for x in STANDS_FOR.get(c, "")]
        return [*plain, (0, " ", SIGN_GAP if plain else MARK_GAP), *([] if plain and c != "*" else [(None, "", MARK)])]


def word_evidence(labelled: DataFrame, letters: np.ndarray) -> tuple[dict[str, float], float]:
    """Weights of the words that set toxic texts apart, and the score of a text without any.

    ``labelled`` holds ``text`` and ``toxic`` (0 or 1).  A word's weight is its log odds in a
    naive Bayes model of which words a text holds; only words whose log likelihood ratio
    exceeds ``EVIDENCE`` take part.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Restorer(letters)
        for batch in batches:
            for text, toxic in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic"))):
                words = pa.array(["", *own.words(text)])  # the empty word counts texts
                yield pa.record_batch([words, pa.array([toxic] * len(words), pa.int64())], names=["word", "toxic"])

    counts = (labelled.select("text", F.col("toxic").cast("long").alias("toxic")).where("toxic in (0, 1)")
              .mapInArrow(work, "word string, toxic long")
              .groupBy("word").agg(F.sum("toxic").cast("double").alias("t"), F.count(F.lit(1)).cast("double").alias("n")))
    total = counts.where("word = ''").first()
    if total is None or total.t in (0, total.n):
        return {}, math.log((total.t + 0.5) / (total.n - total.t + 0.5)) if total else 0.0
    share = total.t / total.n

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    t, c = F.col("t"), F.col("n") - F.col("t")
    ratio = 2 * (part(t, F.col("n") * share) + part(c, F.col("n") * (1 - share)))
    found = counts.where((F.col("word") != "") & (t > F.col("n") * share) & (ratio > EVIDENCE)).collect()
    weights, bias = {}, math.log(share / (1 - share))
    for row in sorted(found):
        p = (row.t + 0.5) / (total.t + 1)
        q = (row.n - row.t + 0.5) / (total.n - total.t + 1)
        absent = math.log((1 - p) / (1 - q))
        weights[row.word] = math.log(p / q) - absent
        bias += absent
    return weights, bias


def score_texts(docs: DataFrame, letters: np.ndarray, weights: dict[str, float], bias: float,
                keep: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``_score`` (0 to 1) and ``_toxic_words``, the evidence in the restored text.

    Null and empty texts get the score of a text without evidence.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast((letters, weights, bias))
    source = docs.select(*keep, F.col(text_col).alias("_text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, weights, bias = model.value
        own = Restorer(letters, weights)
        for batch in batches:
            scores, words = [], []
            for text in batch.column("_text").to_pylist():
                found = sorted(own.words(text))
                total = bias + math.fsum(weights[w] for w in found)
                scores.append(1 / (1 + math.exp(-max(-700.0, total))))
                words.append(found)
            yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(scores, pa.float64()),
                                   pa.array(words, pa.list_(pa.string()))], names=[*keep, "_score", "_toxic_words"])

    schema = source.select(*keep, F.lit(0.0).alias("_score"), F.array(F.lit("")).alias("_toxic_words")).schema
    return source.mapInArrow(work, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, dict[str, float], float]:
    """Letter statistics of all ``docs``, and word weights from at most ``rows`` labelled ones.

    The labelled rows are the first by a hash of their id; held-out documents take no part.
    """
    letters = count_letters(docs)
    chosen = (labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return letters, *word_evidence(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), letters)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of ``documents``, learned from ``labels``."""
    docs = table(spark, folder, "documents")
    scored = score_texts(docs, *fit(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("_score").alias("score"),
                         (F.col("_score") >= 0.5).cast("int").alias("predicted"),
                         F.col("_toxic_words").alias("toxic_words"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, with all their columns."""
    kept = score_texts(docs, *fit(docs, labels), keep=tuple(docs.columns))
    return kept.where("_score < 0.5").select(*docs.columns)
