"""Language identification by unigram pieces, summed over every way to cut a word.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum, over all ways to cut it into pieces, of the
product of their probabilities; a forward pass along the word computes it.
A text goes to the language under which its words are most probable.

Learning counts, for the words of a bounded sample of labelled texts, how often
each piece is expected in all their cuts, and repeats this with the
probabilities found (expectation maximisation). Only the sample's distinct
words and counts of vocabulary size are gathered.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policlinica.llm.batches import LARGE_SLICE, WordTable, add_columns, distinct_words, kept_in_worker

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# Longer letter runs are scored in parts of this many bytes, so that no product underflows.
PART_BYTES = 32
SMOOTHING = 0.1


def read_pieces(vocabulary_file: str) -> dict[bytes, int]:
    """Pieces of a ``.tiktoken`` rank file: one base64 piece and its number per line."""
    with open(vocabulary_file, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def word_parts(text: str) -> Iterator[bytes]:
    """The letter runs of ``text`` in lower case, each behind a space as the vocabulary has them."""
    for word in LETTERS.findall(text.lower()):
        raw = b" " + word.encode()
        for start in range(0, len(raw), PART_BYTES):
            yield raw[start:start + PART_BYTES]


class PieceModel:
    """Probabilities of the vocabulary's pieces in each language."""

    def __init__(self, pieces: dict[bytes, int], languages: list[str], chances: np.ndarray):
        self.pieces = pieces
        self.longest = min(PART_BYTES, max(map(len, pieces)))
        self.languages = languages
        self.chances = chances  # one row per piece, one column per language
        self.automaton: ahocorasick.Automaton | None = None  # built where words are scored

    def cuts(self, word: bytes) -> list[tuple[int, int, int]]:
        """Every piece inside ``word`` as (start, end, number), by end."""
        number = self.pieces.get
        return [(i, j, n) for j in range(1, len(word) + 1) for i in range(max(0, j - self.longest), j)
                if (n := number(word[i:j])) is not None]

    def log_chances(self, words: list[bytes]) -> np.ndarray:
        """The logarithm of each word's probability in each language, for many words side by side.

        ``reach[w, i]`` sums the probabilities of all cuts of the first ``i``
        bytes of word ``w``; each turn extends them by the pieces that end one
        byte further on.
        """
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for piece, number in self.pieces.items():
                if len(piece) <= PART_BYTES:
                    self.automaton.add_word(piece.decode("latin-1"), (len(piece) << 24) + number)
            self.automaton.make_automaton()
        # One number per piece found, with its last byte on top, then the word, its size and its number.
        found = np.sort(np.array([(last << 52) + (word << 32) + piece for word, text in enumerate(words)
                                  for last, piece in self.automaton.iter(text.decode("latin-1"))], np.int64))
        ends, word_of = (found >> 52) + 1, found >> 32 & 0xFFFFF
        starts, numbers = ends - (found >> 24 & 0xFF), found & 0xFFFFFF
        longest = max(map(len, words), default=0)
        turns = np.searchsorted(ends, np.arange(1, longest + 2))
        reach = np.zeros((longest + 1, len(words), len(self.languages)))
        reach[0] = 1
        for end in range(1, longest + 1):
            now = slice(turns[end - 1], turns[end])
            word = word_of[now]
            if len(word):
                first = np.flatnonzero(np.diff(word, prepend=-1))
                steps = reach[starts[now], word] * self.chances[numbers[now]]
                reach[end, word[first]] = np.add.reduceat(steps, first)
        return np.log(reach[[len(w) for w in words], np.arange(len(words))])

    def expected(self, word: bytes, column: int) -> list[tuple[int, float]]:
        """How often each piece is expected among the cuts of ``word`` in one language."""
        cuts = self.cuts(word)
        steps = self.chances[[n for _, _, n in cuts], column].tolist()
        ahead, behind = [1.0] + [0.0] * len(word), [0.0] * len(word) + [1.0]
        for (i, j, _), p in zip(cuts, steps, strict=True):
            ahead[j] += ahead[i] * p
        for (i, j, _), p in zip(reversed(cuts), reversed(steps), strict=True):
            behind[i] += behind[j] * p
        return [(n, ahead[i] * p * behind[j] / ahead[-1]) for (i, j, n), p in zip(cuts, steps, strict=True)]


def _sample_words(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """Distinct words with their counts, from at most about that many texts of each language.

    A hash of the text chooses them, and copies of a text count once.
    """
    counts = labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count()
    chosen = labelled.join(F.broadcast(counts), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(1_000_000.0) * texts_per_language / F.col("count"))

    def words(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for lang, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                found = list(word_parts(text))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()),
                                                  pa.array(found, pa.binary())], names=["lang", "word"])

    return chosen.select("lang", "text").distinct().mapInArrow(words, "lang string, word binary").groupBy("lang", "word").count()


def fit_pieces(labelled: DataFrame, vocabulary_file: str, texts_per_language: int = 500,
               passes: int = 2) -> PieceModel:
    """Learn piece probabilities from the columns ``text`` and ``lang`` of ``labelled``.

    Rows where either is null are left out. ``texts_per_language`` bounds the
    sample; a language with fewer texts gives all of them. What comes back to
    the driver is at most one number per piece and language.
    """
    pieces = read_pieces(vocabulary_file)
    labelled = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    words = _sample_words(labelled, texts_per_language).checkpoint()
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    model = PieceModel(pieces, languages, np.full((max(pieces.values()) + 1, len(languages)), 1 / len(pieces)))
    for _ in range(passes if languages else 0):
        sent = words.sparkSession.sparkContext.broadcast(model)

        def expect(parts: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            now = sent.value
            column = {lang: i for i, lang in enumerate(now.languages)}
            totals = np.zeros_like(now.chances)
            for part in parts:
                for lang, word, n in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    for piece, share in now.expected(word, column[lang]):
                        totals[piece, column[lang]] += n * share
            used = np.nonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(used[0]), pa.array(used[1]), pa.array(totals[used])],
                                             names=["piece", "lang", "times"])

        times = words.mapInArrow(expect, "piece bigint, lang bigint, times double").groupBy("piece", "lang").agg(
            F.sum("times").alias("times")).toPandas()
        totals = np.full_like(model.chances, SMOOTHING)
        np.add.at(totals, (times["piece"].to_numpy(), times["lang"].to_numpy()), times["times"].to_numpy())
        model = PieceModel(pieces, languages, totals / totals.sum(axis=0))
    return model


class WordScores:
    """For each stretch between spaces, its log chance in every language and whether it has a letter."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.words = WordTable(lambda word: self._score([word])[0])
        self.table = WordTable(self._chunk)
        self.nothing = np.zeros(len(model.languages) + 1).tobytes()

    def _score(self, words: list) -> list[bytes]:
        logs = self.model.log_chances(words)
        return [row.tobytes() for row in np.concatenate([logs, np.ones((len(words), 1))], axis=1)]

    def _chunk(self, chunk: str) -> bytes:
        parts = [self.words[word] for word in word_parts(chunk)]
        if len(parts) < 2:
            return parts[0] if parts else self.nothing
        return np.frombuffer(b"".join(parts)).reshape(len(parts), -1).sum(axis=0).tobytes()

    def score_all(self, texts: pa.Array) -> np.ndarray:
        """One row per text: the sums over its words."""
        chunks, which, begins = distinct_words(texts)
        new = [c for c in chunks if c not in self.table and c not in self.table.older]
        words = list({w for chunk in new for w in word_parts(chunk)} - self.words.keys() - self.words.older.keys())
        for start in range(0, len(words), 4096):
            some = words[start:start + 4096]
            for word, packed in zip(some, self._score(some), strict=True):
                self.words.enter(word, packed)
        scores = np.frombuffer(b"".join([self.table[c] for c in chunks])).reshape(len(chunks), -1)
        self.table.forget()
        self.words.forget()
        return np.stack([scores[which[a:b]].sum(axis=0) for a, b in zip(begins[:-1], begins[1:], strict=True)])


def identify_language(docs: DataFrame, model: PieceModel, text: str = "text", prediction: str = "lang_pred",
                      score: str = "score") -> DataFrame:
    """Add the predicted language and its score (0 to 1) from the whole text of each row.

    The score is the chance of the language among those learned, all taken as
    equally frequent. Equal chances go to the first language by code point. A
    text that is null or has no letter gets ``und`` and 0, as does every text
    when no language was learned. Columns with these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        languages, words = sent.value.languages, kept_in_worker(WordScores, sent.value)

        def predict(texts: pa.Array) -> list[pa.Array]:
            names, scores = [], []
            for sums in words.score_all(texts):
                if languages and sums[-1]:
                    best = int(np.argmax(sums[:-1]))
                    names.append(languages[best])
                    scores.append(float(1 / np.exp(sums[:-1] - sums[best]).sum()))
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

        return predict

    return add_columns(docs, [text], f"`{prediction}` string, `{score}` double", make, rows=LARGE_SLICE, bounded_by=text)
