"""Byte-pair encoding by backtracking, and decoding through an offset table.

Greedy merging looks for the best pair again and again. This encoder reads a
word from left to right instead: an Aho-Corasick automaton lists the tokens
that begin at each position, the longest one is taken, and it is kept only if
the merges would leave it beside the token before it. When no token fits, the
encoder steps back and tries the next shorter one. A word has exactly one
sequence in which all neighbours are compatible, and that is the one which the
merges produce, so the result is exact. A position that failed once is never
entered again, which keeps the work linear in the length of the word.

The tokenizer file supplies normalization and word splitting through the
``tokenizers`` library; its model is not called.
"""

from __future__ import annotations

import functools
import json
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from policlinica.llm.batches import (
    LARGE_SLICE,
    LONG_WORD,
    SLICE_BYTES,
    WordTable,
    add_columns,
    distinct_words,
    kept_in_worker,
    strung_together,
)

# Stands for the end-of-word mark inside the automaton; it occurs in no token.
WORD_END = "\n"
NEVER = 1 << 60


def _visible_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies use for the 256 byte values."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PairEncoder:
    """Token ids of a single word, with merges checked pair by pair."""

    def __init__(self, vocabulary: dict[str, int], merges: list, word_end: str | None):
        end = word_end or ""
        symbol = (lambda s: s[: -len(end)] + WORD_END if end and s.endswith(end) else s)
        self.end = WORD_END if end else ""
        self.ids = {symbol(token): i for token, i in vocabulary.items()}
        self.rank: dict[tuple[str, str], int] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        for rank, merge in enumerate(merges):
            left, right = map(symbol, merge.split(" ") if isinstance(merge, str) else merge)
            self.rank[left, right] = rank
            self.halves.setdefault(left + right, (left, right))
        self.compatible: dict[tuple[str, str], bool] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.automaton = ahocorasick.Automaton()
        self.tokens = {token for token in self.ids if self._reachable(token)}
        for token in self.tokens:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        # For each token, the longest other one that it begins with.
        self.shorter = {token: next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.tokens), "")
                        for token in self.tokens}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts that ever stood at one end of ``token``, with the rank of the merge that used each up."""
        if (token, side) not in self.edges:
            parts, rest, used = [], token, NEVER
            while True:
                parts.append((rest, used))
                if rest not in self.halves:
                    break
                used = self.rank[self.halves[rest]]
                rest = self.halves[rest][side]
            self.edges[token, side] = parts
        return self.edges[token, side]

    def _merges_across(self, left: str, right: str, before: int = NEVER) -> bool:
        """Whether some merge would join parts of ``left`` and ``right`` while both are there.

        Equal merges are carried out from the left, so the pair across the
        border goes before an equal one inside ``right``, but after one inside
        ``left``.
        """
        for a, a_used in self._edge(left, 1):
            for b, b_used in self._edge(right, 0):
                rank = self.rank.get((a, b))
                if rank is not None and rank < min(a_used, before) and rank <= b_used:
                    return True
        return False

    def _reachable(self, token: str) -> bool:
        """Whether the merges turn the text of ``token`` into that one token."""
        if token not in self.halves:
            return len(token) == 1 + token.endswith(WORD_END)
        left, right = self.halves[token]
        return not self._merges_across(left, right, self.rank[left, right])

    def _fits(self, left: str, right: str) -> bool:
        if len(self.compatible) > 300_000:
            self.compatible.clear()
        fits = self.compatible[left, right] = not self._merges_across(left, right)
        return fits

    def encode(self, word: str) -> list[int]:
        text = word + self.end
        if text in self.tokens:
            return [self.ids[text]]
        known, size = self.compatible, len(text)
        path: list[str] = []
        closed: set[int] = set()
        before, at = "", 0
        matches = self.automaton.iter_long(text)  # the longest token, then the longest behind it, and so on
        while at < size:
            last, token = next(matches, (size, ""))
            if last + 1 != at + len(token):
                token = ""
            while True:
                if not token:  # nothing fits here: step back and try a shorter token before
                    if not path:
                        raise ValueError(f"the vocabulary cannot spell {word!r}")
                    closed.add(at)
                    token = path.pop()
                    at -= len(token)
                    before = path[-1] if path else ""
                elif at + len(token) not in closed:
                    if not before:
                        break
                    fits = known.get((before, token))
                    if self._fits(before, token) if fits is None else fits:
                        break
                token = self.shorter.get(token, "")
            path.append(token)
            before = token
            at += len(token)
            if at != last + 1 and at < size:
                matches = self.automaton.iter_long(text, at)
        return [self.ids[token] for token in path]


# Stretches between spaces that are cut into words by one call.
CHUNKS_AT_ONCE = 8192


class TextEncoder:
    """Token ids of whole texts: the file's splitting rules, then :class:`PairEncoder` for each word."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.rules = Tokenizer.from_str(tokenizer_json)
        if len("".join(word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str("a b"))) > 2:
            raise ValueError("this tokenizer's words hold spaces; encode with byte_tokens instead")
        self.words = PairEncoder(model["vocab"], model["merges"], model.get("end_of_word_suffix"))
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")"
                                if self.added else r"(?!)()")
        self.split = WordTable(lambda word: np.array(self.words.encode(word), np.int32).tobytes())
        self.table = WordTable(self._chunk)

    def _chunk(self, chunk: str) -> bytes:
        packed = []
        for part in self.marks.split(chunk) if self.added else [chunk]:
            if part in self.added:
                packed.append(np.int32(self.added[part]).tobytes())
            elif part:
                clean = self.rules.normalizer.normalize_str(part) if self.rules.normalizer else part
                packed += [self.split[word] for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(clean)]
        return b"".join(packed)

    def meet(self, chunks: list[str]) -> None:
        """Enter new ``chunks`` together, as each call to the splitting rules has its price."""
        for at in range(0, len(chunks), CHUNKS_AT_ONCE):
            self._meet_some(chunks[at:at + CHUNKS_AT_ONCE])

    def _meet_some(self, new: list[str]) -> None:
        plain = [c for c in new if c.isprintable() and 0 < len(c) <= LONG_WORD and not (self.added and self.marks.search(c))]
        joined = " ".join(plain)
        clean = self.rules.normalizer.normalize_str(joined) if self.rules.normalizer else joined
        chunks = clean.split(" ")
        if len(chunks) != len(plain):
            return
        packed: list[list[bytes]] = [[] for _ in plain]
        number, end = 0, len(chunks[0])
        for word, (start, _) in self.rules.pre_tokenizer.pre_tokenize_str(clean):
            while start >= end:
                number += 1
                end += 1 + len(chunks[number])
            packed[number].append(self.split[word])
        for chunk, parts in zip(plain, packed, strict=True):
            self.table.enter(chunk, b"".join(parts))

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; none for a null. Words never hold a space, so each stretch between spaces stands for itself."""
        chunks, which, begins = distinct_words(texts)
        self.meet(chunks)
        ids, length = strung_together([self.table[c] for c in chunks], which)
        self.table.forget()
        self.split.forget()
        ends = np.append(0, np.cumsum(length))[begins]
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


class TokenText:
    """Decoding: all token texts in one byte string, and the offset at which each begins."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        names = {i: token for token, i in spec["model"]["vocab"].items()}
        names |= {t["id"]: t["content"] for t in spec.get("added_tokens") or []}
        self.bytewise = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        visible = _visible_bytes()
        gap = b"" if self.bytewise else b" "  # without a decoder, tokens are written out side by side
        texts = []
        for i in range(max(names, default=-1) + 1):
            name = names.get(i, "")
            raw = bytes(visible[c] for c in name) if self.bytewise and all(c in visible for c in name) else name.encode()
            texts.append(raw + gap)
        self.gap = len(gap)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)

    def decode(self, ids: np.ndarray, at_once: int = 1 << 18) -> str:
        parts = []
        for start in range(0, len(ids), at_once):
            some = ids[start:start + at_once]
            begin = self.offsets[some]
            length = self.offsets[some + 1] - begin
            shift = np.repeat(begin - (np.cumsum(length) - length), length)
            parts.append(self.data[shift + np.arange(len(shift))].tobytes())
        text = b"".join(parts)
        return (text[: len(text) - self.gap] if self.gap else text).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _token_text(tokenizer_json: str) -> TokenText:
    return TokenText(tokenizer_json)


def id_lists(lists: list[np.ndarray]) -> pa.Array:
    """An Arrow list column from one id array per row."""
    ends = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
    flat = np.concatenate(lists) if lists else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.int32, copy=False)))


def list_rows(column: pa.Array) -> list[np.ndarray]:
    """One id array per row of an Arrow list column; a null row is empty."""
    flat = column.values.to_numpy(zero_copy_only=False)
    ends = column.offsets.to_numpy()
    return [flat[a:b] if ok else flat[:0] for a, b, ok in
            zip(ends[:-1], ends[1:], column.is_valid().to_numpy(zero_copy_only=False), strict=True)]


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids`` with the token ids of each whole text.

    ``tokenizer_file`` is read once here and sent to the tasks, so executors
    need no copy. A null or empty text gives an empty list. All other columns
    stay as they are; one that is already called ``ids`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())

    def make():
        encoder = kept_in_worker(TextEncoder, spec.value)

        def encode(column: pa.Array) -> list[pa.Array]:
            return [id_lists(encoder.encode_all(column))]

        return encode

    # Smaller slices take more time and less memory, which other steps of a pipeline may hold already.
    return add_columns(df, [text], f"`{ids}` array<int>", make, rows=LARGE_SLICE, bounded_by=text,
                       slice_bytes=SLICE_BYTES // 3)


def encode_and_decode(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids",
                      decoded: str = "decoded") -> DataFrame:
    """:func:`encode_texts` and :func:`decode_ids` in one pass, to check or store both."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())

    def make():
        encoder, table = kept_in_worker(TextEncoder, spec.value), _token_text(spec.value)

        def both(column: pa.Array) -> list[pa.Array]:
            lists = encoder.encode_all(column)
            return [id_lists(lists), pa.array(map(table.decode, lists), pa.string())]

        return both

    return add_columns(df, [text], f"`{ids}` array<int>, `{decoded}` string", make, rows=LARGE_SLICE, bounded_by=text)


def decode_ids(df: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the decoded token ids, special tokens included.

    A null or empty list gives an empty text. A column that is already called
    ``text`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())

    def make():
        table = _token_text(spec.value)
        return lambda lists: [pa.array([table.decode(x) for x in list_rows(lists)], pa.string())]

    return add_columns(df, [ids], f"`{text}` string", make)
