"""Fast exact encoding with byte-level tokenizers of the ``tokenizers`` library.

Byte-level splitting rules attach a space to the word behind it, so a text can
be cut before every space that a visible character follows, and each piece
encodes to the same tokens as it does inside the text. Every distinct piece
goes through the library once per worker, together with many others: in a row
of pieces, each begins at a token that begins with a space.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from policlinica.llm.batches import LONG_WORD, WordTable, distinct_words, gathered, strung_together

# How byte-level vocabularies write a space.
SPACE = "Ġ"
PIECES_AT_ONCE = 4096
TABLE_PIECES = 500_000
_WORD_START = re.compile(r" (?=\S)")


class ByteEncoder:
    """Token ids of whole texts, put together from those of their pieces."""

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_padding()
        self.library.no_truncation()
        vocabulary = self.library.get_vocab()
        self.leads = np.zeros(max(vocabulary.values(), default=-1) + 1, bool)
        self.leads[[i for token, i in vocabulary.items() if token[0] == SPACE]] = True
        self.pieces = WordTable(lambda piece: self.pack(" " + piece), TABLE_PIECES)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``text``, and what :meth:`encode_all` returns of them."""
        ids = np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
        return ids, ids

    def pack(self, text: str) -> bytes:
        return self.tokens(text)[1].tobytes()

    def meet(self, pieces: list[str]) -> None:
        """Enter new ``pieces`` together; none of them is empty or begins with white space."""
        new = [p for p in pieces if p not in self.pieces and p not in self.pieces.older and len(p) <= LONG_WORD]
        for at in range(0, len(new), PIECES_AT_ONCE):
            some = new[at:at + PIECES_AT_ONCE]
            ids, found = self.tokens(" " + " ".join(some))
            begins = np.flatnonzero(self.leads[ids])
            if len(begins) != len(some):
                continue  # they are encoded one by one when they are looked up
            found = self.from_piece(found, begins, np.cumsum([0, *(len(p) + 1 for p in some[:-1])]))
            packed, width = found.tobytes(), 4 * found[:1].size
            ends = [*(begins * width).tolist(), len(packed)]
            for piece, start, end in zip(some, ends[:-1], ends[1:], strict=True):
                self.pieces.enter(piece, packed[start:end])

    def from_piece(self, found: np.ndarray, begins: np.ndarray, places: np.ndarray) -> np.ndarray:
        """``found``, told from the place of each piece instead of the first one's."""
        return found

    def _one_text(self, text: str) -> np.ndarray:
        """The slow way, for texts in which white space follows a space."""
        pieces = _WORD_START.split(text)
        packed = [self.pack(pieces[0]), *(self.pieces[p] for p in pieces[1:])]
        return self.in_text(*strung_together(packed, np.arange(len(packed))), np.array([len(p) for p in pieces]))

    def in_text(self, found: np.ndarray, length: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """``found`` of a text's pieces, of ``length`` numbers and ``letters`` characters each, told from its start."""
        return found

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """One array per text; a null text is an empty one."""
        pieces, which, begins = distinct_words(texts)
        spaced = np.array([not p or p[0].isspace() for p in pieces], bool)
        self.meet([p for p, s in zip(pieces, spaced, strict=True) if not s])
        packed = [b"" if s else self.pieces[p] for p, s in zip(pieces, spaced, strict=True)]
        # No space goes before the first piece of a text, so it has a number of its own.
        first = begins[:-1]
        slow = spaced[which]
        slow[first] = False
        slow = np.logical_or.reduceat(slow, first)
        packed += [b"" if s else self.pack(pieces[i]) for i, s in zip(which[first], slow, strict=True)]
        letters = np.array([len(p) for p in pieces])
        letters = np.append(letters, letters[which[first]])
        which = which.astype(np.int64)
        which[first] = len(pieces) + np.arange(len(first))
        found, length = strung_together(packed, which)
        ends = np.append(0, np.cumsum(length))[begins]
        return [self._one_text(texts[row].as_py()) if slow[row] else
                self.in_text(found[ends[row]:ends[row + 1]], length[a:b], letters[which[a:b]])
                for row, (a, b) in enumerate(zip(begins[:-1], begins[1:], strict=True))]


class SliceEncoder(ByteEncoder):
    """Ids of many texts side by side.

    Within a large slice of texts most pieces repeat, so each distinct one is
    encoded once per slice and nothing has to be remembered between slices. Pieces
    stay in arrays from the split to the ids. Only texts in which white space
    follows a space are put together piece by piece.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        super().__init__(tokenizer_json)

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, each encoded by itself, and how many each has."""
        found = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        return (np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)))

    def _behind_spaces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces with a space before them, none empty or beginning with white space."""
        flat, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            some = pieces.slice(at, PIECES_AT_ONCE)
            joined = pc.binary_join(pa.ListArray.from_arrays([0, len(some)], some), " ")[0].as_py()
            ids, _ = self.tokens(" " + joined)
            begins = np.flatnonzero(self.leads[ids])
            size = np.diff(np.append(begins, len(ids)))
            if len(begins) != len(some):
                ids, size = self._each([" " + piece for piece in some.to_pylist()])
            flat.append(ids)
            sizes.append(size)
        return np.concatenate(flat), np.concatenate(sizes)

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """One array per text; a null text is an empty one."""
        parts = pc.split_pattern(pc.fill_null(texts, ""), " ")
        coded = parts.flatten().dictionary_encode()
        pieces, which, begins = coded.dictionary, coded.indices.to_numpy().astype(np.int64), parts.offsets.to_numpy()
        start = pc.utf8_slice_codeunits(pieces, 0, 1)
        spaced = pc.or_(pc.equal(start, ""), pc.utf8_is_space(start))
        plain = pc.invert(spaced)
        ids, some = self._behind_spaces(pieces.filter(plain))
        sizes = np.zeros(len(pieces), np.int64)
        sizes[plain.to_numpy(zero_copy_only=False)] = some

        # No space goes before the first piece of a text, so it has a number of its own.
        first, spaced = begins[:-1], spaced.to_numpy(zero_copy_only=False)[which]
        firsts, place = np.unique(which[first], return_inverse=True)
        spaced[first] = False
        slow = np.logical_or.reduceat(spaced, first)
        own, some = self._each(pieces.take(pa.array(firsts)).to_pylist())
        which[first] = len(pieces) + place
        found, length = gathered(np.concatenate([ids, own]), np.concatenate([sizes, some]), which)
        ends = np.append(0, np.cumsum(length))[begins]
        return [self._one_text(texts[row].as_py()) if slow[row] else found[ends[row]:ends[row + 1]]
                for row in range(len(first))]


class SpanEncoder(ByteEncoder):
    """The first character and the end of each token, counted in characters of the whole text."""

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found = self.library.encode(text, add_special_tokens=False)
        return np.array(found.ids, np.int32), np.array(found.offsets, np.int32).reshape(-1, 2)

    def from_piece(self, found: np.ndarray, begins: np.ndarray, places: np.ndarray) -> np.ndarray:
        counts = np.diff(np.append(begins, len(found)))
        return found - np.repeat(places, counts)[:, None].astype(np.int32)

    def in_text(self, found: np.ndarray, length: np.ndarray, letters: np.ndarray) -> np.ndarray:
        # Behind the first piece, the space is a piece's first character.
        places = np.cumsum(letters + 1) - letters - 2
        places[0] = 0
        return found.reshape(-1, 2) + np.repeat(places, length // 2)[:, None]
