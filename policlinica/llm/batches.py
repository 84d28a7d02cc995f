"""Helpers for tasks that work on Arrow batches: bounded slices, sorted groups, word tables."""

from __future__ import annotations

import ctypes
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_ROWS = 256
# Rows and bytes of slices in which each distinct word is looked at once.
LARGE_SLICE, SLICE_BYTES = 8192, 12 << 20
LONG_WORD = 64


def _free_memory() -> None:
    """Return memory to the system that this worker no longer uses; it may be idle for long."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _slices(part: pa.RecordBatch, rows: int, text: str | None, most: int) -> Iterator[pa.RecordBatch]:
    """``part`` in slices of ``rows`` rows or, if that is less, of about ``most`` bytes of the column ``text``."""
    start = 0
    while start < part.num_rows:
        size = min(rows, part.num_rows - start)
        if text:
            ends = np.cumsum(pc.fill_null(pc.binary_length(part.column(text).slice(start, size)), 0).to_numpy())
            size = max(1, int(np.searchsorted(ends, most, "right")))
        yield part.slice(start, size)
        start += size


def add_columns(df: DataFrame, inputs: list[str], outputs: str, make: Callable[[], Callable],
                rows: int = SLICE_ROWS, bounded_by: str | None = None, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Append columns that Python computes from ``inputs``, a slice of rows at a time.

    ``outputs`` is a DDL schema of the new columns. ``make()`` runs once per
    task and returns a function from the input arrays to the new ones. A
    column of ``df`` that already has the name of an output is replaced. With
    ``bounded_by``, a text column, slices also hold at most ``slice_bytes`` of it, or one text.
    """
    new = T._parse_datatype_string(outputs)
    kept = [f for f in df.schema.fields if f.name not in new.names]
    columns = [f.name for f in kept]
    carried = list(dict.fromkeys([*columns, *inputs]))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for part in parts:
            for piece in _slices(part, rows, bounded_by, slice_bytes):
                made = compute(*[piece.column(name) for name in inputs])
                yield pa.RecordBatch.from_arrays([piece.column(name) for name in columns] + made,
                                                 names=columns + new.names)
        part = piece = made = None
        _free_memory()

    return df.select(*[f"`{c}`" for c in carried]).mapInArrow(run, T.StructType(kept + new.fields))


def sorted_groups(parts: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield one table per run of equal ``keys`` from batches that are sorted by them."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for part in parts:
        values = list(zip(*(part.column(k).to_pylist() for k in keys), strict=True))
        start = 0
        for i in range(1, len(values) + 1):
            if i < len(values) and values[i] == values[start]:
                continue
            if held and held_key != values[start]:
                yield pa.Table.from_batches(held)
                held = []
            held_key = values[start]
            held.append(part.slice(start, i - start))
            start = i
    if held:
        yield pa.Table.from_batches(held)


_KEPT: dict[tuple, object] = {}


def kept_in_worker(build: Callable, *args):
    """``build(*args)``, kept for the next tasks of this Python worker until another operator needs the room."""
    key = (build, *args)
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = build(*args)
    return _KEPT[key]


class WordTable(dict):
    """Bytes for each distinct word, computed once per Python worker.

    Running text repeats its words, so most lookups are plain dictionary hits.
    When the table is full, its words become the older half; those still in
    use come back, the others go with the next turn. Very long words are
    computed each time. Together this bounds the memory. A table without a
    limit is for one slice of texts; its owner lets it forget before the next.
    """

    def __init__(self, compute: Callable[[str], bytes], most: float = math.inf):
        super().__init__()
        self.compute = compute
        self.most = most
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= LONG_WORD:
            self.enter(word, value)
        return value

    def forget(self) -> None:
        """Give the room back."""
        self.clear()
        self.older = {}

    def enter(self, word: str, value: bytes) -> None:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[word] = value


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """What stands between single spaces in ``texts``, each distinct word once.

    Also returns the number of the word at each place, and the places at which
    texts begin, with the end of the last. A null text is an empty one, and an
    empty text is one empty word.
    """
    parts = pc.split_pattern(pc.fill_null(texts, ""), " ")
    coded = parts.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), parts.offsets.to_numpy()


def gathered(flat: np.ndarray, size: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``which`` of ``flat``, one behind the other, and how long each is.

    ``size`` has the lengths of all stretches, in the order in which they lie in ``flat``.
    """
    begin, length = (np.cumsum(size) - size)[which], size[which]
    shift = begin - np.cumsum(length) + length
    return flat[np.repeat(shift, length) + np.arange(length.sum())], length


def strung_together(packed: list[bytes], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit numbers of the words ``which``, one word behind the other, and how many each has."""
    size = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    return gathered(np.frombuffer(b"".join(packed), np.int32), size, which)
