"""How many tokens each section of a document takes, with the document encoded as a whole.

Encoding sections one by one miscounts: a token at a border changes when its
neighbours are missing. Here a text is encoded once, and each token is given
to a section by its span of characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from policlinica.llm.batches import SLICE_ROWS, kept_in_worker
from policlinica.llm.byte_tokens import SpanEncoder

RULES = ("first", "most")


def line_starts(text: str) -> np.ndarray:
    """Sections that are the lines of a text, each with its line break; blank lines belong to the line before."""
    starts, at = [0], text.find("\n")
    while at >= 0:
        while at + 1 < len(text) and text[at + 1] == "\n":
            at += 1
        if at + 1 < len(text):
            starts.append(at + 1)
        at = text.find("\n", at + 1)
    return np.array(starts, np.int64)


def attribute(spans: np.ndarray, starts: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens per section, where section ``i`` runs from ``starts[i]`` to the next start.

    Rule ``first`` gives a token that crosses a border to the section of its
    first character. Rule ``most`` gives it to the section that holds most of
    its characters, and to the earlier one on a tie.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    section = np.searchsorted(starts, spans[:, 0], "right") - 1
    last = np.searchsorted(starts, np.maximum(spans[:, 1] - 1, spans[:, 0]), "right") - 1
    if rule == "most":
        for i in np.flatnonzero(last > section):
            borders = np.concatenate([[spans[i, 0]], starts[section[i] + 1:last[i] + 1], [spans[i, 1]]])
            section[i] += np.argmax(np.diff(borders))
    return np.bincount(section, minlength=len(starts))


def section_token_counts(docs: DataFrame, tokenizer_file: str, rule: str = "first",
                         sections: Callable[[str], np.ndarray] = line_starts) -> DataFrame:
    """One row per section of each document: ``doc_id, section, start, end, n_tokens``.

    ``sections`` maps a text to the ascending first characters of its sections,
    beginning with 0. The counts of a document add up to the tokens of its
    whole text. A null or empty text has one section of no tokens; documents
    with the same id are counted separately, each with its own rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(SpanEncoder, spec.value)
        for part in parts:
            for at in range(0, part.num_rows, SLICE_ROWS):
                piece = part.slice(at, SLICE_ROWS)
                texts = [t or "" for t in piece.column(1).to_pylist()]
                starts = [sections(t) for t in texts]
                counts = [attribute(spans, s, rule)
                          for spans, s in zip(encoder.encode_all(piece.column(1)), starts, strict=True)]
                ends = [np.append(s[1:], len(t)) for t, s in zip(texts, starts, strict=True)]
                sizes = [len(s) for s in starts]
                yield pa.RecordBatch.from_arrays([
                    piece.column(0).take(pa.array(np.repeat(np.arange(len(texts)), sizes))),
                    pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])),
                    *(pa.array(np.concatenate(x).astype(np.int64)) for x in (starts, ends, counts)),
                ], names=["doc_id", "section", "start", "end", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, section int, start bigint, end bigint, n_tokens bigint")
