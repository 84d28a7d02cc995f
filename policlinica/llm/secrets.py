"""Secrets in text: plain patterns, and literals that source code or configuration gives to sensitive names.

Three plain patterns find what looks like a secret wherever it stands. Beyond
them, a small lexer reads assignments of common programming and configuration
languages (``name = "text"``, ``name: text``, ``"name": "text"``, ``name["key"] = "text"``),
follows constants from name to name, and scores each literal by the names it
ends up under and by how much it looks like a secret. So ``db_pwd = x`` points at the
place where ``x`` was written down.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policlinica.llm.batches import add_columns

# Kinds of spans, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
# Runs are matched whole, so asking for the least length here leaves out the shorter ones.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LEAST_VALUE = 6
_ASSIGN_HINTS = ("passw", "secret", "token", "api")

# Words of a name that tell of a secret, by how much they do.
SENSITIVE_WORDS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "passcode": 1.0, "secret": 1.0, "secrets": 1.0,
    "credential": 1.0, "credentials": 1.0, "apikey": 1.0, "token": 0.9, "bearer": 0.8, "auth": 0.7,
}
# "key" tells of a secret only behind one of these.
KEY_OWNERS = {"api", "access", "private", "secret", "signing", "encryption", "client", "account", "master", "shared", "auth"}
# A name that ends with one of these describes a secret and doesn't hold it.
DESCRIPTIONS = {
    "name", "id", "type", "field", "label", "hint", "prompt", "length", "len", "size", "count", "min", "max", "url", "uri",
    "path", "file", "expiry", "expires", "policy", "regex", "pattern", "error", "message",
}
_NAME_HINTS = ("pass", "pwd", "secret", "credential", "key", "token", "bearer", "auth")
LEAST_SCORE = 0.5

_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
# A name, maybe quoted or an index, and what gives it a value. Each run of letters is tried once, from its start.
_TARGET = re.compile(
    r"""(?<![\w.$-])([A-Za-z_$][\w.$-]*+)(?:\[["']([\w.$-]++)["']\])?["']?[ \t]*+"""
    r"""(?::=|=>|=(?!=)|:[ \t]*+[A-Za-z_][\w.]*+[ \t]*+=(?!=)|:(?!:))[ \t]*+""")
_OPERAND = re.compile(
    r'''"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`]*+)`|([A-Za-z_$][\w.$]*+)(?![^\s,;)}\]+])|([^\s"'`,;#(){}\[\]<>]++)''')
_PLUS = re.compile(r"\s*+\+\s*+")
_PLACEHOLDER = re.compile(
    r"\A(?:[$%<{].*|.*[>}]|(.)\1*|(?:your|my|the|some)\b.*|.*(?:example|placeholder|change_?me|redacted).*|none|null|true|false)\Z",
    re.IGNORECASE | re.DOTALL)


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text, and the name under which they were found."""

    kind: str
    start: int
    end: int
    name: str | None
    score: float


def plain_spans(text: str) -> list[Span]:
    """What the plain patterns find, each from the left and without overlaps."""
    found = [Span("access", *m.span(), None, 1.0) for m in _ACCESS.finditer(text)]
    found += [Span("hex", *m.span(), None, 1.0) for m in _HEX.finditer(text)]
    lowered = text.lower()
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        found += [Span("assign", *m.span(), m[1].lower(), 1.0) for m in _ASSIGN.finditer(text)
                  if len(m[2]) >= _LEAST_VALUE]
    return found


def name_score(name: str) -> float:
    """How much a name tells that its value is a secret, from 0 to 1."""
    words = [w.lower() for w in _WORDS.findall(name)]
    if not words or words[-1] in DESCRIPTIONS:
        return 0.0
    best = max(SENSITIVE_WORDS.get(w, 0.0) for w in words)
    if any(a in KEY_OWNERS and b in ("key", "keys") for a, b in zip(words, words[1:], strict=False)):
        best = max(best, 0.9)
    return best


def literal_score(value: str, quoted: bool) -> float:
    """How much a value looks like a secret, from 0 to 1."""
    if len(value) < _LEAST_VALUE or _PLACEHOLDER.match(value):
        return 0.0
    mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
    if not quoted and not mixed or any(c.isspace() for c in value):
        return 0.3
    return 0.6 + 0.2 * mixed + 0.2 * (len(set(value)) >= 8)


class _Value:
    """What stands on the right of an assignment: own literals, and the values of the names it mentions."""

    __slots__ = ("literals", "mentions", "quoted", "seen")

    def __init__(self) -> None:
        self.literals: list[tuple[int, int]] = []
        self.mentions: list[_Value] = []
        self.quoted = self.seen = False


def assignments(text: str) -> Iterator[tuple[str, _Value]]:
    """Every name that is given a value, in order, with constants followed to where they were written."""
    known: dict[str, _Value] = {}
    at = 0
    while target := _TARGET.search(text, at):
        at = target.end()
        value = _Value()
        while operand := _OPERAND.match(text, at):
            which = operand.lastindex
            mention = known.get(operand[4]) if which == 4 else None
            if mention is not None:
                value.mentions.append(mention)
            else:
                value.literals.append(operand.span(which))
                value.quoted |= which < 4
            plus = _PLUS.match(text, operand.end())
            if which > 3 and not plus:
                # What follows a bare word may be the next name.
                at = operand.end() if which == 5 or mention is not None else max(at, operand.start())
                break
            at = plus.end() if plus else operand.end()
            if not plus:
                break
        name = target[2] or target[1]
        known[name] = value
        yield name, value


def assigned_spans(text: str) -> list[Span]:
    """Literals that end up under a sensitive name."""
    lowered = text.lower()
    if not any(hint in lowered for hint in _NAME_HINTS):
        return []
    found = []
    for name, value in assignments(text):
        sensitive = name_score(name)
        if sensitive < LEAST_SCORE:
            continue
        open_values = [value]
        while open_values:
            value = open_values.pop()
            if value.seen:
                continue
            value.seen = True
            open_values += value.mentions
            whole = "".join(text[a:b] for a, b in value.literals)
            score = sensitive * literal_score(whole, value.quoted)
            if score >= LEAST_SCORE:
                found += [Span("literal", a, b, name, score) for a, b in value.literals if a < b]
    return found


def secret_spans(text: str) -> list[Span]:
    """All spans of a text by start, then kind. A literal that a plain assignment covers isn't listed again."""
    plain = plain_spans(text)
    covered = sorted((s.start, s.end) for s in plain if s.kind == "assign")
    more, at = [], 0
    for span in sorted(assigned_spans(text), key=lambda s: s.start):
        while at < len(covered) and covered[at][1] <= span.start:
            at += 1
        if at == len(covered) or covered[at][0] >= span.end:
            more.append(span)
    return sorted(plain + more, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` to ``docs``: where each whole ``text`` holds secrets.

    A span has a ``kind`` (``assign``, ``access`` and ``hex`` for the plain
    patterns, ``literal`` for what the lexer adds), ``start`` and ``end`` in characters
    (the end exclusive), the ``name`` it was found under, and a ``score`` up to 1.
    A null or empty text has none. A column named ``spans`` is replaced; all
    other columns and repeated rows stay.
    """
    def scan(texts: pa.Array) -> list[pa.Array]:
        found = [[s._asdict() for s in secret_spans(t)] if t else [] for t in texts.to_pylist()]
        return [pa.array(found, pa.list_(pa.struct([
            ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("name", pa.string()),
            ("score", pa.float64())])))]

    return add_columns(docs, [text], "spans array<struct<kind:string,start:int,end:int,name:string,score:double>>",
                       lambda: scan)


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
