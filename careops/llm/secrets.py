"""Secrets in source code, configuration and prose.

Three fixed patterns find credentials by their shape. On top of them a small
lexer reads assignments in any common source or configuration syntax
(``name = "literal"``, ``name: literal``, ``name: type = "literal"``, ``"name" => 'a' + 'b'``), carries
constants along (``K = "..."`` and later ``password = K``), and scores each
literal by how sensitive the name is that it ends up in and how random it looks.
A literal that scores high enough is a secret even when no fixed pattern fits.

Every text is scanned whole; null and empty texts have no secrets. Rows are
independent, so repeated rows and IDs each give their own result.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from careops.llm.tables import per_text

KINDS = ("assign", "access", "hex", "named")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

# How strongly a part of a name says that its value is secret, or that it is not.
SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "pass": 2, "secret": 3, "credential": 3,
             "credentials": 3, "token": 2, "apikey": 3, "key": 1, "private": 2, "auth": 2, "bearer": 2, "access": 1,
             "api": 1, "signing": 1, "encryption": 1, "client": 0, "public": -3, "id": -1, "name": -2, "path": -3,
             "file": -3, "url": -2, "count": -3, "length": -3, "type": -2, "expires": -3, "hash": -1}
MIN_SCORE = 4.0
_PLACEHOLDER = re.compile(r"example|change.?me|placeholder|your[_-]|dummy|redacted|xxx|\*\*\*|<|\$\{|\{\{", re.I)
# A type as declarations give it: str, Optional[str], string | null, Map<String, String>?, &'static str.
_INSIDE = r"[^\[\]<>\n=\"';]"
_TYPE_NAME = (r"(?:&(?:'[a-z_]+[ \t]+)?(?:mut[ \t]+)?|\*)?[A-Za-z_][A-Za-z_.:]*+\d{0,3}+"
              rf"(?:[\[<](?:{_INSIDE}++|[\[<]{_INSIDE}*+[\]>])*+[\]>])?[?!]?")
_OR = r"(?:[ \t]*\|[ \t]*(?:None|null|undefined|str(?:ing)?|bytes|int|number|bool(?:ean)?)\b)*+"
_TYPE = rf":[ \t]*(?P<type>{_TYPE_NAME}{_OR})(?:[ \t]+=[ \t]+|[ \t]*=[ \t]*(?=[\"']))"
# Types of text. Any other word after a sensitive name may itself be the secret.
_TEXT_TYPE = re.compile(r"str(?:ing)?\b|char|\b(?:any|bytes|final|object|unknown)\b", re.I)
# A name, its assignment sign and the first part of its value: quoted, or a bare word.
_NAME = r"(?<![\w$.-])[\"']?(?P<name>[A-Za-z_$][\w$.-]*+)[\"']?\]?[ \t]*"
_LITERAL = r"\"(?:[^\"\\\n]|\\.)*+\"|'(?:[^'\\\n]|\\.)*+'"
_SIGN = rf"(?:{_TYPE}|(?::=|=>|[:=])[ \t]*)"
_BINDING = re.compile(_NAME + _SIGN + rf"(?:(?P<literal>{_LITERAL})|(?P<bare>[^\s\"',;(){{}}\[\]<>]+))")
_MORE = re.compile(rf"[ \t]*(?:\+|\.)?[ \t]*({_LITERAL})")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    value_start: int  # where the secret value itself begins
    value_end: int


def name_score(name: str) -> int:
    return sum(SENSITIVE.get(part.lower(), 0) for part in _PARTS.findall(name))


def value_score(value: str) -> float:
    """0 for ordinary words and placeholders, up to 4 for long random strings."""
    if len(value) < 8 or _PLACEHOLDER.search(value) or " " in value:
        return 0.0
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    classes = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return 0.0 if classes < 2 else min(2.0, entropy / 2) + min(2, classes - 1)


def _bindings(text: str) -> Iterator[tuple[str, list[tuple[int, int]], int]]:
    """Each name with the places of the literals it receives, directly or through constants, and the start of its type of text or -1."""
    constants: dict[str, list[tuple[int, int]]] = {}
    for match in _BINDING.finditer(text):
        name = match["name"]
        if match["literal"]:
            places = [(match.start("literal") + 1, match.end("literal") - 1)]
            at = match.end()
            while more := _MORE.match(text, at):
                places.append((more.start(1) + 1, more.end(1) - 1))
                at = more.end()
        else:
            # Languages with declared types quote their literals, so any other word there is code.
            places = constants.get(match["bare"], [] if match["type"] else [match.span("bare")])
        constants[name] = places
        yield name, places, match.start("type") if match["type"] and _TEXT_TYPE.search(match["type"]) else -1


def find_secrets(text: str) -> list[Span]:
    """All secrets of ``text`` by position, then kind."""
    found = []
    for match in ASSIGN.finditer(text):
        if match.end(2) - match.start(2) >= 6:
            found.append(Span(*match.span(), "assign", *match.span(2)))
    found += [Span(*m.span(), "access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [Span(*m.span(), "hex", *m.span()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        known = {(s.value_start, s.value_end) for s in found}
        types = set()
        for name, places, type_start in _bindings(text):
            sensitive, value = name_score(name), "".join(text[a:b] for a, b in places)
            plain = None
            if type_start >= 0:
                types.add(type_start)
                plain = ASSIGN.search(f"{name}={value}")  # as the same declaration without its type
            if not (plain and len(plain[2]) >= 6) and (sensitive < 2 or sensitive + value_score(value) < MIN_SCORE):
                continue
            for place in places:
                if place not in known and place[0] < place[1]:
                    known.add(place)
                    found.append(Span(*place, "named", *place))
        # Where the fixed pattern took a type for the value, its span stays but holds nothing secret.
        found = [s._replace(value_end=s.value_start) if s.kind == "assign" and s.value_start in types else s for s in found]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str, mark: str = "[SECRET]") -> str:
    """``text`` with every secret value replaced by ``mark``; names and syntax stay."""
    parts, upto = [], 0
    for start, end in sorted((s.value_start, s.value_end) for s in find_secrets(text) if s.value_start < s.value_end):
        if start >= upto:
            parts += [text[upto:start], mark]
        upto = max(upto, end)
    return "".join(parts) + text[upto:]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def _report(text: str) -> tuple:
    spans = find_secrets(text)
    base = [s for s in spans if s.kind != "named"]
    counts = Counter(s.kind for s in spans)
    return (counts["assign"], counts["access"], counts["hex"], hashlib.sha256(_listed(base).encode()).hexdigest(),
            _listed(spans), counts["named"])


def scan_documents(docs: DataFrame) -> DataFrame:
    """Counts and places of the secrets in every document.

    spans lists ``kind:start:end`` in code points, end exclusive, by start and
    then kind; base_sha256 is the digest of that list without kind ``named``.
    """
    return per_text(docs, _report, "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
                                   "spans string, n_named bigint")


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; n_chars, where present, follows the new text."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column("text").to_pylist()
            new = [text and redact(text) for text in old]
            columns = {name: batch.column(name) for name in names}
            columns["text"] = pa.array(new, columns["text"].type)
            if "n_chars" in columns:
                counts = [n if a == b else len(b) for n, a, b in zip(columns["n_chars"].to_pylist(), old, new)]
                columns["n_chars"] = pa.array(counts, columns["n_chars"].type)
            yield pa.record_batch(list(columns.values()), names)
    return docs.mapInArrow(run, docs.schema)
