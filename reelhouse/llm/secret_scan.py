"""Secrets in texts, with parts of one credential linked to each other.

Strong patterns are reported wherever they stand: a value assigned to a
secret-like name, a cloud access identifier, a long hexadecimal string.  Weak
candidates alone say little: an account name, a random-looking string, a server
address.  They are reported only where complementary parts of a credential stand
together: a random-looking string with an identifier or an address near it.
"Near" is a scope of ``SCOPE`` bytes; parts are joined to each other by their
intervals within it.

One pass, no shuffle.  Parts are few beside the text, so they are held per
document.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm.texts import code_points, text_bytes

SCOPE = 300
ASSIGN = re.compile(rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
HEX = re.compile(rb"[0-9a-f]{32,}")
IDENTIFIER = re.compile(
    rb"""(?i)\b(?:user(?:_?name)?|login|account(?:_?id)?|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""")
ENDPOINT = re.compile(rb"""(?i)\b(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|ssh)://[^\s"'<>]+"""
                      rb"""|\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[\w.-]+(?::\d+)?""")
RANDOM = re.compile(rb"[A-Za-z0-9+/_-]{20,}={0,2}")
KINDS = ("assign", "access", "hex", "secret", "identifier", "endpoint")

Part = tuple[int, int, str]


def strong_parts(text: bytes) -> list[Part]:
    """(start, end, kind) of the parts that are reported wherever they stand, in bytes."""
    found: list[Part] = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


def looks_random(value: bytes) -> bool:
    """Digits, capitals and small letters together, as keys have and words have not."""
    return bool(re.search(rb"[0-9]", value) and re.search(rb"[A-Z]", value) and re.search(rb"[a-z]", value))


def linked_parts(text: bytes, strong: list[Part], scope: int = SCOPE) -> list[Part]:
    """Weak candidates that have a complementary part within the scope."""
    taken = sorted(strong)

    def free(start: int, end: int) -> bool:
        at = bisect_left(taken, (end,))
        return all(taken[k][1] <= start for k in range(max(0, at - 3), at))

    secrets = [(m.start(), m.end(), "secret") for m in RANDOM.finditer(text) if looks_random(m[0]) and free(*m.span())]
    if not secrets:
        return []
    others = [(m.start(), m.end(), kind) for kind, pattern in (("identifier", IDENTIFIER), ("endpoint", ENDPOINT))
              for m in pattern.finditer(text)]
    partners = sorted(others + [part for part in strong if part[2] == "access"])
    linked: set[Part] = set()
    for secret in secrets:
        at = bisect_left(partners, (secret[0] - scope,))
        near = []
        while at < len(partners) and partners[at][0] <= secret[1] + scope:
            if partners[at][1] <= secret[0] or partners[at][0] >= secret[1]:
                near.append(partners[at])
            at += 1
        if near:
            linked.add(secret)
            linked.update(part for part in near if part[2] != "access" and free(*part[:2]))
    return list(linked)


def find_parts(text: bytes) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, strong) of all reported parts, in characters, by start and then kind."""
    strong = strong_parts(text)
    parts = [(*part, True) for part in strong] + [(*part, False) for part in linked_parts(text, strong)]
    parts.sort(key=lambda part: (part[0], KINDS.index(part[2]), part[1]))
    if text.isascii():
        return [(kind, start, end, sure) for start, end, kind, sure in parts]
    placed, chars, at = [], 0, 0
    for start, end, kind, sure in parts:
        chars, at = chars + code_points(text[at:start]), start
        placed.append((kind, chars, chars + code_points(text[start:end]), sure))
    return placed


def scan(docs: DataFrame) -> DataFrame:
    """One row per document row: doc_id and ``parts``, the secrets found in its text.

    Each part has its kind, start and end (characters, end exclusive) and whether a
    strong pattern found it.  A null or empty text has none.
    """
    part = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strong", pa.bool_())])
    names = [f.name for f in part]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(names, x)) for x in find_parts(text or b"")] for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(part))], ["doc_id", "parts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {id_type}, parts array<struct<kind: string, start: long, end: long, strong: boolean>>")
