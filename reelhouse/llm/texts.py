"""Shared text helpers: whole texts as bytes in Arrow batches, and ASCII folding.

Words here are runs of characters other than the six ASCII white-space
characters, which is how ``bytes.split`` cuts; ``bytes.lower`` changes only A-Z.
Both therefore work on the UTF-8 bytes that Arrow already holds.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text, None for a null."""
    return column.cast(pa.binary()).to_pylist()


def code_points(text: bytes) -> int:
    return len(text) if text.isascii() else len(text.translate(None, CONTINUATION))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only; other letters keep their case.

    For text without multi-byte characters the built-in ``lower`` does the same
    and is much faster.
    """
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(slow)
