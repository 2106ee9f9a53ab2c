"""Terms of texts, cut from their UTF-8 bytes.

A term is a run of ASCII letters (or letters and digits) and of characters beyond
ASCII; A-Z are lower-cased, other letters stay as they are. As all bytes of characters
beyond ASCII belong to terms, whole texts are translated and split as bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"
#: Bytes of a long text that are split at a time.
PART_BYTES = 1 << 20


def term_table(signs: bytes) -> bytes:
    """The translation after which :func:`terms_of` finds terms of these ASCII signs."""
    lower = bytes(range(256)).lower()
    return bytes(b if b in signs or b >= 0x80 else 0x20 for b in lower)


def _parts(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PART_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def terms_of(text: bytes, table: bytes) -> Iterable[bytes]:
    """The terms of one text, in order, repeats included."""
    spaced = text.translate(table)
    return spaced.split() if len(spaced) <= PART_BYTES else chain.from_iterable(map(bytes.split, _parts(spaced)))


def byte_texts(column: pa.Array) -> list[bytes]:
    """A column of texts as bytes, null as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]
