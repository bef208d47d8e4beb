"""Terms of UTF-8 texts split and folded by their ASCII characters only, counted text by text.

One ``bytes.translate`` lowers A-Z and turns every separator into a blank, one ``bytes.split`` then
gives the terms. Characters beyond ASCII stay as they are and always belong to a term.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa

#: Bytes of one text split at once; a longer text is cut between terms.
SLICE = 1 << 22

LETTERS = string.ascii_letters
LETTERS_AND_DIGITS = string.ascii_letters + string.digits


def folding_table(term_characters: str) -> bytes:
    """Translation table: ASCII characters outside ``term_characters`` become blanks, A-Z small letters."""
    table = bytearray(range(256))
    for code in range(128):
        character = chr(code)
        table[code] = ord(character.lower()) if character in term_characters else 32
    return bytes(table)


def term_counts(text: bytes, table: bytes) -> Counter:
    """How often each term stands in ``text``."""
    folded = text.translate(table)
    counts: Counter = Counter()
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + SLICE)
        end = len(folded) if end < 0 else end
        counts.update(folded[start:end].split())
        start = end + 1
    return counts


def texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column as bytes, one at a time; null counts as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""
