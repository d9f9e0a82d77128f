"""Words of UTF-8 texts: runs of letters, with or without digits.

Only A-Z are lower-cased, and every character beyond ASCII counts as a letter.
"""

from __future__ import annotations

import string


def _table(kept: str) -> bytes:
    low = bytes(range(256)).lower()
    return bytes(b if b > 127 or chr(b) in kept else 32 for b in low)


LETTERS = _table(string.ascii_lowercase)
LETTERS_AND_DIGITS = _table(string.ascii_lowercase + string.digits)


def words_of(text: bytes, kind: bytes = LETTERS_AND_DIGITS) -> list[bytes]:
    return text.translate(kind).split()
