"""Words made of letters and digits, as lower-case byte strings.

Every ASCII character other than a letter or digit ends a word; characters
beyond ASCII belong to words. Only A to Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

BLOCK_BYTES = 1 << 20

_PLAIN = bytes(code + 32 if 65 <= code <= 90 else code if code >= 128 or chr(code).isalnum() else 32 for code in range(256))


def word_blocks(text: bytes, limit: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, in lists from about ``limit`` bytes
    each, so that a very long text never stands in memory as single words."""
    plain, done = text.translate(_PLAIN), 0
    while done < len(plain):
        end = plain.find(b" ", done + limit)
        end = len(plain) if end < 0 else end
        yield plain[done:end].split()
        done = end


def each_text(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each row of a string column; NULL has none."""
    for value in texts.cast(pa.large_string()).cast(pa.large_binary()):
        yield value.as_py() or b""
