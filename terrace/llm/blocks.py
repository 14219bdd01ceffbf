"""Walking through long texts a block at a time, so that memory does not follow their length."""

from __future__ import annotations

import re
from collections.abc import Iterator

BLOCK_CHARS = 1 << 20
_BLANK = re.compile(r"(?<=\S)\s")
_BLANK_BYTE = re.compile(rb"[\x20\x09-\x0D]")


def text_blocks(text: str | None, size: int = BLOCK_CHARS) -> Iterator[tuple[int, str]]:
    """Consecutive ``offset, piece`` of a text, each cut before the first run of blanks after ``size`` characters."""
    start = 0
    while text and start < len(text):
        cut = _BLANK.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield start, text[start:end]
        start = end


def byte_blocks(text: bytes) -> Iterator[bytes]:
    """Consecutive pieces of a UTF-8 text, each cut at the first ASCII blank after ``BLOCK_CHARS`` bytes."""
    start = 0
    while start < len(text):
        cut = _BLANK_BYTE.search(text, start + BLOCK_CHARS)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end
