"""Cutting one text into overlapping chunks at natural breaks.

These helpers work on one text inside a task; Spark distributes the texts.
"""

from __future__ import annotations

import re

# Where a chunk may end, best first: behind a blank line, a line, a word.
_BREAKS = tuple(re.compile(p) for p in (r"\n\s*\n", r"\n", r"\s+"))


def _end(text: str, start: int, size: int) -> int:
    """The last place of the best kind of break in the second half of the room for a chunk."""
    low, high = start + size // 2, start + size
    for kind in _BREAKS:
        ends = [m.end() for m in kind.finditer(text, low, high)]
        if ends:
            return ends[-1]
    return high


def chunk_spans(text: str, size: int = 500, overlap: int = 50) -> list[tuple[int, int]]:
    """Spans (start, end) of at most ``size`` characters that cover the text in order.

    Each span but the first begins up to ``overlap`` characters before the end of the
    last one, at the start of a word if there is one in reach.
    """
    if not 0 <= overlap < size // 2:
        raise ValueError("overlap must be less than half of size")
    spans, start = [], 0
    while len(text) - start > size:
        end = _end(text, start, size)
        spans.append((start, end))
        word = re.compile(r"(?<=\s)\S").search(text, end - overlap, end)
        start = word.start() if word else end - overlap
    return [*spans, (start, len(text))] if text else []


def recursive_split(text: str | None, size: int = 500, overlap: int = 50) -> list[str]:
    """The chunks of a text, exact substrings of it; blank ones are left out."""
    chunks = [text[a:b] for a, b in chunk_spans(text or "", size, overlap)]
    return [c for c in chunks if c.strip()]
