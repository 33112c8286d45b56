"""Character spans found in a text, and how results state them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

#: kind, start and exclusive end in code points
Span = tuple[str, int, int]


def joined(spans: Iterable[Span]) -> str:
    """``kind:start:end`` of each span in the given order, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def gaps(length: int, spans: Iterable[Span]) -> list[tuple[int, int]]:
    """The stretches of a text of ``length`` characters that no span covers."""
    found, at = [], 0
    for start, end in sorted((s, e) for _, s, e in spans):
        if start > at:
            found.append((at, start))
        at = max(at, end)
    if at < length:
        found.append((at, length))
    return found
