"""How found spans are written down: kind:start:end, in code points, end exclusive."""

from __future__ import annotations

import hashlib

#: (start, number of the kind, end), so that sorting gives the order they are listed in.
Span = tuple[int, int, int]


def listed(spans: list[Span], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def listed_digest(spans: list[Span], kinds: tuple[str, ...]) -> str:
    return hashlib.sha256(listed(spans, kinds).encode()).hexdigest()
