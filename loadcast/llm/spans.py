"""Spans found in texts: joined lists, digests and redaction."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]


def joined(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of every span, by start and then kind in the order of ``kinds``, joined by commas."""
    order = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], order[s[0]], s[2])))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def redact(text: str | None, spans: str | None, remove: bool = False) -> str | None:
    """Replace every listed span by its kind in brackets, or remove it; overlapping spans become one, named by the first."""
    if text is None or not spans:
        return text
    out, done = [], 0
    for kind, start, end in (s.split(":") for s in spans.split(",")):
        if int(start) >= done:
            out += [text[done : int(start)], "" if remove else f"[{kind.upper()}]"]
        done = max(done, int(end))
    return "".join(out) + text[done:]
