"""Secret scanning: known formats, and strings that look random.

Known formats are matched by pattern. Beyond them, a window slides over every
long unbroken string. Its Shannon entropy follows from character counts that
change by one character in and one out per step, and the limit depends on the
character class of the window: random hexadecimal text has less entropy than
random letters and digits, and letters alone must exceed what long words reach. An allow-list suppresses strings that look random but
are public by nature.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from loadcast.llm.spans import Span, digest, joined

KINDS = ("assign", "access", "hex", "random")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# Least entropy in bits per character for a window of each class; digits alone are never reported.
# Without digits, "cased" windows mix capitals and small letters as no name does, and "letters" are all others of letters only.
LIMITS = {"hex": 3.0, "mixed": 3.6, "cased": 3.6, "letters": 4.0}
CASED = 6  # least number of both capitals and small letters
DIGEST_BYTES = {"md5": 16, "sha1": 20, "sha256": 32, "sha384": 48, "sha512": 64}
# UUIDs, digests with their algorithm's name and of its length (hexadecimal or base64), and the alphabet.
ALLOWED = tuple(map(re.compile, (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    *(rf"{name}[-=_]([0-9a-fA-F]{{{2 * n}}}|[A-Za-z0-9+/_-]{{{-(-4 * n // 3)}}}={{0,2}})" for name, n in DIGEST_BYTES.items()),
    r"(?i:abcdefghijklmnopqrstuvwxyz)+",
)))
# Paths made of plain words and short numbers; only their windows without digits are judged.
# A plain word has a vowel or at most four letters.
PART = r"(?>(?:(?![AEIOUYaeiouy])[A-Za-z])*+[AEIOUYaeiouy][A-Za-z]*+|[A-Za-z]{1,4}|[0-9]{1,4})"
PATH = re.compile(rf"{PART}([-/_=+]++{PART})*+[-/_=+]*+")


def known_secrets(text: str) -> list[Span]:
    """Leftmost matches of each known format that don't overlap within their kind."""
    spans: list[Span] = []
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        spans += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    return spans + [("hex", *m.span()) for m in HEX_RUN.finditer(text)]


def window_class(digits: int, capitals: int, small: int, beyond_hex: int) -> str | None:
    """Class of a window by its character counts; None if it is never reported."""
    if digits:
        return None if digits == WINDOW else "mixed" if beyond_hex else "hex"
    if min(capitals, small) >= CASED:
        return "cased"
    return "letters" if capitals + small == WINDOW else None


def random_runs(candidate: str) -> list[tuple[int, int]]:
    """Parts of a string whose windows reach the entropy limit of their class, overlapping windows joined."""
    weight = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]
    counts: Counter[str] = Counter()
    total, digits, capitals, small, beyond_hex = 0.0, 0, 0, 0, 0
    path = PATH.fullmatch(candidate)
    runs: list[tuple[int, int]] = []
    for end, char in enumerate(candidate, 1):
        for c, step in ((candidate[end - WINDOW - 1] if end > WINDOW else "", -1), (char, 1)):
            if c:
                total += weight[counts[c] + step] - weight[counts[c]]
                counts[c] += step
                digits += step * c.isdigit()
                capitals += step * c.isupper()
                small += step * c.islower()
                beyond_hex += step * (c not in "0123456789abcdefABCDEF")
        if end < WINDOW or path and digits:
            continue
        kind = window_class(digits, capitals, small, beyond_hex)
        if kind and math.log2(WINDOW) - total / WINDOW >= LIMITS[kind]:
            start = end - WINDOW
            if runs and start <= runs[-1][1]:
                runs[-1] = (runs[-1][0], end)
            else:
                runs.append((start, end))
    return runs


def random_strings(text: str) -> list[Span]:
    """Spans of high entropy in every long string that isn't on the allow-list."""
    return [
        ("random", m.start() + a, m.start() + b) for m in CANDIDATE.finditer(text)
        if not any(p.fullmatch(m[0]) for p in ALLOWED) for a, b in random_runs(m[0])
    ]


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in every text: counts per known format, a digest of those spans, and all spans.

    Positions are code points with an exclusive end. A null text counts as
    empty. Each row is judged by its own text, so repeated rows give equal
    results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                known = known_secrets(text)
                kinds = Counter(s[0] for s in known)
                listed = joined(known, KINDS)
                rows.append((kinds["assign"], kinds["access"], kinds["hex"], digest(listed), joined(known + random_strings(text), KINDS)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()] * 2))],
                                  names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
