"""Find secrets in texts: by their own format, and by the company they keep.

Some secrets show by format alone: a value assigned to a password-like name, an access key, a long hexadecimal
string. Others are just random-looking words. A credential has several parts, though: an identifier, a secret and
an endpoint. Such weak candidates are reported only where a complementary part stands in the same scope: in the
same paragraph, at most :data:`REACH` characters away.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.spans import count_of_kind, span_list

#: Kinds found by format alone, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex")

# Names whose assigned value is a secret; the value must have eight characters.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Parts of a credential that mean nothing by themselves.
_IDENTIFIER = re.compile(
    r"""\b(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20{0,9}[:=]\x20{0,9}["']?([\w.@+-]{3,})""",
    re.IGNORECASE | re.ASCII,
)
_ENDPOINT = re.compile(
    r"""\b[a-z][a-z0-9+.]{1,15}://[^\s"'<>]{4,}|\b(?:host|endpoint|server)["']?\x20{0,9}[:=]\x20{0,9}["']?[\w.:-]{4,}""",
    re.IGNORECASE | re.ASCII,
)
_RANDOM_WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")
_PIN = re.compile(
    r"""\b(?:pass|pwd|pw|key|auth)["']?\x20{0,9}[:=]\x20{0,9}["']?([^\s"']{4,})""", re.IGNORECASE | re.ASCII
)

#: How many characters may lie between the parts of a credential.
REACH = 300

Span = tuple[int, int, str]  # start, end, kind

COLUMNS = "doc_id long, spans array<struct<kind string, start int, end int>>"


def plain_secrets(text: str) -> list[Span]:
    """Secrets that show by format: leftmost and without overlap for each kind."""
    found: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in _ASSIGN_NAMES):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def looks_random(word: str) -> bool:
    """Mixed letters of both cases and digits, few of them repeated."""
    kinds = (re.search(p, word) for p in ("[a-z]", "[A-Z]", "[0-9]"))
    return all(kinds) and len(set(word)) >= 0.5 * min(len(word), 40)


def linked_secrets(text: str, plain: list[Span]) -> list[Span]:
    """Parts that only count together: a weak secret near an identifier or endpoint, or either of those near a
    secret of any kind. Both ends of a link are reported."""
    identifiers = [(*m.span(1), "identifier") for m in _IDENTIFIER.finditer(text)]
    identifiers += [s for s in plain if s[2] == "access"]
    endpoints = [(*m.span(), "endpoint") for m in _ENDPOINT.finditer(text)] if ":" in text or "=" in text else []
    if not identifiers and not endpoints:
        return []
    secrets = [(*m.span(), "secret") for m in _RANDOM_WORD.finditer(text) if looks_random(m[0])]
    secrets += [(*m.span(1), "secret") for m in _PIN.finditer(text)]
    others = sorted(s for s in plain if s[2] != "access")
    # A weak candidate inside a span that is reported anyway adds nothing.
    taken = sorted((s[0], s[1]) for s in plain + endpoints)
    starts = [s for s, _ in taken]

    def is_new(span: Span) -> bool:
        at = bisect_left(starts, span[0] + 1) - 1
        return at < 0 or taken[at][1] <= span[0]

    secrets = sorted({s for s in secrets if is_new(s)}) + others
    breaks = [m.start() for m in re.finditer(r"\n\s*\n", text)]
    scope = lambda span: bisect_left(breaks, span[0])
    found = set()
    secrets.sort()
    at = [s[0] for s in secrets]
    # Where the secrets up to each one end at the latest: a long secret may start far away and still be near.
    ends = list(accumulate((s[1] for s in secrets), max))
    for part in identifiers + endpoints:
        for secret in secrets[bisect_left(ends, part[0] - REACH) : bisect_left(at, part[1] + REACH)]:
            apart = max(secret[0] - part[1], part[0] - secret[1])
            if 0 <= apart <= REACH and scope(secret) == scope(part):
                found |= {part, secret}
    return sorted(found - set(plain))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of each document: kind, start and end in code points, sorted by start.

    The kinds ``assign``, ``access`` and ``hex`` show by format; ``identifier``, ``secret`` and ``endpoint`` are
    parts linked to another. A missing or empty text has no spans. Every row gives one row.
    """

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = []
            for text in batch["text"]:
                plain = plain_secrets(text) if isinstance(text, str) else []
                more = linked_secrets(text, plain) if isinstance(text, str) else []
                order = [*KINDS, "endpoint", "identifier", "secret"]
                both = sorted(plain + more, key=lambda s: (s[0], order.index(s[2])))
                spans.append([{"kind": kind, "start": start, "end": end} for start, end, kind in both])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "spans": spans})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(scan, COLUMNS)


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts of each kind that shows by format, a digest of those spans, and all spans as text."""
    found = find_secrets(docs)
    plain = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id",
        *(count_of_kind("spans", kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(span_list(plain), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
