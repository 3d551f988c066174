"""Find credentials in text, also those that only show as a set of parts.

Three kinds are certain by their form: an assignment to a name such as ``password``, a cloud access key id, and a long
run of hexadecimal digits. Other strings are weak: a bare random-looking token or a short password is reported only where
a complementary part, an account name or an endpoint, stands near it in the same paragraph. Those parts are then
reported with it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.text_map import add_text_columns

#: Kinds in the order in which spans with the same start are listed.
CERTAIN = ("assign", "access", "hex")
LINKED = ("account", "endpoint", "short", "token")
KINDS = CERTAIN + LINKED
#: Characters between a weak secret and the part that makes it a credential.
REACH = 300
FOUND = "spans array<struct<kind:string,start:long,end:long>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f][0-9a-f]{15,}")
ACCOUNT = re.compile(r"""(?:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?([\w.@-]{3,})""", re.I | re.A)
ENDPOINT = re.compile(r"""[a-z][a-z0-9+]{1,9}://[^\s"'<>]{4,}|(?<![\w.-])[a-z0-9-]{1,63}(?:\.[a-z0-9-]{1,63}){1,8}:\d{2,5}(?!\d)""", re.A)
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
PARAGRAPH = re.compile(r"\n\s*\n")


class Part(NamedTuple):
    start: int
    order: int
    end: int

    @property
    def kind(self) -> str:
        return KINDS[self.order]


def certain_parts(text: str) -> list[Part]:
    """Credentials by form alone; each kind leftmost first and without overlaps, short ones dropped afterwards."""
    found = []
    if "=" in text or ":" in text:
        found += [Part(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [Part(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [Part(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def weak_parts(text: str) -> tuple[list[Part], list[Part]]:
    """Strings that may be secrets, and the account names and endpoints that would complete them."""
    secrets = [Part(m.start(), 6, m.end()) for m in TOKEN.finditer(text) if re.search("[A-Z]", m[0]) and re.search("[a-z]", m[0])]
    context = []
    if "=" in text or ":" in text:
        secrets += [Part(m.start(), 5, m.end()) for m in ASSIGN.finditer(text) if 6 <= len(m[2]) < 12]
        if secrets:
            context = [Part(m.start(), 3, m.end()) for m in ACCOUNT.finditer(text)]
            context += [Part(m.start(), 4, m.end()) for m in ENDPOINT.finditer(text)]
    return secrets, context


def link(text: str, secrets: list[Part], context: list[Part], reach: int = REACH) -> set[Part]:
    """Join weak secrets to the context parts within ``reach`` characters and the same paragraph; return both sides.

    Parts of one kind never overlap, so each kind is in order of start and of end, and only its parts in reach are read.
    """
    linked = set()
    for order in {part.order for part in context}:
        parts = sorted(part for part in context if part.order == order)
        ends = [part.end for part in parts]
        for secret in secrets:
            at = bisect_left(ends, secret.start - reach)
            while at < len(parts) and parts[at].start <= secret.end + reach:
                part, at = parts[at], at + 1
                apart = part.start >= secret.end or part.end <= secret.start
                if apart and not PARAGRAPH.search(text, min(part.end, secret.end), max(part.start, secret.start)):
                    linked |= {secret, part}
    return linked


def outside(parts: list[Part], taken: list[Part]) -> list[Part]:
    """The parts that overlap none of those taken."""
    taken = sorted(taken)
    ends = list(accumulate((part.end for part in taken), max))
    before = [bisect_left(taken, (part.end,)) for part in parts]  # how many of those taken start before the part ends
    return [part for part, n in zip(parts, before) if not n or ends[n - 1] <= part.start]


def scan(text: str) -> list[Part]:
    """All parts to report, by start and then kind. A weak part inside a certain one is left out."""
    certain = certain_parts(text)
    secrets, context = weak_parts(text)
    secrets = outside(secrets, certain)
    keys = [part for part in certain if part.kind == "access"]
    linked = link(text, secrets, context + keys) if secrets else set()
    return sorted({*certain, *linked})


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``spans``: kind, start and end (characters, end exclusive) of each part, in order.

    Null and empty texts have none. Nothing is shuffled, so repeated rows and hot sources cost no more than others.
    """
    def spans(text: str, _: dict) -> tuple:
        return ([{"kind": part.kind, "start": part.start, "end": part.end} for part in scan(text)],)

    return add_text_columns(docs, FOUND, spans)


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every reported part of ``text`` by ``mask``; overlapping parts become one. Null texts stay null."""
    def masked(text: str, _: dict) -> tuple:
        kept, at = [], 0
        for part in scan(text):
            if part.start >= at:
                kept += [text[at:part.start], mask]
            at = max(at, part.end)
        return ("".join(kept) + text[at:],)

    changed = add_text_columns(docs.select("text", F.struct("*").alias("_row")), "masked_text string", masked)
    text = F.when(F.col("text").isNotNull(), F.col("masked_text"))
    return changed.select(F.col("_row").withField("text", text).alias("_row")).select("_row.*")
