"""Find benchmark questions and answers inside documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowered. Every run of ``window`` words of a
benchmark item is a pattern (an item with fewer words is one pattern). All patterns go into one Aho-Corasick automaton,
which reads each document's normalised words once; what it finds is mapped back to positions in the original text.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.text_map import add_text_columns

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Per byte of UTF-8: lower case for A-Z, a space for what stands between words, else the byte itself.
FOLD = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Characters of benchmark text in one automaton (about 100 MB of memory); a larger benchmark takes several passes.
AUTOMATON_CHARS = 200_000
FOUND = "n_words long, n_hit long, items array<string>, hit_words array<long>, spans array<struct<start:long,end:long>>"


def normal_words(text: str) -> list[bytes]:
    return text.encode().translate(FOLD).split()


def sentence(words: list[bytes]) -> str:
    """Words with a space before and after each; one character a byte, which the automaton reads fastest."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def build_automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton | None:
    patterns = defaultdict(set)
    lengths = {}
    for item_id, text in items:
        words = normal_words(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            pattern = sentence(words[start:start + window])
            patterns[pattern].add(item_id)
            lengths[pattern] = min(window, len(words))
    if not patterns:
        return None
    automaton = ahocorasick.Automaton()
    for pattern, ids in patterns.items():
        automaton.add_word(pattern, (lengths[pattern], ids))
    automaton.make_automaton()
    return automaton


@functools.lru_cache(maxsize=1)
def _shared_automaton(block: Broadcast, window: int) -> ahocorasick.Automaton | None:
    return build_automaton(block.value, window)


def scan(text: str, automaton: ahocorasick.Automaton | None, before: dict) -> tuple:
    """The values of ``FOUND`` for one text, together with what an earlier automaton found in it."""
    words = normal_words(text)
    items, ranges = set(before.get("items") or ()), list(before.get("hit_words") or ())
    ranges = list(zip(ranges[::2], ranges[1::2]))
    if automaton and words:
        line, at, seen = sentence(words), 0, 0
        for end, (length, ids) in automaton.iter(line):
            seen += line.count(" ", at, end)  # spaces before the one that ends the match: words up to there
            at = end
            ranges.append((seen - length, seen))
            items |= ids
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    places = [match.span() for match in WORD.finditer(text)] if merged else []
    spans = [{"start": places[start][0], "end": places[end - 1][1]} for start, end in merged]
    return len(words), sum(b - a for a, b in merged), sorted(items), [x for pair in merged for x in pair], spans


def _blocks(benchmark: DataFrame, chars: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size; only one block at a time is on the driver."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        block.append((row[0] or "", row[1]))
        size += len(row[1])
        if size >= chars:
            yield block
            block, size = [], 0
    yield block


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """Add to each document: ``n_words``; ``n_hit``, its words inside any occurrence of a pattern; ``items``, the ids
    of items found, as sorted strings; ``hit_words``, the hit ranges by word number (start, end, start, end, ...);
    ``spans``, the same in characters of the text.

    Null and empty texts have no words and no hits. A null item id counts as an empty one. Repeated items count once.
    """
    found = docs
    for number, block in enumerate(_blocks(benchmark, automaton_chars)):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        found = add_text_columns(
            found, FOUND, lambda text, before, shared=shared: scan(text, _shared_automaton(shared, window), before),
            earlier="items,hit_words" if number else "")
    return found
