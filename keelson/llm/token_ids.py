"""Token ids of whole texts, as little-endian unsigned 32-bit bytes, from a tokenizer file.

Encoding a text word by word and remembering the words is several times faster than encoding it whole, and
gives the same ids: both vocabularies split text before each run of white space, so nothing spans the cut. Texts that
name a special token are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re
import struct

import numpy as np

#: Words remembered by one Python worker (about 150 bytes each); when full, the memory starts afresh.
REMEMBERED_WORDS = 1_000_000
#: A character that stands between words encoded in one call; words that hold it are encoded alone.
MARK = "\x01"
#: White space other than spaces and line ends: such texts are encoded whole.
OTHER_SPACE = re.compile(r"[^\S \n]")
WORDS = {True: re.compile(r"[ \n]*[^ \n]+|[ \n]+"), False: re.compile(r"[^ \n]+")}
ONE_SPACE = re.compile(r"[ \n][^ \n]")


class TokenEncoder:
    """Encodes texts with the tokenizer in ``path``; ``keeps_space`` tells whether its ids spell out white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        # in any case, as lower-casing must not make a special token; (?!) is found nowhere
        self.special = re.compile("|".join(special) or "(?!)", re.IGNORECASE)
        self.keeps_space = self.ids("a b") != self.ids("a  b")
        self.lowers = self.ids("A") == self.ids("a")
        self.mark = self.ids(" " + MARK)
        self.points = {point: _packed(self.ids(point)) for point in ".,"}
        self.words: dict[str, bytes] = {}

    @property
    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size()

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text counts as empty."""
        find = WORDS[self.keeps_space].findall
        texts = [text or "" for text in texts]
        whole = [bool(OTHER_SPACE.search(text) or self.special.search(text)) for text in texts]
        if self.lowers:  # the same ids, and fewer different words; bytes.lower() changes A-Z only
            texts = [text if alone else text.encode().lower().decode() for text, alone in zip(texts, whole)]
        split = [None if alone else find(text) for text, alone in zip(texts, whole)]
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        self._learn({word for words in split if words for word in words}.difference(self.words))
        known = self.words
        return [_packed(self.ids(text)) if words is None else b"".join([known[word] for word in words])
                for text, words in zip(texts, split)]

    def _learn(self, words: set[str]) -> None:
        """Remember words not met before. One that ends in a letter and a full stop or comma takes the ids of both parts."""
        pointed = {word for word in words if word[-1] in self.points and word[-2:-1].isalpha()}
        together = []
        for word in (words - pointed) | {word[:-1] for word in pointed}.difference(self.words):
            if MARK in word or self.keeps_space and not ONE_SPACE.match(word):
                self.words[word] = _packed(self.ids(word))
            else:
                together.append(word)
        between = f" {MARK}" if self.keeps_space else f" {MARK} "
        for at in range(0, len(together), 100):
            some = together[at:at + 100]
            joined = [between.join(some) + f" {MARK}"]
            ids = np.array(self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)[0].ids, dtype="<u4")
            ends = np.flatnonzero(ids == self.mark[-1]) + 1
            packed, start = ids.tobytes(), 0
            for word, end in zip(some, ends.tolist(), strict=True):
                self.words[word] = packed[4 * start:4 * (end - len(self.mark))]
                start = end
        for word in pointed:
            self.words[word] = self.words[word[:-1]] + self.points[word[-1]]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=4)
def encoder(path: str) -> TokenEncoder:
    """The encoder of a file, kept for the life of the Python worker so that later tasks know its words."""
    return TokenEncoder(path)


def slices(texts: list[str | None], characters: int = 2_000_000):
    """Ranges of positions whose texts hold about so many characters, so that one long text or many short ones
    never have all their ids in memory at once."""
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text or "") + 1
        if size > characters:
            yield start, at + 1
            start, size = at + 1, 0
    if start < len(texts):
        yield start, len(texts)
