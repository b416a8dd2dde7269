"""Pieces of text that tokenizers treat alike wherever they stand.

A tokenizer's split pattern never joins a word with the blanks behind it, so a text's tokens
are those of its words in order. Words recur, and a table of their ids saves most of the work.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: The characters that Unicode counts as white space.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORD = re.compile(f"[^{WHITE}]+")
SPACED = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
SEPARATORS = re.compile("[\\x1c-\\x1f]")
#: White space that is not one space or line feed between words.
UNUSUAL = re.compile("[^\\S \n]|[ \n][ \n]")
KNOWN_WORDS = 1_000_000


def bare_words(text: str) -> list[str]:
    """Words between white space, for tokenizers that drop it."""
    return WORD.findall(text) if SEPARATORS.search(text) else text.split()


def spaced_words(text: str) -> list[str]:
    """Keys of the pieces of a text, for tokenizers that keep white space; see `piece`.

    A space belongs to the word behind it. Most texts have one space or line feed between
    words, and one split is enough for them.
    """
    if not UNUSUAL.search(text + "\n"):
        found = text.replace("\n", " \n").split(" ")
        found[0] = "\r" + found[0]
        return found
    return [x[1:] if len(x) > 1 and x[0] == " " and not x[1].isspace() else "\r" + x for x in SPACED.findall(text)]


def piece(key: str) -> str:
    """The text that a key of `spaced_words` stands for: most lack the space before the word."""
    if key[:1] == "\r":
        return key[1:]
    return key if key[:1] == "\n" else " " + key


class Library:
    """The tokenizers library for many short strings at a time.

    Strings are joined and encoded together. What stands between them must be one token that
    takes nothing from its neighbours: by default a special token, at which the library cuts
    before all else; words without white space can have a cheaper one between spaces.
    """

    def __init__(self, path: str, between: str | None = None):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.between = between or self.special[0]
        self.mark = self.between.strip()
        (self.mark_id,) = self.tokenizer.encode(self.mark, add_special_tokens=False).ids

    def ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, without begin or end tokens."""
        plain = [x for x in texts if self.mark not in x]
        joined = self.tokenizer.encode(self.between.join(plain), add_special_tokens=False).ids if plain else []
        found = np.array(joined, np.uint32)
        cuts = np.flatnonzero(found == self.mark_id).tolist()
        parts = zip([0, *(x + 1 for x in cuts)], [*cuts, len(found)], strict=True)
        for text in texts:
            if self.mark in text:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            else:
                start, stop = next(parts)
                yield found[start:stop]


class WordTable:
    """Ids of words as bytes; unknown words are encoded together, and a full table starts anew."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], Iterator[np.ndarray]]):
        self.split = split
        self.encode_words = encode
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        found = [self.split(x) for x in texts]
        new = list(set(chain.from_iterable(found)).difference(self.known))
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = list(set(chain.from_iterable(found)))
        for at in range(0, len(new), 5000):
            part = new[at : at + 5000]
            self.known.update(zip(part, (x.astype("<u4").tobytes() for x in self.encode_words(part)), strict=True))
        return [b"".join(map(self.known.__getitem__, x)) for x in found]


@lru_cache(maxsize=1)
def bare_word_table(path: str) -> WordTable:
    """One table for all tasks of a Python worker."""
    return WordTable(bare_words, Library(path, " \x01 ").ids)
