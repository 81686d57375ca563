"""A bounded memory of words and what a tokenizer makes of them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

WORDS = 300_000
LONGEST = 64  # characters of a word that is remembered; bounds the memory in bytes


class WordCache:
    """Looks words up, and encodes those that are not known yet.

    Long words, such as whole texts without a space, are forgotten at once.  When
    the memory is full, the words of the last two batches stay, which are the
    frequent ones.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], fixed: dict | None = None, words: int = WORDS):
        self.encode, self.fixed, self.words = encode, fixed or {}, words
        self.found, self.long, self.before = dict(self.fixed), [], set()

    def look_up(self, texts: Iterable[Iterable[str]]) -> dict:
        """A dictionary that holds every word of the texts, until the next call."""
        for word in self.long:
            del self.found[word]
        used = set().union(*texts)
        missing = list(used - self.found.keys())
        if len(self.found) + len(missing) > self.words + len(self.fixed):
            self.found = self.fixed | {w: self.found[w] for w in used & self.before & self.found.keys()}
            missing = list(used - self.found.keys())
        self.found.update(zip(missing, self.encode(missing)))
        self.long = [w for w in missing if len(w) > LONGEST]
        self.before = used.difference(self.long)
        return self.found
