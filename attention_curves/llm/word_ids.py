"""Token ids of whole texts, put together from those of their words.

BPE tokenizers split a text into words before they merge, so most words need to be
encoded once only.  Encoders keep them in a bounded memory, and give exactly the
ids that the tokenizer gives for the whole text.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from string import punctuation

from tokenizers import Tokenizer

from attention_curves.llm.word_cache import WordCache

_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: How a byte-level vocabulary writes bytes: printable ones as the character of that number, others as the next ones from 256 on.
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTED)}
SPACE = chr(BYTE_LETTERS[32])


def is_latin(stem: str) -> bool:
    """Whether a word consists of Latin letters, for which all versions of Unicode agree."""
    return stem.isalpha() and (stem.isascii() or max(stem) < "İ")


class _Encoder:
    def __init__(self, path: str):
        self.tokenizer, self.cache = Tokenizer.from_file(path), WordCache(self.encode_words)
        self.merge = self.tokenizer.model.tokenize

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def merged(self, letters: str, before: str = "") -> bytes:
        """Ids of letters that stand together, without the tokenizer's way there."""
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [t.id for t in self.merge(before + letters)]).tobytes()


class SpacelessEncoder(_Encoder):
    """For a tokenizer that drops white space and case."""

    def encode_words(self, words: list[str]) -> list[bytes]:
        known, new, result = self.cache.found, {"": b""}, []

        def look_up(part: str, encode) -> bytes:
            found = known.get(part) or new.get(part)
            if found is None:
                found = new[part] = encode(part)
            return found

        for word in words:
            stem = word.rstrip(punctuation)
            result.append(look_up(stem.lower(), self.merged) + look_up(word[len(stem):], self.whole) if is_latin(stem) else self.whole(word))
        return result

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        known = self.cache.look_up(split).__getitem__
        return [b"".join(map(known, words)) for words in split]


class SpacedEncoder(_Encoder):
    """For a byte-level tokenizer, whose words begin with the space before them.

    Of several white-space characters in a row only the last belongs to the next
    word.  A text that has them at a space is encoded whole.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.signs: dict[str, bytes] = {"": b""}
        self.line_end = self.whole("\n")

    def word(self, word: str, before: str = SPACE) -> bytes:
        stem = word.rstrip(punctuation)
        if is_latin(stem):
            signs = word[len(stem):]
            found = self.signs.get(signs)
            if found is None:
                found = self.whole(signs)
                if len(signs) < 4:
                    self.signs[signs] = found
            return self.merged(stem, before) + found
        first, *rest = word.split("\n")
        if rest and not any(part[:1].isspace() or part[-1:].isspace() or not part for part in (first, *rest)):
            return self.line_end.join([self.word(first, before), *(self.word(part, "") for part in rest)])
        return self.whole(" " * len(before) + word)

    def encode_words(self, words: list[str]) -> list[bytes | None]:
        """Ids of words after a space; none for those that end in white space, as it may run on."""
        return [self.word(w) if w and not w[-1].isspace() else None for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        split = [t.partition(" ") for t in texts]
        split = [(first, rest.split(" ") if space else []) for first, space, rest in split]
        known, result = self.cache.look_up(words for _, words in split).__getitem__, []
        for text, (first, words) in zip(texts, split):
            found = [*map(known, words)]
            exact = None not in found and not first[-1:].isspace() and (first or not text)
            result.append(b"".join([self.word(first, "") if first else b"", *found]) if exact else self.whole(text))
        return result


@lru_cache(maxsize=1)
def worker_encoder(kind: type, path: str):
    """The encoder of this Python worker, kept from task to task."""
    return kind(path)
