"""Fill-in-the-middle training texts: a text's middle moves to its end, behind markers that say so.

Texts are cut as UTF-8 bytes, while lengths are told in characters.  Most bytes
of most texts are one character each, so an index records the exceptions only:
where longer characters stand and how many bytes they have beyond the first.  A
binary search in it turns a place in bytes into one in characters, or back; the
rest is arithmetic.
"""

from __future__ import annotations

import hashlib
import struct

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from attention_curves.llm.batches import map_batches, utf8_of

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


class CharacterIndex:
    """Characters of more than one byte in UTF-8 data: their places, and the bytes that they add up to so far."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.extra = np.r_[0, np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0).astype(np.int64))]
        self.at_character = self.at - self.extra[:-1]

    def characters(self, places: np.ndarray) -> np.ndarray:
        """Characters before each place in bytes; a place has to lie between characters."""
        return places - self.extra[np.searchsorted(self.at, places)]

    def bytes(self, places: np.ndarray) -> np.ndarray:
        """Bytes before each place in characters."""
        return places + self.extra[np.searchsorted(self.at_character, places)]


def word_ends(data: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Ends of words, each with the white space before it, in texts that stop at ``stops``.  White space at a text's end is a word."""
    space = _SPACE[data]
    ends = ~space & np.r_[space[1:], True]
    ends[stops[stops > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def _draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    """Four numbers of 32 bits that depend on the seed and the document alone."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])


def rearrange(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80, unit: str = "words") -> DataFrame:
    """Cut ``share`` percent of the texts in three and move the middle to the end: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    Both cuts are drawn from the ``n`` units of a text, words with the white space
    before them or, with ``unit="characters"``, single characters.  ``suffix_first``
    percent of the cut texts have the form ``spm`` (suffix, prefix, middle), the
    others ``psm``.  Draws depend on ``seed`` and ``doc_id`` alone.

    Empty texts and those that hold a marker stay ``plain``, and plain texts have
    null lengths.  A null text counts as empty; a null ``doc_id`` draws like any
    other; repeated rows are repeated; an empty table gives an empty result; other
    columns are ignored.  Texts of any length are cut whole, in memory in
    proportion to a batch of them.
    """
    markers = [m.encode() for m in MARKERS]

    def make():
        def work(batch):
            ids, texts = batch.column("doc_id").to_pylist(), utf8_of(batch)
            if not ids:
                return [()] * 6
            data, stops = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([*map(len, texts)])
            begins, draws, index = np.r_[0, stops[:-1]], np.array([_draws(seed, i) for i in ids], np.int64), CharacterIndex(data)
            if unit == "words":
                ends = word_ends(data, stops)
                first, last = np.searchsorted(ends, [begins, stops], side="right")
                place = lambda k: np.where(k > 0, np.r_[ends, 0][first + k - 1], begins)
            else:
                first, last = index.characters(np.array([begins, stops]))
                place = lambda k: index.bytes(first + k)
            n = last - first
            cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
            a, b = place(cuts[:, 0]), place(cuts[:, 1])
            before, until, start = (index.characters(x) for x in (a, b, begins))
            forms, prefixes, middles, outputs = [], [], [], []
            for k, (text, i, j) in enumerate(zip(texts, (a - begins).tolist(), (b - begins).tolist())):
                if not text or draws[k, 2] % 100 >= share or any(m in text for m in markers):
                    form, prefix, middle = "plain", None, None
                else:
                    form, prefix, middle = "spm" if draws[k, 3] % 100 < suffix_first else "psm", int(before[k] - start[k]), int(until[k] - before[k])
                    parts = [markers[0] + text[:i], markers[1] + text[j:]]
                    text = b"".join([*(parts if form == "psm" else reversed(parts)), markers[2], text[i:j]])
                for column, value in zip((forms, prefixes, middles, outputs), (form, prefix, middle, text.decode())):
                    column.append(value)
            return batch.column("doc_id"), n, forms, prefixes, middles, outputs
        return work

    return map_batches(docs.select("doc_id", "text"), make,
                       "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    part = lambda k: F.get(F.split(output, "|".join(MARKERS)), F.lit(k))
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output))
