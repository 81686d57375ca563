"""Benchmark items in a corpus: SimHash over item-sized windows, verified by weighted shingles.

For each benchmark item, windows of the item's own length slide over the texts.
A text shorter than the item is a window by itself.
A window's SimHash is compared with the items' through a multi-index: the 64 bits
are cut into one block more than the radius, so any fingerprint within the radius
agrees in at least one whole block.  Candidates count if the shingles they share,
weighted by how often they come, make up the asked share of both together.

A window that shares no shingle with any item can't reach that share.  Positions
of shared shingles are found first, so windows slide only where there are any.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from attention_curves.llm.batches import map_batches, plain_words, utf8_of

SHINGLE = 5
RADIUS = 20  # bits; at a similarity of 0.8 the fingerprints differ in 9 or 10 of 64 on average
BLOCK_BYTES = 16 << 20  # benchmark text held by a task at a time


def _shingles(words: list[bytes]) -> list[int]:
    return [xxh64_intdigest(b" ".join(words[i:i + SHINGLE])) for i in range(max(1, len(words) - SHINGLE + 1))] if words else []


def _votes(hashes: list[int]) -> np.ndarray:
    """Plus or minus one for each bit of each hash."""
    bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return 2 * bits.astype(np.int32) - 1


def _simhash(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=-1, bitorder="little").view(np.uint64)[..., 0]


class Items:
    """Benchmark items, their fingerprints in a multi-index, and a quick test for shared shingles."""

    def __init__(self, items: list[tuple[int, bytes]], radius: int = RADIUS):
        self.radius, self.items = radius, []
        self.numbers: dict[bytes, int] = {}
        runs: dict[int, dict[int, set[int]]] = {}  # by words in a shingle and its rank: lengths of the items that hold it
        for item, text in items:
            words = plain_words(text)
            if words:
                hashes = _shingles(words)
                self.items.append((item, len(words), Counter(hashes), int(_simhash(_votes(hashes).sum(axis=0)))))
                ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
                width = min(len(ids), SHINGLE)
                for run in self._runs(np.array(ids, np.uint64), width).tolist():
                    runs.setdefault(width, {}).setdefault(run, set()).add(len(words))
        self.runs = {width: (np.array(sorted(found), np.uint64), [found[r] for r in sorted(found)]) for width, found in runs.items()}
        cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
        self.blocks = [(a, (1 << b - a) - 1) for a, b in zip(cuts, cuts[1:])]
        self.index: dict[int, list[dict[int, list[int]]]] = {}
        for at, (_, size, _, print_) in enumerate(self.items):
            tables = self.index.setdefault(size, [defaultdict(list) for _ in self.blocks])
            for table, (shift, mask) in zip(tables, self.blocks):
                table[print_ >> shift & mask].append(at)

    @staticmethod
    def _runs(numbers: np.ndarray, size: int) -> np.ndarray:
        """A 64-bit rank for each run of word numbers."""
        n = max(len(numbers) - size + 1, 0)
        found = np.zeros(n, np.uint64)
        for i in range(size):
            found = (found ^ (found >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + numbers[i:i + n]
        return found

    def shared(self, words: list[bytes]) -> dict[int, list[int]]:
        """Positions where a shingle of some item starts, by the item's length in words."""
        numbers = np.array([*map(self.numbers.get, words, [0] * len(words))], np.uint64)
        found: dict[int, list[int]] = {}
        for width, (known, sizes) in self.runs.items():
            runs = self._runs(numbers, width)
            at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
            for place in np.flatnonzero(known[at] == runs).tolist():
                for size in sizes[at[place]]:
                    found.setdefault(size, []).append(place)
        return found

    def near(self, size: int, print_: int) -> set[int]:
        """Items of ``size`` words whose fingerprints lie within the radius."""
        found = {at for table, (shift, mask) in zip(self.index[size], self.blocks) for at in table.get(print_ >> shift & mask, ())}
        return {at for at in found if (self.items[at][3] ^ print_).bit_count() <= self.radius}

    def find(self, text: bytes, least: float) -> list[tuple[int, int, int, float]]:
        """The best window for each item found in a text: item, first word, words, similarity."""
        words = plain_words(text)
        best: dict[int, tuple[int, int, int, float]] = {}
        for size, places in self.shared(words).items():
            if size > len(words):
                hashes = _shingles(words)
                self._compare(hashes, self.near(size, int(_simhash(_votes(hashes).sum(axis=0)))), 0, len(words), least, best)
                continue
            hits = np.unique(places)
            width = max(1, size - SHINGLE + 1)
            # Windows that hold the start of a shared shingle.
            starts = np.unique((hits[:, None] - np.arange(width)).ravel())
            starts = starts[(starts >= 0) & (starts <= len(words) - size)]
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                for at in range(0, len(run), 4096):
                    self._slide(words, run[at:at + 4096].tolist(), size, width, least, best)
        return list(best.values())

    def _slide(self, words, starts, size, width, least, best) -> None:
        if not starts:
            return
        first = starts[0]
        part = words[first:starts[-1] + size]
        hashes = _shingles(part) if size >= SHINGLE else [xxh64_intdigest(b" ".join(words[s:s + size])) for s in starts]
        sums = np.cumsum(np.vstack([np.zeros((1, 64), np.int32), _votes(hashes)]), axis=0)
        prints = _simhash(sums[width:] - sums[:-width])
        for start, print_ in zip(starts, prints.tolist()):
            self._compare(hashes[start - first:start - first + width], self.near(size, print_), start, size, least, best)

    def _compare(self, hashes, near, start, size, least, best) -> None:
        """Note a window, given by its shingles, for each of the items near it that it is like enough and fits best so far."""
        for at in near:
            item, _, wanted, _ = self.items[at]
            common = (Counter(hashes) & wanted).total()
            likeness = common / (len(hashes) + wanted.total() - common)
            if likeness >= least and likeness > best.get(at, (0, 0, 0, 0.0))[3]:
                best[at] = (item, start, size, likeness)


def contamination(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, first_word, n_words, similarity``.

    One row for each document and item, at the first of its best windows.  Takes
    ``doc_id, text`` and ``item_id, text``; other columns are ignored.  The
    benchmark is held in parts of bounded size, each against all documents, so it
    may be of any length.  Items shorter than a shingle count as one shingle; null
    and wordless texts match nothing; repeated rows give repeated results.
    """
    rows = benchmark.filter("text IS NOT NULL").select("item_id", "text")
    parts = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) or 1
    result = None
    for part in range(parts):
        held = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        items = docs.sparkSession.sparkContext.broadcast([(r.item_id, r.text.encode()) for r in held])

        def make(items=items):
            index = Items(items.value, radius)

            def work(batch):
                found = [(doc, *x) for doc, text in zip(batch.column("doc_id").to_pylist(), utf8_of(batch)) for x in index.find(text, similarity)]
                return zip(*found) if found else [()] * 5
            return work

        one = map_batches(docs.select("doc_id", "text"), make, "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double")
        result = one if result is None else result.union(one)
    return result
