"""Packing documents into training sequences as they come, by the sum of squares.

A sequence of fixed size fills up document by document.  Each document goes to the
fill level where it makes the sum of squared counts of partly filled sequences
least: that keeps many levels in stock, so that most documents find a sequence
that they fill to the end.  An array of counts by level is all that a choice needs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from attention_curves.llm.batches import few_rows, texts_of
from attention_curves.llm.token_counts import tokenizer_path
from attention_curves.llm.word_ids import SpacelessEncoder, worker_encoder

OPEN = 1024  # partly filled sequences that a task holds


class Packer:
    """Places documents into sequences of ``size`` tokens; a sequence is a list of pieces ``(doc_id, start, ids, tokens of the document)``."""

    def __init__(self, size: int, most_open: int = OPEN):
        self.size, self.most_open = size, most_open
        self.open: list[list[list[tuple]]] = [[] for _ in range(size + 1)]  # partly filled sequences by level
        # Counts by level, doubled.  The ends stand for a sequence yet to be begun and one that is full: neither is counted later.
        self.counts = np.zeros(size + 1, np.int64)
        self.counts[0], self.counts[size] = 1, -1
        self.n_open = 0

    def level(self, length: int) -> int:
        """Where a piece makes the sum of squares least; the fullest level of equals."""
        before, after = self.counts[self.size - length::-1], self.counts[:length - 1:-1]
        return self.size - length - int(np.argmin(np.where(before > 0, after - before, np.iinfo(np.int64).max)))

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[tuple]]:
        """Place a document; returns sequences that are full.  What is longer than a sequence fills whole ones first."""
        total = len(ids) // 4
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            yield [(doc_id, start, ids[4 * start:4 * (start + self.size)], total)]
        length = total - whole
        if length:
            level = self.level(length)
            sequence = self.open[level].pop() if level else []
            sequence.append((doc_id, whole, ids[4 * whole:], total))
            if level:
                self.counts[level] -= 2
                self.n_open -= 1
            if level + length == self.size:
                yield sequence
            else:
                self.open[level + length].append(sequence)
                self.counts[level + length] += 2
                self.n_open += 1
                if self.n_open > self.most_open:
                    yield from self.fill_up()

    def fill_up(self) -> Iterator[list[tuple]]:
        """Fill the fullest sequences from the emptiest, whose pieces are cut to fit; one stays open at most."""
        rest = [[level, sequence] for level in range(self.size - 1, 0, -1) for sequence in self.open[level]]
        for level in range(1, self.size):
            self.open[level].clear()
        self.counts[1:self.size], self.n_open = 0, 0
        while len(rest) > 1:
            (fill, sequence), last = rest[0], rest[-1]
            doc_id, start, ids, total = last[1].pop()
            part = ids[:4 * (self.size - fill)]
            sequence.append((doc_id, start, part, total))
            rest[0][0] += len(part) // 4
            last[0] -= len(part) // 4
            if len(part) < len(ids):
                last[1].append((doc_id, start + len(part) // 4, ids[len(part):], total))
            if not last[0]:
                rest.pop()
            if rest[0][0] == self.size:
                yield rest.pop(0)[1]
        for fill, sequence in rest:
            self.open[fill].append(sequence)
            self.counts[fill], self.n_open = 2, 1

    def finish(self) -> Iterator[list[tuple]]:
        """Fill up what is open.  The last rest is cut at powers of two, lengths that need no padding."""
        yield from self.fill_up()
        pieces = [piece for level in self.open for sequence in level for piece in sequence]
        left = sum(len(p[2]) // 4 for p in pieces)
        while left:
            room, sequence = 1 << left.bit_length() - 1, []
            left -= room
            while room:
                doc_id, start, ids, total = pieces.pop(0)
                part = ids[:4 * room]
                sequence.append((doc_id, start, part, total))
                room -= len(part) // 4
                if len(part) < len(ids):
                    pieces.insert(0, (doc_id, start + len(part) // 4, ids[len(part):], total))
            yield sequence
        self.__init__(self.size, self.most_open)


def pack_documents(docs: DataFrame, size: int = 2048, end_id: int = 1, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Token ids of all texts in sequences of ``size``: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, if asked for, ``ids``.

    One row per piece: ids ``start`` to ``start + length`` of a document, each
    ending in ``end_id``, at ``offset`` in its sequence.  ``ids`` are little-endian
    unsigned 32-bit numbers.  Every task packs the documents it reads, in one pass
    and without a shuffle.  Documents are cut if they are longer than a sequence,
    or at the end of a task, where what is still open is filled up from each other.
    All sequences are full but for a few at each task's end, whose lengths are
    powers of two.

    A null text counts as empty and holds ``end_id`` only; rows without a
    ``doc_id`` and repeated rows are packed like others; an empty table gives an
    empty result; other columns are ignored.  A text of any length is encoded
    whole.
    """
    tokenizer = tokenizer or tokenizer_path("word_bpe_49k.json")
    end = np.array([end_id], np.uint32).tobytes()
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint" + ", ids binary" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        encoder, packer, first = worker_encoder(SpacelessEncoder, tokenizer), Packer(size), TaskContext.get().partitionId() << 32

        def sequences():
            for batch in few_rows(batches, 500):
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts_of(batch))):
                    yield from packer.add(doc_id, ids + end)
            yield from packer.finish()

        def rows():
            for number, sequence in enumerate(sequences(), first):
                offset = 0
                for doc_id, start, ids, total in sequence:
                    yield (doc_id, start, len(ids) // 4, zlib.crc32(ids), total, number, offset, ids)[:len(names)]
                    offset += len(ids) // 4

        found = rows()
        while part := [*islice(found, 5000)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if name == "ids" else pa.int64()) for name, c in zip(names, zip(*part))], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
