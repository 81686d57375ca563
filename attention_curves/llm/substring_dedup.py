"""Removal of passages that repeat across documents, by sorted rank pairs at growing offsets.

A position's rank at some length names the string of that length which starts
there; the rank at a greater length is the pair of two ranks at an offset.  As in
prefix doubling for suffix arrays, the pairs are sorted, positions whose string
is unique drop out, and the rest are ranked again at the next length, until that
length is the threshold.

Sorting every byte's position would move many times the input.  The first round
therefore ranks one position for each group of neighbouring windows: the window's
least 12-byte string by a fixed hash, which depends on the window's text alone,
so that equal windows always meet.  Spark deals the positions out by their first
rank, and each task sorts its share.  Ranks are hashes; strings count as equal if
they went to the same task and agree in 72 bits of two ranks.

A short string that very many texts have, each with other words around it, would
fill one task.  A sample of the texts tells which strings are that frequent.  Their
positions are dealt out by the text before them as well, and once more by the text
after them: equal windows share one or the other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from attention_curves.llm.batches import few_rows, map_batches, utf8_of
from attention_curves.session import work_dir

CORE = 12
PIECE = 1 << 20  # bytes ranked at a time; a position in a piece has to fit 24 bits
DEALT = 1 << 18  # positions dealt out at a time
WATCHED = 16  # one in so many texts is searched for frequent strings
SHARE = 8 << 20  # bytes of text whose positions a task sorts; takes some 15 times as much memory
#: Stored bytes of each field of a position, in the order of the arrays that hold them.
FIELDS = {"core": 4, "whole": 5, "before": 2, "after": 2, "offset": 1, "doc": 8, "start": 4, "length": 4}


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit rank for each pair of ranks."""
    x = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _ranks(data: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """Ranks of the strings of each length (ascending, from 8 up) at every position, doubled from shorter ones."""
    rank, size = data.astype(np.uint64), 1
    while size < 8:
        rank = rank[:-size] | (rank[size:] << np.uint64(8 * size))
        size *= 2
    found = []
    for length in lengths:
        while size < length:
            offset = min(size, length - size)
            rank, size = _mix(rank[:len(rank) - offset], rank[offset:]), size + offset
        found.append(rank)
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    size = 1
    while size < width:
        offset = min(size, width - size)
        values, size = np.minimum(values[:len(values) - offset], values[offset:]), size + offset
    return values


def anchors(data: np.ndarray, ends: np.ndarray, threshold: int) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring windows with the same anchor, over texts that lie end to end in ``data``.

    Returns the rank of the anchor's own string and of all text that the group's
    windows cover, ranks of the anchor with some text before and after it, the
    anchor's offset from the first window start, and the first and last window
    start.  A window reaches at least ``_side`` bytes beyond its anchor's string
    before or after it, so windows can only be equal if that rank is.
    """
    side = _side(threshold)
    core, around, window = _ranks(data, [CORE, CORE + side, threshold])
    places = np.arange(len(core), dtype=np.uint64)
    least = _least((core & ~np.uint64(0xFFFFFF)) | places, threshold - CORE + 1) & np.uint64(0xFFFFFF)
    begins = np.r_[0, ends[:-1]]
    inside = np.zeros(len(least) + 1, np.int8)  # 1 where a window starts that ends in its own text
    long = ends - begins >= threshold
    inside[begins[long]] += 1
    inside[ends[long] - threshold + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    new = np.r_[True, (least[1:] != least[:-1]) | ~inside[:-1]]
    new[begins[long]] = True
    first = np.flatnonzero(new & inside)
    last = np.flatnonzero(np.r_[new[1:] | ~inside[1:], True] & inside)
    at = least[first].astype(np.int64)
    return (core[at], _mix(_mix(window[first], window[last]), (last - first).astype(np.uint64)),
            around[np.maximum(at - side, 0)], around[np.minimum(at, len(around) - 1)], at - first, first, last)


def _side(threshold: int) -> int:
    return (threshold - CORE) // 2


def _pieces(texts: list[bytes], threshold: int):
    """Texts laid end to end up to PIECE bytes; longer ones in parts that share threshold - 1 bytes."""
    group, size = [], 0
    for k, text in enumerate(texts):
        for at in range(0, max(1, len(text) - threshold + 1), PIECE - threshold + 1):
            part = text[at:at + PIECE]
            if len(part) < threshold:
                continue
            if size + len(part) > PIECE and group:
                yield group
                group, size = [], 0
            group.append((k, at, part))
            size += len(part)
    if group:
        yield group


def _laid_out(group) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(p for _, _, p in group), np.uint8), np.cumsum([len(p) for _, _, p in group])


def merged(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of each document with those that touch or overlap joined."""
    if not len(doc):
        return doc, start, stop
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order].astype(np.int64), stop[order].astype(np.int64)
    number = np.cumsum(np.r_[0, doc[1:] != doc[:-1]])
    reach = np.maximum.accumulate(stop + (number << 32)) - (number << 32)  # how far the document is covered so far
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1])])
    return doc[new], start[new], reach[np.r_[new[1:], len(doc)] - 1]


def _pack(columns: list[np.ndarray]) -> bytes:
    """Positions as bytes: field by field, and each field's lowest bytes first, which compresses well."""
    planes = (np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes() for c, size in zip(columns, FIELDS.values()))
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpack(packed: list[bytes]) -> list[np.ndarray]:
    planes = np.concatenate([np.frombuffer(zstandard.ZstdDecompressor().decompress(p), np.uint8).reshape(sum(FIELDS.values()), -1) for p in packed], axis=1)
    columns, at = [], 0
    for size in FIELDS.values():
        column = np.zeros((planes.shape[1], 8), np.uint8)
        column[:, :size] = planes[at:at + size].T
        columns.append(column.view(np.int64)[:, 0])
        at += size
    return columns


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys begins."""
    return np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)][:len(keys[0])]


def _deal(found: list[tuple], shares: int, frequent: np.ndarray | None = None) -> pa.RecordBatch:
    """Positions of a batch, dealt out by their first rank, or by both ranks if no frequent strings are given.

    A position whose string also starts in a smaller document of the batch is
    settled here and joined with its neighbours.  So a passage that countless
    documents have sends one position per batch to the task that sorts it.
    """
    columns = [*map(np.concatenate, zip(*found))]
    core, whole, before, after, _, doc, start, length = columns
    key = _mix(core, whole)
    order = np.argsort(key)
    heads = np.flatnonzero(_heads(key[order]))
    least = np.empty_like(doc)
    least[order] = np.repeat(np.minimum.reduceat(doc[order], heads), np.diff(np.r_[heads, len(doc)]))
    known, share = doc > least, ((key if frequent is None else core) >> np.uint64(40)) % np.uint64(shares)
    left = np.flatnonzero(~known)
    if frequent is not None and len(frequent):
        crowd = left[np.isin(core[left], frequent)]
        share[crowd] = _mix(core[crowd], before[crowd]) % np.uint64(shares)
        again = _mix(core[crowd], after[crowd]) % np.uint64(shares)
        columns, left, share = [np.r_[c, c[crowd]] for c in columns], np.r_[left, len(doc) + np.arange(len(crowd))], np.r_[share, again]
    left = left[np.argsort(share[left], kind="stable")]
    edges = np.r_[np.flatnonzero(_heads(share[left])), len(left)]
    packed = [_pack([c[left[a:b]] for c in columns]) for a, b in zip(edges, edges[1:])]
    settled = merged(doc[known], start[known], start[known] + length[known])
    return pa.RecordBatch.from_arrays([pa.array(share[left[edges[:-1]]].astype(np.int32)), pa.array(packed, pa.binary()),
                                       pa.array([np.array(settled, np.int64).tobytes()] + [b""] * (len(packed) - 1), pa.binary())], names=["share", "packed", "settled"])


def _frequent(docs: DataFrame, threshold: int, most: int) -> np.ndarray:
    """First ranks of strings with more than ``most`` positions, as far as a sample of the texts tells."""
    def run(batches):
        for batch in few_rows(batches):
            cores = [anchors(*_laid_out(group), threshold)[0] for group in _pieces(utf8_of(batch), threshold)]
            values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *cores]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], names=["core", "n"])

    watched = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(WATCHED)) == 0).select("text")
    found = watched.mapInArrow(run, "core bigint, n bigint").groupBy("core").agg(F.sum("n").alias("n")).filter(F.col("n") * WATCHED > most)
    return np.array([r.core for r in found.collect()], np.int64).view(np.uint64)


def _anchor_positions(docs: DataFrame, threshold: int, shares: int, frequent: np.ndarray) -> DataFrame:
    def run(batches):
        found = []
        for batch in few_rows(batches):
            ids = batch.column("doc_id").to_numpy()
            for group in _pieces(utf8_of(batch), threshold):
                data, ends = _laid_out(group)
                *ranks, first, last = anchors(data, ends, threshold)
                k = np.searchsorted(ends, first, side="right")
                shift = np.array([at for _, at, _ in group]) - np.r_[0, ends[:-1]]
                found.append((*ranks, ids[np.array([i for i, _, _ in group])[k]], first + shift[k], last - first + threshold))
                if sum(len(f[0]) for f in found) >= DEALT:
                    yield _deal(found, shares, frequent)
                    found = []
        if found:
            yield _deal(found, shares, frequent)
    return docs.select("doc_id", "text").mapInArrow(run, "share int, packed binary, settled binary")


def _window_positions(docs: DataFrame, threshold: int, shares: int) -> DataFrame:
    """Every single window inside the byte ranges in ``starts`` and ``stops``, ranked by its two halves."""
    half = threshold // 2

    def run(batches):
        found = []
        for batch in few_rows(batches):
            ids = batch.column("doc_id").to_numpy()
            starts, stops = (batch.column(c) for c in ("starts", "stops"))
            of = np.repeat(np.arange(len(ids)), starts.value_lengths().to_numpy())
            ranges = merged(of, starts.flatten().to_numpy(), stops.flatten().to_numpy())
            for group in _pieces(_texts(batch), threshold):
                data, ends = _laid_out(group)
                left, right = _ranks(data, [half, threshold - half])
                for (k, shift, part), end in zip(group, ends.tolist()):
                    begin, (a, b) = end - len(part), np.searchsorted(ranges[0], [k, k + 1])
                    first = np.maximum(ranges[1][a:b] - shift, 0)
                    n = np.maximum(np.minimum(ranges[2][a:b] - shift, len(part)) - threshold + 1 - first, 0)
                    at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
                    none = np.zeros(len(at), np.int64)
                    found.append((left[begin + at], right[begin + at + half], none, none, none, none + ids[k], at + shift, none + threshold))
                if sum(len(f[0]) for f in found) >= DEALT:
                    yield _deal(found, shares)
                    found = []
        if found:
            yield _deal(found, shares)
    return docs.mapInArrow(run, "share int, packed binary, settled binary")


def _same(again: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Whether other strings share a position's keys; ``again`` marks positions that repeat an earlier one's string."""
    order = np.lexsort(keys[::-1])
    group = np.cumsum(_heads(*(k[order] for k in keys))) - 1
    found = np.empty(len(order), bool)
    found[order] = np.bincount(group, ~again[order])[group] > 1
    return found


def _ranked(positions: DataFrame, threshold: int, shares: int, last_round: bool = False) -> DataFrame:
    """Sort positions by their ranks; tell which byte ranges also occur in a smaller document: ``doc_id, start, stop, settled``.

    Unique strings drop out.  Ranges that stay open (``settled`` false) have an
    anchor and text before or after it in common with another string, so part of
    them may repeat; they are cut down to the windows that hold such text.
    In the last round the strings are whole windows, and none stays open.
    """
    side = _side(threshold)

    def run(batches):
        packed, ready = [], []
        for batch in batches:
            packed += batch.column("packed").to_pylist()
            ready += [np.frombuffer(x, np.int64).reshape(3, -1) for x in batch.column("settled").to_pylist() if x]
        if not packed:
            return
        columns = _unpack(packed)
        packed.clear()
        order = np.lexsort((columns[5], columns[1], columns[0]))
        core, whole, before, after, offset, doc, start, length = (c[order] for c in columns)
        new = _heads(core, whole)
        settled = doc > doc[new][np.cumsum(new) - 1]
        crowd = np.cumsum(_heads(core)) - 1
        rest = np.flatnonzero(~settled & (np.bincount(crowd, new)[crowd] > 1) & (not last_round))
        again, anchor = ~new[rest], start[rest] + offset[rest]
        # Windows that begin up to ``side`` bytes before the anchor hold the text after it, earlier ones the text before it.
        first = np.where(_same(again, core[rest], before[rest]), start[rest], anchor - side + 1)
        last = np.where(_same(again, core[rest], after[rest]), start[rest] + length[rest] - threshold, anchor - (threshold - CORE - side) - 1)
        first, last = np.maximum(first, start[rest]), np.minimum(last, start[rest] + length[rest] - threshold)
        open_ = first <= last
        doc_, start_, stop_ = merged(doc[settled], start[settled], (start + length)[settled])
        ranges = [np.array([doc_, start_, stop_]), *ready]
        done = sum(r.shape[1] for r in ranges)
        ranges = np.concatenate([*ranges, np.array([doc[rest], first, last + threshold])[:, open_]], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(ranges[0]), pa.array(ranges[1], pa.int32()), pa.array(ranges[2], pa.int32()),
                                          pa.array(np.arange(ranges.shape[1]) < done)], names=["doc_id", "start", "stop", "settled"])

    return positions.repartitionById(shares, "share").mapInArrow(run, "doc_id bigint, start int, stop int, settled boolean")


def _compressed(docs: DataFrame) -> DataFrame:
    """Texts as they travel to the tasks that need them again."""
    def make():
        pack = zstandard.ZstdCompressor(level=3).compress
        return lambda batch: (batch.column("doc_id"), [pack(t) for t in utf8_of(batch)])
    return map_batches(docs.select("doc_id", "text"), make, "doc_id bigint, packed binary")


def _texts(batch) -> list[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(t) for t in batch.column("packed").to_pylist()]


def repeated_ranges(docs: DataFrame, texts: DataFrame, threshold: int, share: int = SHARE) -> DataFrame:
    """Byte ranges covered by strings of ``threshold`` bytes that also start in a smaller document: ``doc_id, start, stop``.

    ``texts`` has the same texts compressed.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "repeats")
    shares = -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // share) or 1
    frequent = _frequent(docs, threshold, share // 128)  # a tenth of a task's positions
    _ranked(_anchor_positions(docs, threshold, shares, frequent), threshold, shares).write.parquet(path)
    found = spark.read.parquet(path)
    still_open = found.filter("NOT settled").groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    again = _ranked(_window_positions(texts.join(still_open, "doc_id"), threshold, shares), threshold, shares, last_round=True)
    return found.union(again).filter("settled").select("doc_id", "start", "stop")


def remove_repeats(docs: DataFrame, threshold: int = 50, with_text: bool = True, share: int = SHARE) -> DataFrame:
    """Cut from every text what an earlier document already says.

    A byte goes if a string of ``threshold`` bytes that covers it also starts in a
    document with a smaller ``doc_id``; strings are judged on the input and never
    cross documents.  Returns ``doc_id, n_bytes, n_removed, n_spans`` (unbroken
    removed runs), ``kept_sha256`` (of the remaining bytes) and, if asked for, ``kept``
    (the remaining text; a character that loses only some of its bytes stays whole).

    ``share`` is how much text's positions one task sorts; raise it for very large
    corpora, where executors have the memory and tasks would become too many.

    A null text counts as empty.  A row without a ``doc_id`` is returned whole.
    Rows that repeat a ``doc_id`` have to repeat its text, and get the same
    result each.  Other columns are ignored.
    """
    texts, unknown = (_compressed(docs.filter(f"doc_id IS {which}")).filter(f"doc_id IS {which}") for which in ("NOT NULL", "NULL"))
    ranges = (repeated_ranges(docs.filter("doc_id IS NOT NULL"), texts, threshold, share).groupBy("doc_id")
              .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")))

    def make():
        def work(batch):
            out = []
            for text, starts, stops in zip(_texts(batch), batch.column("starts").to_pylist(), batch.column("stops").to_pylist()):
                _, starts, stops = merged(np.zeros(len(starts or ()), np.int64), np.array(starts or (), np.int64), np.array(stops or (), np.int64))
                cuts = list(zip(starts.tolist(), stops.tolist()))
                kept = b"".join(text[a:b] for a, b in zip([0, *stops.tolist()], [*starts.tolist(), len(text)]))
                out.append((len(text), len(text) - len(kept), len(cuts), hashlib.sha256(kept).hexdigest(), *([without(text, cuts)] if with_text else [])))
            return batch.column("doc_id"), *(zip(*out) if out else [()] * (4 + with_text))
        return work

    return map_batches(texts.join(ranges, "doc_id", "left").unionByName(unknown, allowMissingColumns=True), make,
                       "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept string" * with_text)


def without(text: bytes, cuts: list[tuple[int, int]]) -> str:
    """The text without the cut ranges, each shrunk to whole characters."""
    kept, at = [], 0
    for a, b in cuts:
        while a < b and text[a] & 0xC0 == 0x80:
            a += 1
        while b > a and b < len(text) and text[b] & 0xC0 == 0x80:
            b -= 1
        kept.append(text[at:a])
        at = b
    return b"".join([*kept, text[at:]]).decode()
