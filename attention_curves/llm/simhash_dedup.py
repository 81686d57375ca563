"""Near-duplicate documents by SimHash, searched with one-wildcard segment variants.

Fingerprints within ``distance`` bits are cut into so few segments that one of
them differs by at most one bit.  Each segment is indexed once per bit with that
bit left out; two segments that differ by at most one bit then share a variant,
so an equality grouping finds every pair, which is verified on all 64 bits.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from attention_curves.llm.batches import map_batches, utf8_of
from attention_curves.llm.components import components
from attention_curves.session import cut_lineage

SMALL_BUCKET = 16
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of the word shingles of a UTF-8 text: the majority of each bit of their hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = [0, *ends[:-1].tolist()], (ends - 1).tolist()
    if len(words) > shingle:
        hashes = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1:])]
    else:
        hashes = [xxh64_intdigest(joined, 42)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = np.array(hashes[at:at + CHUNK], np.uint64)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the SimHash of each text as a signed 64-bit number."""
    def make():
        def work(batch):
            found = np.array([fingerprint(t, shingle) for t in utf8_of(batch)], np.uint64)
            return batch.column("doc_id"), found.view(np.int64)
        return work
    return map_batches(docs.select("doc_id", "text"), make, "doc_id bigint, simhash bigint")


def variant_masks(distance: int) -> list[int]:
    """For each bit, the mask of its segment without that bit, as signed 64-bit numbers."""
    n = distance // 2 + 1  # the fewest segments that leave one of them at most one differing bit
    cuts = [64 * i // n for i in range(n + 1)]
    masks = [((1 << b) - (1 << a)) & ~(1 << bit) for a, b in zip(cuts, cuts[1:]) for bit in range(a, b)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _forest(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join a bucket's fingerprints exactly as all pairs within ``distance`` would.

    Walks outward from one member at a time, comparing it with those not reached
    yet, so a bucket of n gives fewer than n links.
    """
    left, a, b = np.arange(len(prints)), [], []
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            reached = left[near]
            a.append(np.full(len(reached), at))
            b.append(reached)
            todo += reached.tolist()
            left = left[~near]
    return np.concatenate(a or [left]), np.concatenate(b or [left])


def bucket_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of linked fingerprints, given rows sorted by bucket key."""
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    sizes = np.diff(edges)
    run = np.repeat(np.where(sizes <= SMALL_BUCKET, np.arange(len(sizes)), -1 - np.arange(len(sizes))), sizes)
    found = []
    for step in range(1, min(SMALL_BUCKET, sizes.max(initial=0))):
        a = np.flatnonzero((run[step:] == run[:-step]) & (run[step:] >= 0))
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= distance]
        found.append((a, a + step))
    for k in np.flatnonzero(sizes > SMALL_BUCKET):
        a, b = _forest(prints[edges[k]:edges[k + 1]], distance)
        found.append((a + edges[k], b + edges[k]))
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found) if found else ((), ())))


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a, b`` between rows ``node, simhash`` of distinct fingerprints at ``distance`` bits or fewer.

    The links connect the same fingerprints as all such pairs together would;
    crowded buckets give a spanning forest instead of every pair.
    """
    masks = F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(mask).alias("mask"))
                      for bit, mask in enumerate(variant_masks(distance))])
    # The bit's number goes into the six lowest bits of a mixed key: equal keys that should not be equal only
    # cost a comparison.
    variants = (prints.select("node", "simhash", F.explode(masks).alias("v"))
                .select(F.xxhash64(F.col("simhash").bitwiseAND(F.col("v.mask")), "v.bit").alias("key"), "node", "simhash")
                .repartition("key").sortWithinPartitions("key"))

    def run(batches):
        import pyarrow as pa
        held = [np.zeros(0, np.int64)] * 3

        def out(rows):
            a, b = bucket_links(rows[0], rows[2].view(np.uint64), distance)  # counting bits needs unsigned numbers
            return pa.RecordBatch.from_arrays([pa.array(rows[1][a]), pa.array(rows[1][b])], names=["a", "b"])

        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            cut = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0  # the last bucket may go on
            held = [r[cut:] for r in rows]
            if cut:
                yield out([r[:cut] for r in rows])
        if len(held[0]):
            yield out(held)

    return variants.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and group of each document: ``doc_id, simhash, component_id``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts
    without words (also null ones) have fingerprint zero and are linked like any
    other.  Repeated rows stay repeated; a null ``doc_id`` gets the group of its
    fingerprint; other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    classes = prints.groupBy("simhash").agg(F.min("doc_id").alias("node"))
    groups = components(links(classes.filter("node IS NOT NULL"), distance))
    named = classes.join(groups, "node", "left").select("simhash", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "simhash").select("doc_id", "simhash", "component_id")
