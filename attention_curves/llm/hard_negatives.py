"""Hard negatives for training embeddings: texts of another label that score nearly as high as the true matches.

Every vector's angles to a few reference directions are stored with it.  By the
triangle inequality two vectors lie at least as far apart as their angles to a
reference differ, and at most as far as these add up.  Times the norms, that
bounds the score of an anchor with a whole block of vectors.  Only blocks whose
bounds overlap the scores that the anchor still looks for are scored, in integers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

REFERENCES = 8
SAMPLE = 2000  # vectors that the reference directions are chosen from; they affect the speed alone
LARGEST = 1 << 24  # a component in steps is held within this, so that 64 bits hold any score
ANCHORS = 1 << 16  # anchors that a task holds
BLOCK = 512  # vectors whose scores are bounded together
CHUNK = 1024  # anchors that are scored together
ROUNDING = 1e-5  # by how much a stored angle may be off
NONE, ANY = -(1 << 62), 1 << 62  # below and above any score


def _matrix(codes: list[bytes], width: int = 0) -> np.ndarray:
    """Components of vectors, one row each; shorter vectors end in zeros."""
    width = max(width, *(len(c) // 4 for c in codes))
    return np.frombuffer(b"".join(c.ljust(4 * width, b"\0") for c in codes), np.int32).reshape(len(codes), width).astype(float)


def _angles(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles of vectors to directions of length one; a vector of zeros has none, and counts as upright."""
    if vectors.shape[1] < references.shape[1]:
        vectors = np.pad(vectors, ((0, 0), (0, references.shape[1] - vectors.shape[1])))
    shares = vectors[:, :references.shape[1]] @ references.T
    return np.arccos(np.clip(shares / np.maximum(norms, 1e-300)[:, None], -1, 1))


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Directions far from each other: each is the vector farthest from those before."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    units = (vectors / np.maximum(norms, 1e-300))[norms[:, 0] > 0]
    found: list[np.ndarray] = []
    nearest = np.zeros(len(units))
    while len(found) < min(REFERENCES, len(units)):
        found.append(units[np.argmin(nearest)])
        nearest = np.maximum(nearest if len(found) > 1 else -np.ones(len(units)), units @ found[-1])
    return np.array(found).reshape(len(found), vectors.shape[1])


@dataclass
class Vectors:
    ids: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    angles: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch, width: int = 0) -> Vectors:
        codes = _matrix(batch.column("codes").to_pylist(), width)
        angles = np.frombuffer(b"".join(batch.column("angles").to_pylist()), np.float32).reshape(len(codes), -1)
        return cls(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), codes, angles.astype(float), np.linalg.norm(codes, axis=1))

    def __getitem__(self, part) -> Vectors:
        return Vectors(self.ids[part], self.labels[part], self.codes[part], self.angles[part], self.norms[part])


def score_bounds(anchors: Vectors, block: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """The least and the highest score that each anchor may have with any vector of the block."""
    near, far = block.angles.min(axis=0, initial=math.pi), block.angles.max(axis=0, initial=0)
    apart = np.maximum(near - anchors.angles, anchors.angles - far).max(axis=1, initial=0)
    reach = np.minimum(anchors.angles + far, 2 * math.pi - anchors.angles - near).min(axis=1, initial=math.pi)
    least, most = np.cos(np.minimum(reach + ROUNDING, math.pi)), np.cos(np.maximum(apart - ROUNDING, 0))
    short, long = block.norms.min(), block.norms.max()
    margin = 1 + 1e-9 * anchors.norms * long
    return (anchors.norms * np.where(least < 0, least * long, least * short) - margin,
            anchors.norms * np.where(most > 0, most * long, most * short) + margin)


def scores(anchors: Vectors, block: Vectors) -> np.ndarray:
    """Exact integer inner products."""
    width = min(anchors.codes.shape[1], block.codes.shape[1])
    a, b = anchors.codes[:, :width], block.codes[:, :width]
    if anchors.norms.max() * block.norms.max() < 1 << 52:  # floats hold every sum on the way exactly
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Best:
    """The ``k`` highest scores of each slot, ties by smaller id, and the least score that still counts for it."""

    def __init__(self, floors: np.ndarray, k: int):
        self.k, self.floors, self.held = k, floors.copy(), [np.zeros((3, 0), np.int64)]
        self.size = 0

    def add(self, slots: np.ndarray, found: np.ndarray, ids: np.ndarray) -> None:
        self.held.append(np.array([slots, found, ids]))
        self.size += len(slots)
        if self.size > 1 << 20:
            self.settle()

    def settle(self) -> np.ndarray:
        """Slots, scores and ids of the best so far, in order."""
        rows = np.concatenate(self.held, axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        rows = rows[:, np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)][:rows.shape[1]]]  # repeated rows count once
        first = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]][:rows.shape[1]])
        rank = np.arange(rows.shape[1]) - np.repeat(first, np.diff(np.r_[first, rows.shape[1]]))
        last = rows[:, rank == self.k - 1]
        self.floors[last[0]] = last[1]
        self.held, self.size = [rows[:, rank < self.k]], 0
        return self.held[0]


def search(anchors: Vectors, batches, lows: np.ndarray, highs: np.ndarray, k: int, same_label: bool) -> np.ndarray:
    """The ``k`` best vectors for every anchor and window of scores.

    ``lows`` and ``highs`` hold each anchor's windows, one per column.  Returns
    rows of slot (anchor times windows plus window), score and id.
    """
    windows = lows.shape[1]
    best = Best(lows.ravel(), k)
    for vectors in batches:
        for at in range(0, len(vectors.ids), BLOCK):
            block = vectors[at:at + BLOCK]
            least, most = score_bounds(anchors, block)
            wanted = (most >= best.floors.reshape(-1, windows).min(axis=1)) & (least <= highs.max(axis=1))
            if same_label:
                wanted &= (anchors.labels >= block.labels.min()) & (anchors.labels <= block.labels.max())
            wanted = np.flatnonzero(wanted)
            for first in range(0, len(wanted), CHUNK):
                some = wanted[first:first + CHUNK]
                found = scores(anchors[some], block)
                floors, tops = best.floors.reshape(-1, windows)[some], highs[some]
                i, j = np.nonzero((found >= floors.min(axis=1)[:, None]) & (found <= tops.max(axis=1)[:, None]))
                fits = (anchors.labels[some[i]] == block.labels[j]) == same_label
                fits &= anchors.ids[some[i]] != block.ids[j]
                i, j = i[fits], j[fits]
                values = found[i, j]
                for window in range(windows):
                    inside = (values >= floors[i, window]) & (values <= tops[i, window])
                    best.add(some[i[inside]] * windows + window, values[inside], block.ids[j[inside]])
            if at == 0:
                best.settle()
    return best.settle()


def _coded(vectors: DataFrame, scale: float) -> DataFrame:
    """Usable vectors in whole steps: ``vec_id, label, codes``."""
    def run(batches):
        for batch in batches:
            vectors = batch.column("embedding")
            sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
            steps = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int32).tobytes()
            ends = 4 * np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([steps[b - 4 * n:b] for n, b in zip(sizes.tolist(), ends.tolist())], pa.binary())],
                                             names=["vec_id", "label", "codes"])
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
            .mapInArrow(run, "vec_id bigint, label bigint, codes binary"))


def _with_angles(coded: DataFrame, references: np.ndarray) -> DataFrame:
    """Adds the angles to the reference directions, and the nearest of these to sort by."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("codes").to_pylist())
                angles = _angles(vectors, np.linalg.norm(vectors, axis=1), references).astype(np.float32)
                near = angles.argmin(axis=1) if len(references) else np.zeros(len(angles), int)
                place = near * 4.0 + (angles[np.arange(len(angles)), near] if len(references) else 0)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([a.tobytes() for a in angles], pa.binary()), pa.array(place)],
                                                 names=["vec_id", "label", "codes", "angles", "place"])
    return coded.mapInArrow(run, "vec_id bigint, label bigint, codes binary, angles binary, place double")


def _search_all(anchors: DataFrame, vectors: DataFrame, sizes: tuple[int, int], k: int, same_label: bool) -> DataFrame:
    """Best matches within each task's share: ``anchor_id, target_id, target_score, other_id, score``.

    Anchors and vectors are dealt into groups, and a task takes one group of each.
    """
    anchor_groups, vector_groups = sizes
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    group = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    columns = ["vec_id", "label", "codes", "angles", "place"]
    dealt = (anchors.select(*columns, "targets", F.lit(False).alias("is_row"), group(anchor_groups).alias("a"), every(vector_groups).alias("v"))
             .union(vectors.select(*columns, F.lit(None), F.lit(True), every(anchor_groups), group(vector_groups))))

    def run(batches):
        held, rest = [], []
        batches = iter(batches)
        for batch in batches:  # anchors come first
            n = int(np.count_nonzero(~batch.column("is_row").to_numpy(zero_copy_only=False)))
            if n:
                held.append(batch.slice(0, n))
            if n < batch.num_rows:
                rest.append(batch.slice(n))
                break
        if not held or not rest:
            return
        table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        own, targets = Vectors.of(table), table.column("targets").to_pylist()
        windows = max(map(len, targets))
        lows, highs = np.full((len(targets), windows), ANY), np.full((len(targets), windows), NONE)
        for i, found in enumerate(targets):
            for j, target in enumerate(found):
                lows[i, j], highs[i, j] = target["low"], target["high"]
        rows = (Vectors.of(b) for part in ([rest.pop()], batches) for b in part if b.num_rows)
        slots, found, ids = search(own, rows, lows, highs, k, same_label)
        chosen = [targets[i][j] for i, j in zip(*(x.tolist() for x in divmod(slots, windows)))]
        yield pa.RecordBatch.from_arrays([pa.array(own.ids[slots // windows]), pa.array([t["id"] for t in chosen], pa.int64()), pa.array([t["high"] for t in chosen], pa.int64()),
                                          pa.array(ids), pa.array(found)], names=["anchor_id", "target_id", "target_score", "other_id", "score"])

    return (dealt.withColumn("cell", F.col("a") * vector_groups + F.col("v")).repartitionById(anchor_groups * vector_groups, "cell")
            .sortWithinPartitions("is_row", *["label"] * same_label, "place").drop("a", "v", "cell")
            .mapInArrow(run, "anchor_id bigint, target_id bigint, target_score bigint, other_id bigint, score bigint"))


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256) -> DataFrame:
    """Negatives for every anchor and each of its best positives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Takes ``vec_id, embedding, label``.  Components count in whole steps of ``1 / scale``,
    rounded down, and a score is the inner product.  An anchor's positives are the
    highest scoring others of its label; a positive's negatives are the highest
    scoring vectors of other labels with at least ``least_percent`` of its score and
    no more than it.  Ties go to the smaller id.  Higher ``rank`` is lower score.

    Vectors without an id or a label, null vectors and those with a null or
    non-finite component take no part.  Repeated rows count once; shorter vectors
    end in zeros; components are held within 2**24 steps.  A positive with a score
    below zero has no negatives.  An empty table, or one without anchors, gives an
    empty result; other columns are ignored.
    """
    coded = _coded(vectors, scale)
    count = coded.agg(F.count("*"), F.count(F.when(is_anchor, 1))).first()
    sample = coded.select("codes", "vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    placed = _with_angles(coded, _directions(_matrix([bytes(r.codes) for r in sample])) if sample else np.zeros((0, 0)))
    anchor_groups = -(-count[1] // ANCHORS) or 1
    # Tasks grow in number and in size alike.
    sizes = anchor_groups, math.isqrt(count[0] * min(count[1], ANCHORS)) // 2048 + 1
    anchors = placed.filter(is_anchor)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(NONE).alias("low"), F.lit(ANY).alias("high")))
    matches = _ranked(_search_all(anchors.withColumn("targets", everything), placed, sizes, positives, True), ["anchor_id"], positives)
    low = F.expr(f"score DIV 100 * {least_percent} + CEIL(score % 100 * {least_percent} / 100)")  # whole numbers of any size
    targets = (matches.filter("score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_list(F.struct(F.col("other_id").alias("id"), low.alias("low"), F.col("score").alias("high"))).alias("targets")))
    found = _ranked(_search_all(anchors.join(targets, "vec_id"), placed, sizes, negatives, False), ["anchor_id", "target_id"], negatives)
    return found.select("anchor_id", F.col("target_id").alias("positive_id"), "rank", F.col("other_id").alias("negative_id"),
                        F.col("target_score").alias("positive_score"), F.col("score").alias("negative_score"))
