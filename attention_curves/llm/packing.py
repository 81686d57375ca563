"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from attention_curves.session import cut_lineage

CAPACITIES = (512, 1024, 2048, 4096, 8192)
GROUP_TOKENS = 1 << 24
SEQUENCE_COST = 32  # what a sequence costs to train on besides its tokens, in tokens
ATTENTION_SPAN = 1 << 16  # length at which attention doubles the cost of a token


def _cost(capacity: int) -> float:
    return SEQUENCE_COST + capacity * (1 + capacity / ATTENTION_SPAN)


def best_fit(sizes: list[int], capacities: tuple[int, ...] = CAPACITIES) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces, longest first, each into the open bin that it leaves the least room in.

    If no open bin has room, the bin size that costs least for each token it can
    be expected to hold is opened: the piece itself, and as much of the shorter
    pieces to come as fits.  In the end each bin shrinks to the smallest size that
    holds its contents.  Returns each piece's bin and offset, and each bin's size.
    """
    capacities = sorted(capacities)
    rooms: list[list[int]] = [[] for _ in range(capacities[-1] + 1)]  # open bins by the room left in them
    open_ = 0  # bit r is set if a bin has room r
    fills: list[int] = []
    where, offsets, to_come = [0] * len(sizes), [0] * len(sizes), sum(sizes)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[piece]
        to_come -= size
        fitting = open_ >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = rooms[room].pop()
            if not rooms[room]:
                open_ &= ~(1 << room)
        else:
            room = min((c for c in capacities if c >= size), key=lambda c: _cost(c) / (size + min(c - size, to_come) or 1))
            number = len(fills)
            fills.append(0)
        where[piece], offsets[piece] = number, fills[number]
        fills[number] += size
        rooms[room - size].append(number)
        open_ |= 1 << (room - size)
    return where, offsets, [next(c for c in capacities if c >= fill) for fill in fills]


def pack(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Assign documents to sequences: ``doc_id, piece, n_tokens, bin_id, offset, capacity``.

    Takes ``doc_id`` and ``n_tokens``.  A document longer than the largest
    capacity is cut into full sequences and a rest, numbered by ``piece``; all its
    tokens are packed.  Documents are spread by hash over groups of about
    ``group_tokens`` tokens, which are packed side by side, so no task sees the
    whole corpus and the waste at a group's end stays below a sequence in
    thousands.

    A document with no tokens, or with a null count, gets a place of length zero.
    Repeated rows are packed as often as they come; an empty table gives an empty
    result; other columns are ignored.
    """
    largest = max(capacities)
    lengths = cut_lineage(lengths.select("doc_id", "n_tokens"))  # read twice, and often dear to count
    total = lengths.agg(F.sum("n_tokens")).first()[0] or 0
    groups = -(-total // group_tokens) or 1
    tokens = F.greatest(F.coalesce("n_tokens", F.lit(0)), F.lit(0)).cast("long")
    # Long documents are cut first, so that one of them can't outgrow its group.
    pieces = (lengths.select("doc_id", tokens.alias("n"))
              .select("doc_id", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("n") / largest) - 1, F.lit(0)))).alias("piece"))
              .select("doc_id", "piece", F.least(F.lit(largest), F.col("n") - F.col("piece") * largest).cast("long").alias("n_tokens")))

    def run(batches):
        tables = [pa.Table.from_batches([b]) for b in batches if b.num_rows]
        if not tables:
            return
        table = pa.concat_tables(tables).sort_by([("part", "ascending"), ("doc_id", "ascending"), ("piece", "ascending"), ("n_tokens", "ascending")])
        parts = table.column("part").to_numpy()
        edges = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1], True])
        for a, b in zip(edges, edges[1:]):
            group = table.slice(a, b - a).combine_chunks()
            bins, offsets, sizes = best_fit(group.column("n_tokens").to_pylist(), capacities)
            ids = (int(parts[a]) << 32) + np.array(bins)
            columns = [group.column(c).combine_chunks() for c in ("doc_id", "piece", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids), pa.array(offsets, pa.int64()), pa.array(np.array(sizes)[bins])],
                                             names=["doc_id", "piece", "n_tokens", "bin_id", "offset", "capacity"])

    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("part")
    return (pieces.select(part, "*").repartition(groups, "part")
            .mapInArrow(run, "doc_id bigint, piece bigint, n_tokens bigint, bin_id bigint, offset bigint, capacity bigint"))
