"""An adaptive range coder for token ids that codes many blocks side by side.

A block starts with the ids it uses, most frequent first, and goes on with their
ranks.  Three predictors guess the next one: the id that last followed the two
before it (order 2), the id that last followed the one before it (order 1), and
how often the ids have come so far (order 0).  Their guesses are mixed by how
often each has been right of late, and the mixed probabilities drive arithmetic
coding.  Every block starts from the same empty state and carries its own
checksum, so it can be read, and checked, without any other.

All blocks advance one id at a time in step, so that one NumPy call serves them
all; the state below has one entry per block.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 4096  # ids
SHARE_BITS, RANGE_BITS = 12, 9  # precision of the order 1 and 2 guesses, and of the order 0 frequencies
SLOTS = 1024  # contexts remembered per block and order
REFRESH = 128  # ids between updates of the learned shares and frequencies
TOP = 46  # the coder's window has 62 bits, and its span is kept above 2 ** 46
LOW = (1 << TOP) - 1

# Order 0 counts the 16 commonest ids one by one and the others in four ranges per bit length.
_RANK = np.arange(BLOCK)
_OPEN = np.maximum(np.frexp(_RANK.astype(float))[1] - 3, 0) * (_RANK > 15)  # low bits that a range leaves open
RANGE_OF = np.where(_RANK > 15, 4 * _OPEN + (_RANK >> _OPEN) + 4, _RANK)
FIRST = np.unique(RANGE_OF, return_index=True)[1]
OPEN = _OPEN[FIRST]
RANGES = len(FIRST)


class Model:
    """What the blocks have taught the three predictors so far."""

    def __init__(self, blocks: int):
        self.blocks, self.base = blocks, np.arange(blocks) * SLOTS
        self.by_two, self.by_one = (np.zeros(blocks * SLOTS, np.int32) for _ in range(2))  # guess * 2 + right last time
        self.tried, self.right = (np.tile([[8.0], [16.0]] if k == 0 else [[2.0], [8.0]], (2, 1, blocks)) for k in (0, 1))
        self.counts = np.ones((blocks, RANGES))
        self.last = self.hashed = np.zeros(blocks, np.int64)
        self.seen: list[tuple[np.ndarray, ...]] = []
        self.refresh()

    def refresh(self) -> None:
        """Learn from the latest ids: how far to trust each guess, and frequencies that add up to 2 ** RANGE_BITS."""
        if self.seen:
            ranks, *guesses = (np.array(x) for x in zip(*self.seen))
            for order in (0, 1):
                sure, right = guesses[2 * order] == 1, guesses[2 * order + 1]
                for state, now in enumerate((~sure, sure)):
                    self.tried[order, state] = self.tried[order, state] / 2 + now.sum(axis=0)
                    self.right[order, state] = self.right[order, state] / 2 + (now & right).sum(axis=0)
            cells = RANGE_OF[ranks] + np.arange(self.blocks) * RANGES
            self.counts += np.bincount(cells.ravel(), minlength=self.counts.size).reshape(self.counts.shape)
            self.seen = []
        self.shares = np.clip((self.right + 0.2) / (self.tried + 0.4) * (1 << SHARE_BITS), 64, (1 << SHARE_BITS) - 64).astype(np.int64)
        sums = np.cumsum(self.counts, axis=1)
        self.bounds = np.zeros((self.blocks, RANGES + 1), np.int64)
        self.bounds[:, 1:] = sums / sums[:, -1:] * ((1 << RANGE_BITS) - RANGES) + np.arange(1, RANGES + 1)

    def guess(self) -> None:
        """The ids that orders 2 and 1 expect; order 2 has the first part of the probability, both have the next bound."""
        after = self.last * 40503 & 0xFFFF
        self.two, self.one = self.base + (self.hashed * 31 + after >> 3 & SLOTS - 1), self.base + (after >> 6 & SLOTS - 1)
        two, one = self.by_two.take(self.two), self.by_one.take(self.one)
        self.sure_two, self.sure_one = two & 1, one & 1
        self.id_two, self.id_one = two >> 1, one >> 1
        self.first = np.where(self.sure_two, self.shares[0, 1], self.shares[0, 0])
        second = np.where(self.sure_one, self.shares[1, 1], self.shares[1, 0])
        self.both = self.first + (((1 << SHARE_BITS) - self.first) * second >> SHARE_BITS)
        self.hashed = after

    def learn(self, ranks: np.ndarray) -> None:
        right_two, right_one = self.id_two == ranks, self.id_one == ranks
        entry = ranks << 1
        self.by_two[self.two] = entry + right_two
        self.by_one[self.one] = entry + right_one
        self.seen.append((ranks, self.sure_two, right_two, self.sure_one, right_one))
        self.last = ranks
        if len(self.seen) == REFRESH:
            self.refresh()


def _encode_ranks(ranks: np.ndarray) -> list[np.ndarray]:
    """One array of 16-bit words per column of ranks."""
    length, blocks = ranks.shape
    model, row = Model(blocks), np.arange(blocks)
    low, span = np.zeros(blocks, np.int64), np.full(blocks, 1 << 62, np.int64)
    words, filled = np.zeros((blocks, 2 * length + 4), np.int32), np.zeros(blocks, np.int64)
    for now in ranks:
        now = now.astype(np.int64)
        kind = RANGE_OF.take(now)
        cell = kind + row * (RANGES + 1)
        model.guess()
        by_two, by_one = model.id_two == now, model.id_one == now
        start = np.where(by_two, 0, np.where(by_one, model.first, model.both))
        stop = np.where(by_two, model.first, np.where(by_one, model.both, 1 << SHARE_BITS))
        span >>= SHARE_BITS
        low += span * start
        span *= stop - start
        part = span >> RANGE_BITS
        begin = model.bounds.take(cell)
        width = part * (model.bounds.take(cell + 1) - begin) >> OPEN.take(kind)
        plain = ~(by_two | by_one)
        low += (part * begin + width * (now - FIRST.take(kind))) * plain
        span = np.where(plain, width, span)
        model.learn(now)
        while len(k := np.flatnonzero(span <= LOW)):
            part = low[k]
            words[k, filled[k]] = part >> TOP
            low[k] = (part & LOW) << 16
            span[k] <<= 16
            filled[k] += 1
    for _ in range(4):
        words[row, filled] = low >> TOP
        low = (low & LOW) << 16
        filled += 1
    while (words >> 16).any():  # carries go to the word before
        carry = words >> 16
        words &= 0xFFFF
        words[:, :-1] += carry[:, 1:]
    return [w[:n].astype(np.uint16) for w, n in zip(words, filled)]


def _decode_ranks(blocks: list[np.ndarray], length: int) -> np.ndarray:
    n = len(blocks)
    words = np.zeros((n, max(map(len, blocks)) + 5), np.int64)
    for row, block in zip(words, blocks):
        row[:len(block)] = block
    words[:, 1:] = (words[:, :-1] & 3) << 14 | words[:, 1:] >> 2  # 62 bits of window against 64 in four words
    words[:, 0] >>= 2
    code = words[:, 0] << 48 | words[:, 1] << 32 | words[:, 2] << 16 | words[:, 3]
    flat, place = words.reshape(-1), np.arange(n) * words.shape[1] + 4
    model, span, out = Model(n), np.full(n, 1 << 62, np.int64), np.empty((length, n), np.int16)
    corner, slots, kind_of = np.arange(n) * (RANGES + 1), np.arange(n) << RANGE_BITS, None
    kinds = np.tile(np.arange(RANGES, dtype=np.uint8), n)
    for step in range(length):
        if step % REFRESH == 0:
            kind_of = np.repeat(kinds, np.diff(model.bounds, axis=1).ravel())
        model.guess()
        span >>= SHARE_BITS
        by_two, plain = code < span * model.first, code >= span * model.both
        start = np.where(by_two, 0, np.where(plain, model.both, model.first))
        stop = np.where(by_two, model.first, np.where(plain, 1 << SHARE_BITS, model.both))
        code -= span * start
        span *= stop - start
        part = span >> RANGE_BITS
        kind = kind_of.take(slots + np.minimum(code // part, (1 << RANGE_BITS) - 1))
        cell = corner + kind
        begin = model.bounds.take(cell)
        width = part * (model.bounds.take(cell + 1) - begin) >> OPEN.take(kind)
        rest = code - part * begin
        offset = rest // width
        now = np.where(plain, FIRST.take(kind) + offset, np.where(by_two, model.id_two, model.id_one))
        code = np.where(plain, rest - offset * width, code)
        span = np.where(plain, width, span)
        out[step] = now
        model.learn(now)
        while len(k := np.flatnonzero(span <= LOW)):
            code[k] = code[k] << 16 | flat[place[k]]
            span[k] <<= 16
            place[k] += 1
    return out


def encode(ids: np.ndarray) -> list[bytes]:
    """Code ids below 2 ** 16, in as many equally long blocks as BLOCK allows; the last block is filled with its last id."""
    if not len(ids):
        return []
    if ids.max() >= 1 << 16:
        raise ValueError("token ids have to be below 65536")
    blocks = -(-len(ids) // BLOCK)
    length = -(-len(ids) // blocks)
    table = np.pad(ids, (0, blocks * length - len(ids)), "edge").astype(np.uint16).reshape(blocks, length)
    ranks, used = np.empty((blocks, length), np.int16), []
    for row, block in zip(ranks, table):
        counts = np.bincount(block)
        present = np.flatnonzero(counts)
        order = present[np.argsort(-counts[present], kind="stable")]
        counts[order] = np.arange(len(order))
        row[:] = counts[block]
        used.append(order.astype(np.uint16))
    return [np.array([zlib.crc32(block.tobytes()), length, len(order)], np.uint32).tobytes() + order.tobytes() + body.tobytes()
            for block, order, body in zip(table, used, _encode_ranks(np.ascontiguousarray(ranks.T)))]


def decode(blocks: list[bytes]) -> np.ndarray:
    """The ids of equally long blocks, end to end.  A block that does not match its checksum raises ``ValueError``."""
    if not blocks:
        return np.zeros(0, np.uint16)
    heads = [np.frombuffer(b, np.uint32, 3).tolist() for b in blocks]
    words = [np.frombuffer(b, np.uint16, offset=12) for b in blocks]
    ranks = _decode_ranks([w[used:] for w, (_, _, used) in zip(words, heads)], heads[0][1])
    rows = [w[:used].take(r, mode="clip") for w, (_, _, used), r in zip(words, heads, np.ascontiguousarray(ranks.T))]
    if any(zlib.crc32(row.tobytes()) != head[0] for row, head in zip(rows, heads)):
        raise ValueError("a block of token ids does not match its checksum")
    return np.concatenate(rows)
