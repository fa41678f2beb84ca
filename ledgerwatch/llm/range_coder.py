"""A range coder for blocks of token ids, driven by order-0 to order-2 predictions.

Order 2 and order 1 each predict one id from the two ids or the one id before; order 0 gives every id
that the block has shown so far its share.  The three are mixed by how often each was right in the
same state of trust.  All of it adapts while coding, and starts anew with each block, so any block can
be read alone.

A block is cut into up to ``MAX_LANES`` runs that are coded in step, one numpy operation for all of
them at a time; they share the predictions.  A block begins with its sizes and the CRC-32 of its ids,
which reading checks.

Any 32-bit ids can be coded.  A block with ids of ``MAX_IDS`` and above begins with a list of its different ids,
whose places in the list are coded instead; if these are too many, its halves are coded one after the other.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAX_LANES = 4096
MIN_STEPS = 64
MAX_IDS = 100_000  # different ids that one set of predictions can tell apart
_WIDE = 0xFFFFFFFF  # stands in the header of a block with larger ids
_HEADER = struct.Struct("<IIIIII")
_SHARE_BITS, _SHARES = 17, 1 << 17  # order 0
_TOTAL_BITS, _TOTAL = 20, 1 << 20  # the mixture
_REGISTER_BITS, _DIGIT_BITS = 52, 32
_LOW_BITS = _REGISTER_BITS - _DIGIT_BITS
_LOW_MASK, _REGISTER_MASK = (1 << _LOW_BITS) - 1, (1 << _REGISTER_BITS) - 1
_PAIRS = 1 << 18  # entries for order 2
_TRUST = 3


class _Predictor:
    """What the block has shown so far; the writer and the reader go through the same states."""

    def __init__(self, size: int, lanes: int):
        self.size = size
        # An entry holds the guessed id and, in its last two bits, how far it is trusted.
        self.one, self.two = np.zeros(size, np.int32), np.zeros(_PAIRS, np.int32)
        self.right = np.ones((3, 2 * (_TRUST + 1) ** 2))  # by state of trust: order 2, order 1, neither
        self.counts = np.zeros(size + 1, np.int64)
        self.steps, self.recent = 0, []
        self.before, self.last = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self._share()
        self._weigh()

    def _share(self) -> None:
        """Order 0: each id seen has at least one share; the last entry stands for all unseen ids."""
        counts = self.counts
        counts[-1] = 1 + np.count_nonzero(counts[:-1]) // 8
        seen, room = np.flatnonzero(counts), _SHARES
        total = int(counts.sum())
        for _ in range(4):
            shares = np.maximum(counts[seen] * room // total, 1)
            over = int(shares.sum()) - _SHARES
            if over <= 0:
                break
            room -= over + over // 4 + 1
        else:
            shares = 1 + counts[seen] * (_SHARES - len(seen)) // total
        shares[-1] += _SHARES - int(shares.sum())
        ends = np.cumsum(shares)
        self.bounds = np.full(self.size + 1, (_SHARES - int(shares[-1])) << _TOTAL_BITS | _SHARES, np.int64)
        self.bounds[seen] = (ends - shares) << _TOTAL_BITS | ends
        self.owner = np.repeat(seen, shares)

    def _weigh(self) -> None:
        share = (self.right[:2] / self.right.sum(axis=0) * (_TOTAL - _SHARES - 256)).astype(np.int64) + 64
        self.end_two_of, self.end_one_of = share[0], share[0] + share[1]

    def predict(self) -> None:
        self.pair = (self.last * 0x9E3779B1 + self.before * 0x85EBCA6B >> 7) & (_PAIRS - 1)
        self.entry_one, self.entry_two = self.one[self.last], self.two[self.pair]
        self.guess_one, self.guess_two = self.entry_one >> 2, self.entry_two >> 2
        self.state = ((self.entry_two & _TRUST) << 3) | ((self.entry_one & _TRUST) << 1) | (self.guess_one == self.guess_two)
        self.end_two, self.end_one = self.end_two_of[self.state], self.end_one_of[self.state]
        self.rest = _TOTAL - self.end_one

    def interval(self, ids: np.ndarray, by_two: np.ndarray, by_one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id in the mixture."""
        bounds = self.bounds[ids]
        low = ((bounds >> _TOTAL_BITS) * self.rest >> _SHARE_BITS) + self.end_one
        high = ((bounds & _TOTAL - 1) * self.rest >> _SHARE_BITS) + self.end_one
        np.copyto(low, self.end_two, where=by_one)
        np.copyto(high, self.end_one, where=by_one)
        np.copyto(low, 0, where=by_two)
        np.copyto(high, self.end_two, where=by_two)
        return low, high - low

    def learn(self, ids: np.ndarray, by_two: np.ndarray, by_one: np.ndarray) -> None:
        self._teach(ids)
        self.before, self.last = self.last, ids
        self.recent.append(ids)
        self.steps += 1
        if self.steps & (self.steps - 1) == 0 or self.steps % 8 == 0:
            outcome = 2 - by_one - 2 * by_two
            self.right += np.bincount(outcome * self.right.shape[1] + self.state, minlength=self.right.size).reshape(self.right.shape)
            self._weigh()
        if self.steps & (self.steps - 1) == 0 or self.steps % 32 == 0:
            self.counts[:-1] += np.bincount(np.concatenate(self.recent), minlength=self.size)
            self.recent = []
            self._share()

    def _teach(self, ids: np.ndarray) -> None:
        ids = ids.astype(np.int32)
        fresh = ids << 2
        for table, place, entry, guess in ((self.one, self.last, self.entry_one, self.guess_one), (self.two, self.pair, self.entry_two, self.guess_two)):
            new = np.where(entry & _TRUST, entry - 1, fresh)
            np.copyto(new, np.minimum(entry + 1, entry | _TRUST), where=guess == ids)
            table[place] = new


def encode_block(ids: np.ndarray) -> bytes:
    """The coded form of a run of ids."""
    n = len(ids)
    check = zlib.crc32(ids.astype("<u4").tobytes())
    if n and ids.max() >= MAX_IDS:
        known, places = np.unique(ids, return_inverse=True)
        if len(known) > MAX_IDS:
            first = encode_block(ids[: n // 2])
            return _HEADER.pack(n, _WIDE, 0, len(first), 0, check) + first + encode_block(ids[n // 2 :])
        return _HEADER.pack(n, _WIDE, len(known), 0, 0, check) + known.astype("<u4").tobytes() + encode_block(places)
    if not n:
        return _HEADER.pack(0, 0, 0, 0, 0, check)
    size = int(ids.max()) + 1
    lanes = min(MAX_LANES, max(1, n // MIN_STEPS))
    steps = -(-n // lanes)
    rows = np.zeros(lanes * steps, np.int64)
    rows[:n] = ids
    rows = np.ascontiguousarray(rows.reshape(lanes, steps).T)
    model, unseen = _Predictor(size, lanes), []
    low, width = np.zeros(lanes, np.int64), np.full(lanes, _REGISTER_MASK, np.int64)
    digits, used = np.zeros((lanes, steps * (_TOTAL_BITS + 1) // _DIGIT_BITS + 4), np.int64), np.zeros(lanes, np.int64)
    for row in rows:
        model.predict()
        by_two = row == model.guess_two
        by_one = (row == model.guess_one) & ~by_two
        start, share = model.interval(row, by_two, by_one)
        unseen.append(row[(model.counts[row] == 0) & ~(by_two | by_one)])
        unit = width >> _TOTAL_BITS
        low += start * unit
        width = share * unit
        carry = (low > _REGISTER_MASK).nonzero()[0]
        digits[carry, used[carry] - 1] += 1  # may overflow for now
        low[carry] &= _REGISTER_MASK
        full = (width < _TOTAL).nonzero()[0]
        digits[full, used[full]] = low[full] >> _LOW_BITS
        used[full] += 1
        low[full] = (low[full] & _LOW_MASK) << _DIGIT_BITS
        width[full] <<= _DIGIT_BITS
        model.learn(row, by_two, by_one)
    every = np.arange(lanes)
    digits[every, used] = low >> _LOW_BITS
    digits[every, used + 1] = (low & _LOW_MASK) << (_DIGIT_BITS - _LOW_BITS)
    used += 2
    for k in range(int(used.max()) - 1, 0, -1):
        digits[:, k - 1] += digits[:, k] >> _DIGIT_BITS
    stream = digits[np.arange(digits.shape[1]) < used[:, None]].astype("<u4")  # keeps the lowest 32 bits
    rare = np.concatenate(unseen).astype("<u4")
    return _HEADER.pack(n, lanes, size, len(rare), len(stream), check) + used.astype("<u4").tobytes() + rare.tobytes() + stream.tobytes()


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a coded block; raises ``ValueError`` if they fail the block's checksum."""
    n, lanes, size, n_rare, n_digits, check = _HEADER.unpack_from(data)
    ids, begin = np.zeros(0, np.int64), _HEADER.size
    if lanes == _WIDE and size:
        known = np.frombuffer(data, "<u4", size, begin).astype(np.int64)
        ids = known[decode_block(data[begin + 4 * size :])]
    elif lanes == _WIDE:
        ids = np.concatenate([decode_block(data[begin : begin + n_rare]), decode_block(data[begin + n_rare :])])
    elif n:
        try:
            ids = _decode(np.frombuffer(data, "<u4", offset=_HEADER.size), n, lanes, size, n_rare, n_digits)
        except (IndexError, ValueError) as error:
            raise ValueError("a damaged block") from error
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("a block fails its checksum")
    return ids


def _decode(words: np.ndarray, n: int, lanes: int, size: int, n_rare: int, n_digits: int) -> np.ndarray:
    used, rare = words[:lanes].astype(np.int64), words[lanes : lanes + n_rare].astype(np.int64)
    stream = np.concatenate([words[lanes + n_rare :], np.zeros(3, np.uint32)]).astype(np.int64)
    spare = _DIGIT_BITS - _LOW_BITS
    incoming = ((stream[1:-1] & (1 << spare) - 1) << _LOW_BITS) | (stream[2:] >> spare)
    place = np.cumsum(used) - used
    code, width = (stream[place] << _LOW_BITS) | (stream[place + 1] >> spare), np.full(lanes, _REGISTER_MASK, np.int64)
    model, steps, taken = _Predictor(size, lanes), -(-n // lanes), 0
    rows = np.empty((steps, lanes), np.int64)
    for step in range(steps):
        model.predict()
        unit = width >> _TOTAL_BITS
        slot = (code / unit).astype(np.int64)  # exact: both lie below 2^53, and the quotient is far from the next integer
        by_two = slot < model.end_two
        by_one = (slot < model.end_one) & ~by_two
        share = (((np.maximum(slot - model.end_one, 0) + 1 << _SHARE_BITS) - 1) / model.rest).astype(np.int64)
        row = model.owner[share]
        start, part = model.interval(row, by_two, by_one)
        np.copyto(row, model.guess_one, where=by_one)
        np.copyto(row, model.guess_two, where=by_two)
        new = (row == size).nonzero()[0]
        row[new] = rare[taken : taken + len(new)]
        taken += len(new)
        code -= start * unit
        width = part * unit
        full = (width < _TOTAL).nonzero()[0]
        code[full] = (code[full] << _DIGIT_BITS) | incoming[place[full]]
        place[full] += 1
        width[full] <<= _DIGIT_BITS
        model.learn(row, by_two, by_one)
        rows[step] = row
    return rows.T.reshape(-1)[:n]
