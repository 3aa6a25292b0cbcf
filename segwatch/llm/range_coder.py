"""Adaptive range coder for token ids, run over many independent blocks at once.

Three models predict the next id of a block.  Order 2 and order 1 name the id
that last followed the same two ids or the same id in the block.  Order 0
spreads the rest of the probability over all ids by their frequency in the
coded data.  How much each is trusted depends on how often the first two have
just been right; a 64-bit arithmetic coder writes the id with that mixture.

The frequencies and the trust in each situation are counted beforehand and
stored once, ahead of the blocks.  Every block starts with an empty memory and
carries a checksum, so blocks decode alone and in any order.  All blocks of a
batch advance in step, one id each, which keeps the work in NumPy.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = b"TKR2"
BLOCK_IDS = 1024
MOST_ID = (1 << 18) - 2

_MIX = 12  # the shares of the three models are multiples of 2**-12
_FREQUENCY = 20  # frequencies of ids are multiples of 2**-20
_LEAST = 16  # least share of a model that is right at all
_SLOTS = 1 << 10  # contexts that order 2 and order 1 remember in a block
_SITUATIONS = 256
_LOW32 = np.uint64(0xFFFFFFFF)
_WORD = np.uint64(32)


class _Memory:
    """What order 2 and order 1 remember of ``n`` blocks, and how often they were right of late."""

    def __init__(self, n: int) -> None:
        self.base = np.arange(n) * _SLOTS
        self.two, self.one = (np.full(n * _SLOTS, -1, np.int32) for _ in range(2))
        self.last = self.before = np.zeros(n, np.int32)
        self.past = np.zeros(n, np.uint8)

    def predict(self) -> np.ndarray:
        """Look up the ids named by both orders; returns the situation of each block."""
        mixed = self.last * np.int32(5003) + self.before * np.int32(3001)
        self.at_two = ((mixed ^ mixed >> 11) & _SLOTS - 1) + self.base
        self.at_one = ((self.last ^ self.last >> 10) & _SLOTS - 1) + self.base
        self.id_two, self.id_one = self.two.take(self.at_two), self.one.take(self.at_one)
        return self.past | (self.id_two >= 0).view(np.uint8) << 6 | (self.id_two == self.id_one).view(np.uint8) << 7

    def learn(self, ids: np.ndarray, source: np.ndarray) -> None:
        """Remember the ids just coded; ``source`` is 0 or 1 where order 2 or order 1 named them, else 2."""
        self.past = (self.past << 2 | source) & 63
        self.two[self.at_two] = self.one[self.at_one] = ids
        self.before, self.last = self.last, ids


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts as whole shares of 2**_FREQUENCY, none of them zero."""
    room = (1 << _FREQUENCY) - len(counts)
    shares = counts * room // max(int(counts.sum()), 1) + 1
    if len(counts):
        shares[counts.argmax()] += (1 << _FREQUENCY) - shares.sum()
    return shares


def _trust(counts: np.ndarray) -> np.ndarray:
    """Shares of order 2, order 1 and order 0 in each situation, from how often each was needed."""
    room = (1 << _MIX) - 3 * _LEAST
    shares = counts * room // np.maximum(counts.sum(1, keepdims=True), 1) + _LEAST * (counts > 0)
    shares[:, 2] = (1 << _MIX) - shares[:, 0] - shares[:, 1]
    return shares


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers with all first bytes ahead of all second ones and so on, which pack well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


class _Coder:
    """The range of ``n`` arithmetic coders, and the tables that they share."""

    def __init__(self, n: int, ids: np.ndarray, shares: np.ndarray, trust: np.ndarray) -> None:
        self.low, self.range = np.zeros(n, np.uint64), np.full(n, ~np.uint64(0))
        self.ids = np.append(ids, 0).astype(np.int32)
        # The entry after the last id is the whole range: what orders 2 and 1 name needs no further choice.
        self.width = np.append(shares, 1 << _FREQUENCY).astype(np.uint64)
        self.start = np.append(np.cumsum(shares) - shares, 0).astype(np.uint64)
        self.trust = trust.astype(np.uint64).ravel()
        self.trust_start = (np.cumsum(trust, 1) - trust).astype(np.uint64).ravel()

    def choose(self, model: np.ndarray) -> None:
        """Narrow to the share of a model; ``model`` is 3 times the situation plus the model's number."""
        self.range >>= np.uint64(_MIX)
        self.low += self.range * self.trust_start.take(model)
        self.range *= self.trust.take(model)
        self.range >>= np.uint64(_FREQUENCY)

    def narrow(self, entry: np.ndarray) -> None:
        """Narrow to an entry of the table of ids."""
        self.low += self.range * self.start.take(entry)
        self.range *= self.width.take(entry)

    def shift(self) -> tuple[np.ndarray, np.ndarray]:
        """Blocks whose range has become short, and their upper words, which are final."""
        short = np.flatnonzero(self.range <= _LOW32)
        low, width = self.low[short], self.range[short]
        split = (low ^ (low + width - np.uint64(1))) > _LOW32
        width[split] = _LOW32 - (low[split] & _LOW32) + np.uint64(1)
        self.low[short], self.range[short] = low << _WORD, width << _WORD
        return short, low >> _WORD


def encode(ids: np.ndarray, block: int = BLOCK_IDS) -> bytes:
    """Code ids (0 to ``MOST_ID``) in blocks of ``block`` ids."""
    if len(ids) and int(ids.max()) > MOST_ID:
        raise ValueError(f"ids must not exceed {MOST_ID}")
    n = -(-len(ids) // block)
    padded = np.zeros(n * block, np.int32)
    padded[: len(ids)] = ids
    columns = np.ascontiguousarray(padded.reshape(n, block).T)
    seen = np.bincount(padded)
    known = np.flatnonzero(seen)
    entries = np.zeros(len(seen), np.int32)
    entries[known] = np.arange(len(known))

    memory, models = _Memory(n), np.zeros((block, n), np.int16)
    for now, model in zip(columns, models) if n else ():
        situation = memory.predict()
        two = now == memory.id_two
        source = np.where(two, 0, 2 - (now == memory.id_one)).astype(np.uint8)
        np.multiply(situation, 3, out=model, dtype=np.int16)
        model += source
        memory.learn(now, source)
    shares, trust = _frequencies(seen[known]), _trust(np.bincount(models.ravel(), minlength=3 * _SITUATIONS).reshape(-1, 3))

    coder, used = _Coder(n, known, shares, trust), np.zeros(n, np.int64)
    words = np.zeros((n, block + 2), "<u4")
    plain = np.arange(3 * _SITUATIONS) % 3 == 2
    for now, model in zip(columns, models) if n else ():
        coder.choose(model)
        coder.narrow(np.where(plain.take(model), entries.take(now), len(known)))
        short, top = coder.shift()
        words[short, used[short]] = top
        used[short] += 1
    words[np.arange(n), used], words[np.arange(n), used + 1] = coder.low >> _WORD, coder.low & _LOW32
    used += 2
    marks = [zlib.crc32(ids[k * block : (k + 1) * block].astype("<u4")) for k in range(n)]
    tables = zlib.compress(_planes(np.concatenate([np.diff(known, prepend=0), shares, trust.ravel()])))
    head = np.array([len(ids), block, len(known), len(tables), *used, *marks], "<u4").tobytes()
    return MAGIC + head + tables + words[np.arange(block + 2) < used[:, None]].tobytes()


def decode(data: bytes) -> np.ndarray:
    """The ids behind ``encode``; a block that does not match its checksum raises ``ValueError``."""
    if data[:4] != MAGIC:
        raise ValueError("not a coded token block")
    count, block, kinds, size = np.frombuffer(data, "<u4", 4, 4).tolist()
    n = -(-count // block)
    used = np.frombuffer(data, "<u4", n, 20).astype(np.int64)
    marks = np.frombuffer(data, "<u4", n, 20 + 4 * n)
    body = 20 + 8 * n + size
    try:
        planes = np.frombuffer(zlib.decompress(data[body - size : body]), np.uint8)
    except zlib.error as error:
        raise ValueError("tables of coded tokens are damaged") from error
    steps, shares, trust = np.split(np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel().astype(np.int64), [kinds, 2 * kinds])
    words = np.concatenate([np.frombuffer(data, "<u4", -1, body), np.zeros(2, "<u4")]).astype(np.uint64)
    if len(words) != used.sum() + 2:
        raise ValueError("coded token block is cut short")
    at = np.cumsum(used) - used
    columns = np.zeros((block, n), np.int32)
    memory, coder = _Memory(n), _Coder(n, np.cumsum(steps), shares, trust.reshape(-1, 3))
    entry_at = np.repeat(np.arange(kinds, dtype=np.int32), shares)
    ends = coder.trust_start + coder.trust
    code = words[at] << _WORD | words[at + 1] if n else coder.low
    at += 2
    for now in columns if n else ():
        situation = memory.predict().astype(np.int64) * 3
        place, unit = code - coder.low, coder.range >> np.uint64(_MIX)
        source = (place >= unit * ends.take(situation)).view(np.uint8) + (place >= unit * ends.take(situation + 1)).view(np.uint8)
        coder.choose(situation + source)
        part = ((code - coder.low) // coder.range).astype(np.int64)
        entry = np.where(source == 2, entry_at.take(part, mode="clip"), kinds)
        coder.narrow(entry)
        now[:] = np.where(source == 2, coder.ids.take(entry), np.where(source == 0, memory.id_two, memory.id_one))
        short, _ = coder.shift()
        code[short] = code[short] << _WORD | words.take(at[short], mode="clip")
        at[short] += 1
        memory.learn(now, source)
    ids = columns.T.ravel()[:count].astype("<u4")
    for k, mark in enumerate(marks.tolist()):
        if zlib.crc32(ids[k * block : (k + 1) * block]) != mark:
            raise ValueError(f"checksum of token block {k} does not match")
    return ids
