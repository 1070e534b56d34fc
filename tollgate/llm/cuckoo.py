"""Cuckoo filters over 16-byte keys, worked on in whole arrays.

A filter is a table of buckets with four slots.  A key is a 16-bit mark in one of two buckets; the
second follows from the first and the mark, so a mark can be moved without its key.
Unlike in a Bloom filter, keys can be taken out again.
"""

import numpy as np

SLOTS = 4
ROUNDS = 400  # of moving marks about before the remaining ones go to the stash
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class CuckooFilter:
    """``table`` holds the marks, 0 for an empty slot; ``stash`` those that found no slot."""

    def __init__(self, buckets: int, table: bytes | None = None, stash: bytes = b""):
        """``buckets`` is a power of two."""
        self.buckets = buckets
        self.table = np.zeros((buckets, SLOTS), np.uint16) if table is None else np.frombuffer(table, np.uint16).reshape(buckets, SLOTS).copy()
        self.stash = np.frombuffer(stash, np.uint64)

    def _marks(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First bucket and mark of each key."""
        halves = np.ascontiguousarray(keys).view(np.uint64).reshape(-1, 2)
        return halves[:, 0] & np.uint64(self.buckets - 1), (halves[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark * SPREAD) >> np.uint64(32) & np.uint64(self.buckets - 1))

    def _code(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """The same number for both buckets of a mark."""
        return np.minimum(bucket, self._other(bucket, mark)) << np.uint64(16) | mark

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may have been added; never false for one that has been."""
        bucket, mark = self._marks(keys)
        found = (self.table[bucket] == mark[:, None]) | (self.table[self._other(bucket, mark)] == mark[:, None])
        return found.any(1) | np.isin(self._code(bucket, mark), self.stash)

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that the filter does not hold yet."""
        bucket, mark = self._marks(keys)
        dice = np.random.default_rng(len(keys))
        for turn in range(ROUNDS):
            order = np.argsort(bucket, kind="stable")
            bucket, mark = bucket[order], mark[order]
            leads = np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)]
            rank = np.arange(len(bucket)) - np.maximum.accumulate(np.where(leads, np.arange(len(bucket)), 0))
            free = self.table[bucket] == 0
            slot = (np.cumsum(free, 1) == rank[:, None] + 1) & free
            fits = slot.any(1)
            self.table[bucket[fits], slot[fits].argmax(1)] = mark[fits]
            if fits.all():
                return
            bucket, mark, leads = bucket[~fits], mark[~fits].copy(), leads[~fits]
            if turn:  # both buckets are full: one mark of each takes the place of another, which moves on
                at, slot = bucket[leads], dice.integers(0, SLOTS, leads.sum())
                self.table[at, slot], mark[leads] = mark[leads], self.table[at, slot]
            bucket = self._other(bucket, mark)
        self.stash = np.append(self.stash, self._code(bucket, mark))

    def remove(self, keys: np.ndarray) -> None:
        """Remove distinct keys that have been added."""
        bucket, mark = self._marks(keys)
        while len(bucket):
            code = self._code(bucket, mark)
            _, now = np.unique(code, return_index=True)  # equal marks leave one by one
            first = (self.table[bucket[now]] == mark[now, None]).any(1)
            at = np.where(first, bucket[now], self._other(bucket[now], mark[now]))
            hit = self.table[at] == mark[now, None]
            stored = hit.any(1)
            self.table[at[stored], hit[stored].argmax(1)] = 0
            for missing in code[now[~stored]]:
                place = np.flatnonzero(self.stash == missing)
                self.stash = np.delete(self.stash, place[:1])
            bucket, mark = np.delete(bucket, now), np.delete(mark, now)
