"""A cuckoo filter over 64-bit keys, held in one NumPy array.

Each key leaves a 16-bit fingerprint in one of two buckets; the second bucket
follows from the first and the fingerprint, so entries can be moved and removed
without the keys.  ``contains`` never misses a key that was added; it wrongly
reports about one absent key in ten thousand.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
LOAD = 0.8


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer, so that nearby inputs spread over all bits."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class CuckooFilter:
    def __init__(self, table: np.ndarray):
        self.table = table
        self.mask = np.uint64(len(table) - 1)

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of distinct keys, with as many buckets as they need."""
        buckets = 1
        while buckets * SLOTS * LOAD < len(keys):
            buckets *= 2
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if made.add(keys):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashed = _mixed(np.asarray(keys, np.int64).view(np.uint64))
        prints = (hashed >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        return hashed & self.mask, prints

    def _other(self, buckets: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return buckets ^ (_mixed(prints) & self.mask)

    def add(self, keys: np.ndarray, most_moves: int = 500) -> bool:
        """Adds distinct keys; False if they do not fit, which leaves the filter unusable.

        All keys are placed at once: each round fills free slots, and where a bucket
        is full one waiting key takes the slot of another, which moves to its other
        bucket.
        """
        buckets, prints = self._places(keys)
        draw = np.random.default_rng(len(keys))
        for _ in range(most_moves):
            if not len(buckets):
                return True
            order = np.argsort(buckets, kind="stable")
            buckets, prints = buckets[order], prints[order]
            _, first, group = np.unique(buckets, return_index=True, return_inverse=True)
            place = np.arange(len(buckets)) - first[group]
            free = self.table[buckets] == 0
            fits = place < free.sum(1)
            slot = np.argsort(~free[fits], axis=1, kind="stable")[np.arange(fits.sum()), place[fits]]
            self.table[buckets[fits], slot] = prints[fits]
            buckets, prints = buckets[~fits], prints[~fits]
            # One key of each full bucket swaps places; the others of that bucket try their other one.
            _, lead = np.unique(buckets, return_index=True)
            taken = draw.integers(0, SLOTS, len(lead))
            moved = self.table[buckets[lead], taken].copy()
            self.table[buckets[lead], taken] = prints[lead]
            prints[lead] = moved
            buckets = self._other(buckets, prints)
        return not len(buckets)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets, prints = self._places(keys)
        other = self._other(buckets, prints)
        return ((self.table[buckets] == prints[:, None]) | (self.table[other] == prints[:, None])).any(1)

    def remove(self, keys: np.ndarray) -> bool:
        """Removes keys that were added; each takes one matching fingerprint away."""
        buckets, prints = self._places(keys)
        for here, there, mark in zip(buckets, self._other(buckets, prints), prints):
            for bucket in (here, there):
                found = np.flatnonzero(self.table[bucket] == mark)
                if len(found):
                    self.table[bucket, found[0]] = 0
                    break
        return True
