"""A cuckoo filter over 64-bit keys (Fan, Andersen, Kaminsky and Mitzenmacher, 2014).

Each key is stored as a 16-bit fingerprint in one of two candidate buckets of four slots. There are
no false negatives, and the false positive rate is about 1 in 10,000.
"""

from __future__ import annotations

import numpy as np

from pointcount.llm import arrays

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500

_SMALLEST_SIZE = 64


class CuckooFilter:
    """A cuckoo filter for one shard. Each operation takes an array of distinct keys."""

    def __init__(self, slots: np.ndarray):
        """Copy stored ``slots`` (a power-of-two bucket count), or start empty if there are none."""
        slots = slots.copy() if len(slots) else np.zeros(_SMALLEST_SIZE, np.uint16)
        self.buckets = slots.reshape(-1, SLOTS_PER_BUCKET)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be present."""
        fingerprints, indices = self._locate(keys)
        candidates = np.hstack(
            [self.buckets[indices], self.buckets[self._other(indices, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys that are not already present.

        Returns False on overflow: fingerprints were lost and the caller must call ``grow``.
        """
        fingerprints, indices = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket per iteration, evicting another if it is full.
            buckets, to_insert = np.unique(indices, return_index=True)
            is_free = self.buckets[buckets] == 0
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(buckets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            evicted = self.buckets[buckets, slots]
            self.buckets[buckets, slots], fingerprints[to_insert] = (
                fingerprints[to_insert],
                evicted,
            )
            indices = self._other(indices, fingerprints)[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting any other key can cause false negatives."""
        fingerprints, indices = self._locate(keys)
        while len(fingerprints):
            in_bucket = (self.buckets[indices] == fingerprints[:, None]).any(axis=1)
            indices = np.where(in_bucket, indices, self._other(indices, fingerprints))
            buckets, to_delete = np.unique(indices, return_index=True)
            is_match = self.buckets[buckets] == fingerprints[to_delete, None]
            if not is_match.any(axis=1).all():
                raise KeyError("Only inserted keys can be deleted")
            self.buckets[buckets, is_match.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, to_delete)
            indices = np.delete(indices, to_delete)

    def grow(self, all_keys: np.ndarray) -> None:
        """Double the capacity until ``all_keys`` fit. Fingerprints alone cannot be rehashed."""
        while True:
            self.buckets = np.zeros(
                (2 * len(self.buckets), SLOTS_PER_BUCKET), np.uint16
            )
            if len(all_keys) < self.buckets.size and self.insert(all_keys):
                return

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's non-zero fingerprint and primary bucket index."""
        hashes = arrays.mix64(keys)
        fingerprints = np.maximum((hashes >> np.uint64(48)).astype(np.uint16), 1)
        return fingerprints, hashes.view(np.int64) & (len(self.buckets) - 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        hashes = arrays.mix64(fingerprints.astype(np.uint64)).view(np.int64)
        return (buckets ^ hashes) & (len(self.buckets) - 1)
