"""Minimal perfect hashing using hash-and-displace, based on Belazzougui et al. (2009).

Keys are rows of unsigned 64-bit words. They are hashed into small buckets, and each bucket stores
one *pilot* value that maps its keys to free slots. Looking up a key's slot reads only that pilot.
"""

import numpy as np

from caseledger.llm.batches import lengths_to_offsets
from caseledger.llm.words import GOLDEN_GAMMA, mix64

PILOT_DTYPE = np.dtype("<i4")

_GROUP_SEED = 0
_FINGERPRINT_SEED = 1
_FIRST_SLOT_SEED = 2


def pilot_count(key_count: int) -> int:
    """Return the number of pilots for a key set: about one for every two keys."""
    return key_count // 2 + 1


def pilot_indices(keys: np.ndarray, key_count: int) -> np.ndarray:
    """Return the index of each key's pilot."""
    return _reduce_to_range(_hash(keys, _GROUP_SEED), pilot_count(key_count))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return hashes that distinguish a stored key from absent keys mapping to the same slot."""
    return _hash(keys, _FINGERPRINT_SEED)


def slots(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's slot in ``[0, key_count)``. A negative pilot encodes the slot directly."""
    hashed = _reduce_to_range(
        _hash(keys, _FIRST_SLOT_SEED + np.maximum(pilots, 0)), key_count
    )
    return np.where(pilots < 0, -1 - pilots, hashed)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct keys to slots 0 to ``len(keys) - 1`` without collisions."""
    key_count = len(keys)
    if len(np.unique(keys, axis=0)) < key_count:
        raise ValueError("keys must be distinct")
    bucket_ids = pilot_indices(keys, key_count)
    bucket_sizes = np.bincount(bucket_ids, minlength=pilot_count(key_count))
    sorted_keys = keys[np.argsort(bucket_ids)]
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(key_count, bool)
    # Place large buckets first, while most slots are free. Equal-sized buckets are tried together.
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        while len(pending):
            key_indices = (bucket_offsets[pending, None] + np.arange(size)).ravel()
            candidate_slots = slots(
                sorted_keys[key_indices], np.repeat(pilots[pending], size), key_count
            )
            is_first_occurrence = np.zeros(len(candidate_slots), bool)
            is_first_occurrence[np.unique(candidate_slots, return_index=True)[1]] = True
            is_placed = (
                (is_first_occurrence & ~occupied[candidate_slots])
                .reshape(-1, size)
                .all(axis=1)
            )
            occupied[candidate_slots.reshape(-1, size)[is_placed]] = True
            pending = pending[~is_placed]
            pilots[pending] += 1
    pilots[bucket_sizes == 1] = -1 - np.flatnonzero(~occupied)
    return pilots


def _hash(keys: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    state = (
        np.broadcast_to(seeds, len(keys)).astype(np.uint64) + np.uint64(1)
    ) * GOLDEN_GAMMA
    for word in keys.T:
        state = mix64(state ^ word)
    return state


def _reduce_to_range(hashes: np.ndarray, limit: int) -> np.ndarray:
    return (hashes % np.uint64(limit)).astype(np.int64)
