"""A HAT-trie (Askitis and Sinha, 2007) that counts n-grams of word ids in sorted batches.

Each key packs up to ``DEPTH`` ids, the first in the most significant bits. Ids start at 1; 0 is padding.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from ratecast.llm.words import mix64

DEPTH, ID_BITS = 3, 21
ID_LIMIT = 1 << ID_BITS

Entries = tuple[np.ndarray, np.ndarray]


def encode_word_ids(ids: np.ndarray, depth: int) -> np.ndarray:
    """Shift word ids into the key's bit field for ``depth``."""
    return ids.astype(np.uint64) << ID_BITS * (DEPTH - 1 - depth)


def decode_word_ids(keys: np.ndarray, depth: int) -> np.ndarray:
    """Extract the word id at ``depth`` from each key."""
    return ((keys >> ID_BITS * (DEPTH - 1 - depth)) & (ID_LIMIT - 1)).astype(np.int64)


def _concat_entries(batches: Iterable[Entries]) -> Entries:
    keys, counts = zip(*batches)
    return np.concatenate(keys), np.concatenate(counts)


class Container:
    """A linear-probing hash table for up to ``capacity`` keys, small enough to fit in the CPU cache."""

    def __init__(self, capacity: int) -> None:
        self.room, self.slots = capacity, 2 * capacity
        self.keys, self.counts = np.zeros(self.slots, np.uint64), np.zeros(
            self.slots, np.int64
        )

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts for distinct keys. Probing is vectorised: on a collision, one key gets the slot and the rest retry."""
        slots = (mix64(keys) % self.slots).astype(np.int64)
        while len(keys):
            is_empty = self.keys[slots] == 0
            self.keys[slots[is_empty]] = keys[is_empty]
            is_match = self.keys[slots] == keys
            self.counts[slots[is_match]] += counts[is_match]
            self.room -= np.count_nonzero(is_empty & is_match)
            keys = keys[~is_match]
            counts = counts[~is_match]
            slots = (slots[~is_match] + 1) % self.slots

    def entries(self) -> Entries:
        """Return all keys and their counts in arbitrary order."""
        occupied_slots = np.flatnonzero(self.keys)
        return self.keys[occupied_slots], self.counts[occupied_slots]


class HatTrie:
    """A trie node that range-partitions keys among its children by the word id at ``depth``.

    Each child starts as a container and bursts (splits) into two ranges on overflow. A word whose keys
    exceed half a container's capacity gets its own node, which branches on the next word.
    """

    def __init__(self, capacity: int, depth: int = 0) -> None:
        self.capacity, self.depth = capacity, depth
        self.borders = [0, ID_LIMIT]
        self.children: list[Container | HatTrie] = [Container(capacity)]

    @property
    def slots(self) -> int:
        """Total number of container slots in this subtree. Each slot takes 16 bytes."""
        return sum(child.slots for child in self.children)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts for ``keys``, which must be distinct and sorted."""
        offsets = np.searchsorted(decode_word_ids(keys, self.depth), self.borders)
        # Iterate in reverse because a burst shifts the indices of later children.
        for child_idx in np.flatnonzero(np.diff(offsets))[::-1]:
            key_slice = slice(offsets[child_idx], offsets[child_idx + 1])
            child = self.children[child_idx]
            if isinstance(child, Container) and len(keys[key_slice]) > child.room:
                self._burst(
                    child_idx,
                    *_concat_entries(
                        [child.entries(), (keys[key_slice], counts[key_slice])]
                    ),
                )
            else:
                child.add(keys[key_slice], counts[key_slice])

    def entries(self) -> Entries:
        """Return all keys in this subtree and their counts in arbitrary order."""
        return _concat_entries(child.entries() for child in self.children)

    def _burst(self, child_idx: int, keys: np.ndarray, counts: np.ndarray) -> None:
        sort_order = np.argsort(keys)
        keys, group_starts = np.unique(keys[sort_order], return_index=True)
        word_ids = decode_word_ids(keys, self.depth)
        median_id = int(word_ids[len(word_ids) // 2])
        partitions = {
            start: Container(self.capacity)
            for start in (self.borders[child_idx], median_id)
        }
        if 2 * np.count_nonzero(word_ids == median_id) > self.capacity:
            partitions |= {
                median_id: HatTrie(self.capacity, self.depth + 1),
                median_id + 1: Container(self.capacity),
            }
            partitions.pop(self.borders[child_idx + 1], None)
        (
            self.borders[child_idx : child_idx + 1],
            self.children[child_idx : child_idx + 1],
        ) = (partitions.keys(), partitions.values())
        self.add(keys, np.add.reduceat(counts[sort_order], group_starts))
