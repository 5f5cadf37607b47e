"""Deep-shallow sorting of text suffixes, on whole arrays at a time."""

from __future__ import annotations

import numpy as np


def _eight_bytes(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as one number that sorts like them."""
    return np.ndarray((len(text) - 7,), ">u8", text, strides=(1,))[at].astype(np.uint64)


def _changes(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], keys[1:] != keys[:-1]])


def _shared_length(text: np.ndarray, a: np.ndarray, b: np.ndarray, known: int, depth: int) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common, given that ``known`` are; ``depth`` at most."""
    length, live = np.full(len(a), depth), np.arange(len(a))
    for d in range(known, depth, 8):
        differ = _eight_bytes(text, a[live] + d) ^ _eight_bytes(text, b[live] + d)
        ends = differ != 0
        equal = sum((differ[ends] < np.uint64(1 << bits)).astype(int) for bits in range(8, 64, 8))
        length[live[ends]] = np.minimum(d + equal, depth)
        live = live[~ends]
    return length


def deep_shallow_sort(text: np.ndarray, starts: np.ndarray, depth: int, shallow: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of ``text`` at ``starts`` by their first ``depth`` bytes.

    Returns the order, and for each place in it whether that suffix differs from the one
    before. ``text`` must go on for ``depth`` + 8 bytes after the last start.

    Up to ``shallow`` bytes this is multikey quicksort with several bytes as one key: only
    suffixes that are still equal go on to the next key. The groups left have long common
    prefixes, and each is ordered by a blind trie: its members are compared with one
    member only, and the length shared with it and the next byte name the branch on which
    each stands. Members on one branch form a smaller trie.
    """
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    keys = _eight_bytes(text, starts)
    order = np.argsort(keys)
    fresh = _changes(keys[order])
    settled = np.zeros(len(starts), bool)

    def regroup(members: np.ndarray, keys: np.ndarray) -> np.ndarray:
        by = np.argsort(keys)
        order[members] = order[members][by]
        fresh[members] = _changes(keys[by])
        return by

    def unsettled() -> tuple[np.ndarray, np.ndarray]:
        """Places in groups of two or more, and the number of each one's group."""
        members = np.flatnonzero(~(fresh & np.append(fresh[1:], True)) & ~settled)
        return members, np.cumsum(fresh[members]).astype(np.uint64) << np.uint64(32)

    for known in range(8, shallow, 4):
        members, group = unsettled()
        regroup(members, group | (_eight_bytes(text, starts[order[members]] + known) >> np.uint64(32))) if len(members) else None
    while True:
        members, group = unsettled()
        if not len(members):
            return order, fresh
        own = starts[order[members]]
        chosen = own[np.maximum.accumulate(np.where(fresh[members], np.arange(len(members)), 0))]
        shared = _shared_length(text, own, chosen, shallow, depth)
        equal = shared == depth
        byte, other = text[own + shared], text[chosen + shared]
        # Before the chosen suffix, a longer shared prefix stands later; after it, earlier.
        branch = np.where(equal, depth, np.where(byte < other, shared, 2 * depth - shared)).astype(np.uint64)
        by = regroup(members, group | (branch << np.uint64(8)) | np.where(equal, 0, byte).astype(np.uint64))
        settled[members] = equal[by]
