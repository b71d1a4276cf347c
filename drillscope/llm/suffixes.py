"""Suffix sorting in numpy by the deep-shallow scheme."""

from __future__ import annotations

import numpy as np

#: Bytes after which multikey quicksort hands its ties to the blind tries.
SHALLOW = 16


def _characters(text: np.ndarray, width: int) -> np.ndarray:
    """At every position the next ``width`` bytes as one big-endian number; zeros follow the text."""
    at_all = np.ndarray(len(text) + 1, f">u{width}", np.concatenate([text, np.zeros(width, np.uint8)]), strides=(1,))
    return at_all.astype(f"u{width}")  # aligned and in the machine's own byte order, as they are read many times


class _Order:
    """Sorted places of suffixes; ``live`` are those that still tie with another, in groups of ties.

    ``depth`` is the number of bytes that the members of a group are known to share.
    """

    def __init__(self, n: int):
        self.order, self.group = np.arange(n), np.zeros(n, np.int64)
        self.live, self.ties, self.place, self.depth = self.order.copy(), self.group.copy(), self.order.copy(), self.group.copy()

    def partition(self, keys: np.ndarray, at: np.ndarray | int) -> None:
        """Sort every group of ties by the 32-bit keys that stand ``at`` bytes in and go on with the ties that are left."""
        joint = (self.ties.astype(np.uint64) << np.uint64(32)) | keys.astype(np.uint64)
        by = np.argsort(joint)
        joint, live = joint[by], self.live[by]
        new = np.concatenate([[True], joint[1:] != joint[:-1]])
        ties = np.cumsum(new) - 1
        self.order[self.place] = live
        self.group[self.place] = self.place[new][ties]
        tied = ~(new & np.append(new[1:], True))
        self.depth = np.broadcast_to(at + 4, len(tied))[tied]  # the same throughout a group, which keeps its places
        self.live, self.ties, self.place = live[tied], ties[tied], self.place[tied]

    def close(self, done: np.ndarray) -> None:
        self.live, self.ties, self.place, self.depth = (x[~done] for x in (self.live, self.ties, self.place, self.depth))


def deep_shallow_sort(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``text`` at ``starts`` by their first ``length`` bytes.

    Returns the order (indexes into ``starts``) and, along it, a number that only
    suffixes equal in all ``length`` bytes share. Every suffix must have that many
    bytes, and ``length`` must be ``SHALLOW`` at least.

    Shallow part: multikey quicksort. All groups of ties are partitioned at once
    by their next character, here four bytes, down to ``SHALLOW`` bytes. Deep
    part: the groups left have long common prefixes. Each is a node of a blind
    trie: comparing its members with one of them gives the first character at
    which any differs, what lies before is skipped, and the node branches there.
    A node is compared only from where its parent branched.
    """
    sort = _Order(len(starts))
    if not len(starts):
        return sort.order, sort.group
    four, eight = _characters(text, 4), _characters(text, 8)
    for depth in range(0, SHALLOW, 4):
        if len(sort.live):
            sort.partition(four[starts[sort.live] + depth], depth)
    while len(sort.live):
        heads = np.flatnonzero(np.concatenate([[True], sort.ties[1:] != sort.ties[:-1]]))
        sizes = np.diff(np.append(heads, len(sort.live)))
        own, leader = starts[sort.live], starts[np.repeat(sort.live[heads], sizes)]
        common = np.full(len(own), length)
        equal = np.flatnonzero(own != leader)
        at = np.minimum(sort.depth[equal], length - 8)
        while len(equal):
            differ = eight[own[equal] + at] ^ eight[leader[equal] + at]
            split = differ != 0
            common[equal[split]] = np.where(differ[split] >> np.uint64(32), at[split], at[split] + 4)
            on = ~split & (at < length - 8)
            equal, at = equal[on], np.minimum(at[on] + 8, length - 8)
        branch = np.repeat(np.minimum.reduceat(common, heads), sizes)
        sort.close(branch == length)
        if len(sort.live):
            at = branch[branch < length]
            sort.partition(four[starts[sort.live] + at], at)
    return sort.order, sort.group
