"""Sort text positions by the bytes that follow: deep-shallow sorting of equally deep suffixes."""

from __future__ import annotations

import numpy as np

#: Bytes ordered by multikey quicksort before blind tries take over.
SHALLOW = 24


def byte_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number that compares like them (no copy)."""
    return np.ndarray((max(0, len(data) - 7),), ">u8", data, strides=(1,))


def _groups(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group of each element, and the elements in groups of two or more; ``new`` marks first ones."""
    group = np.cumsum(new) - 1
    return group, np.flatnonzero(np.bincount(group)[group] > 1)


def sorted_windows(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the windows of ``depth`` bytes (32 to 64) that begin at ``starts``.

    Returns the order (indices into ``starts``; equal windows keep theirs) and a
    mark for each place of the order: True if its window differs from the one
    before.

    Shallow phase: multikey quicksort with eight bytes as a character; only groups
    that are equal so far are sorted by the next eight. Deep phase: every remaining
    group becomes a blind trie along its first window. A window is compared with
    that one only to find the byte where it leaves the path; windows that leave at
    the same byte with the same value form a subtree, ordered in the next turn.
    """
    words = byte_words(data)
    order = np.argsort(words[starts], kind="stable")
    new = np.ones(len(starts), bool)
    first = words[starts[order]]
    new[1:] = first[1:] != first[:-1]
    for at in range(8, SHALLOW, 8):
        group, tied = _groups(new)
        key = words[starts[order[tied]] + at].astype(np.uint64)
        again = np.lexsort((key, group[tied]))
        order[tied], key = order[tied[again]], key[again]
        new[tied[1:]] |= key[1:] != key[:-1]

    group, tied = _groups(new)
    group = group[tied]
    tails = (*range(SHALLOW, depth - 7, 8), depth - 8)
    while len(tied):
        begin = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        size = np.diff(np.append(begin, len(tied)))
        own = starts[order[tied]]
        path = np.repeat(own[begin], size)
        common = np.full(len(tied), depth)
        for at in reversed(tails):
            differ = words[own + at].astype(np.uint64) ^ words[path + at].astype(np.uint64)
            some = differ != 0
            differ = differ[some]
            top = np.frexp((differ & ~(differ >> np.uint64(1))).astype(np.float64))[1]  # cleared next bit: no rounding up
            common[some] = at + (64 - top) // 8
        leaves = common < depth
        place = np.minimum(common, depth - 1)
        value = data[own + place]
        side = np.where(leaves, np.sign(value.astype(np.int16) - data[path + place]), 0)
        turn = side * (depth + 1 - common)
        again = np.lexsort((np.where(leaves, value, 0), turn, group))
        order[tied] = order[tied[again]]
        turn, value, leaves, group = turn[again], value[again], leaves[again], group[again]
        fresh = np.ones(len(tied), bool)
        fresh[1:] = (group[1:] != group[:-1]) | (turn[1:] != turn[:-1]) | (leaves[1:] & (value[1:] != value[:-1]))
        new[tied] = fresh
        subtree, several = _groups(fresh)
        several = several[leaves[several]]
        tied, group = tied[several], subtree[several]
    return order, new
