"""Static range asymmetric numeral system for token ids, over many interleaved lanes.

A frequency table, scaled to 2**20, is shared by all blocks of a segment. A block
deals its ids out to ``LANES`` coder states in turn. After every ``CHECKPOINT``
steps the states start anew, so that any such part can be decoded by itself, and
all parts of a block are decoded side by side.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 1024
CHECKPOINT = 256
BLOCK = 4 * LANES * CHECKPOINT

_SCALE = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of a segment and their shares of 2**20, each at least 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << (_SCALE - 1):
        raise ValueError(f"{len(symbols)} distinct ids are too many for one table")
    shares = np.maximum(1, counts * ((1 << _SCALE) - len(symbols)) // max(1, counts.sum()))
    if len(shares):
        shares[np.argmax(shares)] += (1 << _SCALE) - shares.sum()
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def encode_block(ids: np.ndarray, symbols: np.ndarray, shares: np.ndarray) -> dict:
    """One block: the states at its checkpoints, 32-bit words of all parts, their bounds, and a checksum of the ids."""
    number = np.searchsorted(symbols, ids)
    steps = -(-len(ids) // LANES)
    parts = -(-steps // CHECKPOINT)
    padded = np.zeros(parts * CHECKPOINT * LANES, np.int64)
    padded[: len(ids)] = number
    # Parts side by side: step, part, lane.
    numbers = padded.reshape(parts, CHECKPOINT, LANES).transpose(1, 0, 2)
    share = shares.astype(np.uint64)
    below = np.cumsum(share) - share
    state = np.full((parts, LANES), _LOW)
    words, owners = [], []
    for step in reversed(range(CHECKPOINT)):
        f, c = share[numbers[step]], below[numbers[step]]
        full = state >= f << np.uint64(63 - _SCALE)
        words.append((state[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        owners.append(np.count_nonzero(full, axis=1))
        state = np.where(full, state >> _WORD, state)
        quotient = state // f
        state = (quotient << np.uint64(_SCALE)) + (state - quotient * f) + c
    # Decoding reads the words of the first step first, part by part.
    owners = np.array(owners[::-1])
    part = np.concatenate([np.repeat(np.arange(parts), n) for n in owners])
    words = np.concatenate(words[::-1])[np.argsort(part, kind="stable")]
    return {"n": len(ids), "states": state.tobytes(), "bounds": owners.sum(axis=0).tolist(), "words": words.tobytes(), "crc32": zlib.crc32(ids.astype("<u4").tobytes())}


def decoding_table(shares: np.ndarray) -> np.ndarray:
    """The number of the symbol that owns each of the 2**20 slots."""
    return np.repeat(np.arange(len(shares), dtype=np.int32), shares)


def decode_block(block: dict, symbols: np.ndarray, shares: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The ids of a block; raises ValueError if they differ from its checksum."""
    words = np.frombuffer(block["words"], np.uint32).astype(np.uint64)
    state = np.frombuffer(block["states"], np.uint64).reshape(-1, LANES).copy()
    at = np.cumsum([0, *block["bounds"]])[:-1]
    share = shares.astype(np.uint64)
    below = np.cumsum(share) - share
    out = np.empty((CHECKPOINT, *state.shape), np.int32)
    for step in range(CHECKPOINT):
        slot = state & np.uint64((1 << _SCALE) - 1)
        number = slots[slot]
        state = share[number] * (state >> np.uint64(_SCALE)) + slot - below[number]
        low = state < _LOW
        taken = np.cumsum(low, axis=1)
        place = (at[:, None] + taken - 1)[low]
        state[low] = (state[low] << _WORD) | words[place]
        at = at + taken[:, -1]
        out[step] = number
    ids = symbols[out.transpose(1, 0, 2).reshape(-1)[: block["n"]]]
    if zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
        raise ValueError("a block of token ids is damaged: its checksum differs")
    return ids
