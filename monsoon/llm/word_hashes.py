"""Hashes of all words of a text at once."""

from __future__ import annotations

import re

import numpy as np

BASE = 0x100000001B3
# Longer texts are hashed in blocks of about so many bytes, so that a worker's tables stay small.
BLOCK_BYTES = 1 << 18
_SPACE = re.compile(rb"[ \t-\r]")
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``length`` of each; those for a block are kept."""
    if len(_powers[0]) >= length:
        return _powers
    made = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(max(length, BLOCK_BYTES + (1 << 12)), base, np.uint64)
        factors[0] = 1
        made.append(np.multiply.accumulate(factors))
    if length <= len(made[0]) <= 2 * BLOCK_BYTES:
        _powers[:] = made
    return made


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of UTF-8 text, in order; words are runs without white space."""
    blocks, start = [], 0
    while len(data) - start > BLOCK_BYTES and (cut := _SPACE.search(data, start + BLOCK_BYTES)):
        blocks.append(_block_hashes(data[start : cut.start()]))
        start = cut.start()
    return np.concatenate([*blocks, _block_hashes(data[start:])])


def _block_hashes(data: bytes) -> np.ndarray:
    """The hashes of the words in a block.

    Running sums of byte times power give the polynomial hash of any stretch as one difference.
    """
    line = np.frombuffer(b" " + data + b" ", np.uint8)
    inside = (line != 32) & ((line < 9) | (line > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _power_tables(len(line))
    sums = np.add.accumulate((line + np.uint64(1)) * powers[: len(line)])
    return mix((sums[ends - 1] - sums[starts - 1]) * inverse[starts] + (ends - starts).astype(np.uint64))
