"""Sets of word shingles as sorted arrays of hashes, worked out with numpy.

Words are runs of bytes other than space and the five ASCII line and tab
characters, with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
IN_WORD = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept for later texts."""
    if len(_powers["up"]) < length:
        size = 1 << length.bit_length()
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[name] = np.multiply.accumulate(row)
    return _powers["up"], _powers["down"]


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words, or of the whole text when it has fewer."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").translate(LOWER), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    words = mixed((sums[ends] - sums[starts]) * down[starts])
    count = max(1, len(words) - length + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(min(length, len(words))):
        runs = mixed(runs + words[i : i + count])
    return np.unique(runs.view(np.int64))
