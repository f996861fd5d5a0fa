"""Words and word shingles of a text as 64-bit hashes, computed with numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Hashes depend only on the words, so they
agree between processes and machines.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BLOCK = 1 << 16  # bytes hashed at a time; a longer word is taken whole
_BASE = 0x9E3779B97F4A7C15 | 3


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_WEIGHT = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _grow_powers(n: int) -> None:
    """Powers of the hash base and of its inverse modulo 2**64, up to n."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + 1, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)


def _block_hashes(data: np.ndarray) -> np.ndarray:
    edge = np.flatnonzero(np.diff(~SPACE[data], prepend=False, append=False))
    start, end = edge[::2], edge[1::2]
    _grow_powers(max(len(data), BLOCK))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _powers[0][: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * _powers[1][start])


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """One hash per word of the whole text, in order."""
    data = np.frombuffer(text, dtype=np.uint8)
    if lower:
        data = LOWER[data]
    if len(data) <= BLOCK:
        return _block_hashes(data)
    out, at = [], 0
    while at < len(data):
        end = at + BLOCK
        while end < len(data) and not SPACE[data[end]]:  # never cut a word
            ahead = np.flatnonzero(SPACE[data[end : end + BLOCK]])
            end += int(ahead[0]) if len(ahead) else BLOCK
        out.append(_block_hashes(data[at:end]))
        at = end
    return np.concatenate(out)


def shingles(words: np.ndarray, width: int = 5) -> np.ndarray:
    """A hash per window of ``width`` words; fewer words make one shingle."""
    if not len(words):
        return words
    size = min(width, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total += words[k : k + n] * _WEIGHT[k]
    return mix(total)


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """The sorted distinct shingles of a text with letters A-Z lowered."""
    found = np.sort(shingles(word_hashes(text or b"", lower=True), width))
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found
