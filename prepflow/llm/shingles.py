"""Word shingles of a text as 64-bit hashes, computed with numpy.

A text's words are its white-space separated, lower-cased pieces; a shingle is
``width`` consecutive words. Hashes depend on the words alone, so every
process and every run gives the same ones.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5

# Words hashed at once: bounds the memory that one very long text needs.
_BLOCK = 200_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE[32] = 0
_POWER = _powers(0xD6E8FEB86659FD93, 64)


def _word_hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode("utf-8", "surrogatepass"), np.uint8)
    starts = np.concatenate(([0], np.flatnonzero(data == 32) + 1))
    lengths = np.diff(starts, append=len(data) + 1)
    longest = int(lengths.max())
    power = _POWER if longest <= len(_POWER) else _powers(int(_POWER[0]), longest)
    place = np.arange(len(data)) - np.repeat(starts, lengths)[: len(data)]
    return mix(np.add.reduceat(_BYTE[data] * power[place], starts))


def shingle_hashes(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Distinct shingle hashes of ``text``, ascending.

    A text of one to ``width`` words is a single shingle; a null or blank text
    has none.
    """
    words = text.lower().split() if text else []
    found = []
    for at in range(0, max(1, len(words) - width + 1), _BLOCK):
        part = words[at: at + _BLOCK + width - 1]
        if not part:
            return np.empty(0, np.uint64)
        one = _word_hashes(part)
        take = min(width, len(one))
        total = np.zeros(len(one) - take + 1, np.uint64)
        for place in range(take):
            total += one[place: place + len(total)] * _POWER[place + 1]
        found.append(mix(total))
    return np.unique(np.concatenate(found))
