"""Word-shingle sets as arrays of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

#: Odd multipliers of the polynomial word hash and of the chain over a shingle's words.
WORD_BASE, CHAIN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_INVERSE = np.uint64(pow(int(WORD_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, np.uint64)
#: Which bytes separate words: ASCII white space, or any ASCII character but letters and digits.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str], separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more at the end).

    Words are runs of characters other than `separators`, with A-Z in lower case.
    """
    raw = [(text or "").encode("utf-8", "surrogatepass") + b" " for text in texts]
    data = _LOWER[np.frombuffer(b"".join(raw), np.uint8)]
    inside = ~separators[data]
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0))
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(data), WORD_BASE)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * np.cumprod(powers))])
    powers[:] = _INVERSE
    hashes = mix((sums[ends] - sums[starts]) * np.cumprod(powers)[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, np.cumsum([0, *map(len, raw)]))


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than `size` words, but not none, has its whole sequence as one shingle.
    """
    words, cuts = word_hashes(texts)
    count = max(len(words) - size + 1, 0)
    chained = np.full(count, np.uint64(size))
    for k in range(size):
        chained = mix(chained * CHAIN + words[k : k + count])
    found = []
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if end - start >= size:
            found.append(np.unique(chained[start : end - size + 1]))
        else:
            short = np.full(min(end - start, 1), np.uint64(end - start))
            for k in range(start, end):
                short = mix(short * CHAIN + words[k : k + 1])
            found.append(short)
    return found
