"""Hashes of the word shingles of many texts at once.

A word's hash is a polynomial of its bytes, taken from running sums over the whole
buffer, so a few array operations hash every word of every text in it.
"""

from __future__ import annotations

import functools

import numpy as np

WIDTH = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(20240607)
_LETTERS = _RANDOM.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z count as a-z
_PLACES = _RANDOM.integers(1, 2**63, WIDTH, np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers up to n and their inverses modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    return tuple(np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(n, x))]) for x in (_BASE, inverse))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """For each text, its distinct shingles of five words as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, A-Z read as a-z. A text with
    fewer words is one shingle, one without words has none.
    """
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    buffer = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", np.uint8)
    powers, inverses = _powers(1 << int(len(buffer)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[buffer] * powers[:len(buffer)])])
    edges = np.flatnonzero(np.diff(_SPACE[buffer])) + 1
    starts, ends = edges[::2], edges[1::2]
    words = mix((sums[ends] - sums[starts]) * inverses[starts])
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(x) + 1 for x in encoded)]))
    runs = len(words) - WIDTH + 1
    shingles = mix(sum(words[j:runs + j] * _PLACES[j] for j in range(WIDTH))) if runs > 0 else words[:0]
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= WIDTH:
            out.append(np.unique(shingles[a:b - WIDTH + 1]))
        elif b > a:
            out.append(mix(np.sum(words[a:b] * _PLACES[:b - a], keepdims=True) + np.uint64(b - a)))
        else:
            out.append(words[:0])
    return out
