"""Hashes of words and word sequences for many texts at once, in NumPy."""

from __future__ import annotations

import numpy as np

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LETTER = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
MIX = np.uint64(0xD6E8FEB86659FD93)

CHUNK_BYTES = 2_000_000

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """BASE and its inverse, modulo 2**64, to the powers 0 to n."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, INVERSE)):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    inside = ~SPACE[data]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = change[::2], change[1::2]
    powers, inverses = _power_tables(len(data))
    sums = np.cumsum(np.where(inside, LETTER[data], np.uint64(0)) * powers[:len(data)])
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * inverses[starts])
    offsets = 1 + np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.searchsorted(starts, offsets)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, cuts): the words of text i have ``hashes[cuts[i]:cuts[i + 1]]``.

    Words are what ``bytes.split()`` gives. A word's hash is a polynomial of its
    bytes, taken from running sums over many texts, so no step loops over words.
    Texts are handled a few megabytes at a time.
    """
    hashes, cuts, total = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)], 0
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            found, ends = _word_hashes(texts[start:i + 1])
            hashes.append(found)
            cuts.append(ends + total)
            total += len(found)
            start, size = i + 1, 0
    return np.concatenate(hashes), np.concatenate(cuts)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words, across text boundaries too."""
    n = max(0, len(hashes) - length + 1)
    total = np.full(n, length, np.uint64)
    for k in range(length):
        total = mix(total ^ hashes[k:k + n])
    return total


def room_after(cuts: np.ndarray) -> np.ndarray:
    """For each word, how many words its text still has from there on."""
    return np.repeat(cuts[1:], np.diff(cuts)) - np.arange(cuts[-1])
