"""64-bit hashes of all words of a batch of texts, computed on whole byte arrays."""

from __future__ import annotations

import functools

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 0x100))  # A-Z to a-z
BASE = 0x9E3779B97F4A7C15
CHUNK = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE = mix(np.arange(1, 257, dtype=np.uint64))


@functools.lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE modulo 2**64 and of its inverse."""
    up, down = (np.full(size, base, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(texts: list[bytes], gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the first word's index for each text.

    Words are runs of bytes outside ``gap``, which must contain the line feed.  The index
    array has one more entry than there are texts: the number of words.
    """
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    inside = ~gap[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        until = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK)))
        low, high = starts[at], ends[until - 1]
        up, down = powers(max(CHUNK, 1 << int(high - low).bit_length()))
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE[data[low:high]] * up[:high - low], out=total[1:])
        first = starts[at:until] - low
        hashes[at:until] = (total[ends[at:until] - low] - total[first]) * down[first]
        at = until
    offsets = np.cumsum([1, *[len(t) + 1 for t in texts]])
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts: list[bytes], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text, and where each text begins.

    A text with fewer than ``width`` words has its whole sequence as one shingle; one without
    words has none.
    """
    words, first = word_hashes(texts)
    number = np.diff(first)
    text = np.repeat(np.arange(len(texts)), number)
    left = np.repeat(first[1:], number) - np.arange(len(words))  # words from here to the text's end
    grams, value = words.copy(), words
    for step in range(1, width):
        value = np.append(value[1:], np.uint64(0))
        grams = np.where(left > step, grams * np.uint64(BASE) + value, grams)
    whole = (left >= width) | (left == np.repeat(number, number))
    grams, text = mix(grams + np.minimum(left, width).astype(np.uint64))[whole], text[whole]
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(texts) + 1))
