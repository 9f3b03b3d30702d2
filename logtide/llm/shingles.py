"""Hashes of word shingles of many texts at once, with numpy."""

from __future__ import annotations

import functools

import numpy as np

WORDS = 5
_SLICE = 1 << 22
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; equal inputs give equal outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _byte_values() -> np.ndarray:
    """A value per byte: 0 for what separates words (all ASCII but letters and digits), one value for both cases."""
    byte = np.arange(256, dtype=np.uint64)
    byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    word = (byte >= 128) | ((byte >= 97) & (byte <= 122)) | ((byte >= 48) & (byte <= 57))
    return np.where(word, mix(byte + _STEP), 0).astype(np.uint64)


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    base = int(_STEP)
    made = []
    for factor in (base, pow(base, -1, 1 << 64)):
        powers = np.full(_SLICE, np.uint64(factor))
        powers[0] = 1
        made.append(np.multiply.accumulate(powers))
    return made[0], made[1]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in an array of UTF-8 bytes."""
    values = _byte_values()[data]
    word = np.concatenate(([False], values != 0, [False]))
    edge = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edge[::2], edge[1::2]
    hashes = np.zeros(len(starts), np.uint64)
    power, inverse = _powers()
    first = 0
    while first < len(starts):  # in slices of whole words, so that memory stays bounded
        last = max(first + 1, np.searchsorted(ends, starts[first] + _SLICE - 1, "right"))
        low, high = starts[first], ends[last - 1]
        if high - low >= _SLICE:  # a single word longer than a slice
            hashes[first] = int.from_bytes(data[low:high].tobytes(), "little") % ((1 << 61) - 1)
        else:
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[low:high] * power[:high - low])))
            a, b = starts[first:last] - low, ends[first:last] - low
            hashes[first:last] = (sums[b] - sums[a]) * inverse[a]
        first = last
    return mix(hashes), starts


def text_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``text, shingle``: index of the text and hash of each run of five words, in order.

    Words are runs of letters and digits, in lower case where ASCII. A text of
    one to four words is a single shingle; one without words, or null, has none.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(parts), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    offsets = np.cumsum([0] + [len(p) + 1 for p in parts])
    words, starts = word_hashes(data)
    first = np.searchsorted(starts, offsets)  # the first word of each text
    counts = np.diff(first)
    padded = np.concatenate((words, np.zeros(WORDS, np.uint64)))
    total = np.zeros(len(words), np.uint64)
    left = np.repeat(first[1:], counts) - np.arange(len(words))  # words from here to the end of the text
    for k in range(WORDS):
        total += np.where(left > k, padded[k:k + len(words)], 0) * np.uint64(pow(int(_STEP), k + 1, 1 << 64))
    begins = np.repeat(first[:-1], counts) == np.arange(len(words))
    use = (left >= WORDS) | begins
    return np.repeat(np.arange(len(texts)), counts)[use], mix(total)[use]


def counted(text: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text, shingle, count`` of the different shingles of each text (hashes shortened to 40 bits)."""
    key = np.sort((text.astype(np.uint64) << np.uint64(40)) | (shingle >> np.uint64(24)))
    start = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
    counts = np.diff(np.append(start, len(key)))
    key = key[start]
    return (key >> np.uint64(40)).astype(np.int64), key & np.uint64((1 << 40) - 1), counts
