"""64-bit codes for the words of whole texts, computed on Arrow buffers with NumPy.

Words are maximal runs of anything but ASCII white space. Equal words have
equal codes; different ones share a code with a probability of about 2^-57.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LETTER = np.where(_SPACE, 0, np.arange(1, 257)).astype(np.uint64)
#: Bytes hashed at once: temporary arrays stay near 30 times that.
_CHUNK = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The code of a sequence from the codes of its two parts."""
    x = left * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x += right
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _chunk_codes(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    letter = ~_SPACE[data]
    first = letter.copy()
    first[1:] &= _SPACE[data[:-1]]
    first[begins] = letter[begins]
    places = np.flatnonzero(first)
    if not len(places):
        return np.zeros(0, np.uint64), places
    low = places[0]
    sizes = np.diff(places, append=len(data))  # with the white space after each word, which counts as 0
    factors = mixed(np.arange(1, int(sizes.max()) + 1, dtype=np.uint64)) | np.uint64(1)
    within = np.arange(low, len(data), dtype=np.int32)
    within -= np.repeat(places.astype(np.int32), sizes)
    letters = _LETTER[data[low:]]
    letters *= factors[within]
    return mixed(np.add.reduceat(letters, places - low)), places


def codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all words of ``texts`` (no nulls), text after text, and the number of words in each text."""
    texts = texts.cast(pa.large_binary())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    begins = np.unique(ends[:-1][ends[:-1] < len(data)])
    found, places, low = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while low < len(data):
        high = min(low + _CHUNK, len(data))
        while high < len(data) and not _SPACE[data[high]]:  # never cut inside a word
            space = np.flatnonzero(_SPACE[data[high : high + 4096]])
            high = min(len(data), high + (int(space[0]) if len(space) else 4096))
        k = slice(*np.searchsorted(begins, [low, high]))
        chunk, at = _chunk_codes(data[low:high], begins[k] - low)
        found.append(chunk)
        places.append(at + low)
        low = high
    return np.concatenate(found), np.diff(np.searchsorted(np.concatenate(places), ends))


def sequence_codes(words: np.ndarray, length: int) -> np.ndarray:
    """The code of every ``length`` consecutive words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    found, covered, block, size = None, 0, words, 1
    while size <= length:
        if length & size:
            n = len(words) - covered - size + 1
            found = block[:n] if found is None else joined(found[:n], block[covered : covered + n])
            covered += size
        if 2 * size <= length:
            block = joined(block[:-size], block[size:])
        size *= 2
    return found


def sequence_codes_at(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A code of the ``length`` words from each of the places ``at``, for few places."""
    found = words[at]
    for k in range(1, length):
        found = joined(found, words[at + k])
    return found


def slices(texts: pa.Array, most_bytes: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Bounds (first row, number of rows) of parts with about ``most_bytes`` of text, whole texts each."""
    sizes = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(texts):
        before = sizes[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield low, high - low
        low = high
