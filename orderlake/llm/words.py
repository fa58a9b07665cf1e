"""Words of a column of texts, hashed without creating a Python string per word.

Inside a task an Arrow string column is one byte buffer with offsets, so
words are found and hashed for a whole batch of texts with a few numpy
passes.  A word is a run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  Both rules touch only
single-byte characters, so they are safe on UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The same words as a regular expression of Spark SQL, for JVM-side operators.
SPACE_CLASS = r"[\x20\x09-\x0D]"

#: Larger columns are worked on in halves, to bound the intermediate arrays.
_BYTES_AT_ONCE = 1 << 22

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_C1 = np.uint64(0xFF51AFD7ED558CCD)
_C2 = np.uint64(0xC4CEB9FE1A85EC53)
_S29, _S32 = np.uint64(29), np.uint64(32)
#: Marks a missing word of a text shorter than one n-gram.
_ABSENT = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> _S32)) * _C1
    h = (h ^ (h >> _S29)) * _C2
    return h ^ (h >> _S32)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets where each starts; null texts are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64, count=column.offset + len(column) + 1)[column.offset:]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of all texts, and the word offsets of each text."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    if len(data) > _BYTES_AT_ONCE and len(column) > 1:
        half = len(column) // 2
        first, first_offsets = hashed_words(column.slice(0, half))
        second, second_offsets = hashed_words(column.slice(half))
        return np.concatenate([first, second]), np.concatenate([first_offsets, second_offsets[1:] + len(first)])
    space = _IS_SPACE[data]
    edge = np.ones(len(data) + 1, dtype=bool)  # edge[i]: a word can't run from byte i-1 into byte i
    edge[1:-1] = space[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~space)
    edge[1:-1] = space[1:]
    edge[offsets] = True
    ends = np.flatnonzero(edge[1:] & ~space) + 1
    return _hash_spans(_LOWER[data], starts, ends), np.searchsorted(starts, offsets)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans eight bytes at a time; all spans advance together."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    length = ends - starts
    out = mix(length.astype(np.uint64) + _C2)
    active, at = np.arange(len(starts)), starts
    while len(active):
        left = ends[active] - at
        unused = (8 - np.minimum(left, 8)).astype(np.uint64) * np.uint64(8)
        lane = lanes[at] << unused
        out[active] = mix(out[active] * _C1 + lane)
        more = left > 8
        active, at = active[more], at[more] + 8
    return out


def ngram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct word n-gram hashes of each text.

    A text with fewer than ``n`` words has its whole word sequence as its
    only n-gram; a text without words has an empty set.
    """
    hashes, offsets = hashed_words(column)
    padded = np.concatenate([hashes, np.full(n, _ABSENT)])
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        grams = mix(grams * _C1 + padded[k:k + len(hashes)])
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= n:
            own = np.sort(grams[start:end - n + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif end > start:
            gram = np.zeros(1, np.uint64)
            for h in [*hashes[start:end], *[_ABSENT] * (n - end + start)]:
                gram = mix(gram * _C1 + h)
            yield gram
        else:
            yield grams[:0]
