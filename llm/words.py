"""Vectorised word hashing over Arrow string columns.

Words are runs of bytes of a given class.  UTF-8 bytes from 0x80 up belong to
non-ASCII characters, so a class that treats them all alike splits UTF-8 text
exactly where the same class of characters would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Digits, lower-case ASCII letters and every non-ASCII character.
ALPHANUMERIC = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Everything but ASCII white space.
NON_BLANK = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_BYTE_VALUES = np.random.default_rng(20240506).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = 1 << 20
#: Text to hash at once; hashing needs some sixty times the room, part of which a process keeps.
PIECE_BYTES = 1 << 19


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any subset of them is usable."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next call, which mostly needs as many."""
    if n >= len(_known_powers.get(base, ())):
        out = np.full((n // _STEP + 1) * _STEP, base % 2**64, dtype=np.uint64)
        out[0] = 1
        _known_powers[base] = np.multiply.accumulate(out)
    return _known_powers[base][:n]


def hash_words(
    data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, first_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several texts, ASCII letters lower-cased first.

    data holds the texts' UTF-8 bytes, offsets where each text begins and the
    last one ends.  Returns the word hashes in order and, per text, where its
    words begin (with the total at the end).  With first_bytes, only that many
    bytes of each word count, so that words with a common beginning are equal.
    """
    data = _LOWER[data[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]  # a text's first word never continues the text before
    starts = np.flatnonzero(begins)
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[cuts > 0]
    ends[cuts - 1] = inside[cuts - 1]
    stops = np.flatnonzero(ends) + 1
    if first_bytes:
        stops = np.minimum(stops, starts + first_bytes)

    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    inverse = _powers(_INVERSE, len(data))
    return mix((sums[stops] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as the empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def pieces(offsets: np.ndarray, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Split texts into runs [first, last) of about most_bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1)
        yield first, min(last, n)
        first = last


def hash_by_pieces(
    data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, most_bytes: int = PIECE_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """What hash_words returns, worked out for about most_bytes at a time."""
    words, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
    for a, b in pieces(offsets, most_bytes):
        hashes, firsts = hash_words(data, offsets[a : b + 1], word_bytes)
        words.append(hashes)
        counts.append(np.diff(firsts))
    return np.concatenate(words), np.cumsum(np.concatenate(counts))
