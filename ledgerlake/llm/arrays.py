"""Text columns as byte arrays: word boundaries, word hashes and sliding windows.

Everything here works on one Arrow batch inside a task. Texts are handled in
blocks of a few megabytes, so the temporary arrays stay small however large a
batch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: An odd multiplier that tells places in a sequence apart.
STEP = np.uint64(0x9E3779B97F4A7C15)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the bytes in the inclusive ``ranges``."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Space and the five control characters from tab to carriage return.
BLANKS = byte_class((0x20, 0x20), (0x09, 0x0D))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case the ASCII letters of UTF-8 bytes; other bytes stay."""
    return _LOWER[data]


def text_blocks(column: pa.Array, block_bytes: int = 2_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``block_bytes``.

    Yields the index of the run's first row, its UTF-8 bytes joined, and the
    offsets of its texts in them. NULL is read as the empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text.

    A word is a maximal run of bytes outside ``separator`` within one text.
    The third array has one entry more than there are texts.
    """
    size = len(data)
    inside = ~separator[data]
    joined = np.zeros(size + 1, dtype=bool)  # the byte here continues the word of the byte before
    joined[1:size] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:size])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, taken eight at a time."""
    lengths = ends - starts
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(data) + 1,), (1,))
    masks = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)
    hashes = mix((eights[starts] & masks[np.minimum(lengths, 8)]) + STEP * (lengths.astype(np.uint64) + np.uint64(1)))
    rest, done = np.flatnonzero(lengths > 8), 8
    while len(rest):
        part = eights[starts[rest] + done] & masks[np.minimum(lengths[rest] - done, 8)]
        hashes[rest] = mix(hashes[rest] * STEP + part)
        done += 8
        rest = rest[lengths[rest] > done]
    return hashes


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(STEP), exponent, 2**64))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values; one entry per start that fits."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    total, done, size, doubled = np.zeros(len(values) - width + 1, np.uint64), 0, 1, values
    while size <= width:  # hashes of 1, 2, 4, ... values; those in width's binary form are joined
        if width & size:
            total += doubled[done:done + len(total)] * _power(done)
            done += size
        doubled = doubled[:max(0, len(doubled) - size)] + doubled[size:] * _power(size)
        size *= 2
    return mix(total)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values
