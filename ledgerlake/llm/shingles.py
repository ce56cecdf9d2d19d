"""Word shingle sets of texts and their slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerlake.llm.arrays import BLANKS, STEP, fold_case, mix, text_blocks, window_hashes, word_hashes, word_spans


def shingle_sets(column: pa.Array, width: int, block_bytes: int = 4_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text, sorted, joined for a block of texts, with the sets' edges.

    Words are lower-cased in A-Z. A text with fewer than ``width`` words has its whole word sequence as its one shingle.
    """
    for first, data, offsets in text_blocks(column, block_bytes):
        data = fold_case(data)
        starts, ends, before = word_spans(data, offsets, BLANKS)
        words, counts = word_hashes(data, starts, ends), np.diff(before)
        hashes = window_hashes(words, width)
        row = np.searchsorted(before, np.arange(len(hashes)), side="right") - 1
        whole = np.arange(len(hashes)) + width <= before[row + 1]
        row, hashes = row[whole], hashes[whole]
        for size in range(1, width):
            short = np.flatnonzero(counts == size)
            if len(short):
                row = np.concatenate((row, short))
                hashes = np.concatenate((hashes, mix(window_hashes(words, size)[before[short]] + np.uint64(size))))
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
        yield first, hashes[new], np.searchsorted(row[new], np.arange(len(before)))


def sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of each run of values; 0 for an empty run."""
    upto = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)))
    return upto[edges[1:]] - upto[edges[:-1]]
