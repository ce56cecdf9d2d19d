"""Benchmark passages in training documents, found through a positional inverted index.

The index is cut by document: each of its rows holds the postings of one block of
whole documents, so it is built without a shuffle and searched where it lies. A
window of consecutive benchmark words is looked up from its rarest word: that
word's positions, shifted by its place in the window, are intersected with the
shifted positions of the other words, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm.arrays import byte_class, fold_case, text_blocks, word_hashes, word_spans
from ledgerlake.llm.storage import stored, without_ids

#: ASCII bytes that are neither digits nor letters.
NOT_WORD = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
INDEX = ("doc_ids array<bigint>, first_words array<int>, terms array<bigint>, "
         "term_ends array<int>, places array<int>")
FOUND = ("doc_id bigint, n_words bigint, n_hit bigint, items array<bigint>, near_items array<bigint>")


def folded_words(column: pa.Array, block_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the lower-cased words of each block of texts, and the number of words before each text."""
    for first, data, offsets in text_blocks(column, block_bytes):
        data = fold_case(data)
        starts, ends, before = word_spans(data, offsets, NOT_WORD)
        yield first, word_hashes(data, starts, ends).view(np.int64), before


class Windows:
    """All windows of consecutive words of a set of items, as arrays of term hashes."""

    def __init__(self, item_ids: list[int], texts: list[str | None], width: int) -> None:
        rows, sizes, owners = [], [], []
        for first, words, before in folded_words(pa.array(texts, pa.string()), 1 << 22):
            for k in range(len(before) - 1):
                own = words[before[k]:before[k + 1]]
                size = min(width, len(own))
                for at in range(len(own) - size + 1 if size else 0):
                    rows.append(np.pad(own[at:at + size], (0, width - size)))
                    sizes.append(size)
                    owners.append(item_ids[first + k])
        self.width = width
        self.vocabulary, codes = np.unique(np.array(rows, dtype=np.int64).reshape(-1, width), return_inverse=True)
        self.codes = codes.reshape(-1, width)
        self.sizes = np.array(sizes, dtype=np.int64)
        self.items = np.array(owners, dtype=np.int64)


def build_index(docs: DataFrame, vocabulary: np.ndarray, block_bytes: int = 4_000_000) -> DataFrame:
    """Store the positions of every word of ``vocabulary`` (sorted term hashes) in all of ``docs``.

    ``docs`` has columns doc_id and text; NULL and blank texts have no words but
    are listed. Positions count words from the start of a block of documents.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, before in folded_words(batch.column("text"), block_bytes):
                place = np.searchsorted(known.value, words)
                place[place == len(known.value)] = 0
                at = np.flatnonzero(known.value[place] == words) if len(known.value) else np.zeros(0, np.int64)
                at = at[np.argsort(place[at], kind="stable")]
                last = np.flatnonzero(np.append(words[at][1:] != words[at][:-1], True)) if len(at) else at
                ids = batch.column("doc_id").slice(first, len(before) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in (
                        ids.cast(pa.int64()), pa.array(before, pa.int32()), pa.array(words[at][last], pa.int64()),
                        pa.array(last + 1, pa.int32()), pa.array(at, pa.int32()))],
                    names=[column.split()[0] for column in INDEX.split(", ")])

    return stored(docs.select("doc_id", "text").mapInArrow(run, INDEX), "word-index")


def occurrences(windows: Windows, terms: np.ndarray, ends: np.ndarray, places: np.ndarray, first_words: np.ndarray,
                slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur in one block, and the word at which each occurrence starts.

    With ``slack`` over 0, each word may stand up to that many words from its place after the rarest one.
    """
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(windows.items):
        return none, none
    starts = np.concatenate(([0], ends[:-1]))
    at = np.minimum(np.searchsorted(terms, windows.vocabulary), len(terms) - 1)
    at = np.where(terms[at] == windows.vocabulary, at, -1)
    count = np.where(at >= 0, ends[at] - starts[at], 0)[windows.codes]
    count[np.arange(windows.width) >= windows.sizes[:, None]] = np.iinfo(np.int64).max
    chosen = np.flatnonzero(count.min(axis=1) > 0)
    order = np.argsort(count[chosen], axis=1, kind="stable")
    rarest = at[windows.codes[chosen, order[:, 0]]] if len(chosen) else none
    sizes = ends[rarest] - starts[rarest]
    window = np.repeat(np.arange(len(chosen)), sizes)
    within = np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    start = places[starts[rarest][window] + within] - order[window, 0]
    # A window must lie within one document.
    size = windows.sizes[chosen]
    doc = np.searchsorted(first_words, start, side="right")
    inside = (start >= 0) & (start + size[window] <= first_words[np.minimum(doc, len(first_words) - 1)])
    window, start = window[inside], start[inside]
    span = int(first_words[-1]) + 2 * slack + 1
    postings = np.repeat(np.arange(len(terms)), ends - starts) * span + places + slack
    for k in range(1, windows.width):
        more = k < size[window]
        offset = order[window, k]
        wanted = at[windows.codes[chosen[window], offset]] * span + start + offset
        low = np.searchsorted(postings, wanted)
        kept = ~more | (postings[np.minimum(low, len(postings) - 1)] - wanted <= 2 * slack) & (low < len(postings))
        window, start = window[kept], start[kept]
    return chosen[window], start


def search(index: DataFrame, windows: Windows, slack: int = 1) -> DataFrame:
    """For each indexed document: its words, those inside any window, and the items found.

    ``items`` have a window that occurs word for word; ``near_items`` have one whose words each stand within ``slack``
    words of their places, and include ``items``.
    """
    wanted = index.sparkSession.sparkContext.broadcast(windows)

    def listed(docs: np.ndarray, items: np.ndarray, size: int) -> pa.Array:
        pairs = np.unique(np.stack((docs, items), axis=1), axis=0)
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], np.arange(size + 1)), pa.int32()),
                                        pa.array(pairs[:, 1], pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = wanted.value
        for batch in batches:
            for row in range(len(batch)):
                ids, *parts = [column[row].values for column in batch.columns]
                before, terms, ends, places = [p.to_numpy().astype(np.int64) for p in parts]
                window, start = occurrences(windows, terms, ends, places, before, 0)
                edges = np.zeros(before[-1] + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + windows.sizes[window], -1)
                hit = np.concatenate(([0], np.cumsum(np.cumsum(edges[:-1]) > 0)))
                doc = lambda at: np.searchsorted(before, at, side="right") - 1
                items = listed(doc(start), windows.items[window], len(ids))
                near, near_start = occurrences(windows, terms, ends, places, before, slack) if slack else (window, start)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(before)), pa.array(np.diff(hit[before])), items,
                     listed(doc(near_start), windows.items[near], len(ids))],
                    names=["doc_id", "n_words", "n_hit", "items", "near_items"])

    return index.mapInArrow(run, FOUND)


def read_windows(items: DataFrame, width: int, most_bytes: int) -> Windows:
    """Bring the benchmark's windows to the driver, after a check of their texts' size."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > most_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; search it in parts of up to {most_bytes}")
    rows = items.select("item_id", "text").dropna(subset=["item_id"]).toPandas()
    return Windows(rows["item_id"].tolist(), rows["text"].tolist(), width)


def benchmark_hits(docs: DataFrame, items: DataFrame, width: int = 10, slack: int = 1,
                   most_bytes: int = 64 << 20) -> DataFrame:
    """Find ``width``-word windows of the ``items`` (item_id, text) in ``docs`` (doc_id, text).

    Words are runs of digits, letters and non-ASCII characters, lower-cased in A-Z. An item with
    fewer words is one window; one without words or id is skipped. Each row of ``docs`` gives one row. The items are the query
    set, sent to every task: their texts may have ``most_bytes`` bytes.
    """
    windows = read_windows(items, width, most_bytes)
    return search(build_index(docs, windows.vocabulary), windows, slack)


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark window; those with a NULL id stay."""
    hit = benchmark_hits(docs, items, slack=0).where("n_hit > 0").select("doc_id").distinct()
    return without_ids(docs, hit)


def document_benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """For each document: how many of its words lie in benchmark windows, and which items they are from."""
    found = benchmark_hits(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    ids = F.sort_array(F.col("items").cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))
