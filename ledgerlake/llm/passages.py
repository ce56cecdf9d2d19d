"""Repeated passages of many words, removed from all places but the first.

Consecutive windows of words that share their smallest short word group are one
piece, and travel as one row keyed by that group; equal windows, compared by hash, always meet
in one key. Where a phrase is so frequent that its windows would be too many for one key, the windows themselves are the keys. There the first occurrence of each window is found, and neighbouring repeats whose
source coordinates run in step are compacted into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm.arrays import BLANKS, STEP, mix, text_blocks, window_hashes, window_minimum, word_hashes, word_spans

HASH_BYTES = 6
PIECES = "group_key bigint, doc_id bigint, start int, windows binary, n_windows int, source_id bigint, source_start int"
SPANS = "doc_id bigint, start int, n_windows int, source_id bigint, source_start int"


def runs(*breaks: np.ndarray) -> np.ndarray:
    """Start of each run of rows; a run ends where any of the arrays changes by other than its own step."""
    size = len(breaks[0])
    if not size:
        return np.zeros(0, np.int64)
    new = np.ones(size, dtype=bool)
    new[1:] = False
    for values in breaks:
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def first_places(keys: np.ndarray) -> np.ndarray:
    """For each key, the index of its first occurrence."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    first = np.empty(len(keys), np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return first


def span_columns(doc: np.ndarray, place: np.ndarray, source: np.ndarray, source_place: np.ndarray) -> list[np.ndarray]:
    """Compact repeated windows, in document order, into spans that run in step with their source."""
    at = np.arange(len(doc))
    first = runs(doc, source, place - at, source_place - at)
    return [doc[first], place[first], np.diff(np.append(first, len(doc))), source[first], source_place[first]]


def windows_of(data: np.ndarray, offsets: np.ndarray, width: int, group: int) -> tuple[np.ndarray, ...]:
    """For each window that lies in one text: its first word, text and key; then all word hashes, and the words before each text."""
    starts, ends, before = word_spans(data, offsets, BLANKS)
    words = word_hashes(data, starts, ends)
    keys = window_minimum(window_hashes(words, group), width - group + 1).view(np.int64)
    row = np.searchsorted(before, np.arange(len(keys)), side="right") - 1
    at = np.flatnonzero(np.arange(len(keys)) + width <= before[row + 1])
    return at, row[at], keys[at], words, before


def frequent_groups(docs: DataFrame, width: int, group: int, block_bytes: int, share: float) -> np.ndarray:
    """Keys that have more than ``share`` of all different windows, and some that are as frequent only in places.

    Such a key has that share in at least one block of texts too, so every block names the few keys that have it there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text"), block_bytes):
                at, _, keys, words, _ = windows_of(data, offsets, width, group)
                least, low = max(share * len(keys), 100), keys & 0xFFFF
                busy = np.flatnonzero(np.bincount(low, minlength=1 << 16)[low] > least)
                if not len(busy):
                    continue
                keys = keys[busy]
                _, different = np.unique(keys.view(np.uint64) * STEP ^ window_hashes(words, width)[at[busy]], return_index=True)
                keys, counts = np.unique(keys[different], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys[counts > least])], names=["group_key"])

    return docs.where("doc_id is not null").select("text").mapInArrow(run, "group_key bigint").distinct().toArrow()["group_key"].to_numpy()


def path_pieces(docs: DataFrame, width: int, group: int, block_bytes: int, frequent: np.ndarray) -> DataFrame:
    """Cut every document's windows into pieces of paths; repeats within a block are resolved at once.

    Windows whose key is one of the ``frequent`` ones get a key of their own.
    """
    names = [part.split()[0] for part in PIECES.split(", ")]
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, data, offsets in text_blocks(batch.column("text"), block_bytes):
                at, row, keys, words, before = windows_of(data, offsets, width, group)
                if not len(at):
                    continue
                order = np.argsort(ids[first:][row], kind="stable")
                at, row, keys = at[order], row[order], keys[order]
                whole = window_hashes(words, width)[at]
                own = np.isin(keys, known.value)
                keys[own] = mix(whole[own] + STEP).view(np.int64)
                hashes = whole & np.uint64((1 << 8 * HASH_BYTES) - 1)
                doc, place = ids[first:][row], at - before[row]
                same = first_places(keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ hashes)
                repeat = (doc != doc[same]) | (place != place[same])
                found = span_columns(doc[repeat], place[repeat], doc[same][repeat], place[same][repeat])
                doc, place, keys, hashes = (x[~repeat] for x in (doc, place, keys, hashes))
                cuts = runs(doc, place - np.arange(len(doc)), keys)
                upto = np.append(cuts, len(doc)).astype(np.int32) * HASH_BYTES
                packed = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
                packed = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(upto), pa.py_buffer(packed)])
                empty = lambda n, kind: pa.nulls(n, kind)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[cuts]), pa.array(doc[cuts]), pa.array(place[cuts].astype(np.int32)), packed,
                     empty(len(cuts), pa.int32()), empty(len(cuts), pa.int64()), empty(len(cuts), pa.int32())], names=names)
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[0] * 31 + found[1]), pa.array(found[0]), pa.array(found[1].astype(np.int32)),
                         empty(len(found[0]), pa.binary()), pa.array(found[2].astype(np.int32)), pa.array(found[3]),
                         pa.array(found[4].astype(np.int32))], names=names)

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, PIECES)


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find repeated windows in pieces sorted by key, document and start.

    What later rows of a key need are the distinct windows before them; these are kept from batch to batch.
    """
    names = [part.split()[0] for part in SPANS.split(", ")]
    seen = [np.zeros(0, np.int64) for _ in range(4)]  # key, hash, document and place of distinct windows
    for batch in batches:
        passed = batch.filter(pc.is_valid(batch.column("n_windows")))
        if len(passed):
            yield passed.select(names)
        batch = batch.filter(pc.is_valid(batch.column("windows")))
        if not len(batch):
            continue
        key, doc, start = (batch.column(c).to_numpy().astype(np.int64) for c in ("group_key", "doc_id", "start"))
        packed = pc.binary_join(pa.array([batch.column("windows").to_pylist()], pa.list_(pa.binary())), b"")[0].as_py()
        packed = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
        hashes = np.zeros((len(packed), 8), np.uint8)
        hashes[:, :HASH_BYTES] = packed
        sizes = pc.binary_length(batch.column("windows")).to_numpy() // HASH_BYTES
        place = np.repeat(start - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(packed))
        now = [np.repeat(key, sizes), hashes.view(np.int64).ravel(), np.repeat(doc, sizes), place]
        old = len(seen[0]) if len(seen[0]) and seen[0][0] == key[0] else 0
        keys, hashes, doc, place = (np.concatenate((a[:old], b)) for a, b in zip(seen, now, strict=True))
        same = first_places(keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ hashes.view(np.uint64))
        repeat = (doc != doc[same]) | (place != place[same])
        repeat[:old] = False
        if repeat.any():
            found = span_columns(doc[repeat], place[repeat], doc[same][repeat], place[same][repeat])
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip(
                found, (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32()), strict=True)], names=names)
        last = (keys == keys[-1]) & (same == np.arange(len(same)))
        seen = [x[last] for x in (keys, hashes, doc, place)]


def repeated_spans(docs: DataFrame, width: int = 20, group: int = 5, block_bytes: int = 8_000_000, share: float = 0.0005) -> DataFrame:
    """Runs of ``width``-word windows of ``docs`` (doc_id, text) that also start earlier.

    Earlier means in a document of a smaller id, or before in the same one. Each row tells the first window's word
    number, how many windows follow each other, and where the same words stood first. Rows without an id are left out.
    Windows are equal if 64 bits of their smallest word group and 48 bits of all their words agree. No key gets more than about ``share`` of all
    windows, unless they are equal.
    """
    pieces = path_pieces(docs, width, group, block_bytes, frequent_groups(docs, width, group, block_bytes, share))
    return (pieces.repartition("group_key").sortWithinPartitions("group_key", "doc_id", "start")
            .mapInArrow(_resolve, SPANS))


def remove_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Each document's words without passages of ``width`` or more words that stood earlier.

    Returns doc_id, text (the kept words joined by single spaces), n_words and n_removed. NULL has no words.
    """
    spans = repeated_spans(docs, width).groupBy(F.col("doc_id").alias("span_id")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("n_windows").alias("sizes"))
    joined = docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("span_id"), "left").drop("span_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for doc_id, text, starts, sizes in zip(*[batch.column(c) for c in ("doc_id", "text", "starts", "sizes")], strict=True):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                total = len(words)
                if starts.is_valid:
                    starts, sizes = starts.values.to_numpy(), sizes.values.to_numpy()
                    edges = np.zeros(total + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + sizes + width - 1, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                made.append((doc_id.as_py(), b" ".join(words).decode(), total, total - len(words)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*made), (pa.int64(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                names=["doc_id", "text", "n_words", "n_removed"])

    return joined.mapInArrow(run, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """For each document: its words, how many repeat earlier passages, and a digest of the rest."""
    kept = remove_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
