"""Long byte strings that occur more than once, removed everywhere, found by suffix sorting.

1. Consecutive windows of a text that share their smallest short gram form a piece. Equal windows have equal
   grams, so they meet under one key. Pieces that are equal as wholes are repeated and need no sorting.
2. Where a key has different pieces, their texts are fetched and suffix-sorted together. To keep this linear and short, the sort runs on
   words that end in one blank: no such word is the start of another, so word order is byte order. Windows
   that start inside a word are ordered by the rest of that word and then by the suffix that follows.
3. Neighbours in that order that agree on a whole window are repeats of each other.
4. A key with too much text for one task, such as that of a common header, is split by the hash of each window. Of the
   windows that share a hash, two are sorted; if they are repeats, so are the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm.arrays import STEP, mix, text_blocks, window_hashes, window_minimum
from ledgerlake.llm.storage import stored
from ledgerlake.llm.suffixes import suffix_array

BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * STEP)
PIECES = "group_key bigint, content bigint, doc_id bigint, start bigint, windows bigint, periodic bigint"
FOUND = "group_key bigint, doc_id bigint, start bigint, windows bigint, repeated boolean"
TEXTS = "group_key bigint, doc_id bigint, start bigint, windows bigint, data binary"
SPANS = "doc_id bigint, start bigint, windows bigint"
WINDOWS = "window bigint, doc_id bigint, start bigint"


def _batch(schema: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[part.split()[0] for part in schema.split(", ")])


def text_pieces(docs: DataFrame, width: int, gram: int, block_bytes: int = 400_000) -> DataFrame:
    """Cut every text's windows of ``width`` bytes into pieces, each with a hash of its content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, data, offsets in text_blocks(batch.column("text"), block_bytes):
                codes = BYTE_CODES[data]
                grams = window_hashes(codes, gram)
                keys = window_minimum(grams, width - gram + 1)
                if not len(keys):
                    continue
                long = np.flatnonzero(np.diff(offsets) >= width)
                counts = np.diff(offsets)[long] - width + 1
                at = np.repeat(offsets[long] - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
                row, keys = np.repeat(long, counts), keys[at]
                if not len(at):
                    continue
                new = np.append(True, (row[1:] != row[:-1]) | (keys[1:] != keys[:-1]))
                cuts = np.flatnonzero(new)
                content = np.add.reduceat(mix(window_hashes(codes, width)[at] + STEP), cuts)
                # A piece that holds its gram twice may repeat a window within itself.
                last = np.append(cuts[1:], len(at)) - 1
                times = np.add.reduceat((grams[at] == keys).astype(np.int64), cuts)
                after = np.lib.stride_tricks.sliding_window_view(grams, width - gram + 1)[at[last]][:, 1:]
                times += (after == keys[last][:, None]).sum(axis=1)
                row = row[cuts]
                yield _batch(PIECES, keys[cuts].view(np.int64), content.view(np.int64), ids[first:][row],
                             at[cuts] - offsets[row], last + 1 - cuts, (times > 1).astype(np.int64))

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def _compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort pieces into repeated ones and ones to look into; rows come by key, content, document and start.

    Every piece whose content occurs again is repeated. One piece of each content is looked into if the key has
    several contents or the piece may repeat itself.
    """
    held = None  # the last row, whose successor isn't known yet
    same_before = False  # whether its content equals the content of the row before it
    head = None  # the first piece of the current key, until it is handed on

    def compare(rows: np.ndarray, upto: int) -> Iterator[pa.RecordBatch]:
        nonlocal head, same_before
        key, content = rows[0], rows[1]
        same = np.append(same_before, (key[1:] == key[:-1]) & (content[1:] == content[:-1]))
        repeated = (same | np.append(same[1:], False))[:upto]
        begins = np.append(head is None or head[0][0] != key[0], key[1:] != key[:-1])[:upto]
        another = ~same[:upto] & ~begins  # the first piece of a key's second or later content
        start_of = np.flatnonzero(begins)
        run = np.cumsum(begins) - 1
        several = np.bincount(run[another & (run >= 0)], minlength=len(start_of)) > 0
        looked = another | ~same[:upto] & (rows[5][:upto] > 0)
        looked[start_of[several]] = True
        if head is not None and not head[1] and (another & (run < 0)).any():
            yield _batch(FOUND, *[np.array([x]) for x in (*head[0][[0, 2, 3, 4]], False)])
            head = head[0], True
        if len(start_of):
            head = rows[:, start_of[-1]], bool(looked[start_of[-1]])
        for flags, kind in ((repeated, True), (looked, False)):
            if flags.any():
                yield _batch(FOUND, *rows[[0, 2, 3, 4]][:, :upto][:, flags], np.full(int(flags.sum()), kind))
        same_before = bool(same[-1])

    for batch in batches:
        if not len(batch):
            continue
        rows = np.stack([column.to_numpy() for column in batch.columns])
        rows = rows if held is None else np.concatenate((held, rows), axis=1)
        rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))]  # the same row twice counts once
        if rows.shape[1] > 1:
            yield from compare(rows, rows.shape[1] - 1)
        held = rows[:, -1:]
    if held is not None:
        yield from compare(held, 1)


def repeated_windows(data: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    """For window starts in ``data``: does the same window start at another of them?"""
    data += b" "
    words = re.findall(rb"[^ \n]*[ \n]", data)
    rank = {word: k for k, word in enumerate(sorted(set(words)))}
    order = suffix_array(np.fromiter(map(rank.__getitem__, words), np.int64, len(words)))
    suffix_rank = np.full(len(words) + 1, -1)
    suffix_rank[order] = np.arange(len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    codes = BYTE_CODES[np.frombuffer(data, np.uint8)]
    whole = window_hashes(codes, width)[starts]
    # Hash of the rest of each start's word, from sums over the data and inverse powers.
    power = np.cumprod(np.append(np.uint64(1), np.full(len(data), STEP, np.uint64)), dtype=np.uint64)
    back = np.cumprod(np.append(np.uint64(1), np.full(len(data), np.uint64(pow(int(STEP), -1, 2**64)), np.uint64)), dtype=np.uint64)
    upto = np.append(np.uint64(0), np.cumsum(codes * power[:-1], dtype=np.uint64))
    word = np.searchsorted(ends, starts, side="right")
    rest = (upto[ends[word]] - upto[starts]) * back[starts]
    after = suffix_rank[word + 1]
    inside = ends[word] - starts >= width  # the whole window lies within one word
    rest, after = np.where(inside, whole, rest), np.where(inside, -2, after)
    order = np.lexsort((after, rest))
    equal = (whole[order][1:] == whole[order][:-1]) & (rest[order][1:] == rest[order][:-1])
    found = np.zeros(len(starts), dtype=bool)
    found[order[1:][equal]] = found[order[:-1][equal]] = True
    return found


def piece_texts(docs: DataFrame, pieces: DataFrame, width: int) -> DataFrame:
    """Fetch the bytes of ``pieces`` from their documents."""
    wanted = pieces.groupBy(F.col("doc_id").alias("id")).agg(
        *[F.collect_list(c).alias(c) for c in ("group_key", "start", "windows")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, *lists in zip(*batch.columns, strict=True):
                data = text.as_buffer()
                keys, starts, windows = (x.values.to_numpy() for x in lists)
                yield _batch(TEXTS, keys, np.full(len(keys), doc_id.as_py()), starts, windows,
                             [data[a:a + n + width - 1].to_pybytes() for a, n in zip(starts.tolist(), windows.tolist())])

    return (docs.join(wanted, F.col("doc_id") == F.col("id"))
            .select("doc_id", "text", "group_key", "start", "windows").mapInArrow(run, TEXTS))


def sorted_repeats(texts: DataFrame, width: int, block_bytes: int = 1_000_000) -> DataFrame:
    """Suffix-sort the pieces of each key together and return the runs of repeated windows.

    Keys are joined into blocks of about ``block_bytes``; the pieces of one key stay in one block, so large keys
    must be split before.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None

        def resolve() -> Iterator[pa.RecordBatch]:
            ids, starts, windows = (np.array(c, dtype=np.int64) for c in list(zip(*rows))[:3])
            data = [row[3] for row in rows]
            base = np.cumsum([0, *map(len, data[:-1])])
            within = np.arange(int(windows.sum())) - np.repeat(np.cumsum(windows) - windows, windows)
            found = np.flatnonzero(repeated_windows(b"".join(data), np.repeat(base, windows) + within, width))
            if len(found):
                piece = np.repeat(np.arange(len(ids)), windows)[found]
                first = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (found[1:] != found[:-1] + 1)))
                yield _batch(SPANS, ids[piece[first]], starts[piece[first]] + within[found[first]],
                             np.diff(np.append(first, len(found))))

        for batch in batches:
            for key, doc_id, start, windows, data in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if size >= block_bytes and key != last:
                    yield from resolve()
                    rows, size = [], 0
                rows.append((doc_id, start, windows, data))
                size, last = size + len(data), key
        if rows:
            yield from resolve()

    return texts.repartition("group_key").sortWithinPartitions("group_key").mapInArrow(run, SPANS)


def large_keys(pieces: DataFrame, width: int, key_bytes: int) -> DataFrame:
    """Keys whose pieces hold more than ``key_bytes`` of text."""
    size = F.sum(F.col("windows") + width - 1)
    return pieces.groupBy("group_key").agg(size.alias("size")).where(F.col("size") > key_bytes).select("group_key")


def single_windows(texts: DataFrame, width: int, most: int = 500_000) -> DataFrame:
    """The hash and place of every window of the pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, size = [], 0
            for doc_id, start, data in zip(*[batch.column(c) for c in ("doc_id", "start", "data")], strict=True):
                hashes = window_hashes(BYTE_CODES[np.frombuffer(data.as_buffer(), np.uint8)], width).view(np.int64)
                made.append((hashes, np.full(len(hashes), doc_id.as_py()), start.as_py() + np.arange(len(hashes))))
                size += len(hashes)
                if size >= most:
                    yield _batch(WINDOWS, *map(np.concatenate, zip(*made)))
                    made, size = [], 0
            if made:
                yield _batch(WINDOWS, *map(np.concatenate, zip(*made)))

    return texts.mapInArrow(run, WINDOWS)


def repeats_by_window(docs: DataFrame, pieces: DataFrame, width: int) -> DataFrame:
    """The repeated windows of ``pieces``, one by one, however many pieces share a key."""
    windows = stored(single_windows(piece_texts(docs, pieces, width), width), "windows")
    place = F.struct("doc_id", "start")
    pairs = windows.groupBy("window").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b")
    pairs = stored(pairs.select(F.col("window").alias("group_key"), F.explode(F.array("a", "b")).alias("at"))
                   .select("group_key", "at.*", F.lit(1).cast("bigint").alias("windows")), "window-pairs")
    found = sorted_repeats(piece_texts(docs, pairs, width), width).select("doc_id", "start")
    repeated = pairs.join(found, ["doc_id", "start"]).select(F.col("group_key").alias("window")).distinct()
    return windows.join(repeated, "window", "left_semi").select("doc_id", "start", F.lit(1).cast("bigint").alias("windows"))


def repeated_strings(docs: DataFrame, width: int = 400, gram: int = 128, key_bytes: int = 4_000_000) -> DataFrame:
    """Runs of ``width``-byte windows of ``docs`` (doc_id, text) that also start anywhere else in ``docs``.

    Keys with more than ``key_bytes`` of different pieces are split by window.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    order = ["group_key", "content", "doc_id", "start"]
    found = stored(text_pieces(docs, width, gram).repartition("group_key").sortWithinPartitions(*order)
                   .mapInArrow(_compare_pieces, FOUND), "text-pieces")
    pieces, whole = found.where("not repeated"), found.where("repeated").select("doc_id", "start", "windows")
    large = stored(large_keys(pieces, width, key_bytes), "large-keys")
    if large.isEmpty():
        return whole.unionByName(sorted_repeats(piece_texts(docs, pieces, width), width))
    large = F.broadcast(large)  # at most one key for each key_bytes of text
    split = repeats_by_window(docs, pieces.join(large, "group_key", "left_semi"), width)
    texts = piece_texts(docs, pieces.join(large, "group_key", "left_anti"), width)
    return whole.unionByName(sorted_repeats(texts, width)).unionByName(split)


def remove_repeats(docs: DataFrame, width: int = 400) -> DataFrame:
    """Each text's UTF-8 bytes without those in a ``width``-byte string that also starts elsewhere.

    Returns doc_id, kept (binary), n_bytes, n_removed and n_spans (removed runs). NULL is empty. Rows that are
    equal in id and text count as one document; rows without an id stay whole.
    """
    spans = repeated_strings(docs, width).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("sizes"))
    joined = docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("id"), "left").drop("id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for doc_id, text, starts, sizes in zip(*batch.columns, strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if starts.is_valid:
                    np.add.at(edges, starts.values.to_numpy(), 1)
                    np.add.at(edges, starts.values.to_numpy() + sizes.values.to_numpy() + width - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                made.append((doc_id.as_py(), data[~gone].tobytes(), len(data), int(gone.sum()),
                             int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*made), (pa.int64(), pa.binary(), *[pa.int64()] * 3), strict=True)],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(run, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """For each document: its bytes, those in strings that occur elsewhere too, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
