"""Text quality, judged line by line with a linear-chain conditional random field.

Every line of a document is good or bad. What a line is made of (letters, capitals, digits, signs, repeated words) and what
its neighbours are made of speak for one or the other, and so does the label of the line before. Forward-backward sums give
each line's chance to be good; their mean, weighted by line length, is the document's quality.

A line ends at a line feed. Longer lines than LINE bytes count as several, so that texts without line feeds can be judged in parts too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm.arrays import BLANKS, byte_class, text_blocks, word_hashes, word_spans

LINE = 400
#: Shares of these kinds of bytes are features of a line.
KINDS = [byte_class((65, 90)), byte_class((97, 122), (128, 255)), byte_class((48, 57)), BLANKS,
         byte_class((0x21, 0x22), (0x27, 0x29), (0x2C, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F))]
#: The kinds, all other bytes, line length, word length, words told twice in a row and different words.
FEATURES = len(KINDS) + 5
SCORES = "doc_id bigint, score double"


def cut_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of every line that isn't empty, and the number of lines before each text."""
    ends = np.flatnonzero(data == 10)
    edges = np.unique(np.concatenate((offsets, ends, ends + 1)))
    starts, sizes = edges[:-1], np.diff(edges)
    kept = data[starts] != 10 if len(starts) else np.zeros(0, bool)
    starts, sizes = starts[kept], sizes[kept]
    parts = -(-sizes // LINE)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begins = np.repeat(starts, parts) + number * LINE
    lengths = np.minimum(np.repeat(starts + sizes, parts) - begins, LINE)
    return begins, lengths, np.searchsorted(begins, offsets)


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row of FEATURES numbers for each line, the lines' lengths, and the number of lines before each text."""
    begins, lengths, before = cut_lines(data, offsets)
    found = np.zeros((len(begins), FEATURES), np.float32)
    if not len(begins):
        return found, lengths, before
    for k, kind in enumerate(KINDS):
        upto = np.concatenate(([0], np.cumsum(kind[data], dtype=np.int64)))
        found[:, k] = (upto[begins + lengths] - upto[begins]) / lengths
    rest = len(KINDS)
    found[:, rest] = 1 - found[:, :rest].sum(axis=1)
    found[:, rest + 1] = np.log(lengths)
    starts, ends, words_before = word_spans(data, offsets, BLANKS)
    hashes, line = word_hashes(data, starts, ends), np.searchsorted(begins, starts, side="right") - 1
    words = np.maximum(1, np.bincount(line, minlength=len(begins)))
    found[:, rest + 2] = np.log1p(np.bincount(line, ends - starts, len(begins)) / words)
    again = np.zeros(len(starts), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[2:] |= hashes[2:] == hashes[:-2]
    again[words_before[:-1][words_before[:-1] < len(again)]] = False
    found[:, rest + 3] = np.bincount(line, again, len(begins)) / words
    order = np.lexsort((hashes, line))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (line[order][1:] != line[order][:-1])
    found[:, rest + 4] = np.bincount(line[order], new, len(begins)) / words
    return found, lengths, before


def with_neighbours(rows: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Each line's row, then those of the lines before and after it (zeros at a text's edges), then 1."""
    earlier, later = np.zeros_like(rows), np.zeros_like(rows)
    earlier[1:], later[:-1] = rows[:-1], rows[1:]
    edges = before[:-1][before[1:] > before[:-1]]
    earlier[edges], later[edges - 1] = 0, 0
    return np.concatenate((rows, earlier, later, np.ones((len(rows), 1), rows.dtype)), axis=1)


class Chain:
    """A field over the labels 0 (bad) and 1 (good) of successive lines."""

    def __init__(self, width: int) -> None:
        self.weights = np.zeros(width)     # what a line's features add for the label good
        self.follow = np.zeros((2, 2))     # what a label adds after the label before it

    def chances(self, rows: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's chance to be good, and the expected number of each pair of successive labels in each text."""
        good = np.clip(rows @ self.weights, -50, 50)
        seen = np.stack((1 / (1 + np.exp(good)), 1 / (1 + np.exp(-good))), axis=1)
        step = np.exp(self.follow)
        sizes = np.diff(before)
        order = np.argsort(-sizes, kind="stable")
        active = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), side="right")  # texts with that many lines
        ahead, behind = seen.copy(), np.ones_like(seen)
        for t in range(1, len(active)):  # all texts at once, line by line
            at = before[order[:active[t]]] + t
            row = (ahead[at - 1] @ step) * seen[at]
            ahead[at] = row / row.sum(axis=1, keepdims=True)
        pairs = np.zeros((len(sizes), 2, 2))
        for t in range(len(active) - 1, 0, -1):
            text = order[:active[t]]
            at = before[text] + t
            coming = seen[at] * behind[at]
            both = ahead[at - 1][:, :, None] * step * coming[:, None, :]
            pairs[text] += both / both.sum(axis=(1, 2), keepdims=True)
            row = coming @ step.T
            behind[at - 1] = row / row.sum(axis=1, keepdims=True)
        chance = ahead * behind
        return chance[:, 1] / np.maximum(chance.sum(axis=1), 1e-300), pairs

    def fit(self, rows: np.ndarray, before: np.ndarray, labels: np.ndarray, share: np.ndarray, rounds: int = 150, penalty: float = 1e-3) -> None:
        """Climb the likelihood of the lines' ``labels``; ``share`` weighs texts."""
        sizes = np.diff(before)
        weight = np.repeat(share / np.maximum(sizes, 1), sizes)
        inner = np.ones(len(rows), bool)
        inner[before[:-1][sizes > 0]] = False
        at = np.flatnonzero(inner)
        told = np.zeros((2, 2))
        np.add.at(told, (labels[at - 1], labels[at]), weight[at])
        moves = [np.zeros(rows.shape[1] + 4), np.zeros(rows.shape[1] + 4)]
        for k in range(1, rounds + 1):  # steps by Adam's rule
            chance, pairs = self.chances(rows, before)
            slope = np.concatenate(((weight * (labels - chance)) @ rows - penalty * self.weights,
                                    (told - np.einsum("i,ijk->jk", share / np.maximum(sizes, 1), pairs) - penalty * self.follow).ravel()))
            moves = [0.9 * moves[0] + 0.1 * slope, 0.99 * moves[1] + 0.01 * slope**2]
            step = 0.1 * (moves[0] / (1 - 0.9**k)) / (np.sqrt(moves[1] / (1 - 0.99**k)) + 1e-9)
            self.weights += step[:-4]
            self.follow += step[-4:].reshape(2, 2)


class Judge:
    """Learns lines from documents' labels and scores whole documents."""

    def __init__(self, texts: list[np.ndarray], lengths: list[np.ndarray], good: np.ndarray) -> None:
        """``texts`` holds each learned document's line features, ``lengths`` its line lengths, ``good`` its label."""
        self.chain, self.prior = None, float(good.mean()) if len(good) else 0.5
        self.slope, self.shift = 0.0, 0.0
        if not len(good) or good.all() or not good.any():
            return
        rows, before = np.concatenate(texts).astype(np.float64), np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        self.middle, self.spread = rows.mean(axis=0), rows.std(axis=0) + 1e-2
        rows, sizes = self.prepare(rows, before), np.diff(before)
        share = np.where(good, 0.5 / good.sum(), 0.5 / (~good).sum())
        labels = np.repeat(good, sizes).astype(np.int64)
        self.chain = Chain(rows.shape[1])
        self.chain.fit(rows, before, labels, share)
        # A bad document may have good lines: those that clearly look so are learned as good, but never all of its lines.
        chance = self.chain.chances(rows, before)[0]
        worst = np.repeat(np.minimum.reduceat(chance, before[:-1]), sizes)
        labels = np.where(labels == 1, 1, (chance > 0.5) & (chance > worst)).astype(np.int64)
        self.chain.fit(rows, before, labels, share)
        mean = self.means(rows, np.concatenate(lengths), before)
        goal = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
        fit, at = np.array([1.0, 0.0]), np.stack((mean, np.ones(len(mean))), axis=1)
        for _ in range(50):  # logistic calibration of the means, both labels weighing the same
            odds = 1 / (1 + np.exp(-np.clip(at @ fit, -30, 30)))
            bend = (at * (share * odds * (1 - odds))[:, None]).T @ at + 1e-5 * np.eye(2)
            fit = fit + np.linalg.solve(bend, at.T @ (share * (goal - odds)) - 1e-5 * fit)
        self.slope, self.shift = fit

    def prepare(self, rows: np.ndarray, before: np.ndarray) -> np.ndarray:
        return with_neighbours((rows - self.middle) / self.spread, before)

    def means(self, rows: np.ndarray, lengths: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Each document's share of good text: its lines' chances, weighted by length. Documents without lines have none."""
        good, total = (np.concatenate(([0], np.cumsum(values)))[before] for values in (self.chain.chances(rows, before)[0] * lengths, lengths))
        return np.diff(good) / np.maximum(np.diff(total), 1)

    def scores(self, column: pa.Array) -> np.ndarray:
        if self.chain is None:
            return np.full(len(column), self.prior)
        parts = [np.zeros(0)]
        for _, data, offsets in text_blocks(column):
            rows, lengths, before = line_features(data, offsets)
            mean = self.means(self.prepare(rows.astype(np.float64), before), lengths, before)
            parts.append(1 / (1 + np.exp(-np.clip(self.slope * mean + self.shift, -30, 30))))
        return np.concatenate(parts)


def held_out(doc_id: str) -> F.Column:
    """Rows that are never learned from: those whose id text has a CRC-32 that leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 2000, most_lines: int = 200) -> Judge:
    """Learn from up to ``most_rows`` good and as many bad labelled documents, picked by a hash of their ids.

    ``labels`` has doc_id and quality (1 good, 0 bad; NULL is no label). Held-out rows and documents with more than ``most_lines``
    lines aren't learned from. Only line features reach the driver: 8,000 bytes a document at most.
    """
    usable = labels.where(~held_out("doc_id")).select("doc_id", "quality").distinct()
    picked = [usable.where(F.col("quality") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows) for kind in (1, 0)]
    rows = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                found, lengths, before = line_features(data, offsets)
                part = batch.slice(first, len(offsets) - 1)
                upto = pa.array(before, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("quality"), pa.ListArray.from_arrays(upto, pa.array(lengths, pa.int32())),
                     pa.ListArray.from_arrays(pa.array(before * FEATURES, pa.int32()), pa.array(found.ravel()))],
                    names=["doc_id", "quality", "lengths", "features"])

    known = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("quality").cast("int").alias("quality")).mapInArrow(
        describe, "doc_id bigint, quality int, lengths array<int>, features array<float>").where(F.size("lengths").between(1, most_lines))
    found = known.toPandas().sort_values(["doc_id", "quality"], kind="stable")
    return Judge([np.asarray(f, np.float32).reshape(-1, FEATURES) for f in found["features"]], [np.asarray(n) for n in found["lengths"]],
                 found["quality"].to_numpy() == 1)


def score(docs: DataFrame, judge: Judge) -> DataFrame:
    """``doc_id`` and quality ``score`` (0 to 1, higher is better) of every row of ``docs``. Texts without lines, NULL included, have no good text."""
    model = docs.sparkSession.sparkContext.broadcast(judge)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.value.scores(batch.column("text")))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCORES)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, and whether its label was kept from training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = score(docs, train(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
