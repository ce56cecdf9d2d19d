"""Toxic text, found by a support vector machine over a string kernel.

The kernel counts common three-letter subsequences of two words, fewer for wider gaps,
so an insult with letters put in or an unknown ending still matches. Each word is compared with a
fixed list of landmark words (the Nyström method), and a text is described by its best match with each. Signs and
digits within words are skipped. Landmarks, machine and calibration are learned from labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm.arrays import BLANKS, byte_class, fold_case, text_blocks, word_hashes, word_spans
from ledgerlake.llm.storage import without_ids

#: Letters of a word that are compared at once; longer words are compared in overlapping parts.
PART = 24
GAP = 0.5
#: Kernel values are raised to this power, which is a kernel again and lets chance likenesses fade.
SHARPEN = 4
LETTERS = byte_class((97, 122), (128, 255))
SCORES = "doc_id bigint, score double"


def word_parts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of each word as rows of PART codes (0 where it is shorter), and the word of each row."""
    data = np.frombuffer(b"".join(words), np.uint8)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    kept = LETTERS[data]
    data, word = data[kept], word[kept]
    sizes = np.bincount(word, minlength=len(words))
    starts = np.cumsum(sizes) - sizes
    parts = 1 + np.maximum(0, -(-(sizes - PART) // (PART // 2)))
    owner = np.repeat(np.arange(len(words)), parts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    at = (starts[owner] + number * (PART // 2))[:, None] + np.arange(PART)
    inside = at < (starts + sizes)[owner][:, None]
    return np.where(inside, np.append(data, np.uint8(0))[np.minimum(at, len(data))], 0).astype(np.uint8), owner


def near_pairs(parts: np.ndarray) -> np.ndarray:
    """A 64-bit map of the letter pairs of each row that stand next to each other or one apart."""
    letters, marks = parts.astype(np.uint64), np.zeros(len(parts), np.uint64)
    for gap in (1, 2):
        code = (letters[:, :-gap] * np.uint64(37) + letters[:, gap:] * np.uint64(101)) % np.uint64(61)
        marks |= np.bitwise_or.reduce(np.where(letters[:, gap:] > 0, np.uint64(1) << code, np.uint64(0)), axis=1)
    return marks


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gap-weighted count of common subsequences of three letters, for each pair of rows."""
    width = max(1, int((b > 0).sum(axis=1).max(initial=1)))
    b = b[:, :width]
    ones = np.ones((len(a), width + 1), np.float32)
    # before[i] holds, for each prefix of b, the common subsequences of i letters, weighted up to the prefixes' ends.
    before = [ones, np.zeros_like(ones), np.zeros_like(ones)]
    total = np.zeros(len(a), np.float32)
    for k in range(int((a > 0).sum(axis=1).max(initial=0))):
        same = (b == a[:, k:k + 1]) & (b > 0)
        total += (same * before[2][:, :-1]).sum(axis=1) * GAP**2
        for i in (2, 1):
            row, grown = np.zeros(len(a), np.float32), before[i] * GAP
            for j in range(width):
                row = GAP * row + GAP**2 * same[:, j] * before[i - 1][:, j]
                grown[:, j + 1] += row
            before[i] = grown
    return total


class Landmarks:
    """Landmark words and the kernel values of other words with them."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        self.parts, _ = word_parts([w.encode() for w in words])
        self.marks = near_pairs(self.parts)
        self.own = subsequence_kernel(self.parts, self.parts)
        n = len(words)
        a, b = np.divmod(np.arange(n * n), n)
        kernel = subsequence_kernel(self.parts[a], self.parts[b]).reshape(n, n) / np.sqrt(self.own[:, None] * self.own)
        values, vectors = np.linalg.eigh(kernel.astype(np.float64))
        self.whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T

    def compare(self, words: list[bytes]) -> np.ndarray:
        """One row for each landmark: its kernel value with each word, as a share of its own.

        Words with under half of a landmark's near letter pairs count as unlike it.
        """
        parts, owner = word_parts(words)
        marks = near_pairs(parts)
        found = np.zeros((len(self.words), len(words)), np.float32)
        for k, mark in enumerate(self.marks):
            close = np.flatnonzero(2 * np.bitwise_count(marks & mark) >= np.bitwise_count(mark))
            if len(close):
                value = subsequence_kernel(parts[close], np.broadcast_to(self.parts[k], (len(close), PART))) / self.own[k]
                np.maximum.at(found[k], owner[close], np.minimum(value, 1) ** SHARPEN)
        return found

    def describe(self, column: pa.Array, block_bytes: int = 4_000_000) -> Iterator[np.ndarray]:
        """For each block of texts: the best kernel value of any of a text's words with each landmark."""
        for _, data, offsets in text_blocks(column, block_bytes):
            data = fold_case(data)
            starts, ends, before = word_spans(data, offsets, BLANKS)
            _, first, code = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
            whole = data.tobytes()
            values = self.compare([whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            best = np.zeros((len(offsets) - 1, len(self.words)))
            full = np.flatnonzero(np.diff(before) > 0)
            if len(full):
                for k in range(len(self.words)):
                    best[full, k] = np.maximum.reduceat(values[k][code], before[full])
            yield best


def pick_landmarks(texts: list[str], toxic: np.ndarray, most: int) -> list[str]:
    """Words and word beginnings that tell toxic texts from others, each for toxic texts that the earlier ones miss."""
    holders: dict[str, list[int]] = {}
    clean: Counter = Counter()
    for k, text in enumerate(texts):
        words = {"".join(filter(str.isalpha, w)) for w in text.lower().split()}
        stems = {w[:n] for w in words for n in range(4, min(len(w), 12) + 1)}
        if toxic[k]:
            for stem in stems:
                holders.setdefault(stem, []).append(k)
        else:
            clean.update(stems)
    least = max(3, int(toxic.sum()) // 60)
    n_clean, n_toxic = max(1, int((~toxic).sum())), max(1, int(toxic.sum()))
    good = {w: set(ks) for w, ks in holders.items()
            if len(ks) >= least and len(ks) / n_toxic > 10 * clean[w] / n_clean}
    chosen, missed = [], Counter({k: 3 for k in np.flatnonzero(toxic).tolist()})  # each text wants three landmarks
    while good and len(chosen) < most:
        gain = {w: (sum(missed[k] > 0 for k in ks), len(w), w) for w, ks in good.items()}
        word = max(gain, key=gain.get)
        if gain[word][0] < least:
            break
        chosen.append(word)
        for k in good.pop(word):
            missed[k] -= 1
        good = {w: ks for w, ks in good.items() if not (w.startswith(word) or word.startswith(w))}
    return chosen


class Machine:
    """A linear support vector machine over whitened landmark values, with calibrated scores."""

    def __init__(self, texts: list[str], toxic: np.ndarray, most_landmarks: int = 32, penalty: float = 1.0) -> None:
        words = pick_landmarks(texts, toxic, most_landmarks)
        self.landmarks = Landmarks(words) if words else None
        self.weights, self.slope, self.shift = np.zeros(len(words) + 1), 1.0, -5.0
        if not words:
            return
        rows = self.rows(np.concatenate(list(self.landmarks.describe(pa.array(texts, pa.string())))))
        sign = np.where(toxic, 1.0, -1.0)
        share = np.where(toxic, 0.5 / toxic.mean(), 0.5 / max(1e-9, 1 - toxic.mean()))
        for _ in range(30):  # Newton steps of the squared hinge loss
            inside = sign * (rows @ self.weights) < 1
            held = rows[inside] * share[inside, None]
            new = np.linalg.solve(held.T @ rows[inside] + penalty * np.eye(rows.shape[1]), held.T @ sign[inside])
            if np.allclose(new, self.weights):
                break
            self.weights = new
        margin = rows @ self.weights
        goal = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
        fit, at = np.array([1.0, 0.0]), np.stack((margin, np.ones(len(margin))), axis=1)
        for _ in range(50):  # logistic calibration of the margins
            chance = 1 / (1 + np.exp(-np.clip(at @ fit, -30, 30)))
            bend = (at * (chance * (1 - chance))[:, None]).T @ at + 1e-3 * np.eye(2)
            fit = fit + np.linalg.solve(bend, at.T @ (goal - chance) - 1e-3 * fit)
        self.slope, self.shift = fit

    def rows(self, best: np.ndarray) -> np.ndarray:
        return np.append(best @ self.landmarks.whiten, np.ones((len(best), 1)), axis=1)

    def scores(self, column: pa.Array) -> np.ndarray:
        if not self.landmarks:
            return np.zeros(len(column))
        parts = [self.rows(best) @ self.weights for best in self.landmarks.describe(column)]
        margin = np.concatenate(parts) if parts else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def held_out(doc_id: str) -> F.Column:
    """Rows that are never learned from: those whose id text has a CRC-32 that 5 divides."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 3000) -> Machine:
    """Learn from up to ``most_rows`` toxic and as many other labelled documents, picked by a hash of their ids.

    ``labels`` has columns doc_id and toxic (1 or 0; NULL is no label). Held-out rows aren't used. Without toxic rows, every score is low.
    """
    usable = labels.where(~held_out("doc_id")).select("doc_id", "toxic").distinct()
    picked = [usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows) for kind in (1, 0)]
    # The picked ids are at most twice most_rows.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    rows = rows.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic").toPandas().sort_values(["doc_id", "text"])
    return Machine(rows["text"].tolist(), rows["toxic"].to_numpy() == 1)


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) of every row of ``docs``. NULL and empty texts are scored as texts without words."""
    model = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.value.scores(batch.column("text")))],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, SCORES)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the machine, trained on ``labels``, doesn't take for toxic."""
    toxic = score(docs, train(docs, labels)).where("score >= 0.5").select("doc_id").distinct()
    return without_ids(docs, toxic)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, and whether its label was kept from training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = score(docs, train(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
