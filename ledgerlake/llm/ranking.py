"""Ranked lexical search with a tree of documents, searched by branch and bound.

Documents are reduced to the terms that any query asks for. Written in the order of how many documents hold a term,
commonest first, their term lists share beginnings, and so form a prefix tree. Every node keeps the highest count of each term and the
smallest length factor below it. From these follows the highest score that a document below it can have. A
query goes down the tree depth first, best branch first, and passes over branches that can't beat its best documents so far.

A task builds one tree after another, each over a bounded number of term counts, and keeps its best documents from tree to tree.

The score of a document is the sum, over the query's terms, of ``w * (1000000000 * tf div (1000 * tf + 12 * m))``, where ``w`` falls with
the number of documents that hold the term, and ``m`` grows with the document's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window, functions as F

from ledgerlake.llm.arrays import byte_class, fold_case, text_blocks, word_hashes, word_spans
from ledgerlake.llm.storage import stored

#: ASCII bytes that aren't letters or digits stand between terms.
BETWEEN = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Branches with at most this many documents aren't split further.
TWIG = 24
NO_ID = -2**63
HITS = "item int, doc_id bigint, score bigint"
TERMS = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"


def text_terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the index of the first, a 64-bit hash of every term in order, and the number of terms before each text."""
    for first, data, offsets in text_blocks(column):
        data = fold_case(data)
        starts, ends, before = word_spans(data, offsets, BETWEEN)
        yield first, word_hashes(data, starts, ends), before


def runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new value begins in a sorted array."""
    new = np.ones(len(sorted_keys), bool)
    new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return np.flatnonzero(new)


def restricted_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and which terms of ``vocabulary`` (sorted hashes) it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, before in text_terms(batch.column("text")):
                at = np.minimum(np.searchsorted(known.value, hashes), len(known.value) - 1)
                hit = np.flatnonzero(known.value[at] == hashes)
                text = np.searchsorted(before, hit, side="right") - 1
                keys = np.sort(text * len(known.value) + at[hit])
                new = runs(keys)
                text, term = np.divmod(keys[new], len(known.value))
                upto = pa.array(np.searchsorted(text, np.arange(len(before))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(before) - 1), pa.array(np.diff(before), pa.int64()),
                     pa.ListArray.from_arrays(upto, pa.array(term, pa.int32())),
                     pa.ListArray.from_arrays(upto, pa.array(np.diff(np.append(new, len(keys))), pa.int32()))],
                    names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, TERMS)


def term_holders(restricted: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms. A task adds up its own documents first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], names=["term", "docs"])

    found = restricted.select("terms").mapInArrow(run, "term int, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    holders = np.zeros(size, np.int64)
    holders[found["term"].to_numpy()] = found["docs"].to_numpy()
    return holders


class Nodes:
    """Rows of a tree: each has terms with their highest counts, and the smallest length factor."""

    def __init__(self, upto: np.ndarray, terms: np.ndarray, counts: np.ndarray, factor: np.ndarray) -> None:
        self.upto, self.terms, self.counts, self.factor = upto, terms, counts, factor

    def bounds(self, first: int, last: int, weights: np.ndarray) -> np.ndarray:
        """The highest score that the terms of each row from ``first`` to ``last`` allow; for a document, its score."""
        a, b = self.upto[first], self.upto[last]
        weight = weights[self.terms[a:b]]
        at = np.flatnonzero(weight)
        row = np.searchsorted(self.upto[first:last + 1], at + a, side="right") - 1
        count = self.counts[a:b][at]
        worth = weight[at] * (1_000_000_000 * count // (1000 * count + 12 * self.factor[first:last][row]))
        total = np.concatenate(([0], np.cumsum(worth)))
        return np.diff(total[np.searchsorted(row, np.arange(last - first + 1))])


class DocumentTree:
    """A prefix tree over documents whose terms are numbered by falling frequency."""

    def __init__(self, ids: np.ndarray, upto: np.ndarray, terms: np.ndarray, counts: np.ndarray, factor: np.ndarray) -> None:
        lists = np.split(terms, upto[1:-1])
        order = np.array(sorted(range(len(ids)), key=lambda k: lists[k].astype(">u4").tobytes()), np.int64)
        sizes = np.diff(upto)[order]
        new = np.concatenate(([0], np.cumsum(sizes)))
        take = np.repeat(upto[:-1][order] - new[:-1], sizes) + np.arange(new[-1])
        self.ids = ids[order]
        self.docs = Nodes(new, terms[take], counts[take].astype(np.int64), factor[order])
        self.build()

    def build(self) -> None:
        """Split the sorted documents into branches, level by level."""
        docs, sizes = self.docs, np.diff(self.docs.upto)
        spans, self.children = [(0, len(self.ids), 0)], []  # documents from, to, and the number of terms that they share
        for first, last, depth in spans:
            if last - first <= TWIG:
                self.children.append(None)
                continue
            begins = docs.upto[first:last]
            while True:  # go down to the next place where the documents differ
                here = np.where(sizes[first:last] > depth, docs.terms[np.minimum(begins + depth, len(docs.terms) - 1)], -1)
                depth += 1
                if here[0] != here[-1] or here[0] < 0:
                    break
            cuts = runs(here) if here[0] != here[-1] else np.arange(0, last - first, TWIG)  # equal documents are split evenly
            edges = np.append(cuts, last - first) + first
            self.children.append((len(spans), len(spans) + len(cuts)))
            spans.extend((a, b, depth) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()))
        self.spans = spans
        tops = [None] * len(spans)
        for k in range(len(spans) - 1, -1, -1):  # highest counts below each node, from the twigs up
            inner = self.children[k]
            if inner:
                terms, counts = (np.concatenate([part[n] for part in tops[inner[0]:inner[1]]]) for n in (0, 1))
            else:
                a, b = docs.upto[spans[k][0]], docs.upto[spans[k][1]]
                terms, counts = docs.terms[a:b], docs.counts[a:b]
            order = np.argsort(terms, kind="stable")
            new = runs(terms[order])
            tops[k] = (terms[order][new], np.maximum.reduceat(counts[order], new) if len(new) else counts)
        factor = np.array([docs.factor[a:b].min() for a, b, _ in spans])
        self.nodes = Nodes(np.concatenate(([0], np.cumsum([len(t) for t, _ in tops]))), np.concatenate([t for t, _ in tops]),
                           np.concatenate([c for _, c in tops]), factor)

    def search(self, weights: np.ndarray, best: "Best") -> None:
        """Add to ``best`` every document that belongs there, going down the most promising branch first."""
        stack = [(int(self.nodes.bounds(0, 1, weights)[0]), 0)]
        while stack:
            bound, k = stack.pop()
            if bound < best.least:
                continue
            inner = self.children[k]
            if inner:
                bounds = self.nodes.bounds(*inner, weights)
                for at in np.argsort(bounds, kind="stable").tolist():
                    if bounds[at] >= best.least:
                        stack.append((int(bounds[at]), inner[0] + at))
            else:
                first, last, _ = self.spans[k]
                best.add(self.docs.bounds(first, last, weights), self.ids[first:last])


class Best:
    """A query's best documents so far: highest score first, then smallest id."""

    def __init__(self, most: int) -> None:
        self.most, self.least = most, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores, ids = np.concatenate((self.scores, scores[good])), np.concatenate((self.ids, ids[good]))
        order = np.lexsort((ids, -scores))[:self.most]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.most:
            self.least = int(self.scores[-1])


def search_block(docs: DataFrame, texts: list[str | None], most: int, tree_terms: int) -> DataFrame:
    """The ``most`` best documents of each of some query texts: ``item`` (index of the text), ``rank``, ``doc_id`` and ``score``."""
    parts = [(hashes, before) for _, hashes, before in text_terms(pa.array(texts, pa.string()))]
    asked = [hashes[a:b] for hashes, before in parts for a, b in zip(before[:-1], before[1:])]
    vocabulary = np.unique(np.concatenate(asked)) if asked else np.zeros(0, np.uint64)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "item int, rank int, doc_id bigint, score bigint")
    restricted = stored(restricted_terms(docs, vocabulary), "query-terms")
    n_docs, n_terms = restricted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = term_holders(restricted, len(vocabulary))
    worth = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    place = np.empty(len(vocabulary), np.int64)  # terms numbered by falling frequency
    place[np.lexsort((np.arange(len(vocabulary)), -holders))] = np.arange(len(vocabulary))
    queries = []
    for item, hashes in enumerate(asked):
        at, times = np.unique(np.searchsorted(vocabulary, hashes), return_counts=True)
        queries.append((item, place[at], worth[at] * times))
    known = docs.sparkSession.sparkContext.broadcast((place, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, queries = known.value
        best = [Best(most) for _ in queries]
        weights = np.zeros(len(place), np.int64)
        for batch in batches:
            upto = np.concatenate(([0], np.cumsum(batch.column("terms").value_lengths().to_numpy(), dtype=np.int64)))
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(upto, upto[first] + tree_terms, side="right")) - 1)
                part = batch.slice(first, last - first)
                terms, counts = place[part.column("terms").flatten().to_numpy()], part.column("counts").flatten().to_numpy()
                edges = upto[first:last + 1] - upto[first]
                order = np.argsort(np.repeat(np.arange(last - first), np.diff(edges)) * len(place) + terms)
                length = part.column("n_terms").to_numpy()
                factor = np.array([75 + 25 * n * n_docs // n_terms for n in length.tolist()], np.int64)
                tree = DocumentTree(part.column("doc_id").fill_null(NO_ID).to_numpy(), edges, terms[order], counts[order], factor)
                for (_, asked, values), found in zip(queries, best):
                    weights[asked] = values
                    tree.search(weights, found)
                    weights[asked] = 0
                first = last
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([item for item, _, _ in queries], [len(b.ids) for b in best]), pa.int32()),
             pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))], names=["item", "doc_id", "score"])

    found = restricted.where("size(terms) > 0").mapInArrow(run, HITS)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "item", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def search(docs: DataFrame, queries: DataFrame, most: int = 20, block: int = 2000, tree_terms: int = 1_000_000) -> DataFrame:
    """The ``most`` best documents for each row of ``queries`` (``item_id`` and ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has doc_id and text. Equal queries count once; NULL and empty texts, and terms that no document holds, find nothing. Queries are taken
    ``block`` at a time, so that what every task gets doesn't grow with them. Each block reads all documents.
    """
    spark, results = docs.sparkSession, []
    rows = queries.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator()
    while chosen := list(islice(rows, block)):
        names = spark.createDataFrame([Row(item=k, item_id=row["item_id"]) for k, row in enumerate(chosen)],
                                      f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found = search_block(docs, [row["text"] for row in chosen], most, tree_terms)
        results.append(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return docs.select(F.lit(None).cast(queries.schema["item_id"].dataType).alias("item_id"), F.lit(0).alias("rank"),
                           F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("score")).limit(0)
    whole = results[0]
    for part in results[1:]:
        whole = whole.unionByName(part)
    return whole


def benchmark_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that are closest to each benchmark item in words."""
    return search(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
