"""Groups of near-equal documents by the exact Jaccard similarity of their shingle sets.

1. Each set is cut into slices by a hash, a few more than the number of shingles in which two
   sets of that size may differ. So two similar sets agree on several whole slices. Each set can then do without
   those of its slices that most documents hold, such as parts of a common licence text: of the slices that two
   similar sets share, the rarest is kept by both. Documents that agree on a kept one go into the same group; no link leads out of a group.
2. A group is opened in blocks of bounded size. For a block, the shingles of its members form a
   token matrix. The block's token union bounds how much a query can share with any member, and only
   queries that may qualify are multiplied with the matrix, which gives all exact overlaps.
3. In a group of several blocks, a few documents are first sent to every block; most of a large
   group of near copies is then linked. For the documents outside its largest part, each block's union of slices is stored. A
   document that shares too few slices with it has too little in common with all of the block, so only blocks that may qualify get its set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlake.llm.arrays import STEP, mix
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.shingles import shingle_sets, sums
from ledgerlake.llm.storage import stored, without_ids

SETS = "doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint"
SLICES = "slice bigint, doc_id bigint, own_class boolean, least int"
LINKS = "a bigint, b bigint"


def _batch(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                      names=[part.split()[0] for part in schema.split(", ")])


def set_digests(docs: DataFrame, width: int) -> DataFrame:
    """Size and 128-bit digest of every document's shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, edges in shingle_sets(batch.column("text"), width):
                yield _batch(SETS, batch.column("doc_id").slice(first, len(edges) - 1), np.diff(edges),
                             sums(mix(hashes), edges).view(np.int64), sums(mix(hashes ^ STEP), edges).view(np.int64))

    return docs.select("doc_id", "text").mapInArrow(run, SETS)


def slices_of(hashes: np.ndarray, edges: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of some shingle sets, joined and cut at ``edges``, with the index of each slice's set.

    The third array tells for each set on how many of these slices it agrees at least with any similar set that is sliced for the same class.

    Sets of similar size share a size class or have neighbouring ones, so each set is sliced for its own class and the next smaller.
    """
    step = math.log(100 / percent)
    # Two sets of at most n shingles that are similar enough differ in at most this many.
    differing = lambda n: np.floor(n * (100 - percent) / percent + 1e-6).astype(np.int64)
    sizes = np.diff(edges)
    rows = np.flatnonzero(differing(sizes) > 0)  # smaller sets are similar only if equal
    own = np.floor(np.log(np.maximum(sizes, 1)) / step + 1e-9).astype(np.int64)
    mixed = mix(hashes + STEP)
    for size_class in (own, own - 1):
        slices = np.zeros(len(sizes), np.int64)
        slices[rows] = differing(np.exp((size_class[rows] + 1) * step)) + 1
        spare = np.where(slices > 0, 2 + slices // 4, 0)
        slices += spare
        base = np.cumsum(slices) - slices
        of = np.repeat(slices, sizes)
        chosen = of > 0
        place = np.repeat(base, sizes)[chosen] + (hashes[chosen] % of[chosen].astype(np.uint64)).astype(np.int64)
        content = np.zeros(int(slices.sum()), np.uint64)
        np.add.at(content, place, mixed[chosen])
        number = (np.arange(len(content)) - np.repeat(base, slices)).astype(np.uint64)
        classes = np.repeat(size_class, slices).astype(np.uint64)
        # Similar sets agree on more slices than are spare. Empty ones say little and
        # count only where a set has so many that it may agree on no others.
        filled = np.bincount(place, minlength=len(content)) > 0
        empty = slices - sums(filled.astype(np.int64), np.append(base, len(content)))
        kept = filled | np.repeat(empty > spare, slices)
        least = np.maximum(spare + 1 - empty, 1)
        yield mix(content + mix(number * STEP + classes)).view(np.int64)[kept], np.repeat(np.arange(len(sizes)), slices)[kept], least


def set_slices(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row for each slice of each document's set; see :func:`block_slices` for ``own_class`` and ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, hashes, edges in shingle_sets(batch.column("text"), width):
                for kind, (slices, row, least) in enumerate(slices_of(hashes, edges, percent)):
                    yield _batch(SLICES, slices, ids[first + row], np.full(len(row), kind == 0), least[row].astype(np.int32))

    return docs.select("doc_id", "text").mapInArrow(run, SLICES)


def _held_by_several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose slice another row has too; rows are sorted by slice."""
    last, passed = None, False  # the row before this batch, and whether it was passed on
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks().to_batches()[0]
        slices = rows.column(0).to_numpy()
        same = slices[1:] == slices[:-1]
        several = np.append(False, same) | np.append(same, False)
        last, ends_shared = rows.slice(len(rows) - 1), bool(several[-1])
        several[0] &= not passed
        passed = ends_shared
        if several.any():
            yield rows.filter(pa.array(several))


def telling_slices(slices: DataFrame) -> DataFrame:
    """Slices without those that say least: a set that shares ``least`` slices with any similar one can miss ``least - 1``.

    It misses the ones that most documents hold. All sets rank slices alike, so the rarest slice that two similar sets share stays in both.
    """
    shared = stored(slices.repartition("slice").sortWithinPartitions("slice").mapInArrow(_held_by_several, SLICES), "shared-slices")
    holders = shared.groupBy("slice").agg(F.count(F.lit(1)).alias("holders"))
    order = Window.partitionBy("doc_id", "own_class", "least").orderBy(F.desc("holders"), "slice")
    return shared.join(holders, "slice").withColumn("rank", F.row_number().over(order)).where("rank >= least").select("slice", "doc_id")


def block_slices(members: DataFrame, percent: int) -> DataFrame:
    """The slices of clustered sets, with the document, cluster and block of each.

    ``own_class`` tells a document's two kinds of slices apart, and ``least`` is the number of one kind that it shares with any similar set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                sets = [np.frombuffer(data.as_buffer(), np.uint64) for data in part.column("shingles")]
                edges = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))
                for kind, (slices, row, least) in enumerate(slices_of(np.concatenate(sets), edges, percent)):
                    own = part.drop_columns("shingles").take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array(slices), pa.array(np.full(len(row), kind == 0)), pa.array(least[row])],
                                                     names=["doc_id", "cluster", "block", "slice", "own_class", "least"])

    return members.select("doc_id", "cluster", "block", "shingles").mapInArrow(run, "doc_id bigint, cluster bigint, block int, slice bigint, own_class boolean, least bigint")


def _first_of_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each document to the first one with the same slice; rows are sorted by slice and document."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        slices, docs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if last is not None:
            slices, docs = np.append(last[0], slices), np.append(last[1], docs)
        new = np.append(True, slices[1:] != slices[:-1])
        leader = docs[np.flatnonzero(new)][np.cumsum(new) - 1]
        last = slices[-1], leader[-1]
        pairs = np.unique(np.stack((leader, docs), axis=1)[leader != docs], axis=0)
        if len(pairs):
            yield _batch(LINKS, np.ascontiguousarray(pairs[:, 0]), np.ascontiguousarray(pairs[:, 1]))


def linked_pairs(sets: list[np.ndarray], queries: np.ndarray, percent: int, columns: int = 1024,
                 queries_at_once: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, member) of similar sets in a block. ``queries`` flags the rows that are compared with all rows."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    tokens, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[column] > 1  # tokens of one member alone are in no overlap
    possible = np.bincount(row[shared], minlength=len(sets))
    asked = np.flatnonzero(queries & (100 * possible >= percent * sizes))
    members = np.flatnonzero(100 * possible >= percent * sizes)
    if not len(asked) or len(members) < 2:
        return
    number = np.cumsum(counts > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    place = np.full(len(sets), -1)
    place[members] = np.arange(len(members))
    for first in range(0, len(asked), queries_at_once):
        some = asked[first:first + queries_at_once]
        overlap = np.zeros((len(some), len(members)), np.float32)
        for low in range(0, int(column[-1]) + 1, columns):
            part = slice(*np.searchsorted(column, (low, low + columns)))
            matrix = np.zeros((len(members), columns), np.float32)
            inside = place[row[part]] >= 0
            matrix[place[row[part]][inside], column[part][inside] - low] = 1
            overlap += matrix[place[some]] @ matrix.T
        union = sizes[some][:, None] + sizes[members] - overlap
        a, b = np.nonzero(100 * overlap >= percent * union)
        yield some[a], members[b]


def roots(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest row that each row reaches through the pairs."""
    label = np.arange(size)
    for a, b in pairs:
        while True:
            low = np.minimum(label[a], label[b])
            before = label.copy()
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
            label = label[label]
            if (label == before).all():
                break
    return label


def open_groups(rows: DataFrame, percent: int, most_queries: int) -> DataFrame:
    """Compare the sets of each block; rows are (cluster, block, doc_id, query, shingles).

    Where a block has members that ask nothing, its queries meet these in turns of ``most_queries``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, flags, sets, silent = None, [], [], [], 0

        def close() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                docs = np.array(ids)
                label = roots(len(ids), linked_pairs(sets, np.array(flags), percent))
                moved = np.flatnonzero(label != np.arange(len(ids)))
                if len(moved):
                    yield _batch(LINKS, docs[label[moved]], docs[moved])

        for batch in batches:
            for cluster, block, doc, flag, data in zip(*batch.columns, strict=True):
                if (cluster.as_py(), block.as_py()) != key:
                    yield from close()
                    key, ids, flags, sets = (cluster.as_py(), block.as_py()), [], [], []
                    silent = 0  # members that ask nothing; they come first
                if silent and len(ids) - silent >= most_queries:
                    yield from close()
                    del ids[silent:], flags[silent:], sets[silent:]
                silent += not flag.as_py()
                ids.append(doc.as_py())
                flags.append(flag.as_py())
                sets.append(np.frombuffer(data.as_buffer(), np.uint64))
        yield from close()

    return (rows.select("cluster", "block", "doc_id", "query", "shingles").repartition("cluster", "block")
            .sortWithinPartitions("cluster", "block", "query", "doc_id").mapInArrow(run, LINKS))


def id_filter(ids: DataFrame, bits: int = 26) -> np.ndarray:
    """Flags (2**bits of them, 8 MB) that are set for the hash of every ``doc_id`` in ``ids``.

    Looking an id up tells at once that it isn't in a table, however large, or that it may be.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2**bits))
    words = ids.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) as int))")).alias("flags")).toArrow()
    found = np.zeros(2**(bits - 6), np.int64)
    found[words["word"].to_numpy()] = words["flags"].to_numpy()
    return found


def clustered_sets(docs: DataFrame, clusters: DataFrame, width: int, block_shingles: int, block_docs: int) -> DataFrame:
    """The shingle sets of all documents in clusters of two or more, each with its block.

    Most documents are in no such cluster. They are left out where they are read, by a filter of fixed size, so that only wanted sets are shuffled.
    """
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("total"))
    sizes = sizes.where("members > 1").select("cluster", "members", F.ceil(F.greatest(
        F.col("total") / block_shingles, F.col("members") / block_docs)).cast("int").alias("blocks"))
    wanted = stored(clusters.join(sizes, "cluster").select("doc_id", "cluster", "members", "blocks"), "clustered-ids")
    known = docs.sparkSession.sparkContext.broadcast(id_filter(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((known.value[place >> 6] >> (place & 63)) & 1 == 1))
            for first, hashes, edges in shingle_sets(batch.column("text"), width):
                own = batch.column("doc_id").slice(first, len(edges) - 1)
                data = pa.Array.from_buffers(pa.binary(), len(own), [
                    None, pa.py_buffer((edges * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(hashes))])
                yield pa.RecordBatch.from_arrays([own, data], names=["doc_id", "shingles"])

    sets = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(2**26)).alias("place")).mapInArrow(run, "doc_id bigint, shingles binary")
    return sets.join(wanted, "doc_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))


def to_other_blocks(members: DataFrame) -> DataFrame:
    """Copies of ``members``, as queries, for all blocks of their cluster but their own."""
    return (members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("other <> block")
            .drop("block").withColumnRenamed("other", "block").withColumn("query", F.lit(True)))


def links_within(members: DataFrame, percent: int, guides: int, block_docs: int) -> DataFrame:
    """Links that connect all similar documents of each cluster."""
    several = members.where("blocks > 1")
    # Hash-picked guides, about as many for a cluster of any size, tie the blocks of near copies together.
    picked = several.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.ceil(F.col("members") / guides)) == 0)
    links = stored(open_groups(members.withColumn("query", F.lit(True)).unionByName(to_other_blocks(picked)), percent, block_docs), "links")
    if several.isEmpty():
        return links
    parts = several.select("cluster", "doc_id").join(connected_components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left")
    parts = parts.select("cluster", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    largest = parts.groupBy("cluster", "part").count().groupBy("cluster").agg(F.max_by("part", F.struct("count", "part")).alias("part"))
    outside = parts.join(largest, ["cluster", "part"], "left_anti").select("doc_id")
    asked = several.join(outside, "doc_id", "left_semi")
    unions = block_slices(several, percent).select("cluster", "slice", F.col("block").alias("other")).distinct()
    open_to = stored(block_slices(asked, percent).join(unions, ["cluster", "slice"]).where("other <> block")
                     .groupBy("doc_id", "cluster", "other", "own_class").agg(F.count(F.lit(1)).alias("shared"), F.max("least").alias("least"))
                     .where("shared >= least").select("doc_id", "cluster", "other").distinct(), "qualifying-blocks")
    sent = asked.drop("block", "cluster").join(open_to, "doc_id").withColumnRenamed("other", "block").withColumn("query", F.lit(True))
    opened = several.join(open_to.select("cluster", F.col("other").alias("block")).distinct(), ["cluster", "block"], "left_semi")
    late = open_groups(opened.withColumn("query", F.lit(False)).unionByName(sent), percent, block_docs)
    return links.unionByName(late)


def similar_groups(docs: DataFrame, width: int = 3, percent: int = 90, block_shingles: int = 1_000_000,
                   guides: int = 64, block_docs: int = 8_000) -> DataFrame:
    """For each document (doc_id, text): the size of its shingle set and its component of similar documents.

    Two documents are linked if their sets' intersection is at least ``percent`` hundredths of the union. The
    component is the smallest id that links lead to. NULL, empty and blank texts have no shingles and no links. Rows that are
    equal in id and text give one row; rows without an id are left out.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    sets = stored(set_digests(docs, width).distinct(), "shingle-sets")
    digest = ["digest_a", "digest_b", "n_shingles"]
    equal = sets.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first_id"))
    near = (telling_slices(set_slices(docs, width, percent)).repartition("slice").sortWithinPartitions("slice", "doc_id")
            .mapInArrow(_first_of_slice, LINKS))
    clusters = connected_components(near).select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"))
    # Of documents with equal sets, the one with the smallest id stands for all.
    clusters = stored(clusters.join(equal.select(F.col("first_id").alias("doc_id"), "n_shingles"), "doc_id"), "clusters")
    members = stored(clustered_sets(docs, clusters, width, block_shingles, block_docs), "clustered-sets")
    found = connected_components(links_within(members, percent, guides, block_docs))
    return (sets.join(equal, digest, "left").join(found, F.col("first_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group of similar ones: that of the smallest id."""
    others = similar_groups(docs, width, percent).where("component_id <> doc_id").select("doc_id")
    return without_ids(docs, others)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """For each document: its number of distinct shingles and its component of near-equal documents."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"))
