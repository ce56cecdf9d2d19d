"""Exact duplicates by sorting whole texts.

Texts are normalised and range-partitioned between sampled splitters. The sort
key starts with the text's first bytes, so the samples on the driver stay small;
a digest of the whole text and the row's id follow. Equal texts therefore stand
next to each other, and a group that holds a large share of all rows spreads over
several partitions. Each partition is sorted externally, and neighbours are
compared in full. Runs that touch a partition's edge are joined by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm.storage import stored

BLANK_RUN = r"[\x20\x09-\x0D]+"
MARKS = "keep_id bigint, run_size bigint, leads boolean, edge bigint, edge_text string"


def normalised(text: str) -> F.Column:
    """The text with each run of blanks as one space; NULL is the empty text."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANK_RUN, " ")


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of equal neighbours in one sorted partition.

    Each row gets its run's smallest id and size, and whether it leads the run. A
    run at the partition's start or end also gets a number, and its first row the text.
    """
    partition = TaskContext.get().partitionId()
    held: list[pa.RecordBatch] = []  # the rows of the run that is still open
    text, first_run = None, True

    def out(rows: pa.RecordBatch, starts: np.ndarray, edge: int | None, edge_text: str | None) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, len(rows)))
        lead = np.zeros(len(rows), dtype=bool)
        lead[starts] = True
        texts = pa.array([edge_text], pa.string()) if edge is not None else pa.array([], pa.string())
        return pa.RecordBatch.from_arrays(
            [rows.column("row"), rows.column("id").take(pa.array(np.repeat(starts, sizes))),
             pa.array(np.repeat(sizes, sizes)), pa.array(lead), pa.array([edge] * len(rows), pa.int64()),
             pa.concat_arrays([texts, pa.nulls(len(rows) - len(texts), pa.string())])],
            names=["row", "keep_id", "run_size", "leads", "edge", "edge_text"])

    def close(number: int) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        return out(rows, np.array([0]), 2 * partition + number, text)

    for batch in batches:
        if not len(batch):
            continue
        texts, rows = batch.column("text"), batch.select(["id", "row"])
        same = np.empty(len(batch), dtype=bool)
        same[0] = texts[0].as_py() == text
        same[1:] = pc.equal(texts.slice(1), texts.slice(0, len(batch) - 1)).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(~same)
        if not len(starts):
            held.append(rows)
            continue
        if starts[0]:
            held.append(rows.slice(0, starts[0]))
        if held:
            if first_run:
                yield close(0)
            else:
                whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                yield out(whole, np.array([0]), None, None)
            first_run = False
        if len(starts) > 1:
            done = rows.slice(starts[0], starts[-1] - starts[0])
            if first_run:  # the partition's first run ends within its first batch
                held = [done.slice(0, starts[1] - starts[0])]
                text = texts[int(starts[0])].as_py()
                yield close(0)
                first_run = False
                done = done.slice(starts[1] - starts[0])
                starts = starts[1:]
            if len(done):
                yield out(done, starts[:-1] - starts[0], None, None)
        held, text = [rows.slice(starts[-1])], texts[int(starts[-1])].as_py()
    if held:
        yield close(1)


def duplicate_groups(docs: DataFrame, columns: list[str], doc_id: str = "doc_id", text: str = "text",
                     only_kept: bool = False) -> DataFrame:
    """Every row's group of equal texts, found by content sort.

    Returns the given ``columns`` of ``docs`` as struct ``row``, with ``keep_id`` (the group's
    smallest id), ``group_size``, ``kept`` (true for one row of each group) and ``text_sha256``. A NULL text equals an empty one. A NULL id counts as larger than
    any other. Of rows that are equal in id and text, one is kept. ``only_kept`` leaves out the other rows.
    """
    normal = normalised(text)
    keyed = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"),
                        F.substring(normal, 1, 32).alias("head"), F.sha2(normal, 256).alias("digest"),
                        F.struct(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("own")).alias("row"))
    order = [F.col("head"), F.col("digest"), F.col("id").asc_nulls_last()]
    ordered = (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
               .select("id", normalised("text").alias("text"),
                       F.col("row").withField("text_sha256", F.col("digest")).alias("row")))
    row_type = ordered.schema["row"].dataType.simpleString()
    marked = ordered.mapInArrow(_mark_runs, f"row {row_type}, {MARKS}")
    if only_kept:
        marked = marked.where("leads")
    marked = stored(marked, "equal-texts")
    # At most two runs of each partition touch its edges; those of one text belong together.
    edges = marked.where("edge_text is not null").select("edge", "edge_text", "keep_id", "run_size")
    joined = edges.groupBy("edge_text").agg(F.min(F.struct("edge", "keep_id")).alias("first"),
                                            F.sum("run_size").alias("group_size"))
    joined = edges.select("edge", "edge_text").join(joined, "edge_text").drop("edge_text")
    inner = marked.where("edge is null").select(
        "row", "keep_id", F.col("run_size").alias("group_size"), F.col("leads").alias("kept"))
    outer = marked.where("edge is not null").select("row", "leads", "edge").join(joined, "edge").select(
        "row", "first.keep_id", "group_size", (F.col("leads") & (F.col("edge") == F.col("first.edge"))).alias("kept"))
    found = inner.unionByName(outer).select(F.col("row.own").alias("row"), "keep_id", "group_size", "kept", "row.text_sha256")
    return found.where("kept") if only_kept else found


def without_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row of each group of equal texts, that of the smallest id."""
    kept = duplicate_groups(docs, docs.columns, doc_id, text, only_kept=True)
    return kept.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For each document: the copy that stays, its group's size and the text's digest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return duplicate_groups(docs, ["doc_id"]).select(
        "row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
