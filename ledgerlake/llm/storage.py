"""Intermediate results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.session import new_work_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Later steps then read files that outlive any executor, and the work
    before this point is never repeated.
    """
    path = new_work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def aliased(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns, each under the name that an operator works with."""
    return df.select(*[F.col(f"`{name}`").alias(alias) for alias, name in columns.items()])


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in ``ids``, with all their columns. Rows with a NULL id stay."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
