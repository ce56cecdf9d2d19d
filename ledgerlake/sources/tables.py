"""Reading tables from a folder of Parquet files, a catalog or JDBC."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one table whole.

    ``source`` is either a folder holding ``<table>.parquet`` or the prefix
    ``catalog:`` for a table registered in the session catalog
    (``catalog:`` reads ``table`` as a possibly qualified name).
    Column selection and filters applied later are pushed into the scan.
    """
    if source.startswith("catalog:"):
        namespace = source[len("catalog:"):]
        return spark.table(f"{namespace}.{table}" if namespace else table)
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def read_script_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files at ``path``, numbered from 1: ``file_name``, ``line_no``, ``line``.

    Files are told apart by name alone. Large ones are read by several tasks: lines are numbered within
    each split, and one row per split gives the number of lines before it.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
                     F.monotonically_increasing_id().alias("place"), F.regexp_replace("value", r"\r$", "").alias("line")))
    splits = lines.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count("place").alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    return lines.join(splits, ["file_name", "split"]).select(
        "file_name", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table over JDBC, split into ranges of a numeric column.

    Credentials travel in ``properties``, never in the URL. Without a
    partition column the read is a single task, so give one for large tables.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_tables(spark: SparkSession, source: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables, keeping the caller's order."""
    return {name: read_table(spark, source, name) for name in tables}


def table_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: name, position, Spark type and row count.

    Row counts are computed by one aggregate per table; all tables are
    scanned in a single union so Spark schedules them as one job.
    """
    column_rows = []
    for table_name, df in tables.items():
        for ordinal, field in enumerate(df.schema.fields, start=1):
            column_rows.append((table_name, ordinal, field.name, field.dataType.simpleString()))
    columns = spark.createDataFrame(
        column_rows, "table_name string, ordinal int, column_name string, data_type string")
    counts = None
    for table_name, df in tables.items():
        one = df.select(F.lit(table_name).alias("table_name")).groupBy("table_name").agg(
            F.count(F.lit(1)).alias("rows"))
        counts = one if counts is None else counts.unionByName(one)
    # Empty tables still count zero rows.
    result = columns.join(F.broadcast(counts), "table_name", "left")
    return result.select("table_name", "ordinal", "column_name", "data_type",
                         F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
