"""Merging the databases of many branches into one that a single server can load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ledgerlake.operators.dump import dump_tables
from ledgerlake.operators.scripts import restore_scripts
from ledgerlake.session import new_work_path

#: Columns that name a row of another table by its id.
REFERENCES = {"order_id": "tbl_order", "part_id": "tbl_part", "tax_region_id": "tbl_tax_region"}
INVOICES = "tbl_customer_invoice"
#: Beside each merged row: the database it came from, and its id and references there.
ORIGIN = "_origin"
_ROWS_OF_PARTITION = 33  # monotonically_increasing_id keeps the row's place in these low bits


@dataclass
class MergedDatabase:
    """``tables``: the merged tables, typed as declared. ``traced``: the same with ``_origin``. ``left_out``: databases that weren't restored whole.

    ``dump``: the folder of the replayable script.
    """

    tables: dict[str, DataFrame]
    traced: dict[str, DataFrame]
    left_out: DataFrame
    dump: str


def new_ids(rows: DataFrame, column: str, path: str) -> DataFrame:
    """Number the distinct (database, id) pairs of a table from 1, without a global sort: ``_database``, ``_old`` (as text) and ``_new``.

    The pairs are written to ``path`` with their partition and place, so that a repeated task can't number them otherwise.
    """
    pairs = rows.where(F.col(f"`{column}`").isNotNull()).select(F.col("database").alias("_database"), F.col(f"`{column}`").cast("string").alias("_old")).distinct()
    pairs.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.schema("_database string, _old string, _place bigint").parquet(path)
    placed = placed.withColumn("_part", F.shiftright("_place", _ROWS_OF_PARTITION))
    # One row for each partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count("*").alias("_rows")).select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_place").bitwiseAND((1 << _ROWS_OF_PARTITION) - 1)
    return placed.join(offsets, "_part").select("_database", "_old", (F.col("_offset") + place + 1).alias("_new"))


def merge_databases(spark: SparkSession, path: str, output: str | None = None) -> MergedDatabase:
    """Merge the databases restored from each one's latest script file in ``path``.

    Equally named tables become one, repeated rows included. Two rows of a table share a new ``id`` exactly when they shared
    database and old id. ``REFERENCES`` lead to the new ids; those that led nowhere become NULL. NULLs stay.
    Databases with a rejected statement are left out, and named in ``left_out`` under ``output``.
    """
    output = output or new_work_path(spark, "merged_database")
    restored = restore_scripts(spark, path, latest_only=True)
    failed = restored.failed_files()
    restored.files.join(failed, "file_name", "left_semi").select("database").write.parquet(f"{output}/left_out")
    rows = {name: restored.table(name).join(failed, "file_name", "left_anti").drop("file_name") for name in sorted({s.table for s in restored.shapes})}
    numbered = {}
    for name, df in rows.items():
        column = next((c for c in df.columns if c.lower() == "id"), None)
        if column:
            numbered[name] = new_ids(df, column, f"{output}/ids/{name}")
    tables, traced = {}, {}
    for name, df in rows.items():
        fields = [f for f in df.schema.fields if f.name != "database"]
        targets = {f.name: name if f.name.lower() == "id" else REFERENCES[f.name.lower()] for f in fields if f.name.lower() in {"id", *REFERENCES}}
        merged = df.withColumn(ORIGIN, F.struct("database", *[F.col(f"`{column}`") for column in targets]))
        for column, target in targets.items():
            dtype = df.schema[column].dataType
            if target in numbered:
                known = numbered[target]
                merged = merged.join(known, (F.col("database") == known["_database"]) & (F.col(f"`{column}`").cast("string") == known["_old"]), "left")
                merged = merged.withColumn(column, F.col("_new").cast(dtype)).drop("_database", "_old", "_new")
            else:
                merged = merged.withColumn(column, F.lit(None).cast(dtype))
        merged = merged.select(*[f"`{f.name}`" for f in fields], ORIGIN)
        merged.write.parquet(f"{output}/tables/{name}")
        tables[name] = spark.read.schema(T.StructType(fields)).parquet(f"{output}/tables/{name}")
        traced[name] = spark.read.schema(T.StructType([*fields, merged.schema[ORIGIN]])).parquet(f"{output}/tables/{name}")
    if tables:
        dump_tables(spark, tables.items(), f"{output}/dump", disable_fk=True)
    return MergedDatabase(tables, traced, spark.read.schema("database string").parquet(f"{output}/left_out"), f"{output}/dump")


def merged_invoices(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Every invoice of the merged database, with its origin and the serial of the order that it now leads to.

    If several orders have that id, the smallest serial is shown.
    """
    merged = merge_databases(spark, path, output)
    if INVOICES not in merged.tables:
        return spark.createDataFrame([], "database string, old_id bigint, old_order_id bigint, id bigint, order_id bigint, order_serial string, "
                                         "search_serial string, amount bigint, qb_amount bigint, created_date timestamp_ntz, status string")
    serials = merged.tables["tbl_order"].groupBy(F.col("id").alias("order_id")).agg(F.min("search_serial").alias("order_serial"))
    return merged.traced[INVOICES].join(serials, "order_id", "left").select(
        f"{ORIGIN}.database", F.col(f"{ORIGIN}.id").alias("old_id"), F.col(f"{ORIGIN}.order_id").alias("old_order_id"),
        "id", "order_id", "order_serial", "search_serial", "amount", "qb_amount", "created_date", "status")
