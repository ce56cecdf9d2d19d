"""Dump, reload and catalogue jobs over a folder of tables.

Jobs that write (dumps, reloads) put their output in a fresh folder under
the session's shared folder (``spark.checkpoint.dir``) and return a small
DataFrame describing what they wrote, or the reloaded table itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.functions.literals import bit_to_int, sql_string_literal
from ledgerlake.operators import dump as dp
from ledgerlake.session import new_work_path, shared_dir
from ledgerlake.sources.tables import read_table, table_catalog

# Source-database types of the catalogue's BIT columns.
VARIANT_SOURCE_TYPES = {"flags": "bit(16)", "is_active": "bit(1)"}

INVENTORY_TABLES = ["tax_regions", "inventory_variants", "stock_levels"]
SHARED_TABLES = ["region", "nation", "customer", "orders"]
SALES_TABLES = ["tax_regions", "sale_orders", "customer_invoices", "order_parts", "part_tax_prices",
                "inventory_variants", "stock_levels", "backup_lines", "user_edits"]

# A spreadsheet cell holds at most this many characters.
MAX_CELL_CHARS = 32_767


def inventory_variants(spark: SparkSession, source: str) -> DataFrame:
    """The product catalogue with its BIT columns marked."""
    return dp.with_source_types(read_table(spark, source, "inventory_variants"), VARIANT_SOURCE_TYPES)


def _read(spark: SparkSession, source: str, name: str) -> DataFrame:
    return inventory_variants(spark, source) if name == "inventory_variants" else read_table(spark, source, name)


def new_namespace(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A fresh catalog namespace and its location under the shared folder."""
    name = f"ll_{purpose}_{uuid.uuid4().hex[:10]}"
    return name, f"{shared_dir(spark)}/ledgerlake/warehouse/{name}.db"


def render_insert_statements_report(spark: SparkSession, source: str, table: str = "tax_regions",
                                    key: str = "id") -> DataFrame:
    """Each row of a table as one INSERT statement."""
    return dp.insert_statements(_read(spark, source, table), table, keep=[key])


def sql_literal_text_report(spark: SparkSession, source: str) -> DataFrame:
    """SQL literals of the orders' free-text note and customer code."""
    orders = read_table(spark, source, "sale_orders")
    return orders.select("id", sql_string_literal("note").alias("note_literal"),
                         sql_string_literal("customer_code").alias("customer_literal"))


def bit_flags_as_integers_report(spark: SparkSession, source: str) -> DataFrame:
    """The catalogue's BIT columns as unsigned integers."""
    variants = read_table(spark, source, "inventory_variants")
    return variants.select("id", bit_to_int("flags").cast("bigint").alias("flags_value"),
                           F.col("is_active").cast("int").alias("is_active_bit"))


def dump_variant_statements_report(spark: SparkSession, source: str) -> DataFrame:
    """INSERT statements of the product catalogue."""
    return dp.insert_statements(inventory_variants(spark, source), "inventory_variants", keep=["id"])


def dump_table_set(spark: SparkSession, source: str, tables: list[str], truncate: bool,
                   disable_fk: bool, path: str | None = None) -> DataFrame:
    """Dump ``tables`` (in order) from ``source`` into ``path`` (a new folder by default)."""
    path = path or new_work_path(spark, "dump")
    return dp.dump_tables(spark, [(t, _read(spark, source, t)) for t in tables], path,
                          truncate=truncate, disable_fk=disable_fk)


def dump_inventory_tables_job(spark: SparkSession, source: str, path: str | None = None) -> DataFrame:
    """The inventory dump: truncation and foreign-key guard on."""
    return dump_table_set(spark, source, INVENTORY_TABLES, truncate=True, disable_fk=True, path=path)


def dump_shared_tables_job(spark: SparkSession, source: str, path: str | None = None) -> DataFrame:
    """A dump with the default flags: no truncation, no guard."""
    return dump_table_set(spark, source, SHARED_TABLES, truncate=False, disable_fk=False, path=path)


def _reload(spark: SparkSession, source: str, table: str, truncate: bool) -> DataFrame:
    namespace, location = new_namespace(spark, "reload")
    dp.ensure_namespace(spark, namespace, location)
    target = f"{namespace}.{table}"
    dp.reload_table(spark, _read(spark, source, table), target, truncate=False)
    path = new_work_path(spark, "dump")
    dp.dump_tables(spark, [(table, _read(spark, source, table))], path, truncate=truncate)
    dp.replay_dump(spark, path, namespace, location)
    return spark.table(target)


def reload_table_truncate_job(spark: SparkSession, source: str) -> DataFrame:
    """Load the catalogue into a table, then replay its truncating dump into it."""
    return _reload(spark, source, "inventory_variants", truncate=True)


def reload_table_append_job(spark: SparkSession, source: str) -> DataFrame:
    """Load the stock snapshots into a table, then replay their appending dump into it."""
    return _reload(spark, source, "stock_levels", truncate=False)


def dump_restore_roundtrip_job(spark: SparkSession, source: str, table: str = "stock_levels") -> DataFrame:
    """Dump a table, restore the dump into an empty namespace, return the restored rows."""
    path = new_work_path(spark, "dump")
    dp.dump_tables(spark, [(table, _read(spark, source, table))], path, truncate=True)
    namespace, location = new_namespace(spark, "restore")
    loaded = dp.replay_dump(spark, path, namespace, location)
    return spark.table(loaded[table])


def dump_catalogue_roundtrip_job(spark: SparkSession, source: str) -> DataFrame:
    """Dump the product catalogue and restore it into an empty namespace; the
    restored rows must equal the source, text, BIT flags and times included."""
    return dump_restore_roundtrip_job(spark, source, table="inventory_variants")


def table_scan_catalog_report(spark: SparkSession, source: str) -> DataFrame:
    """Column names, types and row counts of the nine sales tables."""
    return table_catalog(spark, {t: read_table(spark, source, t) for t in SALES_TABLES})


def oversized_cells(df: DataFrame, key: str, columns: list[str], limit: int = MAX_CELL_CHARS) -> DataFrame:
    """Cells longer than ``limit`` characters (code points): key, column_name, char_length."""
    stacked = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.length(c).alias("char_length")) for c in columns
    ])).alias("_cell"))
    return stacked.select(key, "_cell.column_name",
                          F.col("_cell.char_length").cast("int").alias("char_length")) \
                  .where(F.col("char_length") > limit)


def oversized_cell_check_report(spark: SparkSession, source: str) -> DataFrame:
    """Catalogue text cells too long for a spreadsheet cell."""
    return oversized_cells(read_table(spark, source, "inventory_variants"), "id",
                           ["sku", "name", "category_path", "description"])
