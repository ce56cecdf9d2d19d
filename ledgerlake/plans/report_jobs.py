"""Report jobs: the stored invoice template run with bound values, a
caller's condition, a chosen tenant as the database, and written as
workbooks; plus the width and shard planning used by the workbook writer."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.functions.literals import spark_sql_string, sql_identifier
from ledgerlake.operators import invoices as inv
from ledgerlake.operators import workbook as wb
from ledgerlake.plans.catalog import namespace_name, warehouse_location
from ledgerlake.plans.sales import INVOICES, ORDERS, PARTS, REGIONS, TAX_PRICES, SalesTables
from ledgerlake.plans.templates import load_template, run_report
from ledgerlake.session import ensure_checkpoint_dir, new_work_path
from ledgerlake.sources.tables import read_table

TEMPLATE = "invoice_tax_summary.sql"
SALES_TABLES = [INVOICES, ORDERS, PARTS, TAX_PRICES, REGIONS]
PERIOD = ["2024-02-01", "2024-03-01"]
BOUND_VALUES = ["2024-02-01", "2024-03-01", "2031-01-01"]
CONDITION = "tenant = 'brn_lake'"
REPORT_TENANT = "brn_north"
TENANT_PERIOD = ["2024-06-01", "2024-07-01"]
SHARD_KEYS = ["tenant", "invoice", "order_id", "invoice_date"]
SHARD_ROWS = 100_000
SUMMARY_COLUMNS = ["tenant", *inv.SUMMARY_COLUMNS]
VARIANT_SALES = "variant_sales.sql"
VARIANT_SALES_TABLES = [ORDERS, PARTS, "inventory_variants"]
KITCHEN_SALES = ["2023-07-01", "2025-07-01", "Kitchen"]
IN_CATEGORY = "category_path LIKE '%{{replace3}}%'"


def sales_database(spark: SparkSession, source: str, tables: Sequence[str] = SALES_TABLES) -> str:
    """A namespace whose sales tables read the Parquet files that are in ``source`` now."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    namespace = f"ll_sales_{digest}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} "
              f"LOCATION {spark_sql_string(warehouse_location(spark, namespace))}")
    for table in tables:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{table} USING parquet "
                  f"LOCATION {spark_sql_string(source.rstrip('/') + '/' + table + '.parquet')}")
        spark.catalog.refreshTable(f"{namespace}.{table}")  # else files that came later stay unseen
    return namespace


def tenant_database(spark: SparkSession, source: str, tenant: str, tables: Sequence[str] = SALES_TABLES) -> str:
    """A namespace holding only ``tenant``'s rows of the given tables, as views.

    Invoices and orders are filtered on their tenant; parts and tax lines
    are those reached through the tenant's orders; other tables are shared.
    Give the orders before the parts, and the parts before the tax lines.
    """
    if not re.fullmatch(r"[A-Za-z0-9_\-]+", tenant):
        raise ValueError(f"not a tenant name: {tenant!r}")
    sales = sales_database(spark, source, tables)
    namespace = namespace_name(f"{sales}_", tenant)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} "
              f"LOCATION {spark_sql_string(warehouse_location(spark, namespace))}")
    views = {
        INVOICES: f"SELECT * FROM {sales}.{INVOICES} WHERE tenant = '{tenant}'",
        ORDERS: f"SELECT * FROM {sales}.{ORDERS} WHERE tenant = '{tenant}'",
        PARTS: f"SELECT p.* FROM {sales}.{PARTS} p LEFT SEMI JOIN {namespace}.{ORDERS} o ON p.order_id = o.id",
        TAX_PRICES: (f"SELECT t.* FROM {sales}.{TAX_PRICES} t "
                     f"LEFT SEMI JOIN {namespace}.{PARTS} p ON t.part_id = p.id"),
    }
    for table in tables:
        body = views.get(table, f"SELECT * FROM {sales}.{table}")
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{sql_identifier(table)} AS {body}")
    return namespace


def invoice_report(spark: SparkSession, source: str, values: list[str], condition: str | None = None,
                   database: str | None = None) -> DataFrame:
    """The stored invoice template filled with ``values`` (and ``condition``)."""
    return run_report(spark, load_template(TEMPLATE), values, condition,
                      database=database or sales_database(spark, source))


def report_with_bound_values_job(spark: SparkSession, source: str,
                                 values: list[str] | None = None) -> DataFrame:
    """The template run with a list of values; the Nth fills ``{{replaceN}}``."""
    return invoice_report(spark, source, values or BOUND_VALUES)


def report_with_condition_job(spark: SparkSession, source: str, condition: str = CONDITION,
                              values: list[str] | None = None) -> DataFrame:
    """The template narrowed by a trusted SQL condition on the kept invoices."""
    return invoice_report(spark, source, values or PERIOD, condition=condition)


def tenant_report_run_job(spark: SparkSession, source: str, tenant: str = REPORT_TENANT,
                          values: list[str] | None = None) -> DataFrame:
    """The template run with one tenant's data as the report's database."""
    report = invoice_report(spark, source, values or TENANT_PERIOD,
                            database=tenant_database(spark, source, tenant))
    return report.select(*inv.SUMMARY_COLUMNS)


def report_column_widths_job(spark: SparkSession, source: str) -> DataFrame:
    """Sheet widths of the monthly summary's columns."""
    monthly = inv.invoice_tax_summary_monthly(*SalesTables.read(spark, source).args())
    return wb.column_widths(monthly.drop("month"))


def workbook_shard_ranges_job(spark: SparkSession, source: str, target_rows: int = SHARD_ROWS) -> DataFrame:
    """Contiguous, balanced shard ranges of the sorted monthly summary."""
    monthly = inv.invoice_tax_summary_monthly(*SalesTables.read(spark, source).args())
    ranges = wb.shard_ranges(spark, monthly, SHARD_KEYS, target_rows)
    return ranges.select("shard", "first_tenant", "first_invoice", "last_tenant", "last_invoice", "rows")


def write_report(spark: SparkSession, sql: str, path: str, values: list[str] | None = None,
                 condition: str | None = None, database: str | None = None,
                 order_by: list[str] | None = None) -> DataFrame:
    """Run any report template and write its result as workbooks under ``path``.

    ``sql`` is the template's text; see :func:`run_report` for the values, the condition and the
    database. The result is computed once, kept in the checkpoint folder, and returned.
    """
    ensure_checkpoint_dir(spark)
    report = run_report(spark, sql, values, condition, database).checkpoint()
    wb.write_workbooks(spark, report, path, order_by=order_by)
    return report


def invoice_tax_workbook_report_job(spark: SparkSession, source: str, values: list[str] | None = None,
                                    path: str | None = None) -> DataFrame:
    """The stored invoice template, written as workbooks; returns the report rows by invoice, ascending."""
    return write_report(spark, load_template(TEMPLATE), path or new_work_path(spark, "workbooks"), values or PERIOD,
                        database=sales_database(spark, source), order_by=["invoice", "tenant", "order_id", "invoice_date"])


def write_branch_reports(spark: SparkSession, sql: str, databases: Mapping[str, str], path: str, values: list[str] | None = None,
                         condition: str | None = None, branch_column: str = "tenant", order_by: Sequence[str] = ()) -> DataFrame:
    """Run any report template on several branches' databases and write one workbook for each branch, named after it.

    ``databases`` gives each branch's database. The reports run as one job and are computed once; all workbooks are written by one more.
    A branch whose report has no rows gets a workbook with only a header. Returns all rows, with the branch in ``branch_column``.
    """
    whole = None
    for branch, database in databases.items():
        report = run_report(spark, sql, values, condition, database)
        report = report.select(F.lit(branch).alias(branch_column), *[F.col(f"`{c}`") for c in report.columns])
        whole = report if whole is None else whole.unionByName(report)
    kept = new_work_path(spark, "branch_reports")
    whole.write.parquet(kept)
    whole = spark.read.schema(whole.schema).parquet(kept)
    wb.write_routed_workbooks(spark, whole, path, branch_column, order_by, expected=list(databases))
    return whole


def branch_report_workbooks_job(spark: SparkSession, source: str, sql: str | None = None, values: list[str] | None = None,
                                condition: str = IN_CATEGORY, path: str | None = None) -> DataFrame:
    """Sales per product in one category and period, for every branch, with a workbook for each."""
    orders = read_table(spark, source, ORDERS)
    tenants = sorted(r[0] for r in orders.select("tenant").distinct().collect())
    databases = {t: tenant_database(spark, source, t, VARIANT_SALES_TABLES) for t in tenants}
    sql, values = sql or load_template(VARIANT_SALES), values or KITCHEN_SALES
    if not databases:  # no branch, no workbook; the report still has its columns
        report = run_report(spark, sql, values, condition, sales_database(spark, source, VARIANT_SALES_TABLES))
        return report.select(F.lit("").alias("tenant"), "*").where(F.lit(False))
    return write_branch_reports(spark, sql, databases, path or new_work_path(spark, "branch_workbooks"), values, condition, order_by=["variant_id"])
