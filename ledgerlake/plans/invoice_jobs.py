"""Invoice report jobs over a folder of sales tables.

Default periods: the report period is January 2023 for the line-level
views and February 2024 for the filter examples; every job accepts other
``start``/``end`` values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.dates import calendar_day
from ledgerlake.functions.money import scale_money
from ledgerlake.operators import invoices as inv
from ledgerlake.operators.stock import stock_on_hand
from ledgerlake.operators.versions import upsert_latest
from ledgerlake.plans.sales import SalesTables
from ledgerlake.session import new_work_path
from ledgerlake.sources.tables import read_table

REPORT_START = "2023-01-01"
REPORT_END = "2023-02-01"
FILTER_START = "2024-02-01"
FILTER_END = "2024-03-01"


def _current(spark: SparkSession, source: str) -> DataFrame:
    return inv.current_invoices(read_table(spark, source, "customer_invoices"))


def current_invoices_table(spark: SparkSession, source: str, previous: DataFrame | None = None) -> DataFrame:
    """The current-state invoice table: exported versions upserted by id, the latest updated_at wins.

    Pass an earlier result as ``previous`` to bring it up to date with a new export. The table is written
    to a fresh folder each time, so readers of the earlier one aren't disturbed.
    """
    export = read_table(spark, source, "customer_invoices")
    merged = inv.current_invoices(export) if previous is None else upsert_latest(previous, export, "id", "updated_at")
    path = new_work_path(spark, "current_invoices")
    merged.write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def invoice_tax_summary_report(spark: SparkSession, source: str, start: str = REPORT_START,
                               end: str = REPORT_END) -> DataFrame:
    """The flagship per-invoice tax summary for one period."""
    return inv.invoice_tax_summary(*SalesTables.read(spark, source).args(), start, end)


def invoice_tax_summary_monthly_report(spark: SparkSession, source: str) -> DataFrame:
    """The summary for every month of the data at once."""
    return inv.invoice_tax_summary_monthly(*SalesTables.read(spark, source).args())


def sorted_invoice_summary_report(spark: SparkSession, source: str, start: str = REPORT_START,
                                  end: str = REPORT_END) -> DataFrame:
    """The summary in report order: invoice serial ascending, with tie-breaks."""
    return inv.sort_by_invoice(invoice_tax_summary_report(spark, source, start, end))


def invoice_header_amounts_report(spark: SparkSession, source: str, start: str = REPORT_START,
                                  end: str = REPORT_END) -> DataFrame:
    """Subtotal and booked total per report group."""
    return inv.invoice_header_amounts(invoice_tax_summary_report(spark, source, start, end))


def tax_totals_by_type_report(spark: SparkSession, source: str, start: str = REPORT_START,
                              end: str = REPORT_END) -> DataFrame:
    """GST and PST totals per report group."""
    return inv.tax_totals_by_type(invoice_tax_summary_report(spark, source, start, end))


def invoice_tax_lines_report(spark: SparkSession, source: str, start: str = REPORT_START,
                             end: str = REPORT_END) -> DataFrame:
    """The report's line set (pairs of tax line and kept invoice) for one period."""
    return inv.invoice_tax_lines(*SalesTables.read(spark, source).args(), start, end)


def invoices_in_period_report(spark: SparkSession, source: str, start: str = FILTER_START,
                              end: str = FILTER_END) -> DataFrame:
    """Exported invoice rows created in a half-open day range."""
    return inv.filter_date_range(read_table(spark, source, "customer_invoices"), "created_date", start, end)


def non_aborted_invoices_report(spark: SparkSession, source: str) -> DataFrame:
    """Exported invoice rows that are not aborted (NULL status drops)."""
    return inv.non_aborted(read_table(spark, source, "customer_invoices"))


def active_parts_report(spark: SparkSession, source: str) -> DataFrame:
    """Order parts whose status is ACTIVE ignoring case and accents."""
    return inv.active_parts(read_table(spark, source, "order_parts"))


def tax_lines_with_part_report(spark: SparkSession, source: str) -> DataFrame:
    """Tax lines attached to a part."""
    return inv.tax_lines_with_part(read_table(spark, source, "part_tax_prices"))


def tax_lines_with_region_type_report(spark: SparkSession, source: str) -> DataFrame:
    """Tax lines with their region's tax type."""
    return inv.tax_lines_with_region_type(read_table(spark, source, "part_tax_prices"),
                                          read_table(spark, source, "tax_regions"))


def gst_pst_line_buckets_report(spark: SparkSession, source: str) -> DataFrame:
    """Each tax line's rounded tax in its GST or PST bucket."""
    return inv.gst_pst_line_buckets(read_table(spark, source, "part_tax_prices"),
                                    read_table(spark, source, "tax_regions"))


def tax_lines_to_orders_report(spark: SparkSession, source: str) -> DataFrame:
    """Each tax line with its part and order."""
    return inv.tax_lines_to_orders(read_table(spark, source, "part_tax_prices"),
                                   read_table(spark, source, "order_parts"),
                                   read_table(spark, source, "sale_orders"))


def tax_lines_per_invoice_report(spark: SparkSession, source: str) -> DataFrame:
    """Per current invoice, the number of tax lines of its order."""
    return inv.tax_lines_per_invoice(read_table(spark, source, "customer_invoices"),
                                     read_table(spark, source, "order_parts"),
                                     read_table(spark, source, "part_tax_prices"))


def invoice_calendar_day_report(spark: SparkSession, source: str) -> DataFrame:
    """The creation day of each current invoice."""
    return _current(spark, source).select("id", calendar_day("created_date").alias("created_day"))


def scaled_money_amounts_report(spark: SparkSession, source: str) -> DataFrame:
    """Current invoices' stored money as two-place decimals."""
    return _current(spark, source).select(
        "id", scale_money("amount", 10_000).alias("amount_value"),
        scale_money("qb_amount", 100).alias("qb_value"))


def orphan_invoices_report(spark: SparkSession, source: str) -> DataFrame:
    """Current invoices pointing to a missing order."""
    return inv.orphan_invoices(read_table(spark, source, "customer_invoices"),
                               read_table(spark, source, "sale_orders"))


def dropped_tax_lines_report(spark: SparkSession, source: str) -> DataFrame:
    """Tax lines counted by the first reason they miss the report."""
    return inv.dropped_tax_lines(read_table(spark, source, "part_tax_prices"),
                                 read_table(spark, source, "order_parts"),
                                 read_table(spark, source, "sale_orders"),
                                 read_table(spark, source, "tax_regions"))


def invoices_missing_from_report_report(spark: SparkSession, source: str) -> DataFrame:
    """Kept invoices that the monthly summary leaves out, with the reason."""
    return inv.invoices_missing_from_report(*SalesTables.read(spark, source).args())


def invoice_total_mismatch_report(spark: SparkSession, source: str) -> DataFrame:
    """Monthly summary rows whose booked total differs from subtotal plus taxes."""
    return inv.invoice_total_mismatch(invoice_tax_summary_monthly_report(spark, source))


def orders_with_repeated_tax_report(spark: SparkSession, source: str) -> DataFrame:
    """Orders shown on several monthly summary rows."""
    return inv.orders_with_repeated_tax(invoice_tax_summary_monthly_report(spark, source))


def monthly_tax_overview_report(spark: SparkSession, source: str) -> DataFrame:
    """Per tenant and month: report rows and summed money columns."""
    return inv.monthly_tax_overview(invoice_tax_summary_monthly_report(spark, source))


def invoice_tax_by_region_month_report(spark: SparkSession, source: str) -> DataFrame:
    """Tax per tenant, month and region over the report's line set."""
    return inv.invoice_tax_by_region_month(*SalesTables.read(spark, source).args())


def invoice_tax_shared_out_report(spark: SparkSession, source: str) -> DataFrame:
    """Tax per invoice that adds up to each order's tax, for filing."""
    return inv.invoice_tax_shares(*SalesTables.read(spark, source).args())


def stock_on_hand_by_warehouse_report(spark: SparkSession, source: str) -> DataFrame:
    """Current stock of every variant in every branch warehouse."""
    return stock_on_hand(read_table(spark, source, "stock_levels"))
