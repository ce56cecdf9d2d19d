"""The invoice tax report and the operators it is built from.

Inputs follow the sales schema: ``invoices`` (id, order_id, tenant,
search_serial, amount, qb_amount, created_date, status, updated_at),
``orders`` (id, search_serial, tenant), ``parts`` (id, order_id, status),
``tax_prices`` (part_id, tax_region_id, rate, taxable_amount, price) and
``regions`` (id, tax_type). ``tenant``, ``id`` and ``updated_at`` are
optional: without them the report has no tenant column and no version step.

Report semantics: a tax line joins its part (which must be ACTIVE), the
part's order, its tax region and *every* kept invoice of that order, so an
order with two invoices shows its whole tax on each. Line taxes are rounded
to cents one by one, then summed. Status and tax-type tests ignore case and
accents but not spaces.

Plan shape: because every invoice of an order receives the order's whole
tax, line taxes are first summed per order (a combining aggregate, so a hot
order holding a tenth of all lines collapses to one row per task before
the shuffle), and only then joined to the order's invoices. The join of
lines to invoices is therefore one row per order, never one per line.
Parts meet orders and invoices before they meet tax lines: the largest table
is read once and joined on its part, of which none has a large share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.dates import day_range, month_start
from ledgerlake.functions.money import MONEY_TYPE, scale_money, tax_bucket
from ledgerlake.functions.text import text_differs, text_equals
from ledgerlake.operators.versions import latest_versions

GST = "CAGST"
PST = "CAPST"
ACTIVE = "ACTIVE"
ABORTED = "ABORTED"

# An order with more parts than this is dealt out to several tasks where its parts meet its invoices.
PIECE_PARTS = 200_000

SUMMARY_COLUMNS = ["invoice", "invoice_date", "order_id", "subtotal", "total_gst",
                   "total_pst", "total_amount"]


def _has(df: DataFrame, name: str) -> bool:
    return name in df.columns


# --------------------------------------------------------------------------- filters

def current_invoices(invoices: DataFrame) -> DataFrame:
    """Current state of exported invoices: per id, the version with the latest updated_at."""
    return latest_versions(invoices, "id", "updated_at")


def current_invoices_in_period(invoices: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Current invoice versions created on days in ``[start, end)``.

    Equal to filtering :func:`current_invoices` by the period, without
    ranking every version of every invoice: the latest time per id is a
    two-column aggregate (combined map-side), and only the period's rows,
    filtered in the Parquet scan, carry their full columns into the join.
    A row is current when its time is its id's latest; exact copies of the
    current row collapse to one.
    """
    latest = invoices.groupBy("id").agg(F.max("updated_at").alias("_latest"))
    period = filter_date_range(invoices, "created_date", start, end)
    current = period.join(latest, (period["id"] == latest["id"]) & (period["updated_at"] == latest["_latest"]),
                          "left_semi")
    return latest_versions(current, "id", "updated_at")


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is not NULL."""
    return df.where(F.col(column).isNotNull())


def filter_date_range(df: DataFrame, column: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows whose ``column``, cut to its calendar day, lies in ``[start, end)``."""
    return df.where(day_range(column, start, end))


def filter_status(df: DataFrame, column: str, keep: str | None = None, drop: str | None = None) -> DataFrame:
    """Keep rows equal to ``keep`` and/or drop rows equal to ``drop``.

    Both tests ignore case and accents, not spaces; a NULL status fails both,
    as an SQL comparison with NULL does.
    """
    cond = F.lit(True)
    if keep is not None:
        cond = cond & text_equals(column, keep)
    if drop is not None:
        cond = cond & text_differs(column, drop)
    return df.where(cond)


def active_parts(parts: DataFrame) -> DataFrame:
    """Order parts whose status is ACTIVE ignoring case and accents."""
    return filter_status(parts, "status", keep=ACTIVE)


def non_aborted(invoices: DataFrame) -> DataFrame:
    """Invoices with a status that is not ABORTED (NULL status drops)."""
    return filter_status(invoices, "status", drop=ABORTED)


def kept_invoices(invoices: DataFrame, start: str | dt.date | None = None,
                  end: str | dt.date | None = None) -> DataFrame:
    """Invoices that can appear in the report: not aborted, with a creation
    time, and (when a period is given) created in ``[start, end)``."""
    kept = non_aborted(filter_not_null(invoices, "created_date"))
    if start is not None and end is not None:
        kept = filter_date_range(kept, "created_date", start, end)
    return kept


# --------------------------------------------------------------------------- lines

def region_types(regions: DataFrame) -> DataFrame:
    """The tax-region dimension with GST/PST flags evaluated once per region.

    The dimension is small and does not grow with the data (a few dozen
    regions), so evaluating the collation here keeps it off the line side.
    """
    return regions.select(
        F.col("id").alias("tax_region_id"),
        F.col("tax_type"),
        F.coalesce(text_equals("tax_type", GST), F.lit(False)).alias("is_gst"),
        F.coalesce(text_equals("tax_type", PST), F.lit(False)).alias("is_pst"),
    )


def line_tax(price: str = "price") -> F.Column:
    """A line's tax in currency units: price / 10,000, rounded to cents."""
    return scale_money(price, 10_000)


def tax_lines_with_part(tax_prices: DataFrame) -> DataFrame:
    """Tax lines attached to a part."""
    return filter_not_null(tax_prices, "part_id")


def tax_lines_with_region_type(tax_prices: DataFrame, regions: DataFrame) -> DataFrame:
    """Each tax line with its region's tax type; unknown regions drop."""
    dim = regions.select(F.col("id").alias("tax_region_id"), "tax_type")
    return tax_prices.join(dim, "tax_region_id").select(*tax_prices.columns, "tax_type")


def gst_pst_line_buckets(tax_prices: DataFrame, regions: DataFrame) -> DataFrame:
    """Each line's rounded tax in a GST or a PST bucket, 0 for other types."""
    lines = tax_prices.join(region_types(regions), "tax_region_id")
    tax = line_tax()
    return lines.select("part_id", "tax_region_id",
                        tax_bucket(F.col("is_gst"), tax).alias("gst_amount"),
                        tax_bucket(F.col("is_pst"), tax).alias("pst_amount"))


def taxed_part_lines(tax_prices: DataFrame, part_orders: DataFrame, regions: DataFrame) -> DataFrame:
    """Report lines before the invoice join: tax lines of the parts in
    ``part_orders`` (see :func:`reported_parts`), in a known region, with the
    part's columns and the line's GST and PST amounts.
    """
    lines = tax_lines_with_part(tax_prices).join(part_orders, "part_id")
    lines = lines.join(region_types(regions), "tax_region_id")
    tax = line_tax()
    return lines.withColumn("gst_amount", tax_bucket(F.col("is_gst"), tax)) \
                .withColumn("pst_amount", tax_bucket(F.col("is_pst"), tax))


def reported_parts(parts: DataFrame, invoices: DataFrame | None = None) -> DataFrame:
    """ACTIVE parts as (part_id, order_id); with ``invoices`` only those of the invoices' orders."""
    part_orders = active_parts(parts).select(F.col("id").alias("part_id"), "order_id")
    if invoices is None:
        return part_orders
    return part_orders.join(invoices.select("order_id"), "order_id", "left_semi")


def order_tax_totals(lines: DataFrame) -> DataFrame:
    """Per order: summed GST and PST of its report lines and the line count."""
    return lines.groupBy("order_id").agg(
        F.sum("gst_amount").alias("order_gst"),
        F.sum("pst_amount").alias("order_pst"),
        F.count(F.lit(1)).alias("order_lines"),
    )


def invoice_orders(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """Invoices joined to their order (which must exist), adding the order serial."""
    o = orders.select(F.col("id").alias("order_id"), F.col("search_serial").alias("order_serial"))
    return invoices.join(o, "order_id")


def _kept(invoices: DataFrame, latest: bool | None, start, end) -> DataFrame:
    """Kept invoices for a period (or all periods), after the version step."""
    if latest is None:
        latest = _has(invoices, "id") and _has(invoices, "updated_at")
    if latest and start is not None and end is not None:
        return kept_invoices(current_invoices_in_period(invoices, start, end))
    return kept_invoices(current_invoices(invoices) if latest else invoices, start, end)


# --------------------------------------------------------------------------- report

def invoice_tax_summary(invoices: DataFrame, orders: DataFrame, parts: DataFrame,
                        tax_prices: DataFrame, regions: DataFrame,
                        start: str | dt.date | None, end: str | dt.date | None,
                        latest: bool | None = None, monthly: bool = False) -> DataFrame:
    """The per-invoice tax summary.

    One row per (tenant,) invoice serial, invoice creation time and order
    serial having at least one report line: subtotal (largest amount /
    10,000), total_gst and total_pst (sums of per-line rounded taxes), and
    total_amount (largest booked total / 100), all decimal(38,2).

    With ``start``/``end`` the report covers invoices created in that half
    open day range; with both None it covers every month at once, and
    ``monthly=True`` adds the invoice's month.
    """
    kept = _kept(invoices, latest, start, end)
    inv = invoice_orders(kept, orders)
    # A report over all months needs nearly every order.
    wanted = reported_parts(parts, kept if start is not None and end is not None else None)
    per_order = order_tax_totals(taxed_part_lines(tax_prices, wanted, regions))
    joined = inv.join(per_order.drop("order_lines"), "order_id")
    keys = ([F.col("tenant")] if _has(invoices, "tenant") else []) + [
        F.col("search_serial").alias("invoice"),
        F.col("created_date").alias("invoice_date"),
        F.col("order_serial").alias("order_id"),
    ]
    grouped = joined.groupBy(*keys).agg(
        F.max("amount").alias("_max_amount"),
        F.sum("order_gst").alias("total_gst"),
        F.sum("order_pst").alias("total_pst"),
        F.max("qb_amount").alias("_max_qb"),
    )
    cols = (["tenant"] if _has(invoices, "tenant") else []) + [
        "invoice", "invoice_date", "order_id",
        scale_money("_max_amount", 10_000).alias("subtotal"),
        F.col("total_gst").cast(MONEY_TYPE).alias("total_gst"),
        F.col("total_pst").cast(MONEY_TYPE).alias("total_pst"),
        scale_money("_max_qb", 100).alias("total_amount"),
    ]
    out = grouped.select(*cols)
    if monthly:
        out = out.withColumn("month", month_start("invoice_date"))
    return out


def invoice_tax_summary_monthly(invoices: DataFrame, orders: DataFrame, parts: DataFrame,
                                tax_prices: DataFrame, regions: DataFrame,
                                latest: bool | None = None) -> DataFrame:
    """The summary for every calendar month at once; each month is its own period.

    An invoice belongs to exactly one month, so this is the report over all
    kept invoices with the month of their creation time added.
    """
    return invoice_tax_summary(invoices, orders, parts, tax_prices, regions, None, None,
                               latest=latest, monthly=True)


def sort_by_invoice(summary: DataFrame) -> DataFrame:
    """Report order: invoice serial ascending (binary), then tenant, order, time."""
    keys = ["invoice"] + (["tenant"] if _has(summary, "tenant") else []) + ["order_id", "invoice_date"]
    return summary.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def invoice_tax_lines(invoices: DataFrame, orders: DataFrame, parts: DataFrame,
                      tax_prices: DataFrame, regions: DataFrame,
                      start: str | dt.date | None, end: str | dt.date | None,
                      latest: bool | None = None, piece_parts: int = PIECE_PARTS) -> DataFrame:
    """The report's line set before grouping: one row per pair of a tax line
    and a kept invoice of its part's order.

    This is the only place the many-to-many pairs are materialised. Parts are
    paired with invoices first; tax lines then join on the part. An order with more than
    ``piece_parts`` parts is dealt out in pieces of about that size, each with
    its own copy of the order's invoices; other orders and their invoices stay as they are.
    """
    inv = invoice_orders(_kept(invoices, latest, start, end), orders)
    inv_cols = ([F.col("tenant")] if _has(invoices, "tenant") else []) + [
        "order_id",
        F.col("search_serial").alias("invoice"),
        F.col("order_serial"),
        F.col("amount").alias("invoice_amount"),
        "qb_amount",
        F.col("created_date").alias("invoice_date"),
    ]
    wanted = reported_parts(parts, inv)
    large = wanted.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / piece_parts).cast("int").alias("_pieces")).where("_pieces > 1")
    pieces = F.coalesce("_pieces", F.lit(1))
    part_pieces = wanted.join(large, "order_id", "left").withColumn("piece", F.pmod(F.xxhash64("part_id"), pieces).cast("int")).drop("_pieces")
    inv_pieces = inv.select(*inv_cols).join(large, "order_id", "left").withColumn("piece", F.explode(F.sequence(F.lit(0), pieces - 1))).drop("_pieces")
    pairs = taxed_part_lines(tax_prices, part_pieces.join(inv_pieces, ["order_id", "piece"]), regions)
    out = ([F.col("tenant")] if _has(invoices, "tenant") else []) + [
        "invoice", F.col("order_serial").alias("order_id"), "invoice_amount", "qb_amount",
        "part_id", "tax_region_id", "tax_type", "rate", "taxable_amount", "price", "invoice_date"]
    return pairs.select(*out)


def invoice_header_amounts(summary: DataFrame) -> DataFrame:
    """Per report group: the invoice's subtotal and booked total."""
    keys = ["tenant"] if _has(summary, "tenant") else []
    return summary.select(*keys, "invoice", "invoice_date", "order_id", "subtotal", "total_amount")


def tax_totals_by_type(summary: DataFrame) -> DataFrame:
    """Per report group: GST and PST totals."""
    keys = ["tenant"] if _has(summary, "tenant") else []
    return summary.select(*keys, "invoice", "invoice_date", "order_id", "total_gst", "total_pst")


# --------------------------------------------------------------------------- audits

def tax_lines_to_orders(tax_prices: DataFrame, parts: DataFrame, orders: DataFrame) -> DataFrame:
    """Each tax line with its part and the part's order (no status tests).

    Lines with NULL or unknown parts and parts of unknown orders drop. Parts
    meet their orders first; adaptive execution splits a large order there.
    """
    o = orders.select(F.col("id").alias("order_key"), F.col("search_serial").alias("order_serial"), "tenant")
    p = parts.select(F.col("id").alias("part_id"), F.col("order_id").alias("order_key"), F.col("status").alias("part_status"))
    return tax_lines_with_part(tax_prices).join(p.join(o, "order_key"), "part_id").select(
        "part_id", "tax_region_id", "price", "part_status", "order_key", "order_serial", "tenant")


def tax_lines_per_invoice(invoices: DataFrame, parts: DataFrame, tax_prices: DataFrame,
                          latest: bool = True) -> DataFrame:
    """Per current invoice: the number of tax lines (part known, no other test)
    of its order. Every invoice of an order gets the order's whole count."""
    inv = current_invoices(invoices) if latest else invoices
    p = parts.select(F.col("id").alias("part_id"), "order_id")
    per_order = tax_prices.join(p, "part_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    return inv.select(F.col("id").alias("invoice_id"), "order_id").join(per_order, "order_id") \
              .select("invoice_id", "lines")


def dropped_tax_lines(tax_prices: DataFrame, parts: DataFrame, orders: DataFrame,
                      regions: DataFrame) -> DataFrame:
    """Count tax lines by the first reason they miss the report.

    Reasons in order: null_part, unknown_part, inactive_part, unknown_region,
    unknown_order, else kept. The order test runs after lines are counted
    per (reason, order), so a hot order is one row per task by then.
    """
    p = parts.select(F.col("id").alias("part_id"), "order_id",
                     F.coalesce(text_equals("status", ACTIVE), F.lit(False)).alias("_active"),
                     F.lit(True).alias("_part_found"))
    r = regions.select(F.col("id").alias("tax_region_id"), F.lit(True).alias("_region_found"))
    # Lines without a part are counted on their own: joined on a NULL key
    # they would all hash to the same shuffle partition.
    null_parts = (tax_prices.where(F.col("part_id").isNull())
                  .groupBy(F.lit("null_part").alias("reason")).agg(F.count(F.lit(1)).alias("lines")))
    lines = (tax_prices.where(F.col("part_id").isNotNull()).select("part_id", "tax_region_id")
             .join(p, "part_id", "left")
             .join(r, "tax_region_id", "left"))
    reason = (F.when(F.col("_part_found").isNull(), "unknown_part")
              .when(~F.col("_active"), "inactive_part")
              .when(F.col("_region_found").isNull(), "unknown_region")
              .otherwise("check_order"))
    per_order = lines.groupBy(reason.alias("reason"), F.col("order_id")).agg(
        F.count(F.lit(1)).alias("lines"))
    o = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_order_found"))
    checked = per_order.join(o, "order_id", "left")
    final_reason = F.when(F.col("reason") != "check_order", F.col("reason")) \
        .when(F.col("_order_found").isNull(), "unknown_order").otherwise("kept")
    counted = checked.groupBy(final_reason.alias("reason")).agg(F.sum("lines").alias("lines"))
    return counted.unionByName(null_parts).select("reason", F.col("lines").cast("bigint"))


def orphan_invoices(invoices: DataFrame, orders: DataFrame, latest: bool = True) -> DataFrame:
    """Current invoices whose order does not exist."""
    inv = current_invoices(invoices) if latest else invoices
    o = orders.select(F.col("id").alias("order_id"))
    return inv.join(o, "order_id", "left_anti").select("id", "order_id", "tenant", "search_serial")


def invoices_missing_from_report(invoices: DataFrame, orders: DataFrame, parts: DataFrame,
                                 tax_prices: DataFrame, regions: DataFrame) -> DataFrame:
    """Kept invoices (any month) that the report leaves out, with the reason.

    An invoice reaches the report exactly when its order exists and has at
    least one report line; reasons are no_order and no_taxed_active_part.
    """
    inv = kept_invoices(current_invoices(invoices))
    o = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_order_found"))
    taxed = order_tax_totals(taxed_part_lines(tax_prices, reported_parts(parts), regions)).select(
        "order_id", F.lit(True).alias("_taxed"))
    checked = inv.join(o, "order_id", "left").join(taxed, "order_id", "left")
    missing = checked.where(F.col("_order_found").isNull() | F.col("_taxed").isNull())
    return missing.select(
        F.col("id").alias("invoice_id"), "tenant", F.col("search_serial").alias("invoice"),
        F.when(F.col("_order_found").isNull(), "no_order").otherwise("no_taxed_active_part").alias("reason"))


def invoice_total_mismatch(summary: DataFrame) -> DataFrame:
    """Report rows whose booked total differs from subtotal plus taxes."""
    base = summary.where(F.col("total_amount").isNotNull() & F.col("subtotal").isNotNull())
    diff = (F.col("total_amount") - (F.col("subtotal") + F.coalesce("total_gst", F.lit(0))
                                     + F.coalesce("total_pst", F.lit(0)))).cast(MONEY_TYPE)
    keys = ["tenant"] if _has(summary, "tenant") else []
    return base.select(*keys, "invoice", "invoice_date", "order_id", diff.alias("difference")) \
               .where(F.col("difference") != 0)


def orders_with_repeated_tax(summary: DataFrame) -> DataFrame:
    """Orders shown on two or more report rows, with the taxes of the row
    with the smallest invoice serial."""
    keys = ["tenant"] if _has(summary, "tenant") else []
    first = F.min(F.struct("invoice", "invoice_date", "total_gst", "total_pst"))
    grouped = summary.groupBy(*keys, "order_id").agg(F.count(F.lit(1)).alias("invoices"),
                                                     first.alias("_first"))
    return grouped.where(F.col("invoices") >= 2).select(
        *keys, "order_id", "invoices", F.col("_first.total_gst").alias("total_gst"),
        F.col("_first.total_pst").alias("total_pst"))


def invoice_tax_by_region_month(invoices: DataFrame, orders: DataFrame, parts: DataFrame,
                                tax_prices: DataFrame, regions: DataFrame) -> DataFrame:
    """Tax per tenant, month and tax region over the report's line set, all months.

    Lines are first summed per (order, region); each kept invoice of the
    order then contributes those sums, so the pairs are never built.
    """
    lines = taxed_part_lines(tax_prices, reported_parts(parts), regions).withColumn("_tax", line_tax())
    per_order = lines.groupBy("order_id", "tax_region_id", "tax_type").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("_tax").alias("_tax"))
    inv = invoice_orders(kept_invoices(current_invoices(invoices)), orders).select(
        "tenant", "order_id", month_start("created_date").alias("month"))
    joined = inv.join(per_order, "order_id")
    return joined.groupBy("tenant", "month", "tax_region_id", "tax_type").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_tax").cast(MONEY_TYPE).alias("tax"))


def monthly_tax_overview(monthly_summary: DataFrame) -> DataFrame:
    """Month-end overview: per tenant and month, the report's row count and
    the sums of subtotal, GST, PST and booked total (NULLs add nothing).

    Orders with several invoices show their tax on each invoice's row, and
    so count once per invoice here too, exactly as in the report.
    """
    return monthly_summary.groupBy("tenant", "month").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("subtotal").cast(MONEY_TYPE).alias("subtotal"),
        F.sum("total_gst").cast(MONEY_TYPE).alias("total_gst"),
        F.sum("total_pst").cast(MONEY_TYPE).alias("total_pst"),
        F.sum("total_amount").cast(MONEY_TYPE).alias("total_amount"))


def invoice_tax_shares(invoices: DataFrame, orders: DataFrame, parts: DataFrame,
                       tax_prices: DataFrame, regions: DataFrame) -> DataFrame:
    """Each order's GST and PST shared out among its kept invoices, in whole cents.

    Unlike the summary's taxes, which repeat on every invoice of an order, the shares of an order add up to its tax
    exactly. They follow the invoices' positive amounts (equal shares where there are none): each invoice gets the rounded tax up to
    and including it, less what went to those before it.
    """
    inv = invoice_orders(kept_invoices(current_invoices(invoices)), orders)
    taxes = order_tax_totals(taxed_part_lines(tax_prices, reported_parts(parts), regions))
    whole = Window.partitionBy("order_id")
    upto = whole.orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    positive = F.greatest("amount", F.lit(0)).cast("decimal(18,0)")
    weighed = inv.join(taxes, "order_id").withColumn("_weight", F.when(F.sum(positive).over(whole) > 0, positive).otherwise(1).cast("decimal(18,0)"))
    weighed = weighed.withColumn("_all", F.sum("_weight").over(whole).cast("decimal(18,0)")).withColumn("_upto", F.sum("_weight").over(upto).cast("decimal(18,0)"))

    def share(tax: str) -> F.Column:
        cents = (F.coalesce(tax, F.lit(0)) * 100).cast("decimal(18,0)")
        given = lambda weight: F.round(cents * weight / F.col("_all"), 0)
        return (given(F.col("_upto")) - given((F.col("_upto") - F.col("_weight")).cast("decimal(18,0)"))).cast("decimal(36,0)") * F.lit("0.01").cast("decimal(2,2)")

    return weighed.select(
        F.col("id").alias("invoice_id"), F.col("order_id").alias("order_key"), "tenant", F.col("search_serial").alias("invoice"),
        F.col("created_date").alias("invoice_date"), F.coalesce("order_gst", F.lit(0)).cast(MONEY_TYPE).alias("order_gst"),
        F.coalesce("order_pst", F.lit(0)).cast(MONEY_TYPE).alias("order_pst"), share("order_gst").cast(MONEY_TYPE).alias("gst"),
        share("order_pst").cast(MONEY_TYPE).alias("pst"))
