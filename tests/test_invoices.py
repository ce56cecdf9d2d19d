"""The invoice report: a hand-worked case, a plain Python model at two scales, plan shape."""

from __future__ import annotations

import datetime as dt
import decimal
import re

import pytest

from ledgerlake.operators import invoices as inv
from ledgerlake.plans import invoice_jobs as ij
from tests.compare import bag_difference, rows_of
from tests.report_model import Sales

D = decimal.Decimal


def _golden_tables(spark):
    # Made-up orders, parts, tax lines and invoices for a hand-worked case.
    orders = spark.createDataFrame([(i, f"SO-{i}") for i in range(1, 6)], "id bigint, search_serial string")
    regions = spark.createDataFrame([(1, "CAGST"), (2, "CAPST"), (3, "OTHER")], "id bigint, tax_type string")
    parts = spark.createDataFrame(
        [(10, 1, "ACTIVE"), (11, 1, "ACTIVE"), (12, 1, "INACTIVE"), (20, 2, "ACTIVE"), (30, 3, "ACTIVE"),
         (40, 4, "ACTIVE"), (50, 5, "active")], "id bigint, order_id bigint, status string")
    prices = spark.createDataFrame(
        [(10, 1, 10050), (11, 1, 10050), (10, 2, 70049), (12, 1, 990000), (None, 1, 990000),
         (10, 9, 990000), (20, 3, 50000), (30, 1, None), (50, 2, -10050)],
        "part_id bigint, tax_region_id bigint, price bigint")
    prices = prices.selectExpr("part_id", "tax_region_id", "CAST(NULL AS BIGINT) AS rate",
                               "CAST(NULL AS BIGINT) AS taxable_amount", "price")
    ts = dt.datetime.fromisoformat
    invoices = spark.createDataFrame(
        [("INV-1", 1, 1000050, 10903, ts("2025-02-01 00:00:00"), "PAID"),
         ("INV-2", 1, 500000, None, ts("2025-02-28 23:59:59"), "OPEN"),
         ("INV-3", 1, 500000, 5000, ts("2025-03-01 00:00:00"), "PAID"),
         ("INV-4", 1, 500000, 5000, ts("2025-02-10 09:00:00"), "ABORTED"),
         ("INV-5", 1, 500000, 5000, ts("2025-02-10 09:00:00"), None),
         ("INV-6", 2, 200049, 2500, ts("2025-02-11 09:00:00"), "PAID"),
         ("INV-7", 3, 300000, 3000, ts("2025-02-12 09:00:00"), "PAID"),
         ("INV-8", 4, 400000, 4000, ts("2025-02-13 09:00:00"), "PAID"),
         ("INV-9", 5, -100050, -1102, ts("2025-02-14 09:00:00"), "PAID")],
        "search_serial string, order_id bigint, amount bigint, qb_amount bigint, "
        "created_date timestamp_ntz, status string")
    return invoices, orders, parts, prices, regions


def test_golden_report(spark):
    got = inv.invoice_tax_summary(*_golden_tables(spark), "2025-02-01", "2025-03-01", latest=False)
    rows = sorted(tuple(r) for r in got.collect())
    ts = dt.datetime.fromisoformat
    assert rows == [
        ("INV-1", ts("2025-02-01 00:00:00"), "SO-1", D("100.01"), D("2.02"), D("7.00"), D("109.03")),
        ("INV-2", ts("2025-02-28 23:59:59"), "SO-1", D("50.00"), D("2.02"), D("7.00"), None),
        ("INV-6", ts("2025-02-11 09:00:00"), "SO-2", D("20.00"), D("0.00"), D("0.00"), D("25.00")),
        ("INV-7", ts("2025-02-12 09:00:00"), "SO-3", D("30.00"), None, D("0.00"), D("30.00")),
        ("INV-9", ts("2025-02-14 09:00:00"), "SO-5", D("-10.01"), D("0.00"), D("-1.01"), D("-11.02")),
    ]


def test_golden_line_pairs_match_grouped_report(spark):
    tables = _golden_tables(spark)
    pairs = inv.invoice_tax_lines(*tables, "2025-02-01", "2025-03-01", latest=False, piece_parts=1)
    # INV-1 and INV-2 share order 1's three lines; INV-6, INV-7 and INV-9 have one each.
    assert pairs.count() == 9
    assert pairs.where("invoice = 'INV-1'").count() == 3


SUMMARY = ["tenant", "invoice", "invoice_date", "order_id", "subtotal", "total_gst", "total_pst", "total_amount"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_the_plain_model(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    sales = Sales(source)
    period = sales.summary(ij.REPORT_START, ij.REPORT_END)
    assert bag_difference(rows_of(ij.invoice_tax_summary_report(spark, source), *SUMMARY), period) == ([], [])
    assert bag_difference(rows_of(ij.invoice_header_amounts_report(spark, source), *SUMMARY[:5], "total_amount"),
                          [(*r[:5], r[7]) for r in period]) == ([], [])
    assert bag_difference(rows_of(ij.tax_totals_by_type_report(spark, source), *SUMMARY[:4], "total_gst", "total_pst"),
                          [(*r[:4], *r[5:7]) for r in period]) == ([], [])
    monthly = sales.summary("1900-01-01", "9999-01-01")
    assert bag_difference(rows_of(ij.invoice_tax_summary_monthly_report(spark, source), *SUMMARY), monthly) == ([], [])
    mismatches = [(*r[:4], r[7] - r[4] - (r[5] or 0) - (r[6] or 0)) for r in monthly if r[7] is not None and r[4] is not None]
    assert bag_difference(rows_of(ij.invoice_total_mismatch_report(spark, source), *SUMMARY[:4], "difference"),
                          [r for r in mismatches if r[4]]) == ([], [])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_invoice_lists_match_the_plain_model(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    sales = Sales(source)
    current = sales.invoices.values()
    assert sorted(rows_of(ij.current_invoices_table(spark, source), "id", "updated_at")) == sorted(
        (i["id"], i["updated_at"]) for i in current)
    assert sorted(rows_of(ij.orphan_invoices_report(spark, source), "id")) == sorted(
        (i["id"],) for i in current if i["order_id"] not in sales.orders)
    taxes = sales.order_taxes()
    missing = [(i["id"], "no_taxed_active_part" if i["order_id"] in sales.orders else "no_order")
               for i in sales.kept("1900-01-01", "9999-01-01") if i["order_id"] not in taxes]
    got = rows_of(ij.invoices_missing_from_report_report(spark, source), "invoice_id", "reason")
    assert sorted(got) == sorted(missing)
    dropped = dict(rows_of(ij.dropped_tax_lines_report(spark, source), "reason", "lines"))
    assert dropped["kept"] == sum(map(len, taxes.values())) and sum(dropped.values()) == len(sales.taxes)
    pairs = sum(len(taxes.get(i["order_id"], [])) for i in sales.kept(ij.REPORT_START, ij.REPORT_END))
    assert ij.invoice_tax_lines_report(spark, source).count() == pairs


def test_sorted_summary_order(spark, data_dir):
    rows = ij.sorted_invoice_summary_report(spark, f"{data_dir}/sf0.01").collect()
    keys = [(r["invoice"], r["tenant"], r["order_id"], r["invoice_date"]) for r in rows]
    assert keys == sorted(keys)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(ij.invoices_in_period_report(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(created_date), GreaterThanOrEqual(created_date" in plan


def test_report_aggregates_lines_per_order_before_the_invoice_join(spark, data_dir):
    df = ij.invoice_tax_summary_report(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    # Partial aggregates run before each shuffle; the latest-version choice
    # limits rows per key before its shuffle; the region table is broadcast.
    assert plan.count("HashAggregate") >= 4
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_building_a_report_runs_no_job_and_reads_tax_lines_once(spark, data_dir):
    from ledgerlake.plans.sales import SalesTables

    tables = SalesTables.read(spark, f"{data_dir}/sf0.01").args()
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "building reports")
    try:
        built = [inv.invoice_tax_summary(*tables, ij.REPORT_START, ij.REPORT_END),
                 inv.invoice_tax_lines(*tables, ij.REPORT_START, ij.REPORT_END),
                 inv.tax_lines_to_orders(tables[3], tables[2], tables[1])]
        plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in built]
        assert not tracker.getJobIdsForGroup("building")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [plan.count("taxable_amount") > 0 or plan.count("price") > 0 for plan in plans] == [True] * 3
    assert [len(re.findall(r"Relation \[[^]]*part_id", plan)) for plan in plans] == [1] * 3


def test_a_large_order_is_shared_by_several_tasks(spark):
    # Made-up sales: one order holds nearly all parts.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {name: spark.conf.get(name, None) for name in settings}
    parts = spark.range(40_000, numPartitions=8).selectExpr("id", "if(id < 39000, 1, id % 50) as order_id", "'ACTIVE' as status")
    orders = spark.range(50).selectExpr("id", "concat('o', id) as search_serial", "'t' as tenant")
    taxes = parts.selectExpr("id as part_id", "1L as tax_region_id", "0.1 as rate", "100L as taxable_amount", "100000L as price")
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df = inv.tax_lines_to_orders(taxes, parts, orders)
        assert len(df.collect()) == 40_000
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_pairs_are_the_same_in_any_number_of_pieces(spark, data_dir, scale):
    from ledgerlake.plans.sales import SalesTables

    tables = SalesTables.read(spark, f"{data_dir}/{scale}").args()
    one, many = (inv.invoice_tax_lines(*tables, ij.REPORT_START, ij.REPORT_END, piece_parts=n) for n in (10**9, 50))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_flagship_pushes_its_period_into_the_invoice_scan(spark, data_dir):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # show whole filter lists
    try:
        plan = _plan(ij.invoice_tax_summary_report(spark, f"{data_dir}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    assert "GreaterThanOrEqual(created_date,2023-01-01T00:00)" in plan
    assert "LessThan(created_date,2023-02-01T00:00)" in plan
    # The latest-time aggregate reads only the two columns it needs.
    assert "ReadSchema: struct<id:bigint,updated_at:timestamp_ntz>" in plan
