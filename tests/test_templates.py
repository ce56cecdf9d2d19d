"""Report templates: value binding, conditions, unfilled markers, tenant databases."""

from __future__ import annotations

import os

import pytest

from ledgerlake.plans import report_jobs as rp
from ledgerlake.plans.templates import fill_template, load_template
from tests.compare import bag_difference, rows_of
from tests.report_model import Sales


def test_values_are_bound_not_spliced():
    sql, args = fill_template("SELECT '{{replace1}}' AS a, {{replace2}} AS b", ["it's, fine", "x", "extra"])
    assert sql == "SELECT :replace1 AS a, :replace2 AS b"
    assert args == {"replace1": "it's, fine", "replace2": "x"}


def test_condition_is_filled_before_values():
    sql, args = fill_template("WHERE {{condition}}", ["2024-01-01"], condition="d >= '{{replace1}}'")
    assert sql == "WHERE d >= :replace1" and args == {"replace1": "2024-01-01"}


def test_unfilled_marker_raises():
    with pytest.raises(ValueError):
        fill_template("SELECT {{replace2}}", ["only one"])
    with pytest.raises(ValueError):
        fill_template("SELECT {{other}}", [])


def test_value_with_a_quote_stays_one_value(spark):
    # A made-up value with a quote, a comma and parentheses.
    df = spark.sql(*fill_template("SELECT '{{replace1}}' AS v", ["O'Neil, (x);"]))
    assert df.collect()[0]["v"] == "O'Neil, (x);"


def test_stored_template_loads():
    assert "{{replace1}}" in load_template(rp.TEMPLATE)


SUMMARY = ["tenant", "invoice", "invoice_date", "order_id", "subtotal", "total_gst", "total_pst", "total_amount"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_jobs_match_the_plain_model(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    sales = Sales(source)
    for job, columns, expected in (
            (rp.report_with_bound_values_job, SUMMARY, sales.summary(*rp.BOUND_VALUES[:2])),
            (rp.report_with_condition_job, SUMMARY, sales.summary(*rp.PERIOD, tenant="brn_lake")),
            (rp.tenant_report_run_job, SUMMARY[1:], [r[1:] for r in sales.summary(*rp.TENANT_PERIOD, tenant=rp.REPORT_TENANT)])):
        assert bag_difference(rows_of(job(spark, source), *columns), expected) == ([], [])


def test_marker_inside_longer_text_is_filled(spark):
    sql, args = fill_template("SELECT 'a1b' LIKE '%{{replace1}}%' AS hit, 'it''s' AS t, '{{replace1}}{{replace2}}' AS j", ["1", "2"])
    row = spark.sql(sql, args=args).collect()[0]
    assert (row["hit"], row["t"], row["j"]) == (True, "it's", "12")


def test_reports_see_files_that_come_later(spark, data_dir, scratch):
    import os
    import shutil

    for name in rp.SALES_TABLES:  # tables as folders, so that one can get a second file
        os.mkdir(f"{scratch}/{name}.parquet")
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet/a.parquet")
    whole = ["2023-01-01", "2026-01-01"]
    before = rp.invoice_report(spark, scratch, whole).agg({"total_gst": "sum"}).collect()[0][0]
    shutil.copy(f"{data_dir}/sf0.001/part_tax_prices.parquet", f"{scratch}/part_tax_prices.parquet/b.parquet")
    assert rp.invoice_report(spark, scratch, whole).agg({"total_gst": "sum"}).collect()[0][0] == 2 * before


def test_tenant_database_holds_only_that_tenant(spark, data_dir):
    ns = rp.tenant_database(spark, f"{data_dir}/sf0.01", "brn_north")
    assert {r[0] for r in spark.table(f"{ns}.sale_orders").select("tenant").distinct().collect()} == {"brn_north"}
    with pytest.raises(ValueError):
        rp.tenant_database(spark, f"{data_dir}/sf0.01", "x'; DROP")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_template_and_dataframe_reports_agree(spark, data_dir, scale):
    from ledgerlake.operators.invoices import invoice_tax_summary
    from ledgerlake.plans.sales import SalesTables

    source = f"{data_dir}/{scale}"
    for start, end in (("2023-01-01", "2023-02-01"), ("2024-02-01", "2024-03-01"), ("2023-01-01", "2026-01-01")):
        from_sql = rp.invoice_report(spark, source, [start, end])
        from_df = invoice_tax_summary(*SalesTables.read(spark, source).args(), start, end)
        assert from_sql.exceptAll(from_df).count() == 0 and from_df.exceptAll(from_sql).count() == 0


def test_any_report_is_written_as_workbooks_and_returned(spark, scratch):
    from ledgerlake.plans.report_jobs import write_report

    sql = "SELECT id, '{{replace1}}' AS label FROM range(5) WHERE {{condition}}"
    got = write_report(spark, sql, f"{scratch}/books", ["made-up"], "id > 2", order_by=["id"]).collect()
    assert sorted(map(tuple, got)) == [(3, "made-up"), (4, "made-up")]
    assert any(name.endswith(".xlsx") for name in os.listdir(f"{scratch}/books"))


@pytest.mark.parametrize("before", ["-- don't\n", "/* it's \"so\" /* nested */ */", "SELECT \"it's\"; ", "SELECT r'\\'; ", "SELECT `it's`; "])
def test_markers_are_found_after_any_comment_or_quote(before):
    filled, args = fill_template(f"{before}SELECT '{{{{replace1}}}}', {{{{condition}}}} -- {{{{replace9}}}} stays", ["v"], "x = {{replace1}}")
    assert filled == f"{before}SELECT :replace1, x = :replace1 -- {{{{replace9}}}} stays" and args == {"replace1": "v"}


def test_markers_in_other_quotes_and_names():
    assert fill_template('SELECT "a {{replace1}}" FROM `t_{{replace2}}`', ["v", "x`y"])[0] == 'SELECT concat("a ", :replace1) FROM `t_x``y`'
    for sql in ("SELECT {{other}}", "SELECT '{{replace3}}'"):
        with pytest.raises(ValueError):
            fill_template(sql, ["v"])
