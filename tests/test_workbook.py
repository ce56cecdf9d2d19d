"""Workbooks: widths, the write/read-back law, file splitting, oversized cells, shards."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import pathlib

import pytest

from ledgerlake.operators import workbook as wb
from ledgerlake.plans import report_jobs as rp

D = decimal.Decimal


def _widths(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return {r["column_name"]: r["width"] for r in wb.column_widths(df).collect()}


def test_width_cases(spark):
    assert _widths(spark, [("INV-00000001-1",)], "invoice string") == {"invoice": 16}
    assert _widths(spark, [(D("1.50"),)], "total_amount decimal(38,2)") == {"total_amount": 14}
    assert _widths(spark, [(D("0.00"),), (None,)], "x decimal(38,2)") == {"x": 3}
    assert _widths(spark, [(D("100.50"),)], "x decimal(38,2)") == {"x": 7}
    assert _widths(spark, [], "name string") == {"name": 6}
    ts = dt.datetime(2024, 1, 2, 3, 4, 5)
    assert _widths(spark, [(ts,)], "t timestamp_ntz") == {"t": 21}
    assert _widths(spark, [(ts.replace(microsecond=120000),)], "t timestamp_ntz") == {"t": 28}


def _read_all(path):
    rows, header = [], None
    for f in sorted(glob.glob(f"{path}/*.xlsx")):
        with open(f, "rb") as fh:
            h, r = wb.read_workbook(fh.read())
        header = header or h
        assert h == header
        rows += r
    return header, rows


def test_written_workbooks_read_back_in_order(spark, data_dir, scratch):
    report = rp.invoice_report(spark, f"{data_dir}/sf0.01", rp.PERIOD)
    path = f"{scratch}/books"
    wb.write_workbooks(spark, report.repartition(3), path,
                       order_by=["invoice", "tenant", "order_id", "invoice_date"], max_rows=7)
    header, rows = _read_all(path)
    expected = report.orderBy("invoice", "tenant", "order_id", "invoice_date").collect()
    assert header == report.columns
    assert len(glob.glob(f"{path}/*.xlsx")) >= len(expected) // 7
    assert [tuple(r) for r in rows] == [tuple(r) for r in expected]


def test_oversized_cell_is_refused(spark, scratch):
    df = spark.createDataFrame([("x" * (wb.MAX_CELL_CHARS + 1),)], "s string")
    with pytest.raises(Exception) as err:
        wb.write_workbooks(spark, df, f"{scratch}/big")
    assert "32767" in str(err.value)
    assert not glob.glob(f"{scratch}/big/*.xlsx")


def test_empty_result_still_gets_a_header(spark, scratch):
    df = spark.createDataFrame([], "a string, b decimal(38,2)")
    wb.write_workbooks(spark, df, f"{scratch}/empty")
    header, rows = _read_all(f"{scratch}/empty")
    assert header == ["a", "b"] and rows == []


def test_shards_are_contiguous_and_balanced(spark, data_dir):
    from ledgerlake.operators.invoices import invoice_tax_summary_monthly
    from ledgerlake.plans.sales import SalesTables

    monthly = invoice_tax_summary_monthly(*SalesTables.read(spark, f"{data_dir}/sf0.01").args())
    shards = wb.shard_ranges(spark, monthly, rp.SHARD_KEYS, target_rows=300).orderBy("shard").collect()
    total = monthly.count()
    assert sum(s["rows"] for s in shards) == total
    assert len(shards) == -(-total // 300)
    assert max(s["rows"] for s in shards) - min(s["rows"] for s in shards) <= 1
    bounds = [((s["first_tenant"], s["first_invoice"]), (s["last_tenant"], s["last_invoice"])) for s in shards]
    for (_, last), (first, _) in zip(bounds, bounds[1:]):
        assert last <= first


def test_width_of_a_very_large_amount(spark):
    # The equal binary double of this made-up amount reads 922337203685477.6.
    assert _widths(spark, [(D("922337203685477.58"),)], "amount decimal(38,2)") == {"amount": 19}


def test_report_job_writes_and_returns_rows(spark, data_dir, scratch):
    path = f"{scratch}/job"
    got = rp.invoice_tax_workbook_report_job(spark, f"{data_dir}/sf0.01", path=path).collect()
    _, rows = _read_all(path)
    assert [tuple(r) for r in rows] == [tuple(r) for r in got]


def test_wide_columns_are_clamped_in_the_sheet(spark, scratch):
    import re
    import zipfile

    df = spark.createDataFrame([("x" * 300, "y")], "a string, b string")
    wb.write_workbooks(spark, df, f"{scratch}/wide")
    f = glob.glob(f"{scratch}/wide/*.xlsx")[0]
    sheet = zipfile.ZipFile(f).read("xl/worksheets/sheet1.xml").decode()
    widths = [int(w) for w in re.findall(r'width="(\d+)"', sheet)]
    assert widths == [wb.MAX_COLUMN_WIDTH, 3]


def test_widths_and_round_trip_of_other_cell_types(spark, scratch):
    rows = [(0, False, dt.date(2024, 2, 29), D("0.00")), (12345, True, None, D("-3.50"))]
    schema = "n bigint, flag boolean, day date, amount decimal(10,2)"
    assert _widths(spark, rows, schema) == {"n": 7, "flag": 6, "day": 12, "amount": 8}
    df = spark.createDataFrame(rows, schema)
    wb.write_workbooks(spark, df, f"{scratch}/types", order_by=["n"])
    header, back = _read_all(f"{scratch}/types")
    assert header == ["n", "flag", "day", "amount"]
    assert back == [[D(0), False, dt.date(2024, 2, 29), D("0.00")], [D(12345), True, None, D("-3.50")]]


def test_text_that_looks_like_an_escape_round_trips(spark, scratch):
    # Made-up cell texts: a control character and text resembling the sheet's own escapes.
    texts = ["a\x01b", "_x0041_", "plain", "_x005F_", "_x0041_x0042_"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i bigint, t string")
    wb.write_workbooks(spark, df, f"{scratch}/esc", order_by=["i"])
    _, rows = _read_all(f"{scratch}/esc")
    assert [r[1] for r in rows] == texts


def test_line_ends_of_text_survive(spark, scratch):
    texts = ["x\r\ny\rz\n", "_x000D_", "\t end "]
    wb.write_workbooks(spark, spark.createDataFrame([(t,) for t in texts], "note string").coalesce(1), f"{scratch}/out")
    header, rows = wb.read_workbook(open(f"{scratch}/out/part-00000-0000.xlsx", "rb").read())
    assert [r[0] for r in rows] == texts


def test_rows_go_to_the_workbook_that_they_name(spark, scratch):
    rows = [(f"{name}", k, "a" * k) for name, most in (("north", 7), ("so/uth", 1), ("a=b", 2)) for k in range(most)]
    df = spark.createDataFrame(rows, "branch string, number int, note string").repartition(3)
    wb.write_routed_workbooks(spark, df, f"{scratch}/out", "branch", ["number"], expected=["north", "none"], max_rows=3)
    books = {p.name: wb.read_workbook(p.read_bytes()) for p in sorted(pathlib.Path(f"{scratch}/out").glob("*.xlsx"))}
    north = [row for name, (_, found) in books.items() if name.startswith("north") for row in found]
    assert [r[0] for r in north] == list(range(7)) and "north-0001.xlsx" in books
    assert books["none.xlsx"] == (["number", "note"], []) and len(books["so%2Futh.xlsx"][1]) == 1 and len(books["a=b.xlsx"][1]) == 2
