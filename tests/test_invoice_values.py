"""Values of the line-level and summary queries against plain Python, on clean and on odd tables."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

from ledgerlake.plans import invoice_jobs as ij
from ledgerlake.plans import report_jobs as rp
from ledgerlake.operators.workbook import read_workbook
from tests.compare import bag_difference, rows_of
from tests.report_model import D, Sales, cents, folded


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def sales(source) -> Sales:
    return Sales(source)


def same(df, columns: list[str], expected: list[tuple]) -> None:
    assert bag_difference(rows_of(df, *columns), expected) == ([], [])


def test_filtered_rows(spark, source, sales):
    invoices = pq.read_table(f"{source}/customer_invoices.parquet").to_pylist()
    columns = ["id", "order_id", "tenant", "search_serial", "amount", "qb_amount", "created_date", "status", "updated_at"]
    same(ij.non_aborted_invoices_report(spark, source), columns,
         [tuple(i[c] for c in columns) for i in invoices if i["status"] is not None and folded(i["status"]) != "ABORTED"])
    columns = ["id", "order_id", "variant_id", "status", "quantity", "unit_price", "created_at"]
    parts = pq.read_table(f"{source}/order_parts.parquet").to_pylist()
    same(ij.active_parts_report(spark, source), columns, [tuple(p[c] for c in columns) for p in parts if folded(p["status"]) == "ACTIVE"])
    columns = ["part_id", "tax_region_id", "rate", "taxable_amount", "price"]
    same(ij.tax_lines_with_part_report(spark, source), columns, [tuple(t[c] for c in columns) for t in sales.taxes if t["part_id"] is not None])
    same(ij.invoice_calendar_day_report(spark, source), ["id", "created_day"],
         [(i["id"], i["created_date"] and i["created_date"].date()) for i in sales.invoices.values()])


def test_lines_with_their_region(spark, source, sales):
    known = [(t, sales.regions[t["tax_region_id"]]["tax_type"]) for t in sales.taxes if t["tax_region_id"] in sales.regions]
    columns = ["part_id", "tax_region_id", "rate", "taxable_amount", "price"]
    same(ij.tax_lines_with_region_type_report(spark, source), [*columns, "tax_type"], [(*(t[c] for c in columns), kind) for t, kind in known])
    bucket = lambda t, kind, wanted: cents(t["price"], 10_000) if folded(kind) == wanted else D(0)
    same(ij.gst_pst_line_buckets_report(spark, source), ["part_id", "tax_region_id", "gst_amount", "pst_amount"],
         [(t["part_id"], t["tax_region_id"], bucket(t, kind, "CAGST"), bucket(t, kind, "CAPST")) for t, kind in known])


def test_lines_per_invoice(spark, source, sales):
    lines = collections.Counter(sales.parts[t["part_id"]]["order_id"] for t in sales.taxes if t["part_id"] in sales.parts)
    same(ij.tax_lines_per_invoice_report(spark, source), ["invoice_id", "lines"],
         [(i["id"], lines[i["order_id"]]) for i in sales.invoices.values() if lines[i["order_id"]]])


def total(values) -> D | None:
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def test_summaries_of_the_monthly_report(spark, source, sales):
    monthly = sales.summary("1900-01-01", "9999-01-01")
    months, orders = collections.defaultdict(list), collections.defaultdict(list)
    for row in monthly:
        months[row[0], row[2].date().replace(day=1)].append(row)
        orders[row[0], row[3]].append(row)
    same(ij.monthly_tax_overview_report(spark, source), ["tenant", "month", "invoices", "subtotal", "total_gst", "total_pst", "total_amount"],
         [(*key, len(rows), *(total(r[k] for r in rows) for k in (4, 5, 6, 7))) for key, rows in months.items()])
    got = {tuple(r[:3]): tuple(r[3:]) for r in rows_of(ij.orders_with_repeated_tax_report(spark, source), "tenant", "order_id", "invoices", "total_gst", "total_pst")}
    assert set(got) == {(*key, len(rows)) for key, rows in orders.items() if len(rows) > 1}
    for (tenant, order, _), taxes in got.items():
        rows = orders[tenant, order]
        first = min((r[1] for r in rows if r[1] is not None), default=None)
        assert taxes in {r[5:7] for r in rows if r[1] in (first, None)}


def test_tax_by_region_and_month(spark, source, sales):
    per_order = collections.defaultdict(list)
    for t in sales.taxes:
        part = sales.parts.get(t["part_id"])
        if part and t["tax_region_id"] in sales.regions and folded(part["status"]) == "ACTIVE" and part["order_id"] in sales.orders:
            per_order[part["order_id"]].append((t["tax_region_id"], cents(t["price"], 10_000)))
    found = collections.defaultdict(list)
    for i in sales.kept("1900-01-01", "9999-01-01"):
        for region, tax in per_order.get(i["order_id"], []):
            found[i["tenant"], i["created_date"].date().replace(day=1), region].append(tax)
    same(ij.invoice_tax_by_region_month_report(spark, source), ["tenant", "month", "tax_region_id", "lines", "tax"],
         [(*key, len(taxes), total(taxes)) for key, taxes in found.items()])


def test_shares_add_up_to_each_orders_tax(spark, source, sales):
    taxes, invoices = sales.order_taxes(), collections.defaultdict(list)
    for i in sales.kept("1900-01-01", "9999-01-01"):
        if i["order_id"] in taxes:
            invoices[i["order_id"]].append(i)
    got = collections.defaultdict(list)
    for row in ij.invoice_tax_shared_out_report(spark, source).collect():
        got[row["order_key"]].append(row)
    assert {k: {r["invoice_id"] for r in rows} for k, rows in got.items()} == {k: {i["id"] for i in rows} for k, rows in invoices.items()}
    for order, rows in got.items():
        amounts = {i["id"]: max(i["amount"], 0) for i in invoices[order]}
        for share, whole, kind in (("gst", "order_gst", "CAGST"), ("pst", "order_pst", "CAPST")):
            tax = sum((t or 0 for k, t in taxes[order] if k == kind), D(0))
            assert {r[whole] for r in rows} == {tax} and sum(r[share] for r in rows) == tax
            for r in rows if sum(amounts.values()) else []:
                assert abs(r[share] - tax * amounts[r["invoice_id"]] / sum(amounts.values())) <= D("0.01")


def test_stock_of_the_latest_day(spark, source):
    days = collections.defaultdict(list)
    for s in pq.read_table(f"{source}/stock_levels.parquet").to_pylist():
        days[s["variant_id"], s["tenant"], s["warehouse"].strip(" ").upper(), s["snapshot_at"].date()].append((s["on_hand"], s["reserved"]))
    latest = {}
    for (*key, day), rows in days.items():
        latest[tuple(key)] = max(latest.get(tuple(key), (day, rows)), (day, rows), key=lambda found: found[0])
    same(ij.stock_on_hand_by_warehouse_report(spark, source), ["variant_id", "tenant", "warehouse", "snapshot_day", "on_hand", "reserved"],
         [(*key, day, total(a for a, _ in rows), total(b for _, b in rows)) for key, (day, rows) in latest.items()])


def test_every_branch_gets_a_workbook_of_its_own_rows(spark, source, sales, tmp_path):
    rows = rp.branch_report_workbooks_job(spark, source, path=str(tmp_path / "out")).collect()
    variants = {v["id"]: v for v in pq.read_table(f"{source}/inventory_variants.parquet").to_pylist()}
    found = collections.defaultdict(list)
    for p in sales.parts.values():
        order, variant = sales.orders.get(p["order_id"]), variants.get(p["variant_id"])
        if order and variant and folded(p["status"]) == "ACTIVE" and p["created_at"] and "2023-07-01" <= str(p["created_at"].date()) < "2025-07-01" \
                and "Kitchen" in (variant["category_path"] or ""):
            found[order["tenant"], p["variant_id"], variant["sku"], variant["category_path"]].append((p["quantity"], p["unit_price"]))
    expected = [(*key, total(q for q, _ in lines), cents(total(None if q is None or u is None else q * u for q, u in lines), 10_000))
                for key, lines in found.items()]
    assert bag_difference([tuple(r) for r in rows], expected) == ([], [])
    books = {p.stem: read_workbook(p.read_bytes()) for p in (tmp_path / "out").glob("*.xlsx")}
    assert set(books) == {o["tenant"] for o in sales.orders.values()}
    for tenant, (header, lines) in books.items():
        assert header == ["variant_id", "sku", "category_path", "units", "sales"]
        assert lines == sorted(([*r[1:]] for r in rows if r["tenant"] == tenant), key=lambda r: r[0])
