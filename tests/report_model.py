"""The invoice report in plain Python, row by row, as a reference for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import unicodedata

import pyarrow.parquet as pq

D = decimal.Decimal


def folded(text: str | None) -> str | None:
    """Text without case and accents."""
    if text is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).upper()


def cents(units: int | None, divisor: int) -> D | None:
    """Stored money as an amount with two places, halves away from zero."""
    return None if units is None else (D(units) / divisor).quantize(D("0.01"), decimal.ROUND_HALF_UP)


class Sales:
    """The sales tables of a folder, with the current version of each invoice."""

    def __init__(self, source: str) -> None:
        read = lambda name: pq.read_table(f"{source}/{name}.parquet").to_pylist()
        self.orders = {o["id"]: o for o in read("sale_orders")}
        self.parts = {p["id"]: p for p in read("order_parts")}
        self.regions = {r["id"]: r for r in read("tax_regions")}
        self.taxes = read("part_tax_prices")
        self.invoices = {}
        for invoice in sorted(read("customer_invoices"), key=lambda i: i["updated_at"]):
            self.invoices[invoice["id"]] = invoice

    def kept(self, start: str, end: str) -> list[dict]:
        """Current invoices created on days from ``start`` to before ``end``, without aborted ones."""
        first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
        return [i for i in self.invoices.values() if i["created_date"] and i["status"] is not None
                and folded(i["status"]) != "ABORTED" and first <= i["created_date"].date() < last]

    def order_taxes(self) -> dict[int, list[tuple[str | None, D | None]]]:
        """For each order: tax type and rounded tax of every line that counts."""
        found = collections.defaultdict(list)
        for line in self.taxes:
            part, region = self.parts.get(line["part_id"]), self.regions.get(line["tax_region_id"])
            if part and region and folded(part["status"]) == "ACTIVE" and part["order_id"] in self.orders:
                found[part["order_id"]].append((folded(region["tax_type"]), cents(line["price"], 10_000)))
        return found

    def summary(self, start: str, end: str, tenant: str | None = None) -> list[tuple]:
        """tenant, invoice, invoice_date, order_id, subtotal, total_gst, total_pst and total_amount."""
        taxes, groups = self.order_taxes(), collections.defaultdict(list)
        for i in self.kept(start, end):
            if i["order_id"] in taxes and tenant in (None, i["tenant"]):
                order = self.orders[i["order_id"]]["search_serial"]
                groups[i["tenant"], i["search_serial"], i["created_date"], order].append(i)
        rows = []
        for key, invoices in groups.items():
            lines = [line for i in invoices for line in taxes[i["order_id"]]]
            totals = []
            for kind in ("CAGST", "CAPST"):
                amounts = [amount if tax_type == kind else D(0) for tax_type, amount in lines]
                known = [a for a in amounts if a is not None]
                totals.append(sum(known) if known else None)
            booked = [i["qb_amount"] for i in invoices if i["qb_amount"] is not None]
            rows.append((*key, cents(max(i["amount"] for i in invoices), 10_000), *totals,
                         cents(max(booked), 100) if booked else None))
        return rows
