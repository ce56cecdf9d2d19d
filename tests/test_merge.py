"""Merging databases that use the same ids. All scripts here are made up for the tests."""

from __future__ import annotations

from collections import Counter
from ledgerlake.plans.merge_jobs import merged_invoices

DECLARED = """create table tbl_customer_invoice (id bigint, order_id bigint, search_serial text, amount bigint, qb_amount bigint, created_date datetime, status text);
create table tbl_order (id bigint, search_serial text); create table tbl_part (id int, order_id bigint, flags bit(16)); create table tbl_note (text text);
create table tbl_part_tax_price (part_id int, tax_region_id bigint, price bigint);
"""
ROWS = """insert into tbl_order values (1,'{0}-b'),(1,'{0}-a'),(2,NULL),(NULL,'lost');
insert into tbl_customer_invoice values (7,1,'I7',1,1,'2025-01-01 00:00:00','PAID'),(7,1,'I7',1,1,'2025-01-01 00:00:00','PAID'),
(8,2,'I8',1,1,NULL,NULL),(NULL,3,'I9',1,1,NULL,'OPEN'),(9,NULL,'I10',1,1,NULL,'OPEN');
insert into tbl_part values (5,2,258); insert into tbl_part_tax_price values (5,4,10),(6,4,11); insert into tbl_note values ('{0}');
"""


def _folder(tmp_path) -> str:
    (tmp_path / "in").mkdir()
    for name in ("one", "two", "bad"):
        text = DECLARED + ROWS.format(name) + ("insert into nowhere values (1);" if name == "bad" else "")
        (tmp_path / "in" / f"{name}_20250401_000000.sql").write_text(text)
    return str(tmp_path / "in")


def test_invoices_keep_their_orders(spark, tmp_path):
    rows = merged_invoices(spark, _folder(tmp_path), str(tmp_path / "out")).collect()
    assert Counter((r["database"], r["old_id"], r["old_order_id"], r["order_serial"], r["search_serial"]) for r in rows) == Counter(
        row for db in ("one", "two") for row in [(db, 7, 1, f"{db}-a", "I7")] * 2 + [(db, 8, 2, None, "I8"), (db, None, 3, None, "I9"), (db, 9, None, None, "I10")])
    for new, old in (("id", "old_id"), ("order_id", "old_order_id")):
        pairs = {(r[new], r["database"], r[old]) for r in rows if r[new] is not None}
        assert len({p[0] for p in pairs}) == len({p[1:] for p in pairs}) == len(pairs) == (6 if new == "id" else 4)
    assert all(r["order_id"] is None for r in rows if r["old_order_id"] in (3, None))


def test_nothing_to_merge(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert merged_invoices(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 0
