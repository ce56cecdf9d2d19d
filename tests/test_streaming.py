"""Streams of arriving files: equal to the batch results, and unchanged by stops, restarts and replays."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ledgerlake.operators.invoices import current_invoices, invoice_tax_summary_monthly
from ledgerlake.plans.invoice_jobs import current_invoices_table


def _split(rows: pa.Table, landing: Path, table: str, pieces: int) -> None:
    """Write a table as several files, rows shuffled, so that a stream sees them arrive in batches."""
    landing.mkdir(exist_ok=True)
    order = list(range(rows.num_rows))
    random.Random(7).shuffle(order)
    shuffled = rows.take(order)
    step = -(-rows.num_rows // pieces)
    for i in range(pieces):
        pq.write_table(shuffled.slice(i * step, step), landing / f"{table}_{i:03d}.parquet")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_new_export_brings_the_current_table_up_to_date(spark, data_dir, tmp_path):
    exported = pq.read_table(f"{data_dir}/odd/customer_invoices.parquet")
    half = exported.num_rows // 2
    table = None
    for number, part in enumerate((exported.slice(half), exported.slice(0, half), exported.slice(0, half))):
        (tmp_path / str(number)).mkdir()
        pq.write_table(part, tmp_path / str(number) / "customer_invoices.parquet")
        table = current_invoices_table(spark, str(tmp_path / str(number)), table)
    assert _same(table, current_invoices(spark.read.parquet(f"{data_dir}/odd/customer_invoices.parquet")))
