"""Dumps: layout and order, literal round trips, reload with and without truncation."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os

import pytest
from hypothesis import  strategies as st
from pyspark.sql import functions as F, types as T
from ledgerlake.plans import dump_jobs as dj


def _script(path: str) -> list[str]:
    """The dump read the way a replay reads it: files in sorted path order."""
    lines = []
    for f in sorted(glob.glob(f"{path}/*/part-*")):
        if "/_manifest/" in f:
            continue
        with open(f, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    return lines


def test_dump_layout_follows_statement_order(spark, data_dir, scratch):
    path = f"{scratch}/dump"
    summary = dj.dump_inventory_tables_job(spark, f"{data_dir}/sf0.01", path=path).collect()
    assert [r["table_name"] for r in summary] == dj.INVENTORY_TABLES
    script = _script(path)
    assert script[0] == "SET foreign_key_checks = 0;" and script[-1] == "SET foreign_key_checks = 1;"
    ddl = [i for i, s in enumerate(script) if s.startswith("CREATE TABLE IF NOT EXISTS")]
    truncs = [i for i, s in enumerate(script) if s.startswith("TRUNCATE TABLE")]
    inserts = [i for i, s in enumerate(script) if s.startswith("INSERT INTO")]
    assert len(ddl) == 3 and len(truncs) == 3
    assert max(ddl) < min(truncs) and max(truncs) < min(inserts)
    order = [script[i].split("`")[1] for i in inserts]
    assert order == sorted(order, key=dj.INVENTORY_TABLES.index)
    assert len(inserts) == sum(r["rows_written"] for r in summary)
    assert "`flags` bit(16)" in script[ddl[1]]
    manifest = json.loads(open(glob.glob(f"{path}/_manifest/part-*")[0]).read())
    assert [t["table_name"] for t in manifest["tables"]] == dj.INVENTORY_TABLES


def test_shared_dump_has_no_guard_or_truncate(spark, data_dir, scratch):
    path = f"{scratch}/dump"
    dj.dump_shared_tables_job(spark, f"{data_dir}/sf0.01", path=path).collect()
    script = _script(path)
    assert not any(s.startswith(("SET", "TRUNCATE")) for s in script)
    assert script[0].startswith("CREATE TABLE IF NOT EXISTS `region`")


def test_variant_statements_parse_back_to_the_rows(spark, data_dir):
    """Every catalogue statement is one line and restores the row exactly (odd rows included)."""
    for scale in ("sf0.01", "odd"):
        variants = dj.inventory_variants(spark, f"{data_dir}/{scale}")
        statements = dj.dump_variant_statements_report(spark, f"{data_dir}/{scale}")
        assert statements.where(F.col("statement").contains("\n")).count() == 0
        from ledgerlake.operators.sql_parse import restore_statements, rows_of_table
        parsed = restore_statements(statements, "statement", {"inventory_variants": variants.schema})
        assert parsed.where(~F.col("_restored")).count() == 0
        back = rows_of_table(parsed, "inventory_variants", variants.schema, keep=[]).drop("tuple_no")
        assert back.exceptAll(variants).count() == 0 and variants.exceptAll(back).count() == 0


def test_reload_twice_without_truncation_doubles(spark, data_dir, scratch):
    rows = dj.reload_table_append_job(spark, f"{data_dir}/odd")
    source = spark.read.parquet(f"{data_dir}/odd/stock_levels.parquet")
    doubled = source.unionByName(source)
    assert rows.exceptAll(doubled).count() == 0 and doubled.exceptAll(rows).count() == 0


def test_reload_with_truncation_replaces(spark, data_dir):
    rows = dj.reload_table_truncate_job(spark, f"{data_dir}/odd")
    source = spark.read.parquet(f"{data_dir}/odd/inventory_variants.parquet")
    assert rows.exceptAll(source).count() == 0 and source.exceptAll(rows).count() == 0


text = st.text(alphabet=st.sampled_from(list("aZ 'x\\\n\r\t\x00\x1a\",;()é😀")), max_size=20)


def test_catalog_lists_every_column_with_its_row_count(spark, data_dir):
    import pyarrow.parquet as pq

    rows = dj.table_scan_catalog_report(spark, f"{data_dir}/odd").collect()
    orders = pq.read_table(f"{data_dir}/odd/sale_orders.parquet")
    found = [(r["ordinal"], r["column_name"], r["rows"]) for r in rows if r["table_name"] == "sale_orders"]
    assert sorted(found) == [(k, name, len(orders)) for k, name in enumerate(orders.column_names, start=1)]


def test_dump_writes_only_inside_its_folder(spark, data_dir, scratch):
    path = f"{scratch}/dump"
    dj.dump_shared_tables_job(spark, f"{data_dir}/sf0.001", path=path).collect()
    assert sorted(os.listdir(scratch)) == ["dump"]


def test_catalogue_round_trip_restores_the_source(spark, data_dir):
    source = f"{data_dir}/odd"
    rows = dj.dump_catalogue_roundtrip_job(spark, source)
    want = spark.read.parquet(f"{source}/inventory_variants.parquet")
    assert rows.exceptAll(want).count() == 0 and want.exceptAll(rows).count() == 0


def test_statement_rendering_has_no_shuffle_or_python(spark, data_dir):
    df = dj.dump_variant_statements_report(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
