"""Script files against a plain Python replay. All scripts here are made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.scripts import cut_statements, restore_scripts, without_comments
from ledgerlake.operators.workbook import read_workbook
from ledgerlake.plans import script_jobs
from tests.script_model import replay, statements

USERS = """-- it's the nightly script; all tables
/*!40101 SET NAMES utf8mb4 */;
CREATE TABLE IF NOT EXISTS `tbl_user` (
  `id` bigint NOT NULL, login varchar(64) DEFAULT 'a,(b', email varchar(255), display_name text, -- names; as shown
  role varchar(32), is_active bit(1), created_at datetime, PRIMARY KEY (`id`)
) ENGINE=InnoDB COMMENT='users; all';
"""
ITEMS = "create table tbl_item (id int, flags bit(16), price decimal(10,2), `key` text, CHECK ((price > 0)));\n"


def user(number: int, login: str, email: str | None = "a@example.test", active: str = "1") -> str:
    shown = "NULL" if email is None else f"'{email}'"
    return f"({number},'{login}',{shown},'It''s \\'{login}\\'; x','clerk',{active},'2024-01-0{number} 10:00:00')"


SCRIPTS = {
    "north_20250101_000000.sql": USERS + ITEMS + f"INSERT INTO tbl_user VALUES {user(1, 'ann')},\n{user(2, 'bo', None)};\n"
    + "insert into `tbl_item` (price, `key`, id) values (1.50, 'a\nb -- no comment; /* nor this */\r\nc', 7), ('2', NULL, '8');",
    "north_20250201_000000.sql": USERS + ITEMS + f"INSERT INTO tbl_user VALUES {user(1, 'ann')}, /* a comment; with 'quotes */ {user(3, 'cy', active='0')},"
    + f"{user(2, 'bo', None, 'NULL')};\nINSERT INTO tbl_item VALUES (7,65535,1.5,'x'),(7,65535,1.50,'x');",
    "south_20250101_000000.sql": USERS + f"INSERT INTO tbl_user VALUES {user(1, 'di', None)};\nINSERT INTO tbl_log VALUES (1,'INSERT INTO tbl_user;');\n"
    + f"INSERT INTO tbl_user VALUES {user(4, 'ed')},(5,'cut o",
    "south_20240101_000000.sql": USERS + f"INSERT INTO tbl_user VALUES {user(4, 'ed')};\n",
    "empty_20250101_000000.sql": "",
    "other_20250101_000000.sql": "create table tbl_item (id bigint, flags bit(16), note text);\n"
    "INSERT INTO tbl_item VALUES (1,65536,'too wide');INSERT INTO tbl_item VALUES (1,258,'fits');"
    "INSERT INTO tbl_item VALUES (1,2);INSERT INTO tbl_item (id, id) VALUES (1,2);INSERT INTO tbl_item VALUES ('x',2,'no number');",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("scripts")
    for name, text in SCRIPTS.items():
        (path / name).write_text(text, newline="")
    return str(path)


def plain(row) -> tuple:
    return tuple(bytes(v) if isinstance(v, bytearray) else v for v in row)


@pytest.mark.parametrize("piece_chars", [1_000_000, 60])
def test_every_declared_table_is_restored_whatever_the_pieces(spark, folder, piece_chars):
    restored = restore_scripts(spark, folder, piece_chars=piece_chars)
    got = collections.Counter((row["file_name"], shape.table, *plain(row)[2:]) for shape in restored.shapes for row in restored.rows_of(shape).collect())
    rejected = collections.Counter((r["file_name"], r["text"]) for r in restored.rejected.collect())
    expected, wrong = collections.Counter(), collections.Counter()
    for name, text in SCRIPTS.items():
        _, tables, bad = replay(text)
        expected.update((name, table, *row) for table, rows in tables.items() for row in rows)
        wrong.update((name, statement) for statement in bad)
    assert got == expected and rejected == wrong
    assert sum(got.values()) == 12 and sum(wrong.values()) == 6


def test_cutting_equals_a_character_by_character_reading():
    pick = random.Random(3)
    for _ in range(3000):
        text = "".join(pick.choices(["'", '"', "`", ";", "\\", "\n", "-- ", "--", "#", "/*", "*/", "a", "/", "-", "*"], k=pick.randint(1, 14))) + "\n"
        parts, opener = cut_statements(text)
        model = statements(text)
        cut = [(without_comments(p).strip(), k < len(parts) - 1) for k, p in enumerate(parts)]
        if opener == "":  # the model closes what stays open at the end of the text
            assert [c for c in cut if c[0]] == [m for m in model if m[0]], text
        # The same text in two pieces gives the same parts.
        lines = text.splitlines(keepends=True)
        half = len(lines) // 2
        first, between = cut_statements("".join(lines[:half]))
        second, after = cut_statements("".join(lines[half:]), between)
        assert (first[:-1] + [first[-1] + second[0]] + second[1:], after) == (parts, opener), text


def test_follow_up_changes_only_touch_clean_databases(spark, folder):
    tables = script_jobs.restore_script_files(spark, folder, script_jobs.USER_CLEANUP, prefix="clean_test_")
    users = {(r["database"], r["login"], r["is_active"], r["patched"]) for r in tables["tbl_user"].collect()}
    assert users == {("north", "ann", True, True), ("south", "di", True, False)}
    status = {r["database"]: (r["rejected"], r["patched"]) for r in tables["_status"].collect()}
    assert status == {"north": (0, True), "south": (2, False), "empty": (0, True), "other": (4, False)}
    assert tables["_rejected"].count() == 6
    # Each database has its tables, typed as its own script declares them.
    assert spark.table("clean_test_north.tbl_item").dtypes == [("id", "int"), ("flags", "binary"), ("price", "decimal(10,2)"), ("key", "string")]
    assert spark.table("clean_test_other.tbl_item").dtypes == [("id", "bigint"), ("flags", "binary"), ("note", "string")]
    assert [r["login"] for r in spark.table("clean_test_north.tbl_user").collect()] == ["ann"]


def test_jobs_over_many_databases_read_few_files(spark, tmp_path):
    names = [f"shop{k:02d}" for k in range(60)]
    for k, name in enumerate(names):
        (tmp_path / f"{name}_20250101_000000.sql").write_text(USERS + f"INSERT INTO tbl_user VALUES {user(1 + k % 9, name)};\n")
    for _ in range(2):  # the second run replaces the tables of the first
        users = script_jobs.restore_script_files(spark, str(tmp_path), prefix="many_test_")["tbl_user"]
        assert sorted((r["database"], r["login"]) for r in users.collect()) == [(n, n) for n in names]
        assert len(users.inputFiles()) < len(names)
        assert [r["login"] for n in names[::20] for r in spark.table(f"many_test_{n}.tbl_user").collect()] == names[::20]


def test_changes_between_successive_scripts(spark, folder):
    got = {(r["file_name"], r["table_name"]): tuple(r)[4:] for r in script_jobs.changes_between_scripts(spark, folder).collect()}
    expected, order = {}, sorted(SCRIPTS)
    for before, after in zip(order, order[1:]):
        if before.split("_")[0] != after.split("_")[0]:
            continue
        old, new = replay(SCRIPTS[before])[1], replay(SCRIPTS[after])[1]
        for table in {*old, *new}:
            a, b = collections.Counter(old.get(table, [])), collections.Counter(new.get(table, []))
            expected[after, table] = (sum(a.values()), sum(b.values()), sum((b - a).values()), sum((a - b).values()))
    assert got == expected and expected["north_20250201_000000.sql", "tbl_item"] == (2, 2, 2, 2)


def test_history_passes_over_failed_scripts(spark, folder):
    histories = script_jobs.table_histories(spark, folder)
    found = {(r["database"], r["login"], r["is_active"], r["valid_from"], r["valid_to"]) for r in histories["tbl_user"].collect()}
    first, second, old = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2024, 1, 1)
    assert found == {("north", "ann", True, first, None), ("north", "bo", True, first, second), ("north", "bo", None, second, None),
                     ("north", "cy", False, second, None), ("south", "ed", True, old, None)}
    assert {r["file_name"] for r in histories["_passed_over"].collect()} == {"south_20250101_000000.sql", "other_20250101_000000.sql"}


def test_tax_report_keeps_databases_apart(spark, tmp_path):
    declared = """create table tbl_customer_invoice (id bigint, order_id bigint, search_serial text, amount bigint, qb_amount bigint, created_date datetime, status text);
    create table tbl_order (id bigint, search_serial text); create table tbl_part (id bigint, order_id bigint, status text);
    create table tbl_tax_region (id bigint, tax_type text); create table tbl_part_tax_price (part_id bigint, tax_region_id bigint, price bigint);"""
    rows = """insert into tbl_customer_invoice values (1,1,'I1',{0}00,10,'2025-02-03 00:00:00','PAID'),(2,1,'I2',5,10,'2025-03-01 00:00:00','PAID');
    insert into tbl_order values (1,'S1'); insert into tbl_part values (1,1,'Active'),(2,1,'DELETED'); insert into tbl_tax_region values (1,'cagst'),(2,'CAPST');
    insert into tbl_part_tax_price values (1,1,{0}50),(1,1,{0}50),(1,2,NULL),(2,2,100);"""
    (tmp_path / "in").mkdir()
    for name, scale in (("one", 1), ("two/2", 2), ("bad", 3)):
        text = declared + rows.format(scale) + ("insert into nowhere values (1);" if name == "bad" else "")
        (tmp_path / "in" / f"{name.replace('/', '-')}_20250401_000000.sql").write_text(text)
    report = script_jobs.restored_tax_report(spark, str(tmp_path / "in"), output=str(tmp_path / "out"))
    got = {tuple(map(str, row)) for row in report.collect()}
    assert got == {("one", "I1", "2025-02-03 00:00:00", "S1", "0.01", "0.04", "0.00", "0.10"),
                   ("two-2", "I1", "2025-02-03 00:00:00", "S1", "0.02", "0.06", "0.00", "0.10")}
    assert sorted(p.name for p in (tmp_path / "out").glob("*.xlsx")) == ["one.xlsx", "two-2.xlsx"]
    assert len(read_workbook((tmp_path / "out" / "one.xlsx").read_bytes())[1]) == 1
    assert [r[0] for r in spark.read.text(str(tmp_path / "out" / "_left_out.txt")).where(F.col("value") != "").collect()] == ["bad"]
