"""Column expressions: money rounding, collation tests, SQL literals, BIT values."""

from __future__ import annotations

import decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F, types as T

from ledgerlake.functions import (bit_to_int, scale_money, sql_string_literal, text_differs,
                                  text_equals, unescape_sql_string)
from ledgerlake.functions.literals import SOURCE_TYPE_KEY
from ledgerlake.operators.sql_parse import convert_token, token_ok


def test_scale_money_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(10050,), (-10050,), (1000050,), (70049,), (None,)], "p bigint")
    got = [r[0] for r in df.select(scale_money("p", 10_000)).collect()]
    assert got == [decimal.Decimal("1.01"), decimal.Decimal("-1.01"), decimal.Decimal("100.01"),
                   decimal.Decimal("7.00"), None]
    assert df.select(scale_money("p", 10_000)).schema[0].dataType == T.DecimalType(38, 2)


def test_status_tests_ignore_case_and_accents_not_spaces(spark):
    df = spark.createDataFrame([("ACTIVE",), ("active",), ("ÁCTIVE",), ("ACTIVE ",), (None,), ("INACTIVE",)],
                               "s string")
    got = [r[0] for r in df.select(text_equals("s", "ACTIVE")).collect()]
    assert got == [True, True, True, False, None, False]
    got = [r[0] for r in df.select(text_differs("s", "ACTIVE")).collect()]
    assert got == [False, False, False, True, None, True]


def test_literal_cases(spark):
    # Values chosen to exercise quoting and escaping; made up for the test.
    rows = [("NULL",), ("",), ("O'Neil, (x);",), ("C:\\new",), ("a\nb",), ("tab\there",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(sql_string_literal("s")).collect()]
    assert got == ["'NULL'", "''", "'O''Neil, (x);'", "'C:\\\\new'", "'a\\nb'", "'tab\there'", "NULL"]


def test_bit_to_int(spark):
    df = spark.createDataFrame([(b"\x01\x02",), (b"\xff\xff",), (None,)], "b binary")
    assert [r[0] for r in df.select(bit_to_int("b")).collect()] == ["258", "65535", None]


@settings(max_examples=25, deadline=None, derandomize=True)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab'\\\n\r\t\x00\x1a\"%_ é😀")), max_size=12),
                min_size=1, max_size=8))
def test_literal_unescape_round_trip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    lit = sql_string_literal("s")
    body = F.substring(lit, F.lit(2), F.length(lit) - 2)
    back = [r[0] for r in df.select(unescape_sql_string(body)).collect()]
    assert back == texts


def test_numbers_wider_than_their_bit_column_are_refused(spark):
    field = T.StructField("flags", T.BinaryType(), metadata={SOURCE_TYPE_KEY: "bit(16)"})
    tokens = ["70000", "65535", "0", "0x1FFFF", "0x0001", "b'101'", "X'05'", "'258'", "18446744073709551616"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string").coalesce(1).select(convert_token(F.col("t"), field).alias("v"), token_ok(F.col("t"), field).alias("ok"))
    assert [(r["v"] and bytes(r["v"]), r["ok"]) for r in df.collect()] == [
        (None, False), (b"\xff\xff", True), (b"\0\0", True), (None, False), (b"\0\x01", True), (b"\0\x05", True), (b"\0\x05", True), (b"\x01\x02", True), (None, False)]
