"""Backup restore jobs against a line-by-line Python model of the same rules."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest
from tests import backup_model as model

SCALES = ["sf0.01", "odd"]


def _lines(data_dir, scale):
    table = pq.read_table(f"{data_dir}/{scale}/backup_lines.parquet").to_pylist()
    return [(r["file_name"], r["line_no"], r["line"]) for r in table]


def _variant_tuple(r):
    return (r["id"], r["sku"], r["name"], r["price"], r["qty_on_hand"],
            bytes(r["flags"]) if r["flags"] is not None else None, r["updated_at"], r["description"])


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark, data_dir):
    scale = request.param
    lines = _lines(data_dir, scale)
    return scale, f"{data_dir}/{scale}", model.restore_all(lines)


def test_insert_forms_from_other_tools(spark):
    from ledgerlake.operators.sql_parse import restore_statements, rows_of_table
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("n", T.IntegerType())])
    # Made-up statements in the styles other dump tools write.
    lines = [
        "INSERT INTO t VALUES (1, 'a', 2), (2, 'b', NULL);",           # no column list, two tuples
        "insert into `t` (`n`, `id`) values ('7', '3');",              # reordered, quoted numbers
        "INSERT INTO T (id, name, n) VALUES (4,'x''y\\\\z',5);",         # case, escapes, no spaces
        "INSERT INTO t (id, nope) VALUES (5, 1);",                     # unknown column: rejected
        "INSERT INTO t (id, name) VALUES (6);",                        # arity: rejected
        "INSERT INTO t (id) VALUES ('x');",                            # not a number: rejected
        "INSERT INTO other (id) VALUES (1);",                          # other table: rejected
        "INSERT INTO t (id) VALUES (1)",                               # no semicolon: rejected
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "k int, s string")
    parsed = restore_statements(df, "s", {"t": schema})
    assert [r["_restored"] for r in parsed.orderBy("k").collect()] == [True, True, True] + [False] * 5
    rows = sorted(tuple(r)[2:] for r in rows_of_table(parsed, "t", schema, keep=["k"]).collect())
    assert rows == [(1, "a", 2), (2, "b", None), (3, None, 7), (4, "x'y\\z", 5)]


def test_binary_forms_from_other_tools(spark):
    from pyspark.sql import types as T

    from ledgerlake.operators.sql_parse import restore_statements, rows_of_table

    schema = T.StructType([T.StructField("id", T.LongType()),
                           T.StructField("flags", T.BinaryType(), metadata={"source_type": "bit(16)"}),
                           T.StructField("blob", T.BinaryType())])
    # Made-up statements writing the same bytes in four notations.
    lines = ["INSERT INTO t VALUES (1, 258, X'0102');",
             "INSERT INTO t VALUES (2, b'0000000100000010', 0x0102);",
             "INSERT INTO t VALUES (3, 0x0102, 'ab');",
             "INSERT INTO t VALUES (4, b'1', NULL);"]
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    parsed = restore_statements(df, "s", {"t": schema})
    rows = sorted(tuple(r)[1:] for r in rows_of_table(parsed, "t", schema, keep=[]).collect())
    assert [(r[0], bytes(r[1]), None if r[2] is None else bytes(r[2])) for r in rows] == [
        (1, b"\x01\x02", b"\x01\x02"), (2, b"\x01\x02", b"\x01\x02"), (3, b"\x01\x02", b"ab"),
        (4, b"\x00\x01", None)]
