"""Database script files of any layout: statements, declared tables, typed rows, rejected statements.

A statement ends at the first semicolon outside quotes and comments, however many lines it takes. Whether a semicolon
stands in a quote depends on everything before it, yet a script may be too large for one task. So each file is
read in pieces of whole lines, and a piece first says, for each state it might begin in (plain text, one of three quotes, a comment),
which state it ends in and how many statements end within it. One small row per piece is then enough to follow
the states through a file, and all pieces are cut into statements at the same time.

Tables differ from script to script. An INSERT is checked against what its own script declares, and its tuples become rows of
text values in one pass over all statements. Each distinct declaration then gives its rows their types.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ledgerlake.operators.backup import NOT_COLUMN_WORDS, spark_field
from ledgerlake.operators.sql_parse import IDENT_RE, bind_columns, convert_token, parse_insert, token_ok, unquoted
from ledgerlake.session import new_work_path

PIECE_CHARS = 1_000_000
#: What may open and still be open where a piece begins; the first is plain text.
OPENERS = ["", "'", '"', "`", "/*"]
_QUOTED = r"""'(?:[^'\\]++|\\.|'')*+'|"(?:[^"\\]++|\\.|"")*+"|`(?:[^`]++|``)*+`"""
_COMMENT = r"(?:\#|--(?=\s))[^\n]*+|/\*(?:[^*]++|\*(?!/))*+\*/"
_SINGLE = r"/(?!\*)|-(?!-\s)"
#: Text up to a semicolon, or up to something that isn't closed within the piece.
_CLOSED = re.compile(rf"(?:[^;'\"`\#/\-]++|{_QUOTED}|{_COMMENT}|{_SINGLE})*+", re.DOTALL)
_NO_COMMENT = re.compile(rf"(?:[^'\"`\#/\-]++|{_QUOTED}|{_SINGLE})*+", re.DOTALL)
_QUOTED_OR_COMMENT = re.compile(rf"({_QUOTED})|{_COMMENT}", re.DOTALL)

SCRIPT_NAME_RE = r"^(.*)_(\d{8}_\d{6})\.sql$"
_TEXT = r"'(?:[^'\\]++|\\[\s\S]|'')*+'"


def _in_parentheses(depth: int) -> str:
    inner = _in_parentheses(depth - 1) if depth else r"\(\)"
    return rf"\((?:[^()'`]++|{_TEXT}|`[^`]*+`|{inner})*+\)"


CREATE_RE = rf"(?i)^\s*create\s+table\s+(?:if\s+not\s+exists\s+)?({IDENT_RE})\s*({_in_parentheses(3)})"
PART_RE = rf"((?:[^,()'`]++|{_TEXT}|`[^`]*+`|{_in_parentheses(3)})++)"
COLUMN_RE = rf"(?i)^\s*({IDENT_RE})\s+([A-Za-z]\w*(?:\s*\([^)]*\))?(?:\s+unsigned\b)?)"


def database_of(file_name: Column) -> Column:
    """The database a script file belongs to: its name before the time stamp."""
    return F.regexp_extract(file_name, SCRIPT_NAME_RE, 1)


def script_stamp(file_name: Column) -> Column:
    """The time in a script file's name; NULL when there is none."""
    return F.try_to_timestamp(F.regexp_extract(file_name, SCRIPT_NAME_RE, 2), F.lit("yyyyMMdd_HHmmss")).cast("timestamp_ntz")


def script_files(spark: SparkSession, path: str) -> DataFrame:
    """The files in a folder, without reading them: ``path``, ``file_name``, ``database`` and ``taken_at``."""
    paths = [unquote(file) for file in spark.read.format("binaryFile").load(path).inputFiles()]  # empty files too
    files = spark.createDataFrame([(file, file.rsplit("/", 1)[-1]) for file in paths], "path string, file_name string")
    return files.select("path", "file_name", database_of(F.col("file_name")).alias("database"), script_stamp(F.col("file_name")).alias("taken_at"))


# --------------------------------------------------------------------------- statements

def _pieces(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[str, int, int, str]]:
    """Join successive lines of one part of a file: file name, start of the part, number of the piece, text."""
    at, number, lines, size = None, 0, [], 0
    for batch in batches:
        for name, start, line in zip(*(column.to_pylist() for column in batch.columns)):
            if (name, start) != at or size >= most:
                if lines:
                    yield *at, number, "\n".join(lines) + "\n"
                at, number, lines, size = (name, start), number + 1 if (name, start) == at else 0, [], 0
            lines.append(line)
            size += len(line) + 1
    if lines:
        yield *at, number, "\n".join(lines) + "\n"


def cut_statements(text: str, opener: str = "") -> tuple[list[str], str]:
    """Parts of ``text`` between statement ends, and what is open after the last. ``opener`` was open before it."""
    text, begin, at, parts = opener + text, len(opener), 0, []
    while True:
        at = _CLOSED.match(text, at).end()
        if text[at:at + 1] != ";":
            parts.append(text[begin:])
            return parts, next((o for o in OPENERS[1:] if text.startswith(o, at)), "") if at < len(text) else ""
        parts.append(text[begin:at])
        begin = at = at + 1


def without_comments(text: str) -> str:
    """The statement with a space in place of each comment; quoted text stays as it is."""
    return text if _NO_COMMENT.fullmatch(text) else _QUOTED_OR_COMMENT.sub(lambda m: m[1] or " ", text)


def _piece_outcomes(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for name, start, number, text in _pieces(batches, most):
        first = start + number == 0  # a file begins in plain text, so nothing else can be open before it
        outcomes = [cut_statements(text)] * len(OPENERS) if first else [cut_statements(text, opener) for opener in OPENERS]
        yield pa.RecordBatch.from_pydict({
            "file_name": [name], "part": [start], "piece": [number],
            "after": [[OPENERS.index(open_after) for _, open_after in outcomes]], "ended": [[len(parts) - 1 for parts, _ in outcomes]]})


def _follow(pieces: pd.DataFrame) -> pd.DataFrame:
    """For each piece of one file: the state it begins in, and the number of statements that ended before it."""
    pieces = pieces.sort_values(["part", "piece"])
    state, ended, begins = 0, 0, []
    for after, ends in zip(pieces["after"], pieces["ended"]):
        begins.append((state, ended))
        state, ended = int(after[state]), ended + int(ends[state])
    pieces["state"], pieces["first"] = [s for s, _ in begins], [n for _, n in begins]
    return pieces[["file_name", "part", "piece", "state", "first"]]


def script_statements(spark: SparkSession, paths: str | list[str], piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Every statement of some script files, without comments: ``file_name``, ``number`` (from 0), ``text`` and ``ended``.

    ``ended`` is false for what stands after a file's last semicolon. Line ends within quotes stay as they are. Blank statements are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("part"), "value")
    key = "file_name string, part bigint, piece bigint"
    outcomes = lines.mapInArrow(lambda batches: _piece_outcomes(batches, piece_chars), f"{key}, after array<bigint>, ended array<bigint>")
    begins = outcomes.groupBy("file_name").applyInPandas(_follow, f"{key}, state bigint, first bigint")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start, number, text in _pieces(batches, piece_chars):
            yield pa.RecordBatch.from_pydict({"file_name": [name], "part": [start], "piece": [number], "text": [text]})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts, _ = cut_statements(row["text"], OPENERS[row["state"]])
                last, inner = len(parts) - 1, row["piece"] + row["part"] > 0
                yield pa.RecordBatch.from_pydict({
                    "file_name": [row["file_name"]] * len(parts), "number": [row["first"] + k for k in range(len(parts))],
                    "place": [{"part": row["part"], "piece": row["piece"]}] * len(parts), "text": parts,
                    "whole": [k < last and not (k == 0 and inner) for k in range(len(parts))], "ended": [k < last for k in range(len(parts))]},
                    schema=pa.schema([("file_name", pa.string()), ("number", pa.int64()), ("place", pa.struct([("part", pa.int64()), ("piece", pa.int64())])),
                                      ("text", pa.string()), ("whole", pa.bool_()), ("ended", pa.bool_())]))

    pieces = lines.mapInArrow(texts, f"{key}, text string").join(begins, ["file_name", "part", "piece"])
    path = new_work_path(spark, "script_parts")
    pieces.mapInArrow(cut, "file_name string, number bigint, place struct<part: bigint, piece: bigint>, text string, whole boolean, ended boolean") \
        .write.partitionBy("whole").parquet(path)
    parts = spark.read.schema("file_name string, number bigint, place struct<part: bigint, piece: bigint>, text string, ended boolean, whole boolean").parquet(path)
    # Only statements that a piece's edge cuts must be put together again.
    joined = parts.where("not whole").groupBy("file_name", "number").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda p: p["text"]), "").alias("text"),
        F.max("ended").alias("ended"))
    found = parts.where("whole").select("file_name", "number", "text", "ended").unionByName(joined)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([without_comments(t).strip() for t in batch.column("text").to_pylist()], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", text)

    return found.mapInArrow(clean, found.schema).where("text <> ''")


# --------------------------------------------------------------------------- declarations and rows

def declared_tables(statements: DataFrame) -> DataFrame:
    """Tables that each script creates: ``file_name``, ``table_name``, ``columns`` (name and source type) and ``shape``.

    ``shape`` names a table's declaration; scripts that declare a table alike share it. When a script creates a table twice, the last counts.
    """
    text = F.col("text")
    made = statements.where(F.col("ended") & text.rlike(CREATE_RE)).select(
        "file_name", "number", unquoted(F.regexp_extract(text, CREATE_RE, 1)).alias("table_name"),
        F.regexp_extract(text, CREATE_RE, 2).alias("body"))
    parts = F.regexp_extract_all(F.expr("substring(body, 2, length(body) - 2)"), F.lit(PART_RE), 1)
    first = lambda part: F.regexp_extract(part, COLUMN_RE, 1)
    is_column = lambda part: part.rlike(COLUMN_RE) & (first(part).startswith("`") | ~F.lower(first(part)).isin(*NOT_COLUMN_WORDS))
    columns = F.transform(F.filter(parts, is_column), lambda part: F.struct(
        unquoted(first(part)).alias("name"),
        F.lower(F.regexp_replace(F.regexp_replace(F.trim(F.regexp_extract(part, COLUMN_RE, 2)), r"\s*([(),])\s*", "$1"), r"\s+", " ")).alias("type")))
    made = made.select("file_name", "table_name", "number", columns.alias("columns"))
    last = made.groupBy("file_name", "table_name").agg(F.max_by("columns", "number").alias("columns"))
    return last.where("size(columns) > 0").withColumn(
        "shape", F.concat_ws("-", F.regexp_replace("table_name", r"\W", "_"), F.substring(F.sha2(F.to_json(F.struct("table_name", "columns")), 256), 1, 12)))


@dataclass(frozen=True)
class Shape:
    """One distinct declaration of a table."""

    name: str
    table: str
    schema: T.StructType


@dataclass
class RestoredScripts:
    """What some script files hold.

    ``files``: one row per file (see :func:`script_files`). ``declared``: file_name, table_name and shape of every created table.
    ``rejected``: file_name, number and text of INSERTs that couldn't be restored. ``values``: rows as text values. ``shapes``: all distinct declarations.
    """

    files: DataFrame
    declared: DataFrame
    rejected: DataFrame
    values: DataFrame
    shapes: list[Shape]

    def rows_of(self, shape: Shape) -> DataFrame:
        """Typed rows of all scripts that declare the table so, with ``file_name`` and ``database`` before the table's columns."""
        tokens = F.col("tokens")
        return self.values.where(F.col("shape") == shape.name).select(
            F.col("file_name").alias("file_name"), database_of(F.col("file_name")).alias("database"),
            *[convert_token(tokens[k], field).alias(field.name) for k, field in enumerate(shape.schema.fields)])

    def table(self, name: str) -> DataFrame:
        """Typed rows of a table from all scripts. Where declarations differ, a column gets a type that holds both, and missing ones are NULL."""
        parts = [self.rows_of(shape) for shape in self.shapes if shape.table == name.lower()]
        if not parts:
            raise ValueError(f"no script creates a table {name}")
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part, allowMissingColumns=True)
        return whole

    def failed_files(self) -> DataFrame:
        """``file_name`` of every script with a rejected statement."""
        return self.rejected.select("file_name").distinct()


def restore_scripts(spark: SparkSession, path: str, latest_only: bool = False, piece_chars: int = PIECE_CHARS) -> RestoredScripts:
    """Restore the script files in a folder, or only each database's latest.

    An INSERT is restored when it is complete, its table is created in the same script, its columns are declared ones,
    and every value fits its column; else it is rejected whole. Absent columns are NULL. The list of file names and the distinct declarations
    are handled on the driver, rows aren't.
    """
    files = script_files(spark, path)
    if latest_only:
        files = files.groupBy("database").agg(F.max_by(F.struct("path", "file_name", "taken_at"), F.struct("taken_at", "file_name")).alias("f")) \
            .select("f.path", "f.file_name", "database", "f.taken_at")
    names = files.collect()
    files = spark.createDataFrame(names, "path string, file_name string, database string, taken_at timestamp_ntz")
    work = new_work_path(spark, "restored_scripts")
    statements = script_statements(spark, [row["path"] for row in names], piece_chars) if names else \
        spark.createDataFrame([], "file_name string, number bigint, text string, ended boolean")
    declared_tables(statements).write.parquet(f"{work}/declared")
    declared = spark.read.parquet(f"{work}/declared")
    shapes = [Shape(row["shape"], row["table_name"], T.StructType([spark_field(c["name"], c["type"]) for c in row["columns"]]))
              for row in declared.select("shape", "table_name", "columns").distinct().collect()]
    checked = checked_inserts(statements, declared, shapes)
    columns = ["file_name", "number", "shape"]
    checked.select(*columns, F.when(~F.col("restored"), F.col("text")).alias("text"), F.when(F.col("restored"), F.col("rows")).alias("rows"),
                   "restored").write.partitionBy("restored", "shape").parquet(f"{work}/inserts")
    kept = spark.read.schema("file_name string, number bigint, text string, rows array<array<string>>, restored boolean, shape string").parquet(f"{work}/inserts")
    return RestoredScripts(files, declared.drop("columns"), kept.where("not restored").select("file_name", "number", "text"),
                           kept.where("restored").select("file_name", "number", "shape", F.explode("rows").alias("tokens")), shapes)


def checked_inserts(statements: DataFrame, declared: DataFrame, shapes: list[Shape]) -> DataFrame:
    """INSERT statements with their ``rows`` (values in declared order, as written) and whether they can be ``restored``."""
    inserts = statements.where(F.col("text").rlike(r"(?i)^insert\b"))
    parsed = bind_columns(inserts, {"stmt": parse_insert(F.concat(F.col("text"), F.when(F.col("ended"), ";").otherwise("")))})
    parsed = parsed.withColumn("table_name", F.col("stmt.table")).join(declared, ["file_name", "table_name"], "left")
    names = F.transform("columns", lambda c: c["name"])
    given = F.coalesce(F.col("stmt.columns"), names)
    placed = bind_columns(parsed, {
        "width": F.size(given), "known": F.forall(given, lambda c: F.array_contains(names, c)) & (F.size(F.array_distinct(given)) == F.size(given)),
        "places": F.transform(names, lambda n: F.array_position(given, n).cast("int"))})
    value = lambda row: F.transform("places", lambda p: F.when(p > 0, F.try_element_at(row, p)))
    placed = bind_columns(placed, {"rows": F.transform("stmt.tuples", value)})
    fields = {f.metadata["source_type"]: f for shape in shapes for f in shape.schema.fields if not isinstance(f.dataType, T.StringType)}

    def fits(token: Column, column: Column) -> Column:
        test = F.lit(True)
        for kind, field in fields.items():
            test = F.when(column["type"] == kind, token_ok(token, field)).otherwise(test)
        return test

    good = (F.col("ended") & F.col("stmt.parsed") & F.col("known") & (F.size("rows") > 0)
            & F.forall("stmt.tuples", lambda t: F.size(t) == F.col("width"))
            & F.forall("rows", lambda row: F.forall(F.zip_with(row, "columns", fits), lambda ok: ok)))
    return bind_columns(placed, {"restored": F.coalesce(good, F.lit(False))})
