"""SQL literal text: rendering values for replayable scripts and reading them back.

A value is written so that a MySQL-compatible server reloads it unchanged:
NULL bare, BIT columns as bare unsigned integers, other binary as a hex
literal, and everything else (numbers included) as quoted text with quotes
doubled and backslash, line feed, carriage return, NUL and Ctrl-Z escaped.
Escaping the control characters keeps every statement on one line, so a
dump can be split into lines and restored in parallel.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F, types as T

# Metadata key on a StructField naming the column's type in the source
# database, e.g. "bit(16)"; used to tell BIT columns from other binary.
SOURCE_TYPE_KEY = "source_type"

# Characters escaped inside a quoted literal, in the order they are applied:
# backslash first so that the escapes added later are not escaped again.
STRING_ESCAPES = [("\\", "\\\\"), ("'", "''"), ("\n", "\\n"), ("\r", "\\r"),
                  ("\x00", "\\0"), ("\x1a", "\\Z")]

# Backslash escapes understood when reading a quoted literal back.
STRING_UNESCAPES = [("\\n", "\n"), ("\\r", "\r"), ("\\t", "\t"), ("\\0", "\x00"),
                    ("\\Z", "\x1a"), ("\\b", "\x08"), ('\\"', '"')]

_BIT_RE = re.compile(r"^bit\((\d+)\)$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spark_sql_string(text: str) -> str:
    """A Spark SQL string literal (for paths in DDL): backslashes and quotes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_identifier(name: str) -> str:
    """Backtick-quote an identifier, doubling any backtick inside it."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: Column | str) -> Column:
    """Quote and escape a string column; NULL becomes the bare word NULL."""
    escaped = _col(text)
    for raw, repl in STRING_ESCAPES:
        escaped = F.replace(escaped, F.lit(raw), F.lit(repl))
    return F.coalesce(F.concat(F.lit("'"), escaped, F.lit("'")), F.lit("NULL"))


def bit_width(field: T.StructField) -> int | None:
    """Number of bits of a BIT column, from its metadata or a boolean type."""
    source = (field.metadata or {}).get(SOURCE_TYPE_KEY, "")
    match = _BIT_RE.match(source.strip().lower())
    if match:
        return int(match.group(1))
    if isinstance(field.dataType, T.BooleanType):
        return 1
    return None


def bit_to_int(c: Column | str) -> Column:
    """BIT bytes read as an unsigned big-endian integer, as decimal digits (up to 2^64-1)."""
    return F.conv(F.hex(_col(c)), 16, 10)


def interval_text(c: Column | str) -> Column:
    """A day-time interval as a signed ``H:MM:SS[.ffffff]`` duration (hours may exceed 24)."""
    col = _col(c)
    seconds = F.extract(F.lit("SECOND"), col)
    micros = (((F.extract(F.lit("DAY"), col).cast("long") * 24 + F.extract(F.lit("HOUR"), col)) * 60
               + F.extract(F.lit("MINUTE"), col)) * 60_000_000
              + (seconds * 1_000_000).cast("long"))
    total = F.abs(micros)
    hours = F.floor(total / 3_600_000_000)
    minutes = F.floor(total / 60_000_000) % 60
    secs = F.floor(total / 1_000_000) % 60
    fraction = total % 1_000_000
    text = F.concat(
        F.when(micros < 0, F.lit("-")).otherwise(F.lit("")), hours.cast("string"), F.lit(":"),
        F.lpad(minutes.cast("string"), 2, "0"), F.lit(":"), F.lpad(secs.cast("string"), 2, "0"),
        F.when(fraction > 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))).otherwise(F.lit("")))
    return F.when(col.isNotNull(), text)


def sql_literal(c: Column | str, field: T.StructField) -> Column:
    """The SQL literal of column ``c`` whose schema entry is ``field``.

    Dispatches on the Spark type and on the ``source_type`` metadata:
    booleans and BIT binaries are bare integers, other binaries hex
    literals, everything else quoted text. Nested types are refused.
    """
    col = _col(c)
    dtype = field.dataType
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        raise TypeError(f"column {field.name}: nested type {dtype.simpleString()} has no SQL literal")
    if isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("1")).when(~col, F.lit("0"))
        return F.coalesce(text, F.lit("NULL"))
    if isinstance(dtype, T.BinaryType):
        if bit_width(field) is not None:
            return F.coalesce(bit_to_int(col), F.lit("NULL"))
        return F.coalesce(F.concat(F.lit("X'"), F.hex(col), F.lit("'")), F.lit("NULL"))
    if isinstance(dtype, T.StringType):
        return sql_string_literal(col)
    if isinstance(dtype, T.DayTimeIntervalType):
        return sql_string_literal(interval_text(col))
    return sql_string_literal(col.cast("string"))


def _unescape_piece(piece: Column) -> Column:
    """Undo escapes in a literal fragment holding neither ``\\\\`` nor ``\\'``."""
    out = F.replace(piece, F.lit("''"), F.lit("'"))
    for raw, repl in STRING_UNESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(repl))
    # Any other backslash escape stands for the character itself.
    return F.regexp_replace(out, r"(?s)\\(.)", "$1")


def unescape_sql_string(body: Column | str) -> Column:
    """The value of a quoted SQL literal's body (the text between the quotes).

    Escaped backslashes are split off first, then escaped quotes, so that a
    sequence such as ``\\\\n`` (backslash, then n) is never read as a line
    feed; the pieces are unescaped and joined back. Built-in functions only.
    """
    by_backslash = F.split(_col(body), r"\\\\", -1)
    return F.array_join(
        F.transform(by_backslash, lambda p: F.array_join(
            F.transform(F.split(p, r"\\'", -1), _unescape_piece), "'")),
        "\\")
