"""Parsing one-line INSERT statements into typed rows with built-in functions.

A statement ``INSERT INTO t (a, b) VALUES (x, y), (z, w);`` held in one
string column is split into its table, column list and tuples with Java
regular expressions; each value is decoded (bare NULL, bare numbers, hex
literals, quoted text with doubled quotes and backslash escapes) and cast to
the target table's Spark type. Everything runs as Column expressions inside
the scan stage: no Python per row and no shuffle (a small input read as
fewer splits than cores is first spread round-robin, see
:func:`spread_for_parsing`).

A statement is *restored* only when it parses completely, names a known
table and columns, and every value converts to its column's type; otherwise
it is rejected whole, so a caller can quarantine it instead of losing it.
"""

from __future__ import annotations

import hashlib
import math
import re

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerlake.functions.literals import bit_width, unescape_sql_string

# One SQL value: a quoted string (quotes doubled or backslash-escaped), a
# hex or bit literal, or a bare token such as NULL or a number. Possessive
# quantifiers keep Java's regex engine from recursing per character, so
# values tens of thousands of characters long are matched safely.
VALUE_RE = r"'(?:[^'\\]++|''|\\[\s\S])*+'|[xXbB]'[0-9A-Fa-f]*+'|[^\s,()']++"
TUPLE_RE = rf"\(\s*(?:{VALUE_RE})(?:\s*,\s*(?:{VALUE_RE}))*+\s*\)"
TUPLE_BODY_RE = rf"\((\s*(?:{VALUE_RE})(?:\s*,\s*(?:{VALUE_RE}))*+\s*)\)"
VALUES_BODY_RE = rf"^\s*{TUPLE_RE}(?:\s*,\s*{TUPLE_RE})*+\s*$"
IDENT_RE = r"`(?:[^`]|``)++`|[A-Za-z_][A-Za-z0-9_$]*"
INSERT_RE = (rf"(?is)^\s*insert\s+into\s+({IDENT_RE})\s*(?:\(([^)]*)\)\s*)?"
             rf"values\s*(.*?)\s*;\s*$")
INSERT_START_RE = r"(?i)^\s*insert\s+into\b"


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Give CPU-heavy parsing at least one partition per core.

    Large inputs already arrive in many more splits than there are cores
    and are left as they are; a small input read as one or two splits is
    spread round-robin so the regular expressions run on every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def unquoted(c: Column) -> Column:
    """An identifier without its backticks (doubled backticks inside become one), lower case."""
    c = F.trim(c)
    inner = F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit("``"), F.lit("`"))
    return F.lower(F.when(c.startswith("`") & c.endswith("`"), inner).otherwise(c))


def parse_insert(text: Column) -> Column:
    """A struct describing one statement text.

    Fields: ``table`` (lower case, backticks removed), ``columns`` (array of
    lower-case names, NULL when the statement gives no column list),
    ``tuples`` (array of arrays of raw value tokens) and ``parsed`` (true
    when the text is a complete INSERT with well-formed tuples).
    """
    header_ok = text.rlike(INSERT_RE)
    table = unquoted(F.regexp_extract(text, INSERT_RE, 1))
    col_text = F.regexp_extract(text, INSERT_RE, 2)
    body = F.regexp_extract(text, INSERT_RE, 3)
    columns = F.when(F.trim(col_text) != "",
                     F.transform(F.split(col_text, ","), unquoted))
    body_ok = body.rlike(VALUES_BODY_RE)
    tuples = F.transform(
        F.regexp_extract_all(body, F.lit(TUPLE_BODY_RE), 1),
        lambda t: F.regexp_extract_all(t, F.lit(f"({VALUE_RE})"), 1))
    parsed = F.coalesce(header_ok & body_ok, F.lit(False))
    return F.struct(table.alias("table"), columns.alias("columns"),
                    F.when(parsed, tuples).alias("tuples"), parsed.alias("parsed"))


def _token_text(tok: Column, unescape: bool) -> Column:
    """The text a token stands for: quoted strings without their quotes (and
    unescaped when ``unescape``), other tokens as written."""
    body = F.substring(tok, F.lit(2), F.length(tok) - 2)
    if unescape:
        body = unescape_sql_string(body)
    return F.when(tok.startswith("'"), body).otherwise(tok)


def _is_null_word(tok: Column) -> Column:
    return F.upper(tok) == "NULL"


def convert_token(tok: Column, field: T.StructField) -> Column:
    """Typed value of one raw token (NULL for a bare NULL, an absent token or
    a value that does not convert)."""
    dtype = field.dataType
    is_hex = tok.rlike(r"^[xX]'")
    if isinstance(dtype, T.StringType):
        value = _token_text(tok, unescape=True)
    elif isinstance(dtype, T.BooleanType):
        low = F.lower(_token_text(tok, unescape=False))
        value = (F.when(tok.rlike(r"^[bB]'"), F.substring(tok, 3, F.length(tok) - 3).try_cast("int") != 0)
                 .when(low.isin("1", "true"), F.lit(True))
                 .when(low.isin("0", "false"), F.lit(False)))
    elif isinstance(dtype, T.BinaryType):
        width = bit_width(field)
        hexed = F.substring(tok, 3, F.length(tok) - 3)
        # Other dump tools write binary as 0x... and BIT values as b'0101...'.
        zero_x = F.when(tok.rlike(r"^0[xX][0-9A-Fa-f]+$"), F.substring(tok, 3, F.length(tok)))
        is_bits = tok.rlike(r"^[bB]'[01]*'$")
        if width is not None:
            text = _token_text(tok, unescape=False)
            bits = (F.when(is_bits, hexed).when(is_hex, F.conv(hexed, 16, 2)).when(zero_x.isNotNull(), F.conv(zero_x, 16, 2))
                    .when(text.rlike(r"^\d+$") & (text.try_cast("decimal(38,0)") < F.lit(2**width).cast("decimal(38,0)")), F.conv(text, 10, 2)))
            bits = F.regexp_replace(bits, "^0+(?=.)", "")
            # A number that needs more bits than the column has doesn't convert, so its statement is rejected.
            value = F.when(F.length(bits) <= width, F.try_to_binary(F.lpad(F.conv(bits, 2, 16), 2 * math.ceil(width / 8), "0"), F.lit("hex")))
        else:
            value = (F.when(is_hex, F.try_to_binary(hexed, F.lit("hex")))
                     .when(zero_x.isNotNull(), F.try_to_binary(zero_x, F.lit("hex")))
                     .otherwise(F.encode(_token_text(tok, unescape=True), "UTF-8")))
    elif isinstance(dtype, T.DayTimeIntervalType):
        # A signed H:MM:SS[.ffffff] duration; hours may exceed 24.
        text = _token_text(tok, unescape=False)
        pattern = r"^(-?)(\d+):(\d{2}):(\d{2}(?:\.\d{1,6})?)$"
        parts = [F.regexp_extract(text, pattern, i) for i in (1, 2, 3, 4)]
        magnitude = F.make_dt_interval(F.lit(0), parts[1].try_cast("int"), parts[2].try_cast("int"),
                                       parts[3].try_cast("decimal(18,6)"))
        value = F.when(text.rlike(pattern),
                       F.when(parts[0] == "-", -magnitude).otherwise(magnitude))
    else:
        # Numbers, dates and times never hold escapes; quotes are just dropped.
        value = _token_text(tok, unescape=False).try_cast(dtype)
    return F.when(~_is_null_word(tok) | tok.startswith("'"), value).cast(dtype)


def token_ok(tok: Column, field: T.StructField) -> Column:
    """True when a token is absent, a bare NULL, or converts to the field's type."""
    if isinstance(field.dataType, T.StringType):
        return F.lit(True)
    return tok.isNull() | (_is_null_word(tok) & ~tok.startswith("'")) | convert_token(tok, field).isNotNull()


def typed_column(table: str) -> str:
    """Name of the column holding, per statement, the value position of each
    schema field of ``table`` (NULL when the statement is not for ``table``)."""
    safe = re.sub(r"[^a-z0-9_]", "_", table.lower())
    if safe != table.lower():
        safe += "_" + hashlib.sha1(table.lower().encode()).hexdigest()[:8]
    return f"_positions_{safe}"


def _token(values: Column, positions: Column, index: int) -> Column:
    pos = F.element_at(positions, index + 1)
    return F.when(pos > 0, F.try_element_at(values, pos))


def bind_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add columns that are computed once per row.

    The values pass through a one-element ``inline`` (a Generate node), so
    the optimizer cannot inline their expressions into later projections,
    where every reference would otherwise evaluate the regular expressions
    again over the whole statement.
    """
    bound = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select("*", F.inline(F.array(bound)))


def _tuple_check(schema: T.StructType, positions: Column, ncols: Column):
    def check(t: Column) -> Column:
        ok = F.size(t) == ncols
        for i, field in enumerate(schema.fields):
            ok = ok & token_ok(_token(t, positions, i), field)
        return ok
    return check


def restore_statements(df: DataFrame, text_col: str, schemas: dict[str, T.StructType],
                       stmt_col: str = "_stmt") -> DataFrame:
    """Parse ``text_col`` and decide which statements are restored.

    Adds ``_stmt`` (the parsed statement), one ``_positions_<table>`` column
    per known table and ``_restored``: true when the statement parses, names
    one of ``schemas`` (compared in lower case) and known, distinct columns,
    has at least one tuple, and every value of every tuple converts.
    """
    parsed = bind_columns(df, {stmt_col: parse_insert(F.col(text_col))})
    stmt = F.col(stmt_col)
    positions_by_table = {}
    for table, schema in schemas.items():
        names = [f.name.lower() for f in schema.fields]
        schema_names = F.array(*[F.lit(n) for n in names])
        cols = F.coalesce(stmt["columns"], schema_names)
        header_ok = (stmt["parsed"] & (stmt["table"] == table.lower())
                     & F.forall(cols, lambda c: F.array_contains(schema_names, c))
                     & (F.size(F.array_distinct(cols)) == F.size(cols)))
        positions = F.array(*[F.array_position(cols, F.lit(n)).cast("int") for n in names])
        positions_by_table[typed_column(table)] = F.when(header_ok, positions)
    parsed = bind_columns(parsed, positions_by_table)
    restored = F.lit(False)
    for table, schema in schemas.items():
        positions = F.col(typed_column(table))
        ncols = F.size(F.filter(positions, lambda p: p > 0))

        ok = (positions.isNotNull() & (F.size(stmt["tuples"]) > 0)
              & F.forall(stmt["tuples"], _tuple_check(schema, positions, ncols)))
        restored = restored | F.coalesce(ok, F.lit(False))
    return parsed.withColumn("_restored", restored)


def rows_of_table(restored: DataFrame, table: str, schema: T.StructType,
                  keep: list[str], stmt_col: str = "_stmt") -> DataFrame:
    """Typed rows of ``table`` from restored statements: ``keep`` columns,
    ``tuple_no`` (1-based within the statement) and the schema's fields.

    Tuples are exploded first, so the conversions run as flat, code
    generated expressions rather than inside array lambdas.
    """
    positions = F.col(typed_column(table))
    mine = restored.where(F.col("_restored") & positions.isNotNull())
    exploded = mine.select(*keep, positions.alias("_positions"),
                           F.posexplode(F.col(stmt_col)["tuples"]).alias("_pos", "_values"))
    tokens = exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("tuple_no"), *[
        _token(F.col("_values"), F.col("_positions"), i).alias(f"_tok{i}")
        for i in range(len(schema.fields))])
    return tokens.select(*keep, "tuple_no", *[
        convert_token(F.col(f"_tok{i}"), field).alias(field.name)
        for i, field in enumerate(schema.fields)])
