"""Report templates: stored Spark SQL with ``{{replaceN}}`` and ``{{condition}}`` markers.

Values are bound as query parameters, never spliced into the SQL text, so
a value holding a quote or a comma stays one value. A marker written
inside quotes (``'{{replace1}}'``) is replaced together with its quotes; in a
longer text (``'%{{replace1}}%'``) it is joined to the text around it.
The condition is a trusted SQL fragment placed as text before the values
are bound, so it may itself contain ``{{replaceN}}`` markers. In a quoted
name (`` `sales_{{replace1}}` ``) the value becomes part of the name.
"""

from __future__ import annotations

import re
import threading
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

# Analysing a report for a chosen database changes the session's current one meanwhile.
_ANALYSING = threading.Lock()
_MARKER = re.compile(r"\{\{replace(\d+)\}\}")
_ANY_MARKER = re.compile(r"\{\{[^}]*\}\}")


def _bracketed_comment(depth: int) -> str:
    inner = f"|{_bracketed_comment(depth - 1)}" if depth else ""
    return rf"/\*(?:(?!\*/|/\*).{inner})*+\*/"


# The parts of a SQL text in which a marker has a meaning of its own.
_PARTS = re.compile(rf"""(?P<comment>--[^\n]*|{_bracketed_comment(3)})
                     |(?P<raw>[rR](?:'[^']*'|"[^"]*"))
                     |(?P<text>'(?:[^'\\]|''|\\.)*+'|"(?:[^"\\]|""|\\.)*+")
                     |(?P<name>`(?:[^`]|``)*+`)
                     |(?P<marker>\{{\{{[^}}]*\}}\}})""", re.DOTALL | re.VERBOSE)


def load_template(name: str) -> str:
    """The text of a template shipped with the library (e.g. ``invoice_tax_summary.sql``)."""
    return resources.files("ledgerlake.plans").joinpath(name).read_text(encoding="utf-8")


def fill_template(sql: str, values: list[str] | None = None,
                  condition: str | None = None) -> tuple[str, dict[str, str]]:
    """SQL with markers replaced by parameter names, and the parameter values.

    The Nth value (from 1) fills every ``{{replaceN}}``; surplus values are
    ignored. Comments stay as they are, markers in them included. Raises when any other marker is left without a value.
    """
    values = list(values or [])
    args: dict[str, str] = {}

    def value_of(marker: str) -> str:
        number = _MARKER.fullmatch(marker)
        if not number or not 0 < int(number[1]) <= len(values):
            raise ValueError(f"template marker {marker} has no value")
        return values[int(number[1]) - 1]

    def bind(marker: str) -> str:
        name = marker.strip("{}")
        args[name] = value_of(marker)
        return f":{name}"

    def place_condition(part: re.Match) -> str:
        return f"{condition or 'TRUE'}" if part[0] == "{{condition}}" else part[0]

    def fill(part: re.Match) -> str:
        whole = part[0]
        if part["comment"] or not _ANY_MARKER.search(whole):
            return whole
        if part["marker"]:
            return bind(whole)
        if part["name"]:  # a table's or column's name
            return _ANY_MARKER.sub(lambda m: value_of(m[0]).replace("`", "``"), whole)
        start = 2 if part["raw"] else 1
        opening, inner, quote = whole[:start], whole[start:-1], whole[-1]
        markers = _ANY_MARKER.findall(inner)
        texts = [f"{opening}{text}{quote}" if text else "" for text in _ANY_MARKER.split(inner)]
        joined = [p for pair in zip(texts, [*map(bind, markers), ""]) for p in pair if p]
        return joined[0] if len(joined) == 1 else f"concat({', '.join(joined)})"

    return _PARTS.sub(fill, _PARTS.sub(place_condition, sql)), args


def run_report(spark: SparkSession, sql: str, values: list[str] | None = None,
               condition: str | None = None, database: str | None = None) -> DataFrame:
    """Run a report template, optionally against a chosen database (namespace).

    The database is resolved when the statement is analysed, so the
    returned DataFrame keeps reading that database's tables afterwards.
    """
    filled, args = fill_template(sql, values, condition)
    with _ANALYSING:
        if database is None:
            return spark.sql(filled, args=args)
        previous = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(database)
        try:
            return spark.sql(filled, args=args)
        finally:
            spark.catalog.setCurrentDatabase(previous)
