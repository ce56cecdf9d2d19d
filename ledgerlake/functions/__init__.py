"""Column expressions used across the library (all JVM-side, codegen-friendly)."""

from ledgerlake.functions.dates import calendar_day, day_range, month_start
from ledgerlake.functions.literals import bit_to_int, sql_identifier, sql_literal, sql_string_literal, unescape_sql_string
from ledgerlake.functions.money import scale_money, tax_bucket
from ledgerlake.functions.text import text_differs, text_equals

__all__ = [
    "bit_to_int", "calendar_day", "day_range", "month_start", "scale_money", "sql_identifier",
    "sql_literal", "sql_string_literal", "tax_bucket", "text_differs", "text_equals",
    "unescape_sql_string",
]
