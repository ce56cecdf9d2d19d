"""String comparisons that ignore case and accents but not spaces.

Business status and tax-type codes are compared the way the source database
compared them: under a case- and accent-insensitive collation, where
``ÁCTIVE`` equals ``ACTIVE`` but ``'ACTIVE '`` (trailing space) does not.
Spark 4 collations give exactly that with ``UNICODE_CI_AI``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

COLLATION = "UNICODE_CI_AI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_equals(c: Column | str, value: str) -> Column:
    """True when ``c`` equals ``value`` ignoring case and accents; NULL for NULL."""
    return F.collate(_col(c), COLLATION) == F.lit(value)


def text_differs(c: Column | str, value: str) -> Column:
    """True when ``c`` differs from ``value`` ignoring case and accents; NULL for NULL."""
    return F.collate(_col(c), COLLATION) != F.lit(value)
