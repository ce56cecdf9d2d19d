"""Exact money arithmetic.

Money is stored as integers of a fixed fraction of the unit (1/10,000 for
amounts and tax prices, 1/100 for booked totals). Multiplying the integer,
as a decimal, by the exact decimal scale never touches binary floating
point; ``round`` on a decimal rounds exact halves away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

MONEY_TYPE = "decimal(38,2)"


def scale_money(c: Column | str, divisor: int, places: int = 2) -> Column:
    """``c / divisor`` rounded to ``places`` decimals, halves away from zero, exactly."""
    col = F.col(c) if isinstance(c, str) else c
    scale = len(str(divisor)) - 1
    if divisor != 10 ** scale:
        raise ValueError("divisor must be a power of ten")
    factor = F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale + 1},{scale})")
    exact = col.cast("decimal(20,0)") * factor
    return F.round(exact, places).cast(MONEY_TYPE)


def tax_bucket(matches: Column, amount: Column) -> Column:
    """The amount when the line's tax type matches, else 0 (a NULL test counts as no match)."""
    return F.when(matches, amount).otherwise(F.lit(0).cast(MONEY_TYPE))
