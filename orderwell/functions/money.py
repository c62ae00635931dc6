"""Exact money arithmetic.

Money is ``decimal(18,2)``.  Comparisons use ``Decimal`` literals, never
Python floats: a float literal turns the whole expression into a double and
then 100.01 - 100 exceeds 0.01.  Sums stay exact (``decimal(28,2)``); means
and ratios sum exactly, cast to double and divide once, so the result does
not depend on how the rows were partitioned.
"""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY_SUM)


def money_lit(value) -> Column:
    """An exact decimal literal for a threshold given as text, int or Decimal."""
    dec = value if isinstance(value, Decimal) else Decimal(str(value))
    return F.lit(dec)


def parse_amount(value) -> Decimal | None:
    """A user-supplied amount as a Decimal, or None when it is missing or not a number."""
    if value is None:
        return None
    if isinstance(value, Decimal):
        return value
    text = str(value).strip()
    if not text:
        return None
    try:
        dec = Decimal(text)
    except InvalidOperation:
        return None
    return dec if dec.is_finite() else None


def money_sum(c: Column | str) -> Column:
    """Exact sum as decimal(28,2), 0.00 when there is nothing to sum."""
    return F.coalesce(F.sum(c).cast(MONEY_SUM), zero_money())


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def expected_total() -> Column:
    """quantity x unit_price, exact."""
    return F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
