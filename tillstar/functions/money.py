"""Money types and the warehouse's ratio rounding.

Money is DECIMAL(10,2) per line, DECIMAL(18,2) for line cost and margin and
DECIMAL(38,2) for sums. Ratios are DOUBLE rounded to four places by
``round(a / b * 10000) / 10000`` computed in doubles, halves away from zero; a
zero or NULL denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
LINE_AMOUNT = "decimal(18,2)"
TOTAL = "decimal(38,2)"
MARGIN_RATIO = "decimal(6,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(value: Column | str, precision: str = MONEY) -> Column:
    """Double to fixed-point money, rounded half away from zero."""
    return _col(value).cast(precision)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Plain double ratio, NULL when the denominator is 0 or NULL."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d != 0, n / d)


def rounded_ratio(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """``round(n / d * 10^places) / 10^places`` in doubles; NULL when d is 0 or either side NULL."""
    scale = float(10**places)
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when((d != 0) & n.isNotNull(), F.round(n / d * scale, 0) / scale)


def total(value: Column | str) -> Column:
    """Sum as DECIMAL(38,2); NULL when every input is NULL."""
    return F.sum(_col(value)).cast(TOTAL)
