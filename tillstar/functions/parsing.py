"""Strict text-to-date and text-to-timestamp parsing.

A value parses only when it is written exactly in the expected layout and names
a real calendar moment; anything else becomes NULL instead of failing the job.
The layout test is a regular expression and the calendar test is ``try_cast``,
which rejects days such as February 30th.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, and the latter with a fraction of 1 to 6 digits.
DATE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_FRACTION_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text to DATE, NULL when it does not parse."""
    t = _col(text)
    return F.when(t.rlike(DATE_LAYOUT), t.try_cast("date"))


def parse_timestamp(text: Column | str, fraction: bool = True) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` text to TIMESTAMP_NTZ, NULL when it does not parse."""
    t = _col(text)
    layout = TIMESTAMP_FRACTION_LAYOUT if fraction else TIMESTAMP_LAYOUT
    return F.when(t.rlike(layout), t.try_cast("timestamp_ntz"))


def is_valid_date(text: Column | str) -> Column:
    """True when the text is a real date written ``yyyy-MM-dd``; false for NULL."""
    return F.coalesce(parse_date(text).isNotNull(), F.lit(False))


def is_valid_timestamp(text: Column | str, fraction: bool = True) -> Column:
    """True when the text is a real timestamp in the expected layout; false for NULL."""
    return F.coalesce(parse_timestamp(text, fraction).isNotNull(), F.lit(False))


def flag_to_bool(flag: Column | str) -> Column:
    """0/1 flag to BOOLEAN: non-zero is true, NULL stays NULL."""
    f = _col(flag)
    return F.when(f.isNotNull(), f != 0)
