"""Calendar expressions shared by the date dimension and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(day), "month")


def day_name(day: Column | str) -> Column:
    """English weekday name, Monday to Sunday."""
    return F.date_format(_col(day), "EEEE")


def month_name(day: Column | str) -> Column:
    """English month name, January to December."""
    return F.date_format(_col(day), "MMMM")


def is_weekend(day: Column | str) -> Column:
    """Saturday or Sunday. Spark numbers Sunday 1 and Saturday 7."""
    return F.dayofweek(_col(day)).isin(1, 7)


def day_number(day: Column | str) -> Column:
    """Days since 1970-01-01, for range frames over dates."""
    return F.unix_date(_col(day))
