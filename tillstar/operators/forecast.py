"""Per-item demand forecasting from weekly sales.

Weekly units per item are built with Spark (gaps filled with zero weeks). Each
item's series, one value per week, is then fitted with damped-trend exponential
smoothing (Holt's method with a damping factor ``phi``) by the SQL higher-order
function ``aggregate``, so the fit runs inside the JVM and a series never holds
more than one element per week, however much the item sells.

Recursion, for y_2 .. y_n with level_1 = y_1 and trend_1 = y_2 - y_1:

    level_t = alpha * y_t + (1 - alpha) * (level_{t-1} + phi * trend_{t-1})
    trend_t = beta * (level_t - level_{t-1}) + (1 - beta) * phi * trend_{t-1}

and the forecast h weeks ahead is level_n + (phi + ... + phi^h) * trend_n,
floored at zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekly_units(sales: DataFrame, item: str = "item_id", day: str = "date_key", qty: str = "qty") -> DataFrame:
    """(item, week_start, units) for every whole week from the item's first sale to the end of the data.

    Weeks that the data covers only in part, at its beginning or end, are left out.
    """
    sales = sales.where(F.col(item).isNotNull() & F.col(day).isNotNull())
    first, last = sales.agg(F.min(day), F.max(day)).first()
    if first is not None:
        first += dt.timedelta(days=-first.weekday() % 7)
        last -= dt.timedelta(days=(last.weekday() + 1) % 7)
        sales = sales.where(F.col(day).between(F.lit(first), F.lit(last)))
    weekly = (
        sales
        .groupBy(item, F.date_trunc("week", F.col(day)).cast("date").alias("week_start"))
        .agg(F.sum(qty).cast("double").alias("units"))
    )
    last_week = weekly.agg(F.max("week_start")).first()[0]
    if last_week is None:
        return weekly.select(item, "week_start", "units")
    spans = weekly.groupBy(item).agg(F.min("week_start").alias("first_week"))
    grid = spans.select(
        item, F.explode(F.sequence("first_week", F.lit(last_week), F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    return grid.join(weekly, [item, "week_start"], "left").select(
        item, "week_start", F.coalesce("units", F.lit(0.0)).alias("units")
    )


def forecast_items(
    weekly: DataFrame,
    horizon: int = 4,
    item: str = "item_id",
    alpha: float = 0.3,
    beta: float = 0.1,
    phi: float = 0.9,
) -> DataFrame:
    """Forecast the next ``horizon`` weeks of units for every item of a weekly series."""
    series = weekly.groupBy(item).agg(
        F.array_sort(F.collect_list(F.struct("week_start", "units"))).alias("s"),
        F.max("week_start").alias("last_week"),
    )
    values = F.transform("s", lambda x: x["units"])
    n = F.size(values)
    start = F.struct(
        F.element_at(values, 1).alias("level"),
        F.when(n > 1, F.element_at(values, 2) - F.element_at(values, 1)).otherwise(F.lit(0.0)).alias("trend"),
    )

    def step(acc, y):
        level = F.lit(alpha) * y + F.lit(1 - alpha) * (acc["level"] + F.lit(phi) * acc["trend"])
        trend = F.lit(beta) * (level - acc["level"]) + F.lit((1 - beta) * phi) * acc["trend"]
        return F.struct(level.alias("level"), trend.alias("trend"))

    rest = F.when(n > 1, F.slice(values, 2, n - 1)).otherwise(F.array().cast("array<double>"))
    fitted = series.select(
        item,
        "last_week",
        n.cast("int").alias("history_weeks"),
        F.element_at(values, -1).alias("last_week_units"),
        F.aggregate(rest, start, step).alias("state"),
    )
    h = F.col("horizon")
    damp = F.lit(phi) * (F.lit(1.0) - F.pow(F.lit(phi), h)) / F.lit(1.0 - phi) if phi != 1 else h.cast("double")
    ahead = fitted.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select(
        item,
        F.date_add("last_week", h * 7).alias("forecast_week"),
        h.cast("int").alias("horizon"),
        F.greatest(F.col("state.level") + damp * F.col("state.trend"), F.lit(0.0)).alias("forecast_units"),
        "history_weeks",
        "last_week_units",
        F.lit("damped_holt").alias("method"),
    )
