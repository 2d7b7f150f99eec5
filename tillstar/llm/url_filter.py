"""Judge every capture of a page by the block lists as they stood when it was fetched.

List entries are dated: a domain is added on one day and perhaps removed on a
later one. They become intervals of validity, and a capture matches an entry for
its host or any parent domain whose interval holds its date. The join runs once
for each host and day, so a host with very many captures weighs no more there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.names import unused


def entry_intervals(changes: DataFrame) -> DataFrame:
    """(list, domain, valid_from, valid_until) from dated changes (list, domain, changed_on, listed).

    An entry holds from the day it is listed up to, not including, the day of its
    next change; ``valid_until`` is NULL while it stands. If one day has several
    changes, being listed wins. Changes without a domain or date are ignored.
    """
    daily = (
        changes.where("domain is not null and changed_on is not null")
        .groupBy("list", F.lower("domain").alias("domain"), "changed_on")
        .agg(F.bool_or("listed").alias("listed"))
    )
    order = Window.partitionBy("list", "domain").orderBy("changed_on")
    return (
        daily.withColumn("valid_until", F.lead("changed_on").over(order))
        .where("listed")
        .select("list", "domain", F.col("changed_on").alias("valid_from"), "valid_until")
    )


def filter_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with host, blocked and blocked_by, the sorted names of the lists that hold it.

    A NULL or unreadable URL has no host, and without host or fetch time nothing
    is blocked. Columns with the new names are replaced; repeated rows stay.
    """
    kept = [c for c in captures.columns if c not in ("host", "blocked", "blocked_by")]
    day = unused("day", [*kept, "host"])
    host = F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    rows = captures.select(*[F.col(f"`{c}`") for c in kept], F.nullif(host, F.lit("")).alias("host"), F.to_date(fetched).alias(day))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    seen = rows.where(F.col("host").isNotNull() & F.col(day).isNotNull()).select("host", F.col(day).alias("day")).distinct()
    blocked = (
        seen.withColumn("domain", F.explode(parents))
        .join(entry_intervals(changes), "domain")
        .where((F.col("day") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("day") < F.col("valid_until"))))
        .groupBy("host", F.col("day").alias(day))
        .agg(F.sort_array(F.collect_set("list")).alias("blocked_by"))
    )
    return rows.join(blocked, ["host", day], "left").select(
        *[F.col(f"`{c}`") for c in kept], "host", F.col("blocked_by").isNotNull().alias("blocked"), F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by")
    )
