"""Equivalent SQL (DuckDB dialect) for the data checks."""

from tillstar.plans.checks import NOT_NULL, RELATIONSHIPS, UNIQUE
from tillstar.plans.tables_sql import WAREHOUSE_CTES

_RAW = {
    "raw_item_snapshots": "catalog_exports",
    "raw_orders": "pos_orders",
    "raw_order_lines": "pos_order_lines",
}


def _t(name: str) -> str:
    return _RAW.get(name, name)


def _text(col: str) -> str:
    return f"CAST({col} AS VARCHAR)"


NULL_COUNTS_SQL = WAREHOUSE_CTES + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows FROM {_t(t)}"
    for t, cols in NOT_NULL
    for c in cols
)

DUPLICATE_VALUES_SQL = WAREHOUSE_CTES + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_text(c)} AS value, count(*)::BIGINT AS occurrences "
    f"FROM {_t(t)} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE
)

ORPHANS_SQL = WAREHOUSE_CTES + "\nUNION ALL\n".join(
    f"SELECT '{ct}.{cc}' AS relationship, {_text(cc)} AS child_value, count(*)::BIGINT AS child_rows "
    f"FROM {_t(ct)} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {_t(pt)} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for ct, cc, pt, pc in RELATIONSHIPS
)

# Versions that begin before all earlier ones of their item have ended.
_EARLY_VERSIONS = """
SELECT count(*) FROM (
  SELECT valid_from, max(coalesce(valid_to, DATE '9999-12-31')) OVER earlier AS busy_until
  FROM dim_item_history WHERE item_id IS NOT NULL
  WINDOW earlier AS (PARTITION BY item_id ORDER BY valid_from RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
) WHERE valid_from < busy_until
"""

_BOUNDS = """
, margin_out AS (
  SELECT sales_key, item_selection_id, date_key, net_price, margin_amount, margin_pct FROM fact_sales
  WHERE is_voided = false AND margin_pct IS NOT NULL AND (margin_pct < -1 OR margin_pct > 1)
),
negative_net AS (
  SELECT sales_key, item_selection_id, date_key, net_price, is_voided FROM fact_sales WHERE net_price < 0
)
"""

MARGIN_OUT_OF_BOUNDS_SQL = WAREHOUSE_CTES + _BOUNDS + "SELECT * FROM margin_out"
NEGATIVE_NET_SQL = WAREHOUSE_CTES + _BOUNDS + "SELECT * FROM negative_net"


def _failures(name: str, count_sql: str) -> str:
    return f"SELECT '{name}' AS check_name, ({count_sql})::BIGINT AS failures"


_REPORT_PARTS = (
    [
        _failures(f"not_null:{t}.{c}", f"SELECT count(*) FROM {_t(t)} WHERE {c} IS NULL")
        for t, cols in NOT_NULL
        for c in cols
    ]
    + [
        _failures(
            f"unique:{t}.{c}",
            f"SELECT count(*) FROM (SELECT {c} FROM {_t(t)} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)",
        )
        for t, c in UNIQUE
    ]
    + [
        _failures(
            f"relationship:{ct}.{cc}",
            f"SELECT count(*) FROM {_t(ct)} WHERE {cc} IS NOT NULL AND {cc} NOT IN "
            f"(SELECT {pc} FROM {_t(pt)} WHERE {pc} IS NOT NULL)",
        )
        for ct, cc, pt, pc in RELATIONSHIPS
    ]
    + [
        _failures("no_overlapping_versions", _EARLY_VERSIONS),
        _failures("margin_pct_within_bounds", "SELECT count(*) FROM margin_out"),
        _failures("no_negative_net_price", "SELECT count(*) FROM negative_net"),
    ]
)

CHECK_REPORT_SQL = (
    WAREHOUSE_CTES
    + _BOUNDS
    + ", report AS (\n"
    + "\nUNION ALL\n".join(_REPORT_PARTS)
    + "\n)\nSELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM report"
)

FACT_CHECKS_BY_DATE_SQL = WAREHOUSE_CTES + """
, days AS (SELECT DISTINCT date_key AS d FROM fact_sales),
again AS (SELECT max(date_key) AS d FROM fact_sales WHERE sales_key IS NOT NULL GROUP BY sales_key HAVING count(*) > 1),
bad AS (
  SELECT date_key AS d, 'not_null:fact_sales.sales_key' AS c FROM fact_sales WHERE sales_key IS NULL
  UNION ALL SELECT date_key, 'not_null:fact_sales.item_history_key' FROM fact_sales WHERE item_history_key IS NULL
  UNION ALL SELECT date_key, 'not_null:fact_sales.date_key' FROM fact_sales WHERE date_key IS NULL
  UNION ALL SELECT date_key, 'not_null:fact_sales.net_price' FROM fact_sales WHERE net_price IS NULL
  UNION ALL SELECT d, 'unique:fact_sales.sales_key' FROM again
  UNION ALL SELECT date_key, 'relationship:fact_sales.item_history_key' FROM fact_sales f WHERE item_history_key IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_item_history h WHERE h.item_history_key = f.item_history_key)
  UNION ALL SELECT date_key, 'relationship:fact_sales.date_key' FROM fact_sales f WHERE date_key IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_date t WHERE t.date_day = f.date_key)
  UNION ALL SELECT date_key, 'margin_pct_within_bounds' FROM fact_sales WHERE is_voided = false AND (margin_pct < -1 OR margin_pct > 1)
  UNION ALL SELECT date_key, 'no_negative_net_price' FROM fact_sales WHERE net_price < 0
),
names AS (SELECT unnest(['not_null:fact_sales.sales_key', 'not_null:fact_sales.item_history_key', 'not_null:fact_sales.date_key',
  'not_null:fact_sales.net_price', 'unique:fact_sales.sales_key', 'relationship:fact_sales.item_history_key',
  'relationship:fact_sales.date_key', 'margin_pct_within_bounds', 'no_negative_net_price']) AS c)
SELECT days.d, names.c, count(bad.c)::BIGINT, CASE WHEN count(bad.c) = 0 THEN 'pass' ELSE 'fail' END
FROM days CROSS JOIN names LEFT JOIN bad ON bad.d IS NOT DISTINCT FROM days.d AND bad.c = names.c GROUP BY 1, 2
"""
