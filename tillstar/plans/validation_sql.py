"""Equivalent SQL (DuckDB dialect) for the validation jobs."""

from tillstar.plans.tables_sql import DATE_RE, TS_FRACTION_RE, TS_RE


def _valid(col: str, pattern: str, cast: str) -> str:
    return f"coalesce(regexp_matches({col}, {pattern}) AND try_cast({col} AS {cast}) IS NOT NULL, false)"


QUARANTINED_LINES_SQL = f"""
SELECT item_selection_id, source_file, rule FROM (
  SELECT *, unnest(list_filter([
    CASE WHEN item_selection_id IS NULL THEN 'null_item_selection_id' END,
    CASE WHEN order_id IS NULL THEN 'null_order_id' END,
    CASE WHEN NOT {_valid('export_date', DATE_RE, 'DATE')} THEN 'bad_export_date' END,
    CASE WHEN sent_date IS NOT NULL AND NOT {_valid('sent_date', TS_FRACTION_RE, 'TIMESTAMP')} THEN 'bad_sent_date' END,
    CASE WHEN void_flag IS NULL OR void_flag NOT IN (0, 1) THEN 'bad_void_flag' END
  ], lambda x: x IS NOT NULL)) AS rule FROM pos_order_lines)
"""

QUARANTINED_ORDERS_SQL = f"""
SELECT order_id, source_file, rule FROM (
  SELECT *, unnest(list_filter([
    CASE WHEN order_id IS NULL THEN 'null_order_id' END,
    CASE WHEN NOT {_valid('export_date', DATE_RE, 'DATE')} THEN 'bad_export_date' END,
    CASE WHEN NOT {_valid('opened', TS_FRACTION_RE, 'TIMESTAMP')} THEN 'bad_opened' END,
    CASE WHEN voided IS NULL OR voided NOT IN (0, 1) THEN 'bad_voided' END
  ], lambda x: x IS NOT NULL)) AS rule FROM pos_orders)
"""

QUARANTINED_SNAPSHOTS_SQL = f"""
WITH variants AS (
  SELECT item_id, export_date, count(*) AS n FROM (
    SELECT DISTINCT item_id, export_date, export_filename, name, category_group, category, supplier, price, cost,
           gross_margin, barcode, source_file FROM catalog_exports WHERE item_id IS NOT NULL)
  GROUP BY 1, 2
)
SELECT item_id, export_date, source_file, rule FROM (
  SELECT c.*, unnest(list_filter([
    CASE WHEN c.item_id IS NULL THEN 'null_item_id' END,
    CASE WHEN NOT {_valid('c.export_date', TS_RE, 'TIMESTAMP')} THEN 'bad_export_date' END,
    CASE WHEN v.n > 1 THEN 'conflicting_snapshot' END
  ], lambda x: x IS NOT NULL)) AS rule
  FROM catalog_exports c LEFT JOIN variants v ON c.item_id = v.item_id AND c.export_date IS NOT DISTINCT FROM v.export_date)
"""
