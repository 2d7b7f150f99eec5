"""Equivalent SQL (DuckDB dialect) for the landing manifest and the loader.

Statements read ``export_listing``, ``ingested_files`` and the feed tables.
"""

_FEED_TYPE = r"""
CASE WHEN regexp_matches(path, '^/landing/item_catalog_snapshots/[^/]+/retail_items_export\.csv$') THEN 'item_snapshots'
     WHEN regexp_matches(path, '^/landing/pos_exports/[^/]+/OrderDetails\.csv$') THEN 'pos_orders'
     WHEN regexp_matches(path, '^/landing/pos_exports/[^/]+/ItemSelectionDetails\.csv$') THEN 'pos_order_lines' END
"""

MANIFEST_CTE = f"""
WITH manifest AS (
  SELECT regexp_extract(path, '([^/]+/[^/]+)$', 1) AS ledger_key, source_type, path,
         CAST(epoch_ms(modification_time) AS DOUBLE) / 1000 AS file_mtime, length
  FROM (SELECT *, {_FEED_TYPE} AS source_type FROM export_listing) WHERE source_type IS NOT NULL
),
pending AS (
  SELECT m.ledger_key, m.source_type, m.path, m.file_mtime,
         CASE WHEN l.ledger_key IS NULL THEN 'new' ELSE 'changed' END AS reason
  FROM manifest m LEFT JOIN ingested_files l ON m.ledger_key = l.ledger_key
  WHERE m.length > 0 AND (l.ledger_key IS NULL OR l.file_mtime IS DISTINCT FROM m.file_mtime)
),
content AS (
  SELECT 'item_snapshots' AS source_type, source_file AS ledger_key, count(*) AS n FROM catalog_exports GROUP BY 2
  UNION ALL SELECT 'pos_orders', source_file, count(*) FROM pos_orders GROUP BY 2
  UNION ALL SELECT 'pos_order_lines', source_file, count(*) FROM pos_order_lines GROUP BY 2
),
row_counts AS (
  SELECT m.ledger_key, m.source_type, coalesce(c.n, 0)::BIGINT AS row_count
  FROM manifest m LEFT JOIN content c ON m.ledger_key = c.ledger_key AND m.source_type = c.source_type
),
ledger_after AS (
  SELECT ledger_key, source_type, row_count, file_mtime FROM ingested_files
  WHERE ledger_key NOT IN (SELECT ledger_key FROM pending)
  UNION ALL
  SELECT p.ledger_key, p.source_type, CAST(r.row_count AS INT), p.file_mtime
  FROM pending p JOIN row_counts r ON p.ledger_key = r.ledger_key AND p.source_type = r.source_type
)
"""

MANIFEST_SQL = MANIFEST_CTE + "SELECT * FROM manifest"
PENDING_SQL = MANIFEST_CTE + "SELECT * FROM pending"
ROW_COUNTS_SQL = MANIFEST_CTE + "SELECT * FROM row_counts"
LEDGER_AFTER_SQL = MANIFEST_CTE + "SELECT * FROM ledger_after"
LOAD_REPORT_SQL = MANIFEST_CTE + """
SELECT source_type, count(*)::BIGINT AS files, sum(row_count)::BIGINT AS rows FROM ledger_after GROUP BY 1
"""

MISSING_DAY_FILES_SQL = r"""
WITH rel AS (
  SELECT string_split(regexp_extract(path, '^/landing/pos_exports/(.+)$', 1), '/') AS p FROM export_listing
  WHERE regexp_matches(path, '^/landing/pos_exports/.+')
),
days AS (
  SELECT DISTINCT try_strptime(p[1], '%Y%m%d')::DATE AS d FROM rel
  WHERE len(p) >= 2 AND regexp_matches(p[1], '^[0-9]{8}$') AND try_strptime(p[1], '%Y%m%d') IS NOT NULL
),
cal AS (
  SELECT CAST(unnest(generate_series((SELECT min(d) FROM days), (SELECT max(d) FROM days), INTERVAL 1 DAY)) AS DATE) AS folder_date
),
wanted AS (SELECT folder_date, unnest(['OrderDetails.csv', 'ItemSelectionDetails.csv']) AS file_name FROM cal)
SELECT folder_date, file_name FROM wanted
WHERE '/landing/pos_exports/' || strftime(folder_date, '%Y%m%d') || '/' || file_name NOT IN (SELECT path FROM export_listing)
"""

STREAMED_LINE_FILES_SQL = r"""
SELECT l.* FROM pos_order_lines l
WHERE l.source_file IN (
  SELECT regexp_extract(path, '([^/]+/[^/]+)$', 1) FROM export_listing
  WHERE regexp_matches(path, '^/landing/pos_exports/[^/]+/ItemSelectionDetails\.csv$') AND length > 0
)
"""
