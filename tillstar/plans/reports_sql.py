"""Equivalent SQL (DuckDB dialect) for the sales, catalog and line reports.

Each statement extends the warehouse CTEs of ``tables_sql`` and states, in
plain SQL and without the Spark code's pre-aggregations, what the report holds.
"""

from tillstar.plans.tables_sql import WAREHOUSE_CTES

_NV = WAREHOUSE_CTES + ", nv AS (SELECT * FROM fact_sales WHERE is_voided = false)\n"


def _blend(margin: str, net: str) -> str:
    return (
        f"CASE WHEN {net} <> 0 AND {margin} IS NOT NULL "
        f"THEN round(CAST({margin} AS DOUBLE) / CAST({net} AS DOUBLE) * 10000) / 10000 + 0.0 END"
    )


MONTHLY_MARGIN_BY_GROUP_SQL = _NV + f"""
SELECT CAST(date_trunc('month', f.date_key) AS DATE) AS month, c.category_group,
       CAST(sum(f.net_price) AS DECIMAL(38,2)) AS net_revenue,
       CAST(sum(f.margin_amount) AS DECIMAL(38,2)) AS total_margin,
       {_blend('sum(f.margin_amount)', 'sum(f.net_price)')} AS blended_margin_pct
FROM nv f LEFT JOIN dim_category c ON f.category_key = c.category_key
GROUP BY 1, 2
"""

REVENUE_BY_VENDOR_MONTH_SQL = _NV + """
SELECT CAST(date_trunc('month', f.date_key) AS DATE) AS month, v.vendor_name,
       count(*)::BIGINT AS lines, sum(f.qty)::BIGINT AS units,
       CAST(sum(f.net_price) AS DECIMAL(38,2)) AS net_revenue,
       CAST(sum(f.margin_amount) AS DECIMAL(38,2)) AS total_margin
FROM nv f LEFT JOIN dim_vendor v ON f.vendor_key = v.vendor_key
GROUP BY 1, 2
"""

VENDOR_SCORECARD_SQL = _NV + f"""
, s AS (
  SELECT v.vendor_name, v.vendor_key,
         (SELECT count(*) FROM dim_item i WHERE i.supplier = v.vendor_name) AS current_items,
         (SELECT count(DISTINCT item_id) FROM nv WHERE nv.vendor_key = v.vendor_key) AS items_sold,
         (SELECT coalesce(sum(qty), 0) FROM nv WHERE nv.vendor_key = v.vendor_key) AS units,
         (SELECT CAST(coalesce(sum(net_price), 0) AS DECIMAL(38,2)) FROM nv WHERE nv.vendor_key = v.vendor_key) AS net_revenue,
         (SELECT CAST(sum(margin_amount) AS DECIMAL(38,2)) FROM nv WHERE nv.vendor_key = v.vendor_key) AS total_margin,
         (SELECT count(*) FROM fact_sales f WHERE f.vendor_key = v.vendor_key AND f.is_voided) AS void_lines
  FROM dim_vendor v
)
SELECT vendor_name, vendor_key, current_items::BIGINT, items_sold::BIGINT, units::BIGINT, net_revenue, total_margin,
       {_blend('total_margin', 'net_revenue')} AS blended_margin_pct, void_lines::BIGINT
FROM s
"""

TOP_ITEMS_BY_MONTH_SQL = _NV + """
, per AS (
  SELECT CAST(date_trunc('month', date_key) AS DATE) AS month, item_id,
         CAST(sum(net_price) AS DECIMAL(38,2)) AS net_revenue, sum(qty)::BIGINT AS units
  FROM nv WHERE item_id IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY net_revenue DESC NULLS LAST, item_id) AS rk FROM per
)
SELECT month, rk::INT AS rank, item_id, net_revenue, units FROM r WHERE rk <= 10
"""

MARGIN_AT_CURRENT_COST_SQL = _NV + """
SELECT CAST(date_trunc('month', f.date_key) AS DATE) AS month, count(*)::BIGINT AS lines,
       CAST(sum(f.margin_amount) AS DECIMAL(38,2)) AS historical_margin,
       CAST(sum(f.net_price - i.cost * f.qty) AS DECIMAL(38,2)) AS current_cost_margin,
       CAST(sum(f.net_price - i.cost * f.qty) - sum(f.margin_amount) AS DECIMAL(38,2)) AS difference
FROM nv f JOIN dim_item i ON f.item_id = i.item_id
WHERE f.margin_amount IS NOT NULL AND i.cost IS NOT NULL
GROUP BY 1
"""

VOID_RATE_SQL = WAREHOUSE_CTES + """
SELECT date_key, count(*)::BIGINT AS lines, count(*) FILTER (WHERE is_voided)::BIGINT AS voided_lines,
       count(*) FILTER (WHERE is_voided IS NULL)::BIGINT AS unknown_lines,
       CAST(count(*) FILTER (WHERE is_voided) AS DOUBLE) / count(*) AS void_rate
FROM fact_sales GROUP BY 1
"""

RETURNS_BY_MONTH_SQL = _NV + """
SELECT CAST(date_trunc('month', f.date_key) AS DATE) AS month, c.category_group, c.category,
       count(*)::BIGINT AS return_lines, (-sum(f.qty))::BIGINT AS units_returned,
       CAST(-sum(f.net_price) AS DECIMAL(38,2)) AS refund_amount
FROM nv f LEFT JOIN dim_category c ON f.category_key = c.category_key
WHERE f.qty < 0 GROUP BY 1, 2, 3
"""

DISCOUNT_DEPTH_SQL = _NV + """
SELECT c.category_group, c.category,
       CAST(sum(f.gross_price) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(sum(f.discount) AS DECIMAL(38,2)) AS total_discount,
       CASE WHEN sum(f.gross_price) <> 0 THEN CAST(sum(f.discount) AS DOUBLE) / CAST(sum(f.gross_price) AS DOUBLE) END AS discount_share,
       count(*) FILTER (WHERE f.discount > 0)::BIGINT AS discounted_lines,
       count(*) FILTER (WHERE f.net_price = 0 AND f.gross_price > 0)::BIGINT AS comped_lines
FROM nv f LEFT JOIN dim_category c ON f.category_key = c.category_key
GROUP BY 1, 2
"""

HOURLY_PROFILE_SQL = _NV + """
SELECT strftime(sent_at, '%A') AS day_name, hour(sent_at)::INT AS hour, count(*)::BIGINT AS lines,
       CAST(sum(net_price) AS DECIMAL(38,2)) AS net_revenue
FROM nv WHERE sent_at IS NOT NULL GROUP BY 1, 2
"""

BASKET_STATS_SQL = _NV + """
SELECT date_key, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines, sum(qty)::BIGINT AS units,
       CAST(sum(net_price) AS DECIMAL(38,2)) AS net_revenue,
       CASE WHEN count(DISTINCT order_id) > 0 THEN CAST(sum(net_price) AS DOUBLE) / count(DISTINCT order_id) END AS net_per_order
FROM nv GROUP BY 1
"""

QUIET_DAYS_SQL = _NV + """
SELECT date_day, day_name FROM dim_date
WHERE date_day NOT IN (SELECT date_key FROM nv WHERE date_key IS NOT NULL)
"""

WEEKEND_SPLIT_SQL = _NV + """
SELECT d.year, d.month_name, d.is_weekend, count(*)::BIGINT AS lines,
       CAST(sum(f.net_price) AS DECIMAL(38,2)) AS net_revenue, count(DISTINCT f.date_key)::BIGINT AS days
FROM nv f JOIN dim_date d ON f.date_key = d.date_day GROUP BY 1, 2, 3
"""

TRAILING_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT date_key, category_group, category, net_revenue,
       CAST(sum(net_revenue) OVER (PARTITION BY category_group, category ORDER BY date_key
            RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS trailing_28d_net_revenue
FROM fact_daily_sales_summary
"""

ANOMALY_DAYS_SQL = WAREHOUSE_CTES + """
, s AS (SELECT * FROM fact_daily_sales_summary),
first_day AS (SELECT min(date_key) AS m FROM s),
probe AS (
  SELECT s.date_key, s.category_group, s.category, s.net_revenue, unnest(generate_series(1, 28)) AS k
  FROM s, first_day WHERE s.date_key >= first_day.m + 28
),
sample AS (
  SELECT p.date_key, p.category_group, p.category, p.net_revenue, CAST(coalesce(o.net_revenue, 0) AS DOUBLE) AS x
  FROM probe p LEFT JOIN s o
    ON o.category_group IS NOT DISTINCT FROM p.category_group AND o.category IS NOT DISTINCT FROM p.category
   AND o.date_key = p.date_key - CAST(p.k AS INTEGER)
),
stats AS (
  SELECT date_key, category_group, category, CAST(net_revenue AS DOUBLE) AS net_revenue,
         avg(x) AS trailing_mean, stddev_samp(x) AS trailing_sd
  FROM sample GROUP BY 1, 2, 3, 4
)
SELECT *, (net_revenue - trailing_mean) / trailing_sd AS z FROM stats
WHERE trailing_sd > 0 AND abs((net_revenue - trailing_mean) / trailing_sd) > 3
"""

ABC_CLASSES_SQL = _NV + """
, per AS (SELECT item_id, CAST(sum(net_price) AS DECIMAL(38,2)) AS net_revenue FROM nv WHERE item_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT *, row_number() OVER w AS rk, sum(net_revenue) OVER (w ROWS UNBOUNDED PRECEDING) AS run,
         sum(net_revenue) OVER () AS total
  FROM per WINDOW w AS (ORDER BY net_revenue DESC NULLS LAST, item_id)
)
SELECT item_id, net_revenue, rk::BIGINT AS rank,
       CASE WHEN total > 0 THEN CAST(run AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total IS NULL OR NOT (total > 0) THEN 'C' WHEN run * 5 <= total * 4 THEN 'A'
            WHEN run * 20 <= total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""

CO_PURCHASE_SQL = _NV + """
, b AS (SELECT DISTINCT order_id, item_id FROM nv WHERE order_id IS NOT NULL AND item_id IS NOT NULL),
tot AS (SELECT count(DISTINCT order_id) AS n FROM nv WHERE order_id IS NOT NULL),
ic AS (SELECT item_id, count(*) AS n FROM b GROUP BY 1),
p AS (
  SELECT x.item_id AS a, y.item_id AS b, count(*) AS n
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id < y.item_id
  GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT p.a AS item_a, p.b AS item_b, p.n::BIGINT AS orders_together,
       CAST(p.n AS DOUBLE) / tot.n AS support,
       CAST(p.n AS DOUBLE) / ia.n AS confidence_a_b,
       CAST(p.n AS DOUBLE) / ib.n AS confidence_b_a,
       (CAST(p.n AS DOUBLE) / tot.n) / ((CAST(ia.n AS DOUBLE) / tot.n) * (CAST(ib.n AS DOUBLE) / tot.n)) AS lift
FROM p JOIN ic ia ON ia.item_id = p.a JOIN ic ib ON ib.item_id = p.b, tot
"""

PRICE_CHANGES_SQL = _NV + """
, h AS (SELECT * FROM dim_item_history WHERE item_id IS NOT NULL),
ch AS (
  SELECT a.item_id, b.valid_from AS change_date, a.price AS old_price, b.price AS new_price
  FROM h a JOIN h b ON a.item_id = b.item_id AND a.valid_to = b.valid_from AND a.valid_from < b.valid_from
   AND a.price IS DISTINCT FROM b.price
)
SELECT item_id, change_date, old_price, new_price,
  (SELECT coalesce(sum(qty), 0) FROM nv WHERE nv.item_id = ch.item_id
     AND nv.date_key BETWEEN ch.change_date - 28 AND ch.change_date - 1)::BIGINT AS units_before,
  (SELECT coalesce(sum(qty), 0) FROM nv WHERE nv.item_id = ch.item_id
     AND nv.date_key BETWEEN ch.change_date AND ch.change_date + 27)::BIGINT AS units_after
FROM ch
"""

LAUNCH_SALES_SQL = _NV + """
, fv AS (SELECT item_id, min(valid_from) AS launch_date FROM dim_item_history WHERE item_id IS NOT NULL GROUP BY 1),
l AS (SELECT * FROM fv WHERE launch_date > (SELECT min(export_date) FROM stg_item_snapshots))
SELECT item_id, launch_date,
  (SELECT coalesce(sum(qty), 0) FROM nv WHERE nv.item_id = l.item_id
     AND nv.date_key BETWEEN l.launch_date AND l.launch_date + 29)::BIGINT AS units,
  (SELECT CAST(coalesce(sum(net_price), 0) AS DECIMAL(38,2)) FROM nv WHERE nv.item_id = l.item_id
     AND nv.date_key BETWEEN l.launch_date AND l.launch_date + 29) AS net_revenue,
  (SELECT count(*) FROM nv WHERE nv.item_id = l.item_id AND nv.date_key < l.launch_date)::BIGINT AS lines_before_launch
FROM l
"""

PRICE_OVERRIDES_SQL = WAREHOUSE_CTES + """
SELECT md5(l.item_selection_id) AS sales_key, l.item_selection_id, l.export_date AS date_key, l.item_id, l.qty,
       l.gross_price, h.price AS catalog_price,
       CASE WHEN h.price * l.qty <> 0 THEN CAST(l.gross_price AS DOUBLE) / CAST(h.price * l.qty AS DOUBLE) END AS price_ratio
FROM stg_order_lines l
LEFT JOIN stg_orders o ON l.order_id = o.order_id
JOIN dim_item_history h
  ON l.item_id = h.item_id AND h.valid_from <= l.export_date AND (h.valid_to IS NULL OR l.export_date < h.valid_to)
WHERE (l.is_voided OR o.is_voided) = false AND l.qty <> 0 AND (h.price IS NULL OR l.gross_price <> h.price * l.qty)
"""

BEFORE_FIRST_VERSION_SQL = WAREHOUSE_CTES + """
, fv AS (SELECT item_id, min(valid_from) AS first_valid_from FROM dim_item_history WHERE item_id IS NOT NULL GROUP BY 1)
SELECT f.sales_key, f.item_selection_id, f.item_id, f.date_key, fv.first_valid_from
FROM fact_sales f JOIN fv ON f.item_id = fv.item_id WHERE f.date_key < fv.first_valid_from
"""

FREQUENT_ITEMS_SQL = _NV + """
, r AS (SELECT CAST(date_trunc('month', date_key) AS DATE) AS month, item_id FROM nv WHERE item_id IS NOT NULL),
per AS (SELECT month, item_id, count(*) AS n FROM r GROUP BY 1, 2),
tot AS (SELECT month, count(*) AS t FROM r GROUP BY 1)
SELECT per.month, per.item_id, CAST(per.n AS DOUBLE) / tot.t AS share_estimate
FROM per JOIN tot ON per.month IS NOT DISTINCT FROM tot.month
WHERE CAST(per.n AS DOUBLE) / tot.t >= 0.01
"""

PRICE_HISTORY_SQL = WAREHOUSE_CTES + """
SELECT item_id, count(*)::BIGINT AS versions, count(DISTINCT price)::BIGINT AS distinct_prices,
       min(price) AS min_price, max(price) AS max_price, min(valid_from) AS first_valid_from,
       max(price) FILTER (WHERE is_current) AS current_price
FROM dim_item_history WHERE item_id IS NOT NULL GROUP BY 1
"""

CATALOG_MARGIN_SQL = WAREHOUSE_CTES + """
SELECT category_group, category, count(*)::BIGINT AS items,
       count(*) FILTER (WHERE price > 0 AND cost IS NOT NULL)::BIGINT AS priced_items,
       avg(CAST(price AS DOUBLE)) AS avg_price, avg(CAST(cost AS DOUBLE)) AS avg_cost,
       avg(CASE WHEN price > 0 AND cost IS NOT NULL THEN CAST(price - cost AS DOUBLE) / CAST(price AS DOUBLE) END) AS avg_list_margin
FROM dim_item GROUP BY 1, 2
"""

_TRACKED = ["item_name", "category_group", "category", "supplier", "price", "cost"]

SNAPSHOT_DIFF_SQL = WAREHOUSE_CTES + f"""
, st0 AS (
  SELECT DISTINCT export_date, export_ts, item_id, {", ".join(_TRACKED)}
  FROM stg_item_snapshots WHERE item_id IS NOT NULL AND export_ts IS NOT NULL
),
st AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY export_date, item_id
      ORDER BY export_ts DESC, {", ".join(c + " DESC NULLS LAST" for c in _TRACKED)}) AS rn FROM st0) WHERE rn = 1
),
dates AS (SELECT export_date AS d, lag(export_date) OVER (ORDER BY export_date) AS p FROM (SELECT DISTINCT export_date FROM st)),
steps AS (SELECT d, p FROM dates WHERE p IS NOT NULL),
cur AS (SELECT steps.d, st.* FROM steps JOIN st ON st.export_date = steps.d),
prv AS (SELECT steps.d, st.* FROM steps JOIN st ON st.export_date = steps.p)
SELECT coalesce(c.d, v.d) AS export_date, coalesce(c.item_id, v.item_id) AS item_id,
       CASE WHEN v.item_id IS NULL THEN 'added' WHEN c.item_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur c FULL OUTER JOIN prv v ON c.d = v.d AND c.item_id = v.item_id
WHERE c.item_id IS NULL OR v.item_id IS NULL OR {" OR ".join(f"c.{t} IS DISTINCT FROM v.{t}" for t in _TRACKED)}
"""

DISCONTINUED_SQL = WAREHOUSE_CTES + """
, lt AS (SELECT max(export_date) AS m FROM stg_item_snapshots)
SELECT i.item_id, i.item_key, i.valid_from,
       (SELECT max(export_date) FROM stg_item_snapshots s WHERE s.item_id = i.item_id) AS last_seen_date
FROM dim_item i
WHERE i.item_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_item_snapshots s, lt WHERE s.item_id = i.item_id AND s.export_date = lt.m)
"""

SUPPLIER_VARIANTS_SQL = WAREHOUSE_CTES + r"""
, n AS (
  SELECT supplier, regexp_replace(regexp_replace(lower(supplier), '\s+', ' ', 'g'), '^ | $', '', 'g') AS normalized_name
  FROM stg_item_snapshots WHERE supplier IS NOT NULL
)
SELECT normalized_name, list_sort(list(DISTINCT supplier)) AS spellings,
       count(DISTINCT supplier)::BIGINT AS variant_count, count(*)::BIGINT AS rows
FROM n GROUP BY 1 HAVING count(DISTINCT supplier) > 1
"""

BARCODE_CLUSTERS_SQL = WAREHOUSE_CTES.replace("WITH", "WITH RECURSIVE", 1) + """
, e AS (SELECT DISTINCT item_id, barcode FROM stg_item_snapshots WHERE item_id IS NOT NULL AND barcode IS NOT NULL),
adj AS (SELECT DISTINCT a.item_id AS x, b.item_id AS y FROM e a JOIN e b ON a.barcode = b.barcode),
reach(x, y) AS (
  SELECT x, y FROM adj
  UNION
  SELECT r.x, a.y FROM reach r JOIN adj a ON r.y = a.x
),
comp AS (SELECT x AS item_id, min(y) AS cluster_id, count(DISTINCT y) AS cluster_size FROM reach GROUP BY 1)
SELECT item_id, cluster_id, cluster_size::BIGINT FROM comp WHERE cluster_size >= 2
"""

CATEGORY_MISMATCH_SQL = WAREHOUSE_CTES + """
SELECT l.sales_category, h.category AS catalog_category, count(*)::BIGINT AS lines
FROM stg_order_lines l JOIN dim_item_history h
  ON l.item_id = h.item_id AND h.valid_from <= l.export_date AND (h.valid_to IS NULL OR l.export_date < h.valid_to)
WHERE l.sales_category IS DISTINCT FROM h.category
GROUP BY 1, 2
"""

_LINE_COLS = ["order_id", "sent_at", "item_id", "item_name_at_sale", "sales_category", "gross_price", "discount",
              "net_price", "qty", "is_voided"]

_LATEST_LINES_CTE = f"""
, ranked_lines AS (
  SELECT *, row_number() OVER (PARTITION BY item_selection_id
    ORDER BY export_date DESC, {", ".join(c + " DESC NULLS LAST" for c in _LINE_COLS)}) AS rn
  FROM stg_order_lines WHERE item_selection_id IS NOT NULL AND export_date IS NOT NULL
),
latest_lines AS (
  SELECT item_selection_id, order_id, export_date, sent_at, item_id, item_name_at_sale, sales_category,
         gross_price, discount, net_price, qty, is_voided
  FROM ranked_lines WHERE rn = 1
)
"""

LATEST_LINES_SQL = WAREHOUSE_CTES + _LATEST_LINES_CTE + "SELECT * FROM latest_lines"

LATE_LINES_SQL = WAREHOUSE_CTES + """
SELECT item_selection_id, CAST(sent_at AS DATE) AS sent_day, export_date,
       CAST(export_date - CAST(sent_at AS DATE) AS INT) AS days_late
FROM stg_order_lines
WHERE sent_at IS NOT NULL AND export_date IS NOT NULL AND export_date > CAST(sent_at AS DATE)
"""

REEXPORTED_SQL = WAREHOUSE_CTES + """
SELECT item_selection_id, min(export_date) AS first_export_date, max(export_date) AS last_export_date,
       count(DISTINCT export_date)::BIGINT AS export_dates, count(*)::BIGINT AS rows,
       count(DISTINCT coalesce(CAST(is_voided AS INT), -1)) > 1 AS void_changed
FROM stg_order_lines WHERE item_selection_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT export_date) > 1
"""

VOID_CHANGES_SQL = WAREHOUSE_CTES + """
, o AS (SELECT * FROM stg_orders WHERE order_id IS NOT NULL),
w AS (
  SELECT order_id,
         first_value(is_voided) OVER (PARTITION BY order_id ORDER BY export_date NULLS LAST, is_voided NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_voided,
         first_value(is_voided) OVER (PARTITION BY order_id ORDER BY export_date DESC NULLS LAST, is_voided DESC NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_voided
  FROM o
),
fl AS (SELECT DISTINCT order_id, first_voided, last_voided FROM w)
SELECT o.order_id, min(o.export_date) AS first_export_date, max(o.export_date) AS last_export_date,
       any_value(fl.first_voided) AS first_voided, any_value(fl.last_voided) AS last_voided
FROM o JOIN fl ON o.order_id = fl.order_id
GROUP BY 1 HAVING count(DISTINCT coalesce(CAST(o.is_voided AS INT), -1)) > 1
"""

_ORDER_COLS = ["opened_at", "guest_count", "discount_amount", "order_total", "is_voided"]

RECONCILIATION_SQL = WAREHOUSE_CTES + _LATEST_LINES_CTE + f"""
, lo AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY export_date DESC NULLS LAST, {", ".join(c + " DESC NULLS LAST" for c in _ORDER_COLS)}) AS rn
    FROM stg_orders WHERE order_id IS NOT NULL) WHERE rn = 1
),
ln AS (SELECT order_id, sum(net_price) AS s FROM latest_lines WHERE order_id IS NOT NULL GROUP BY 1),
j AS (
  SELECT lo.order_id, lo.order_total, lo.discount_amount, CAST(coalesce(ln.s, 0) AS DECIMAL(20,2)) AS lines_net
  FROM lo LEFT JOIN ln ON lo.order_id = ln.order_id
)
SELECT order_id, order_total, discount_amount, lines_net,
       CAST(order_total - (lines_net - discount_amount) AS DECIMAL(21,2)) AS difference
FROM j
WHERE order_total IS NULL OR discount_amount IS NULL OR order_total <> lines_net - discount_amount
"""

UNMATCHED_ITEMS_SQL = WAREHOUSE_CTES + """
SELECT item_id, count(*)::BIGINT AS lines, min(export_date) AS first_export_date, max(export_date) AS last_export_date
FROM stg_order_lines
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM stg_item_snapshots WHERE item_id IS NOT NULL)
GROUP BY 1
"""

REPEATED_ROWS_SQL = """
SELECT 'catalog_exports' AS feed, source_file, sum(n - 1)::BIGINT AS extra_rows
FROM (SELECT *, count(*) AS n FROM catalog_exports GROUP BY ALL) WHERE n > 1 GROUP BY 1, 2
UNION ALL
SELECT 'pos_orders', source_file, sum(n - 1)::BIGINT
FROM (SELECT *, count(*) AS n FROM pos_orders GROUP BY ALL) WHERE n > 1 GROUP BY 1, 2
UNION ALL
SELECT 'pos_order_lines', source_file, sum(n - 1)::BIGINT
FROM (SELECT *, count(*) AS n FROM pos_order_lines GROUP BY ALL) WHERE n > 1 GROUP BY 1, 2
"""

UPSERT_LINES_SQL = WAREHOUSE_CTES + """
, t AS (SELECT * FROM stg_order_lines WHERE export_date < DATE '2026-07-01'),
b AS (SELECT * FROM stg_order_lines WHERE export_date >= DATE '2026-07-01')
SELECT * FROM t WHERE item_selection_id IS NULL OR item_selection_id NOT IN (SELECT item_selection_id FROM b WHERE item_selection_id IS NOT NULL)
UNION ALL SELECT * FROM b
"""

HOURLY_WINDOWS_SQL = _NV + """
SELECT date_trunc('hour', sent_at) AS window_start, count(*)::BIGINT AS lines, sum(qty)::BIGINT AS units,
       CAST(sum(net_price) AS DECIMAL(38,2)) AS net_revenue
FROM nv WHERE sent_at IS NOT NULL GROUP BY 1
"""

LINE_ID_FIRST_SEEN_SQL = WAREHOUSE_CTES + """
SELECT item_selection_id, min(export_date) AS first_export_date, max(export_date) AS last_export_date,
       count(*)::BIGINT AS copies
FROM stg_order_lines WHERE item_selection_id IS NOT NULL GROUP BY 1
"""

VENDOR_MARGIN_TREND_SQL = _NV + f"""
, m AS (
  SELECT CAST(date_trunc('month', f.date_key) AS DATE) AS month, v.vendor_name,
         CAST(sum(f.net_price) AS DECIMAL(38,2)) AS net_revenue, CAST(sum(f.margin_amount) AS DECIMAL(38,2)) AS total_margin
  FROM nv f LEFT JOIN dim_vendor v ON f.vendor_key = v.vendor_key GROUP BY 1, 2
), b AS (SELECT *, {_blend('total_margin', 'net_revenue')} AS blended_margin_pct FROM m)
SELECT month, vendor_name, net_revenue, total_margin, blended_margin_pct,
       lag(blended_margin_pct) OVER (PARTITION BY vendor_name, month IS NULL ORDER BY month) AS previous_margin_pct,
       blended_margin_pct - lag(blended_margin_pct) OVER (PARTITION BY vendor_name, month IS NULL ORDER BY month)
         AS margin_pct_change
FROM b
"""

BASKET_SIZES_SQL = _NV + """
, o AS (SELECT order_id, count(DISTINCT item_id) AS basket_size, min(date_key) AS first_day FROM nv
        WHERE order_id IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', first_day) AS DATE) AS month, basket_size::BIGINT AS basket_size, count(*)::BIGINT AS orders
FROM o GROUP BY 1, 2
"""

MARGIN_BRIDGE_SQL = _NV + """
, im AS (
  SELECT CAST(date_trunc('month', date_key) AS DATE) AS month, item_id,
         sum(qty)::DOUBLE AS q, sum(net_price)::DOUBLE AS r, sum(extended_cost)::DOUBLE AS c
  FROM nv WHERE item_id IS NOT NULL AND date_key IS NOT NULL AND margin_amount IS NOT NULL GROUP BY 1, 2
),
months AS (SELECT DISTINCT month FROM im WHERE month > (SELECT min(month) FROM im)),
pairs AS (
  SELECT m.month, i.item_id, a.q AS q1, a.r AS r1, a.c AS c1, b.q AS q0, b.r AS r0, b.c AS c0,
         coalesce(a.q > 0 AND b.q > 0, false) AS stayed
  FROM months m CROSS JOIN (SELECT DISTINCT item_id FROM im) i
  LEFT JOIN im a ON a.month = m.month AND a.item_id = i.item_id
  LEFT JOIN im b ON b.month = m.month - INTERVAL 1 MONTH AND b.item_id = i.item_id
)
SELECT month, CAST(coalesce(sum(r0 - c0), 0) AS DECIMAL(38,2)) AS previous_margin,
  CAST(coalesce(sum(r1 - c1), 0) AS DECIMAL(38,2)) AS margin,
  round(coalesce(sum((q1 - q0) * (r0 - c0) / q0) FILTER (stayed), 0), 6) AS volume_effect,
  round(coalesce(sum(r1 - q1 * r0 / q0) FILTER (stayed), 0), 6) AS price_effect,
  round(coalesce(sum(q1 * c0 / q0 - c1) FILTER (stayed), 0), 6) AS cost_effect,
  CAST(coalesce(sum(coalesce(r1 - c1, 0) - coalesce(r0 - c0, 0)) FILTER (NOT stayed), 0) AS DECIMAL(38,2)) AS assortment_effect
FROM pairs GROUP BY month
"""

CONTROL_TOTALS_SQL = WAREHOUSE_CTES + """
, days AS (
  SELECT export_date AS d FROM stg_order_lines UNION SELECT date_key FROM fact_sales UNION SELECT date_key FROM fact_daily_sales_summary
),
t AS (
  SELECT d AS date_key,
    (SELECT count(*) FROM stg_order_lines WHERE export_date IS NOT DISTINCT FROM d)::BIGINT AS line_rows,
    (SELECT count(*) FROM fact_sales WHERE date_key IS NOT DISTINCT FROM d)::BIGINT AS fact_rows,
    CAST(coalesce((SELECT sum(net_price) FROM stg_order_lines WHERE export_date IS NOT DISTINCT FROM d), 0) AS DECIMAL(38,2)) AS line_net,
    CAST(coalesce((SELECT sum(net_price) FROM fact_sales WHERE date_key IS NOT DISTINCT FROM d), 0) AS DECIMAL(38,2)) AS fact_net,
    CAST(coalesce((SELECT sum(net_price) FROM fact_sales WHERE date_key IS NOT DISTINCT FROM d AND is_voided = false), 0) AS DECIMAL(38,2)) AS nonvoid_net,
    CAST(coalesce((SELECT sum(net_revenue) FROM fact_daily_sales_summary WHERE date_key IS NOT DISTINCT FROM d), 0) AS DECIMAL(38,2)) AS summary_net
  FROM days
)
SELECT *, CASE WHEN line_rows = fact_rows AND line_net = fact_net AND nonvoid_net = summary_net THEN 'match' ELSE 'differ' END AS status FROM t
"""

PRICE_RESPONSE_SQL = _NV + """
, h AS (SELECT * FROM dim_item_history WHERE item_id IS NOT NULL),
ch AS (
  SELECT a.item_id, b.valid_from AS d, b.category_group, b.category,
         CASE WHEN b.price > a.price THEN 'up' WHEN b.price < a.price THEN 'down' ELSE 'unknown' END AS direction
  FROM h a JOIN h b ON a.item_id = b.item_id AND a.valid_to = b.valid_from AND a.valid_from < b.valid_from
   AND a.price IS DISTINCT FROM b.price
),
u AS (
  SELECT *, d - 28 >= (SELECT min(date_key) FROM nv) AND d + 27 <= (SELECT max(date_key) FROM nv) AS measured,
    (SELECT coalesce(sum(qty), 0) FROM nv WHERE nv.item_id = ch.item_id AND nv.date_key BETWEEN d - 28 AND d - 1)::BIGINT AS b,
    (SELECT coalesce(sum(qty), 0) FROM nv WHERE nv.item_id = ch.item_id AND nv.date_key BETWEEN d AND d + 27)::BIGINT AS a
  FROM ch
)
SELECT category_group, category, direction, count(*)::BIGINT, count(*) FILTER (measured)::BIGINT, sum(b)::BIGINT, sum(a)::BIGINT,
       CASE WHEN sum(b) FILTER (measured) <> 0 THEN CAST(sum(a) FILTER (measured) AS DOUBLE) / CAST(sum(b) FILTER (measured) AS DOUBLE) END
FROM u GROUP BY 1, 2, 3
"""

UNSOLD_ITEMS_SQL = _NV + """
, sales AS (SELECT item_id, date_key FROM nv WHERE qty > 0 AND date_key IS NOT NULL),
today AS (SELECT max(date_key) AS t FROM sales)
SELECT i.item_id, i.item_name, i.price, (SELECT max(date_key) FROM sales s WHERE s.item_id = i.item_id) AS last_sale_date,
       ((SELECT t FROM today) - (SELECT max(date_key) FROM sales s WHERE s.item_id = i.item_id))::INTEGER AS days_since_sale
FROM dim_item i
WHERE i.item_id IN (SELECT item_id FROM stg_item_snapshots WHERE export_date = (SELECT max(export_date) FROM stg_item_snapshots))
  AND (SELECT min(valid_from) FROM dim_item_history h WHERE h.item_id = i.item_id) <= (SELECT t - 30 FROM today)
  AND NOT EXISTS (SELECT 1 FROM sales s WHERE s.item_id = i.item_id AND s.date_key > (SELECT t - 30 FROM today))
"""
