"""DuckDB statements for the demand, purchasing, stock and quality
analyses; ``{as_of}`` is filled in by ``report_sql.with_as_of``."""

from shelfwise.plans.report_sql import LOCATED_QUANTS_SQL, SALES_VELOCITY_SQL, STOCK_ON_HAND_MERGED_SQL

SALES_TREND_SQL = f"""
SELECT product_code, branch_code, avg_day_7, avg_day_30, avg_day_7 - avg_day_30 AS velocity_change,
       avg_day_7 / NULLIF(avg_day_30, 0) AS trend_ratio
FROM ({SALES_VELOCITY_SQL}) v"""

RETURN_RATE_SQL = """
SELECT product_code,
       CAST(COALESCE(SUM(CASE WHEN quantity_invoiced > 0 THEN quantity_invoiced END), 0) AS DOUBLE) AS sold_quantity,
       CAST(COALESCE(-SUM(CASE WHEN quantity_invoiced < 0 THEN quantity_invoiced END), 0) AS DOUBLE)
           AS returned_quantity,
       CAST(COALESCE(-SUM(CASE WHEN quantity_invoiced < 0 THEN quantity_invoiced END), 0) AS DOUBLE)
         / NULLIF(CAST(COALESCE(SUM(CASE WHEN quantity_invoiced > 0 THEN quantity_invoiced END), 0) AS DOUBLE), 0)
           AS return_rate
FROM invoices
WHERE product_code IS NOT NULL
GROUP BY product_code"""

WEEKLY_SALES_BY_BRANCH_SQL = """
SELECT branch_code, CAST(date_trunc('week', invoice_date) AS DATE) AS week_start,
       CAST(SUM(quantity_invoiced) AS DOUBLE) AS quantity, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT product_code) AS BIGINT) AS products
FROM invoices
WHERE invoice_date IS NOT NULL
GROUP BY 1, 2"""

WEEKDAY_SALES_PROFILE_SQL = """
WITH d AS (
  SELECT branch_code, CAST(isodow(invoice_date) AS INTEGER) AS iso_weekday,
         SUM(quantity_invoiced) AS q, CAST(COUNT(*) AS BIGINT) AS lines
  FROM invoices
  WHERE invoice_date BETWEEN {as_of} - 364 AND {as_of} - 1
  GROUP BY 1, 2)
SELECT branch_code, iso_weekday, CAST(q AS DOUBLE) AS quantity, lines,
       CAST(q AS DOUBLE) / 52.0 AS average_quantity,
       CASE WHEN SUM(q) OVER (PARTITION BY branch_code) <> 0
            THEN CAST(q AS DOUBLE) / CAST(SUM(q) OVER (PARTITION BY branch_code) AS DOUBLE) END AS share
FROM d"""

CATEGORY_SALES_MIX_SQL = """
WITH sales AS (
  SELECT branch_code, product_code, SUM(quantity_invoiced) AS q
  FROM invoices
  WHERE product_code IS NOT NULL AND branch_code IS NOT NULL
    AND invoice_date BETWEEN {as_of} - 90 AND {as_of} - 1
  GROUP BY 1, 2),
categories AS (SELECT default_code, MIN(product_category) AS product_category FROM product_master GROUP BY 1),
mix AS (
  SELECT s.branch_code, c.product_category, SUM(s.q) AS q
  FROM sales s LEFT JOIN categories c ON c.default_code = s.product_code
  GROUP BY 1, 2),
chain AS (SELECT product_category, SUM(q) AS c, SUM(SUM(q)) OVER () AS t FROM mix GROUP BY 1),
shares AS (
  SELECT m.branch_code, m.product_category, CAST(m.q AS DOUBLE) AS quantity,
         CASE WHEN SUM(m.q) OVER (PARTITION BY m.branch_code) <> 0
              THEN CAST(m.q AS DOUBLE) / CAST(SUM(m.q) OVER (PARTITION BY m.branch_code) AS DOUBLE) END AS branch_share,
         CASE WHEN ch.t <> 0 THEN CAST(ch.c AS DOUBLE) / CAST(ch.t AS DOUBLE) END AS chain_share
  FROM mix m JOIN chain ch ON ch.product_category IS NOT DISTINCT FROM m.product_category)
SELECT *, CASE WHEN chain_share <> 0 THEN branch_share / chain_share END AS mix_index FROM shares"""

SALES_RESTATEMENT_SQL = """
WITH days AS (SELECT {as_of} - CAST(unnest(generate_series(1, 90)) AS INTEGER) AS report_date),
lines AS (SELECT *, COALESCE(CAST(line_id AS VARCHAR), 'row ' || row_number() OVER ()) AS line FROM invoices),
versions AS (
  SELECT source_system, line, invoice_date, quantity_invoiced AS q, CAST(loaded_at AS DATE) AS arrival,
         row_number() OVER (PARTITION BY source_system, line
           ORDER BY loaded_at NULLS FIRST, quantity_invoiced NULLS FIRST, invoice_number NULLS FIRST,
                    product_code NULLS FIRST, branch_code NULLS FIRST, invoice_date NULLS FIRST) AS version
  FROM lines),
latest AS (
  SELECT source_system, line, report_date, MAX(version) AS now,
         MAX(CASE WHEN arrival < report_date THEN version END) AS at_report
  FROM versions CROSS JOIN days GROUP BY 1, 2, 3),
sums AS (
  SELECT v.source_system, report_date,
         CAST(COALESCE(SUM(CASE WHEN version = at_report THEN q END), 0) AS DOUBLE) AS known_at_report,
         CAST(COALESCE(SUM(CASE WHEN version = now THEN q END), 0) AS DOUBLE) AS known_now
  FROM versions v JOIN latest l ON v.line = l.line AND v.source_system IS NOT DISTINCT FROM l.source_system
  WHERE (version = at_report OR version = now) AND invoice_date BETWEEN report_date - 7 AND report_date - 1
  GROUP BY 1, 2)
SELECT *, CASE WHEN known_now <> 0 THEN known_at_report / known_now END AS completeness FROM sums"""

MONTHLY_SALES_ROLLUP_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, branch_code, quantity_invoiced
           FROM invoices WHERE invoice_date IS NOT NULL)
SELECT 'branch' AS level, month, branch_code, CAST(SUM(quantity_invoiced) AS DOUBLE) AS quantity,
       CAST(COUNT(*) AS BIGINT) AS lines FROM m GROUP BY month, branch_code
UNION ALL
SELECT 'month', month, NULL, CAST(SUM(quantity_invoiced) AS DOUBLE), CAST(COUNT(*) AS BIGINT) FROM m GROUP BY month
UNION ALL
SELECT 'all', NULL, NULL, CAST(SUM(quantity_invoiced) AS DOUBLE), CAST(COUNT(*) AS BIGINT) FROM m"""

TOP_PRODUCTS_PER_BRANCH_SQL = """
SELECT branch_code, CAST(rank AS INTEGER) AS rank, product_code, CAST(q AS DOUBLE) AS quantity FROM (
  SELECT branch_code, product_code, q,
         row_number() OVER (PARTITION BY branch_code ORDER BY q DESC, product_code ASC) AS rank
  FROM (SELECT branch_code, product_code, SUM(quantity_invoiced) AS q FROM invoices
        WHERE product_code IS NOT NULL AND branch_code IS NOT NULL
          AND invoice_date >= {as_of} - 90 AND invoice_date <= {as_of} - 1
        GROUP BY 1, 2) t) r
WHERE rank <= 10"""

ABC_CLASSIFICATION_SQL = """
WITH s AS (SELECT product_code, SUM(quantity_invoiced) AS s FROM invoices
           WHERE product_code IS NOT NULL AND invoice_date >= {as_of} - 90 AND invoice_date <= {as_of} - 1
           GROUP BY 1 HAVING SUM(quantity_invoiced) > 0),
r AS (SELECT product_code, s, row_number() OVER (ORDER BY s DESC, product_code ASC) AS rank,
             SUM(s) OVER (ORDER BY s DESC, product_code ASC ROWS UNBOUNDED PRECEDING) AS run,
             SUM(s) OVER () AS total FROM s)
SELECT product_code, CAST(s AS DOUBLE) AS sales_90, CAST(rank AS BIGINT) AS rank,
       CAST(run AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN CAST(run AS DOUBLE) / CAST(total AS DOUBLE) - CAST(s AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(run AS DOUBLE) / CAST(total AS DOUBLE) - CAST(s AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM r"""

SALES_ANOMALY_DETECTION_SQL = """
WITH keys AS (SELECT DISTINCT product_code, branch_code FROM invoices
              WHERE product_code IS NOT NULL AND branch_code IS NOT NULL
                AND invoice_date >= {as_of} - 90 AND invoice_date <= {as_of} - 1),
days AS (SELECT CAST(d AS DATE) AS invoice_date
         FROM generate_series(CAST({as_of} - 90 AS TIMESTAMP), CAST({as_of} - 1 AS TIMESTAMP), INTERVAL 1 DAY) g(d)),
daily AS (SELECT product_code, branch_code, invoice_date, SUM(quantity_invoiced) AS q FROM invoices
          WHERE product_code IS NOT NULL AND branch_code IS NOT NULL
            AND invoice_date >= {as_of} - 90 AND invoice_date <= {as_of} - 1
          GROUP BY 1, 2, 3),
grid AS (SELECT k.product_code, k.branch_code, d.invoice_date, COALESCE(x.q, 0) AS q,
                CAST(COALESCE(x.q, 0) * 10000 AS HUGEINT) AS x
         FROM keys k CROSS JOIN days d
         LEFT JOIN daily x ON x.product_code = k.product_code AND x.branch_code = k.branch_code
                          AND x.invoice_date = d.invoice_date),
stats AS (SELECT *, SUM(x) OVER (PARTITION BY product_code, branch_code) AS s,
                    SUM(x * x) OVER (PARTITION BY product_code, branch_code) AS s2 FROM grid)
SELECT product_code, branch_code, invoice_date, CAST(q AS DOUBLE) AS quantity,
       CAST(s AS DOUBLE) / 900000.0 AS mean_90,
       sqrt(CAST(90 * s2 - s * s AS DOUBLE)) / 900000.0 AS sd_90,
       (CAST(q AS DOUBLE) - CAST(s AS DOUBLE) / 900000.0) / (sqrt(CAST(90 * s2 - s * s AS DOUBLE)) / 900000.0) AS z
FROM stats
WHERE 90 * s2 - s * s > 0 AND 90 * x - s > 0 AND (90 * x - s) * (90 * x - s) > 9 * (90 * s2 - s * s)"""

PURCHASE_RECEIPT_LEAD_TIME_SQL = """
WITH o AS (SELECT order_name, MIN(date_order) AS order_date FROM purchase_lines GROUP BY 1),
r AS (SELECT origin, MIN(date_done) AS first_receipt, COUNT(*) AS receipts FROM pickings
      WHERE state = 'done' GROUP BY 1)
SELECT o.order_name, o.order_date, r.first_receipt,
       CAST(date_diff('day', CAST(o.order_date AS DATE), CAST(r.first_receipt AS DATE)) AS INTEGER) AS lead_time_days,
       CAST(r.receipts AS BIGINT) AS receipts
FROM o JOIN r ON r.origin = o.order_name"""

UNRECEIVED_PURCHASE_ORDERS_SQL = """
SELECT order_name, MIN(date_order) AS order_date, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(product_qty - qty_received) AS DOUBLE) AS open_quantity
FROM purchase_lines l
WHERE NOT EXISTS (SELECT 1 FROM pickings p WHERE p.state = 'done' AND p.origin = l.order_name)
GROUP BY order_name
HAVING bool_or(order_state = 'purchase') AND MIN(date_order) < CAST({as_of} - 30 AS TIMESTAMP)"""

TRANSFER_IN_FLIGHT_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC NULLS LAST,
                        quantity DESC NULLS LAST, status DESC NULLS LAST,
                        transfer_order_id DESC NULLS LAST, product_id DESC NULLS LAST,
                        destination_branch_id DESC NULLS LAST, eta DESC NULLS LAST,
                        source_branch_id DESC NULLS LAST) AS rn FROM transfer_lines) t
  WHERE rn = 1 AND status = 'shipped')
SELECT p.default_code AS product_code, b.code AS branch_code, CAST(SUM(l.quantity) AS DOUBLE) AS shipped_quantity,
       CAST(COUNT(DISTINCT l.transfer_order_id) AS BIGINT) AS transfers, MIN(l.eta) AS earliest_eta
FROM latest l
LEFT JOIN erp_products p ON p.system = 'A' AND p.id = l.product_id
LEFT JOIN erp_branches b ON b.system = 'A' AND b.id = l.destination_branch_id
GROUP BY 1, 2"""

LATE_TRANSFERS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC NULLS LAST,
                        quantity DESC NULLS LAST, status DESC NULLS LAST,
                        transfer_order_id DESC NULLS LAST, product_id DESC NULLS LAST,
                        destination_branch_id DESC NULLS LAST, eta DESC NULLS LAST,
                        source_branch_id DESC NULLS LAST) AS rn FROM transfer_lines) t
  WHERE rn = 1 AND status = 'shipped' AND eta < CAST({as_of} AS TIMESTAMP))
SELECT s.code AS source_branch_code, d.code AS destination_branch_code,
       CAST(COUNT(DISTINCT l.transfer_order_id) AS BIGINT) AS transfers, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(l.quantity) AS DOUBLE) AS quantity, MIN(l.eta) AS earliest_eta,
       CAST({as_of} - CAST(MIN(l.eta) AS DATE) AS INTEGER) AS days_overdue
FROM latest l
LEFT JOIN erp_branches s ON s.system = 'A' AND s.id = l.source_branch_id
LEFT JOIN erp_branches d ON d.system = 'A' AND d.id = l.destination_branch_id
GROUP BY 1, 2"""

NEGATIVE_STOCK_SQL = f"""
SELECT product_code, branch_code, CAST(COUNT(*) AS BIGINT) AS negative_quants,
       CAST(SUM(quantity) AS DOUBLE) AS negative_quantity
FROM ({LOCATED_QUANTS_SQL}) lq
WHERE quantity < 0
GROUP BY product_code, branch_code"""

STOCK_RECONCILIATION_SQL = f"""
WITH s AS ({STOCK_ON_HAND_MERGED_SQL}),
q AS (SELECT product_code, branch_code, CAST(SUM(quantity) AS DOUBLE) AS quant_quantity
      FROM ({LOCATED_QUANTS_SQL}) lq WHERE usage = 'internal' GROUP BY 1, 2)
SELECT COALESCE(s.product_code, q.product_code) AS product_code, COALESCE(s.branch_code, q.branch_code) AS branch_code,
       s.physical_stock AS snapshot_physical, q.quant_quantity,
       COALESCE(s.physical_stock, 0) - COALESCE(q.quant_quantity, 0) AS difference
FROM s FULL OUTER JOIN q
  ON s.product_code IS NOT DISTINCT FROM q.product_code AND s.branch_code IS NOT DISTINCT FROM q.branch_code"""

SOURCE_VALIDATION_SQL = """
SELECT 'invoices' AS table_name, 'null_product_code' AS rule,
       CAST(COUNT(*) FILTER (WHERE product_code IS NULL) AS BIGINT) AS violations FROM invoices
UNION ALL SELECT 'invoices', 'null_branch_code', COUNT(*) FILTER (WHERE branch_code IS NULL) FROM invoices
UNION ALL SELECT 'invoices', 'null_invoice_date', COUNT(*) FILTER (WHERE invoice_date IS NULL) FROM invoices
UNION ALL SELECT 'invoices', 'repeated_row', (SELECT COUNT(*) FROM invoices) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoices))
UNION ALL SELECT 'stock_snapshots', 'null_branch', COUNT(*) FILTER (WHERE branch IS NULL) FROM stock_snapshots
UNION ALL SELECT 'stock_snapshots', 'negative_available', COUNT(*) FILTER (WHERE available_spot < 0) FROM stock_snapshots
UNION ALL SELECT 'stock_snapshots', 'repeated_row',
  (SELECT COUNT(*) FROM stock_snapshots) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stock_snapshots))
UNION ALL SELECT 'stock_quants', 'unknown_product', COUNT(*) FROM stock_quants q
  WHERE NOT EXISTS (SELECT 1 FROM erp_products p WHERE p.system = 'A' AND p.id = q.product_id)
UNION ALL SELECT 'stock_quants', 'unknown_location', COUNT(*) FROM stock_quants q
  WHERE NOT EXISTS (SELECT 1 FROM erp_locations l WHERE l.system = 'A' AND l.id = q.location_id)
UNION ALL SELECT 'stock_moves', 'unknown_location', COUNT(*) FROM stock_moves m
  WHERE NOT EXISTS (SELECT 1 FROM erp_locations l WHERE l.system = 'B' AND l.id = m.location_id)
     OR NOT EXISTS (SELECT 1 FROM erp_locations l WHERE l.system = 'B' AND l.id = m.location_dest_id)
UNION ALL SELECT 'open_po', 'repeated_key',
  (SELECT COUNT(*) FROM open_po) - (SELECT COUNT(*) FROM (SELECT DISTINCT product_code, branch_code FROM open_po))
UNION ALL SELECT 'product_master', 'repeated_code',
  (SELECT COUNT(*) FROM product_master) - (SELECT COUNT(DISTINCT default_code) FROM product_master)
UNION ALL SELECT 'product_master', 'null_category', COUNT(*) FILTER (WHERE product_category IS NULL) FROM product_master"""

DUPLICATE_PRODUCT_CODES_SQL = """
SELECT system, default_code, CAST(COUNT(DISTINCT id) AS BIGINT) AS ids, MIN(id) AS min_id, MAX(id) AS max_id
FROM erp_products
WHERE default_code IS NOT NULL
GROUP BY system, default_code
HAVING COUNT(DISTINCT id) > 1"""


def _orphan_sql(table: str, column: str, lookup: str, system: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(COUNT(*) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT {column}) AS BIGINT) AS orphan_ids
FROM {table} t
WHERE {column} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {lookup} x WHERE x.system = '{system}' AND x.id = t.{column})"""


ORPHAN_REFERENCES_SQL = "\nUNION ALL".join(
    _orphan_sql(*c)
    for c in (
        ("stock_quants", "product_id", "erp_products", "A"),
        ("purchase_lines", "product_id", "erp_products", "A"),
        ("transfer_lines", "product_id", "erp_products", "A"),
        ("stock_quants", "location_id", "erp_locations", "A"),
        ("purchase_lines", "branch_id", "erp_branches", "A"),
        ("transfer_lines", "destination_branch_id", "erp_branches", "A"),
        ("stock_moves", "product_id", "erp_products", "B"),
        ("stock_moves", "location_id", "erp_locations", "B"),
        ("stock_moves", "location_dest_id", "erp_locations", "B"),
    )
)

CODE_NORMALIZATION_COLLISIONS_SQL = """
WITH codes AS (
  SELECT product_code AS code FROM invoices WHERE product_code IS NOT NULL
  UNION ALL SELECT product FROM stock_snapshots WHERE product IS NOT NULL
  UNION ALL SELECT product_code FROM open_po WHERE product_code IS NOT NULL
  UNION ALL SELECT default_code FROM product_master WHERE default_code IS NOT NULL),
forms AS (SELECT code, COUNT(*) AS n FROM codes GROUP BY code)
SELECT upper(trim(code)) AS normalized_code, list_sort(list(code)) AS variants, CAST(SUM(n) AS BIGINT) AS row_count
FROM forms
GROUP BY 1
HAVING COUNT(*) >= 2"""

PURCHASE_FILL_RATE_SQL = """
SELECT branch_code, orders, lines, ordered_quantity, received_quantity,
       CASE WHEN ordered_quantity <> 0 THEN received_quantity / ordered_quantity END AS fill_rate
FROM (SELECT b.code AS branch_code, CAST(COUNT(DISTINCT l.order_name) AS BIGINT) AS orders,
             CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(l.product_qty) AS DOUBLE) AS ordered_quantity,
             CAST(SUM(COALESCE(l.qty_received, 0)) AS DOUBLE) AS received_quantity
      FROM purchase_lines l
      LEFT JOIN erp_branches b ON b.system = 'A' AND b.id = l.branch_id
      WHERE l.order_state IN ('purchase', 'done')
      GROUP BY 1) t"""

PURCHASE_PRICE_CHANGE_SQL = """
WITH lines AS (
  SELECT p.default_code AS product_code, l.id, l.date_order, l.price_unit, COALESCE(l.product_qty, 0) AS qty,
         l.date_order >= CAST({as_of} - 365 AS TIMESTAMP) AS inside
  FROM purchase_lines l JOIN erp_products p ON p.system = 'A' AND p.id = l.product_id
  WHERE l.order_state IN ('purchase', 'done') AND l.date_order IS NOT NULL AND l.price_unit IS NOT NULL
    AND p.default_code IS NOT NULL AND l.date_order < CAST({as_of} AS TIMESTAMP)),
latest AS (
  SELECT product_code, price_unit, date_order FROM (
    SELECT product_code, price_unit, date_order,
           row_number() OVER (PARTITION BY product_code ORDER BY date_order DESC, id DESC) AS rn
    FROM lines) t WHERE rn = 1),
window_sums AS (
  SELECT product_code, CAST(COUNT(*) FILTER (WHERE inside) AS BIGINT) AS window_lines,
         SUM(CASE WHEN inside THEN qty END) AS quantity,
         ROUND(SUM(CASE WHEN inside THEN qty * price_unit END), 4) AS spend
  FROM lines GROUP BY product_code),
joined AS (
  SELECT w.product_code, CAST(l.price_unit AS DOUBLE) AS latest_price, l.date_order AS latest_order_date,
         w.window_lines,
         CASE WHEN w.quantity > 0 THEN CAST(w.spend AS DOUBLE) / CAST(w.quantity AS DOUBLE) END AS average_price
  FROM window_sums w JOIN latest l ON l.product_code = w.product_code)
SELECT *, CASE WHEN average_price <> 0 THEN latest_price / average_price - 1.0 END AS price_change FROM joined"""

PURCHASE_ORDER_INTERVAL_SQL = """
WITH days AS (
  SELECT DISTINCT p.default_code AS product_code, b.code AS branch_code, CAST(l.date_order AS DATE) AS order_date
  FROM purchase_lines l
  JOIN erp_products p ON p.system = 'A' AND p.id = l.product_id
  JOIN erp_branches b ON b.system = 'A' AND b.id = l.branch_id
  WHERE l.order_state IN ('purchase', 'done') AND l.date_order < CAST({as_of} AS TIMESTAMP)
    AND p.default_code IS NOT NULL AND b.code IS NOT NULL),
gaps AS (
  SELECT *, order_date - lag(order_date) OVER (PARTITION BY product_code, branch_code ORDER BY order_date) AS gap
  FROM days),
agg AS (
  SELECT product_code, branch_code, CAST(COUNT(*) AS BIGINT) AS order_days,
         MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
         CAST(MAX(gap) AS INTEGER) AS longest_interval_days
  FROM gaps GROUP BY 1, 2),
rated AS (
  SELECT product_code, branch_code, order_days, first_order_date, last_order_date,
         CASE WHEN order_days > 1
              THEN CAST(last_order_date - first_order_date AS DOUBLE) / CAST(order_days - 1 AS DOUBLE) END
           AS mean_interval_days,
         longest_interval_days,
         CAST({as_of} - last_order_date AS INTEGER) AS days_since_last_order
  FROM agg)
SELECT *, CASE WHEN mean_interval_days IS NOT NULL THEN days_since_last_order > 1.5 * mean_interval_days END AS overdue
FROM rated"""

OPEN_PURCHASE_AGING_SQL = """
WITH lines AS (
  SELECT b.code AS branch_code, l.date_order, l.product_qty - COALESCE(l.qty_received, 0) AS open_qty,
         CAST({as_of} - CAST(l.date_order AS DATE) AS INTEGER) AS age
  FROM purchase_lines l LEFT JOIN erp_branches b ON b.system = 'A' AND b.id = l.branch_id
  WHERE l.order_state = 'purchase' AND l.date_order < CAST({as_of} AS TIMESTAMP)
    AND l.product_qty - COALESCE(l.qty_received, 0) > 0)
SELECT branch_code, CAST(COUNT(*) AS BIGINT) AS open_lines, CAST(SUM(open_qty) AS DOUBLE) AS open_quantity,
       COALESCE(CAST(SUM(CASE WHEN age BETWEEN 0 AND 30 THEN open_qty END) AS DOUBLE), 0) AS open_0_30,
       COALESCE(CAST(SUM(CASE WHEN age BETWEEN 31 AND 60 THEN open_qty END) AS DOUBLE), 0) AS open_31_60,
       COALESCE(CAST(SUM(CASE WHEN age BETWEEN 61 AND 90 THEN open_qty END) AS DOUBLE), 0) AS open_61_90,
       COALESCE(CAST(SUM(CASE WHEN age > 90 THEN open_qty END) AS DOUBLE), 0) AS open_over_90,
       MIN(date_order) AS oldest_order_date
FROM lines
GROUP BY 1"""
