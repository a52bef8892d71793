"""DuckDB statements for the planning jobs; ``{as_of}`` is filled in by
``report_sql.with_as_of``."""

from shelfwise.plans.analysis_sql import PURCHASE_RECEIPT_LEAD_TIME_SQL
from shelfwise.plans.publish import INVOICE_LINE_UPSERT_SQL
from shelfwise.plans.report_sql import IN_TRANSIT_STOCK_SQL, STOCK_ON_HAND_MERGED_SQL

DAILY_POSITIONS_SQL = """
SELECT snapshot_date, product AS product_code, branch AS branch_code,
       CAST(SUM(available_spot) AS DOUBLE) AS sales_stock, CAST(SUM(physical) AS DOUBLE) AS physical_stock
FROM (SELECT *, MAX(captured_at) OVER (PARTITION BY snapshot_date, site_kind) AS last_copy FROM stock_history) h
WHERE captured_at = last_copy
GROUP BY ALL"""

STOCK_SNAPSHOT_HISTORY_SQL = f"""
WITH p AS ({DAILY_POSITIONS_SQL}),
d AS (SELECT product_code, branch_code, invoice_date, SUM(quantity_invoiced) AS q FROM invoices GROUP BY ALL),
j AS (
  SELECT p.snapshot_date, p.product_code, p.branch_code, p.sales_stock, p.physical_stock,
         CAST(COALESCE(SUM(CASE WHEN d.invoice_date >= p.snapshot_date - 60 THEN d.q END), 0) AS DOUBLE) / 60 AS rate,
         MAX(d.invoice_date) AS last_sale_date
  FROM p LEFT JOIN d ON d.product_code = p.product_code AND d.branch_code = p.branch_code
                    AND d.invoice_date < p.snapshot_date
  GROUP BY ALL)
SELECT snapshot_date, product_code, branch_code, sales_stock, physical_stock, rate AS avg_day_60,
       physical_stock / NULLIF(rate, 0) AS day_of_inventory, sales_stock / NULLIF(rate, 0) AS day_of_supply,
       last_sale_date,
       COALESCE(physical_stock > 0 AND (last_sale_date IS NULL OR last_sale_date < snapshot_date - 180), false) AS is_dead
FROM j"""

STOCKOUT_LOST_SALES_SQL = f"""
WITH p AS (SELECT * FROM ({DAILY_POSITIONS_SQL}) x WHERE branch_code IS NOT NULL AND sales_stock IS NOT NULL),
sold AS (
  SELECT p.product_code, p.branch_code, CAST(SUM(i.quantity_invoiced) AS DOUBLE) AS q
  FROM p JOIN invoices i ON i.product_code = p.product_code AND i.branch_code = p.branch_code
                        AND i.invoice_date = p.snapshot_date
  WHERE p.sales_stock > 0 GROUP BY ALL),
c AS (SELECT product_code, branch_code, COUNT(*) AS seen, COUNT(*) FILTER (WHERE sales_stock <= 0) AS out_days
      FROM p GROUP BY ALL),
r AS (SELECT c.*, COALESCE(q, 0) / NULLIF(seen - out_days, 0) AS rate FROM c LEFT JOIN sold USING (product_code, branch_code))
SELECT product_code, branch_code, CAST(seen AS BIGINT) AS days_seen, CAST(out_days AS BIGINT) AS days_out,
       (seen - out_days) / CAST(seen AS DOUBLE) AS availability, rate AS daily_rate,
       CASE WHEN rate < 0 THEN 0 ELSE out_days * rate END AS lost_quantity
FROM r"""

REPLENISHMENT_PLAN_SQL = f"""
WITH days AS (SELECT CAST({{as_of}} - CAST(n AS INTEGER) AS DATE) AS day FROM range(1, 91) t(n)),
sold AS (SELECT product_code, branch_code, invoice_date, CAST(SUM(quantity_invoiced) AS DOUBLE) AS q
         FROM invoices WHERE product_code IS NOT NULL AND branch_code IS NOT NULL GROUP BY ALL),
demand AS (
  SELECT k.product_code, k.branch_code, AVG(COALESCE(q, 0)) AS daily_demand, VAR_POP(COALESCE(q, 0)) AS variance
  FROM (SELECT DISTINCT product_code, branch_code FROM sold) k CROSS JOIN days
  LEFT JOIN sold s ON s.product_code = k.product_code AND s.branch_code = k.branch_code AND s.invoice_date = day
  GROUP BY ALL HAVING AVG(COALESCE(q, 0)) > 1e-9),
took AS (SELECT order_name, GREATEST(lead_time_days, 0) AS days FROM ({PURCHASE_RECEIPT_LEAD_TIME_SQL}) x
         WHERE lead_time_days IS NOT NULL),
lead AS (
  SELECT branch_code, AVG(days) AS mean, VAR_POP(days) AS variance
  FROM (SELECT DISTINCT b.code AS branch_code, l.order_name FROM purchase_lines l
        JOIN erp_branches b ON b.system = 'A' AND b.id = l.branch_id WHERE b.code IS NOT NULL) x
  JOIN took USING (order_name) GROUP BY 1),
usual AS (SELECT COALESCE(AVG(days), 0) AS mean, COALESCE(VAR_POP(days), 0) AS variance FROM took),
levels AS (
  SELECT d.product_code, d.branch_code, daily_demand, COALESCE(l.mean, u.mean) AS lead_time_days,
         1.645 * SQRT(COALESCE(l.mean, u.mean) * d.variance
                      + daily_demand * daily_demand * COALESCE(l.variance, u.variance)) AS safety_stock
  FROM demand d CROSS JOIN usual u LEFT JOIN lead l USING (branch_code)),
available AS (
  SELECT product_code, branch_code, SUM(q) AS available FROM (
    SELECT product_code, branch_code, sales_stock AS q FROM ({STOCK_ON_HAND_MERGED_SQL}) a
    UNION ALL SELECT product_code, branch_code, transit_quantity FROM ({IN_TRANSIT_STOCK_SQL}) b
    UNION ALL SELECT product_code, branch_code, CAST(purchase_quantity_po AS DOUBLE) FROM open_po) x GROUP BY ALL)
SELECT product_code, branch_code, daily_demand, lead_time_days, safety_stock,
       daily_demand * lead_time_days + safety_stock AS reorder_point, COALESCE(available, 0) AS available,
       GREATEST(0, daily_demand * lead_time_days + safety_stock - COALESCE(available, 0)) AS order_quantity
FROM levels LEFT JOIN available USING (product_code, branch_code)"""

TRANSFER_LEAD_TIME_SQL = """
WITH o AS (
  SELECT transfer_order_id,
         epoch_us(MIN(changed_at) FILTER (WHERE status = 'received'))
           - epoch_us(MIN(changed_at) FILTER (WHERE status = 'approved')) AS took
  FROM transfer_status_log GROUP BY 1),
l AS (SELECT transfer_order_id, MAX(source_branch_id) AS s, MAX(destination_branch_id) AS d FROM transfer_lines GROUP BY 1)
SELECT s.code AS source_branch, d.code AS destination_branch, COUNT(*) AS transfers,
       AVG(took) / 86400e6 AS mean_days, MEDIAN(took) / 86400e6 AS median_days, MAX(took) / 86400e6 AS max_days
FROM o LEFT JOIN l USING (transfer_order_id)
LEFT JOIN erp_branches s ON s.system = 'A' AND s.id = l.s
LEFT JOIN erp_branches d ON d.system = 'A' AND d.id = l.d
WHERE took IS NOT NULL
GROUP BY 1, 2"""

SOURCE_FRESHNESS_SQL = """
WITH dated AS (
  SELECT 'invoices' AS table_name, source_system AS feed, invoice_date AS day FROM invoices
  UNION ALL SELECT 'stock_snapshots', 'all', CAST(refreshed_at AS DATE) FROM stock_snapshots
  UNION ALL SELECT 'purchase_lines', 'all', CAST(date_order AS DATE) FROM purchase_lines
  UNION ALL SELECT 'pickings', 'all', CAST(date_done AS DATE) FROM pickings
  UNION ALL SELECT 'transfer_lines', 'all', CAST(write_date AS DATE) FROM transfer_lines
  UNION ALL SELECT 'stock_moves', 'all', CAST(date AS DATE) FROM stock_moves),
feeds AS (
  SELECT * FROM (VALUES ('invoices', 'legacy'), ('invoices', 'erp_a'), ('invoices', 'erp_b'), ('stock_snapshots', 'all'),
                        ('purchase_lines', 'all'), ('pickings', 'all'), ('transfer_lines', 'all'),
                        ('stock_moves', 'all')) v(table_name, feed)
  UNION SELECT table_name, feed FROM dated),
c AS (
  SELECT f.table_name, f.feed, MAX(day) FILTER (WHERE day <= current_date) AS latest_date,
         COUNT(*) FILTER (WHERE day > current_date) AS future_rows,
         COUNT(*) FILTER (WHERE d.table_name IS NOT NULL AND day IS NULL) AS undated_rows
  FROM feeds f LEFT JOIN dated d ON d.table_name = f.table_name AND d.feed = f.feed GROUP BY 1, 2)
SELECT table_name, feed, latest_date, CAST(current_date - latest_date AS INTEGER) AS days_behind,
       COALESCE(current_date - latest_date > 2, true) AS is_stale, future_rows, undated_rows
FROM c"""

DELIVERY_INVOICE_GAP_SQL = f"""
WITH moves AS (
  SELECT product_id, location_id AS other, qty_done AS q, date FROM stock_moves
  WHERE state = 'done' AND location_dest_id = 9 AND location_id <> 9
  UNION ALL
  SELECT product_id, location_dest_id, -qty_done, NULL FROM stock_moves
  WHERE state = 'done' AND location_id = 9 AND location_dest_id <> 9),
rows AS (
  SELECT p.default_code AS product, b.code AS branch_code, m.q AS delivered, 0 AS invoiced, m.date FROM moves m
  LEFT JOIN erp_products p ON p.system = 'B' AND p.id = m.product_id
  LEFT JOIN erp_locations l ON l.system = 'B' AND l.id = m.other
  LEFT JOIN erp_branches b ON b.system = 'B' AND b.id = l.branch_id
  UNION ALL
  SELECT product_code, branch_code, 0, quantity_invoiced, NULL FROM ({INVOICE_LINE_UPSERT_SQL}) i
  WHERE source_system = 'erp_b')
SELECT upper(trim(product)) AS product_code, branch_code, CAST(SUM(delivered) AS DOUBLE) AS delivered,
       CAST(SUM(invoiced) AS DOUBLE) AS invoiced, CAST(SUM(delivered) - SUM(invoiced) AS DOUBLE) AS gap,
       MAX(date) AS last_delivery
FROM rows GROUP BY 1, 2"""

STOCK_SHRINKAGE_SQL = f"""
WITH p AS (SELECT * FROM ({DAILY_POSITIONS_SQL}) x
           WHERE product_code IS NOT NULL AND branch_code IS NOT NULL AND physical_stock IS NOT NULL),
spans AS (SELECT product_code, branch_code, MIN(snapshot_date) AS first_date, MAX(snapshot_date) AS last_date,
                 arg_min(physical_stock, snapshot_date) AS opening_stock,
                 arg_max(physical_stock, snapshot_date) AS closing_stock FROM p GROUP BY 1, 2),
lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC NULLS LAST,
            quantity DESC NULLS LAST, status DESC NULLS LAST, transfer_order_id DESC NULLS LAST,
            product_id DESC NULLS LAST, destination_branch_id DESC NULLS LAST, eta DESC NULLS LAST,
            source_branch_id DESC NULLS LAST) AS rn FROM transfer_lines) t WHERE rn = 1),
logged AS (SELECT transfer_order_id, status, CAST(MIN(changed_at) AS DATE) AS day FROM transfer_status_log GROUP BY 1, 2),
flows AS (
  SELECT 'sold' AS flow, product_code, branch_code, invoice_date AS day, quantity_invoiced AS q
  FROM ({INVOICE_LINE_UPSERT_SQL}) i
  UNION ALL
  SELECT 'purchased', a.default_code, b.code, CAST(r.first_receipt + INTERVAL 7 HOUR AS DATE), l.qty_received
  FROM purchase_lines l JOIN ({PURCHASE_RECEIPT_LEAD_TIME_SQL}) r USING (order_name)
  JOIN erp_products a ON a.system = 'A' AND a.id = l.product_id
  JOIN erp_branches b ON b.system = 'A' AND b.id = l.branch_id
  UNION ALL
  SELECT 'purchased', a.default_code, b.code, CAST(m.date AS DATE), m.qty_done FROM stock_moves m
  JOIN erp_products a ON a.system = 'B' AND a.id = m.product_id
  JOIN erp_locations o ON o.system = 'B' AND o.id = m.location_dest_id
  JOIN erp_branches b ON b.system = 'B' AND b.id = o.branch_id
  WHERE m.state = 'done' AND m.location_id = 8
  UNION ALL
  SELECT CASE g.status WHEN 'received' THEN 'in' ELSE 'out' END, a.default_code, b.code, g.day, l.quantity
  FROM lines l JOIN logged g ON g.transfer_order_id = l.transfer_order_id AND g.status IN ('received', 'shipped')
  JOIN erp_products a ON a.system = 'A' AND a.id = l.product_id
  JOIN erp_branches b ON b.system = 'A'
    AND b.id = CASE g.status WHEN 'received' THEN l.destination_branch_id ELSE l.source_branch_id END),
sums AS (
  SELECT s.product_code, s.branch_code, f.flow, SUM(f.q) AS q FROM spans s
  JOIN flows f ON f.product_code = s.product_code AND f.branch_code = s.branch_code
              AND f.day >= s.first_date AND f.day < s.last_date GROUP BY ALL),
wide AS (
  SELECT s.*, COALESCE(SUM(q) FILTER (WHERE flow = 'sold'), 0) AS sold,
         COALESCE(SUM(q) FILTER (WHERE flow = 'purchased'), 0) AS purchased,
         COALESCE(SUM(q) FILTER (WHERE flow = 'in'), 0) AS transferred_in,
         COALESCE(SUM(q) FILTER (WHERE flow = 'out'), 0) AS transferred_out
  FROM spans s LEFT JOIN sums USING (product_code, branch_code) GROUP BY ALL)
SELECT product_code, branch_code, first_date, last_date, opening_stock, closing_stock, CAST(sold AS DOUBLE) AS sold,
       CAST(purchased AS DOUBLE) AS purchased, CAST(transferred_in AS DOUBLE) AS transferred_in,
       CAST(transferred_out AS DOUBLE) AS transferred_out,
       closing_stock - opening_stock + CAST(sold - purchased - transferred_in + transferred_out AS DOUBLE) AS unexplained
FROM wide"""

BRANCH_ASSORTMENT_GAPS_SQL = f"""
WITH s AS (SELECT product_code, branch_code, CAST(SUM(quantity_invoiced) AS DOUBLE) AS q FROM invoices
           WHERE invoice_date BETWEEN {{as_of}} - 90 AND {{as_of}} - 1 AND product_code IS NOT NULL
             AND branch_code IS NOT NULL GROUP BY 1, 2 HAVING SUM(quantity_invoiced) > 0),
b AS (SELECT branch_code, SUM(q) AS total, COUNT(*) AS products FROM s GROUP BY 1),
common AS (SELECT x.branch_code AS b1, y.branch_code AS b2, COUNT(*) AS n FROM s x JOIN s y USING (product_code)
           WHERE x.branch_code <> y.branch_code GROUP BY 1, 2),
sim AS (SELECT b1, b2, n / CAST(x.products + y.products - n AS DOUBLE) AS w FROM common
        JOIN b x ON x.branch_code = b1 JOIN b y ON y.branch_code = b2),
weight AS (SELECT b1, SUM(w) AS total FROM sim GROUP BY 1),
e AS (SELECT b1 AS branch_code, s.product_code, round(ANY_VALUE(own.total) * SUM(w * s.q / o.total) / ANY_VALUE(weight.total), 6) AS e
      FROM sim JOIN s ON s.branch_code = b2 JOIN b o ON o.branch_code = b2 JOIN b own ON own.branch_code = b1
      JOIN weight USING (b1) GROUP BY 1, 2),
c AS (SELECT e.* FROM e ANTI JOIN s ON s.product_code = e.product_code AND s.branch_code = e.branch_code
      ANTI JOIN (SELECT * FROM ({STOCK_ON_HAND_MERGED_SQL}) h WHERE physical_stock > 0) h
        ON h.product_code = e.product_code AND h.branch_code = e.branch_code
      WHERE e > 0)
SELECT branch_code, CAST(rn AS INTEGER) AS rank, product_code, e AS expected_quantity,
       (SELECT COUNT(*) FROM s WHERE s.product_code = r.product_code) AS selling_branches
FROM (SELECT *, row_number() OVER (PARTITION BY branch_code ORDER BY e DESC, product_code) AS rn FROM c) r
WHERE rn <= 10"""
