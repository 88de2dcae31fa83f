-- Cost allocation over 2025 by brute force: every item expanded into its days, each day's site
-- cost shared by positive value, with 1/n for non-positive items.
WITH mc AS (
  SELECT site_id, make_date(year, month, 1) AS period, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, year, month ORDER BY loaded_at DESC, cost_id DESC) AS rn
    FROM site_costs WHERE month IS NOT NULL AND category IS NULL) WHERE rn = 1),
it AS (
  SELECT site_id, item_id, start_date, end_date, net_total FROM contract_items
  WHERE upper(trim(status)) = 'A' AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
    AND start_date >= DATE '2025-01-01' AND end_date <= DATE '2025-12-31'),
days AS (
  SELECT it.*, CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM it),
per_day AS (
  SELECT site_id, day, count(*) AS n, sum(CASE WHEN net_total > 0 THEN net_total ELSE 0 END) AS pos
  FROM days GROUP BY site_id, day),
cost_day AS (
  SELECT p.site_id, p.day,
         coalesce((SELECT amount FROM mc WHERE mc.site_id = p.site_id AND mc.period <= date_trunc('month', p.day)
                   ORDER BY mc.period DESC LIMIT 1), 0) / dayofmonth(last_day(p.day)) AS dc
  FROM per_day p),
alloc AS (
  SELECT d.site_id, d.item_id, any_value(d.net_total) AS revenue,
         sum(CAST(c.dc AS DOUBLE) * CASE WHEN d.net_total > 0 THEN CAST(d.net_total AS DOUBLE) / CAST(p.pos AS DOUBLE)
                                         ELSE 1.0 / p.n END) AS raw_cost
  FROM days d JOIN per_day p USING (site_id, day) JOIN cost_day c USING (site_id, day)
  GROUP BY d.site_id, d.item_id),
items AS (
  SELECT site_id, item_id, CAST(revenue AS DECIMAL(19,2)) AS revenue, CAST(round(raw_cost, 2) AS DECIMAL(19,2)) AS cost
  FROM alloc),
both_rows AS (
  SELECT site_id, item_id, revenue, cost, revenue - cost AS profit FROM items
  UNION ALL
  SELECT site_id, NULL, sum(revenue), sum(cost), sum(revenue - cost) FROM items GROUP BY site_id)
SELECT site_id, item_id, revenue, cost, profit,
       CASE WHEN revenue > 0 THEN 100.0 * CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct
FROM both_rows
