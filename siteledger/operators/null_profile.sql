-- Null count and share of every column of the scoring panel, worst first (ties by name).
WITH c AS (
  SELECT 'company_id' AS column_name, count(*) FILTER (WHERE company_id IS NULL) AS n_null, count(*) AS n FROM customer_months
  UNION ALL
  SELECT 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS n_null, count(*) AS n FROM customer_months
  UNION ALL
  SELECT 'snapshot_date' AS column_name, count(*) FILTER (WHERE snapshot_date IS NULL) AS n_null, count(*) AS n FROM customer_months
  UNION ALL
  SELECT 'last_purchase' AS column_name, count(*) FILTER (WHERE last_purchase IS NULL) AS n_null, count(*) AS n FROM customer_months
  UNION ALL
  SELECT 'contracts_12m' AS column_name, count(*) FILTER (WHERE contracts_12m IS NULL) AS n_null, count(*) AS n FROM customer_months
  UNION ALL
  SELECT 'revenue_12m' AS column_name, count(*) FILTER (WHERE revenue_12m IS NULL) AS n_null, count(*) AS n FROM customer_months
  UNION ALL
  SELECT 'revenue_3m' AS column_name, count(*) FILTER (WHERE revenue_3m IS NULL) AS n_null, count(*) AS n FROM customer_months
  UNION ALL
  SELECT 'avg_ticket' AS column_name, count(*) FILTER (WHERE avg_ticket IS NULL) AS n_null, count(*) AS n FROM customer_months
  UNION ALL
  SELECT 'sites_12m' AS column_name, count(*) FILTER (WHERE sites_12m IS NULL) AS n_null, count(*) AS n FROM customer_months
  UNION ALL
  SELECT 'months_as_customer' AS column_name, count(*) FILTER (WHERE months_as_customer IS NULL) AS n_null, count(*) AS n FROM customer_months
  UNION ALL
  SELECT 'segment' AS column_name, count(*) FILTER (WHERE segment IS NULL) AS n_null, count(*) AS n FROM customer_months
  UNION ALL
  SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS n_null, count(*) AS n FROM customer_months
  UNION ALL
  SELECT 'company_size' AS column_name, count(*) FILTER (WHERE company_size IS NULL) AS n_null, count(*) AS n FROM customer_months
  UNION ALL
  SELECT 'channel' AS column_name, count(*) FILTER (WHERE channel IS NULL) AS n_null, count(*) AS n FROM customer_months
  UNION ALL
  SELECT 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS n_null, count(*) AS n FROM customer_months
  UNION ALL
  SELECT 'label' AS column_name, count(*) FILTER (WHERE label IS NULL) AS n_null, count(*) AS n FROM customer_months)
SELECT column_name, n_null, n_null / n AS share,
       CAST(row_number() OVER (ORDER BY n_null / n DESC, column_name) AS INTEGER) AS rank
FROM c
