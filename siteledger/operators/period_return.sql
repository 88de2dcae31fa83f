-- Period returns over 2025: rate series from their newest loads, stocks from their newest bars.
WITH v AS (
  SELECT series_id, day, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, day ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM econ_series WHERE series_id IN ('12', '11')) WHERE rn = 1 AND value IS NOT NULL
    AND day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
rates AS (
  SELECT series_id AS name, 'RATE' AS kind, CAST(count(*) AS INTEGER) AS n_days, sum(CAST(value AS DOUBLE)) AS total,
         CAST(NULL AS DOUBLE) AS first_price, CAST(NULL AS DOUBLE) AS last_price,
         exp(sum(ln(1 + CAST(value AS DOUBLE) / 100))) AS factor
  FROM v GROUP BY series_id),
bars AS (
  SELECT symbol, day, arg_max(close, (fetched_at, close)) AS close
  FROM market_quotes WHERE kind = 'BAR' AND close IS NOT NULL AND day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  GROUP BY symbol, day),
prices AS (
  SELECT symbol AS name, 'PRICE' AS kind, CAST(count(*) AS INTEGER) AS n_days, CAST(NULL AS DOUBLE) AS total,
         arg_min(close, day) AS first_price, arg_max(close, day) AS last_price,
         CASE WHEN count(*) > 1 THEN arg_max(close, day) / arg_min(close, day) ELSE 1.0 END AS factor
  FROM bars GROUP BY symbol)
SELECT * FROM rates UNION ALL SELECT * FROM prices
