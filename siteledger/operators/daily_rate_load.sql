-- The two daily rates side by side, each annualised over 252 business days.
WITH v AS (
  SELECT series_id, day, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, day ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM econ_series WHERE series_id IN ('12', '11')) WHERE rn = 1 AND value IS NOT NULL),
d AS (SELECT day, max(value) FILTER (WHERE series_id = '12') AS rate_a, max(value) FILTER (WHERE series_id = '11') AS rate_b
      FROM v GROUP BY day)
SELECT day, rate_a, rate_b,
       CAST(round(CAST((pow(1 + CAST(rate_a AS DOUBLE) / 100, 252) - 1) * 100 AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS annual_a,
       CAST(round(CAST((pow(1 + CAST(rate_b AS DOUBLE) / 100, 252) - 1) * 100 AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS annual_b
FROM d
