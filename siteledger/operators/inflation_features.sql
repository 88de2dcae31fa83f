-- Inflation features over rows of each series (not calendar months), products as exp(sum(ln)).
WITH v AS (
  SELECT series_id, day, value, CAST(value AS DOUBLE) AS x FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, day ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM econ_series WHERE series_id IN ('433', '189')) WHERE rn = 1 AND value IS NOT NULL),
f AS (SELECT *, 1 + x / 100 AS factor FROM v)
SELECT series_id, day AS month, value, factor,
       CASE WHEN count(*) OVER w3 = 3 THEN (exp(sum(ln(factor)) OVER w3) - 1) * 100 END AS acc_3,
       CASE WHEN count(*) OVER w6 = 6 THEN (exp(sum(ln(factor)) OVER w6) - 1) * 100 END AS acc_6,
       CASE WHEN count(*) OVER w12 = 12 THEN (exp(sum(ln(factor)) OVER w12) - 1) * 100 END AS acc_12,
       (exp(sum(ln(factor)) OVER (PARTITION BY series_id, year(day) ORDER BY day ROWS UNBOUNDED PRECEDING)) - 1) * 100 AS ytd,
       CASE WHEN count(*) OVER w3 = 3 THEN avg(x) OVER w3 END AS mean_3,
       CASE WHEN count(*) OVER w6 = 6 THEN avg(x) OVER w6 END AS mean_6,
       CASE WHEN count(*) OVER w12 = 12 THEN avg(x) OVER w12 END AS mean_12,
       CAST(date_trunc('month', day) + INTERVAL 2 MONTH AS DATE) AS usable_from
FROM f
WINDOW w3 AS (PARTITION BY series_id ORDER BY day ROWS 2 PRECEDING),
       w6 AS (PARTITION BY series_id ORDER BY day ROWS 5 PRECEDING),
       w12 AS (PARTITION BY series_id ORDER BY day ROWS 11 PRECEDING)
