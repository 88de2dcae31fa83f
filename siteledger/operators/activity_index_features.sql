-- Activity-index features: percent change against the row k back and moving means of rows.
WITH v AS (
  SELECT series_id, day, value, CAST(value AS DOUBLE) AS x FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, day ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM econ_series WHERE series_id IN ('24364', '24363')) WHERE rn = 1 AND value IS NOT NULL)
SELECT series_id, day AS month, value,
       100 * (x / nullif(lag(x, 1) OVER w, 0) - 1) AS pct_1,
       100 * (x / nullif(lag(x, 3) OVER w, 0) - 1) AS pct_3,
       100 * (x / nullif(lag(x, 6) OVER w, 0) - 1) AS pct_6,
       100 * (x / nullif(lag(x, 12) OVER w, 0) - 1) AS pct_12,
       CASE WHEN count(*) OVER w3 = 3 THEN avg(x) OVER w3 END AS mean_3,
       CASE WHEN count(*) OVER w6 = 6 THEN avg(x) OVER w6 END AS mean_6,
       CASE WHEN count(*) OVER w12 = 12 THEN avg(x) OVER w12 END AS mean_12
FROM v
WINDOW w AS (PARTITION BY series_id ORDER BY day),
       w3 AS (PARTITION BY series_id ORDER BY day ROWS 2 PRECEDING),
       w6 AS (PARTITION BY series_id ORDER BY day ROWS 5 PRECEDING),
       w12 AS (PARTITION BY series_id ORDER BY day ROWS 11 PRECEDING)
