-- Refresh bounds per series as of 2026-12-15.
WITH v AS (
  SELECT series_id, day FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, day ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM econ_series) WHERE rn = 1 AND value IS NOT NULL),
l AS (SELECT series_id, max(day) AS last_day, series_id IN ('433', '189', '24364', '24363', '21082', '21083') AS monthly
      FROM v GROUP BY series_id),
b AS (SELECT *,
             CASE WHEN monthly THEN CAST(last_day - INTERVAL 13 MONTH AS DATE) ELSE CAST(last_day + INTERVAL 1 DAY AS DATE) END AS rewrite_from,
             CASE WHEN monthly THEN DATE '2026-12-01' ELSE DATE '2026-12-14' END AS read_to FROM l)
SELECT series_id, last_day,
       CASE WHEN monthly THEN CAST(rewrite_from - INTERVAL 12 MONTH AS DATE) ELSE rewrite_from END AS read_from,
       rewrite_from, read_to,
       (CASE WHEN monthly THEN CAST(rewrite_from - INTERVAL 12 MONTH AS DATE) ELSE rewrite_from END) > read_to AS nothing_to_do
FROM b
