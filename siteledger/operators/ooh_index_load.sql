-- Composite media index by brute force: block means of member returns, the daily rate scaled by
-- its median, weighted and chained from 100 over the union of block and rate days.
WITH bars AS (
  SELECT symbol, day, any_value(segment) AS segment, arg_max(close, (fetched_at, close)) AS close
  FROM market_quotes WHERE kind = 'BAR' AND close IS NOT NULL AND segment IN ('OOH_BASKET', 'CONSUMO', 'IMOBILIARIO', 'INDUSTRIAL')
  GROUP BY symbol, day),
r AS (SELECT segment, day, close / lag(close) OVER (PARTITION BY symbol ORDER BY day) - 1 AS ret FROM bars),
blocks AS (
  SELECT day, avg(ret) FILTER (WHERE segment = 'OOH_BASKET') AS basket, avg(ret) FILTER (WHERE segment = 'CONSUMO') AS consumer,
         avg(ret) FILTER (WHERE segment = 'IMOBILIARIO') AS property, avg(ret) FILTER (WHERE segment = 'INDUSTRIAL') AS industrial
  FROM r GROUP BY day),
v AS (
  SELECT day, CAST(value AS DOUBLE) AS x FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, day ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM econ_series WHERE series_id = '12') WHERE rn = 1),
rate AS (SELECT day, CASE WHEN (SELECT median(abs(x)) FROM v) > 0.01 THEN x / 100 ELSE x END AS rate FROM v),
d AS (
  SELECT coalesce(b.day, t.day) AS day, coalesce(basket, 0) AS basket, coalesce(consumer, 0) AS consumer,
         coalesce(property, 0) AS property, coalesce(industrial, 0) AS industrial, coalesce(rate, 0) AS rate
  FROM blocks b FULL OUTER JOIN rate t ON b.day = t.day),
c AS (SELECT *, 0.60 * basket + 0.15 * consumer + 0.10 * property + 0.10 * industrial - 0.05 * rate AS composite,
             row_number() OVER (ORDER BY day) AS rn FROM d)
SELECT day, basket, consumer, property, industrial, rate, composite,
       100 * exp(sum(CASE WHEN rn = 1 THEN 0 ELSE ln(1 + composite) END) OVER (ORDER BY day)) AS index_value
FROM c
