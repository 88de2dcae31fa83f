-- Newest load per series and day, ranking loads by load time then value (nulls last).
SELECT series_id, day, value, loaded_at, n_loads FROM (
  SELECT series_id, day, value, loaded_at,
         count(*) OVER (PARTITION BY series_id, day) AS n_loads,
         row_number() OVER (PARTITION BY series_id, day ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
  FROM econ_series) WHERE rn = 1
