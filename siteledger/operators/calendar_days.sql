-- The calendar by brute force: bounds of weeks, halves and blocks are the least and greatest day of each.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-12-30', DATE '2028-01-15', INTERVAL 1 DAY) t(d)),
parts AS (
  SELECT day, date_trunc('week', day) AS week, date_trunc('month', day) AS mon, CASE WHEN dayofmonth(day) <= 15 THEN 1 ELSE 2 END AS half,
         CAST((row_number() OVER (ORDER BY day) + 13) // 14 AS INTEGER) AS biweek
  FROM days),
bounds AS (
  SELECT *, min(day) OVER (PARTITION BY week) AS week_start, max(day) OVER (PARTITION BY week) AS week_end,
         min(day) OVER (PARTITION BY mon, half) AS half_start, max(day) OVER (PARTITION BY mon, half) AS half_end,
         min(day) OVER (PARTITION BY biweek) AS biweek_start, max(day) OVER (PARTITION BY biweek) AS biweek_end
  FROM parts)
SELECT day, year(day) AS year, month(day) AS month, dayofmonth(day) AS day_of_month, CAST(strftime(day, '%Y%m') AS INTEGER) AS year_month,
       quarter(day) AS quarter, isodow(day) AS iso_weekday, isodow(day) IN (6, 7) AS weekend, weekofyear(day) AS iso_week, week_start, week_end,
       half, half_start, half_end, biweek, biweek_start, biweek_end,
       isodow(day) < 6 AND NOT EXISTS (SELECT 1 FROM holidays h WHERE h.day = bounds.day AND h.active AND h.is_holiday
         AND h.counts_as_workday IS NOT TRUE AND upper(trim(h.scope)) = 'NACIONAL') AS business_day
FROM bounds WHERE day BETWEEN DATE '2020-01-01' AND DATE '2027-12-31'
