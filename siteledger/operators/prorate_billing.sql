-- Rental billing over 2025 by brute force: days of each item in each window month from a day grid.
WITH it AS (
  SELECT item_id, net_monthly, start_date, end_date FROM contract_items
  WHERE upper(trim(status)) = 'A' AND net_monthly IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND start_date <= end_date AND start_date <= DATE '2025-12-31' AND end_date >= DATE '2025-01-01'),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
used AS (
  SELECT it.item_id, any_value(it.net_monthly) AS net_monthly, CAST(date_trunc('month', d.day) AS DATE) AS month,
         count(*) AS days_used
  FROM it JOIN days d ON d.day BETWEEN it.start_date AND it.end_date
  GROUP BY it.item_id, date_trunc('month', d.day))
SELECT item_id, month, CAST(days_used AS INTEGER) AS days_used,
       -- exact half-up on integer cents: round(cents * days / dim) away from zero at halves
       CAST(sign(net_monthly) * ((abs(CAST(net_monthly * 100 AS BIGINT)) * days_used * 2 + dayofmonth(last_day(month)))
            // (2 * dayofmonth(last_day(month)))) AS DECIMAL(19,2)) / 100 AS amount
FROM used
