-- Dollar stocks in reais by brute force: the day's last clean quote, carried forward by looking
-- up the latest quote day on or before each bar day; start on the first day every symbol has a
-- bar and a rate exists.
WITH q AS (
  SELECT make_timestamp(CAST((epoch_us(quoted_at) + 500) // 1000 * 1000 AS BIGINT)) AS ts,
         max(CAST(round(CAST(CAST(bid AS VARCHAR) AS DECIMAL(38,12)), 5) AS DECIMAL(18,5))) AS bid
  FROM market_quotes
  WHERE kind = 'QUOTE' AND symbol = 'USDBRL' AND quoted_at IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL
  GROUP BY 1),
daily AS (SELECT CAST(ts AS DATE) AS day, CAST(arg_max(bid, ts) AS DOUBLE) AS rate FROM q GROUP BY 1),
bars AS (
  SELECT symbol, day, arg_max(close, (fetched_at, close)) AS close
  FROM market_quotes WHERE kind = 'BAR' AND close IS NOT NULL AND segment = 'OOH_GLOBAL' AND currency = 'USD'
  GROUP BY symbol, day),
withfx AS (SELECT b.*, (SELECT rate FROM daily d WHERE d.day <= b.day ORDER BY d.day DESC LIMIT 1) AS fx FROM bars b),
start AS (
  SELECT min(day) AS d FROM (
    SELECT day FROM withfx WHERE fx IS NOT NULL GROUP BY day
    HAVING count(DISTINCT symbol) = (SELECT count(DISTINCT symbol) FROM bars))),
kept AS (SELECT symbol, day, close AS close_usd, fx, close * fx AS close_brl FROM withfx, start WHERE day >= start.d)
SELECT symbol, day, close_usd, fx, close_brl,
       100 * (close_usd / lag(close_usd) OVER w - 1) AS pct_usd,
       100 * (close_brl / lag(close_brl) OVER w - 1) AS pct_brl
FROM kept WINDOW w AS (PARTITION BY symbol ORDER BY day)
