-- Clean dollar quotes: complete quotes, millisecond time half up, prices to 5 places half up.
SELECT make_timestamp(CAST((epoch_us(quoted_at) + 500) // 1000 * 1000 AS BIGINT)) AS quoted_at,
       max(CAST(round(CAST(CAST(bid AS VARCHAR) AS DECIMAL(38,12)), 5) AS DECIMAL(18,5))) AS bid,
       max(CAST(round(CAST(CAST(ask AS VARCHAR) AS DECIMAL(38,12)), 5) AS DECIMAL(18,5))) AS ask
FROM market_quotes
WHERE kind = 'QUOTE' AND symbol = 'USDBRL' AND quoted_at IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL
GROUP BY 1
