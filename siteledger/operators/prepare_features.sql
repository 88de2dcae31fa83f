-- Model-ready rows: distinct labelled company-months with calendar parts, days since the last
-- purchase and missing categories filled.
SELECT company_id, month, year(month) AS year, month(month) AS month_num, quarter(month) AS quarter,
       CAST(snapshot_date - last_purchase AS INTEGER) AS days_since_purchase,
       contracts_12m, revenue_12m, revenue_3m, avg_ticket, sites_12m, months_as_customer,
       coalesce(segment, 'MISSING') AS segment, coalesce(state, 'MISSING') AS state,
       coalesce(company_size, 'MISSING') AS company_size, coalesce(channel, 'MISSING') AS channel, CAST(label AS INTEGER) AS label
FROM (SELECT DISTINCT * FROM customer_months WHERE label IS NOT NULL AND month IS NOT NULL)
