-- Column type inference over the workbook rows: counts of plain numbers and ISO timestamps per column.
WITH c AS (
  SELECT 'entry_date' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(entry_date AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'quota' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(quota AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'site_code' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(site_code AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'face' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(face AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'city' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(city AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'origin' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(origin AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'document_type' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(document_type AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'contract_no' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(contract_no AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'proposal_no' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(proposal_no AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'company' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(company AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'tax_id' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(tax_id AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'brand' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(brand AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'seller' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(seller AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'signed_date' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(signed_date AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'start_date' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(start_date AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'end_date' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(end_date AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'gross_monthly' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(gross_monthly AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'net_monthly' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(net_monthly AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'net_total' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(net_total AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'commission_pct' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(commission_pct AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'status' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(status AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'cancel_date' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(cancel_date AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'notes' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(notes AS VARCHAR)), '') AS v FROM contract_rows)
  UNION ALL
  SELECT 'notes_2' AS column_name, count(v) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND try_strptime(v, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL) AS n_timestamp
  FROM (SELECT nullif(trim(CAST(notes_2 AS VARCHAR)), '') AS v FROM contract_rows))
SELECT column_name,
       CASE WHEN n_values = 0 THEN 'text' WHEN n_numeric = n_values THEN 'numeric'
            WHEN n_timestamp = n_values THEN 'timestamp' ELSE 'text' END AS inferred,
       n_values, n_numeric, n_timestamp
FROM c
