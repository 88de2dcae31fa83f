-- Contract status codes as of 2026-10-01 from item activity.
SELECT contract_id, count(*) AS n_items,
       count(*) FILTER (WHERE upper(trim(status)) = 'A' AND start_date <= DATE '2026-10-01'
                        AND (coalesce(cancel_date, end_date) IS NULL OR coalesce(cancel_date, end_date) >= DATE '2026-10-01')) AS n_active,
       CASE WHEN count(*) FILTER (WHERE upper(trim(status)) = 'A' AND start_date <= DATE '2026-10-01'
                        AND (coalesce(cancel_date, end_date) IS NULL OR coalesce(cancel_date, end_date) >= DATE '2026-10-01')) > 0 THEN 7
            WHEN bool_and(coalesce(coalesce(cancel_date, end_date) < DATE '2026-10-01', false)) THEN 8
            ELSE 1 END AS status_code
FROM contract_items GROUP BY contract_id
