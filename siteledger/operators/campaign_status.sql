-- Campaign status as of 2026-10-01, first matching rule.
SELECT item_id,
       CASE WHEN end_date IS NOT NULL AND end_date < DATE '2026-10-01' THEN 'CAMPANHA VENCIDA'
            WHEN upper(trim(status)) = 'C' THEN 'CANCELADA'
            WHEN end_date IS NULL THEN 'SEM DATA TERMINO'
            WHEN start_date > DATE '2026-10-01' THEN 'CAMPANHA FUTURA'
            WHEN end_date - DATE '2026-10-01' BETWEEN 0 AND 45 THEN 'CAMPANHA VENCENDO'
            ELSE 'CAMPANHA ATIVA' END AS status,
       CAST(end_date - DATE '2026-10-01' AS INTEGER) AS days_remaining
FROM contract_items
