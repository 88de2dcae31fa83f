-- Renewal diagnostics as of 2026-10-01, counted per in-scope occupation with EXISTS tests.
WITH s AS (
  SELECT b.*, upper(trim(b.face)) AS fk FROM bookings b
  WHERE upper(trim(origin)) = 'CONTRATO' AND upper(trim(status)) = 'ATIVA' AND end_date >= DATE '2026-10-01'),
f AS (
  SELECT s.*,
         end_date >= CAST(start_date + INTERVAL 6 MONTH AS DATE) - 1 AS is_long,
         origin_item_id IS NULL OR NOT EXISTS (SELECT 1 FROM contract_items i WHERE i.item_id = s.origin_item_id) AS no_contract,
         NOT EXISTS (SELECT 1 FROM panels p WHERE p.site_id = s.site_id) AS no_panel,
         NOT EXISTS (SELECT 1 FROM panels p, unnest(p.faces) u(x) WHERE p.site_id = s.site_id AND upper(trim(u.x)) = s.fk) AS no_face,
         EXISTS (SELECT 1 FROM bookings h WHERE h.hold_type = 2 AND upper(trim(h.status)) = 'ATIVA' AND h.origin_booking_id = s.booking_id) AS held
  FROM s)
SELECT metric, n FROM (
  SELECT 'in_scope' AS metric, count(*) AS n FROM f
  UNION ALL SELECT 'long', count(*) FILTER (WHERE is_long) FROM f
  UNION ALL SELECT 'no_contract', count(*) FILTER (WHERE no_contract) FROM f
  UNION ALL SELECT 'no_panel', count(*) FILTER (WHERE no_panel) FROM f
  UNION ALL SELECT 'no_face', count(*) FILTER (WHERE no_face) FROM f
  UNION ALL SELECT 'held', count(*) FILTER (WHERE held) FROM f
  UNION ALL SELECT 'ready', count(*) FILTER (WHERE is_long AND NOT no_contract AND NOT no_panel AND NOT no_face AND NOT held) FROM f)
