-- Hold priority by brute force: a self-join of open holds on the same face.
WITH h AS (
  SELECT booking_id, site_id, upper(trim(face)) AS face, start_date, end_date, created_at FROM bookings
  WHERE upper(trim(origin)) = 'RESERVA' AND upper(trim(status)) = 'ATIVA' AND hold_type IS NOT NULL AND hold_type <> 0)
SELECT h.booking_id, CAST(1 + count(g.booking_id) AS INTEGER) AS priority
FROM h LEFT JOIN h g
  ON g.site_id = h.site_id AND g.face = h.face AND g.start_date <= h.end_date AND g.end_date >= h.start_date
 AND (g.created_at < h.created_at OR (g.created_at = h.created_at AND g.booking_id < h.booking_id))
GROUP BY h.booking_id
