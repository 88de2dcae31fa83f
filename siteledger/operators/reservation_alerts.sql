-- Hold alerts as of 2026-12-01 10:00: cancellations in the last 24 hours and ordinary holds aged 24 to 48 hours.
WITH h AS (SELECT * FROM bookings WHERE upper(trim(origin)) = 'RESERVA'),
a AS (
  SELECT 'CANCEL_MANUAL' AS alert_type, booking_id, cancelled_by AS recipient, cancelled_at AS event_time FROM h
  WHERE cancelled_at > TIMESTAMP '2026-11-30 10:00:00' AND cancelled_at <= TIMESTAMP '2026-12-01 10:00:00' AND cancelled_by IS NOT NULL
  UNION ALL
  SELECT 'CANCEL_AUTO', booking_id, created_by, cancelled_at FROM h
  WHERE cancelled_at > TIMESTAMP '2026-11-30 10:00:00' AND cancelled_at <= TIMESTAMP '2026-12-01 10:00:00' AND cancelled_by IS NULL
    AND upper(trim(status)) IN ('CANCELADA', 'EXPIRADA')
  UNION ALL
  SELECT 'WARNING', booking_id, created_by, created_at + INTERVAL 24 HOUR FROM h
  WHERE upper(trim(status)) = 'ATIVA' AND hold_type = 1
    AND TIMESTAMP '2026-12-01 10:00:00' - created_at >= INTERVAL 24 HOUR AND TIMESTAMP '2026-12-01 10:00:00' - created_at < INTERVAL 48 HOUR)
SELECT DISTINCT alert_type, booking_id, recipient, event_time FROM a WHERE recipient IS NOT NULL
