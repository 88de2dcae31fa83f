-- Hold deadlines as of 2026-12-01 10:00 by brute force: for each hold, walk the following days
-- one by one and count business days of the hold's site (weekdays that are no applicable holiday).
WITH hol AS (
  SELECT DISTINCT day, upper(strip_accents(trim(scope))) AS scope, upper(strip_accents(trim(state))) AS st,
         upper(strip_accents(trim(city))) AS ct
  FROM holidays WHERE active AND is_holiday AND NOT coalesce(counts_as_workday, false)),
h AS (
  SELECT b.booking_id, b.hold_type, b.created_at, b.end_date, o.end_date AS origin_end,
         upper(strip_accents(trim(p.state))) AS st, upper(strip_accents(trim(p.city))) AS ct
  FROM bookings b LEFT JOIN bookings o ON o.booking_id = b.origin_booking_id LEFT JOIN panels p ON p.site_id = b.site_id
  WHERE upper(trim(b.origin)) = 'RESERVA' AND upper(trim(b.status)) = 'ATIVA' AND b.hold_type IN (1, 2)),
bases AS (
  SELECT booking_id, 'prazo' AS what, CAST(created_at AS DATE) AS d0, created_at - CAST(CAST(created_at AS DATE) AS TIMESTAMP) AS tod, 2 AS n, st, ct FROM h WHERE hold_type = 1
  UNION ALL SELECT booking_id, 'own', end_date, INTERVAL 0 SECOND, 1, st, ct FROM h WHERE hold_type = 2
  UNION ALL SELECT booking_id, 'orig', origin_end, INTERVAL 0 SECOND, 2, st, ct FROM h WHERE hold_type = 2 AND origin_end IS NOT NULL),
walk AS (
  SELECT b.*, CAST(b.d0 + k * INTERVAL 1 DAY AS DATE) AS day, k
  FROM bases b, range(1, 61) r(k)),
bd AS (
  SELECT w.*, dayofweek(w.day) NOT IN (0, 6) AND NOT EXISTS (
           SELECT 1 FROM hol WHERE hol.day = w.day AND (hol.scope = 'NACIONAL' OR (hol.scope = 'ESTADUAL' AND hol.st = w.st)
                  OR (hol.scope = 'MUNICIPAL' AND hol.st = w.st AND hol.ct = w.ct))) AS business
  FROM walk w),
counted AS (SELECT *, sum(CAST(business AS INTEGER)) OVER (PARTITION BY booking_id, what ORDER BY k) AS c FROM bd),
dl AS (SELECT booking_id, what, min(CAST(day AS TIMESTAMP) + tod) AS deadline FROM counted WHERE business AND c = n GROUP BY booking_id, what),
piv AS (SELECT h.booking_id, h.hold_type,
               max(deadline) FILTER (WHERE what = 'prazo') AS d_prazo, max(deadline) FILTER (WHERE what = 'own') AS d_own,
               max(deadline) FILTER (WHERE what = 'orig') AS d_orig
        FROM h LEFT JOIN dl USING (booking_id) GROUP BY h.booking_id, h.hold_type)
SELECT booking_id, CAST(hold_type AS INTEGER) AS hold_type,
       CASE WHEN hold_type = 1 THEN d_prazo WHEN d_orig IS NULL OR d_own <= d_orig THEN d_own ELSE d_orig END AS deadline,
       CASE WHEN hold_type = 1 THEN 'PRAZO' WHEN d_orig IS NULL OR d_own <= d_orig THEN 'FIM_PROPRIO' ELSE 'FIM_ORIGEM' END AS reason,
       coalesce(CASE WHEN hold_type = 1 THEN d_prazo WHEN d_orig IS NULL OR d_own <= d_orig THEN d_own ELSE d_orig END
                <= TIMESTAMP '2026-12-01 10:00:00', false) AS expired
FROM piv
