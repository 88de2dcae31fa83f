-- Page 3 of 50 bookings, newest first.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, booking_id DESC) AS position, booking_id, created_at, site_id, status,
         count(*) OVER () AS total
  FROM bookings) WHERE position BETWEEN 101 AND 150
