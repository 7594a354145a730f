"""Load, key-maintenance and request-validation results as plain SQL over the tables."""

VALIDATE_CHANGE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM change_requests)
SELECT request_id, kind,
  CASE
    WHEN kind NOT IN ('reserve', 'cancel', 'confirm', 'reprice', 'flight_status', 'refund')
      THEN 'unknown_kind'
    WHEN kind = 'reserve' AND passenger_id IS NULL THEN 'missing:passenger_id'
    WHEN kind = 'reserve' AND flight_id IS NULL THEN 'missing:flight_id'
    WHEN kind = 'reserve' AND seat_number IS NULL THEN 'missing:seat_number'
    WHEN kind = 'reserve' AND booking_ref IS NULL THEN 'missing:booking_ref'
    WHEN kind = 'reserve' AND total_price IS NULL THEN 'missing:total_price'
    WHEN kind = 'reserve' AND method_id IS NULL THEN 'missing:method_id'
    WHEN kind IN ('cancel', 'confirm') AND booking_id IS NULL THEN 'missing:booking_id'
    WHEN kind = 'reprice' AND flight_id IS NULL THEN 'missing:flight_id'
    WHEN kind = 'reprice' AND new_price IS NULL THEN 'missing:new_price'
    WHEN kind = 'flight_status' AND flight_id IS NULL THEN 'missing:flight_id'
    WHEN kind = 'flight_status' AND new_status IS NULL THEN 'missing:new_status'
    WHEN kind = 'refund' AND payment_id IS NULL THEN 'missing:payment_id'
    WHEN kind = 'refund' AND refund_amount IS NULL THEN 'missing:refund_amount'
    WHEN new_status IS NOT NULL AND lower(rtrim(new_status)) NOT IN
      ('scheduled', 'boarding', 'departed', 'arrived', 'cancelled', 'delayed') THEN 'bad_status'
    WHEN total_price < 0 OR new_price < 0 OR refund_amount < 0 THEN 'negative'
  END AS problem,
  coalesce(received_at - requested_at > INTERVAL 5 MINUTE, false) AS late
FROM r
"""

ASSIGN_IDS_SQL = """
SELECT request_id,
       (SELECT max(booking_id) FROM bookings)
         + row_number() OVER (ORDER BY requested_at, request_id) AS booking_id
FROM (SELECT DISTINCT request_id, requested_at FROM change_requests WHERE kind = 'reserve')
"""

APPLY_DEFAULTS_SQL = """
SELECT DISTINCT request_id, booking_ref, passenger_id, flight_id, total_price,
       'reserved' AS booking_status, 'USD' AS currency,
       TIMESTAMP '2026-06-22 00:00:00' AS reserved_at, TIMESTAMP '2026-06-22 00:00:00' AS created_at,
       TIMESTAMP '2026-06-22 00:00:00' AS updated_at, CAST(NULL AS TIMESTAMP) AS confirmed_at,
       CAST(NULL AS TIMESTAMP) AS cancelled_at, CAST(NULL AS TIMESTAMP) AS completed_at,
       CAST(NULL AS VARCHAR) AS cancellation_reason
FROM change_requests WHERE kind = 'reserve'
"""

DELETE_FLIGHTS_SQL = """
WITH tgt AS (SELECT flight_id FROM flights
             WHERE lower(rtrim(status)) = 'cancelled'
               AND departure_time < TIMESTAMP '2026-01-01 00:00:00'),
blocked AS (
  SELECT flight_id FROM tgt WHERE EXISTS (SELECT 1 FROM bookings b WHERE b.flight_id = tgt.flight_id)
     OR EXISTS (SELECT 1 FROM bookings b JOIN seats s ON s.seat_id = b.seat_id
                WHERE s.flight_id = tgt.flight_id))
SELECT tgt.flight_id,
       CASE WHEN blocked.flight_id IS NULL THEN 'deleted' ELSE 'blocked' END AS outcome,
       CASE WHEN blocked.flight_id IS NULL
            THEN (SELECT count(*) FROM seats s WHERE s.flight_id = tgt.flight_id) ELSE 0 END
         AS seats_removed
FROM tgt LEFT JOIN blocked ON blocked.flight_id = tgt.flight_id
"""

DELETE_PASSENGERS_SQL = """
WITH tgt AS (SELECT DISTINCT passenger_id FROM passengers WHERE NOT is_active)
SELECT tgt.passenger_id,
       CASE WHEN EXISTS (SELECT 1 FROM bookings b WHERE b.passenger_id = tgt.passenger_id)
            THEN 'blocked' ELSE 'deleted' END AS outcome,
       CASE WHEN EXISTS (SELECT 1 FROM bookings b WHERE b.passenger_id = tgt.passenger_id) THEN 0
            ELSE (SELECT count(*) FROM users u WHERE u.passenger_id = tgt.passenger_id) END
         AS users_unlinked
FROM tgt
"""

REKEY_AIRPORTS_SQL = """
SELECT f.flight_id,
       CASE WHEN EXISTS (SELECT 1 FROM airports a WHERE a.airport_id = f.origin_airport_id)
            THEN f.origin_airport_id + 10000 ELSE f.origin_airport_id END AS origin_airport_id,
       CASE WHEN EXISTS (SELECT 1 FROM airports a WHERE a.airport_id = f.dest_airport_id)
            THEN f.dest_airport_id + 10000 ELSE f.dest_airport_id END AS dest_airport_id
FROM flights f
"""

WRITE_PARTITIONED_BOOKINGS_SQL = """
SELECT a.region_id, count(*) AS rows
FROM bookings b LEFT JOIN flights f ON f.flight_id = b.flight_id
LEFT JOIN airports a ON a.airport_id = f.origin_airport_id
GROUP BY a.region_id
"""

REGISTER_VIEWS_SQL = """
SELECT b.booking_id, b.booking_ref, b.passenger_id, f.flight_number, o.city AS origin,
       d.city AS destination, f.departure_time, b.booking_status, b.total_price
FROM bookings b
JOIN flights f ON f.flight_id = b.flight_id
JOIN airports o ON o.airport_id = f.origin_airport_id
JOIN airports d ON d.airport_id = f.dest_airport_id
WHERE b.passenger_id = 1
"""
