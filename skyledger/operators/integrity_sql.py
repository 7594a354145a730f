"""Integrity checks written as plain SQL over the tables registered as views."""

CHECK_ENUMS_SQL = """
SELECT 'flights' AS table_name, 'status:enum' AS constraint_name,
       CAST(flight_id AS VARCHAR) AS row_key, status AS value
FROM flights WHERE status IS NOT NULL AND lower(rtrim(status)) NOT IN
  ('scheduled', 'boarding', 'departed', 'arrived', 'cancelled', 'delayed')
UNION ALL
SELECT 'seats', 'seat_status:enum', CAST(seat_id AS VARCHAR), seat_status
FROM seats WHERE seat_status IS NOT NULL AND lower(rtrim(seat_status)) NOT IN
  ('available', 'reserved', 'booked', 'unavailable')
UNION ALL
SELECT 'bookings', 'booking_status:enum', CAST(booking_id AS VARCHAR), booking_status
FROM bookings WHERE booking_status IS NOT NULL AND lower(rtrim(booking_status)) NOT IN
  ('reserved', 'confirmed', 'cancelled', 'completed', 'no_show')
UNION ALL
SELECT 'payments', 'payment_status:enum', CAST(payment_id AS VARCHAR), payment_status
FROM payments WHERE payment_status IS NOT NULL AND lower(rtrim(payment_status)) NOT IN
  ('pending', 'completed', 'failed', 'refunded', 'partially_refunded')
"""

CHECK_RULES_SQL = """
SELECT 'flights' AS table_name, 'arrival_after_departure' AS constraint_name,
       CAST(flight_id AS VARCHAR) AS row_key
FROM flights WHERE NOT (arrival_time > departure_time)
UNION ALL
SELECT 'payments', 'refund_not_above_amount', CAST(payment_id AS VARCHAR)
FROM payments WHERE NOT (refund_amount <= amount)
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'flights' AS table_name, 'airline_id:fk' AS constraint_name, CAST(flight_id AS VARCHAR) AS row_key
FROM flights c WHERE airline_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM airlines p WHERE p.airline_id = c.airline_id)
UNION ALL
SELECT 'flights', 'origin_airport_id:fk', CAST(flight_id AS VARCHAR)
FROM flights c WHERE origin_airport_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM airports p WHERE p.airport_id = c.origin_airport_id)
UNION ALL
SELECT 'flights', 'dest_airport_id:fk', CAST(flight_id AS VARCHAR)
FROM flights c WHERE dest_airport_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM airports p WHERE p.airport_id = c.dest_airport_id)
UNION ALL
SELECT 'seats', 'flight_id:fk', CAST(seat_id AS VARCHAR)
FROM seats c WHERE flight_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM flights p WHERE p.flight_id = c.flight_id)
UNION ALL
SELECT 'bookings', 'flight_id:fk', CAST(booking_id AS VARCHAR)
FROM bookings c WHERE flight_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM flights p WHERE p.flight_id = c.flight_id)
UNION ALL
SELECT 'bookings', 'seat_id:fk', CAST(booking_id AS VARCHAR)
FROM bookings c WHERE seat_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM seats p WHERE p.seat_id = c.seat_id)
UNION ALL
SELECT 'bookings', 'passenger_id:fk', CAST(booking_id AS VARCHAR)
FROM bookings c WHERE passenger_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM passengers p WHERE p.passenger_id = c.passenger_id)
UNION ALL
SELECT 'users', 'passenger_id:fk', CAST(user_id AS VARCHAR)
FROM users c WHERE passenger_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM passengers p WHERE p.passenger_id = c.passenger_id)
UNION ALL
SELECT 'payments', 'booking_id:fk', CAST(payment_id AS VARCHAR)
FROM payments c WHERE booking_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bookings p WHERE p.booking_id = c.booking_id)
UNION ALL
SELECT 'user_sessions', 'user_id:fk', CAST(session_id AS VARCHAR)
FROM user_sessions c WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id)
UNION ALL
SELECT 'seats', 'class_id:fk', CAST(seat_id AS VARCHAR) FROM seats WHERE class_id NOT BETWEEN 1 AND 3
UNION ALL
SELECT 'bookings', 'class_id:fk', CAST(booking_id AS VARCHAR) FROM bookings
WHERE class_id NOT BETWEEN 1 AND 3
UNION ALL
SELECT 'payments', 'method_id:fk', CAST(payment_id AS VARCHAR) FROM payments
WHERE method_id NOT BETWEEN 1 AND 4
UNION ALL
SELECT 'users', 'role_id:fk', CAST(user_id AS VARCHAR) FROM users WHERE role_id NOT BETWEEN 1 AND 3
"""

RECONCILE_SEATS_SQL = """
WITH per_seat AS (
  SELECT b.seat_id,
         count(*) FILTER (WHERE lower(rtrim(b.booking_status)) <> 'cancelled') AS live,
         bool_or(b.flight_id IS DISTINCT FROM s.flight_id
                 OR b.class_id IS DISTINCT FROM s.class_id) AS mismatch
  FROM bookings b JOIN seats s ON s.seat_id = b.seat_id GROUP BY b.seat_id),
s AS (
  SELECT s.seat_id, lower(rtrim(s.seat_status)) AS st, coalesce(p.live, 0) AS live,
         coalesce(p.mismatch, false) AS mismatch
  FROM seats s LEFT JOIN per_seat p ON p.seat_id = s.seat_id)
SELECT seat_id, 'multiple_live' AS fault, CAST(live AS BIGINT) AS live_bookings FROM s WHERE live > 1
UNION ALL
SELECT seat_id, 'live_on_free_seat', CAST(live AS BIGINT) FROM s WHERE st = 'available' AND live > 0
UNION ALL
SELECT seat_id, 'held_without_booking', CAST(live AS BIGINT) FROM s
WHERE st IN ('reserved', 'booked') AND live = 0
UNION ALL
SELECT seat_id, 'booking_mismatch', CAST(live AS BIGINT) FROM s WHERE mismatch
"""

_UNIQUE_KEYS = [
    ("airports", "airport_id", ["airport_id"]), ("airports", "airport_id", ["iata_code"]),
    ("airlines", "airline_id", ["airline_id"]), ("airlines", "airline_id", ["iata_code"]),
    ("flights", "flight_id", ["flight_id"]),
    ("seats", "seat_id", ["seat_id"]), ("seats", "seat_id", ["flight_id", "seat_number"]),
    ("passengers", "passenger_id", ["passenger_id"]), ("passengers", "passenger_id", ["email"]),
    ("passengers", "passenger_id", ["passport_number"]),
    ("bookings", "booking_id", ["booking_id"]), ("bookings", "booking_id", ["booking_ref"]),
    ("bookings", "booking_id", ["seat_id", "booking_status"]),
    ("payments", "payment_id", ["payment_id"]), ("payments", "payment_id", ["transaction_ref"]),
    ("users", "user_id", ["user_id"]), ("users", "user_id", ["username"]),
    ("users", "user_id", ["email"]),
    ("user_sessions", "session_id", ["session_id"]),
    ("user_sessions", "session_id", ["token_hash"]),
    ("audit_logs", "log_id", ["log_id"]),
]
_TEXT = {"iata_code", "seat_number", "email", "passport_number", "booking_ref", "booking_status",
         "transaction_ref", "username", "token_hash"}


def _unique_sql(table, pk, key):
    exprs = [f"strip_accents(lower(rtrim({c})))" if c in _TEXT else c for c in key]
    kl = ", ".join(exprs)
    notnull = " AND ".join(f"{c} IS NOT NULL" for c in key)
    name = "+".join(key) + ":unique"
    return (f"SELECT DISTINCT '{table}' AS table_name, '{name}' AS constraint_name, "
            f"CAST({pk} AS VARCHAR) AS row_key FROM "
            f"(SELECT {pk}, count(*) OVER (PARTITION BY {kl}) AS n FROM {table} "
            f"WHERE {notnull}) WHERE n > 1")


CHECK_UNIQUE_SQL = "\nUNION\n".join(_unique_sql(*k) for k in _UNIQUE_KEYS)
