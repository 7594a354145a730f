"""The reports written as plain SQL over the tables registered as views.

These statements state what each report returns, in standard SQL with the
jobs' default parameters, so a second engine can check the DataFrame plans.
``lower(rtrim(x))`` is the enum comparison and ``strip_accents(lower(rtrim(x)))``
the collated text comparison.
"""

_FREE_SEATS = """
  SELECT flight_id, count(*) AS n FROM seats
  WHERE lower(rtrim(seat_status)) = 'available' GROUP BY flight_id"""

SEARCH_FLIGHTS_SQL = f"""
WITH free AS ({_FREE_SEATS})
SELECT f.flight_id, f.flight_number, al.airline_name, o.city AS origin_city,
       d.city AS dest_city, f.departure_time, f.arrival_time, f.base_price, f.status,
       CAST(coalesce(free.n, 0) AS BIGINT) AS available_seats
FROM flights f
JOIN airports o ON o.airport_id = f.origin_airport_id
JOIN airports d ON d.airport_id = f.dest_airport_id
JOIN airlines al ON al.airline_id = f.airline_id
LEFT JOIN free ON free.flight_id = f.flight_id
WHERE strip_accents(lower(rtrim(o.city))) = strip_accents(lower(rtrim('anmoek ')))
  AND strip_accents(lower(rtrim(d.city))) = strip_accents(lower(rtrim('MARGI')))
  AND CAST(f.departure_time AS DATE) = DATE '2025-09-26'
  AND lower(rtrim(f.status)) <> 'cancelled'
ORDER BY f.departure_time, f.flight_id
"""

AVAILABLE_SEATS_SQL = """
SELECT s.seat_number,
       CASE s.class_id WHEN 1 THEN 'First Class' WHEN 2 THEN 'Business Class'
                       WHEN 3 THEN 'Economy Class' END AS class_name,
       s.seat_status, CAST(f.base_price + s.extra_price AS DECIMAL(11,2)) AS total_seat_price
FROM seats s JOIN flights f ON f.flight_id = s.flight_id
WHERE s.flight_id = 1 AND lower(rtrim(s.seat_status)) = 'available' AND s.class_id IN (1, 2, 3)
ORDER BY s.class_id, s.seat_number
"""

_HISTORY_FROM = """
FROM bookings b
JOIN flights f ON f.flight_id = b.flight_id
JOIN airports o ON o.airport_id = f.origin_airport_id
JOIN airports d ON d.airport_id = f.dest_airport_id
JOIN seats s ON s.seat_id = b.seat_id
LEFT JOIN payments p ON p.booking_id = b.booking_id
WHERE b.class_id IN (1, 2, 3)"""

_CLASS_NAME = """CASE b.class_id WHEN 1 THEN 'First Class' WHEN 2 THEN 'Business Class'
                       WHEN 3 THEN 'Economy Class' END AS class_name"""

BOOKING_HISTORY_SQL = f"""
SELECT b.booking_ref, f.flight_number, o.city AS origin, d.city AS destination,
       f.departure_time, s.seat_number, {_CLASS_NAME}, b.booking_status, b.total_price,
       p.payment_status
{_HISTORY_FROM} AND b.passenger_id = 1
ORDER BY b.reserved_at DESC
"""

BOOKING_HISTORY_WITH_AIRLINE_SQL = f"""
SELECT b.booking_ref, f.flight_number, al.airline_name, o.city AS origin,
       d.city AS destination, f.departure_time, s.seat_number, {_CLASS_NAME},
       b.booking_status, b.total_price, p.payment_status
{_HISTORY_FROM.replace('LEFT JOIN payments', 'JOIN airlines al ON al.airline_id = f.airline_id LEFT JOIN payments')}
  AND b.passenger_id = 1
ORDER BY b.reserved_at DESC
"""

PASSENGER_BOOKINGS_DETAIL_SQL = f"""
SELECT b.booking_id, b.passenger_id, b.booking_ref, f.flight_number, o.city AS origin,
       d.city AS destination, f.departure_time, s.seat_number, {_CLASS_NAME},
       b.booking_status, b.total_price, p.payment_status
{_HISTORY_FROM}
"""

PASSENGER_BOOKINGS_SQL = """
SELECT b.booking_id, b.booking_ref, b.passenger_id, f.flight_number, o.city AS origin,
       d.city AS destination, f.departure_time, b.booking_status, b.total_price
FROM bookings b
JOIN flights f ON f.flight_id = b.flight_id
JOIN airports o ON o.airport_id = f.origin_airport_id
JOIN airports d ON d.airport_id = f.dest_airport_id
"""

_OCCUPANCY_COUNTS = """
  SELECT flight_id, count(*) AS total_seats,
         count(*) FILTER (WHERE lower(rtrim(seat_status)) = 'booked') AS booked_seats,
         count(*) FILTER (WHERE lower(rtrim(seat_status)) = 'reserved') AS reserved_seats
  FROM seats GROUP BY flight_id"""

DAILY_OCCUPANCY_SQL = f"""
WITH c AS ({_OCCUPANCY_COUNTS})
SELECT f.flight_id, f.flight_number, CAST(f.departure_time AS DATE) AS flight_date,
       CAST(c.total_seats AS BIGINT) AS total_seats, CAST(c.booked_seats AS BIGINT) AS booked_seats,
       CAST(round(CAST(c.booked_seats AS DECIMAL(18,0)) * 100 / c.total_seats, 2) AS DECIMAL(5,2))
         AS occupancy_pct
FROM flights f JOIN c ON c.flight_id = f.flight_id
WHERE CAST(f.departure_time AS DATE) = DATE '2026-06-20'
ORDER BY occupancy_pct DESC, f.flight_id
"""

_OCCUPANCY_WITH_RESERVED = f"""
WITH c AS ({_OCCUPANCY_COUNTS})
SELECT f.flight_id, f.flight_number, CAST(f.departure_time AS DATE) AS flight_date,
       CAST(c.total_seats AS BIGINT) AS total_seats, CAST(c.booked_seats AS BIGINT) AS booked_seats,
       CAST(c.reserved_seats AS BIGINT) AS reserved_seats,
       CAST(round(CAST(c.booked_seats + c.reserved_seats AS DECIMAL(18,0)) * 100 / c.total_seats, 2)
            AS DECIMAL(5,2)) AS occupancy_pct
FROM flights f JOIN c ON c.flight_id = f.flight_id"""

DAILY_OCCUPANCY_WITH_RESERVED_SQL = f"""{_OCCUPANCY_WITH_RESERVED}
WHERE CAST(f.departure_time AS DATE) = DATE '2026-06-20'
ORDER BY occupancy_pct DESC, f.flight_id
"""

OCCUPANCY_REPORT_SQL = _OCCUPANCY_WITH_RESERVED

_AVAILABILITY = f"""
WITH c AS (
  SELECT flight_id,
         count(*) FILTER (WHERE lower(rtrim(seat_status)) = 'available') AS a,
         count(*) FILTER (WHERE lower(rtrim(seat_status)) = 'available' AND class_id = 1) AS a1,
         count(*) FILTER (WHERE lower(rtrim(seat_status)) = 'available' AND class_id = 2) AS a2,
         count(*) FILTER (WHERE lower(rtrim(seat_status)) = 'available' AND class_id = 3) AS a3
  FROM seats GROUP BY flight_id)
SELECT f.flight_id, f.flight_number, al.airline_name, o.city AS origin, d.city AS destination,
       f.departure_time, f.arrival_time, f.base_price, f.status,
       CAST(coalesce(c.a, 0) AS BIGINT) AS available_seats{{extra}}
FROM flights f
JOIN airlines al ON al.airline_id = f.airline_id
JOIN airports o ON o.airport_id = f.origin_airport_id
JOIN airports d ON d.airport_id = f.dest_airport_id
LEFT JOIN c ON c.flight_id = f.flight_id
"""

FLIGHT_AVAILABILITY_SQL = _AVAILABILITY.format(extra="")

FLIGHT_AVAILABILITY_DETAIL_SQL = _AVAILABILITY.format(extra="""
       , CAST(coalesce(c.a1, 0) AS BIGINT) AS available_first
       , CAST(coalesce(c.a2, 0) AS BIGINT) AS available_business
       , CAST(coalesce(c.a3, 0) AS BIGINT) AS available_economy
       , CAST(trunc((epoch_us(f.arrival_time) - epoch_us(f.departure_time)) / 60000000.0)
              AS BIGINT) AS duration_minutes""")

_ELIGIBLE = """
  eb AS (SELECT booking_id, flight_id FROM bookings
         WHERE lower(rtrim(booking_status)) IN ('confirmed', 'completed')),
  ep AS (SELECT booking_id, amount, refund_amount FROM payments
         WHERE lower(rtrim(payment_status)) IN ('completed', 'partially_refunded'))"""

REVENUE_PER_FLIGHT_SQL = f"""
WITH {_ELIGIBLE}
SELECT f.flight_id, f.flight_number, al.airline_name, CAST(f.departure_time AS DATE) AS flight_date,
       CAST(count(DISTINCT eb.booking_id) AS BIGINT) AS total_bookings,
       CAST(sum(ep.amount) AS DECIMAL(20,2)) AS gross_revenue,
       CAST(sum(ep.refund_amount) AS DECIMAL(20,2)) AS total_refunds,
       CAST(sum(ep.amount - ep.refund_amount) AS DECIMAL(21,2)) AS net_revenue
FROM flights f
JOIN airlines al ON al.airline_id = f.airline_id
JOIN eb ON eb.flight_id = f.flight_id
JOIN ep ON ep.booking_id = eb.booking_id
GROUP BY f.flight_id, f.flight_number, al.airline_name, f.departure_time
ORDER BY net_revenue DESC, f.flight_id
"""

_REVENUE_ALL = f"""
WITH {_ELIGIBLE},
  pb AS (SELECT eb.flight_id, eb.booking_id, sum(ep.amount) AS g, sum(ep.refund_amount) AS r
         FROM eb LEFT JOIN ep ON ep.booking_id = eb.booking_id GROUP BY eb.flight_id, eb.booking_id),
  pf AS (SELECT flight_id, count(*) AS n, sum(g) AS g, sum(r) AS r FROM pb GROUP BY flight_id)
SELECT f.flight_id, f.flight_number, al.airline_name, CAST(f.departure_time AS DATE) AS flight_date,
       CAST(coalesce(pf.n, 0) AS BIGINT) AS total_bookings,
       CAST(coalesce(pf.g, 0) AS DECIMAL(20,2)) AS gross_revenue,
       CAST(coalesce(pf.r, 0) AS DECIMAL(20,2)) AS total_refunds,
       CAST(coalesce(pf.g, 0) - coalesce(pf.r, 0) AS DECIMAL(21,2)) AS net_revenue
FROM flights f
JOIN airlines al ON al.airline_id = f.airline_id
LEFT JOIN pf ON pf.flight_id = f.flight_id"""

REVENUE_PER_FLIGHT_ALL_SQL = _REVENUE_ALL + "\nORDER BY net_revenue DESC, f.flight_id\n"

REVENUE_REPORT_SQL = _REVENUE_ALL

REVENUE_BY_PARTITION_SQL = f"""
WITH rep AS ({_REVENUE_ALL})
SELECT a.region_id, count(*) AS flights, CAST(sum(rep.total_bookings) AS BIGINT) AS total_bookings,
       CAST(sum(rep.gross_revenue) AS DECIMAL(30,2)) AS gross_revenue,
       CAST(sum(rep.total_refunds) AS DECIMAL(30,2)) AS total_refunds,
       CAST(sum(rep.net_revenue) AS DECIMAL(31,2)) AS net_revenue
FROM rep JOIN flights f ON f.flight_id = rep.flight_id
JOIN airports a ON a.airport_id = f.origin_airport_id
GROUP BY a.region_id
"""

ROUTE_PERFORMANCE_SQL = f"""
WITH {_ELIGIBLE},
  s AS (SELECT flight_id, count(*) AS total_seats,
               count(*) FILTER (WHERE lower(rtrim(seat_status)) IN ('booked', 'reserved')) AS occ
        FROM seats GROUP BY flight_id),
  p AS (SELECT eb.flight_id, sum(ep.amount - ep.refund_amount) AS net
        FROM eb JOIN ep ON ep.booking_id = eb.booking_id GROUP BY eb.flight_id),
  r AS (SELECT f.origin_airport_id, f.dest_airport_id, count(*) AS flights,
               coalesce(sum(s.total_seats), 0) AS seat_rows, coalesce(sum(s.occ), 0) AS occ,
               coalesce(sum(p.net), 0) AS net
        FROM flights f LEFT JOIN s ON s.flight_id = f.flight_id
        LEFT JOIN p ON p.flight_id = f.flight_id
        GROUP BY f.origin_airport_id, f.dest_airport_id)
SELECT r.origin_airport_id, r.dest_airport_id, o.city AS origin_city, d.city AS dest_city,
       CAST(r.flights AS BIGINT) AS flights, CAST(r.seat_rows AS BIGINT) AS seat_rows,
       CAST(r.occ AS BIGINT) AS occupied_seats,
       CASE WHEN r.seat_rows > 0 THEN
         CAST(round(CAST(r.occ AS DECIMAL(18,0)) * 100 / r.seat_rows, 2) AS DECIMAL(5,2)) END
         AS occupancy_pct,
       CAST(r.net AS DECIMAL(30,2)) AS net_revenue
FROM r JOIN airports o ON o.airport_id = r.origin_airport_id
JOIN airports d ON d.airport_id = r.dest_airport_id
"""

PASSENGER_REVENUE_SQL = f"""
WITH {_ELIGIBLE},
  pb AS (SELECT b.passenger_id, eb.booking_id, sum(ep.amount) AS g, sum(ep.refund_amount) AS r
         FROM eb JOIN bookings b ON b.booking_id = eb.booking_id
         LEFT JOIN ep ON ep.booking_id = eb.booking_id
         GROUP BY b.passenger_id, eb.booking_id)
SELECT passenger_id, CAST(count(*) AS BIGINT) AS total_bookings,
       CAST(coalesce(sum(g), 0) AS DECIMAL(20,2)) AS gross_revenue,
       CAST(coalesce(sum(r), 0) AS DECIMAL(20,2)) AS total_refunds,
       CAST(coalesce(sum(g), 0) - coalesce(sum(r), 0) AS DECIMAL(21,2)) AS net_revenue
FROM pb GROUP BY passenger_id
"""

NO_SHOW_REPORT_SQL = """
WITH c AS (
  SELECT flight_id,
         count(*) FILTER (WHERE lower(rtrim(booking_status)) = 'completed') AS completed,
         count(*) FILTER (WHERE lower(rtrim(booking_status)) = 'no_show') AS no_shows
  FROM bookings WHERE lower(rtrim(booking_status)) IN ('completed', 'no_show') GROUP BY flight_id)
SELECT f.flight_id, f.flight_number, CAST(f.departure_time AS DATE) AS flight_date,
       CAST(c.completed AS BIGINT) AS completed, CAST(c.no_shows AS BIGINT) AS no_shows,
       CAST(round(CAST(c.no_shows AS DECIMAL(18,0)) * 100 / (c.completed + c.no_shows), 2)
            AS DECIMAL(5,2)) AS no_show_pct
FROM flights f JOIN c ON c.flight_id = f.flight_id
"""
