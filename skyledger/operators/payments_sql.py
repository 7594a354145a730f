"""The check of payments against bookings as plain SQL over the tables as views."""

RECONCILE_PAYMENTS_SQL = """
WITH p AS (
  SELECT booking_id, amount, lower(rtrim(currency, ' ')) AS currency, payment_date FROM payments
  WHERE lower(rtrim(payment_status, ' ')) IN ('completed', 'partially_refunded')),
b AS (
  SELECT booking_id, total_price, lower(rtrim(currency, ' ')) AS currency, cancelled_at,
         lower(rtrim(booking_status, ' ')) AS status FROM bookings),
f AS (
  SELECT booking_id, 'unpaid' AS fault FROM b
  WHERE status IN ('confirmed', 'completed', 'no_show') AND booking_id NOT IN (SELECT booking_id FROM p)
  UNION ALL
  SELECT b.booking_id, 'underpaid' FROM b JOIN p USING (booking_id)
  WHERE status IN ('confirmed', 'completed', 'no_show')
  GROUP BY b.booking_id HAVING bool_and(p.currency = b.currency) AND sum(amount) < any_value(total_price)
  UNION ALL
  SELECT DISTINCT booking_id, 'charged_twice' FROM
    (SELECT booking_id FROM b JOIN p USING (booking_id) GROUP BY booking_id, amount, p.currency HAVING count(*) > 1)
  UNION ALL
  SELECT DISTINCT booking_id, 'currency_differs' FROM b JOIN p USING (booking_id) WHERE p.currency <> b.currency
  UNION ALL
  SELECT DISTINCT booking_id, 'paid_after_cancel' FROM b JOIN p USING (booking_id)
  WHERE status = 'cancelled' AND payment_date > cancelled_at
  UNION ALL
  SELECT DISTINCT booking_id, 'unknown_booking' FROM p WHERE booking_id NOT IN (SELECT booking_id FROM b))
SELECT booking_id, fault, total_price,
       CAST(coalesce(paid, 0) AS DECIMAL(20, 2)) AS paid_amount
FROM f LEFT JOIN b USING (booking_id)
LEFT JOIN (SELECT booking_id, sum(amount) AS paid FROM p GROUP BY booking_id) USING (booking_id)
"""
