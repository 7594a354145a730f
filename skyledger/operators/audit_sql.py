"""Audit-log queries written as plain SQL over the tables registered as views."""

AUDIT_SUMMARY_SQL = """
SELECT a.log_id, a.created_at, a.user_id, u.username, a.action, a.entity_type, a.entity_id
FROM audit_logs a LEFT JOIN users u ON u.user_id = a.user_id
"""

LATEST_AUDIT_ROWS_SQL = """
SELECT DISTINCT log_id, user_id, action, entity_type, entity_id, old_value, new_value, created_at
FROM audit_logs
WHERE log_id IN (SELECT DISTINCT log_id FROM audit_logs ORDER BY log_id DESC LIMIT 10)
ORDER BY log_id DESC
"""

AUDIT_BOOKING_INSERTS_COUNT_SQL = """
SELECT count(*) FROM bookings WHERE NOT (created_at < TIMESTAMP '2026-05-01 00:00:00')
"""

PRICE_HISTORY_FROM_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM audit_logs
           WHERE action = 'price_updated' AND entity_type = 'flight'),
p AS (
  SELECT log_id, entity_id AS flight_id, CAST(3 AS SMALLINT) AS class_id,
         CAST(json_extract(try_cast(old_value AS JSON), '$.base_price') AS VARCHAR) AS o,
         CAST(json_extract(try_cast(new_value AS JSON), '$.base_price') AS VARCHAR) AS n,
         json_type(try_cast(old_value AS JSON)) AS ot, json_type(try_cast(new_value AS JSON)) AS nt,
         json_type(try_cast(old_value AS JSON), '$.base_price') AS ok,
         json_type(try_cast(new_value AS JSON), '$.base_price') AS nk,
         user_id AS changed_by, created_at AS changed_at
  FROM d)
SELECT log_id, flight_id, class_id, CAST(o AS DECIMAL(10,2)) AS old_price,
       CAST(n AS DECIMAL(10,2)) AS new_price, changed_by, changed_at,
       CAST(row_number() OVER (PARTITION BY flight_id ORDER BY changed_at, log_id) AS INTEGER) AS seq
FROM p
WHERE ot = 'OBJECT' AND nt = 'OBJECT' AND ok IN ('DOUBLE', 'UBIGINT', 'BIGINT')
  AND nk IN ('DOUBLE', 'UBIGINT', 'BIGINT')
"""

COMPACT_AUDIT_LOGS_SQL = """
SELECT DISTINCT log_id, user_id, action, entity_type, entity_id, old_value, new_value, ip_address,
       user_agent, created_at, CAST(created_at AS DATE) AS log_date
FROM audit_logs
"""
