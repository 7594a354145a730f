"""Entitlement and session checks written as plain SQL over the tables as views."""

ROLE_PERMISSIONS_VALUES = """
  (VALUES (1, 1, 'flight.create'), (1, 2, 'flight.update'), (1, 3, 'flight.delete'),
          (1, 4, 'flight.view'), (1, 5, 'seat.manage'), (1, 6, 'booking.create'),
          (1, 7, 'booking.cancel'), (1, 8, 'booking.view_all'), (1, 9, 'payment.view'),
          (1, 10, 'payment.refund'), (1, 11, 'user.manage'), (1, 12, 'report.view'),
          (2, 1, 'flight.create'), (2, 2, 'flight.update'), (2, 4, 'flight.view'),
          (2, 5, 'seat.manage'), (2, 8, 'booking.view_all'), (2, 12, 'report.view'),
          (3, 4, 'flight.view'), (3, 6, 'booking.create'), (3, 7, 'booking.cancel'))
  AS rp(role_id, permission_id, permission_name)"""

EFFECTIVE_PERMISSIONS_SQL = f"""
SELECT u.user_id, u.role_id, CAST(rp.permission_id AS INTEGER) AS permission_id, rp.permission_name
FROM users u JOIN {ROLE_PERMISSIONS_VALUES} ON rp.role_id = u.role_id
"""

AUTHORIZE_ACTIONS_SQL = f"""
WITH r AS (
  SELECT a.request_id, u.user_id AS uid, u.is_active,
         EXISTS (SELECT 1 FROM {ROLE_PERMISSIONS_VALUES}
                 WHERE rp.role_id = u.role_id
                   AND rp.permission_name = lower(rtrim(a.action))) AS granted
  FROM access_requests a LEFT JOIN users u ON u.user_id = a.user_id
  WHERE lower(a.action) <> 'session.logout'),
c AS (
  SELECT request_id, CASE WHEN uid IS NULL THEN 'unknown_user'
                          WHEN NOT is_active THEN 'inactive_user'
                          WHEN NOT granted THEN 'not_granted' END AS reason FROM r)
SELECT request_id, CASE WHEN reason IS NULL THEN 'allowed' ELSE 'denied' END AS decision, reason
FROM c
"""

_SESSION_OF_REQUEST = """
  SELECT a.*, s.session_id, s.user_id AS session_user, s.expires_at, s.revoked,
         coalesce(s.session_id IS NOT NULL AND a.requested_at < s.expires_at
                  AND NOT s.revoked, false) AS valid
  FROM access_requests a
  LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY token_hash ORDER BY session_id) AS rn
             FROM user_sessions) s
    ON s.rn = 1 AND s.token_hash = sha256(a.token)"""

VALIDATE_SESSIONS_SQL = f"""
WITH r AS ({_SESSION_OF_REQUEST})
SELECT request_id, session_id, session_user AS user_id, valid FROM r
"""

AUTHORIZE_REQUESTS_SQL = f"""
WITH r AS ({_SESSION_OF_REQUEST}),
j AS (
  SELECT r.request_id, r.valid, r.user_id, r.session_user, u.user_id AS uid, u.is_active,
         EXISTS (SELECT 1 FROM {ROLE_PERMISSIONS_VALUES}
                 WHERE rp.role_id = u.role_id
                   AND rp.permission_name = lower(rtrim(r.action))) AS granted
  FROM r LEFT JOIN users u ON u.user_id = r.session_user
  WHERE lower(r.action) <> 'session.logout'),
c AS (
  SELECT *, CASE WHEN NOT valid THEN 'invalid_session' WHEN uid IS NULL THEN 'unknown_user'
                 WHEN NOT is_active THEN 'inactive_user'
                 WHEN NOT granted THEN 'not_granted' END AS reason FROM j)
SELECT request_id, CASE WHEN reason IS NULL THEN 'allowed' ELSE 'denied' END AS decision, reason,
       (user_id IS NOT NULL AND user_id IS DISTINCT FROM session_user) AS user_mismatch
FROM c
"""

REVOKE_SESSIONS_SQL = """
WITH calls AS (
  SELECT sha256(token) AS h, count(*) AS n FROM access_requests
  WHERE lower(action) = 'session.logout' AND token IS NOT NULL GROUP BY 1)
SELECT s.session_id, s.user_id, s.revoked AS was_revoked, CAST(calls.n AS BIGINT) AS logouts
FROM user_sessions s JOIN calls ON calls.h = s.token_hash
"""

ACTIVE_SESSIONS_SQL = """
SELECT user_id, count(*) AS active_sessions, max(expires_at) AS latest_expiry
FROM user_sessions
WHERE created_at <= TIMESTAMP '2026-06-01 00:00:00'
  AND TIMESTAMP '2026-06-01 00:00:00' < expires_at AND NOT revoked
GROUP BY user_id
"""

AUDIT_TABLE_ACCESS_SQL = """
WITH g(acct, obj, priv) AS (VALUES
  ('admin', '*', 'SELECT'), ('admin', '*', 'INSERT'), ('admin', '*', 'UPDATE'),
  ('staff', 'flights', 'SELECT'), ('staff', 'flights', 'INSERT'), ('staff', 'flights', 'UPDATE'),
  ('staff', 'seats', 'SELECT'), ('staff', 'seats', 'UPDATE'), ('staff', 'bookings', 'SELECT'),
  ('staff', 'passengers', 'SELECT'),
  ('app', 'bookings', 'SELECT'), ('app', 'bookings', 'INSERT'), ('app', 'bookings', 'UPDATE'),
  ('app', 'seats', 'SELECT'), ('app', 'seats', 'UPDATE'), ('app', 'payments', 'SELECT'),
  ('app', 'payments', 'INSERT'), ('app', 'flights', 'SELECT'), ('app', 'passengers', 'SELECT'),
  ('app', 'v_flight_availability', 'SELECT'), ('app', 'v_passenger_bookings', 'SELECT'))
SELECT request_id, db_account, db_object, db_privilege FROM access_requests a
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.acct = a.db_account AND g.priv = a.db_privilege
                  AND (g.obj = '*' OR g.obj = a.db_object))
"""
