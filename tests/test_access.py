import pytest

from skyledger import jobs
from skyledger.operators import access_sql
from tests.compare import assert_same

CASES = [
    ("effective_permissions", access_sql.EFFECTIVE_PERMISSIONS_SQL),
    ("authorize_actions", access_sql.AUTHORIZE_ACTIONS_SQL),
    ("validate_sessions", access_sql.VALIDATE_SESSIONS_SQL),
    ("authorize_requests", access_sql.AUTHORIZE_REQUESTS_SQL),
    ("revoke_sessions", access_sql.REVOKE_SESSIONS_SQL),
    ("active_sessions", access_sql.ACTIVE_SESSIONS_SQL),
    ("audit_table_access", access_sql.AUDIT_TABLE_ACCESS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_access_matches_sql(spark, sf, name, sql):
    assert assert_same(getattr(jobs, name)(spark, sf), sf, sql) > 0


def test_session_expiry_boundary(spark):
    import datetime as dt
    import hashlib
    from skyledger.operators import access
    # Made-up tokens and sessions for the test.
    tok = "made-up-token"
    h = hashlib.sha256(tok.encode()).hexdigest()
    exp = dt.datetime(2026, 1, 2)
    sessions = spark.createDataFrame(
        [(7, 70, h, exp, False, dt.datetime(2026, 1, 1)), (5, 50, h, exp, True, dt.datetime(2026, 1, 1))],
        "session_id long, user_id long, token_hash string, expires_at timestamp_ntz, revoked boolean, created_at timestamp_ntz")
    reqs = spark.createDataFrame(
        [(1, exp, tok), (2, exp - dt.timedelta(seconds=1), tok), (3, exp, None), (4, exp, " " + tok)],
        "request_id long, requested_at timestamp_ntz, token string")
    got = {r.request_id: (r.session_id, r.valid) for r in
           access.validate_sessions({"access_requests": reqs, "user_sessions": sessions}).collect()}
    # The lowest session id wins (session 5, revoked), so no request is valid.
    assert got == {1: (5, False), 2: (5, False), 3: (None, False), 4: (None, False)}
