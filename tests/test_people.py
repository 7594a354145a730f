"""Masked copies and the use of permissions, on people and tokens made up for the test."""

import datetime as dt
import hashlib

from skyledger import jobs
from skyledger.model import PERMISSIONS, ROLE_PERMISSION_IDS
from skyledger.operators import access
from skyledger.operators.masking import mask
from tests.test_small_reports import table

NOW = dt.datetime(2026, 3, 1, 12)


def test_masked_people_can_still_be_joined(spark):
    people = table(spark, "passengers", dict(passenger_id=1, first_name="Ann", email="Ann@Example.com ", date_of_birth=dt.date(1990, 5, 6), city="Oslo"),
                   dict(passenger_id=2, passport_number="X1"))
    users = table(spark, "users", dict(user_id=5, username="ann", email="ann@example.com", role_id=3))
    a, b = mask(people, "s").orderBy("passenger_id").collect()
    u = mask(users, "s").first()
    assert a.email == u.email == hashlib.sha256(b"sann@example.com").hexdigest()
    assert (a.first_name, a.date_of_birth, a.city, a.passport_number, u.username, u.role_id) == (None, dt.date(1990, 1, 1), "Oslo", None, None, 3)
    assert b.email is None and b.passport_number == hashlib.sha256(b"sx1").hexdigest()
    assert mask(people, "s").schema.simpleString() == people.schema.simpleString()


def test_audit_values_about_people_are_emptied(spark):
    log = table(spark, "audit_logs", *[dict(log_id=i, entity_type=e, old_value="{}", ip_address="10.0.0.1")
                                       for i, e in enumerate(["booking", "passenger", None, "Booking"])])
    assert [(r.old_value, r.ip_address) for r in mask(log, "s").orderBy("log_id").collect()] == [("{}", None)] + [(None, None)] * 3


def test_all_copies_are_written(spark, sf, tmp_path):
    out = jobs.export_masked_tables(spark, sf, out_dir=str(tmp_path / "copy"))
    assert out.columns == ["passenger_id", "email", "date_of_birth", "passport_number", "nationality", "city", "is_active", "created_at", "updated_at"]
    for name in ["passengers", "users", "user_sessions", "bookings", "audit_logs"]:
        assert spark.read.parquet(str(tmp_path / "copy" / name)).count() == spark.read.parquet(f"{sf}/{name}.parquet").count()


def test_use_of_permissions(spark):
    digest = lambda token: hashlib.sha256(token.encode()).hexdigest()
    session = lambda i, user, revoked=False: dict(session_id=i, user_id=user, token_hash=digest(f"t{i}"), expires_at=NOW, revoked=revoked)
    call = lambda i, token, action, hour: dict(request_id=i, token=token, action=action, requested_at=NOW - dt.timedelta(hours=hour))
    t = {"users": table(spark, "users", dict(user_id=1, role_id=3, is_active=True), dict(user_id=2, role_id=3, is_active=True),
                        dict(user_id=3, role_id=3, is_active=False), dict(user_id=4, role_id=2, is_active=True)),
         "user_sessions": table(spark, "user_sessions", session(1, 1), session(2, 2), session(3, 3), session(4, 4, True)),
         "access_requests": table(spark, "access_requests", call(1, "t1", "Flight.View ", 3), call(2, "t1", "flight.view", 2), call(3, "t2", "flight.view", 5),
                                  call(4, "t1", "user.manage", 1), call(5, "t3", "flight.view", 1), call(6, "t4", "flight.view", 1),
                                  call(7, "t1", "flight.view", 0), call(8, None, "flight.view", 1), call(9, "t1", "session.logout", 1))}
    got = {(r.role_id, r.permission_name): r for r in access.review_permissions(t).collect()}
    assert len(got) == 36 and {k for k, r in got.items() if r.granted} == {(role, PERMISSIONS[i - 1]) for role, ids in ROLE_PERMISSION_IDS.items() for i in ids}
    view, manage, staff = got[3, "flight.view"], got[3, "user.manage"], got[2, "flight.view"]
    assert tuple(view)[3:] == (True, 2, 3, 2, NOW - dt.timedelta(hours=2), None)
    assert tuple(manage)[3:] == (False, 2, 1, 1, NOW - dt.timedelta(hours=1), "refused")
    assert tuple(staff)[3:] == (True, 1, 0, 0, None, "unused") and got[1, "flight.view"].holders == 0


def test_grants_are_stored_once(spark, tmp_path):
    place = str(tmp_path / "grants")
    access.store_role_permissions(access.role_permissions(spark, {3: [4, 6]}), place)
    for _ in range(2):
        access.store_role_permissions(access.role_permissions(spark), place)
    stored = spark.read.parquet(place)
    assert stored.count() == 21 == stored.select("role_id", "permission_id").distinct().count()
