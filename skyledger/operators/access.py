"""Entitlement and session analysis over access logs, in bulk.

These jobs analyse who may do what and which session tokens are usable.  They
are reporting tools, not a security boundary.  The role grants and the database
account grant matrix are fixed code tables of a few dozen rows, so they are the
only sides broadcast explicitly; users and sessions are large and joined by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import model
from skyledger.functions import at_time, canon, left_join_spread, token_hash
from skyledger.session import append_files, cut, exists


def role_permissions(spark: SparkSession, rules: dict | None = None) -> DataFrame:
    """The role-permission grant table: (role_id, permission_id, permission_name).

    ``rules`` maps a role id to ``"all"`` or a list of permission ids; the
    default is the schema's grants (admin all 12, staff 6, customer 3).  Each
    pair appears once.
    """
    rules = rules or model.ROLE_PERMISSION_IDS
    rows = []
    for role_id, perms in rules.items():
        ids = range(1, len(model.PERMISSIONS) + 1) if perms == "all" else perms
        for pid in sorted(set(ids)):
            rows.append((role_id, pid, model.PERMISSIONS[pid - 1]))
    return spark.createDataFrame(
        rows, "role_id smallint, permission_id int, permission_name string")


def effective_permissions(t: dict) -> DataFrame:
    """One row per user and permission held through the user's role."""
    grants = role_permissions(t["users"].sparkSession)
    return (t["users"].select("user_id", "role_id")
            .join(F.broadcast(grants), "role_id")
            .select("user_id", F.col("role_id").cast("smallint"), "permission_id",
                    "permission_name"))


def _granted(df: DataFrame, role_col: str, action_col: str) -> DataFrame:
    """Adds ``granted``: the role holds a permission equal to the canonical action."""
    grants = (role_permissions(df.sparkSession)
              .select(F.col("role_id").alias("_g_role"), F.col("permission_name").alias("_g_perm"),
                      F.lit(True).alias("granted")))
    cond = ((F.col(role_col) == F.col("_g_role")) & (canon(action_col) == F.col("_g_perm")))
    return (df.join(F.broadcast(grants), cond, "left")
            .drop("_g_role", "_g_perm")
            .withColumn("granted", F.coalesce("granted", F.lit(False))))


def _not_logout(requests: DataFrame) -> DataFrame:
    return requests.filter(F.lower("action") != model.LOGOUT_ACTION)


def authorize_actions(t: dict) -> DataFrame:
    """Allowed or denied for each logged call, judged on the claimed user's role.

    Reasons in order: unknown_user, inactive_user, not_granted.
    """
    users = t["users"].select(F.col("user_id").alias("_uid"), "role_id", "is_active")
    req = _not_logout(t["access_requests"]).select("request_id", "user_id", "action")
    df = req.join(users, F.col("user_id") == F.col("_uid"), "left")
    df = _granted(df, "role_id", "action")
    reason = (F.when(F.col("_uid").isNull(), "unknown_user")
              .when(~F.col("is_active"), "inactive_user")
              .when(~F.col("granted"), "not_granted"))
    return df.select("request_id",
                     F.when(reason.isNull(), "allowed").otherwise("denied").alias("decision"),
                     reason.alias("reason"))


def sessions_by_hash(sessions: DataFrame) -> DataFrame:
    """One session per token hash (the lowest session_id), via one partial aggregate."""
    best = F.min(F.struct("session_id", "user_id", "expires_at", "revoked")).alias("s")
    return (sessions.groupBy("token_hash").agg(best)
            .select("token_hash", "s.session_id", "s.user_id", "s.expires_at", "s.revoked"))


def _with_session(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    # Stored, so that the calls of one very busy token can be split over several tasks.
    by_hash = cut(sessions_by_hash(sessions)).select(
        F.col("token_hash").alias("_h"), F.col("session_id"),
        F.col("user_id").alias("session_user"), "expires_at", "revoked")
    df = (left_join_spread(requests.withColumn("_rh", token_hash("token")), by_hash, "_rh", "_h", "request_id")
          .drop("_rh", "_h"))
    valid = (F.col("session_id").isNotNull() & (F.col("requested_at") < F.col("expires_at"))
             & ~F.col("revoked"))
    return df.withColumn("valid", F.coalesce(valid, F.lit(False)))


def validate_sessions(t: dict) -> DataFrame:
    """Per call: the session its token hashes to, and whether it is usable then."""
    req = t["access_requests"].select("request_id", "requested_at", "token")
    return _with_session(req, t["user_sessions"]).select(
        "request_id", "session_id", F.col("session_user").alias("user_id"), "valid")


def authorize_requests(t: dict) -> DataFrame:
    """Full check of each call: a valid session, then the session owner's grants.

    Reasons in order: invalid_session, unknown_user, inactive_user, not_granted.
    ``user_mismatch`` flags a claimed user that is not the session's owner.
    """
    req = _not_logout(t["access_requests"]).select("request_id", "requested_at", "token",
                                                    "user_id", "action")
    df = _with_session(req, t["user_sessions"])
    users = t["users"].select(F.col("user_id").alias("_uid"), "role_id", "is_active")
    df = _granted(df.join(users, F.col("session_user") == F.col("_uid"), "left"),
                  "role_id", "action")
    reason = (F.when(~F.col("valid"), "invalid_session")
              .when(F.col("_uid").isNull(), "unknown_user")
              .when(~F.col("is_active"), "inactive_user")
              .when(~F.col("granted"), "not_granted"))
    mismatch = F.col("user_id").isNotNull() & ~F.col("user_id").eqNullSafe(F.col("session_user"))
    return df.select("request_id",
                     F.when(reason.isNull(), "allowed").otherwise("denied").alias("decision"),
                     reason.alias("reason"), mismatch.alias("user_mismatch"))


def logout_counts(t: dict) -> DataFrame:
    """Sessions named by logout calls, with how many calls named each."""
    calls = (t["access_requests"]
             .filter((F.lower("action") == model.LOGOUT_ACTION) & F.col("token").isNotNull())
             .groupBy(token_hash("token").alias("token_hash")).agg(F.count("*").alias("logouts")))
    return (t["user_sessions"].join(calls, "token_hash")
            .select("session_id", "user_id", F.col("revoked").alias("was_revoked"),
                    F.col("logouts").cast("long")))


def revoke_sessions(t: dict) -> tuple[DataFrame, DataFrame]:
    """Mark the sessions named by logout calls revoked.

    Returns (new user_sessions, one row per matched session).
    """
    matched = logout_counts(t)
    hit = matched.select(F.col("session_id").alias("_sid"), F.lit(True).alias("_hit"))
    s = t["user_sessions"]
    new = (s.join(hit, s["session_id"] == hit["_sid"], "left")
           .withColumn("revoked", F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("revoked")))
           .select(*s.columns))
    return new, matched


def active_sessions(t: dict, at) -> DataFrame:
    """Usable sessions per user at a moment: created at or before, expiring after."""
    at = at_time(at)
    s = t["user_sessions"].filter((F.col("created_at") <= at) & (at < F.col("expires_at"))
                                  & ~F.col("revoked"))
    return s.groupBy("user_id").agg(F.count("*").alias("active_sessions"),
                                    F.max("expires_at").alias("latest_expiry"))


def account_grants(spark: SparkSession, matrix: dict | None = None) -> DataFrame:
    """The database account grant matrix as (account, object or '*', privilege)."""
    rows = []
    for account, grants in (matrix or model.ACCOUNT_GRANTS).items():
        for obj, letters in grants:
            for letter in letters:
                rows.append((account, obj, model.PRIVILEGE_LETTERS[letter]))
    return spark.createDataFrame(rows, "g_account string, g_object string, g_privilege string")


def audit_table_access(t: dict, matrix: dict | None = None) -> DataFrame:
    """Logged statements that no grant covers (a '*' object covers every object)."""
    log = t["access_requests"]
    grants = account_grants(log.sparkSession, matrix)
    cond = ((F.col("db_account") == F.col("g_account"))
            & (F.col("db_privilege") == F.col("g_privilege"))
            & ((F.col("g_object") == "*") | (F.col("g_object") == F.col("db_object"))))
    return (log.join(F.broadcast(grants), cond, "left_anti")
            .select("request_id", "db_account", "db_object", "db_privilege"))


def session_activity(t: dict) -> DataFrame:
    """Logins, logouts and API calls of each user on each day, null users left out.

    Each log id counts once.  A logout request is an API call; only the audit log tells of logouts.
    """
    action = canon("action")
    log = (t["audit_logs"].filter(action.isin("login", "logout") & F.col("user_id").isNotNull())
           .select("log_id", "user_id", F.to_date("created_at").alias("activity_date"), action.alias("kind")).dropDuplicates(["log_id"]))
    calls = (t["access_requests"].filter(F.col("user_id").isNotNull())
             .select("user_id", F.to_date("requested_at").alias("activity_date"), F.lit("call").alias("kind")))
    count = lambda kind, name: F.count_if(F.col("kind") == kind).alias(name)
    return (log.drop("log_id").unionByName(calls).groupBy("user_id", "activity_date")
            .agg(count("login", "logins"), count("logout", "logouts"), count("call", "api_calls")))


def store_role_permissions(grants: DataFrame, location: str) -> None:
    """Add to the Parquet table at ``location`` those grants that it lacks, so a second run adds none."""
    if exists(grants.sparkSession, location):
        stored = grants.sparkSession.read.schema(grants.schema).parquet(location)
        grants = grants.join(stored, ["role_id", "permission_id"], "left_anti").select(*grants.columns)
    if not grants.isEmpty():
        append_files(grants.coalesce(1), location)


def review_permissions(t: dict) -> DataFrame:
    """How each role uses each permission: one row for every pair, granted or not.

    ``holders`` are the role's active users.  A call counts for the owner of its session,
    if the session is valid and the owner active.  ``finding`` is unused for a grant
    without calls and refused for calls without a grant.
    """
    spark = t["users"].sparkSession
    pairs = role_permissions(spark, {role: "all" for role, _ in model.ROLES})
    grants = role_permissions(spark).select("role_id", "permission_id", F.lit(True).alias("granted"))
    active = t["users"].filter("is_active").select("user_id", "role_id")
    requests = (t["access_requests"].select("request_id", "requested_at", "token", canon("action").alias("action"))
                .filter(F.col("action").isin(model.PERMISSIONS)))
    # One row per user and action is left before users are joined.
    by_user = (_with_session(requests, t["user_sessions"]).filter("valid").groupBy(F.col("session_user").alias("user_id"), "action")
               .agg(F.count("*").alias("n"), F.max("requested_at").alias("last")))
    calls = (by_user.join(active, "user_id").groupBy("role_id", F.col("action").alias("permission_name"))
             .agg(F.sum("n").alias("calls"), F.count("*").alias("callers"), F.max("last").alias("last_called_at")))
    holders = active.groupBy("role_id").agg(F.count("*").alias("holders"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    granted, called = F.coalesce("granted", F.lit(False)), F.col("calls").isNotNull()
    return (pairs.join(grants, ["role_id", "permission_id"], "left").join(holders, "role_id", "left")
            .join(calls, ["role_id", "permission_name"], "left")
            .select("role_id", "permission_id", "permission_name", granted.alias("granted"), count("holders"), count("calls"), count("callers"),
                    "last_called_at", F.when(granted & ~called, "unused").when(~granted & called, "refused").alias("finding")))
