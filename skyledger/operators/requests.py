"""Validation of incoming change requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import canon
from skyledger.model import FLIGHT_STATUSES, REQUEST_FIELDS

LATE_AFTER_SECONDS = 300


def problem_of() -> F.Column:
    """The first problem of a request row, or null.

    Problems in order: unknown_kind, missing:<column> (first missing required
    field of the kind), bad_status, negative.
    """
    problem = F.when(~F.col("kind").isin(list(REQUEST_FIELDS)), "unknown_kind")
    for kind, fields in REQUEST_FIELDS.items():
        for f in fields:
            problem = problem.when((F.col("kind") == kind) & F.col(f).isNull(), f"missing:{f}")
    problem = problem.when(F.col("new_status").isNotNull()
                           & ~canon("new_status").isin(FLIGHT_STATUSES), "bad_status")
    negative = F.lit(False)
    for c in ("total_price", "new_price", "refund_amount"):
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return problem.when(negative, "negative")


def late_of() -> F.Column:
    """True when a request arrived more than five minutes after it was made."""
    late = F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("received_at")) \
        > LATE_AFTER_SECONDS * 1_000_000
    return F.coalesce(late, F.lit(False))


def validate_change_requests(requests: DataFrame) -> DataFrame:
    """Per distinct request: the first problem found and whether it arrived late."""
    r = requests.dropDuplicates(["request_id"])
    return r.select("request_id", "kind", problem_of().alias("problem"), late_of().alias("late"))
