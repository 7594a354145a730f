"""Estimates which booked passengers will not show up, from flights that have left.

A logistic regression over what is known when the booking is made and the flight is
scheduled: how long before departure it was booked, the cabin, the price against the
flight's fare, the hour, weekday and length of the flight, and how often passengers miss
the flights of this airline and of these airports.  Nothing that is recorded later
plays a part, nor the status of a scored booking.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import at_time, canon
from skyledger.session import cut

_GROUPS = ["airline_id", "origin_airport_id", "dest_airport_id"]

#: A group's share of no-shows is drawn to the overall share as if it had so many more bookings.
PRIOR = 200


def _features(t: dict) -> DataFrame:
    flights = t["flights"].select("flight_id", "departure_time", "arrival_time", "base_price", *_GROUPS)
    hours = lambda a, b: F.timestamp_diff("MINUTE", a, b) / 60
    angle = F.hour("departure_time") * (2 * 3.141592653589793 / 24)
    ahead = F.greatest(hours("reserved_at", "departure_time"), F.lit(0))
    fare = F.when(F.col("base_price") > 0, F.col("total_price").cast("double") / F.col("base_price").cast("double"))
    numbers = {
        "ahead": F.log1p(ahead), "ahead_squared": F.pow(F.log1p(ahead), 2), "last_day": (ahead < 24).cast("double"),
        "first": (F.col("class_id") == 1).cast("double"), "business": (F.col("class_id") == 2).cast("double"),
        "fare": F.least(F.coalesce(fare, F.lit(1.0)), F.lit(10.0)), "price": F.log1p(F.greatest("total_price", F.lit(0)).cast("double")),
        "morning": F.sin(angle), "noon": F.cos(angle), "length": F.least(F.greatest(hours("departure_time", "arrival_time"), F.lit(0)), F.lit(24)),
        **{f"day_{d}": (F.dayofweek("departure_time") == d).cast("double") for d in range(2, 8)},
    }
    rows = t["bookings"].select("booking_id", "flight_id", "class_id", "total_price", "reserved_at", canon("booking_status").alias("status"))
    return rows.join(flights, "flight_id").select("booking_id", "status", "departure_time", *_GROUPS,
                                                  *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in numbers.items()])


def _with_shares(rows: DataFrame, past: DataFrame, share: float, own: bool) -> DataFrame:
    """The no-show share of each row's airline and airports among past bookings; ``own`` leaves the row itself out of it."""
    for group in _GROUPS:
        counts = past.groupBy(group).agg(F.sum("missed").alias("m"), F.count("*").alias("n"))
        less, one = (F.col("missed"), 1) if own else (F.lit(0), 0)
        estimate = (F.coalesce("m", F.lit(0)) - less + PRIOR * share) / (F.coalesce("n", F.lit(0)) - one + PRIOR)
        rows = rows.join(counts, group, "left").withColumn(f"share_{group}", estimate).drop("m", "n")
    return rows


def predict_no_shows(t: dict, cutoff) -> DataFrame:
    """(booking_id, no_show_probability) for confirmed and finished bookings of flights from ``cutoff`` on.

    The model learns from the finished bookings of earlier flights, all of them.  Without
    any, the probability is null; if they all ended alike, it is their share of no-shows.
    """
    rows = _features(t)
    coming = F.col("departure_time") >= at_time(cutoff)
    past = cut(rows.where(~coming & F.col("status").isin("completed", "no_show")).withColumn("missed", (F.col("status") == "no_show").cast("double")))
    scored = rows.where(coming & F.col("status").isin("confirmed", "completed", "no_show")).drop("status")
    share = past.agg(F.avg("missed")).first()[0]
    if share is None or share in (0.0, 1.0):
        return scored.select("booking_id", F.lit(share).cast("double").alias("no_show_probability"))
    known = [c for c in scored.columns if c not in ("booking_id", "departure_time", *_GROUPS)] + [f"share_{g}" for g in _GROUPS]
    vectors = VectorAssembler(inputCols=known, outputCol="features")
    fit = LogisticRegression(labelCol="missed", regParam=0.001, maxIter=50).fit(vectors.transform(_with_shares(past, past, share, True)))
    found = fit.transform(vectors.transform(_with_shares(scored, past, share, False)))
    return found.select("booking_id", vector_to_array("probability")[1].alias("no_show_probability"))
