"""Checks of payments against the bookings that they are for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import canon

#: Payments of these statuses were received, and bookings of these statuses have to be paid.
RECEIVED = ["completed", "partially_refunded"]
HELD = ["confirmed", "completed", "no_show"]


def reconcile_payments(t: dict) -> DataFrame:
    """One row per booking and fault between it and the payments received for it.

    Faults: unpaid, underpaid, charged_twice (an equal amount and currency more than once),
    currency_differs, paid_after_cancel, and unknown_booking for payments without a booking.
    Payments are summed before the join, so a booking takes part with one row however
    many payments it has.  An amount before refunds is what counts as paid.
    """
    received = t["payments"].filter(canon("payment_status").isin(RECEIVED))
    equal = (received.groupBy("booking_id", canon("currency").alias("paid_in"), "amount")
             .agg(F.count("*").alias("times"), F.sum("amount").alias("total"), F.max("payment_date").alias("last_paid")))
    paid = (equal.groupBy(F.col("booking_id").alias("paid_id"))
            .agg(F.sum("total").cast("decimal(20,2)").alias("paid_amount"), F.max("times").alias("times"), F.max("last_paid").alias("last_paid"),
                 F.min("paid_in").alias("low"), F.max("paid_in").alias("high")))
    bookings = t["bookings"].select("booking_id", "total_price", canon("currency").alias("currency"),
                                    canon("booking_status").alias("status"), "cancelled_at")
    held, known = F.col("status").isin(HELD), F.col("booking_id").isNotNull()
    differs = (F.col("low") != F.col("currency")) | (F.col("high") != F.col("currency"))
    faults = {
        "unpaid": held & F.col("times").isNull(),
        "underpaid": held & ~differs & (F.col("paid_amount") < F.col("total_price")),
        "charged_twice": known & (F.col("times") > 1),
        "currency_differs": differs,
        "paid_after_cancel": (F.col("status") == "cancelled") & (F.col("last_paid") > F.col("cancelled_at")),
        "unknown_booking": ~known,
    }
    found = F.array_compact(F.array(*[F.when(is_so, fault) for fault, is_so in faults.items()]))
    return (bookings.join(paid, F.col("booking_id") == F.col("paid_id"), "full")
            .select(F.coalesce("booking_id", "paid_id").alias("booking_id"), F.explode(found).alias("fault"), "total_price",
                    F.coalesce("paid_amount", F.lit(0)).cast("decimal(20,2)").alias("paid_amount")))
