"""Copies of the tables about people that analysts may read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import canon

#: Columns that are emptied, and columns that keep only whether two values are equal.
EMPTIED = ["first_name", "last_name", "phone", "username", "password_hash", "token_hash", "ip_address", "user_agent", "cancellation_reason"]
JOINABLE = ["email", "passport_number"]
#: Audit rows about these hold no personal data in their values.
IMPERSONAL = ["booking", "payment", "flight"]


def mask(table: DataFrame, secret: str) -> DataFrame:
    """All rows and columns of a table, without names, contacts or credentials.

    E-mail addresses and passport numbers become a hash with ``secret``, in which case and
    trailing spaces don't matter, so they can still be joined across tables masked with
    the same secret.  Of a date of birth the year stays.  Old and new values of audit
    rows stay for bookings, payments and flights only.
    """
    def masked(name: str, kind: str) -> Column:
        if name in EMPTIED:
            return F.lit(None).cast(kind).alias(name)
        if name in JOINABLE:
            return F.sha2(F.concat(F.lit(secret), canon(name)), 256).alias(name)
        if name == "date_of_birth":
            return F.trunc(name, "year").alias(name)
        if name in ("old_value", "new_value"):
            return F.when(F.col("entity_type").isin(IMPERSONAL), F.col(name)).alias(name)
        return F.col(name)

    return table.select(*[masked(name, kind) for name, kind in table.dtypes])
