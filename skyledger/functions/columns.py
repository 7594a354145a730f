"""Column expressions used across the operators.

Everything here is a built-in Spark expression (whole-stage codegen, no Python
per row) except :func:`json_fields` and :func:`json_valid`, Arrow-batched pandas
UDFs: Spark's JSON functions rewrite numbers and are lenient about invalid text.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.model import SEAT_CLASSES

# The Python functions of this module that run in tasks are shipped with the
# job itself, so executors do not need the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Collation of the schema's text columns: case-, accent- and trailing-space-insensitive.
TEXT_COLLATION = "UNICODE_CI_AI_RTRIM"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def canon(col) -> Column:
    """Enum value as compared by the schema: lower case, trailing spaces dropped."""
    return F.lower(F.rtrim(_c(col)))


def collated(col) -> Column:
    """Text under the schema's collation, for equality, grouping and keys."""
    return F.collate(_c(col), TEXT_COLLATION)


def class_name(col) -> Column:
    """Cabin display name for a class id; null for ids outside the fixed set."""
    expr = None
    for cid, _code, name in SEAT_CLASSES:
        expr = (F.when(_c(col) == cid, F.lit(name)) if expr is None
                else expr.when(_c(col) == cid, F.lit(name)))
    return expr


def order_key(time_col: str = "requested_at", id_col: str = "request_id") -> Column:
    """Total processing order of requests: time, then id to break ties."""
    return F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("id"))


def token_hash(col) -> Column:
    """Lower-case hex SHA-256 of a token's UTF-8 bytes, exactly as given."""
    return F.sha2(_c(col), 256)


def base36_ref(col, width: int = 8) -> Column:
    """An id written in upper-case base 36, left-padded with zeros."""
    return F.lpad(F.upper(F.conv(_c(col).cast("string"), 10, 36)), width, "0")


def json_object(*pairs: tuple[str, Column]) -> Column:
    """JSON object text with the given keys in order; null values are kept."""
    return F.to_json(F.struct(*[_c(v).alias(k) for k, v in pairs]),
                     {"ignoreNullFields": "false"})


def _refuse(constant):
    raise ValueError(f"{constant} is not JSON")


def _decoder() -> json.JSONDecoder:
    """A JSON parser that refuses NaN and Infinity; text after the value is an error anyway."""
    return json.JSONDecoder(parse_constant=_refuse)


_SPACE = re.compile(r"[ \t\r\n]*")


def _parses(text, decoder) -> bool:
    try:
        decoder.decode(text)
        return True
    except (ValueError, RecursionError):
        return False


def _fields_of(text, decoder):
    if text is None or not _parses(text, decoder):
        return None
    skip = lambda i: _SPACE.match(text, i).end()
    at = skip(0)
    if text[at] != "{":
        return None
    out, at = {}, skip(at + 1)
    while text[at] != "}":
        key, at = decoder.raw_decode(text, at)
        start = skip(skip(at) + 1)  # past the colon
        value, at = decoder.raw_decode(text, start)
        out[key] = value if value is None or isinstance(value, str) else text[start:at]
        at = skip(at)
        if text[at] == ",":
            at = skip(at + 1)
    return out


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def json_fields(texts: pd.Series) -> pd.Series:
    """Top-level keys of a JSON object mapped to their values as text.

    Strings lose their quotes, JSON null becomes null, and any other value keeps
    its text as written (``250.00`` stays ``250.00``).  Null when the text is null or not
    a JSON object.
    """
    decoder = _decoder()
    return texts.map(lambda t: _fields_of(t, decoder))


class _Number(str):
    """A number as it is written."""


def json_number(key: str):
    """A function of a text column: the number that ``key`` has in the JSON object, as decimal text.

    Null when the text is null or not a JSON object, or the value is no number.  Of a
    repeated key the last value counts.
    """
    @F.pandas_udf(T.StringType())
    def number(texts: pd.Series) -> pd.Series:
        decoder = json.JSONDecoder(parse_constant=_refuse, parse_float=_Number, parse_int=_Number)

        def read(text):
            try:
                found = decoder.decode(text) if text is not None else None
            except (ValueError, RecursionError):
                return None
            value = found.get(key) if isinstance(found, dict) else None
            return str(value) if isinstance(value, _Number) else None

        return texts.map(read)
    return number


@F.pandas_udf(T.BooleanType())
def _json_parses(texts: pd.Series) -> pd.Series:
    decoder = _decoder()
    return texts.map(lambda t: t is None or _parses(t, decoder)).astype(bool)


def json_valid(col) -> Column:
    """True when the whole text is one JSON value; null text is valid.

    A repeated key is allowed and its last value counts.  Text after the value,
    NaN and Infinity are not.  Spark's own parsers decide these cases otherwise.
    """
    return _json_parses(_c(col))


def at_time(moment) -> Column:
    """A date, a time or its ISO text as a timestamp without time zone.

    The value goes through text, because a Python datetime would be shifted by
    the difference between the process's time zone and the session's.
    """
    text = moment if isinstance(moment, str) else moment.isoformat()
    return F.lit(text).cast("timestamp_ntz")


def left_join_spread(rows: DataFrame, other: DataFrame, key: str, other_key: str, spread_by: str) -> DataFrame:
    """``rows`` left-joined to ``other`` with the rows whose key is null dealt out by ``spread_by``.

    A null key matches nothing, but a plain join would send all of its rows to one task.
    """
    part = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(spread_by), F.lit(10_000))).otherwise(F.lit(0))
    left, right = rows.withColumn("_part", part), other.withColumn("_only", F.lit(0).cast("long"))
    return (left.join(right, (left[key] == right[other_key]) & (left["_part"] == right["_only"]), "left")
            .drop("_part", "_only"))
