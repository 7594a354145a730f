"""Report queries and views over the reservation tables.

Each report aggregates the large fact tables (seats, bookings, payments) down to
one row per flight or booking *before* joining them to flights, so the joins
move aggregated rows instead of raw facts.  airports and airlines are fixed-size
dimensions; Spark broadcasts them on its own size check.  Enum comparisons go
through :func:`canon` so dirty case and trailing spaces match, and every
ordering ends in a unique key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import at_time, canon, class_name, collated

LIVE_BOOKING_FOR_REVENUE = ["confirmed", "completed"]
PAID_PAYMENT = ["completed", "partially_refunded"]


def _day_bounds(day) -> tuple[F.Column, F.Column]:
    """[day 00:00, next day 00:00) as timestamp_ntz literals (a pushed range); None is the session's current day."""
    if day is None:
        return F.current_date().cast("timestamp_ntz"), F.date_add(F.current_date(), 1).cast("timestamp_ntz")
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return at_time(day), at_time(day + dt.timedelta(days=1))


def _on_day(col: str, day) -> F.Column:
    lo, hi = _day_bounds(day)
    return (F.col(col) >= lo) & (F.col(col) < hi)


def _airport_city(airports: DataFrame, role: str, city_alias: str) -> DataFrame:
    return airports.select(F.col("airport_id").alias(f"{role}_airport_id"),
                           F.col("city").alias(city_alias))


def _airline_names(airlines: DataFrame) -> DataFrame:
    return airlines.select("airline_id", "airline_name")


def seat_counts_by_flight(seats: DataFrame, detail: bool = False) -> DataFrame:
    """Per flight: seat rows, available, reserved and booked counts.

    A partial (map-side) aggregate, so a flight with very many seat rows never
    lands whole in one task.
    """
    st = canon("seat_status")
    aggs = [F.count("*").alias("total_seats"),
            F.count_if(st == "available").alias("available_seats"),
            F.count_if(st == "reserved").alias("reserved_seats"),
            F.count_if(st == "booked").alias("booked_seats")]
    if detail:
        for cid, col in [(1, "available_first"), (2, "available_business"),
                         (3, "available_economy")]:
            aggs.append(F.count_if((st == "available") & (F.col("class_id") == cid)).alias(col))
    return seats.groupBy("flight_id").agg(*aggs)


def narrow(df: DataFrame, col: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``col`` is among ``keys`` (a one-column DataFrame).

    A semi join at every size; Spark broadcasts the keys if they are few and may
    push a runtime filter into the scan.
    """
    ids = keys.select(F.col(keys.columns[0]).alias("_k"))
    return df.join(ids, df[col] == ids["_k"], "left_semi")


def _pct(part: F.Column, total: F.Column) -> F.Column:
    """100 * part / total rounded half up to 2 places, in exact integer arithmetic."""
    doubled = part.cast("long") * 20000 + total
    hundredths = F.call_function("div", doubled, total * 2)
    return (hundredths.cast("decimal(20,0)") / 100).cast("decimal(5,2)")


# ---------------------------------------------------------------- flight search

def search_flights(t: dict, origin_city: str, dest_city: str, day) -> DataFrame:
    """Non-cancelled flights between two cities on a day, with free seat counts.

    Cities compare under the schema collation (case, accents, trailing spaces
    ignored).  Sold-out flights and flights without seats show 0.
    """
    flights = t["flights"].filter(_on_day("departure_time", day)
                                  & ~(canon("status") == "cancelled"))
    org = t["airports"].filter(collated("city") == F.lit(origin_city))
    dst = t["airports"].filter(collated("city") == F.lit(dest_city))
    sel = (flights
           .join(_airport_city(org, "origin", "origin_city"), "origin_airport_id")
           .join(_airport_city(dst, "dest", "dest_city"), "dest_airport_id")
           .join(_airline_names(t["airlines"]), "airline_id"))
    free = (narrow(t["seats"], "flight_id", sel.select("flight_id"))
            .filter(canon("seat_status") == "available")
            .groupBy("flight_id").agg(F.count("*").alias("available_seats")))
    return (sel.join(free, "flight_id", "left")
            .select("flight_id", "flight_number", "airline_name", "origin_city", "dest_city",
                    "departure_time", "arrival_time", "base_price", "status",
                    F.coalesce("available_seats", F.lit(0)).cast("long")
                    .alias("available_seats"))
            .orderBy("departure_time", "flight_id"))


def available_seats(t: dict, flight_id: int) -> DataFrame:
    """Free seats of one flight priced at base fare + seat extra, by class then seat."""
    seats = t["seats"].filter((F.col("flight_id") == flight_id)
                              & (canon("seat_status") == "available"))
    fl = t["flights"].filter(F.col("flight_id") == flight_id).select("flight_id", "base_price")
    return (seats.join(fl, "flight_id")
            .withColumn("class_name", class_name("class_id"))
            .filter(F.col("class_name").isNotNull())
            .orderBy("class_id", "seat_number")
            .select("seat_number", "class_name", "seat_status",
                    (F.col("base_price") + F.col("extra_price")).alias("total_seat_price")))


# ---------------------------------------------------------------- booking views

def _booking_rows(t: dict, bookings: DataFrame, with_airline: bool = False) -> DataFrame:
    """Bookings joined to flight, cities, seat and class, one row per payment."""
    fl = t["flights"].select("flight_id", "flight_number", "airline_id", "origin_airport_id",
                             "dest_airport_id", "departure_time")
    df = (bookings.join(fl, "flight_id")
          .join(_airport_city(t["airports"], "origin", "origin"), "origin_airport_id")
          .join(_airport_city(t["airports"], "dest", "destination"), "dest_airport_id")
          .join(t["seats"].select("seat_id", "seat_number"), "seat_id")
          .withColumn("class_name", class_name("class_id"))
          .filter(F.col("class_name").isNotNull()))
    if with_airline:
        df = df.join(_airline_names(t["airlines"]), "airline_id")
    pay = t["payments"].select("booking_id", "payment_status")
    return df.join(pay, "booking_id", "left")


_HISTORY_COLS = ["booking_ref", "flight_number", "origin", "destination", "departure_time",
                 "seat_number", "class_name", "booking_status", "total_price", "payment_status"]


def booking_history(t: dict, passenger_id: int, with_airline: bool = False) -> DataFrame:
    """One passenger's bookings in every status, newest reservation first.

    One row per payment attempt; a booking without payments gives one row with
    a null payment status.  The class comes from the booking, not the seat.
    """
    b = t["bookings"].filter(F.col("passenger_id") == passenger_id)
    cols = list(_HISTORY_COLS)
    if with_airline:
        cols.insert(2, "airline_name")
    return (_booking_rows(t, b, with_airline)
            .orderBy(F.col("reserved_at").desc(), "booking_id")
            .select(*cols))


def passenger_bookings_detail(t: dict) -> DataFrame:
    """Booking history rows of all passengers at once, with booking and passenger ids."""
    return _booking_rows(t, t["bookings"]).select("booking_id", "passenger_id", *_HISTORY_COLS)


def passenger_bookings(t: dict, passenger_id: int | None = None) -> DataFrame:
    """Bookings with flight number, origin and destination city and departure."""
    b = t["bookings"]
    if passenger_id is not None:
        b = b.filter(F.col("passenger_id") == passenger_id)
    fl = t["flights"].select("flight_id", "flight_number", "origin_airport_id",
                             "dest_airport_id", "departure_time")
    return (b.join(fl, "flight_id")
            .join(_airport_city(t["airports"], "origin", "origin"), "origin_airport_id")
            .join(_airport_city(t["airports"], "dest", "destination"), "dest_airport_id")
            .select("booking_id", "booking_ref", "passenger_id", "flight_number", "origin",
                    "destination", "departure_time", "booking_status", "total_price"))


# ---------------------------------------------------------------- occupancy

def _occupancy(flights: DataFrame, counts: DataFrame, with_reserved: bool) -> DataFrame:
    df = flights.select("flight_id", "flight_number", "departure_time").join(counts, "flight_id")
    occupied = F.col("booked_seats") + (F.col("reserved_seats") if with_reserved else F.lit(0))
    cols = ["flight_id", "flight_number",
            F.to_date("departure_time").alias("flight_date"),
            F.col("total_seats").cast("long").alias("total_seats"),
            F.col("booked_seats").cast("long").alias("booked_seats")]
    if with_reserved:
        cols.append(F.col("reserved_seats").cast("long").alias("reserved_seats"))
    cols.append(_pct(occupied, F.col("total_seats")).alias("occupancy_pct"))
    return df.select(*cols)


def daily_occupancy(t: dict, as_of=None, count_reserved: bool = False) -> DataFrame:
    """Flights leaving on ``as_of`` (today by default): share of seat rows booked (and reserved), fullest first."""
    fl = t["flights"].filter(_on_day("departure_time", as_of))
    seats = narrow(t["seats"], "flight_id", fl.select("flight_id"))
    return (_occupancy(fl, seat_counts_by_flight(seats), count_reserved)
            .orderBy(F.col("occupancy_pct").desc(), "flight_id"))


def occupancy_report(t: dict) -> DataFrame:
    """Occupancy (booked + reserved) of every flight that has seats, unordered."""
    return _occupancy(t["flights"], seat_counts_by_flight(t["seats"]), True)


# ---------------------------------------------------------------- availability

def flight_availability(t: dict, detail: bool = False) -> DataFrame:
    """Every flight with airline, cities, times, fare and available seats (0 if none)."""
    counts = seat_counts_by_flight(t["seats"], detail)
    df = (t["flights"]
          .join(_airline_names(t["airlines"]), "airline_id")
          .join(_airport_city(t["airports"], "origin", "origin"), "origin_airport_id")
          .join(_airport_city(t["airports"], "dest", "destination"), "dest_airport_id")
          .join(counts, "flight_id", "left"))
    cols = ["flight_id", "flight_number", "airline_name", "origin", "destination",
            "departure_time", "arrival_time", "base_price", "status",
            F.coalesce("available_seats", F.lit(0)).cast("long").alias("available_seats")]
    if detail:
        for c in ["available_first", "available_business", "available_economy"]:
            cols.append(F.coalesce(c, F.lit(0)).cast("long").alias(c))
        cols.append(F.timestamp_diff("MINUTE", F.col("departure_time"), F.col("arrival_time"))
                    .cast("long").alias("duration_minutes"))
    return df.select(*cols)


# ---------------------------------------------------------------- revenue

def _paid_by_booking(payments: DataFrame) -> DataFrame:
    """Eligible payments summed per booking (pre-aggregation before any join)."""
    return (payments.filter(canon("payment_status").isin(PAID_PAYMENT))
            .groupBy("booking_id")
            .agg(F.sum("amount").alias("gross"), F.sum("refund_amount").alias("refunds")))


def _eligible_bookings(bookings: DataFrame) -> DataFrame:
    return (bookings.filter(canon("booking_status").isin(LIVE_BOOKING_FOR_REVENUE))
            .select("booking_id", "flight_id"))


def _revenue_cols() -> list:
    gross = F.col("gross_revenue").cast("decimal(20,2)")
    refunds = F.col("total_refunds").cast("decimal(20,2)")
    return ["flight_id", "flight_number", "airline_name",
            F.to_date("departure_time").alias("flight_date"),
            F.col("total_bookings").cast("long").alias("total_bookings"),
            gross.alias("gross_revenue"), refunds.alias("total_refunds"),
            (gross - refunds).cast("decimal(21,2)").alias("net_revenue")]


def revenue_per_flight(t: dict, keep_empty: bool = False) -> DataFrame:
    """Bookings, gross, refunds and net per flight, highest net first.

    Counts confirmed or completed bookings with completed or partially refunded
    payments; fully refunded payments count nowhere.  Payments are summed per
    booking first, so each booking is counted once without a distinct count.
    With ``keep_empty`` every flight with a known airline is kept, zeros where
    nothing was paid, and bookings without an eligible payment still count.
    """
    return revenue_report(t, keep_empty).orderBy(F.col("net_revenue").desc(), "flight_id")


def revenue_report(t: dict, keep_empty: bool = True) -> DataFrame:
    """Unordered revenue figures per flight (keep-every-flight form by default)."""
    eligible = _eligible_bookings(t["bookings"])
    paid = _paid_by_booking(t["payments"])
    how = "left" if keep_empty else "inner"
    per_flight = (eligible.join(paid, "booking_id", how)
                  .groupBy("flight_id")
                  .agg(F.count("*").alias("total_bookings"),
                       F.sum("gross").alias("gross_revenue"),
                       F.sum("refunds").alias("total_refunds")))
    fl = (t["flights"].select("flight_id", "flight_number", "airline_id", "departure_time")
          .join(_airline_names(t["airlines"]), "airline_id"))
    df = fl.join(per_flight, "flight_id", how)
    if keep_empty:
        df = df.select("flight_id", "flight_number", "airline_name", "departure_time",
                       F.coalesce("total_bookings", F.lit(0)).alias("total_bookings"),
                       F.coalesce("gross_revenue", F.lit(0)).alias("gross_revenue"),
                       F.coalesce("total_refunds", F.lit(0)).alias("total_refunds"))
    return df.select(*_revenue_cols())


def revenue_by_partition(t: dict) -> DataFrame:
    """Revenue report rows summed per origin region, the unit facts are sharded by."""
    rep = revenue_report(t)
    org = t["airports"].select(F.col("airport_id").alias("origin_airport_id"), "region_id")
    fl = t["flights"].select("flight_id", "origin_airport_id")
    return (rep.join(fl, "flight_id").join(org, "origin_airport_id")
            .groupBy("region_id")
            .agg(F.count("*").alias("flights"),
                 F.sum("total_bookings").cast("long").alias("total_bookings"),
                 F.sum("gross_revenue").cast("decimal(30,2)").alias("gross_revenue"),
                 F.sum("total_refunds").cast("decimal(30,2)").alias("total_refunds"),
                 F.sum("net_revenue").cast("decimal(31,2)").alias("net_revenue")))


# ---------------------------------------------------------------- route and passenger analytics

def route_performance(t: dict) -> DataFrame:
    """Per route (origin and destination airport): flights, seat rows, occupancy and net revenue.

    Seats and payments are first reduced to one row per flight, then summed per
    route, so a hub route with many flights is still aggregated map-side.
    Occupancy counts booked and reserved seats over all seat rows of the route.
    """
    counts = seat_counts_by_flight(t["seats"]).select(
        "flight_id", "total_seats", (F.col("booked_seats") + F.col("reserved_seats")).alias("occ"))
    paid = (_eligible_bookings(t["bookings"]).join(_paid_by_booking(t["payments"]), "booking_id")
            .groupBy("flight_id").agg(F.sum(F.col("gross") - F.col("refunds")).alias("net")))
    fl = (t["flights"].select("flight_id", "origin_airport_id", "dest_airport_id")
          .join(counts, "flight_id", "left").join(paid, "flight_id", "left"))
    per_route = fl.groupBy("origin_airport_id", "dest_airport_id").agg(
        F.count("*").alias("flights"),
        F.coalesce(F.sum("total_seats"), F.lit(0)).alias("seat_rows"),
        F.coalesce(F.sum("occ"), F.lit(0)).alias("occupied_seats"),
        F.coalesce(F.sum("net"), F.lit(0)).alias("net_revenue"))
    return (per_route
            .join(_airport_city(t["airports"], "origin", "origin_city"), "origin_airport_id")
            .join(_airport_city(t["airports"], "dest", "dest_city"), "dest_airport_id")
            .select("origin_airport_id", "dest_airport_id", "origin_city", "dest_city",
                    F.col("flights").cast("long"), F.col("seat_rows").cast("long"),
                    F.col("occupied_seats").cast("long"),
                    F.when(F.col("seat_rows") > 0, _pct(F.col("occupied_seats"), F.col("seat_rows")))
                    .alias("occupancy_pct"),
                    F.col("net_revenue").cast("decimal(30,2)").alias("net_revenue")))


def passenger_revenue(t: dict) -> DataFrame:
    """Per passenger: confirmed or completed bookings and what their payments brought in.

    A passenger who books for many others (a group desk) is one hot key; the
    sums are partial aggregates, so it does not gather in one task.
    """
    per_booking = (_eligible_bookings(t["bookings"]).join(
        t["bookings"].select("booking_id", "passenger_id"), "booking_id")
        .join(_paid_by_booking(t["payments"]), "booking_id", "left"))
    return (per_booking.groupBy("passenger_id")
            .agg(F.count("*").alias("total_bookings"),
                 F.coalesce(F.sum("gross"), F.lit(0)).alias("g"),
                 F.coalesce(F.sum("refunds"), F.lit(0)).alias("r"))
            .select("passenger_id", F.col("total_bookings").cast("long"),
                    F.col("g").cast("decimal(20,2)").alias("gross_revenue"),
                    F.col("r").cast("decimal(20,2)").alias("total_refunds"),
                    (F.col("g") - F.col("r")).cast("decimal(21,2)").alias("net_revenue")))


def no_show_report(t: dict) -> DataFrame:
    """Per flight with finished bookings: completed, no-shows and the no-show share."""
    st = canon("booking_status")
    per_flight = (t["bookings"].filter(st.isin("completed", "no_show"))
                  .groupBy("flight_id")
                  .agg(F.count_if(st == "completed").alias("completed"),
                       F.count_if(st == "no_show").alias("no_shows")))
    fl = t["flights"].select("flight_id", "flight_number", "departure_time")
    return (fl.join(per_flight, "flight_id")
            .select("flight_id", "flight_number", F.to_date("departure_time").alias("flight_date"),
                    F.col("completed").cast("long"), F.col("no_shows").cast("long"),
                    _pct(F.col("no_shows"), F.col("completed") + F.col("no_shows"))
                    .alias("no_show_pct")))


def no_show_rate(t: dict) -> DataFrame:
    """The share of finished bookings that ended as no-show, for each flight and for each route.

    A route's rate comes from its flights' sums, so a full flight weighs more than an empty one.
    """
    st = canon("booking_status")
    per_flight = (t["bookings"].filter(st.isin("completed", "no_show")).groupBy("flight_id")
                  .agg(F.count("*").alias("finished_bookings"), F.count_if(st == "no_show").alias("no_shows")))
    route = ["origin_airport_id", "dest_airport_id"]
    flights = t["flights"].select("flight_id", *route).join(per_flight, "flight_id").withColumn("scope", F.lit("flight"))
    routes = (flights.groupBy(*route).agg(*[F.sum(c).alias(c) for c in ("finished_bookings", "no_shows")])
              .withColumns({"scope": F.lit("route"), "flight_id": F.lit(None).cast("long")}))
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    return flights.unionByName(routes).select(
        "scope", *route, "flight_id", "finished_bookings", "no_shows",
        F.round(exact("no_shows") / exact("finished_bookings"), 4).cast("decimal(5,4)").alias("no_show_rate"))


def refund_exposure(t: dict) -> DataFrame:
    """The money already paid for each flight that could still have to be refunded, whatever became of the bookings."""
    open_amount = F.col("amount") - F.col("refund_amount")
    per_booking = (t["payments"].filter(canon("payment_status").isin("completed", "partially_refunded") & (open_amount > 0))
                   .groupBy("booking_id").agg(F.count("*").alias("n"), F.sum(open_amount).alias("amount")))
    per_flight = (t["bookings"].select("booking_id", "flight_id").join(per_booking, "booking_id").groupBy("flight_id")
                  .agg(F.sum("n").alias("payments"), F.sum("amount").cast("decimal(21,2)").alias("refundable_amount")))
    return (t["flights"].select("flight_id", "flight_number", F.to_date("departure_time").alias("flight_date"))
            .join(per_flight, "flight_id"))


def route_load_factor(t: dict) -> DataFrame:
    """How full the flights of each route were in each month of departure, all seats of the month together."""
    counts = seat_counts_by_flight(t["seats"]).select("flight_id", "total_seats", (F.col("booked_seats") + F.col("reserved_seats")).alias("occupied_seats"))
    route = ["origin_airport_id", "dest_airport_id", "departure_month"]
    return (t["flights"].withColumn("departure_month", F.trunc("departure_time", "month")).select("flight_id", *route)
            .join(counts, "flight_id").groupBy(*route)
            .agg(F.count("*").alias("flights"), *[F.sum(c).cast("long").alias(c) for c in ("total_seats", "occupied_seats")])
            .withColumn("occupancy_pct", _pct(F.col("occupied_seats"), F.col("total_seats"))))
