import datetime as dt
import os

from pyspark.sql import functions as F

from skyledger.operators.no_shows import predict_no_shows
from skyledger.sources.tables import load_tables

CUTOFF = dt.datetime(2026, 5, 1)


def test_better_than_the_average_on_later_flights(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.1"), "bookings", "flights")
    flights = t["flights"].select("flight_id", (F.col("departure_time") >= F.lit(CUTOFF)).alias("coming"))
    status = F.lower(F.rtrim("booking_status"))
    ended = (t["bookings"].join(flights, "flight_id").where(status.isin("completed", "no_show"))
             .select("booking_id", "coming", (status == "no_show").cast("double").alias("missed")))
    share = ended.where("not coming").agg(F.avg("missed")).first()[0]
    found = predict_no_shows(t, CUTOFF).join(ended.where("coming"), "booking_id")
    n, ours, average = found.agg(F.count("*"), F.avg(F.pow(F.col("no_show_probability") - F.col("missed"), 2)),
                                 F.avg(F.pow(share - F.col("missed"), 2))).first()
    assert n >= 1000 and ours <= average


def test_statuses_of_scored_bookings_play_no_part(spark, sf):
    t = load_tables(spark, sf, "bookings", "flights")
    coming = t["flights"].where(F.col("departure_time") >= F.lit(CUTOFF)).select("flight_id")
    other = F.when(F.lower(F.rtrim("booking_status")).isin("confirmed", "completed", "no_show"), "no_show").otherwise(F.col("booking_status"))
    later = t["bookings"].join(coming, "flight_id", "left_semi").withColumn("booking_status", other).withColumn("completed_at", F.lit(None).cast("timestamp_ntz"))
    changed = dict(t, bookings=t["bookings"].join(coming, "flight_id", "left_anti").unionByName(later))
    one, two = ({r[0]: r[1] for r in predict_no_shows(x, CUTOFF).collect()} for x in (t, changed))
    assert one.keys() == two.keys() and one and all(0 <= p <= 1 and abs(p - two[i]) < 1e-9 for i, p in one.items())


def test_nothing_to_learn_from(spark, sf):
    t = load_tables(spark, sf, "bookings", "flights")
    found = predict_no_shows(t, dt.datetime(2000, 1, 1))
    assert found.where("no_show_probability is not null").isEmpty() and not found.isEmpty()
