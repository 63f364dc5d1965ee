"""Feed handling, stored tables, database round trip and export laws."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from climarc.operators import daily as dl
from climarc.operators import decode
from climarc.operators import feed as fd
from climarc.plans.climate import current_daily
from climarc.plans.feed import upsert_current
from climarc.sources.tables import append_rows
from tests.conftest import lines_df, record

FEED_SCHEMA = "msg_id bigint, station_id string, obs_date date, element string, value int, mflag string, qflag string, sflag string, obs_time string, received_at timestamp"


def feed_df(spark, rows):
    full = [(m, s, d, e, v, None, None, None, None, r) for m, s, d, e, v, r in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)


D = dt.date(2024, 3, 1)


def T(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


@pytest.fixture()
def stations(spark):
    return spark.createDataFrame([("XQ1", 1.0, 1.0, "ONE"), ("XQ2", 2.0, 2.0, "TWO")], "station_id string, latitude double, longitude double, name string")


def messages(spark):
    return feed_df(
        spark,
        [
            (1, "XQ1", D, "TMAX", 100, T(2)),
            (2, "XQ1", D, "tmax ", 100, T(3)),  # resend, element needs normalising
            (3, "XQ1", D, "TMAX", 120, T(4)),  # revision
            (4, None, D, "TMAX", 1, T(2)),
            (5, "XQ1", D, "WIND", 1, T(2)),
            (6, "ZZ9", D, "TMAX", 1, T(2)),
            (7, "XQ2", D, "PRCP", -9999, T(2)),
            (8, "XQ2", D, "TMIN", 5, T(20)),  # late: after midnight starting 9 March
            (9, "XQ2", D, "TMIN", 6, T(9, 0)),  # exactly at the cutoff: on time
        ],
    )


def test_quarantine_and_current(spark, stations, store):
    feed = messages(spark)
    reasons = {r["msg_id"]: r["reason"] for r in fd.quarantine(feed, stations).collect()}
    assert reasons == {4: "no_station", 5: "unknown_element", 6: "unlisted_station"}
    valid = fd.valid_messages(feed, stations)
    cur = {(r["station_id"], r["element"]): (r["value"], r["msg_id"], r["n_messages"]) for r in fd.current_readings(valid).collect()}
    assert cur == {("XQ1", "TMAX"): (120, 3, 3), ("XQ2", "PRCP"): (None, 7, 1), ("XQ2", "TMIN"): (5, 8, 2)}
    late = [r["msg_id"] for r in fd.late_arrivals(valid).collect()]
    assert late == [8]
    resend = {r["element"]: (r["n_messages"], r["n_values"]) for r in fd.resend_report(valid).collect()}
    assert resend == {"TMAX": (3, 2), "TMIN": (2, 2)}
    # Upserting twice, or in two halves, gives the same table.
    once = sorted(map(tuple, upsert_current(store, valid).collect()))
    again = sorted(map(tuple, upsert_current(store, valid).collect()))
    assert once == again


def test_upsert_in_parts_equals_whole(spark, stations, tmp_path):
    from climarc.sources.tables import TableStore

    valid = fd.valid_messages(messages(spark), stations)
    whole = sorted(map(tuple, upsert_current(TableStore(spark, str(tmp_path / "a")), valid).collect()))
    parts = TableStore(spark, str(tmp_path / "b"))
    upsert_current(parts, valid.where("msg_id >= 3"))
    upsert_current(parts, valid.where("msg_id < 3"))
    assert sorted(map(tuple, upsert_current(parts, valid.where("msg_id = 1")).collect())) == whole


def test_merge_into_daily(spark):
    daily = spark.createDataFrame(
        [("XQ1", D, "TMAX", 90, None, None, "S"), ("XQ2", D, "PRCP", 3, None, None, "S"), ("XQ2", D, "SNWD", 7, None, None, "S")],
        "station_id string, obs_date date, element string, value int, mflag string, qflag string, sflag string",
    ).withColumn("origin", F.lit("archive"))
    current = spark.createDataFrame(
        [("XQ1", D, "TMAX", 120, None, None, "a"), ("XQ2", D, "PRCP", None, None, None, None), ("XQ2", D, "TMIN", 5, None, None, None)],
        "station_id string, obs_date date, element string, value int, mflag string, qflag string, sflag string",
    )
    merged = {(r["station_id"], r["element"]): (r["value"], r["origin"]) for r in fd.merge_into_daily(daily, current).collect()}
    assert merged == {("XQ1", "TMAX"): (120, "feed"), ("XQ2", "SNWD"): (7, "archive"), ("XQ2", "TMIN"): (5, "feed")}
    dis = sorted((tuple(r) for r in fd.disagreements(daily, current).collect()), key=repr)
    assert dis == sorted([("XQ2", D, "PRCP", 3, None, None), ("XQ1", D, "TMAX", 90, 120, 30)], key=repr)


def test_append_refuses_stored_ids(spark, store):
    rows = spark.createDataFrame([("A", 1.0, 2.0, "X")], "station_id string, latitude double, longitude double, name string")
    append_rows(store, "stations", rows, ["station_id"])
    with pytest.raises(ValueError):
        append_rows(store, "stations", rows, ["station_id"])
    more = rows.withColumn("station_id", F.lit("B"))
    assert append_rows(store, "stations", more, ["station_id"]).count() == 2
    with pytest.raises(ValueError):
        append_rows(store, "stations", more.union(rows.withColumn("station_id", F.lit("C"))), ["station_id"])
    assert store.read("stations").count() == 2


def test_export_then_decode_round_trip(spark):
    lines = [
        record("XQM00000001", 2000, 2, "TMAX", {1: 5, 28: -12, 29: 7}, {1: " X0", 29: "a  "}),
        record("XQM00000001", 2000, 4, "PRCP", {30: 0}),
        record("XQM00000001", 2001, 2, "TAVG", {29: 3, 1: 1}),  # 29 Feb 2001 does not exist
    ]
    recs = decode.decode_records(lines_df(spark, lines))
    daily = dl.expand_days(recs)
    exported = dl.export_lines(daily)
    assert all(len(r["line"]) == 269 for r in exported.collect())
    again = dl.expand_days(decode.decode_records(exported.select(F.lit("x").alias("file"), F.lit(1).cast("long").alias("batch_id"), F.lit(1).alias("line_no"), F.current_timestamp().alias("modified_at"), "line")))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, daily.collect()), key=repr)
    assert daily.where("obs_date = date'2001-03-01'").count() == 0


def test_export_gathers_no_days_again(spark):
    lines = [
        record("XQM00000001", 2000, 2, "TMAX", {1: 5, 28: -12, 29: 7, 30: 8}, {1: " X0", 2: "abc", 29: "a  "}),
        record("XQM00000001", 2001, 2, "TAVG", {29: 3}),  # no such day
        record("XQM00000001", 0, 2, "TAVG", {1: 3}),
        record("XQM00000001", 2001, 4, "PRCP", {1: 0, 2: 1234})[:40],
    ]
    exported = dl.export_lines(current_daily(lines_df(spark, lines), by_month=True))
    plan = exported._jdf.queryExecution().executedPlan().toString()
    expected = dl.export_lines(current_daily(lines_df(spark, lines)))
    assert sorted(exported.collect()) == sorted(expected.collect()) and exported.count() == 2
    assert plan.count("Exchange ") == 1
