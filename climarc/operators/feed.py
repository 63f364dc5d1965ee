"""The near-real-time daily feed: single readings as messages.

A reading (station, day, element) may arrive several times: resent under a
new message id or revised with another value.  The element is normalised
(trimmed, upper case) and -9999 is a missing value.  A message that cannot
be attributed -- no station, an unknown element, a station missing from the
station list -- is quarantined.  The current reading of a key is the one of
its most recently received valid message (greatest received_at, then
msg_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climarc import ELEMENTS
from climarc.functions.stats import rounded_ratio

KEY = ["station_id", "obs_date", "element"]
CURRENT_COLUMNS = [*KEY, "value", "mflag", "qflag", "sflag", "msg_id", "received_at", "n_messages"]


def normalized_element(element: Column) -> Column:
    return F.upper(F.trim(element))


def with_reason(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Adds ``reason`` (null for a valid message).  The station list joins
    by id as a semi-lookup; its size decides broadcast at run time."""
    listed = stations.select("station_id", F.lit(True).alias("listed")).distinct()
    joined = feed.join(listed, "station_id", "left")
    reason = (
        F.when(F.col("station_id").isNull(), F.lit("no_station"))
        .when(~normalized_element(F.col("element")).isin(*ELEMENTS), F.lit("unknown_element"))
        .when(F.col("listed").isNull(), F.lit("unlisted_station"))
    )
    return joined.withColumn("reason", reason).drop("listed")


def quarantine(feed: DataFrame, stations: DataFrame) -> DataFrame:
    return with_reason(feed, stations).where(F.col("reason").isNotNull()).select(
        "msg_id", "station_id", "obs_date", "element", "value", "received_at", "reason"
    )


def valid_messages(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Attributable messages, element normalised and -9999 as null."""
    return (
        with_reason(feed, stations)
        .where(F.col("reason").isNull())
        .select(
            "msg_id",
            "station_id",
            "obs_date",
            normalized_element(F.col("element")).alias("element"),
            F.when(F.col("value") != -9999, F.col("value")).alias("value"),
            "mflag",
            "qflag",
            "sflag",
            "received_at",
        )
    )


def delay_micros(valid: DataFrame) -> Column:
    """Microseconds from the end of the observed day, midnight UTC whatever the
    session's time zone, to the message's arrival."""
    return F.unix_micros(F.col("received_at")) - (F.unix_date(F.col("obs_date")) + 1).cast("long") * 86_400_000_000


def is_late(valid: DataFrame, lateness_days: int = 7) -> Column:
    return delay_micros(valid) > lateness_days * 86_400_000_000


def late_arrivals(valid: DataFrame, lateness_days: int = 7) -> DataFrame:
    delay = delay_micros(valid) / 3.6e9
    return valid.where(is_late(valid, lateness_days)).select(
        "msg_id", "station_id", "obs_date", "element", "value", "received_at", delay.alias("delay_hours")
    )


def current_readings(valid: DataFrame) -> DataFrame:
    """Per key the latest valid message, and how many valid messages the key
    had.  ``max`` over (received_at, msg_id, ...) is a bounded partial
    aggregate, so a key resent thousands of times is combined map-side."""
    latest = F.max(F.struct("received_at", "msg_id", "value", "mflag", "qflag", "sflag")).alias("w")
    agg = valid.groupBy(*KEY).agg(latest, F.count("*").cast("int").alias("n_messages"))
    return agg.select(*KEY, "w.value", "w.mflag", "w.qflag", "w.sflag", "w.msg_id", "w.received_at", "n_messages")


def resend_report(valid: DataFrame) -> DataFrame:
    token = F.coalesce(F.col("value").cast("string"), F.lit("missing"))
    agg = valid.groupBy(*KEY).agg(
        F.count("*").cast("int").alias("n_messages"),
        F.count_distinct(token).cast("int").alias("n_values"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return agg.where(F.col("n_messages") >= 2)


def merge_into_daily(daily: DataFrame, current: DataFrame) -> DataFrame:
    """Feed readings take precedence over the archive: a null feed value
    deletes the archive row, any other feed value replaces or inserts it
    (origin 'feed'); other rows stay as they are."""
    a = daily.select(*KEY, "value", "mflag", "qflag", "sflag", "origin").alias("a")
    f = current.select(*KEY, "value", "mflag", "qflag", "sflag").withColumn("in_feed", F.lit(True)).alias("f")
    joined = a.join(f, KEY, "full_outer")
    from_feed = F.col("f.in_feed").isNotNull()
    out = joined.where(~from_feed | F.col("f.value").isNotNull()).select(
        *KEY,
        *[F.when(from_feed, F.col(f"f.{c}")).otherwise(F.col(f"a.{c}")).alias(c) for c in ("value", "mflag", "qflag", "sflag")],
        F.when(from_feed, F.lit("feed")).otherwise(F.col("a.origin")).alias("origin"),
    )
    return out


def disagreements(daily: DataFrame, current: DataFrame) -> DataFrame:
    a = daily.select(*KEY, F.col("value").alias("archive_value"))
    f = current.select(*KEY, F.col("value").alias("feed_value"))
    j = a.join(f, KEY, "inner")
    return j.where(F.col("feed_value").isNull() | (F.col("feed_value") != F.col("archive_value"))).withColumn(
        "diff", F.col("feed_value") - F.col("archive_value")
    )


def daily_values(daily: DataFrame) -> DataFrame:
    """Monthly values (``m10``, tenths of the raw unit) from daily readings,
    per station, year, month and element, for ``station_year_wide``."""
    v = F.col("value").cast("long")
    agg = daily.groupBy("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), "element").agg(
        F.max(v).alias("mx"), F.min(v).alias("mn"), F.sum(v).alias("s"), F.count(v).alias("n")
    )
    el = F.col("element")
    m10 = F.when(el.endswith("X"), F.col("mx") * 10).when(el.endswith("N"), F.col("mn") * 10).otherwise(rounded_ratio(F.col("s") * 10, F.col("n")))
    return agg.select("station_id", "year", "month", "element", "n", m10.alias("m10"))


def station_latency(valid: DataFrame) -> DataFrame:
    """Per station and month, exact quantiles of the hours from the end of the
    observed day to a reading's first message."""
    first = valid.groupBy(*KEY).agg(F.min("received_at").alias("received_at"))
    hours = first.withColumn("hours", delay_micros(first) / 3.6e9)
    by_month = hours.groupBy("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
    quantiles = by_month.agg(F.count("*").cast("int").alias("n_readings"), F.percentile("hours", F.array(F.lit(0.5), F.lit(0.95))).alias("q"))
    return quantiles.select("station_id", "year", "month", "n_readings", F.col("q")[0].alias("median_hours"), F.col("q")[1].alias("p95_hours"))
