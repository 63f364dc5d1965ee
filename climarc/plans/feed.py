"""Feed jobs: quarantine, current readings, reports and the merge with the
archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.operators import aggregate as agg
from climarc.operators import feed as fd
from climarc.plans.climate import current_daily, daily_observations
from climarc.plans.stations import parsed_stations
from climarc.sources import inputs
from climarc.sources.tables import TableStore

MESSAGE_LOG = "feed_messages"
CURRENT = "feed_current"
DAILY = "daily_observations"


def valid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.valid_messages(inputs.obs_feed(spark, data_dir), parsed_stations(spark, data_dir))


def upsert_current(store: TableStore, valid_batch: DataFrame, log: str = MESSAGE_LOG, table: str = CURRENT) -> DataFrame:
    """Merge a batch of valid messages into the stored current-readings table.

    New message ids are appended to a message log first; the keys the batch
    touches are then recomputed from the log and replace their rows in the
    stored table.  Both are divided into buckets of stations, and only those of
    the batch are read and written.  Replaying a batch (a retry, a restart) adds
    nothing to the log and recomputes the same rows, so it changes nothing.
    Returns the stored table."""
    layout = "bucket:station_id"
    touched, logged = store.touched(valid_batch, layout), store.version(log)
    fresh = valid_batch.dropDuplicates(["msg_id"])
    if logged.number:
        fresh = fresh.join(store.read(log, touched, logged).select("msg_id"), "msg_id", "left_anti")
    store.add(log, fresh.select(*valid_batch.columns), layout, after=logged)
    store.merge_added(log)
    keys = valid_batch.select(*fd.KEY).distinct()
    recomputed = fd.current_readings(store.read(log, touched).join(keys, fd.KEY, "left_semi"))
    return store.replace_keys(table, recomputed.select(*fd.CURRENT_COLUMNS), keys, fd.KEY, layout)


def feed_current_observations(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Upsert every valid feed message into the current-readings table."""
    store = store or TableStore.for_inputs(spark, data_dir)
    return upsert_current(store, valid_feed(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Messages that cannot be attributed, written to a side table."""
    store = store or TableStore.for_inputs(spark, data_dir)
    bad = fd.quarantine(inputs.obs_feed(spark, data_dir), parsed_stations(spark, data_dir))
    return store.write("feed_quarantine", bad)


def feed_late_arrivals(spark: SparkSession, data_dir: str, lateness_days: int = 7) -> DataFrame:
    """Valid messages received more than ``lateness_days`` after their day."""
    return fd.late_arrivals(valid_feed(spark, data_dir), lateness_days)


def feed_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings received more than once: messages, distinct values, span."""
    return fd.resend_report(valid_feed(spark, data_dir))


def merge_feed_into_daily(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge the feed's current readings into the stored daily observations,
    which are stored first if they aren't yet.  Only the years that the feed
    covers are read and rewritten."""
    store = store or TableStore.for_inputs(spark, data_dir)
    if not store.exists(DAILY):
        daily_observations(spark, data_dir, store)
    current = fd.current_readings(valid_feed(spark, data_dir))
    before, years = store.version(DAILY), store.touched(current, "year:obs_date")
    merged = fd.merge_into_daily(store.read(DAILY, years, before), current)
    after = store.replace_parts(DAILY, merged, "year:obs_date", years, before)
    return store.read(DAILY, version=after).select(*fd.KEY, "value", "mflag", "qflag", "sflag", "origin")


def provisional_station_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Station-year statistics of ``year`` from the archive merged with the feed."""
    current = fd.current_readings(valid_feed(spark, data_dir)).where(F.year("obs_date") == year)
    # The year is part of a record's key, so other years' lines can go before they are compacted.
    daily = current_daily(inputs.dly_lines(spark, data_dir).where(F.substring("line", 12, 4) == f"{year:04d}"))
    merged = fd.merge_into_daily(daily.withColumn("origin", F.lit("archive")), current)
    values = fd.daily_values(merged)
    return agg.station_year_wide(values).select("station_id", "year", "tmax", "tmin", "tavg", "prcp", "snwd")


def feed_archive_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings in both feed and archive whose current values differ."""
    current = fd.current_readings(valid_feed(spark, data_dir))
    # The feed covers a short recent span; the list of its years is bounded by the calendar.
    years = [f"{row[0]:04d}" for row in current.select(F.year("obs_date")).distinct().collect()]
    lines = inputs.dly_lines(spark, data_dir).where(F.substring("line", 12, 4).isin(years))
    return fd.disagreements(current_daily(lines), current)


def feed_station_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of the arrival delay per station and month."""
    return fd.station_latency(valid_feed(spark, data_dir))
