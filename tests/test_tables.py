"""Stored tables: what a batch rewrites, and what crashes, rivals and readers see."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from climarc.plans import climate, feed
from climarc.sources import tables
from climarc.sources.tables import ConcurrentWrite, TableStore, append_rows

LAYOUT = "bucket:k"


def rows(spark, numbers, value):
    return spark.range(1).select(F.explode(F.array(*map(F.lit, numbers))).alias("k"), F.lit(value).alias("v"))


def content(df):
    return {r.k: r.v for r in df.collect()}


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, store):
    store.write("t", rows(spark, range(500), "old"), layout=LAYOUT)
    before = store.version("t")
    fresh = rows(spark, [3, 1000], "new")
    stored = store.replace_keys("t", fresh, fresh.union(rows(spark, [4], "")), ["k"], LAYOUT)
    assert content(stored) == {k: "old" for k in range(500) if k != 4} | {3: "new", 1000: "new"}
    after, touched = store.version("t"), store.touched(rows(spark, [3, 4, 1000], ""), LAYOUT)
    assert {x for x in after.parts if after.parts[x] != before.parts.get(x)} <= set(touched) and len(before.parts) > 50
    again = store.replace_keys("t", fresh, fresh, ["k"], LAYOUT)
    assert content(again) == content(stored)


def test_a_failed_batch_changes_nothing(spark, store):
    store.write("t", rows(spark, range(9), "old"), layout=LAYOUT)
    before = store.version("t")
    broken = rows(spark, range(9), "new").withColumn("v", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(PySparkException):
        store.replace_keys("t", broken, rows(spark, range(9), ""), ["k"], LAYOUT)
    assert store.version("t") == before and set(content(store.read("t")).values()) == {"old"}


def test_of_two_loads_at_once_one_fails(spark, store, monkeypatch):
    rival = TableStore(spark, store.root)
    append = TableStore.append

    def late(self, name, df, *args, **kwargs):
        monkeypatch.setattr(TableStore, "append", append)
        append_rows(rival, "t", rows(spark, [1], "rival"), ["k"])
        return append(self, name, df, *args, **kwargs)

    monkeypatch.setattr(TableStore, "append", late)
    with pytest.raises(ConcurrentWrite):
        append_rows(store, "t", rows(spark, [1], "late"), ["k"])
    assert content(store.read("t")) == {1: "rival"}


def test_appends_that_build_on_nothing_both_count(spark, store):
    store.append("t", rows(spark, [1], "a"))
    TableStore(spark, store.root).append("t", rows(spark, [2], "b"))
    assert content(store.read("t")) == {1: "a", 2: "b"}


def test_replaced_files_go_after_a_while_and_not_under_a_reader(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path), keep_seconds=100)
    clock = [1000.0]
    monkeypatch.setattr(tables.time, "time", lambda: clock[0])
    folders = lambda: {x for x in os.listdir(tmp_path / "t") if not x.startswith((".", "_"))}
    store.write("t", rows(spark, [1], "first"))
    (first,) = folders()
    reader = store.read("t")
    store.write("t", rows(spark, [1], "second"))
    clock[0] += 99
    store.write("t", rows(spark, [1], "third"))
    assert content(reader) == {1: "first"} and first in folders()
    clock[0] += 1
    # Another store never removes what it didn't write.
    TableStore(spark, str(tmp_path), keep_seconds=0).write("t", rows(spark, [1], "fourth"))
    assert first in folders()
    store.write("t", rows(spark, [1], "fifth"))
    assert first not in folders() and content(store.read("t")) == {1: "fifth"}


def test_an_empty_table_keeps_its_columns(spark, store):
    empty = rows(spark, [1], "a").where("k > 1")
    for layout in ("", LAYOUT):
        assert store.write("t", empty, layout=layout).columns == ["k", "v"]
        assert store.read("t").count() == 0
    assert content(store.replace_keys("t", rows(spark, [5], "b"), rows(spark, [5], ""), ["k"], LAYOUT)) == {5: "b"}


def test_the_feed_is_merged_into_the_stored_daily_table(spark, store, small_dir):
    before = climate.daily_observations(spark, small_dir, store)
    old = {(r.station_id, r.obs_date, r.element): (r.value, r.mflag, r.qflag, r.sflag, "archive") for r in before.collect()}
    untouched = store.version("daily_observations").parts
    current = feed.fd.current_readings(feed.valid_feed(spark, small_dir)).collect()
    for r in current:
        old.pop((r.station_id, r.obs_date, r.element), None)
        if r.value is not None:
            old[r.station_id, r.obs_date, r.element] = (r.value, r.mflag, r.qflag, r.sflag, "feed")
    for _ in range(2):
        merged = feed.merge_feed_into_daily(spark, small_dir, store)
        assert {tuple(r)[:3]: tuple(r)[3:] for r in merged.collect()} == old
    parts = store.version("daily_observations").parts
    assert {x for x in parts if parts[x] != untouched.get(x)} == {"2024"} == {str(r.obs_date.year) for r in current}
    assert store.read("daily_observations", ["2024"]).where(F.col("obs_date") < dt.date(2024, 1, 1)).count() == 0
