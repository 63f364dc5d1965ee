"""Bulletins, histories, regional events and forecasts against plain versions."""

import datetime
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from climarc.operators import climate as cl
from climarc.operators import forecast
from climarc.operators.bulletin import national_bulletin
from climarc.operators.history import as_of, station_year_versions
from climarc.plans import archive
from climarc.sources import inputs
from tests.conftest import lines_df, record

DAILY = "station_id string, obs_date date, element string, value int, qflag string"
MONTHLY = "station_id string, year int, month int, element string, value double"


def test_snow_cover_trend(spark):
    rows = [("up", datetime.date(2000 + y, 1, d), "SNWD", int(d <= y + 1), None) for y in range(10) for d in range(1, 21)]
    rows += [("even", datetime.date(2000 + 3 * y, 1, d), "SNWD", 5, "X") for y in range(10) for d in (1, 2)]
    rows += [("short", datetime.date(2000 + y, 7, 1), "SNWD", 0, None) for y in range(9)] + [("rain", datetime.date(2000, 1, 1), "PRCP", 9, None)]
    got = {(r.station_id, r.year): tuple(r)[2:] for r in cl.snow_cover_trend(spark.createDataFrame(rows, DAILY)).collect()}
    assert len(got) == 29
    assert all(got["up", 2000 + y] == (y + 1, 20, pytest.approx(10)) for y in range(10))
    assert all(got["even", 2000 + 3 * y] == (2, 2, 0) for y in range(10))
    assert all(got["short", 2000 + y] == (0, 1, None) for y in range(9))


def plain_bulletin(rows):
    value = {row[:4]: row[4] for row in rows if row[0].startswith("XQ") and row[3] != "SNWD"}
    usual = defaultdict(list)
    for (s, y, m, e), v in value.items():
        if 1991 <= y <= 2020:
            usual[s, m, e].append(v / 10)
    out = {}
    for year, month in {key[1:3] for key in value}:
        here = {(s, e): v for (s, y, m, e), v in value.items() if (y, m) == (year, month)}
        with_normal = {k: (v / 10, sum(usual[k[0], month, k[1]]) / len(usual[k[0], month, k[1]])) for k, v in here.items() if usual[k[0], month, k[1]]}
        warm = [v - n for (s, e), (v, n) in with_normal.items() if e == "TAVG"]
        wet = [both for (s, e), both in with_normal.items() if e == "PRCP"]
        records = []
        for element, sign in (("TMAX", 1), ("TMIN", -1)):
            fine = {k: sign * v for k, v in value.items() if k[3] == element and (element == "TMIN" or abs(v) <= 600)}
            before = {s: [v for (s2, y, m, _), v in fine.items() if s2 == s and m == month and y < year] for s, _ in here}
            records.append(sum((s, year, month, element) in fine and bool(b) and fine[s, year, month, element] > max(b) for s, b in before.items()))
        usual_rain = sum(n for _, n in wet)
        out[year, month] = [sum(warm) / len(warm) if warm else None, len(warm), 100 * sum(v for v, _ in wet) / usual_rain if usual_rain else None, *records]
    for (year, month), row in out.items():
        rank = 1 + sum(m == month and other[0] is not None and row[0] is not None and other[0] > row[0] + 1e-9 for (_, m), other in out.items())
        row.insert(1, rank if row[0] is not None else None)
    return out


def test_bulletin_equals_a_plain_version(spark):
    dice = random.Random(5)
    rows = [
        (s, y, m, e, float(dice.choice([0, 10, 20, 30, 40, 700] if e != "PRCP" else [0, 0, 15])))
        for s in ("XQ1", "XQ2", "XQ3", "YY1") for y in (1980, 1995, 2000, 2010, 2021, 2022) for m in (1, 7) for e in ("TMAX", "TMIN", "TAVG", "PRCP", "SNWD")
        if dice.random() < 0.7
    ] + [("XQ9", 2023, 5, "TMAX", 100.0)]
    got = {(r.year, r.month): list(r)[2:] for r in national_bulletin(spark.createDataFrame(rows, MONTHLY)).collect()}
    want = plain_bulletin(rows)
    assert got.keys() == want.keys() and got[2023, 5] == [None, None, 0, None, 0, 0]
    for key, row in want.items():
        assert got[key] == [None if v is None else pytest.approx(v) for v in row]


def test_history_gives_the_figures_of_any_time(spark):
    dice = random.Random(3)
    deliveries = [f"2020-01-{day:02d} 00:00:00" for day in (1, 2, 3, 4, 5)]
    parts = []
    for batch, time in enumerate(deliveries + deliveries[2:3]):  # two batches at one time
        lines = [
            record(s, 2000, m, e, {1: dice.choice([-9999, 10, 20, 35])})
            for s in ("XQM00000001", "XQM00000002") for m in (1, 2, 12) for e in ("TMAX", "TMIN", "TAVG", "PRCP", "WT01") if dice.random() < 0.4
        ]
        parts.append(lines_df(spark, [*lines, "not a record"], batch_id=batch, modified_at=time))
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.union(part)
    lines = lines.cache()
    versions = station_year_versions(lines).cache()
    for time in ["2019-12-31 00:00:00", *deliveries, "2030-01-01 00:00:00"]:
        moment = datetime.datetime.fromisoformat(time)
        want = archive.station_year_latest(lines.where(F.col("modified_at") <= F.lit(moment)))
        assert sorted(as_of(versions, moment).collect(), key=str) == sorted(want.collect(), key=str)
    by_year = defaultdict(list)
    for r in versions.orderBy("valid_from").collect():
        by_year[r.station_id, r.year].append(r)
    assert any(len(x) > 2 for x in by_year.values())
    for rows in by_year.values():
        assert all(a.valid_to == b.valid_from and tuple(a)[4:] != tuple(b)[4:] for a, b in zip(rows, rows[1:])) and rows[-1].valid_to is None


def test_figures_that_come_back_start_a_new_version(spark):
    days = [record("XQM00000001", 2000, 1, "TMAX", {1: v}) for v in (10, 10, 30, 10)]
    lines = [lines_df(spark, [line], batch_id=i, modified_at=f"2020-01-0{i + 1} 00:00:00") for i, line in enumerate(days)]
    got = station_year_versions(lines[3].union(lines[0]).union(lines[2]).union(lines[1])).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.tmax) for r in got] == [(1, 3, 1.0), (3, 4, 3.0), (4, None, 1.0)]


def test_forecasts_beat_repeated_readings(spark):
    dice, rows, off = random.Random(1), [], 0.0
    for i in range(1500):
        day = datetime.date(2018, 1, 1) + datetime.timedelta(i)
        off = 0.7 * off + dice.gauss(0, 3)
        if dice.random() < 0.9:
            rows.append(("s", day, 15 - 12 * math.cos(i / 58.1) + off))
    last = rows[-1][1]
    rows += [("new", last - datetime.timedelta(29), 21.0), ("gone", last - datetime.timedelta(30), 21.0)]
    days = spark.createDataFrame(rows, "station_id string, obs_date date, tmax double")
    split = datetime.date(2020, 1, 1)
    errors = forecast.holdout_errors(days, split)
    seen = {row[:2] for row in rows}
    pairs = [1 for s, d, _ in rows if d >= split for n in range(1, 8) if (s, d - datetime.timedelta(n)) in seen]
    assert errors["n_forecasts"] == len(pairs) and errors["model_mae"] < 0.85 * errors["repeated_mae"]
    got = {(r.station_id, r.forecast_date): r.tmax_est for r in forecast.forecasts(days).collect()}
    assert got.keys() == {(s, last + datetime.timedelta(n)) for s in ("s", "new") for n in range(1, 8)}
    assert all(v == pytest.approx(21) for (s, _), v in got.items() if s == "new")


def test_forecasts_join_no_readings(spark):
    rows = [("s", datetime.date(2018, 1, 1) + datetime.timedelta(i), 10.0 + i % 7) for i in range(60)]
    days = spark.createDataFrame(rows, "station_id string, obs_date date, tmax double")
    plan = forecast.forecasts(days)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Window" not in plan
