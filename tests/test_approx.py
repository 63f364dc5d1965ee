"""Approximate statistics against exact brute force on the small tables."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from climarc.operators import climate as cl
from climarc.plans.climate import current_daily
from climarc.sources import inputs


def _daily(spark, small_dir):
    return current_daily(inputs.dly_lines(spark, small_dir)).cache()


def _within(values, q, got):
    """``got`` (°C) is a reading whose rank is within tolerance of the exact
    q-quantile rank ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v / 10 == got]
    return any(abs(r - exact) <= tol for r in ranks)


def test_reporting_stations_within_five_percent(spark, small_dir):
    daily = _daily(spark, small_dir)
    est = {r["year"]: r["n_stations_est"] for r in cl.approx_reporting_stations(daily).collect()}
    exact = {r["y"]: r["n"] for r in daily.groupBy(F.year("obs_date").alias("y")).agg(F.count_distinct("station_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_daily_quantiles_within_rank_tolerance(spark, small_dir):
    daily = _daily(spark, small_dir)
    values = defaultdict(list)
    for r in daily.where("element = 'TMAX'").select("station_id", F.year("obs_date").alias("y"), "value").collect():
        values[(r["station_id"], r["y"])].append(r["value"])
    rows = cl.approx_daily_quantiles(daily).collect()
    assert len(rows) == len(values)
    for r in rows:
        v = values[(r["station_id"], r["year"])]
        assert r["n_days"] == len(v)
        assert _within(v, 0.5, r["p50"]) and _within(v, 0.95, r["p95"])


def test_national_quantiles_within_rank_tolerance(spark, small_dir):
    daily = _daily(spark, small_dir)
    values = defaultdict(list)
    rows_in = daily.where("station_id LIKE 'XQ%' AND element IN ('TMAX', 'TMIN', 'PRCP')")
    for r in rows_in.select(F.year("obs_date").alias("y"), "element", "value").collect():
        values[(r["y"], r["element"])].append(r["value"])
    rows = cl.approx_national_daily_quantiles(daily).collect()
    assert len(rows) == len(values)
    for r in rows:
        v = values[(r["year"], r["element"])]
        assert r["n_readings"] == len(v)
        assert all(_within(v, q, r[c]) for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")))
