"""Climate indices against plain implementations and hand-worked cases."""

import datetime
import math
import random
from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pytest

from climarc.functions.distributions import gamma_tails, normal_quantile
from climarc.operators import indices, quality

MONTHLY = "station_id string, year int, month int, element string, value double"
DAILY = "station_id string, obs_date date, element string, value int, qflag string"
STATIONS = "station_id string, name string, latitude double, longitude double"


def gamma_below(shape, x, steps=20_000):
    """Simpson's rule over the density of t = v ** m, which is smooth at 0."""
    m = math.ceil(4 / shape)
    v = np.linspace(0, x ** (1 / m), 2 * steps + 1)
    y = m * v ** (m * shape - 1) * np.exp(-(v**m))
    return (y[0] + y[-1] + 4 * y[1::2].sum() + 2 * y[2:-1:2].sum()) * v[-1] / (6 * steps) / math.gamma(shape)


def test_gamma_probabilities():
    cases = [(k / 3, x) for k in range(1, 40) for x in (0.01, 0.7, 3.0, 9.5, 20.0)]
    below, above = gamma_tails(*np.array(cases).T)
    assert below + above == pytest.approx(np.ones(len(cases)))
    assert below == pytest.approx([gamma_below(*case) for case in cases], abs=1e-6)
    # Whole shapes have a sum over Poisson probabilities; far tails keep their digits.
    for shape, x in ((3, 80.0), (50, 200.0), (2000, 1800.0), (2000, 2300.0), (90_000, 90_500.0)):
        logs = [n * math.log(x) - x - math.lgamma(n + 1) for n in range(shape)]
        assert gamma_tails(np.array([float(shape)]), np.array([x]))[1][0] == pytest.approx(math.fsum(map(math.exp, logs)), rel=1e-7)


def test_gamma_probabilities_of_large_shapes_continue_those_of_smaller_ones():
    for off in (-3, -1, 0, 1e-3, 1, 3):
        under, over = (gamma_tails(np.array([s]), np.array([s + off * math.sqrt(s)]))[0][0] for s in (99_999.0, 100_001.0))
        assert under == pytest.approx(over, abs=1e-7)
    x = np.linspace(0.999, 1.001, 2001) * 1e9
    assert (np.diff(gamma_tails(np.full(2001, 1e9), x)[0]) >= 0).all()


def test_normal_quantiles():
    below = np.array([1e-12, 0.2, 0.5, 0.8, 1.0])
    above = np.array([1.0, 0.8, 0.5, 0.2, 1e-12])
    assert normal_quantile(below, above) == pytest.approx([-7.0344838, -0.8416212, 0, 0.8416212, 7.0344838])


def test_drought_index_matches_a_plain_computation(spark):
    rng = random.Random(4)
    rows = [("s", y, m, "PRCP", float(rng.choice([0, 0, 1.5, 7, 30.3]))) for y in range(1990, 2015) for m in range(1, 13) if rng.random() < 0.95]
    rows += [("dry", y, m, "PRCP", 0.0) for y in (2000, 2001) for m in range(1, 13)] + [("even", y, m, "PRCP", 5.0) for y in (2000, 2001) for m in range(1, 13)]
    rows += [("one", 2000, m, "PRCP", m / 10) for m in (1, 2, 3)] + [("s", 1989, 12, "PRCP", -4.0), ("s", 1989, 12, "SNOW", 9.0)]
    known = {(s, 12 * y + m): v for s, y, m, e, v in rows if e == "PRCP" and v >= 0}
    sums = {(s, at): round(10 * (v + known[s, at - 1] + known[s, at - 2])) for (s, at), v in known.items() if (s, at - 1) in known and (s, at - 2) in known}
    groups = defaultdict(list)
    for (s, at), total in sums.items():
        groups[s, at % 12].append(total)
    got = indices.drought_index(spark.createDataFrame(rows, MONTHLY)).collect()
    assert len(got) == len(sums)
    for r in got:
        total, group = sums[r.station_id, 12 * r.year + r.month], groups[r.station_id, r.month % 12]
        assert r.prcp_3m == pytest.approx(total / 300)
        wet = [x / 300 for x in group if x]
        if len(set(wet)) < 2:
            assert r.spi is None
            continue
        mean = sum(wet) / len(wet)
        a = math.log(mean) - sum(map(math.log, wet)) / len(wet)
        shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
        q = 1 - len(wet) / len(group)
        p = q + (1 - q) * (gamma_below(shape, total / 300 * shape / mean) if total else 0)
        assert r.spi == pytest.approx(NormalDist().inv_cdf(p) if p else -37, abs=1e-4 if p else 1)
    ranked = sorted((r.station_id, r.month, r.prcp_3m, r.spi) for r in got if r.spi is not None)
    assert all(a[3] <= b[3] for a, b in zip(ranked, ranked[1:]) if a[:2] == b[:2])


def test_warm_and_cold_shares_match_a_plain_computation(spark):
    rng = random.Random(7)
    days = [datetime.date(y, 1, 1) + datetime.timedelta(d) for y in (1990, 1991, 1992, 2000, 2020, 2021) for d in range(366)]
    near = [d for d in days if (d.month, d.day) >= (12, 27) or d.month == 1 and d.day < 6 or d.month == 2 and d.day > 25 or d.month == 3 and d.day < 4]
    rows = {(d, e): (s, d, e, rng.randint(0, 6), "X" if rng.random() < 0.1 else None) for s in "s" for d in near for e in ("TMAX", "TMIN", "PRCP") if rng.random() < 0.8}
    rows = list(rows.values()) + [("new", datetime.date(2022, 5, 5), "TMAX", 1, None), ("max", datetime.date(2000, 5, 5), "TMAX", 1, None)]
    number = lambda d: (datetime.date(2001, d.month, d.day) - datetime.date(2001, 1, 1)).days
    good = [r for r in rows if r[4] is None and r[2] != "PRCP" and (r[1].month, r[1].day) != (2, 29)]
    counts = defaultdict(lambda: {"TMAX": [], "TMIN": []})
    for s, d, e, v, _ in good:
        base = sorted(x for t, b, f, x, _ in good if (t, f) == (s, e) and 1991 <= b.year <= 2020 and (number(b) - number(d) + 2) % 365 <= 4)
        if base:
            limit = base[-(-len(base) * (9 if e == "TMAX" else 1) // 10) - 1]
            counts[s, d.year][e].append(v > limit if e == "TMAX" else v < limit)
    share = lambda x: pytest.approx(100 * sum(x) / len(x)) if x else None
    got = {(r.station_id, r.year): r for r in indices.warm_day_cold_night_shares(spark.createDataFrame(rows, DAILY)).collect()}
    assert got.keys() == counts.keys() and ("new", 2022) not in got and got["max", 2000].cold_nights_pct is None
    for key, both in counts.items():
        assert (got[key].warm_days_pct, got[key].cold_nights_pct) == (share(both["TMAX"]), share(both["TMIN"]))


def daily(spark, series, start="2000-01-01", station="s", element="TMAX"):
    first = datetime.date.fromisoformat(start)
    return spark.createDataFrame([(station, first + datetime.timedelta(i), element, v, None) for i, v in enumerate(series) if v is not None], DAILY)


def failed(rows):
    return sorted((r.failed_check, r.element, str(r.obs_date)) for r in quality.failed_checks(rows).collect())


def test_spikes_need_both_neighbours(spark):
    assert failed(daily(spark, [0, 250, 0, -250, 10, None, 900, 650, 900])) == [("spike", "TMAX", f"2000-01-0{day}") for day in (2, 4, 8)]
    assert failed(daily(spark, [0, 250, 1, 260, 520])) == []


def test_streaks_skip_missing_days(spark):
    assert len(failed(daily(spark, [5, None] * 10 + [5] * 10 + [6]))) == 20
    assert failed(daily(spark, [5] * 19 + [6] + [5] * 19)) == []


def test_crossed_days_and_copied_months(spark):
    crossed = daily(spark, [5, 9]).union(daily(spark, [6, 9], element="TMIN")).union(daily(spark, [1, 1], element="TAVG"))
    assert failed(crossed) == [("order", "TMAX", "2000-01-01"), ("order", "TMIN", "2000-01-01")]
    month = [i * 7 % 50 for i in range(20)]
    twice = daily(spark, month).union(daily(spark, month, "2003-05-01"))
    assert len(failed(twice)) == 40 and {x[0] for x in failed(twice)} == {"copied_month"}
    assert failed(twice.union(daily(spark, [1], "2003-05-30"))) == []
    assert failed(daily(spark, month[:19]).union(daily(spark, month[:19], "2003-05-01"))) == []
    assert failed(daily(spark, month).union(daily(spark, month, "2003-05-02"))) == []
    assert failed(daily(spark, month).union(daily(spark, month, station="t")).union(daily(spark, month, element="TMIN"))) == []


@pytest.mark.parametrize(
    "zone,t,mm",
    [
        ("A", [18.0] * 12, [100] * 12),
        ("C", [5, 5, 8, 12, 16, 19, 21, 20, 17, 13, 8, 0.1], [60] * 12),
        ("D", [-9, -7, 0, 8, 14, 18, 20, 18, 12, 6, 0, 0], [50] * 12),
        ("ET", [-20] * 6 + [10] + [-20] * 5, [30] * 12),
        ("EF", [-20] * 11 + [0], [30] * 12),
        ("BW", [20] * 12, [0] * 12),
        # 480 mm a year: steppe where it falls in summer, none where it falls in winter.
        ("BS", [10] * 3 + [20] * 6 + [10] * 3, [0] * 3 + [80] * 6 + [0] * 3),
        ("C", [10] * 3 + [20] * 6 + [10] * 3, [80] * 3 + [0] * 6 + [80] * 3),
        # Half-years of equal warmth: April to September count as summer.
        ("BS", [15, 14, 16, 16, 14, 15] * 2, [0] * 3 + [80] * 6 + [0] * 3),
    ],
)
def test_climate_zones(spark, zone, t, mm):
    rows = [("s", m + 1, e, float(v)) for m in range(12) for e, v in (("TAVG", t[m]), ("PRCP", mm[m] * 12 / 365), ("TMAX", 99))]
    stations = spark.createDataFrame([("s", "Here", 1.0, 2.0), ("u", "Unknown", 1.0, 2.0)], STATIONS)
    normals = spark.createDataFrame(rows + [("u", 1, "TAVG", 1.0)], "station_id string, month int, element string, normal double")
    (row,) = indices.climate_zones(normals, stations).collect()
    assert (row.station_id, row.name, row.zone) == ("s", "Here", zone) and row.annual_mm == pytest.approx(sum(mm))


def test_checks_sort_readings_once(spark):
    plan = quality.failed_checks(daily(spark, [0, 250, 0]))._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Sort [") == 1
