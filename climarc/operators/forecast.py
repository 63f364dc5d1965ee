"""Forecasts of the daily maximum temperature by damped persistence.

A station's forecast is what is usual there around that day of the year, plus a
part of how far the last reading was from usual.  The part is learned for each
number of days ahead.  Where a station has no usual value yet, its last reading
is repeated.

Every step gathers a station's readings, of which there is one a day at most, and
gives back a few rows for each station."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS_AHEAD = 7
#: Days on either side of a day of the year whose readings make its usual value.
AROUND = 15
#: Readings beyond this (°C) teach nothing.
BOUND = 60.0
EPOCH = date(1970, 1, 1)


def series(days: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A station's days, as numbers in order, and their readings."""
    number, tmax = days["obs_date"].cast(pa.int32()).to_numpy(), days["tmax"].to_numpy()
    order = np.argsort(number)
    return number[order], tmax[order]


def day_of_year(number: np.ndarray) -> np.ndarray:
    """From 0 on."""
    days = number.astype("datetime64[D]")
    return (days - days.astype("datetime64[Y]").astype("datetime64[D]")).astype(int)


def usual_values(number: np.ndarray, tmax: np.ndarray) -> np.ndarray:
    """Mean reading around each day of the year, NaN where there is none."""
    good = np.abs(tmax) <= BOUND
    doy = day_of_year(number[good])
    around = [
        np.convolve(np.pad(np.bincount(doy, weights, 366), AROUND, mode="wrap"), np.ones(2 * AROUND + 1), "valid")
        for weights in (tmax[good], np.ones(len(doy)))
    ]
    return np.divide(around[0], around[1], out=np.full(366, np.nan), where=around[1] > 0.5)


def departure(reading: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """How far readings are from usual; implausible ones count as usual."""
    return np.where(np.abs(reading) <= BOUND, reading - usual, 0 * usual)


def lagged(number: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of days ahead, the places of readings and of those made
    so many days before them."""
    for ahead in range(1, DAYS_AHEAD + 1):
        at = np.searchsorted(number, number - ahead)
        later = np.flatnonzero(number[at] == number - ahead)
        yield ahead, later, at[later]


def estimate(part: np.ndarray | float, reading: np.ndarray, usual_then: np.ndarray, usual: np.ndarray) -> np.ndarray:
    guess = usual + part * departure(reading, usual_then)
    return np.where(np.isnan(guess), reading, guess)


def learned_parts(days: DataFrame) -> list[float]:
    """The share of a departure that is left after 1, 2, ... days: least squares."""

    def products(days: pa.Table) -> pa.Table:
        number, tmax = series(days)
        off = departure(tmax, usual_values(number, tmax)[day_of_year(number)])
        rows = [(ahead, np.nansum(off[then] * off[now]), np.nansum(np.where(np.isnan(off[now]), 0, off[then] ** 2))) for ahead, now, then in lagged(number)]
        return pa.table(dict(zip(("ahead", "xy", "xx"), map(list, zip(*rows)))))

    sums = days.groupBy("station_id").applyInArrow(products, "ahead long, xy double, xx double")
    rows = sums.groupBy("ahead").agg(F.try_divide(F.sum("xy"), F.sum("xx")).alias("part")).collect()
    found = {row.ahead: row.part for row in rows}  # a row for each day ahead
    return [found.get(n) or 0.0 for n in range(1, DAYS_AHEAD + 1)]


def holdout_errors(days: DataFrame, split: date) -> dict:
    """Mean absolute errors for all readings from ``split`` on, of a model that
    learned from earlier ones only and of repeating the last reading."""
    parts = learned_parts(days.where(F.col("obs_date") < F.lit(split)))
    first = (split - EPOCH).days

    def errors(days: pa.Table) -> pa.Table:
        number, tmax = series(days)
        known = number < first
        usual = usual_values(number[known], tmax[known])[day_of_year(number)]
        model = repeated = n = 0
        for ahead, now, then in lagged(number):
            now, then = now[~known[now]], then[~known[now]]
            guess = estimate(parts[ahead - 1], tmax[then], usual[then], usual[now])
            model += np.abs(guess - tmax[now]).sum()
            repeated += np.abs(tmax[then] - tmax[now]).sum()
            n += len(now)
        return pa.table({"model": [float(model)], "repeated": [float(repeated)], "n": [n]})

    sums = days.groupBy("station_id").applyInArrow(errors, "model double, repeated double, n long")
    mean = [F.try_divide(F.sum(name), F.sum("n")).alias(f"{name}_mae") for name in ("model", "repeated")]
    return sums.agg(*mean, F.coalesce(F.sum("n"), F.lit(0)).alias("n_forecasts")).first().asDict()


def forecasts(days: DataFrame, recent_days: int = 30) -> DataFrame:
    """The next seven days at every station with a reading on any of the
    ``recent_days`` that end with the latest day of ``days(station_id, obs_date,
    tmax)``, which has one row per station and day.  Readings of more than a week
    before a day count as a week old."""
    parts = np.array(learned_parts(days))
    latest = days.select(F.max(F.unix_date("obs_date"))).first()[0]

    def following(days: pa.Table) -> pa.Table:
        number, tmax = series(days)
        ahead = np.arange(1, DAYS_AHEAD + 1) if latest - number[-1] < recent_days else np.arange(0)
        wanted = latest + ahead
        usual = usual_values(number, tmax)
        part = parts[np.minimum(wanted - number[-1], DAYS_AHEAD) - 1]
        guess = estimate(part, tmax[-1], usual[day_of_year(number[-1:])], usual[day_of_year(wanted)])
        station = pa.array([days["station_id"][0].as_py()] * len(ahead), pa.string())
        return pa.table({"station_id": station, "forecast_date": pa.array(wanted.astype(np.int32)).cast(pa.date32()), "tmax_est": guess})

    return days.groupBy("station_id").applyInArrow(following, "station_id string, forecast_date date, tmax_est double")
