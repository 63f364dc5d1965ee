"""Consistency checks over daily temperature readings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climarc.functions import records as rec

TEMPERATURES = ("TMAX", "TMIN", "TAVG")
FAILED = "station_id string, obs_date date, element string, failed_check string, value int, qflag string"


def failed_checks(daily: DataFrame, jump: int = 250, streak: int = 20, copied: int = 20) -> DataFrame:
    """One row per reading and check it fails, with the flag it came with.

    order         the day's maximum is below its minimum; both fail
    spike         ``jump`` tenths of a degree or more above, or below, both the
                  day before and the day after
    streak        one of ``streak`` or more successive readings with one value;
                  days without a reading are skipped
    copied_month  another month of the station and element has the same readings
                  on the same days, ``copied`` of them at least; both fail

    ``daily`` has one row per station, day and element.  Every check looks at one
    station only, so rows are shuffled and sorted once, by station, and a station
    has no more of them than days."""

    def check(days: pa.Table) -> pa.Table:
        element = np.searchsorted(sorted(TEMPERATURES), days["element"].to_numpy().astype(str))
        date = days["obs_date"].cast(pa.int32()).to_numpy()
        order = np.lexsort((date, element))
        series = element[order], date[order], days["value"].to_numpy().astype(np.int64)[order]
        failed = {
            "order": _crossed(*series),
            "spike": _spikes(*series, jump),
            "streak": _streaks(*series, streak),
            "copied_month": _copied_months(*series, copied),
        }
        found = [days.take(order[rows]).append_column("failed_check", pa.array([name] * int(rows.sum()), pa.string())) for name, rows in failed.items()]
        return pa.concat_tables(found).select(["station_id", "obs_date", "element", "failed_check", "value", "qflag"])

    rows = daily.where(F.col("element").isin(*TEMPERATURES)).select("station_id", "obs_date", "element", "value", "qflag")
    return rows.groupBy("station_id").applyInArrow(check, FAILED)


# The checks below get one station's readings by element and date, and return
# which of them fail.


def _crossed(element: np.ndarray, date: np.ndarray, value: np.ndarray) -> np.ndarray:
    highest, lowest = (np.flatnonzero(element == sorted(TEMPERATURES).index(name)) for name in ("TMAX", "TMIN"))
    _, a, b = np.intersect1d(date[highest], date[lowest], return_indices=True)
    a, b = highest[a], lowest[b]
    failed = np.zeros(len(value), bool)
    crossed = value[a] < value[b]
    failed[a[crossed]] = failed[b[crossed]] = True
    return failed


def _spikes(element: np.ndarray, date: np.ndarray, value: np.ndarray, jump: int) -> np.ndarray:
    failed = np.zeros(len(value), bool)
    next_day = (np.diff(element) == 0) & (np.diff(date) == 1)
    rise = np.diff(value)
    before, after = rise[:-1], -rise[1:]
    failed[1:-1] = next_day[:-1] & next_day[1:] & ((np.minimum(before, after) >= jump) | (np.maximum(before, after) <= -jump))
    return failed


def _streaks(element: np.ndarray, date: np.ndarray, value: np.ndarray, streak: int) -> np.ndarray:
    run = np.cumsum(np.r_[False, (np.diff(element) != 0) | (np.diff(value) != 0)])
    return np.bincount(run)[run] >= streak


def _copied_months(element: np.ndarray, date: np.ndarray, value: np.ndarray, copied: int) -> np.ndarray:
    days = date.astype("datetime64[D]")
    month = days.astype("datetime64[M]")
    at = np.cumsum(np.r_[False, (np.diff(element) != 0) | (np.diff(month).astype(int) != 0)])
    readings = np.full((at[-1] + 1, 1 + rec.DAYS), rec.MISSING, np.int64)
    readings[at, 0] = element
    readings[at, 1 + (days - month.astype("datetime64[D]")).astype(int)] = value
    long = np.flatnonzero(np.bincount(at) >= copied)
    _, same, n = np.unique(readings[long], axis=0, return_inverse=True, return_counts=True)
    failed = np.zeros(len(readings), bool)
    failed[long] = n[same.reshape(-1)] > 1
    return failed[at]
