"""Decoding delivered daily lines into monthly records.

A line (minus one trailing carriage return) is a *record* when it has at
least 21 characters, no space in the station id (1-11) or the element
(18-21), and digits for year and month (12-17) with a month of 1-12.  Blank
lines (empty or only spaces) are ignored; every other line is quarantined
with the first check it fails, so records + quarantined + blank = all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climarc.functions import records as rec
from climarc.functions.stats import by_kind, rounded_ratio

ORIGIN = ["file", "batch_id", "line_no", "modified_at"]
KEY = ["station_id", "year", "month", "element"]


def with_body(lines: DataFrame) -> DataFrame:
    """Adds ``body``: the line without one trailing carriage return."""
    return lines.withColumn("body", rec.strip_cr(F.col("line")))


def record_headers(lines: DataFrame) -> DataFrame:
    """Record lines with their origin, header fields and ``body``; the day
    slots are left undecoded so that callers decode only what they keep."""
    body = F.col("body")
    h = rec.header_fields(body)
    return with_body(lines).where(rec.is_record(body)).select(*ORIGIN, *[h[k].alias(k) for k in KEY], "body")


def decode_flags(df: DataFrame, keep: list[str]) -> DataFrame:
    """Decode ``body`` into ``readings``, ``mflags``, ``qflags``, ``sflags``."""
    slots = F.col("slots")
    return df.select(*keep, "body", rec.day_slots(F.col("body")).alias("slots")).select(
        *keep,
        rec.readings_array(F.col("body")).alias("readings"),
        rec.flags_array(slots, 5).alias("mflags"),
        rec.flags_array(slots, 6).alias("qflags"),
        rec.flags_array(slots, 7).alias("sflags"),
    )


def decode_records(lines: DataFrame) -> DataFrame:
    """One typed row per record line, repeats and re-deliveries included."""
    return decode_flags(record_headers(lines), [*ORIGIN, *KEY])


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not records, exactly as read, with a reason."""
    body = F.col("body")
    return (
        with_body(lines)
        .where(~rec.is_blank(body))
        .select("file", "batch_id", "line_no", "line", rec.reject_reason(body).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def record_values(headers: DataFrame, *also: str) -> DataFrame:
    """Per record, the monthly statistic in tenths of the raw unit.

    TMAX-like elements (last letter X) take the largest reading, TMIN-like (N)
    the smallest, the rest the mean rounded half-even to 0.1 raw unit.  ``n`` is
    the number of readings; ``m10`` is null when there are none.  The line is
    dropped unless ``also`` names it."""
    keep = [*[c for c in headers.columns if c != "body"], *also]
    s = F.col("summary")
    el = F.col("element")
    m10 = by_kind(el, s["largest"].cast("long") * 10, s["smallest"].cast("long") * 10, rounded_ratio(s["total"] * 10, s["n"]))
    return headers.select(*keep, rec.line_summary(F.col("body")).alias("summary")).select(*keep, s["n"].alias("n"), m10.alias("m10"))
