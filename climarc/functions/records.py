"""Fixed-width daily record layout as Spark column expressions.

A record line holds the station id (characters 1-11), year (12-15), month
(16-17), element (18-21) and 31 day slots of 8 characters from character 22:
a right-aligned value of 5 characters (-9999 = missing) followed by the
measurement, quality and source flags.  A line is cut into its slots once, by
``day_slots``, and each slot is decoded by the same small built-in expression.
31 expressions side by side make a method too large for the JVM to compile.

Where only a summary of the readings is wanted, lines of the usual form are read
in batches of Arrow data, and the expressions decode the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

DAYS = 31
SLOT_START = 22
SLOT_WIDTH = 8
MISSING = -9999
RECORD_WIDTH = SLOT_START - 1 + DAYS * SLOT_WIDTH  # 269 characters

# A cast to int skips control characters and decimals; a reading has neither.
_NOT_IN_READING = r"[\x00-\x1F\x7F.]"
_IN_VALUE = r"(?s)(?<=^(?:.{8}){0,30}.{0,4})"
# A day slot; the group is its value, or nothing if no reading looks like it.
_VALUE = r"(?s)(?:([^\x00-\x1F\x7F.]{5})|.{5}).{0,3}"

_SUMMARY = StructType().add("n", IntegerType()).add("total", LongType()).add("largest", IntegerType()).add("smallest", IntegerType())


def strip_cr(line: Column) -> Column:
    """The line minus one trailing carriage return (exactly one)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(body: Column) -> Column:
    """Empty or only spaces (after the carriage return is removed)."""
    return F.length(F.trim(body)) == 0


def header_fields(body: Column) -> dict[str, Column]:
    """Station id, year, month and element cut from the first 21 characters."""
    return {
        "station_id": F.substring(body, 1, 11),
        "year": F.substring(body, 12, 4).try_cast("int"),
        "month": F.substring(body, 16, 2).try_cast("int"),
        "element": F.substring(body, 18, 4),
    }


def reject_reason(body: Column) -> Column:
    """Null for a record line, else the first check the line fails."""
    month = F.substring(body, 16, 2)
    return (
        F.when(F.length(body) < 21, F.lit("shorter than the 21-character header"))
        .when(F.instr(F.substring(body, 1, 11), " ") > 0, F.lit("space in station id"))
        .when(~F.substring(body, 12, 6).rlike("^[0-9]{6}$"), F.lit("year or month not digits"))
        .when(~month.try_cast("int").between(1, 12), F.lit("month outside 1-12"))
        .when(F.instr(F.substring(body, 18, 4), " ") > 0, F.lit("space in element"))
    )


def is_record(body: Column) -> Column:
    return reject_reason(body).isNull()


def day_slots(body: Column) -> Column:
    """The 31 day slots as ``array<string>``, cut short or empty beyond the end
    of the line.  Characters that no reading has become ``?`` in values."""
    days = F.substring(body, SLOT_START, DAYS * SLOT_WIDTH)
    odd = days.rlike(_NOT_IN_READING)
    clean = F.when(odd, F.regexp_replace(days, _IN_VALUE + _NOT_IN_READING, "?")).otherwise(days)
    slots = F.regexp_extract_all(clean, F.lit("(?s).{1,8}"), F.lit(0))
    return F.slice(F.concat(slots, F.array_repeat(F.lit(""), DAYS)), 1, DAYS)


def reading(slot: Column) -> Column:
    """Integer reading of a day slot: null when it is blank, cut short by the
    line's end, not an integer, or -9999."""
    value = F.when(F.length(slot) >= 5, F.substring(slot, 1, 5).try_cast("int"))
    return F.nullif(value, F.lit(MISSING))


def flag(slot: Column, offset: int) -> Column:
    """Flag character at ``offset`` (5 measurement, 6 quality, 7 source) of a
    day slot; null when a space or beyond the end of the line.  Case is kept."""
    return F.nullif(F.rtrim(F.substring(slot, offset + 1, 1)), F.lit(""))


def readings_array(body: Column) -> Column:
    """The 31 readings of a line as ``array<int>``, by the rules of ``reading``.
    All values are cut and cast at once, which takes a third of the time that
    decoding slot by slot does."""
    days = F.substring(body, SLOT_START, DAYS * SLOT_WIDTH)
    values = F.regexp_extract_all(days, F.lit(_VALUE), F.lit(1)).try_cast("array<int>")
    found = F.transform(values, lambda value: F.when(value != MISSING, value))
    padded = F.slice(F.concat(found, F.array_repeat(F.lit(None).cast("int"), DAYS)), 1, DAYS)
    return F.when(F.length(days) == DAYS * SLOT_WIDTH, found).otherwise(padded)


def readings_digest(body: Column) -> Column:
    """64-bit digest of the 31 readings, flags left out.  Hashing skips nulls,
    so missing readings take part as -9999, which no reading can be."""
    return F.xxhash64(F.transform(readings_array(body), lambda value: F.coalesce(value, F.lit(MISSING))))


def flags_array(slots: Column, offset: int) -> Column:
    return F.transform(slots, lambda slot: flag(slot, offset))


def reading_summary(values: Column) -> dict[str, Column]:
    """Count, sum, largest and smallest of a readings array, nulls skipped."""
    present = F.array_compact(values)
    n = F.coalesce(F.size(present), F.lit(0))
    total = F.aggregate(present, F.lit(0).cast("long"), lambda a, v: a + v)
    return {"n": n, "total": F.when(n > 0, total), "largest": F.array_max(values), "smallest": F.array_min(values)}


def _plain_readings(lines: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Readings (lines x days), and which lines have 31 whole slots, each with
    spaces, perhaps a minus, and digits.  Readings of other lines mean nothing."""
    ends = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset : lines.offset + len(lines) + 1]
    whole = np.diff(ends) >= RECORD_WIDTH
    data = np.frombuffer(lines.buffers()[2] or b"", np.uint8)
    if not whole.any():
        return np.zeros((len(lines), DAYS), np.int32), whole
    starts = np.where(whole, ends[:-1], ends[:-1][whole][0])
    text = np.lib.stride_tricks.sliding_window_view(data, RECORD_WIDTH)[starts]
    plain = whole & (text < 128).all(axis=1)
    slots = text[:, SLOT_START - 1 :].reshape(-1, DAYS, SLOT_WIDTH)
    value = np.zeros(slots.shape[:2], np.int32)
    begun, minus, good = (np.zeros(value.shape, bool) for _ in range(3))
    good[:] = True
    for place in range(5):
        char = slots[:, :, place]
        digit = char - np.uint8(48)  # wraps round below "0"
        is_digit, is_minus = digit < 10, char == 45
        good &= is_digit | (~begun & (is_minus | (char == 32)))
        begun |= is_digit | is_minus
        minus |= is_minus
        value = value * 10 + np.where(is_digit, digit, 0)
    good &= is_digit
    return np.where(minus, -value, value), plain & good.all(axis=1)


@F.arrow_udf(_SUMMARY)
def _plain_summary(lines: pa.Array) -> pa.Array:
    """``reading_summary`` of lines of the usual form, null for others."""
    values, plain = _plain_readings(lines.cast(pa.binary()))
    present = values != MISSING
    n = present.sum(axis=1, dtype=np.int32)
    limit = np.iinfo(np.int32)
    columns = [
        np.where(present, values, 0).sum(axis=1, dtype=np.int64),
        np.where(present, values, limit.min).max(axis=1),
        np.where(present, values, limit.max).min(axis=1),
    ]
    fields = [pa.array(n), *[pa.array(column, mask=n == 0) for column in columns]]
    return pa.StructArray.from_arrays(fields, ["n", "total", "largest", "smallest"], mask=pa.array(~plain))


def line_summary(body: Column) -> Column:
    """``reading_summary`` of a line's readings, as one struct."""
    slowly = F.struct(*[value.alias(name) for name, value in reading_summary(readings_array(body)).items()])
    return F.coalesce(_plain_summary(body.cast("binary")), slowly)
