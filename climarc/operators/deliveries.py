"""What deliveries changed: versions of the same monthly record compared.

A record (station, year, month, element) can be delivered again and again.
Its lines are its versions, in the order of their delivery.  Versions are
compared by a digest of their readings, so the comparisons move a few bytes a
line instead of whole lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climarc.functions import records as rec
from climarc.operators.decode import KEY, record_headers, with_body

ORDER = ["modified_at", "batch_id", "line_no", "file"]


def report(lines: DataFrame) -> DataFrame:
    """One row per delivery: its files and lines, and the lines by what they
    brought.

    A record line is new if it is the first version of its record, repeated if
    its readings equal those of the version just before it, and revised
    otherwise.  Versions are sorted per record, not per station: a station with
    a large share of all lines spreads over as many groups as it has records."""
    body = F.col("body")
    per_file = with_body(lines).groupBy("batch_id", "file").agg(
        F.count("*").alias("n_lines"),
        F.count_if(rec.is_blank(body)).alias("n_blank"),
        F.count_if(~rec.is_blank(body) & ~rec.is_record(body)).alias("n_bad"),
    )
    totals = per_file.groupBy("batch_id").agg(F.count("*").alias("n_files"), *[F.sum(c).alias(c) for c in ("n_lines", "n_blank", "n_bad")])

    versions = record_headers(lines).select(*KEY, *ORDER, rec.readings_digest(body).alias("digest"))
    before = F.lag("digest").over(Window.partitionBy(*KEY).orderBy(*ORDER))
    kinds = versions.select("batch_id", "digest", before.alias("before")).groupBy("batch_id").agg(
        F.count_if(F.col("before").isNull()).alias("n_new"),
        F.count_if(F.col("before") == F.col("digest")).alias("n_repeated"),
        F.count_if(F.col("before") != F.col("digest")).alias("n_revised"),
    )
    brought = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_new", "n_repeated", "n_revised")]
    return totals.join(kinds, "batch_id", "left").select("batch_id", "n_files", "n_lines", "n_blank", "n_bad", *brought)


def revisions(headers: DataFrame) -> DataFrame:
    """Days whose reading differs between versions of a record, with the number
    of distinct values and the earliest and latest one; a missing reading
    counts as a value.

    Only records whose versions have different digests are cut into days, so
    the bulk of the archive, delivered once or unchanged, is never expanded."""
    digests = headers.select(*KEY, rec.readings_digest(F.col("body")).alias("digest"))
    changed = digests.groupBy(*KEY).agg(F.min("digest").alias("least"), F.max("digest").alias("most")).where("least != most")
    lines = headers.join(changed.select(*KEY), KEY, "left_semi")
    days = lines.select(*KEY, *ORDER, F.posexplode(rec.readings_array(F.col("body"))).alias("pos", "value"))
    day = F.col("pos") + 1
    month_days = F.day(F.last_day(F.make_date(F.col("year"), F.col("month"), F.lit(1))))
    dated = days.where((F.col("year") >= 1) & (day <= month_days)).withColumn("obs_date", F.make_date("year", "month", day))
    order = F.struct(*ORDER, "value")
    versions = (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).cast("int")
    found = dated.groupBy("station_id", "obs_date", "element").agg(
        versions.alias("n_versions"), F.min(order).alias("first"), F.max(order).alias("last")
    )
    return found.where("n_versions >= 2").select(
        "station_id", "obs_date", "element", "n_versions", F.col("first.value").alias("earliest_value"), F.col("last.value").alias("latest_value")
    )
