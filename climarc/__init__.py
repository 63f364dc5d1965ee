"""climarc: Spark jobs for a daily weather-station archive.

The archive arrives as fixed-width monthly record lines (one file per station,
re-delivered over time), a fixed-width station list and a near-real-time feed
of single daily readings.  The package turns them into station-year, national
and map-ready tables with plain DataFrame operations, so Catalyst plans the
scans, shuffles and joins.

Sub-packages:

* ``functions`` -- column expressions (fixed-width decoding, exact rounding,
  great-circle distance, bands).
* ``sources``   -- readers for the raw tables and the stored result tables.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the archive and feed jobs.
"""

ELEMENTS = ("TMAX", "TMIN", "TAVG", "PRCP", "SNWD")
