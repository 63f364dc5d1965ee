"""Reading and writing of the original text files.

Station files (``<station id>.dly``) and station lists are plain text.  Only a
line feed ends a line: carriage returns and blank lines are kept, and so is a
last line without one.  Files are read in splits like any text, whatever their
size.  Line numbers come from the order of rows inside a split and the number
of lines in the splits before it.

Delivered files are laid out as ``<root>/batch_id=<n>/<file>``; the batch
comes from partition discovery and ``modified_at`` from the file's own
modification time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    split = ["path", "start"]
    lines = spark.read.option("lineSep", "\n").text(root).select(
        "*",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.monotonically_increasing_id().alias("row"),
    )
    splits = lines.groupBy(*split).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("start")) - F.col("n")
    numbered = lines.join(splits.withColumn("before", before), split)
    return numbered.withColumn("line_no", (F.col("before") + F.col("row") - F.col("first") + 1).cast("int")).withColumnRenamed("value", "line")


def scan_daily_files(spark: SparkSession, root: str) -> DataFrame:
    """Delivered station files under ``root`` as dly_lines rows."""
    return _numbered_lines(spark, root).select("file", F.col("batch_id").cast("long").alias("batch_id"), "line_no", "modified_at", "line")


def scan_station_files(spark: SparkSession, root: str) -> DataFrame:
    """Station list files under ``root`` as station_lines rows."""
    return _numbered_lines(spark, root).select("file", "line_no", "line")


def write_text_files(rows: DataFrame, root: str, order_by: list[str], end_last_line: bool = True) -> int:
    """Write ``rows(path, line, ...)`` to the text files ``<root>/<path>`` and
    return their number.

    A file's lines are written one after the other in the given order, so no
    file has to fit in memory.  A repeated task writes the same file again.
    Without ``end_last_line`` a last line that isn't empty gets no line feed."""
    target = root if "://" in root or root.startswith("file:") else f"file://{root}"

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(target)
        out, path, last = None, None, ""
        for frame in frames:
            for name, line in zip(frame["path"], frame["line"]):
                if name != path:
                    if out is not None:
                        out.write(b"\n" if end_last_line or not last else b"")
                        out.close()
                    path = name
                    system.create_dir(f"{base}/{name}".rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                    yield pd.DataFrame({"path": [name]})
                else:
                    out.write(b"\n")
                out.write(line.encode())
                last = line
        if out is not None:
            out.write(b"\n" if end_last_line or not last else b"")
            out.close()

    dealt = rows.repartition("path").sortWithinPartitions("path", *order_by).select("path", "line")
    return dealt.mapInPandas(write, "path string").count()
