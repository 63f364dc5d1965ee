"""Helpers the text operators share: stored intermediate tables, reading of
text columns, and splitting of large groups."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.session import shared_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def new_folder(df: DataFrame, name: str) -> str:
    """A fresh folder name below the cluster's shared folder."""
    return f"{shared_dir(df.sparkSession)}/climarc-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage and survives the loss of any executor."""
    path = new_folder(df, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Write ``df`` sorted and in buckets by ``key``, and read it back.

    Tables stored so are joined and grouped on the key without a shuffle.  The
    number of buckets is the session's number of shuffle partitions.  The
    table's name is needed to write it only, and doesn't stay in the catalog."""
    spark, table = df.sparkSession, f"buckets_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.options(compression="zstd", path=new_folder(df, name)).saveAsTable(table, format="parquet")
    written = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return written


def bound_batches(spark: SparkSession) -> None:
    """Let Spark send texts to Python in batches of a few megabytes.

    By default a batch has 10,000 rows however long they are.  A bound that
    the session already has stays."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(4 << 20))


def utf8(text: str | Column) -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit("")).cast("binary")


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that none clashes with a helper column."""
    return F.struct(*[F.col(f"`{name}`") for name in df.columns])


def row_key(*columns: str) -> Column:
    """A 64-bit key for a row's content, never null.  Rows with equal content
    share it, so whatever is found for the key holds for each of them."""
    return F.xxhash64(*columns)


def split_large_groups(rows: DataFrame, key: list[str], member: str, limit: int) -> DataFrame:
    """Add columns ``left_block`` and ``right_block`` that cut large groups.

    A group of up to ``limit`` rows keeps one cell (0, 0).  A larger one is
    dealt into blocks of about ``limit`` rows, and each row goes to every cell
    (i, j), i <= j, that its block is part of.  Any two rows of a group then
    meet in some cell, and no task has to hold more than two blocks.
    ``member`` is the column that decides a row's block."""
    large = rows.groupBy(*key).count().where(F.col("count") > limit).withColumnRenamed("count", "_rows")
    blocks = F.coalesce(F.ceil(F.col("_rows") / limit), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return (
        rows.join(large, key, "left")
        .withColumn("_blocks", blocks)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("left_block", F.least("_own", "_other"))
        .withColumn("right_block", F.greatest("_own", "_other"))
        .drop("_rows", "_blocks", "_other")
        .withColumnRenamed("_own", "block")
    )


def whole_groups(frames: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition sorted by ``key``, so that no group
    is cut by the end of a batch.  Holds one group and one batch at most."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        if held and not (frame[key].iloc[0] == held[-1][key].iloc[-1]).all():
            yield pd.concat(held, ignore_index=True)
            held = []
        last = (frame[key] == frame[key].iloc[-1]).all(axis=1).to_numpy()
        if not last.all():
            yield pd.concat([*held, frame[~last]], ignore_index=True)
            held = []
        held.append(frame[last])
    if held:
        yield pd.concat(held, ignore_index=True)
