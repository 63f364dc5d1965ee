"""Near-duplicate embeddings by random-hyperplane signs.

Each table cuts space by random planes; vectors on the same sides of all of a
table's planes share a bucket.  Vectors at the threshold angle share one in at
least one table with probability ``recall``; closer ones more surely.  Inside a
bucket the exact cosine decides, and a pair counts in the first table that
joins it only, so that links are counted once without a table of pairs."""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.llm.components import connected_components
from climarc.llm.shared import split_large_groups, stored, whole_groups

BUCKET = ["part", "signs", "size", "left_block", "right_block"]
#: Vectors of one bucket that a task compares at once; more are dealt into blocks.
GROUP_LIMIT = 1000


def tables_for(n: int, threshold: float, recall: float) -> tuple[int, int]:
    """Planes per table, so that a bucket holds a few of ``n`` random vectors,
    and the number of tables that gives the recall."""
    planes = min(30, max(8, round(log2(max(n, 1))) - 2))
    together = (1 - acos(threshold) / pi) ** planes
    return planes, ceil(log(1 - recall) / log(1 - together))


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, empty or zero, and without
    null or non-finite parts."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the symmetric matrix ``linked`` connects."""
    links, free = [], linked.any(axis=1)
    while free.any():
        queue = [int(free.argmax())]
        free[queue[0]] = False
        while queue:
            at = queue.pop()
            found = np.flatnonzero(linked[at] & free)
            free[found] = False
            links.extend((at, int(x)) for x in found)
            queue.extend(found.tolist())
    return links


def bucket_links(classes: DataFrame, kind: str, threshold: float, recall: float, seed: int) -> DataFrame:
    """For ``classes(id, n, vector)``: rows (a, links) to be summed, and rows
    (a, b) that connect linked classes."""
    planes, tables = tables_for(classes.count(), threshold, recall)

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby(frame["vector"].map(len)):
                vectors = np.stack(rows["vector"].to_numpy())
                sides = np.random.default_rng(seed).standard_normal((size, planes * tables))
                above = (vectors.astype(np.float64) @ sides > 0).reshape(len(rows), tables, planes)
                signs = (above @ (1 << np.arange(planes))).astype(np.int32)
                packed = pd.DataFrame({"id": rows["id"], "n": rows["n"], "size": size, "vector": [v.tobytes() for v in vectors], "all_signs": [s.tobytes() for s in signs]})
                for part in range(tables):
                    yield packed.assign(part=part, signs=signs[:, part])[["part", "signs", "size", "id", "n", "vector", "all_signs"]]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, BUCKET):
            key = frame[BUCKET].to_numpy()
            starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
            ends = np.r_[starts[1:], len(frame)]
            ids, weights, blocks = (frame[x].to_numpy() for x in ("id", "n", "block"))
            for start, end in zip(starts[ends > starts + 1], ends[ends > starts + 1]):
                rows = slice(start, end)
                vectors = np.frombuffer(b"".join(frame["vector"].iloc[rows]), kind).reshape(end - start, -1).astype(np.float64)
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                linked = vectors @ vectors.T >= threshold
                np.fill_diagonal(linked, False)
                if key[start, 3] != key[start, 4]:
                    linked &= blocks[rows, None] != blocks[None, rows]
                one, two = np.nonzero(linked)
                if not len(one):
                    continue
                signs = np.frombuffer(b"".join(frame["all_signs"].iloc[rows]), np.int32).reshape(end - start, -1)[:, : key[start, 0]]
                for at in range(0, len(one), 100_000):
                    a, b = one[at : at + 100_000], two[at : at + 100_000]
                    known = (signs[a] == signs[b]).any(axis=1)
                    linked[a[known], b[known]] = False
                links = linked @ weights[rows]
                some = np.flatnonzero(links)
                yield pd.DataFrame({"a": ids[rows][some], "b": pd.array([None] * len(some), "Int64"), "links": links[some]})
                pairs = np.array(forest(linked), np.int64).reshape(-1, 2)
                yield pd.DataFrame({"a": ids[rows][pairs[:, 0]], "b": ids[rows][pairs[:, 1]], "links": 0})

    rows = classes.mapInPandas(look_up, "part int, signs int, size int, id bigint, n bigint, vector binary, all_signs binary")
    cells = split_large_groups(rows, ["part", "signs", "size"], "id", GROUP_LIMIT)
    dealt = cells.select(*BUCKET, "block", "id", "n", "vector", "all_signs").repartition(*BUCKET).sortWithinPartitions(*BUCKET)
    return stored(dealt.mapInPandas(compare, "a bigint, b bigint, links bigint"), "vector-links")


def near_duplicates(table: DataFrame, threshold: float = 0.9, recall: float = 0.99, seed: int = 0, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Vectors with a cosine of at least ``threshold`` are linked; equal vectors
    are compared once and always linked.  n_links counts the other vectors
    linked directly, component_id is the smallest id reachable, and kept marks
    it.  Vectors without a direction or without an id, and those of different
    length, have no links.  A repeated row counts as a vector of its own."""
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("vector"))
    usable = comparable(F.col("vector")) & F.col("vec_id").isNotNull()
    classes = stored(rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "vectors")
    kind = "<f4" if dict(rows.dtypes)["vector"] == "array<float>" else "<f8"
    found = bucket_links(classes, kind, threshold, recall, seed)
    links = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "id")
    known = classes.join(links, "id", "left").join(parts, "id", "left")
    known = known.select("vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    with_key = rows.withColumn("vector", F.when(usable, F.col("vector")))
    joined = with_key.join(known, "vector", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
