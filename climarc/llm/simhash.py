"""Near-duplicate texts by SimHash fingerprints.

Two texts are linked when their 64-bit fingerprints differ in few bits.  The
search uses the generalised pigeonhole principle: the bits are dealt into
partitions, correlated bits together, and partition i gets a threshold t(i)
such that the sum of (t(i) + 1) exceeds the allowed distance.  Any linked pair
then differs in at most t(i) bits of some partition, so looking up each
partition's value with up to t(i) bits flipped finds every pair; each is then
verified on all 64 bits.  A dynamic programme picks the thresholds with the
fewest expected look-ups and candidates for the bits' statistics over all
fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.llm.components import connected_components
from climarc.llm.shared import bound_batches, row_key, split_large_groups, stored, utf8, whole_groups, whole_row

BITS = 64
#: Shingles counted at once, so that a very long text needs no more memory.
CHUNK = 1 << 18
#: Fingerprints of one look-up value that a task compares at once.
GROUP_LIMIT = 200_000
#: Larger groups are walked link by link instead of comparing all pairs.
WALK_FROM = 1024
GROUP = ["part", "value", "left_block", "right_block"]


def simhash(data: bytes, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer."""
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    spans = zip([0, *ends], ends[shingle_words - 1 :]) if len(words) >= shingle_words else [(0, ends[-1])]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in spans], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with a bigint fingerprint of each whole text.

    A-Z are lower-cased, words are split at ASCII white space, and every
    shingle counts as often as it occurs.  A text with fewer words is one
    shingle; null, empty and blank texts have fingerprint 0."""
    bound_batches(docs.sparkSession)

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(bytes(x), shingle_words) for x in texts], dtype="int64")

    return docs.withColumn(into, fingerprint(utf8(text)))


@dataclass(frozen=True)
class Partition:
    bits: tuple[int, ...]
    threshold: int

    def masks(self) -> np.ndarray:
        """All ways to flip up to ``threshold`` of the partition's bits."""
        return np.array([sum(1 << b for b in some) for r in range(self.threshold + 1) for some in combinations(self.bits, r)], np.uint64)


def correlated_groups(together: np.ndarray, count: int) -> list[tuple[int, ...]]:
    """Deal the bits into ``count`` groups of nearly equal size, each grown
    from a free bit by the free bits that correlate most with the group."""
    spread = np.sqrt(np.maximum(np.diag(together), 1e-9))
    likeness = np.abs(together / np.outer(spread, spread))
    free, groups = set(range(BITS)), []
    for i in range(count):
        group = [min(free)]
        free.remove(group[0])
        for _ in range(BITS // count + (i < BITS % count) - 1):
            best = max(sorted(free), key=lambda b: likeness[b, group].sum())
            group.append(best)
            free.remove(best)
        groups.append(tuple(sorted(group)))
    return groups


def plan_partitions(n: int, ones: np.ndarray, max_distance: int) -> list[Partition]:
    """Partitions and thresholds with the least expected work.

    ``ones[i, j]`` counts the fingerprints, of ``n``, that have bits i and j."""
    share = np.diag(ones) / max(n, 1)
    covariance = ones / max(n, 1) - np.outer(share, share)
    differ = 2 * share * (1 - share)
    best: tuple[float, list[Partition]] | None = None
    for count in range(1, max_distance + 2):
        need = max_distance + 1
        plans: dict[int, tuple[float, list[Partition]]] = {0: (0.0, [])}
        for bits in correlated_groups(covariance, count):
            distance = np.array([1.0])
            for b in bits:
                distance = np.convolve(distance, [1 - differ[b], differ[b]])
            after = dict(plans)
            for used, (cost, chosen) in plans.items():
                for t in range(min(need - used, 3)):
                    lookups = n * sum(comb(len(bits), r) for r in range(t + 1))
                    candidates = n * n / 2 * distance[: t + 1].sum()
                    total = cost + 10 * lookups + candidates
                    if used + t + 1 not in after or total < after[used + t + 1][0]:
                        after[used + t + 1] = (total, [*chosen, Partition(bits, t)])
            plans = after
        if need in plans and (best is None or plans[need][0] < best[0]):
            best = plans[need]
    return best[1]


def _bit_counts(fingerprints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j set, summed on the cluster."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for frame in frames:
            raw = np.ascontiguousarray(frame["fingerprint"].to_numpy(np.int64))
            bits = np.unpackbits(raw.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": total.ravel()})

    sums = fingerprints.mapInPandas(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BITS * BITS)
    for row in sums:
        out[row.cell] = row.n
    return out.reshape(BITS, BITS)


def _walk(members: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect every component of a large group: each fingerprint
    is compared with those not reached yet only."""
    links, rest = [], members
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= max_distance
            if near.any():
                found, rest = rest[near], rest[~near]
                links.append((np.full(len(found), at), found))
                queue.extend(found)
    return links


def _group_links(changes: np.ndarray, home: np.ndarray, prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Verified links inside each group; ``changes`` marks where a new one
    begins.  Rows at ``home`` carry their own value and come first; any linked
    pair has one of them in some group."""
    starts = np.flatnonzero(np.r_[True, changes])
    sizes = np.diff(np.r_[starts, len(home)])
    for start, size in zip(starts[sizes > WALK_FROM], sizes[sizes > WALK_FROM]):
        yield from _walk(np.unique(prints[start : start + size]), max_distance)
    end = np.repeat(np.where(sizes > WALK_FROM, 0, starts + sizes), sizes)
    left = np.flatnonzero(home & (end > np.arange(len(home)) + 1))
    after = end[left] - left - 1
    for part in np.array_split(np.arange(len(left)), after.sum() // 4_000_000 + 1):
        a, n = left[part], after[part]
        one = np.repeat(a, n)
        two = one + 1 + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        x, y = prints[one], prints[two]
        near = np.bitwise_count(x ^ y) <= max_distance
        yield x[near], y[near]


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_distance``
    bits apart.  ``fingerprints`` must be distinct; not every linked pair gets
    a row, but linked fingerprints are always joined by a path of rows."""
    ones = _bit_counts(fingerprints)
    partitions = plan_partitions(fingerprints.count(), ones, max_distance)

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for number, partition in enumerate(partitions):
                own = prints & np.uint64(sum(1 << b for b in partition.bits))
                for mask in partition.masks():
                    yield pd.DataFrame({"part": number, "value": (own ^ mask).view(np.int64), "away": bool(mask), "fingerprint": prints.view(np.int64)})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, GROUP):
            changes = (frame[GROUP].to_numpy()[1:] != frame[GROUP].to_numpy()[:-1]).any(axis=1)
            prints = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for a, b in _group_links(changes, ~frame["away"].to_numpy(bool), prints, max_distance):
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    rows = fingerprints.mapInPandas(look_up, "part int, value bigint, away boolean, fingerprint bigint")
    cells = split_large_groups(rows, ["part", "value"], "fingerprint", GROUP_LIMIT)
    dealt = cells.select(*GROUP, "away", "fingerprint").repartition(*GROUP).sortWithinPartitions(*GROUP, "away")
    return dealt.mapInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id, row, chosen) for every row of ``docs``.

    Texts whose fingerprints differ in at most ``max_distance`` bits are
    linked, equal ones always; component_id is the smallest id reachable over
    links.  A null id belongs to its component but never names it, unless no
    other id does.  Repeated rows each get their row.  ``row`` is the key of
    the row's id and text, and ``chosen`` that of the one row, with the
    component's id, that stands for all."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), row_key(doc_id, text).alias("row"))
    rows = stored(with_fingerprints(rows, shingle_words).select("doc_id", "row", "fingerprint"), "fingerprints")
    links = fingerprint_links(rows.select("fingerprint").distinct(), max_distance)
    found = connected_components(links).withColumnRenamed("node", "fingerprint")
    rows = rows.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = rows.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "row")).alias("one"))
    return rows.join(least, "component").select("doc_id", "fingerprint", F.col("one.doc_id").alias("component_id"), "row", F.col("one.row").alias("chosen"))


def one_of_each(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``docs`` with one row of each component of near-duplicates."""
    found = near_duplicates(docs, shingle_words, max_distance)
    chosen = found.select(F.col("chosen").alias("key")).distinct()
    rows = docs.select(whole_row(docs).alias("row"), row_key("doc_id", "text").alias("key"))
    return rows.join(chosen.hint("shuffle_hash"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def hex_digits(fingerprint: str) -> Column:
    """A bigint fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its 4-word fingerprint and its near-duplicate
    component (fingerprints at most 4 bits apart)."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4, max_distance=4)
    return found.select("doc_id", hex_digits("fingerprint").alias("fingerprint"), "component_id")
