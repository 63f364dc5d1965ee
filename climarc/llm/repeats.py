"""Removal of long repeated passages with a logarithmic family of suffix arrays.

A passage of ``length`` bytes is removed wherever it occurs if it starts at two
places or more.  Not every suffix is indexed: each window of ``length`` bytes
is represented by the position of its least 16-byte hash, and equal windows
have it at the same place, so only suffixes at such positions are kept (about
one in 120 bytes).  A suffix is named by the hash of the bytes that all its
windows share, and a batch's suffix array holds its suffixes in the order of
their names, in sorted runs that names are dealt to by hash.

The array of a new batch and those of the levels before it are scanned side by
side, run by run and without a shuffle, to find suffixes that occur again.
Levels of equal size merge into one of twice the size, so there are as many
levels as the logarithm of the number of batches.  Where repeated suffixes
differ in their surroundings, at the edges of repeats, their windows are
compared one by one: blocks of windows meet by the hash of the bytes that they
share, with the bytes beside them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.llm.shared import row_key, stored, stored_by_key, utf8, whole_groups

GRAM, BLOCK = 16, 64
#: Bytes of a text that are looked at together.
SLICE = 1 << 18
BASE = 0x9E3779B97F4A7C15
#: Blocks of equal text that a task compares at once; more are dealt into cells.
GROUP_LIMIT = 200_000
#: Letters, digits, apostrophes, hyphens, and all bytes of other characters.
WORD_BYTES = np.array([byte > 127 or chr(byte).isalnum() or chr(byte) in "'-" for byte in range(256)])
SUFFIX = "doc bigint, at bigint, first bigint, last bigint, key bigint, cover bigint"


@lru_cache(32)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2 ** ``bits`` powers of BASE, and of its inverse."""
    up = np.full(1 << bits, BASE, np.uint64)
    down = np.full(len(up), pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


class Hashes:
    """Hashes of any range of ``data`` in constant time."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.down[start])


def reach_of(length: int) -> int:
    """How many positions a window chooses from: about four fifths."""
    return length * 4 // 5 // BLOCK * BLOCK


def sampled_suffixes(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(at, first, last, key, cover) of each sampled suffix of ``data``: its
    position, the first and last window that it represents, the hash of the
    bytes that all such windows share, and that of all bytes they cover."""
    hashes, n, reach = Hashes(data), len(data), reach_of(length)
    places = np.arange(n - GRAM + 1)
    mask = np.uint64((1 << 22) - 1)
    order = hashes(places, places + GRAM) & ~mask | places.astype(np.uint64)
    runs = np.full(-(-len(order) // reach) * reach, ~np.uint64(0))
    runs[: len(order)] = order
    runs = runs.reshape(-1, reach)
    before = np.minimum.accumulate(runs, axis=1).ravel()
    after = np.minimum.accumulate(runs[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - length + 1
    at = (np.minimum(after[:windows], before[reach - 1 : reach - 1 + windows]) & mask).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    last, at = np.r_[first[1:], windows] - 1, at[first]
    cover = mix(hashes(first, last + length) + ((at - first) * reach + at - last).astype(np.uint64))
    return at, first, last, hashes(at, at + length - reach + 1), cover


def suffix_array(docs: DataFrame, length: int) -> DataFrame:
    """The sampled suffixes of ``docs(doc, data)``."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc, data in zip(frame["doc"], frame["data"]):
                for start in range(0, len(data) - length + 1, SLICE):
                    part = np.frombuffer(data, np.uint8)[start : start + SLICE + length - 1].astype(np.uint64)
                    at, first, last, key, cover = sampled_suffixes(part, length)
                    yield pd.DataFrame({"doc": doc, "at": at + start, "first": first + start, "last": last + start, "key": key.view(np.int64), "cover": cover.view(np.int64)})

    return docs.select("doc", "data").mapInPandas(batched(find), SUFFIX)


def batched(find):
    """Join the small frames that ``find`` yields."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for frame in find(frames):
            held.append(frame)
            rows += len(frame)
            if rows > 50_000:
                yield pd.concat(held, ignore_index=True)
                held, rows = [], 0
        if held:
            yield pd.concat(held, ignore_index=True)

    return run


class SuffixIndex:
    """Suffix arrays of all batches so far, in levels of doubling size.

    A level has one row for each name, with the number of suffixes that share
    it, so a passage with very many copies takes no more room there than any."""

    def __init__(self, length: int = 400):
        if length < 2 * BLOCK:
            raise ValueError(f"repeats of fewer than {2 * BLOCK} bytes can't be found")
        self.length = length
        self.levels: list[tuple[int, DataFrame]] = []
        self.suffixes: list[DataFrame] = []
        self.repeated: list[DataFrame] = []

    def add(self, docs: DataFrame) -> DataFrame:
        """Index the batch ``docs(doc, data)``.  Returns the suffixes, of this
        batch and of earlier ones, that this batch is the first to repeat."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, one), (_, two) = self.levels.pop(), self.levels.pop()
            merged = one.join(two.withColumnRenamed("n", "m").hint("merge"), "key", "full")
            merged = merged.select("key", (F.coalesce("n", F.lit(0)) + F.coalesce("m", F.lit(0))).alias("n"))
            self.levels.append((2 * size, stored_by_key(merged, "key", "suffix-array")))
        self.suffixes.append(stored(suffix_array(docs, self.length), "suffixes"))
        new = stored_by_key(self.suffixes[-1].groupBy("key").agg(F.count("*").alias("n")), "key", "suffix-array")
        names, before = new, F.lit(0)
        for number, (_, level) in enumerate(self.levels):
            names = names.join(level.withColumnRenamed("n", f"n{number}").hint("merge"), "key", "left")
            before += F.coalesce(f"n{number}", F.lit(0))
        self.levels.append((1, new))
        names = stored(names.select("key", "n", before.alias("before")).where("n + before > 1"), "repeated-names")
        self.repeated.append(names.select("key"))
        found = self.suffixes[-1].join(names.select("key"), "key")
        for earlier in self.suffixes[:-1]:
            found = found.unionByName(earlier.join(names.where("before = 1").select("key"), "key"))
        return found

    def repeats(self, docs: DataFrame) -> DataFrame:
        """(doc, first, last): runs of windows in ``docs`` that start elsewhere
        too.  ``docs`` has columns doc and data, among others."""
        names = reduce(DataFrame.unionByName, self.repeated).distinct()
        found = stored(reduce(DataFrame.unionByName, self.suffixes).join(names, "key"), "repeated-suffixes")
        one = F.min(F.struct("doc", "at", "first", "last")).alias("one")
        same = stored(found.groupBy("key", "cover").agg(F.count("*").alias("n"), one), "equal-surroundings")
        # Suffixes with equal surroundings repeat as a whole; one of them stands for all where surroundings differ.
        differing = same.groupBy("key").agg(F.count("*").alias("ways")).where("ways > 1")
        cells = F.ceil(F.col("ways") / GROUP_LIMIT).cast("bigint").alias("cells")
        edges = same.join(differing, "key").select("one.*", cells)
        edges = edges.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("at", "first", "last", "cells"))).alias("edges"))
        edges = edges.select("doc", *[F.col(f"edges.{name}").alias(f"edge_{name}") for name in ("at", "first", "last", "cells")])
        blocks = docs.join(edges.hint("shuffle_hash"), "doc", "left").mapInPandas(self._blocks(), "key bigint, cell int, doc bigint, start bigint, low int, high int, beside binary")
        dealt = blocks.repartition("key", "cell").sortWithinPartitions("key", "cell")
        whole = found.join(same.where("n > 1").select("key", "cover"), ["key", "cover"])
        return whole.select("doc", "first", "last").unionByName(dealt.mapInPandas(repeated_windows, "doc bigint, first bigint, last bigint"))

    def _blocks(self):
        """Cut the windows that each suffix stands for into blocks, named by the
        bytes that a block's windows share, with the bytes beside them.

        Where very many suffixes meet, ``cells`` is over 1: each block then
        belongs to one of as many parts, and goes to all cells that pair its
        part with another, so that any two blocks meet in some cell."""
        length = self.length
        offsets = 1 - BLOCK * np.arange(1, reach_of(length) // BLOCK + 1)

        def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for doc, data, at, first, last, cells in zip(*(frame[x] for x in ("doc", "data", "edge_at", "edge_first", "edge_last", "edge_cells"))):
                    if at is None:
                        continue
                    whole = np.frombuffer(data, np.uint8)
                    starts = (at[:, None] + offsets).ravel()
                    first, last, cells = (np.repeat(x, len(offsets)) for x in (first, last, cells))
                    low, high = np.maximum(first - starts, 0), np.minimum(last - starts, BLOCK - 1)
                    starts, low, high, cells = (x[low <= high] for x in (starts, low, high, cells))
                    for number in np.unique(starts // SLICE):
                        own = starts // SLICE == number
                        base = max(0, number * SLICE - BLOCK)
                        part = whole[base : (number + 1) * SLICE + length + 2 * BLOCK]
                        padded = np.r_[np.zeros(BLOCK, np.uint8), part, np.zeros(BLOCK, np.uint8)]
                        s = starts[own] - base
                        key = Hashes(part.astype(np.uint64))(s + BLOCK - 1, s + length)
                        side = s[:, None] + BLOCK + np.arange(BLOCK - 1)
                        beside = [x.tobytes() for x in np.hstack([padded[side], padded[side + length]])]
                        rows = pd.DataFrame({"key": key.view(np.int64), "cell": 0, "doc": doc, "start": starts[own], "low": low[own], "high": high[own], "beside": beside})
                        many = cells[own] > 1
                        yield rows[~many]
                        for i in np.flatnonzero(many):
                            n = int(cells[own][i])
                            mine = int(mix(np.array([doc + int(starts[own][i])]).astype(np.uint64))[0] % np.uint64(n))
                            pairs = [min(mine, j) * n + max(mine, j) for j in range(n)]
                            yield rows.iloc[[i] * n].assign(cell=pairs)

        return batched(find)


def repeated_windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of blocks sorted by key and cell, find the windows that occur twice."""
    for frame in whole_groups(frames, ["key", "cell"]):
        key = frame["key"].to_numpy(np.int64).view(np.uint64) + frame["cell"].to_numpy().astype(np.uint64) * np.uint64(BASE)
        change = np.r_[True, key[1:] != key[:-1], True]
        frame, key = (x[~(change[1:] & change[:-1])] for x in (frame, key))
        if not len(frame):
            continue
        beside = np.zeros((len(frame), 2 * BLOCK), np.uint8)
        beside[:, : 2 * BLOCK - 2] = np.frombuffer(b"".join(frame["beside"]), np.uint8).reshape(len(frame), -1)
        low, high, start = frame["low"].to_numpy(), frame["high"].to_numpy(), frame["start"].to_numpy()
        place = mix(frame["doc"].to_numpy(np.int64).view(np.uint64)) + start.astype(np.uint64)
        again = np.zeros((len(frame), BLOCK + 2), np.int8)
        for i in range(BLOCK):
            rows = np.flatnonzero((low <= i) & (i <= high))
            if not len(rows):
                continue
            text = np.zeros((len(rows), BLOCK), np.uint8)
            text[:, : BLOCK - 1] = beside[rows, i : i + BLOCK - 1]
            name = key[rows]
            for part in text.view(np.uint64).T:
                name = mix(name ^ part) + np.uint64(BASE)
            order = np.lexsort((place[rows], name))
            n, p = name[order], place[rows][order]
            begin = np.flatnonzero(np.r_[True, n[1:] != n[:-1]])
            twice = np.logical_or.reduceat(np.r_[(n[1:] == n[:-1]) & (p[1:] != p[:-1]), False], begin)
            again[rows[order], i + 1] = np.repeat(twice, np.diff(np.r_[begin, len(n)]))
        edge = np.diff(again, axis=1)
        row, first = np.nonzero(edge == 1)
        _, last = np.nonzero(edge == -1)
        yield pd.DataFrame({"doc": frame["doc"].to_numpy()[row], "first": start[row] + first, "last": start[row] + last - 1})


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 bytes start and stop.  Chinese and Japanese
    characters count as a word each, their punctuation as none."""
    inside = WORD_BYTES[data]
    lead, second, third = (np.r_[data[i:], np.zeros(min(i, len(data)), np.uint8)] for i in range(3))
    marks = np.flatnonzero((lead == 0xE3) & (second == 0x80) | (lead == 0xEF) & (second == 0xBC) & (third < 0x90))
    inside[(marks[:, None] + np.arange(3)).ravel().clip(max=len(data) - 1)] = False
    sign = (data >= 0xE3) & (data <= 0xE9)  # the first of such a character's three bytes
    first = inside & (np.r_[True, ~inside[:-1]] | sign | np.r_[[False] * 3, sign[:-3]])
    last = inside & np.r_[~inside[1:] | first[1:], True]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def without_repeats(docs: DataFrame, length: int = 400, batches: int = 4, doc_id: str = "doc_id", text: str = "text", over_words: int = 0, as_text: bool = False) -> DataFrame:
    """``docs`` with columns ``kept`` (binary), ``removed`` and ``spans`` in
    place of the text, and of input columns with these names.

    Every byte that belongs to a string of ``length`` bytes which also starts
    elsewhere, in any text or the same one, is removed; all copies go.  Strings
    are judged on the texts as given and never reach over two texts.  ``kept``
    joins the other bytes, and may cut a character of several bytes; with
    ``as_text`` it is a string without the bytes of cut characters.  ``spans``
    counts the runs removed.  A null text counts as empty; shorter texts stay
    as they are; a repeated row repeats its whole text.  With ``over_words``,
    only runs with more whole words than that are removed."""
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name not in (text, "kept", "removed", "spans")])
    rows = docs.select(others.alias("others"), row_key(doc_id, text).alias("doc"), utf8(text).alias("data"))
    index = SuffixIndex(length)
    for batch in range(batches):
        index.add(rows.where(F.pmod("doc", F.lit(batches)) == batch))
    runs = index.repeats(rows).groupBy("doc").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, removed bigint, spans bigint")
    def cut(data: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        out = []
        for text, first, last in zip(data, firsts, lasts):
            if first is None:
                out.append((text, 0, 0))
                continue
            depth = np.zeros(len(text) + 1, np.int32)
            np.add.at(depth, first, 1)
            np.add.at(depth, last + length, -1)
            gone = np.cumsum(depth[:-1]) > 0
            if over_words:
                begin, end = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2).T
                starts, stops = word_bounds(np.frombuffer(text, np.uint8))
                whole = np.searchsorted(stops, end, "right") - np.searchsorted(starts, begin)
                for a, b in zip(begin[whole <= over_words], end[whole <= over_words]):
                    gone[a:b] = False
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            out.append((kept, len(text) - len(kept), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
        found = pd.DataFrame(out, columns=["kept", "removed", "spans"])
        if as_text:
            found["kept"] = pd.Series([bytes(kept).decode("utf-8", "ignore") for kept in found["kept"]], dtype=object)
        return found

    joined = rows.join(runs.hint("shuffle_hash"), "doc", "left").withColumn("_cut", cut("data", "firsts", "lasts"))
    return joined.select("others.*", "_cut.*")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once repeats of 400 bytes are removed."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id",
        (F.octet_length("kept") + F.col("removed")).alias("n_bytes"),
        F.col("removed").alias("n_removed"),
        F.col("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
