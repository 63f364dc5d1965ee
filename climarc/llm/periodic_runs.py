"""Periodic runs of words in texts, and their removal.

A run is a stretch of words that repeats itself with a period: words that lie a
period apart are the same, for two periods at least, and no word beside the
stretch continues it.  Texts that a loop wrote, menus and tables give such runs.

A text is cut into overlapping tiles, of a size that suits an octave of periods
(2 ** k up to 2 ** (k + 1)), so that every two periods lie whole in some tile.
A tile has a boundary every 2 ** k words, and every run crosses one with words
that have their like one period later.  The Z-function at the boundary tells how
far the words after it go on agreeing with those a period later, and the one
read backwards how far those before it do; together they give the run.  All
boundaries of a tile are worked out at once with hashes of 2 ** j words.  The
fragments that tiles find are shuffled by document and period and joined."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climarc.llm.shared import bound_batches, row_key

#: Octaves that share the tiles of a long text, and the length of those tiles.
SHARED, TILE = 12, 1 << 16
#: Words that are worked on at once.
TOGETHER = 1 << 19
FRAGMENT = "doc bigint, period bigint, start bigint, stop bigint"


def tiles(n: int) -> Iterator[tuple[int, int, int, int]]:
    """(first octave, last octave, start, stop) of the tiles of ``n`` words."""
    top = max(n // 2, 1).bit_length() - 1
    groups = [(0, top)] if n <= TILE else [(0, SHARED - 1), *((k, k) for k in range(SHARED, top + 1))]
    for low, high in groups:
        overlap = 4 << high
        step = max(TILE, 2 * overlap) - overlap
        for start in range(0, max(n - overlap, 1), step):
            yield low, high, start, min(start + step + overlap, n)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


class Blocks:
    """Hashes of all stretches of 2 ** j words, for j = 0, 1, ..."""

    def __init__(self, words: np.ndarray):
        self.levels = [words]

    def __getitem__(self, j: int) -> np.ndarray:
        while len(self.levels) <= j:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            # A stretch that reaches over the end agrees with none.
            beyond = ~np.arange(min(half, len(last)), dtype=np.uint64)
            self.levels.append(mixed(last, np.r_[last[half:], beyond]))
        return self.levels[j]

    def agree(self, left: np.ndarray, right: np.ndarray, most: int, backwards: bool = False) -> np.ndarray:
        """How many words from ``left`` on are those from ``right`` on, up to
        the end or a word that occurs once; or how many before them."""
        far = np.zeros(len(left), np.int64)
        for j in range(most.bit_length(), -1, -1):
            level, size = self[j], 1 << j
            if backwards:
                a, b = left - far - size, right - far - size
                same = (a >= 0) & (level[np.maximum(a, 0)] == level[np.maximum(b, 0)])
            else:
                a, b = left + far, right + far
                same = (b < len(level)) & (level[np.minimum(a, len(level) - 1)] == level[np.minimum(b, len(level) - 1)])
            far += same * size
        return far


def runs_in(words: np.ndarray, low: int, high: int, most: int, shortest: int) -> tuple[np.ndarray, ...]:
    """(period, start, stop) of all runs with periods of octaves ``low`` to
    ``high``.  ``words`` may hold several tiles of up to ``most`` words, with a
    word that occurs once after each."""
    blocks, found = Blocks(words), []
    places = np.arange(len(words))
    for k in range(low, high + 1):
        size = 1 << k
        # The words of the block before a boundary's next one have all periods of the octave.
        later = places[size:]
        at = (later >> k << k) - size
        half = blocks[max(k - 1, 0)]
        before = np.maximum(at - size // 2, 0)
        # The agreeing words are as many as the period, so half a block of them lies on one side.
        near = (half[at] == half[later]) | (half[before] == half[later - size // 2])
        later, at = later[near], at[near]
        back = blocks.agree(at, later, size, backwards=True)
        first = back < size  # otherwise an earlier boundary finds the run
        later, at, back = later[first], at[first], back[first]
        period, stop = later - at, later + blocks.agree(at, later, most)
        whole = stop - (at - back) >= np.maximum(2 * period, shortest)
        found.append((period[whole], (at - back)[whole], stop[whole]))
    period, start, stop = map(np.concatenate, zip(*found))
    # A run also has the multiples of its period; the smallest one counts.
    order = np.lexsort((period, stop, start))
    period, start, stop = period[order], start[order], stop[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])][: len(start)]
    return period[new], start[new], stop[new]


def fragments(docs: pd.DataFrame, shortest: int) -> Iterator[pd.DataFrame]:
    """The runs in the tiles of some texts."""
    groups: dict[tuple[int, int], list] = {}

    def solve(octaves: tuple[int, int]) -> pd.DataFrame:
        parts = groups.pop(octaves)
        sizes = np.array([len(words) + 1 for _, _, words in parts])
        ends = np.cumsum(sizes)
        once = np.arange(len(parts), dtype=np.uint64)[:, None]
        joined = np.concatenate([x for (_, _, words), own in zip(parts, once) for x in (words, own)])
        period, start, stop = runs_in(joined, *octaves, int(sizes.max()), shortest)
        part = np.searchsorted(ends, start, "right")
        shift = np.array([first for _, first, _ in parts])[part] - (ends - sizes)[part]
        doc = np.array([doc for doc, _, _ in parts])[part]
        return pd.DataFrame({"doc": doc, "period": period, "start": start + shift, "stop": stop + shift})

    held = 0
    for doc, data in zip(docs["doc"], docs["data"]):
        split = data.split()
        words = np.fromiter(map(hash, split), np.int64, len(split)).view(np.uint64) | np.uint64(1 << 63)
        if len(words) < shortest:
            continue
        for low, high, start, stop in tiles(len(words)):
            groups.setdefault((low, high), []).append((doc, start, words[start:stop]))
            held += stop - start
        if held > TOGETHER:
            yield from map(solve, list(groups))
            held = 0
    yield from map(solve, list(groups))


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """(doc, runs) for ``docs(doc, data)``: the runs of at least ``shortest``
    words, as a sorted array of (start, period, length).  Texts without a run are left out; equal rows count once."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield from fragments(frame, shortest)

    return joined_runs(docs.select("doc", "data").mapInPandas(find, FRAGMENT))


def joined_runs(pieces: DataFrame) -> DataFrame:
    """Whole runs per text from the fragments that its tiles gave."""
    # Fragments of a run share a period at least; different runs never do.
    earlier = Window.partitionBy("doc", "period").orderBy("start", "stop")
    reached = F.max("stop").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True))
    numbered = pieces.distinct().withColumn("opens", opens).withColumn("run", F.count_if("opens").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("doc", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    smallest = joined.groupBy("doc", "start", "stop").agg(F.min("period").alias("period"))
    run = F.struct("start", "period", (F.col("stop") - F.col("start")).alias("length"))
    return smallest.groupBy("doc").agg(F.sort_array(F.collect_list(run)).alias("runs"))


def collapsed(data: pd.Series, starts: pd.Series, lengths: pd.Series, periods: pd.Series) -> pd.Series:
    """The words of a text, joined by single spaces, without those that any run
    contains after its first period."""
    out = []
    for text, *runs in zip(data, starts, lengths, periods):
        words = text.split()
        if runs[0] is not None:
            gone = np.zeros(len(words) + 1, np.int64)
            start, length, period = runs
            np.add.at(gone, start + period, 1)
            np.add.at(gone, start + length, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
        out.append(b" ".join(words).decode())
    return pd.Series(out, dtype=object)


def without_runs(docs: DataFrame, shortest: int = 12, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with columns ``runs``, see ``periodic_runs``, and ``collapsed``,
    the words left once each run keeps its first period only, in place of the
    text.

    Words are divided by ASCII white space and compared as they are.  A null or
    empty text has no words and no runs; a repeated row has equal results; an
    input column named ``runs`` or ``collapsed`` gives way to the new one."""
    bound_batches(docs.sparkSession)
    others = F.struct(*[name for name in docs.columns if name not in (text, "runs", "collapsed")])
    rows = docs.select(others.alias("others"), row_key(doc_id, text).alias("doc"), F.coalesce(text, F.lit("")).cast("binary").alias("data"))
    found = rows.join(periodic_runs(rows, shortest).hint("shuffle_hash"), "doc", "left")
    left = F.pandas_udf(collapsed, "string")("data", "runs.start", "runs.length", "runs.period")
    none = F.array().cast("array<struct<start:bigint,period:bigint,length:bigint>>")
    return found.select("others.*", F.coalesce("runs", none).alias("runs"), left.alias("collapsed"))


def run_report(found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Per text of ``without_runs``: the number of runs, the longest one (of
    equal ones the first, then that of the smallest period; nulls without a
    run), and digests of the list of runs and of the words left."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[x].cast("string") for x in ("start", "length", "period")]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    rows = found.withColumn("_longest", longest)
    return rows.select(
        doc_id,
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
