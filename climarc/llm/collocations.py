"""Phrases whose words occur together more often than chance, by stripes.

Texts are counted as stripes: a prefix of words keys a counter of the words that
follow it.  Stripes of all texts are merged element by element, and the merged
ones hold all that is asked of a phrase: how often it occurs, the totals of its
parts, and the greatest count among its extensions, which tells whether a longer
phrase subsumes it.

A phrase is no more frequent than its pairs of words.  So pairs are counted
first, by hashes that take few bytes each, and longer phrases only where all of
their pairs may be frequent.  Which pairs those are goes to the tasks as a sieve,
a bit table of fixed size whatever the amount of text.  Chance hits in it cost
some counting but change no result, as phrases are counted by their words."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climarc.llm.shared import bound_batches, stored

PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
END = b"."
#: Hashes of pairs, slots of the sieve (16 MB of bits), and what tells (a, b)
#: from (b, a).
HASHES, SLOTS, TURN = 1 << 40, 1 << 27, 0x5851F42D
STRIPE = "lang string, prefix string, following array<string>, counts array<bigint>"


class Words:
    """The words of some texts of one language, numbered, with a mark between
    pieces."""

    def __init__(self, texts: list[bytes]):
        numbers = defaultdict(count().__next__)
        marked = PIECE_END.sub(b" . ", b"\n".join(texts).lower()).split()
        numbers[END]  # the mark has number 0
        self.order = np.fromiter(map(numbers.__getitem__, marked), np.int64, len(marked))
        self.codes = np.fromiter(map(crc32, numbers), np.int64, len(numbers))
        self.names = np.array([word.decode() for word in numbers], object)

    def stripes(self, prefixes: np.ndarray, prefix: np.ndarray, following: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
        """Count the pairs of a prefix's number and a word's.  Gives the stripes
        (prefix, words, counts), the names of all pairs, and the pair of each row."""
        pairs, which, n = np.unique(prefix * len(self.names) + following, return_inverse=True, return_counts=True)
        before, after = np.divmod(pairs, len(self.names))
        cuts = np.flatnonzero(np.diff(before)) + 1
        words = self.names[after]
        stripes = zip(prefixes[before[np.r_[0, cuts]]], np.split(words, cuts), np.split(n, cuts)) if len(pairs) else []
        return list(stripes), prefixes[before] + " " + words if len(pairs) else words, which

    def single(self) -> list:
        n = np.bincount(self.order, minlength=len(self.names))[1:]
        # The empty phrase stands for all words.
        return [("", np.r_[self.names[1:], [""]], np.r_[n, n.sum()])]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Each two words' hash; and where both lie in one piece."""
        a, b = self.order[:-1], self.order[1:]
        return (self.codes[a] * TURN + self.codes[b]) % HASHES, (a > 0) & (b > 0)

    def phrases(self, sieve: np.ndarray, most: int) -> list:
        """The stripes of phrases of two to ``most`` words."""
        pairs, inside = self.pairs()
        slot = pairs % SLOTS
        good = np.r_[inside & (sieve[slot >> 3] >> (slot & 7) & 1).astype(bool), False]
        at = np.flatnonzero(good)
        names, phrase, found = self.names, self.order[at], []
        for size in range(2, most + 1):
            stripes, names, phrase = self.stripes(names, phrase, self.order[at + size - 1])
            found += stripes
            on = good[at + size - 1]
            at, phrase = at[on], phrase[on]
        return found


def pair_sieve(texts: DataFrame, least: int) -> np.ndarray:
    """Bits that are set for all pairs of words that occur ``least`` times."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pairs, inside = Words(list(frame["data"])).pairs()
            pair, n = np.unique(pairs[inside], return_counts=True)
            yield pd.DataFrame({"pair": pair, "n": n})

    counted = texts.select("data").mapInPandas(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    slot = F.col("pair") % SLOTS + 1
    parts = counted.where(F.col("n") >= least).groupBy(F.bitmap_bucket_number(slot).alias("part"))
    bits = np.zeros((SLOTS >> 15, 4096), np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toLocalIterator():
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def frequent_phrases(docs: DataFrame, least: int = 100, most_words: int = 5, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, size, phrase, n, prefix): all phrases of up to ``most_words``
    words that occur ``least`` times in their language, with their counts.  The
    phrase of size 0 stands for all words."""
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).cast("binary").alias("data"))
    sieve = spark.sparkContext.broadcast(pair_sieve(texts, least))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for own, data in frame.groupby("lang")["data"]:
                words = Words(list(data))
                stripes = words.single() + words.phrases(sieve.value, most_words)
                yield pd.DataFrame([(own, *stripe) for stripe in stripes], columns=["lang", "prefix", "following", "counts"])

    entry = F.explode(F.arrays_zip("following", "counts")).alias("entry")
    entries = texts.mapInPandas(run, STRIPE).select("lang", "prefix", entry).select("lang", "prefix", "entry.following", "entry.counts")
    merged = entries.groupBy("lang", "prefix", "following").agg(F.sum("counts").alias("n")).where(F.col("n") >= least)
    phrase = F.ltrim(F.concat_ws(" ", "prefix", "following"))
    size = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
    return merged.select("lang", size.alias("size"), phrase.alias("phrase"), "n", "prefix")


def exact(column: str) -> Column:
    return F.col(column).cast("decimal(18,0)")


def collocations(docs: DataFrame, least: int = 100, most_words: int = 5, covered: int = 100, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of two words and more, by score.

    Cutting a phrase in two gives the score 1000 * a * n / (l * r), rounded
    down, from the counts of the phrase, of all words, and of both parts; the
    lowest of all cuts counts, the first of equal ones.  A phrase is left out if
    a longer one with it inside has ``covered`` percent of its count.

    Upper-case ASCII letters count as lower-case ones; phrases don't reach over
    punctuation or line ends; repeated rows count again; null texts count as
    empty ones, and a null language as ``und``."""
    phrases = stored(frequent_phrases(docs, least, most_words, text, lang), "phrases")
    candidates = phrases.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    # A longer phrase is no more frequent than one with a single word more at either end.
    extended = phrases.where("size > 2")
    right = extended.select("lang", F.col("prefix").alias("phrase"), "n")
    left = extended.select("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("phrase"), "n")
    longest = right.unionByName(left).groupBy("lang", "phrase").agg(F.max("n").alias("extended"))
    own = candidates.join(longest, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("extended") < covered * F.col("a"), F.lit(True)))

    cuts = own.select("lang", "size", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
    parts = phrases.where("size > 0")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.join(phrases.where("size = 0").select("lang", "n"), "lang")
    exactly = {name: exact(name) for name in ("a", "n", "l", "r")}
    products = cuts.withColumn("_over", (exactly["a"] * 1000).cast("decimal(18,0)") * exactly["n"]).withColumn("_under", exactly["l"] * exactly["r"])
    lowest = F.min(F.struct(F.expr("_over div _under").alias("score"), "k", "l", "r", "n")).alias("cut")
    scored = products.groupBy("lang", "phrase", "a").agg(lowest)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def ranked_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang"))
