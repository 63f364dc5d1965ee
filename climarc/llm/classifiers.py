"""What the text classifiers share: hashed words, labelled samples, training."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climarc.llm.shared import bound_batches

WORD = re.compile(r"\w+")
WORD_BITS, STEM_BITS, STEM_LETTERS = 18, 16, 4
#: Words that a worker remembers the hashes of.
REMEMBERED = 200_000
#: Texts that are scored together.
TOGETHER = 256


class HashedWords(dict):
    """Looks up a word's bucket and, above it, that of its first letters."""

    def __missing__(self, word: str) -> int:
        whole = crc32(word.encode()) >> 32 - WORD_BITS
        stem = crc32(word[:STEM_LETTERS].encode()) >> 32 - STEM_BITS
        value = stem << WORD_BITS | whole
        if len(self) < REMEMBERED:
            self[word] = value
        return value


HASHED = HashedWords()


def word_numbers(text: str) -> np.ndarray:
    """The buckets of all words of a text, in order; upper case counts as lower."""
    return np.array([HASHED[word] for word in WORD.findall(text.lower())], np.int64)


def split(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return numbers & (1 << WORD_BITS) - 1, numbers >> WORD_BITS


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Gradient steps with a rate of their own for each number."""

    def __init__(self, values: list[np.ndarray], rate: float):
        self.values, self.rate, self.steps = values, rate, 0
        self.means = [np.zeros_like(x) for x in values]
        self.squares = [np.zeros_like(x) for x in values]

    def step(self, slopes: list[np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for x, g, m, s in zip(self.values, slopes, self.means, self.squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            x -= scale * m / (np.sqrt(s) + 1e-8)


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, most: int) -> DataFrame:
    """(text, label) of about ``most`` labelled documents outside the fold, or
    of all if there are fewer.  A hash of the id picks them."""
    bound_batches(docs.sparkSession)
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).where(~held_out("doc_id", folds, fold))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, most / max(known.count(), 1))
    value = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 11) / F.lit(float(1 << 53))
    return docs.select("doc_id", "text").join(known.where(value < share), "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")
