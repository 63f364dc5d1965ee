"""Quality scores by a factorisation machine.

Features are a text's hashed words, statistics of its structure and its length.
Each has a weight and a short vector, and each pair of features adds the
product of their vectors.  The sum over all pairs equals half of the squared
sum less the sum of squares, so a score takes time in proportion to the number
of features."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.llm.classifiers import TOGETHER, WORD_BITS, Adam, held_out, labelled_sample, sigmoid, split, word_numbers
from climarc.llm.shared import bound_batches

#: Labelled texts to learn from, at most.
SAMPLE = 20_000
RANK = 6
FOLDS, FOLD = 3, 1
BUCKETS = 1 << WORD_BITS
#: Steps that cut each statistic into ranges, one feature for each range.
RANGES = 12


def statistics(text: str, words: np.ndarray) -> np.ndarray:
    """Numbers that describe a text's structure."""
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    n, lines = max(raw.sum(), 1), text.split("\n")
    letters, upper = raw[65:91].sum() + raw[97:123].sum() + raw[128:].sum(), raw[65:91].sum()
    marks = raw[33:48].sum() + raw[58:65].sum() + raw[91:97].sum() + raw[123:127].sum()
    return np.array(
        [
            np.log1p(len(text)),
            len(text) / max(len(words), 1),
            upper / max(letters, 1),
            marks / n,
            raw[ord("!")] / n,
            raw[ord("|")] / n,
            raw[48:58].sum() / n,
            (raw[ord(".")] + raw[ord(",")]) / n,
            raw[32] / n,
            len(text) / len(lines),
            len(set(lines)) / len(lines),
            len(np.unique(words)) / max(len(words), 1),
        ]
    )


class FactorisationMachine:
    def __init__(self, seed: int = 0):
        self.edges = np.zeros((12, RANGES - 1))
        size = BUCKETS + 12 * RANGES
        self.bias = np.zeros(1)
        self.weights = np.zeros(size)
        self.vectors = np.random.default_rng(seed).normal(0, 0.01, (size, RANK))

    def features(self, words: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The features of one text and their values: the words together weigh
        as much as one statistic."""
        hashed = np.unique(split(words)[0])
        ranges = [BUCKETS + i * RANGES + int(np.searchsorted(edges, x)) for i, (edges, x) in enumerate(zip(self.edges, numbers))]
        return np.r_[hashed, ranges], np.r_[np.full(len(hashed), 1 / np.sqrt(max(len(hashed), 1))), np.ones(len(ranges))]

    def _sums(self, rows: list[tuple[np.ndarray, np.ndarray]]):
        features, values = np.concatenate([x for x, _ in rows]), np.concatenate([v for _, v in rows])
        sizes = np.array([len(x) for x, _ in rows])
        starts = np.cumsum(sizes) - sizes
        parts = self.vectors[features] * values[:, None]
        sums = np.add.reduceat(parts, starts)
        pairs = (sums**2 - np.add.reduceat(parts**2, starts)).sum(axis=1) / 2
        return features, values, sizes, parts, sums, self.bias[0] + np.add.reduceat(self.weights[features] * values, starts) + pairs

    def logits(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return np.concatenate([self._sums(rows[i : i + 500])[-1] for i in range(0, len(rows), 500)]) if rows else np.zeros(0)

    def learn(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        squares, vector_squares = np.full(len(self.weights), 1e-3), np.full(len(self.weights), 1e-3)
        adam = Adam([self.bias], 0.05)
        for _ in range(rounds):
            order = random.permutation(len(rows))
            for at in range(0, len(order), 32):
                some = order[at : at + 32]
                features, values, sizes, parts, sums, logits = self._sums([rows[i] for i in some])
                slope = (sigmoid(logits) - labels[some]) / len(some)
                each = np.repeat(slope, sizes) * values
                linear = each + 1e-5 * self.weights[features]
                pairs = each[:, None] * (np.repeat(sums, sizes, axis=0) - parts) + 1e-5 * self.vectors[features]
                np.add.at(squares, features, linear**2)
                np.add.at(vector_squares, features, (pairs**2).mean(axis=1))
                np.add.at(self.weights, features, -0.1 * linear / np.sqrt(squares[features]))
                np.add.at(self.vectors, features, -0.03 * pairs / np.sqrt(vector_squares[features])[:, None])
                adam.step([slope.sum(keepdims=True)])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Learn from about ``sample`` labelled documents outside the held-out
    fold.  Without texts of both labels every score is the same."""
    numbers = F.pandas_udf(lambda texts: pd.Series([word_numbers(x).tobytes() for x in texts], dtype=object), "binary")
    describe = F.pandas_udf(lambda texts: pd.Series([statistics(x, word_numbers(x)) for x in texts], dtype=object), "array<double>")
    rows = labelled_sample(docs, labels, "quality", FOLDS, FOLD, sample)
    rows = rows.select("doc_id", "label", numbers("text").alias("words"), describe("text").alias("numbers")).toPandas().sort_values(["doc_id", "words"])
    machine, marks = FactorisationMachine(), rows["label"].to_numpy(np.int64)
    if len(set(marks)) < 2:
        return machine
    table = np.stack(rows["numbers"].to_numpy())
    machine.edges = np.quantile(table, np.arange(1, RANGES) / RANGES, axis=0).T
    machine.learn([machine.features(np.frombuffer(w, np.int64), x) for w, x in zip(rows["words"], table)], marks, rounds=6)
    return machine


def with_quality(docs: DataFrame, machine: FactorisationMachine, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 of each whole text; 0.5 and more means
    good.  Null counts as empty."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(machine)  # 15 MB, whatever the data

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        def features(text: str) -> tuple[np.ndarray, np.ndarray]:
            words = word_numbers(text)
            return shared.value.features(words, statistics(text, words))

        parts = [texts.iloc[i : i + TOGETHER] for i in range(0, len(texts), TOGETHER)]
        return pd.Series(np.concatenate([sigmoid(shared.value.logits([features(text) for text in part])) for part in parts] or [[]]))

    return docs.withColumn(into, score(F.coalesce(text, F.lit(""))))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    machine = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = with_quality(docs.select("doc_id", "text"), machine)
    return scored.select("doc_id", held_out("doc_id", FOLDS, FOLD).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
