"""Toxicity scores by a convolutional text classifier.

Words become the sum of two hashed embeddings, one for the word and one for its
first letters.  Filters of several widths slide over them, the greatest answer
of each filter in the whole text is kept, and a logistic layer turns these into
a score.  All of it is trained in numpy on a bounded sample of labelled texts.
Scores are then shifted for each language, so that 0.5 is the best threshold
there; the language is told from the text's own most common words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.llm.classifiers import STEM_BITS, TOGETHER, WORD_BITS, Adam, held_out, labelled_sample, sigmoid, split, word_numbers
from climarc.llm.shared import bound_batches

#: Labelled texts to learn from, at most (about 100 MB of word numbers).
SAMPLE = 20_000
DIMENSIONS, WIDTHS, FILTERS = 8, (1, 2, 3), 6
FOLDS, FOLD = 5, 0
#: Common words that tell languages apart; other texts count as a language of their own.
COMMON = {
    "en": "the of and to in is that it for with as was be by on are this from",
    "de": "der die und den von zu das mit sich des auf ist nicht ein eine als auch",
    "fr": "le la les et des du en un une est que qui dans pour par sur au avec",
    "es": "el la los que y del se las por un para con no una su al lo como",
}
#: Words of a batch that are looked at together.
CHUNK = 1 << 15


def _languages() -> np.ndarray:
    table = np.zeros((1 << WORD_BITS, len(COMMON)), np.float32)
    for i, words in enumerate(COMMON.values()):
        table[split(word_numbers(words))[0], i] = 1
    return table / np.maximum(table.sum(axis=1, keepdims=True), 1)


class Network:
    """The classifier's numbers and how they score and learn."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.words = np.zeros((1 << WORD_BITS, DIMENSIONS), np.float32)
        self.stems = np.zeros((1 << STEM_BITS, DIMENSIONS), np.float32)
        self.filters = [random.normal(0, 0.3, (width * DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
        for weights in self.filters:
            weights[:2] = np.abs(weights[:2]) + 0.3
        self.out = np.full(len(WIDTHS) * FILTERS, 0.2, np.float32)
        self.bias = np.zeros(1, np.float32)
        self.shifts = np.zeros(len(COMMON) + 1)
        self.languages = _languages()

    def start(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """Embeddings to begin with: how much more often a word, and its first
        letters, stand in texts of label 1; rare ones count little."""
        rate = labels.mean()
        for part, (table, column) in enumerate(((self.words, 0), (self.stems, 1))):
            seen = np.zeros((2, len(table)))
            for text, label in zip(texts, labels):
                seen[label, np.unique(split(text)[part])] += 1
            odds = (seen[1] + 5 * rate) / (seen[0] + 5 * (1 - rate)) * (1 - rate) / rate
            table[:, column] = np.log(odds)

    def _padded(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Embeddings of all words, with blanks after each text."""
        sizes = np.array([len(text) for text in texts]) + max(WIDTHS)
        starts = np.cumsum(sizes) - sizes
        words, stems, real = np.zeros(sizes.sum(), np.int64), np.zeros(sizes.sum(), np.int64), np.zeros(sizes.sum(), np.float32)
        for start, text in zip(starts, texts):
            here = slice(start, start + len(text))
            words[here], stems[here] = split(text)
            real[here] = 1
        return words, stems, real, starts

    def _pool(self, texts: list[np.ndarray]):
        words, stems, real, starts = self._padded(texts)
        vectors = (self.words[words] + self.stems[stems]) * real[:, None]
        answers = []
        for width, weights in zip(WIDTHS, self.filters):
            own = weights.reshape(width, DIMENSIONS, FILTERS)
            answer = vectors @ own[0]
            for k in range(1, width):
                answer[:-k] += vectors[k:] @ own[k]
            answers.append(np.maximum(answer, 0))
        answers = np.hstack(answers)
        return words, stems, real, starts, vectors, answers, np.maximum.reduceat(answers, starts, axis=0)

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, rounds: int, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        adam = Adam([*self.filters, self.out, self.bias], 0.02)
        weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        for _ in range(rounds):
            order = random.permutation(len(texts))
            for at in range(0, len(order), 64):
                rows = order[at : at + 64]
                words, stems, real, starts, vectors, answers, pooled = self._pool([texts[i] for i in rows])
                slope = ((sigmoid(pooled @ self.out + self.bias) - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
                back = slope[:, None] * self.out * (pooled > 0)
                slopes = []
                ends = np.r_[starts[1:], len(answers)]
                best = np.array([answers[a:b].argmax(axis=0) + a for a, b in zip(starts, ends)])
                for i, width in enumerate(WIDTHS):
                    own = slice(i * FILTERS, (i + 1) * FILTERS)
                    slopes_of = np.zeros_like(self.filters[i])
                    for k in range(width):
                        place = np.minimum(best[:, own] + k, len(vectors) - 1)
                        part = back[:, own]
                        slopes_of[k * DIMENSIONS : (k + 1) * DIMENSIONS] = np.einsum("nfd,nf->df", vectors[place], part)
                        step = -0.5 * part[:, :, None] * self.filters[i][k * DIMENSIONS : (k + 1) * DIMENSIONS].T * real[place][:, :, None]
                        np.add.at(self.words, words[place], step)
                        np.add.at(self.stems, stems[place], step)
                    slopes.append(slopes_of)
                adam.step([*slopes, slope @ pooled + 1e-4 * self.out, slope.sum(keepdims=True)])

    def language(self, texts: list[np.ndarray]) -> np.ndarray:
        """The language whose common words are most frequent, or the last
        number if there are none."""
        counts = np.array([self.languages[split(text)[0]].sum(axis=0) for text in texts]).reshape(len(texts), -1)
        return np.where(counts.max(axis=1) > 0, counts.argmax(axis=1), len(COMMON))

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        out, at = np.zeros(len(texts)), 0
        while at < len(texts):
            to, total = at + 1, len(texts[at])
            while to < len(texts) and total + len(texts[to]) <= CHUNK:
                total, to = total + len(texts[to]), to + 1
            if to == at + 1 and total > CHUNK:
                # A long text in overlapping pieces: each but the last answers only where no filter reaches past its end.
                pieces = [(texts[at][i : i + CHUNK + max(WIDTHS) - 1], CHUNK if i + CHUNK < total else None) for i in range(0, total, CHUNK)]
                pooled = np.max([self._pool([piece])[-2][:own].max(axis=0) for piece, own in pieces], axis=0)
            else:
                pooled = self._pool(texts[at:to])[-1]
            out[at:to] = pooled @ self.out + self.bias
            at = to
        return out

    def calibrate(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """For each language, the threshold with the fewest errors, midway
        between the scores beside it; one for all where labels are few."""
        logits, languages = self.logits(texts), self.language(texts)

        def threshold(rows: np.ndarray) -> float:
            order = np.argsort(logits[rows], kind="stable")
            x, y = logits[rows][order], labels[rows][order]
            errors = np.r_[0, np.cumsum(y)] + np.r_[np.cumsum((1 - y)[::-1])[::-1], 0]
            edges = np.r_[x[0] - 1, (x[1:] + x[:-1]) / 2, x[-1] + 1]
            best = np.flatnonzero(errors == errors.min())
            return float(edges[best[len(best) // 2]])

        self.shifts[:] = threshold(np.arange(len(texts)))
        for language in range(len(self.shifts)):
            rows = np.flatnonzero(languages == language)
            if min(labels[rows].sum(), (1 - labels[rows]).sum()) >= 20:
                self.shifts[language] = threshold(rows)

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        return sigmoid(self.logits(texts) - self.shifts[self.language(texts)])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Learn from about ``sample`` labelled documents outside the held-out
    fold: half give the first embeddings, others train, the rest set the
    thresholds.  Without texts of both labels every score is 0."""
    numbers = F.pandas_udf(lambda texts: pd.Series([word_numbers(text).tobytes() for text in texts], dtype=object), "binary")
    rows = labelled_sample(docs, labels, "toxic", FOLDS, FOLD, sample)
    rows = rows.select("doc_id", "label", numbers("text").alias("words")).toPandas().sort_values(["doc_id", "words"])
    texts, marks = [np.frombuffer(x, np.int64) for x in rows["words"]], rows["label"].to_numpy(np.int64)
    network = Network()
    parts = np.zeros(len(marks), np.int64)
    for label in (0, 1):
        own = np.flatnonzero(marks == label)
        parts[own] = np.arange(len(own)) % 10
    pick = lambda which: [texts[i] for i in which]
    first, second, third = np.flatnonzero(parts < 5), np.flatnonzero((parts >= 5) & (parts < 8)), np.flatnonzero(parts >= 8)
    if min(marks.sum(), len(marks) - marks.sum()) < 10:
        network.out[:] = 0
        network.shifts[:] = 30
        return network
    network.start(pick(first), marks[first])
    network.learn(pick(second), marks[second], rounds=4)
    network.calibrate(pick(third), marks[third])
    return network


def with_toxicity(docs: DataFrame, network: Network, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; 0.5 and more means toxic.  Whole
    texts are scored; null counts as empty."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)  # 21 MB, whatever the data

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [texts.iloc[i : i + TOGETHER] for i in range(0, len(texts), TOGETHER)]
        return pd.Series(np.concatenate([shared.value.scores([word_numbers(text) for text in part]) for part in parts] or [[]]))

    return docs.withColumn(into, score(F.coalesce(text, F.lit(""))))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    network = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = with_toxicity(docs.select("doc_id", "text"), network)
    return scored.select("doc_id", held_out("doc_id", FOLDS, FOLD).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
