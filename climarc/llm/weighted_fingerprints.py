"""Fingerprints of weighted term sets by consistent weighted sampling.

For every term and sample, hashing picks r and c from Gamma(2, 1) and b from
U(0, 1).  A term of weight w gets the level t = floor(ln w / r + b) and the
value ln c - r (t - b + 1); a sample is the term and level with the least
value.  Two texts agree in a sample with a probability equal to their
generalised Jaccard similarity, sum(min(w)) / sum(max(w)).

The draws come from three exponential variables a, d and e of each term and
sample: c = a + d, r = ln(c / a) + e and b = e / r have the distributions above,
and the value is ln a - r t.  At level 0, where all terms of weight 1 are, the
order is that of a, so their hashes are compared as they are.

Terms are shingles of five words, weighted by how often they occur."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climarc.llm.shared import utf8

SHINGLE_WORDS = 5
#: Terms looked at together; bounds the memory for long texts.
CHUNK = 1 << 16


def term_hashes(data: bytes) -> np.ndarray:
    """The hash of each shingle; a shorter text is one, an empty text none."""
    words = data.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    spans = zip([0, *ends], ends[SHINGLE_WORDS - 1 :]) if len(words) >= SHINGLE_WORDS else [(0, ends[-1])]
    return np.array([xxhash.xxh64_intdigest(joined[a : b - 1]) for a, b in spans], np.uint64)


class Sampler:
    """Draws ``samples`` samples per text; equal seeds give comparable ones."""

    def __init__(self, samples: int = 64, seed: int = 0):
        random = np.random.default_rng(seed)
        self.factors = random.integers(1 << 62, 1 << 63, samples).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    @staticmethod
    def _levelled(mixed: np.ndarray, log_w: np.ndarray) -> np.ndarray:
        """The hashes of terms at the levels of their weights: the value, on
        the scale of hashes, in the upper 32 bits, the name in the lower ones."""
        more = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        more ^= more >> np.uint64(32)
        more *= np.uint64(0xD6E8FEB86659FD93)
        a = -np.log1p(-((mixed >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
        d = -np.log(((more >> np.uint64(32)).astype(np.float64) + 0.5) / (1 << 32))
        e = -np.log(((more & np.uint64(0xFFFFFFFF)).astype(np.float64) + 0.5) / (1 << 32))
        r = np.log1p(d / a) + e
        level = np.floor((log_w + e) / r)
        value = (-np.expm1(-a * np.exp(-r * level)) * (1 << 32)).astype(np.uint64)
        name = mixed + level.astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)
        return np.where(level > 0, value << np.uint64(32) | name, mixed)

    def fingerprints(self, texts: list[np.ndarray]) -> np.ndarray:
        """A row of 32-bit samples for each text's term hashes.  A text without
        terms has all samples 0."""
        out = np.zeros((len(texts), len(self.factors)), np.uint32)
        at = 0
        while at < len(texts):
            to, total = at + 1, len(texts[at])
            while to < len(texts) and total + len(texts[to]) <= CHUNK:
                total, to = total + len(texts[to]), to + 1
            self._fill(out[at:to], texts[at:to])
            at = to
        return out

    def _fill(self, out: np.ndarray, texts: list[np.ndarray]) -> None:
        distinct = [np.unique(text, return_counts=True) for text in texts]
        full = np.flatnonzero([len(terms) for terms, _ in distinct])
        if not len(full):
            return
        terms = np.concatenate([distinct[i][0] for i in full])
        weights = np.concatenate([distinct[i][1] for i in full])
        sizes = np.array([len(distinct[i][0]) for i in full])
        starts = np.cumsum(sizes) - sizes
        often = np.flatnonzero(weights > 1)
        log_w = np.log(weights[often])
        for k, factor in enumerate(self.factors):
            mixed = (terms ^ terms >> np.uint64(29)) * factor
            if len(often):
                mixed[often] = self._levelled(mixed[often], log_w)
            out[full, k] = np.minimum.reduceat(mixed, starts) & np.uint64(0xFFFFFFFF)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal samples, which estimates the similarity."""
    return (a == b).mean(axis=-1)


def with_fingerprints(docs: DataFrame, samples: int = 64, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with a binary fingerprint of each whole text (null: empty)."""

    @F.pandas_udf("binary")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = Sampler(samples).fingerprints([term_hashes(bytes(x)) for x in texts])
        return pd.Series([row.astype("<u4").tobytes() for row in found], dtype=object)

    return docs.withColumn(into, fingerprint(utf8(text)))
