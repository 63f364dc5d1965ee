from collections import Counter

import numpy as np
import pytest

from climarc.llm.weighted_fingerprints import Sampler, likeness, term_hashes, with_fingerprints


def test_collisions_equal_generalised_jaccard():
    rng = np.random.default_rng(2)
    a = Counter({int(t): int(w) for t, w in zip(rng.integers(0, 2**63, 200), rng.integers(1, 9, 200))})
    b = Counter({t: int(rng.integers(1, 9)) if i % 3 else w for i, (t, w) in enumerate(a.items()) if i % 4})
    expected = sum((a & b).values()) / sum((a | b).values())
    one, two = Sampler(20_000).fingerprints([np.array(sorted(x.elements()), np.uint64) for x in (a, b)])
    assert likeness(one, two) == pytest.approx(expected, abs=0.015)


def test_long_weighted_texts_keep_generalised_jaccard():
    terms = np.random.default_rng(5).integers(0, 2**63, 200_000).astype(np.uint64)
    heavy, light = terms[:50_000], terms[50_000:]
    one, two = Sampler(1000).fingerprints([np.r_[heavy, heavy, light], terms])
    assert likeness(one, two) == pytest.approx(200 / 250, abs=0.05)
    one, two = Sampler(1000).fingerprints([np.r_[heavy, heavy, light], np.r_[heavy, heavy]])
    assert likeness(one, two) == pytest.approx(100 / 250, abs=0.05)


def test_a_fingerprint_for_each_row(spark):
    texts = ["a b c d e f g", "A b  c d e f g", None, "", "b"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, own int")
    rows = {r.own: bytes(r.fingerprint) for r in with_fingerprints(docs, samples=8).collect()}
    expected = Sampler(8).fingerprints([term_hashes((t or "").encode()) for t in texts])
    assert rows == {i: row.tobytes() for i, row in enumerate(expected)}
    assert rows[0] == rows[1] != rows[4] and rows[2] == rows[3] == bytes(32)
