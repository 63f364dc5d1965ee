import hashlib
import random

import numpy as np
import pandas as pd

from climarc.llm import periodic_runs as pr


def brute(words, shortest=12):
    """All runs as (start, period, length), by comparing every distance."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + p] for i in range(len(words) - p)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start + p >= max(shortest, 2 * p):
                    found.setdefault((start, i + p), p)
                start = None
    return sorted((a, p, b - a) for (a, b), p in found.items())


def collapse(words, runs):
    gone = {i for a, p, n in runs for i in range(a + p, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looped(rng, n):
    words = [rng.choice("ab") if rng.random() < 0.5 else rng.choice(["c", "dé", "e!", "f"]) for _ in range(n)]
    for _ in range(rng.randint(0, 3)):
        a, p = rng.randrange(max(n, 1)), rng.randint(1, max(n // 3, 1))
        for i in range(a + p, min(n, a + p * rng.randint(2, 5) + rng.randint(0, 3))):
            words[i] = words[i - p]
    return words


def test_runs_match_brute_force(spark):
    rng = random.Random(8)
    texts = [looped(rng, rng.randint(0, 90)) for _ in range(300)] + [["a"] * 200, ["a", "b"] * 60 + ["a"] * 40, [], ["a"] * 11, ["a"] * 12]
    docs = spark.createDataFrame([(i, rng.choice([" ", "\n \t"]).join(w), i) for i, w in enumerate(texts)], "doc_id int, text string, period int")
    rows = pr.without_runs(docs.union(docs.limit(3))).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        runs = brute(texts[row.doc_id])
        assert [tuple(r) for r in row.runs] == runs and row.period == row.doc_id
        assert row.collapsed == collapse(texts[row.doc_id], runs)


def test_tiles_give_the_runs_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(pr, "TILE", 64)
    monkeypatch.setattr(pr, "SHARED", 2)
    rng = random.Random(9)
    texts = [looped(rng, rng.randint(60, 700)) for _ in range(60)] + [["a"] * 300]
    frame = pd.DataFrame({"doc": range(len(texts)), "data": [" ".join(w).encode() for w in texts]})
    pieces = pd.concat(pr.fragments(frame, 12))
    tiled = spark.createDataFrame(pieces.astype(np.int64))
    got = {r.doc: [tuple(x) for x in r.runs] for r in pr.joined_runs(tiled).collect()}
    assert len(pieces) > sum(map(len, got.values()))
    assert got == {i: runs for i, w in enumerate(texts) if (runs := brute(w))}


def test_report_of_hand_worked_runs(spark):
    # "x a b a b ... a b y": one run of period 2 from word 1, 13 words long.
    text = "x " + "a b " * 6 + "a y"
    rows = spark.createDataFrame([("k", text), ("n", None)], "doc_id string, text string")
    report = {r.doc_id: r for r in pr.run_report(pr.without_runs(rows)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(report["k"]) == ("k", 1, 1, 13, 2, 6500, sha("1,13,2\n"), sha("x a b y"))
    assert tuple(report["n"]) == ("n", 0, None, None, None, None, sha(""), sha(""))
    assert pr.run_report(pr.without_runs(rows.limit(0))).count() == 0


def test_a_very_long_text(spark):
    rng = random.Random(1)
    words = [str(rng.randrange(1000)) for _ in range(60_000)]
    text = " ".join(words + words + words[:5])
    row = pr.without_runs(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert [tuple(r) for r in row.runs] == [(0, 60_000, 120_005)] and row.collapsed == " ".join(words)
