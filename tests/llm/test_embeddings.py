import numpy as np

from climarc.llm import embeddings

SCHEMA = "vec_id bigint, embedding array<float>, vector string"


def brute(rows, threshold):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    near = lambda a, b: len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold
    links = {i: {j for j in good if j != i and i in good and near(good[i], good[j])} for i, _ in rows}
    root = {}
    for start in sorted(links):
        queue = [start] if start not in root else []
        root.setdefault(start, start)
        while queue:
            for j in links[queue.pop()] - root.keys():
                root[j] = start
                queue.append(j)
    return {i: (len(links[i]), root[i], root[i] == i) for i in links}


def table(rng):
    vectors = []
    for _ in range(60):
        centre = rng.normal(size=16)
        vectors += [centre + rng.normal(size=16) * rng.choice([0.02, 0.1, 0.25]) for _ in range(rng.integers(1, 12))]
    vectors = [np.float32(v).tolist() for v in vectors]
    vectors += [vectors[0]] * 30 + [[3 * x for x in vectors[0]], None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, vectors[0][:8]]
    return [(i * 2 + 1, v) for i, v in enumerate(vectors)]


def check(spark, rows, **options):
    got = embeddings.near_duplicates(spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA), recall=0.999999, **options)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()}
    assert found == brute(rows, 0.9)


def test_links_match_brute_force(spark):
    check(spark, table(np.random.default_rng(1)))


def test_large_buckets_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "GROUP_LIMIT", 3)
    check(spark, table(np.random.default_rng(2)))


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        a = rng.normal(size=32)
        away = rng.normal(size=32)
        away -= a * (a @ away) / (a @ a)
        away *= np.sqrt(a @ a) / np.sqrt(away @ away)
        rows += [(2 * i, np.float32(a).tolist()), (2 * i + 1, np.float32(0.91 * a + np.sqrt(1 - 0.91**2) * away).tolist())]
    got = embeddings.near_duplicates(spark.createDataFrame([(i, v, "") for i, v in rows], SCHEMA))
    assert got.where("n_links > 0").count() >= 0.97 * len(rows)


def test_empty_and_repeated(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (None, [1.0, 2.0], "")]
    got = sorted((r.vec_id or 0, r.n_links) for r in embeddings.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 0), (1, 1), (1, 1)]
