import random

import numpy as np
import xxhash

from climarc.llm import simhash
from climarc.llm.components import connected_components


def brute_fingerprint(text, k):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = lowered.translate({c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, distance):
    label = dict.fromkeys(prints)
    for start in sorted(prints, key=lambda i: i):
        if label[start] is None:
            queue = [start]
            label[start] = start
            while queue:
                at = queue.pop()
                for other in prints:
                    if label[other] is None and (prints[at] ^ prints[other]).bit_count() <= distance:
                        label[other] = start
                        queue.append(other)
    return label


def test_texts_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["ÄB", "x y", "Q"]
    texts = [None, "", " \t\n", "One", "one TWO three", "a b c d e\x0bf"]
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.randint(3, 400))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append("\n".join(base))
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, component string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, 4, 4).collect()}
    prints = {i * 3: brute_fingerprint(t or "", 4) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == brute_components(prints, 4)


def test_links_in_dense_groups(spark, monkeypatch):
    """Many fingerprints around a few centres, with groups cut into blocks."""
    monkeypatch.setattr(simhash, "GROUP_LIMIT", 50)
    monkeypatch.setattr(simhash, "WALK_FROM", 16)
    rng = random.Random(5)
    prints = set()
    for _ in range(4):
        centre = rng.getrandbits(64)
        for _ in range(150):
            x = centre
            for _ in range(rng.randint(0, 5)):
                x ^= 1 << rng.randrange(64)
            prints.add(x)
    prints = {i: x for i, x in enumerate(sorted(prints))}
    signed = [(int(np.uint64(x).astype(np.int64)),) for x in prints.values()]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint bigint"), 4)
    found = {r.node % (1 << 64): r.component % (1 << 64) for r in connected_components(links).collect()}
    groups, expected = {}, {}
    for i, root in brute_components(prints, 4).items():
        groups.setdefault(found.get(prints[i], prints[i]), set()).add(i)
        expected.setdefault(root, set()).add(i)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_thresholds_cover_the_distance():
    rng = np.random.default_rng(1)
    bits = (rng.random((500, 64)) < rng.random(64)).astype(float)
    for n, distance in ((500, 4), (10**9, 4), (500, 3), (500, 0)):
        plan = simhash.plan_partitions(n, bits.T @ bits * n / 500, distance)
        assert sum(p.threshold + 1 for p in plan) == distance + 1
        used = [b for p in plan for b in p.bits]
        assert len(used) == len(set(used))


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id bigint, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema), 4, 4).count() == 0
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (2, "z y x w v")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, schema), 4, 4).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 5), (2, 2), (5, 5), (5, 5)]


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1000), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}
