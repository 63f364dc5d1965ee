import random

import pytest

from climarc.llm import repeats

SCHEMA = "doc_id bigint, text string, doc string"


def brute(texts, length):
    places = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            places.setdefault(text[at : at + length], []).append((i, at))
    gone = [bytearray(len(text)) for text in texts]
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                gone[i][at : at + length] = b"\1" * length
    out = []
    for text, mark in zip(texts, gone):
        runs = sum(1 for a, b in zip(b"\0" + bytes(mark), mark) if b and not a)
        out.append((bytes(b for b, m in zip(text, mark) if not m), sum(mark), runs))
    return out


def make(rng):
    word = lambda: "".join(rng.choice("abcdefé") for _ in range(rng.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(rng.randint(50, 250)) for _ in range(8)]
    texts = [None, "", "short", "a" * 1500, "ab" * 700, "x" * 399, "y" * 400, "y" * 400, "z" * 401]
    for _ in range(90):
        parts = [text(rng.randint(0, 200))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            cut = rng.randint(0, len(passage) // 3)
            parts += [passage[cut:] if rng.random() < 0.5 else passage, text(rng.randint(0, 40))]
        texts.append(rng.choice(["", " ", "\n"]).join(parts))
    for _ in range(40):
        base = list(rng.choice(texts[9:]))
        for _ in range(rng.randint(0, 4)):
            if base:
                base[rng.randrange(len(base))] = rng.choice("XYZ")
        texts.append("".join(base))
    return texts


@pytest.mark.parametrize("limit", [200_000, 5])
def test_removed_bytes_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(repeats, "GROUP_LIMIT", limit)
    texts = make(random.Random(limit))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (bytes(r.kept), r.removed, r.spans) for r in repeats.without_repeats(docs).collect()}
    expected = brute([(t or "").encode() for t in texts], 400)
    assert [i for i in got if got[i] != expected[i]] == []
    assert sum(x[1] for x in expected) > 10_000


def test_columns_of_like_names_give_way(spark):
    rows = spark.createDataFrame([(1, "a", "x", 7), (2, None, "y", 8)], "doc_id bigint, text string, kept string, spans int")
    assert sorted(map(tuple, repeats.without_repeats(rows).collect())) == [(1, b"a", 0, 0), (2, b"", 0, 0)]


def test_text_is_left_without_cut_characters(spark):
    rng = random.Random(2)
    same = "".join(rng.choice("abcdefgh") for _ in range(500))
    # Both texts go on with a character that begins with the same byte.
    rows = spark.createDataFrame([(1, f"one {same}é!"), (2, f"two, {same}è?"), (3, "Größe"), (4, None)], "doc_id bigint, text string")
    as_text = {r.doc_id: r.kept for r in repeats.without_repeats(rows, batches=1, as_text=True).collect()}
    assert as_text == {1: "one!", 2: "two,?", 3: "Größe", 4: ""}


def test_levels_double_and_report_each_suffix_once(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(900)) for _ in range(6)]
    index, found = repeats.SuffixIndex(), []
    for batch in range(6):
        docs = spark.createDataFrame([(batch, (texts[batch] + texts[0][:700]).encode())], "doc bigint, data binary")
        found += [(r.doc, r.at) for r in index.add(docs).collect()]
    assert len(found) == len(set(found)) and {doc for doc, _ in found} == set(range(6))
    assert [size for size, _ in index.levels] == [4, 1, 1]


def test_empty_tables_repeated_rows_and_short_lengths(spark):
    schema = "doc_id bigint, text string"
    assert repeats.without_repeats(spark.createDataFrame([], schema)).count() == 0
    text = "".join(random.Random(1).choice("abcdefgh") for _ in range(600))
    rows = [(1, text), (1, text), (None, text[:450]), (None, None)]
    got = repeats.without_repeats(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r.removed for r in got) == [0, 450, 600, 600]
    with pytest.raises(ValueError):
        repeats.SuffixIndex(100)
