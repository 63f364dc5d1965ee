import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from climarc.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_no_other_multiset_leaves_less_room():
    rng = random.Random(5)
    for _ in range(300):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(1, 9))]
        taken = packing.fullest({x: lengths.count(x) for x in lengths}, 64)
        assert all(n <= lengths.count(x) for x, n in taken.items()) and taken[max(lengths)]
        others = sorted(lengths)[:-1]
        sums = [max(lengths) + sum(c) for n in range(len(others) + 1) for c in combinations(others, n)]
        assert sum(x * n for x, n in taken.items()) == max(s for s in sums if s <= 64)


@pytest.mark.parametrize("capacity,partitions", [(16, 3), (2048, 1)])
def test_every_token_lies_in_one_place_and_nothing_is_padded(spark, capacity, partitions):
    rng = random.Random(6)
    marks = ["it's", "THE", "été", "́", "　", "\x1c", "\x85", "12,5", "a.b", "<|endoftext|>", "\U0001f600!", "\n\n", "Straße", "İx", "...", "Dogs'", "a<|ENDOFTEXT|>", "e!?\u0338", "É!", "x_"]
    texts = [None, "", " \t ", "word " * 5000, "x" * 3000] + [rng.choice(["", " "]).join(rng.choices(marks, k=rng.randint(1, 90))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, start string").repartition(partitions)
    pieces = packing.pack(docs, PATH, capacity).collect()
    library, by_doc, by_sequence = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == expected
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist() and {p.doc_tokens for p in own} == {len(expected)}
    short = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        total = sum(p.length for p in own)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert total <= capacity and total & (total - 1) == 0
        short += total < capacity
    assert short <= partitions * capacity.bit_length()


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (None, None), ("k", "b c"), ("k", "b c")], "doc_id string, text string")
    rows = packing.pack(docs.coalesce(1), PATH).collect()
    assert sum(r.length for r in rows) == 2 + 1 + 3 + 3 and {r.doc_id for r in rows} == {None, "k"}
    assert packing.pack(docs.limit(0), PATH).count() == 0
    numbered = spark.createDataFrame([(None, "a"), (1 << 60 | 1, "b")], "doc_id bigint, text string")
    assert {r.doc_id for r in packing.pack(numbered.coalesce(1), PATH).collect()} == {None, 1 << 60 | 1}


def test_packed_documents_cover_the_table(spark, small_dir):
    rows = packing.packed_documents(spark, small_dir)
    assert rows.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    docs = rows.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    assert docs.where("`sum(length)` != `max(doc_tokens)`").count() == 0
    assert docs.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
