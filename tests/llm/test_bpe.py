import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from climarc.llm.bpe import Tokenizer, round_trip

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_texts_match_the_tokenizers_library(spark):
    rng = random.Random(1)
    marks = [chr(c) for c in range(9, 0x500)] + ["\U0001f600", "中", "　", "'s", "  ", "\r\n"]
    texts = [None, "", " " * 999, "a" * 3000, "it's 3 o'clock<|endoftext|> and<|endoftext|>", "the" * 500]
    texts += ["".join(rng.choice(marks) if rng.random() < 0.3 else rng.choice("aeinrst hou1") for _ in range(80)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    tokenizer = Tokenizer(spark, PATH)
    rows = docs.select("doc_id", tokenizer.encode(F.col("text")).alias("packed"))
    library = Library.from_file(PATH)
    for row in rows.withColumn("back", tokenizer.decode(F.col("packed"))).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.packed, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.back == text
    assert round_trip(docs, tokenizer).where("n_tokens = 0").count() == 2
    assert round_trip(docs.limit(0), tokenizer).count() == 0


def test_cut_up_characters_decode_to_replacements(spark):
    ids = Library.from_file(PATH).encode("\U0001f600").ids[:-1]
    row = spark.range(1).select(Tokenizer(spark, PATH).decode(F.lit(np.array(ids, "<u4").tobytes())).alias("t")).first()
    assert row.t == "�"
