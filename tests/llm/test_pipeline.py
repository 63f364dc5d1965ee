import os
import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns and after.dtypes == docs.dtypes
        after = after.cache()
        if name != "mixing":
            assert 0.7 * docs.count() <= after.count() <= docs.count()
        docs = after
    tokens = corpus_pipeline.encode(spark, docs, folder)
    assert tokens.count() == docs.count() and tokens.where("not exact").count() == 0


def test_odd_rows_pass_every_stage(spark, tmp_path, data_root):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    long = "word after word " * 50
    rows = [(None, None, None, None, None), (1, None, "en", "a", 0), (1, None, "en", "a", 0), (2, long, None, None, 5), (3, long, "en", "b", 5), (4, "", "", "", 0)]
    labels = spark.createDataFrame([(1, 1, None), (2, None, 1)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for table in (rows, []):
        spark.createDataFrame(table, schema).write.parquet(f"{tmp_path}/documents.parquet", mode="overwrite")
        got = corpus_pipeline.run(spark, str(tmp_path))
        assert got.where("not exact").count() == 0
        assert got.where("doc_id = 3").count() == 0


def test_columns_named_like_helpers_keep_their_values(spark):
    names = ["kept", "removed", "_row", "row", "key", "order", "number"]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{name} string" for name in names)
    docs = spark.createDataFrame([(i, f"some {i} words {i * i}", "en", "a", 9, *names) for i in range(3)], schema)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats, corpus_pipeline.mix_sources):
        after = stage(spark, docs, "")
        assert after.columns == docs.columns
        assert {tuple(r) for r in after.select(*names).collect()} == {tuple(names)}


def test_repeats_of_over_50_words_are_cut(spark):
    rng = random.Random(3)
    words = lambda n, size: " ".join("".join(rng.choice("abcdefgh") for _ in range(size)) for _ in range(n))
    passages = {51: words(51, 5), 50: words(50, 7)}
    rows = [(10 * n + i, f"{words(80, 5)}. {passage}{end} {words(80, 5)}", "en", "a", 0) for n, passage in passages.items() for i, end in enumerate(".,")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert {i: passages[i // 10] in text for i, text in got.items()} == {510: False, 511: False, 500: True, 501: True}


def test_repeats_of_over_50_chinese_characters_are_cut(spark):
    rng = random.Random(4)
    signs = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))
    passages = {51: signs(51), 50: signs(50)}
    rows = [(10 * n + i, f"{signs(90)}。{passage}{end}{signs(90)}", "zh", "a", 0) for n, passage in passages.items() for i, end in enumerate("，、")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert {i: passages[i // 10] in text for i, text in got.items()} == {510: False, 511: False, 500: True, 501: True}
