import math

import pytest
from pyspark.sql import functions as F

from climarc.llm.mixing import poisson_steps, repetition_rates, replicate

SCHEMA = "doc_id bigint, text string, source string, _copy string, order string"


def docs(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else "small", "own", "mine") for i in range(20_000)]
    return spark.createDataFrame(rows + [(None, "x" * 10, None, None, None), (-1, None, "blank", None, None)], SCHEMA)


def test_shares_reach_the_targets(spark):
    table = docs(spark)
    targets = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = replicate(table, repetition_rates(table, targets), seed=4)
    assert mixed.columns == table.columns
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["big"] - 10_000) < 500 and abs(n["small"] - 10_000) < 500 and None not in n
    again = replicate(table.repartition(3), repetition_rates(table, targets), seed=4)
    assert {tuple(r) for r in mixed.where("source <> 'blank'").select("_copy", "order").distinct().collect()} == {("own", "mine")}
    assert again.exceptAll(mixed).count() == 0 == mixed.exceptAll(again).count()


def test_counts_are_poisson(spark):
    table = docs(spark).where("source = 'big'")
    rates = spark.createDataFrame([("big", 2.5)], "source string, rate double")
    times = replicate(table, rates, copy="n").groupBy("doc_id").agg(F.max("n").alias("n"), F.count("*").alias("rows"))
    assert times.where("n <> rows").count() == 0
    seen = {r.n: r["count"] / 18_000 for r in times.groupBy("n").count().collect()}
    for k in range(1, 7):
        assert seen[k] == pytest.approx(math.exp(-2.5) * 2.5**k / math.factorial(k), abs=0.012)


def test_large_rates_and_none(spark):
    steps = spark.range(1).select(poisson_steps(F.lit(2000.0)).alias("s"), poisson_steps(F.lit(0.0)).alias("z")).first()
    assert steps.s[2000] == pytest.approx(0.506, abs=0.01) and steps.s[-1] == pytest.approx(1) and steps.z == [1.0]


def test_null_sources_empty_tables_and_missing_targets(spark):
    table = docs(spark)
    rates = {r.source: r.rate for r in repetition_rates(table, exponent=1.0).collect()}
    assert rates[None] == pytest.approx(1) and rates["blank"] == 1
    empty = table.limit(0)
    assert replicate(empty, repetition_rates(empty)).count() == 0
    with pytest.raises(ValueError):
        repetition_rates(table, spark.createDataFrame([("other", 1.0)], "source string, weight double"))
