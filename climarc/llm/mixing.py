"""Mix sources to target weights by Poisson replication.

Each document is repeated a random number of times whose mean is its source's
repetition rate.  The number is the inverse of the Poisson distribution at a
uniform value hashed from the seed and the document's id, so a rerun or a lost
executor repeats the same documents, and no source is gathered anywhere.  The
copies are then shuffled globally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.llm.shared import stored, whole_row


def uniform(seed: int, *columns: str) -> Column:
    """A value in [0, 1) hashed from ``seed`` and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... up to where they
    reach 1 in double precision.  Kept in logarithms, so large rates work."""
    most = F.ceil(rate + 12 * F.sqrt(rate) + 25).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"), F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + F.exp(log_p))).alias("steps"))

    return F.when(rate <= 0, F.array(F.lit(1.0))).otherwise(F.aggregate(F.sequence(F.lit(1), most), start, add, lambda state: state["steps"]))


def repetition_rates(docs: DataFrame, targets: DataFrame | None = None, exponent: float = 0.7, group: str = "source", text: str = "text") -> DataFrame:
    """(source, rate): how often to repeat each source's documents on average,
    so that its share of the text becomes its target weight while the amount
    of text stays as it is.

    ``targets`` has (source, weight); weights need not sum to 1, and a source
    without one is left out.  Without ``targets`` the weight is the source's
    amount of text to the power ``exponent``, which lifts small sources.  A
    null source is a source of its own; one without any text has rate 1."""
    sizes = docs.groupBy(F.col(group).alias("source")).agg(F.sum(F.octet_length(text)).cast("double").alias("size"))
    if targets is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        wanted = targets.select(F.col("source").alias("_of"), F.col("weight").cast("double"))
        weighted = sizes.join(wanted, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")
    weight = F.when(F.col("size") > 0, F.greatest("weight", F.lit(0.0)))
    weighted = stored(weighted.withColumn("weight", F.coalesce(weight, F.lit(0.0))), "source-weights")
    size, total = weighted.agg(F.sum("size"), F.sum("weight")).first()
    if targets is not None and weighted.where("size > 0").limit(1).count() and not total:
        raise ValueError("no source with text has a positive target weight")
    rate = F.col("weight") * F.lit((size or 0.0) / (total or 1.0)) / F.col("size")
    return weighted.select("source", F.when(F.col("size") > 0, rate).otherwise(1.0).alias("rate"))


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0, group: str = "source", doc_id: str = "doc_id", copy: str | None = None) -> DataFrame:
    """``docs`` with each row repeated by its source's rate, in random order.

    Rows with the same id and source are repeated equally often, a null id
    counts as one id, and a source that ``rates`` lacks is left out.  ``copy``
    names a column for the copy's number, from 1."""
    steps = rates.select(F.col("source").alias("of"), poisson_steps(F.col("rate")).alias("steps"))
    rows = docs.select(whole_row(docs).alias("row"), F.col(doc_id).alias("id"), F.col(group).alias("own"), uniform(seed, doc_id, group).alias("value"))
    times = F.size(F.filter("steps", lambda step: step <= F.col("value"))).alias("times")
    counted = rows.join(steps, F.col("own").eqNullSafe(F.col("of"))).select("row", "id", "own", times).where("times > 0")
    copies = counted.select("row", "id", "own", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("number"))
    order = F.xxhash64(F.lit(seed + 1), "id", "own", "number")
    shuffled = copies.select("row", "number", order.alias("order")).repartition("order").sortWithinPartitions("order")
    kept = [F.col(f"row.`{name}`") for name in docs.columns if name != copy]
    return shuffled.select(*kept, *([F.col("number").alias(copy)] if copy else []))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated so that small sources gain weight, shuffled."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return replicate(docs, repetition_rates(docs), copy="copy")
