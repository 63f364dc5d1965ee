"""From raw documents to token ids, in stages.

Each stage takes (spark, docs, data_dir), works on all that the stage before it
kept, and returns the columns of ``documents``, but for the last, which returns
token ids.  ``run`` writes each stage's result to the cluster's shared folder
and reads it again, so a lost executor never repeats earlier stages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.llm import bpe, mixing, repeats, simhash, toxicity
from climarc.llm.shared import stored, whole_row


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    network = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.with_toxicity(docs, network, into="_score").where("_score < 0.5").drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are near."""
    return simhash.one_of_each(docs, shingle_words=4, max_distance=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of over 50 words and 150 bytes that also
    stand elsewhere.  Chinese and Japanese characters count as a word each, so
    51 of them have 153 bytes; only runs of one and two-letter words are shorter."""
    rows = docs.select(whole_row(docs.drop("text")).alias("row"), "doc_id", "text")
    cut = repeats.without_repeats(rows, length=150, batches=2, over_words=50, as_text=True).withColumnRenamed("kept", "text")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[new.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that small sources gain weight, shuffled."""
    return mixing.replicate(docs, mixing.repetition_rates(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the same text."""
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("both", tokenizer.both_ways(F.col("text"))).select("doc_id", "source", "text", "both.*")
    exact = F.col("decoded") == F.col("text")
    return rows.select("doc_id", "source", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
