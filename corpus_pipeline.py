"""From raw documents to packed training sequences.

The stages run in order.  Each takes the documents that the one before kept, and
its result is written to shared storage and read again before the next begins.

``documents`` needs ``doc_id``, ``text`` and ``source``; other columns go along, up to packing.  Null and empty texts are clean, are near duplicates of
one another, and hold no passages; the one that stays is packed as its end id alone.  Null sources are a source of their own.  Repeated rows
are judged alike, so where one of them stays all do.  Empty tables give an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm import mixing, packing, queries, simhash, substrings, toxicity
from deskmetrics.session import shared_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, docs, sf_dir), queries.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of 20 words or more out wherever they also occur earlier."""
    left = substrings.drop_repeats(docs, window=20)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat the documents of small sources, up to twice as often as those of the largest."""
    return mixing.mix(docs, max_repeats=2.0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 2048."""
    return packing.pack_documents(docs, queries.tokenizer("word_bpe_49k.json"), 2048, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the result says where each document's tokens lie."""
    folder = f"{shared_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
