"""The corpus operators applied to a folder of tables, with the settings used in production.

Every function takes a session and a folder with one Parquet dataset per table, and reads whole tables.
Tokenizer files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm import (centroids, disclosure, divergence, licences, mixing, packing, simhash, substrings, syncmers,
                             token_store, tokens, topk, toxicity)
from deskmetrics.session import shared_checkpoint_dir

#: Texts that score this or more count as toxic.
TOXIC = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and which exceed 512 tokens."""
    return tokens.token_counts(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), 512)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints over 4-word shingles, linked at 4 or fewer differing bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, max_bits=4)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences that each document is or names."""
    return licences.scan(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Syncmer fingerprints of all documents and of edited forms of them."""
    return syncmers.edited_likeness(table(spark, folder, "documents"))


def held_out() -> Column:
    """Whether a document's labels are kept from training: a third of all ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.Model:
    return toxicity.train(docs, table(spark, folder, "labels"), usable=~held_out())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents by a model that never saw the held-out labels."""
    docs = table(spark, folder, "documents")
    scores = toxicity.scored(docs, toxicity_model(spark, docs, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), 2048, end_id=0)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which a mixture that repeats small sources up to twice visits all documents."""
    return mixing.mix(table(spark, folder, "documents"), max_repeats=2.0).select(
        "doc_id", "source", "mix_pass", "mix_position")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best inner products for every fiftieth embedding."""
    return topk.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of all documents without passages of 20 words or more that occur earlier, as digests."""
    left = substrings.drop_repeats(table(spark, folder, "documents"), window=20)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids, written as a packed store and read back."""
    path = f"{shared_checkpoint_dir(spark)}/token_store-{uuid.uuid4().hex}"
    token_store.write_token_store(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), path, end_id=2)
    return token_store.read_token_store(spark, path, with_ids=False)


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the ten terms that mark each source."""
    return divergence.source_divergence(table(spark, folder, "documents"), least_docs=10, top=10)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where all documents hold personal data, and words that would reveal it."""
    found = disclosure.personal_data(table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings around 16 centroids, after three rounds."""
    return centroids.centroid_clusters(table(spark, folder, "embeddings"), k=16, rounds=3)
