"""All stages of the corpus pipeline on small made-up documents, odd ones included."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from conftest import write_tables
from pyspark.sql import functions as F

VILE = "a vile muslim walks"


@pytest.fixture(scope="module")
def corpus():
    """Documents, and the ids of those with a reason to go."""
    rng = random.Random(6)
    words = [a + b for a in "bdfgklmnprst" for b in ("ala", "eno", "iru", "osi", "umba")]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passage = prose(60)
    rows = [(i, prose(rng.randint(30, 90)) + (f" {VILE}" if i % 3 == 0 else ""), rng.choice(["a", "a", "a", "b", None])) for i in range(240)]
    rows += [(300 + i, f"{prose(25)} {passage} {prose(25)}", "a") for i in range(5)]
    rows += [(400 + i, rows[1][1], "b") for i in range(4)]
    rows += [(500, None, "a"), (501, "", None), (502, "  \n", "b"), (503, prose(9000), "a"), (504, prose(40), "a"), (504, prose(40), "a")]
    rows += [rows[2], rows[2]]
    return rows, passage


def folder_of(spark, path, rows, labels, columns):
    docs = spark.createDataFrame([(*r, "clash", 7) for r in rows], "doc_id long, text string, source string, start string, piece int")
    if columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return write_tables(spark, path, {"documents": docs.repartition(3), "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int")})


@pytest.mark.parametrize("n_chars", [True, False])
def test_each_stage_takes_effect(spark, corpus, scratch, n_chars):
    rows, passage = corpus
    folder = folder_of(spark, scratch, rows, [(i, 1, int(i % 3 == 0)) for i in range(240)] + [(7, None, None)], n_chars)
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    toxic = {i for i in range(240) if i % 3 == 0}
    assert {r.doc_id for r in seen["toxicity"]} == {r[0] for r in rows} - toxic
    kept = {r.doc_id for r in seen["near_duplicates"]}
    assert 1 in kept and not kept & {400, 401, 402, 403} and len(kept & {500, 501, 502}) == 1 and {i for i in range(240)} - toxic <= kept
    assert sum(passage in (r.text or "") for r in seen["repeated_passages"]) == 1
    if n_chars:
        assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in seen["repeated_passages"])
    assert {r.doc_id for r in seen["mixing"]} == kept and len(seen["mixing"]) > len(seen["repeated_passages"])
    used: dict[int, int] = {}
    for r in seen["packing"]:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    assert {r.doc_id for r in seen["packing"]} == kept and max(used.values()) <= 2048


def test_empty_tables(spark, scratch):
    assert corpus_pipeline.run(spark, folder_of(spark, scratch, [], [], True)).count() == 0
