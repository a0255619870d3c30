"""How the sources of a corpus differ in the words they use, per language.

Two passes read the texts.  The first finds each language's vocabulary: the terms in enough of its documents.  Sorted, they
get ordinals, and shards of them become minimal acyclic transducers.  The second pass streams the texts' terms through
these to count them per source.  From there on only ordinals travel; they also settle ties, in the order of the terms.

All arithmetic is in whole numbers, so results don't depend on the order in which anything is added.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.arrow_text import coded_terms, slices, text_bytes, word_hashes
from deskmetrics.llm.storage import use_shared_checkpoints
from deskmetrics.llm.transducer import Transducer

#: Terms of one transducer, and counts (sources x terms) that one task compares.
SHARD, CELLS = 100_000, 1 << 20
#: Lists of terms that one step of a task counts.
ROWS = 1024

COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("ordinal", pa.int64()), ("n", pa.int64())])
MACHINE = "lang string, shard long, start long, edges binary, targets binary, skipped binary, final binary, ordinals binary"


def _hashes(terms: pa.Array) -> np.ndarray:
    data, edges = text_bytes(terms)
    return word_hashes(data, edges[:-1], edges[1:]).view(np.int64)


def document_frequencies(docs: DataFrame) -> DataFrame:
    """In how many documents of each ``lang`` each term occurs: ``lang``, ``term``, its ``hash``, ``n_docs``."""
    def task(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                text, code, terms = coded_terms(part.column("text"))
                langs = part.column("lang").dictionary_encode()
                width = max(1, len(terms))
                seen, code = np.divmod(np.unique(text * width + code), width)
                lang = langs.indices.to_numpy()[seen].astype(np.int64)
                pairs, n = np.unique(lang * width + code, return_counts=True)
                lang, code = np.divmod(pairs, width)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang)), terms.take(pa.array(code)).cast(pa.string()),
                     pa.array(_hashes(terms)[code]), pa.array(n)], ["lang", "term", "hash", "n_docs"])

    return docs.select("lang", "text").mapInArrow(task, "lang string, term string, hash long, n_docs long").groupBy(
        "lang", "term", "hash").agg(F.sum("n_docs").alias("n_docs"))


def vocabulary(docs: DataFrame, least_docs: int) -> DataFrame:
    """The terms in at least ``least_docs`` documents of their ``lang``, with an ``ordinal`` that ascends with (lang, term)."""
    kept = document_frequencies(docs).where(F.col("n_docs") >= least_docs)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (kept.repartitionByRange(parts, "lang", "term").sortWithinPartitions("lang", "term")
            .select("lang", "term", "hash", F.monotonically_increasing_id().alias("ordinal")).checkpoint())


def _build(table: pa.Table) -> pa.Table:
    table = table.sort_by("ordinal")
    machine = Transducer.of(x.encode() for x in table.column("term").to_pylist())
    row = {"lang": table.column("lang")[0].as_py(), "shard": table.column("shard")[0].as_py(),
           "ordinals": table.column("ordinal").to_numpy().tobytes(), **machine.pack()}
    return pa.Table.from_pylist([row]).select([x.split()[0] for x in MACHINE.split(", ")])


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each source uses each term of the vocabulary: ``lang``, ``source``, ``ordinal``, ``n`` (never 0)."""
    shards = -(-max(1, terms.count()) // SHARD)
    salts = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)

    def stream(batches):
        # A slice's terms go to the transducers of their shards; slices are dealt out, so that no shard gathers in one task.
        number = TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, "text"):
                number += 1
                text, code, found = coded_terms(part.column("text"))
                width = max(1, len(found))
                langs, sources = (part.column(c).dictionary_encode() for c in ("lang", "source"))
                group = (langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()) * shards
                shard = _hashes(found) % shards
                pairs, n = np.unique((group[text] + shard[code]) * width + code, return_counts=True)
                group, code = np.divmod(pairs, width)
                first = np.flatnonzero(np.diff(group, prepend=-1))
                cuts = pa.array(np.append(first, len(group)).astype(np.int32))
                group, shard = np.divmod(group[first], shards)
                lang, source = np.divmod(group, max(1, len(sources.dictionary)))
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), pa.array(shard),
                     pa.array(np.full(len(first), number % salts, np.int32)),
                     pa.ListArray.from_arrays(cuts, found.take(pa.array(code)).cast(pa.string())), pa.ListArray.from_arrays(cuts, pa.array(n))],
                    ["lang", "source", "shard", "salt", "terms", "counts"])

    def count(texts: pa.Table, machines: pa.Table) -> pa.Table:
        out = []
        if texts.num_rows and machines.num_rows:
            row = machines.to_pylist()[0]
            machine, ordinals = Transducer.unpack(row), np.frombuffer(row["ordinals"], np.int64)
            for batch in texts.select(["source", "terms", "counts"]).combine_chunks().to_batches(max_chunksize=ROWS):
                lists, sources = batch.column("terms"), batch.column("source").dictionary_encode()
                source = np.repeat(sources.indices.to_numpy().astype(np.int64), np.diff(lists.offsets.to_numpy()))
                place, n = machine.places(lists.flatten()), batch.column("counts").flatten().to_numpy()
                known = place >= 0
                pairs, which = np.unique(source[known] * len(ordinals) + place[known], return_inverse=True)
                source, place = np.divmod(pairs, max(1, len(ordinals)))
                n = np.bincount(which, n[known], len(pairs)).astype(np.int64)
                out.append(pa.table({"lang": pa.array([row["lang"]] * len(pairs), pa.string()), "source": sources.dictionary.take(pa.array(source)),
                                     "ordinal": pa.array(ordinals[place]), "n": pa.array(n)}))
        return pa.concat_tables(out) if out else COUNTS.empty_table()

    machines = terms.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("long")).groupBy("lang", "shard").applyInArrow(
        _build, MACHINE).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    streamed = docs.select("lang", "source", "text").mapInArrow(
        stream, "lang string, source string, shard long, salt int, terms array<string>, counts array<long>")
    keys = ["lang", "shard", "salt"]
    return streamed.groupBy(*keys).cogroup(machines.groupBy(*keys)).applyInArrow(
        count, "lang string, source string, ordinal long, n long").groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def parts_per_billion(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * n / total)`` without a product beyond 64 bits (``total`` below 9e15)."""
    out, rest = np.divmod(n, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)**2 / (p + q))``."""
    return (p - q) ** 2 // (p + q)


def _compare(top: int):
    """For a block of terms: the gaps between each two sources, and the terms that each source uses most above its language."""
    def task(counts: pa.Table, groups: pa.Table) -> pa.Table:
        groups = groups.sort_by("source")
        sources, totals = groups.column("source").combine_chunks(), groups.column("total").to_numpy()
        ordinals, place = np.unique(counts.column("ordinal").to_numpy(), return_inverse=True)
        n = np.zeros((len(sources), len(ordinals)), np.int64)
        position = {x: i for i, x in enumerate(sources.to_pylist())}
        n[[position[x] for x in counts.column("source").to_pylist()], place] = counts.column("n").to_numpy()
        smoothing = 2 * groups.column("n_terms")[0].as_py()
        p = parts_per_billion(n + 2, np.maximum(1, totals + smoothing)[:, None])
        whole = parts_per_billion(n.sum(axis=0) + 2, np.full(len(ordinals), max(1, totals.sum() + smoothing)))
        of, other, ordinal, value = [], [], [], []
        for i in range(len(sources)):
            others = np.delete(np.arange(len(sources)), i)
            of.append(np.full(len(others), i))
            other.append(others)
            ordinal.append(np.full(len(others), -1))
            value.append(gap(p[i], p).sum(axis=1)[others])
            used = np.flatnonzero((n[i] > 0) & (p[i] > whole))
            gaps = gap(p[i, used], whole[used])
            best = np.lexsort((ordinals[used], -gaps))[:top]
            of.append(np.full(len(best), i))
            other.append(np.full(len(best), -1))
            ordinal.append(ordinals[used][best])
            value.append(gaps[best])
        of, other, ordinal, value = (np.concatenate(x).astype(np.int64) for x in (of, other, ordinal, value))
        return pa.table({"lang": pa.array([groups.column("lang")[0].as_py()] * len(of), pa.string()), "source": sources.take(pa.array(of)),
                         "other": sources.take(pa.array(other, mask=other < 0)), "ordinal": pa.array(ordinal), "value": pa.array(value)})

    return task


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, lang_col: str = "lang", source_col: str = "source",
                      text_col: str = "text") -> DataFrame:
    """How far each source's use of words is from every other source's of its language, and which terms mark it.

    Terms are runs of letters and characters beyond ASCII, with only A-Z lower-cased.  A language keeps the terms in at
    least ``least_docs`` of its documents.  A source's share of a term is its count plus 2, over all its counts plus 2 for each
    kept term, in parts per billion plus 1.  Two shares ``p`` and ``q`` are ``floor((p - q)**2 / (p + q))`` apart.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank`` (from 1, by descending value, then item).  Part ``pair``
    has a row for every other source of the language, whose ``value`` adds up over all kept terms (0 without any).  Part ``term``
    has the ``top`` terms that the source uses more than its language does, with their distance from it.

    Null texts, languages and sources count as empty strings, repeated rows each count, and an empty table gives
    no rows.  A language with one source has no pairs.
    """
    use_shared_checkpoints(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(of).cast("string"), F.lit("")).alias(name) for of, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    terms = vocabulary(docs, least_docs)
    counts = term_counts(docs, terms).checkpoint()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(
        0, ["total", "n_terms"]).checkpoint()
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1

    counts = counts.withColumn("block", F.floor(F.col("ordinal") / F.lit(max(1, CELLS // most))))
    blocks = counts.select("lang", "block").distinct()
    spread = groups.join(blocks, "lang", "left").withColumn("block", F.coalesce("block", F.lit(-1)))
    found = counts.groupBy("lang", "block").cogroup(spread.groupBy("lang", "block")).applyInArrow(
        _compare(top), "lang string, source string, other string, ordinal long, value long")

    pairs = found.where("ordinal < 0").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(by_value))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    marks = found.where("ordinal >= 0").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top).join(
        terms.select("ordinal", F.col("term").alias("item")), "ordinal")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(marks.withColumn("part", F.lit("term")).select(columns))
