"""Personal data in texts, and the words that would give it away even when it is blacked out.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form.  Each one is an entity to protect.
A word that keeps turning up beside an entity, and seldom without it, reveals it: whoever reads the word can tell what stood
there.  The corpus says how strongly.  An entity in ``e`` of ``N`` documents carries ``log(N / e)`` of information.  If
``t`` documents hold a word and ``b`` of them have it beside the entity, the word discloses ``log(N * b / (e * t))`` of that.

Words that disclose a large share are removed from the documents that hold the entity, and those that disclose less are
reduced to their first letter.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskmetrics.llm.arrow_text import slices
from deskmetrics.llm.divergence import document_frequencies
from deskmetrics.llm.storage import use_shared_checkpoints

#: Kinds of spans, in the order in which those that start together are listed.
KINDS = ("email", "ip", "card", "phone", "removed", "initial")
#: Characters beside an entity in which words count as near it.
REACH = 60
#: Rows up to which a table is sent to every task rather than shuffled.
SENT_ROWS = 100_000

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}")  # shorter runs can't be cards
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
NO_DIGIT = re.compile(r"[^0-9]+")


def emails(text: str) -> list[tuple[int, int]]:
    """Start and end of every address.  Walking back from each @ stays fast where long runs of letters hold none."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            out.append((start, done))
        at = text.find("@", max(at + 1, done))
    return out


def luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number is right."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[-1::-2]))) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, value)`` of all personal data in a text, in order; kinds are places in ``KINDS``."""
    out = [(a, 0, b, text[a:b].lower()) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(x.lstrip("0")) < 4 and int(x) <= 255 for x in m[0].split(".")):
            out.append((m.start(), 1, m.end(), m[0]))
    for kind, pattern, low, high in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = NO_DIGIT.sub("", m[0])
            if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                out.append((m.start(), kind, m.end(), digits))
    return sorted(out)


def listed(spans: list[tuple]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, *_ in sorted(spans))


def near_terms(text: str, start: int, end: int) -> set[str]:
    """The whole words, lower-cased, within ``REACH`` characters of a span."""
    out = set()
    for a, b in ((max(0, start - REACH), start), (end, min(len(text), end + REACH))):
        for m in TERM.finditer(text, a, b):
            if (m.start() > a or a in (0, end)) and (m.end() < b or b in (start, len(text))):
                out.add(m[0].translate(LOWER))
    return out


FOUND = "id {}, text_hash long, n_email long, n_ip long, n_card long, n_phone long, base string, near array<struct<entity:long,term:string,context:long>>"


def _scan(batches, schema: pa.Schema):
    """Each text's personal data, and once for each entity and word near it a hash of the words around; ``''`` stands for the entity alone."""
    for batch in batches:
        for part in slices(batch, "text"):
            rows = []
            for text in part.column("text").to_pylist():
                spans = personal_spans(text)
                near: dict[tuple[int, str], int] = {}
                for start, kind, end, value in spans:
                    name = f"{kind}:{value}".encode()
                    entity = zlib.crc32(name) << 31 | zlib.adler32(name) >> 1
                    terms = near_terms(text, start, end)
                    context = zlib.crc32(" ".join(sorted(terms)).encode())
                    for term in ("", *terms):
                        near.setdefault((entity, term), context)
                n = [sum(s[1] == kind for s in spans) for kind in range(4)]
                rows.append((*n, listed(spans), [{"entity": e, "term": t, "context": c} for (e, t), c in near.items()]))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[2:])]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text_hash"), *columns], schema=schema)


def disclosures(found: DataFrame, docs: DataFrame, least_contexts: int) -> DataFrame:
    """The ``share`` of its information that each entity loses to each word that stands near it in ``least_contexts`` different contexts."""
    near = found.select(F.explode("near").alias("n")).groupBy("n.entity", "n.term").agg(
        F.count("*").alias("both"), F.countDistinct("n.context").alias("contexts")).where(F.col("contexts") >= least_contexts).checkpoint()
    pairs = near.where("term <> ''")
    terms = pairs.select("term").distinct()
    counts = document_frequencies(docs.select("text", F.lit("").alias("lang")))
    counts = counts.join(F.broadcast(terms) if near.count() <= SENT_ROWS else terms, "term", "left_semi").select("term", "n_docs")
    n = F.lit(float(max(1, docs.count())))
    carried = F.log(n / F.col("alone"))
    return pairs.join(near.where("term = ''").select("entity", F.col("both").alias("alone")), "entity").join(counts, "term").select(
        "entity", "term", F.when(carried > 0, (carried - F.log(F.col("n_docs") / F.col("both"))) / carried).alias("share"))


def _hide(batches, schema: pa.Schema):
    """Where each text holds the words to hide, outside its personal data."""
    for batch in batches:
        rows = []
        for text, words in zip(batch.column("text").to_pylist(), batch.column("words").to_pylist()):
            kinds = {w["term"]: w["kind"] for w in words}
            base = personal_spans(text)
            spans = [(m.start(), kinds[w], m.end()) for m in TERM.finditer(text) if (w := m[0].translate(LOWER)) in kinds]
            rows.append(listed(base + [s for s in spans if not any(a < s[2] and s[0] < b for a, _, b, _ in base)]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), pa.array(rows, pa.string())], schema=schema)


def personal_data(docs: DataFrame, initial_from: float = 0.7, remove_from: float = 0.9, least_contexts: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The personal data in every whole text, with the words to hide because they reveal it.

    Columns: ``id_col``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base`` (the personal data's spans) and ``spans`` (all spans).
    Spans read ``kind:start:end``, in code points, by start, then kind, joined by commas; see ``KINDS``.  Words that disclose a share of
    ``remove_from`` or more of an entity in the document are ``removed``, others from ``initial_from`` keep their ``initial``.  A word
    counts only if it stands near the entity in at least ``least_contexts`` different surroundings, so copies of a text prove nothing.

    Null texts count as empty; they and texts without personal data have no spans.  Repeated rows stay and count each.  An
    empty table gives no rows.
    """
    return _spans(docs, initial_from, remove_from, least_contexts, id_col, text_col).select(
        F.col("id").alias(id_col), "n_email", "n_ip", "n_card", "n_phone", "base", "spans")


def _spans(docs: DataFrame, initial_from: float, remove_from: float, least_contexts: int, id_col: str, text_col: str) -> DataFrame:
    use_shared_checkpoints(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    schema = StructType.fromDDL(FOUND.format(docs.schema[id_col].dataType.simpleString()))
    found = texts.mapInArrow(partial(_scan, schema=to_arrow_schema(schema)), schema).checkpoint()
    revealing = disclosures(found, texts, least_contexts).where(F.col("share") >= initial_from).withColumn(
        "kind", F.when(F.col("share") >= remove_from, F.lit(KINDS.index("removed"))).otherwise(F.lit(KINDS.index("initial"))))
    held = found.select("id", "text_hash", F.explode("near").alias("n")).where("n.term = ''").select("id", "text_hash", "n.entity")
    words = held.join(revealing, "entity").groupBy("id", "text_hash", "term").agg(F.min("kind").alias("kind")).groupBy(
        "id", "text_hash").agg(F.collect_list(F.struct("term", "kind")).alias("words")).checkpoint()
    few = words.count() <= SENT_ROWS

    def same(a: DataFrame, b: DataFrame):
        return a["id"].eqNullSafe(b["id"]) & (a["text_hash"] == b["text_hash"])

    # Rows that are equal in id and text have the same spans; one of them is enough.
    once = texts.join(F.broadcast(words) if few else words, same(texts, words)).select(texts["id"], "text", texts["text_hash"], "words")
    out = StructType.fromDDL(f"id {docs.schema[id_col].dataType.simpleString()}, text_hash long, spans string")
    hidden = once.mapInArrow(partial(_hide, schema=to_arrow_schema(out)), out).distinct()
    return found.join(F.broadcast(hidden) if few else hidden, same(found, hidden), "left").select(
        found["id"], found["text_hash"], "n_email", "n_ip", "n_card", "n_phone", "base", F.coalesce("spans", "base").alias("spans"))


def blacked_out(text: str | None, spans: str | None) -> str | None:
    """The text with each span replaced by its kind, its initial or nothing."""
    if not spans:
        return text
    out, done = [], 0
    for span in spans.split(","):
        kind, start, end = span.split(":")
        start, end = max(done, int(start)), int(end)
        if start >= end:
            continue  # within the one before
        out += [text[done:start], {"removed": "", "initial": text[start] + "."}.get(kind, f"[{kind}]")]
        done = end
    return "".join(out) + text[done:]


def sanitised(docs: DataFrame, initial_from: float = 0.7, remove_from: float = 0.9, least_contexts: int = 3, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and what reveals it taken out of the texts; see ``personal_data``.  Other texts and columns stay as they are."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([blacked_out(t, s) for t, s in zip(texts, spans)], dtype=object)

    found = _spans(docs, initial_from, remove_from, least_contexts, id_col, text_col).where("spans <> ''").select(
        F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")).distinct()
    d, f = docs.alias("d"), found.alias("f")
    joined = d.join(f, F.col(f"d.{id_col}").eqNullSafe(F.col("f._id")) & (F.xxhash64(f"d.{text_col}") == F.col("f._hash")), "left")
    return joined.select(*(F.when(F.col("f._spans").isNull(), F.col(f"d.`{c}`")).otherwise(clean(f"d.`{c}`", "f._spans")).alias(c)
                           if c == text_col else F.col(f"d.`{c}`") for c in docs.columns))
