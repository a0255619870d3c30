"""Mixing a corpus's sources to flatter weights, with a bound on repetition.

A source with a share ``p`` of all tokens gets a weight in proportion to
``p ** exponent``.  At exponent 1 the mixture is the corpus as it is; towards 0 all
sources weigh the same, and small ones repeat more and more.  The exponent is
found by bisection, many steps in one pass over the shares.  Then each source's documents are dealt to blocks, and each
pass over a source takes its blocks in another order until the source's budget is
spent.  Everything is DataFrame and SQL work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.storage import use_shared_checkpoints

#: Tokens in a block of the largest source, at most about.
BLOCK = 1_000_000
#: Rows of the plan (about 50 bytes each) up to which it is sent to every task rather than shuffled.
SENT_ROWS = 100_000
#: Passes over the shares to find the exponent, and bisection steps that each looks ahead.
PASSES, STEPS = 4, 7
#: About a token each: up to seven letters of an alphabet, up to three digits, or any other visible character.
TOKEN = r"[A-Za-z\u00AA-\u06FF]{1,7}|[0-9]{1,3}|[^\x20\x09-\x0D]"


def token_estimate(text: Column) -> Column:
    """About how many tokens a text has, without a tokenizer; scripts without spaces count by the character."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("long")


def find_exponent(shares: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> float:
    """The exponent, from 0 to 1, at which the mixture's entropy falls to ``entropy`` (in nats); without one, the
    smallest at which no source is seen more than ``max_repeats`` times as often as the least seen.

    ``shares`` has one row for each source with its positive ``share`` of all tokens.
    """
    low, width = 0.0, 1.0
    for _ in range(PASSES):
        exponent = F.lit(low) + F.col("step") * F.lit(width / 2**STEPS)
        weight = F.pow("share", exponent)
        found = shares.select("share", F.explode(F.sequence(F.lit(0), F.lit(2**STEPS))).alias("step")).groupBy("step").agg(
            F.sum(weight).alias("total"), F.sum(weight * F.log("share") * exponent).alias("log_sum"),
            F.max(weight / F.col("share")).alias("most"), F.min(weight / F.col("share")).alias("least")).collect()
        # A flatter mixture has the higher entropy and repeats more.
        fit = [r.step for r in found if (math.log(r.total) - r.log_sum / r.total <= entropy if entropy is not None else r.most <= max_repeats * r.least)]
        step = min(fit, default=2**STEPS)
        if step == 0:
            return low
        low, width = low + width * (step - 1) / 2**STEPS, width / 2**STEPS
    return low + width


def mix(docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None, seed: int = 17,
        tokens: Column | None = None, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs``, each row as often as the mixture sees it, with ``mix_pass`` and ``mix_position``.

    The mixture is the smallest that holds every source in full: the source that is seen least is seen
    once, others up to ``max_repeats`` times (or as ``entropy`` asks, see ``find_exponent``).  ``mix_pass`` counts
    a source's passes from 0.  In ascending order of ``mix_position``, from 0 to 1, every stretch of the mixture
    holds the sources by their weights.  ``tokens`` counts a row's tokens, by default about (see ``token_estimate``).  Null sources are a source
    of their own, and sources without tokens are seen once.  Rows with equal ids are taken or left together.
    Columns of the input named ``mix_pass`` or ``mix_position`` are replaced.
    """
    use_shared_checkpoints(docs.sparkSession)
    docs = docs.drop("mix_pass", "mix_position")
    tokens = token_estimate(F.col(text_col)) if tokens is None else tokens
    # A document's place within its source is the same for every pass, its block's place isn't.
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)
    rows = docs.select(F.col(source_col).alias("source"), place.alias("place"), tokens.alias("n")).checkpoint()
    totals = rows.groupBy("source").agg(F.sum("n").alias("all")).checkpoint()
    total = totals.agg(F.sum("all")).first()[0] or 0
    shares = totals.where("all > 0").withColumn("share", F.col("all") / F.lit(total))
    exponent = find_exponent(shares, max_repeats, entropy) if total else 1.0
    least = shares.agg(F.min(F.pow("share", F.lit(exponent - 1)))).first()[0] or 1.0
    sources = totals.withColumn("seen", F.coalesce(
        F.when(F.col("all") > 0, F.round(F.pow(F.col("all") / F.lit(max(total, 1)), F.lit(exponent - 1)) / F.lit(least), 6)),
        F.lit(1.0)))

    n_blocks = -(-max(total, 1) // BLOCK)
    block = F.pmod("place", F.lit(n_blocks))
    in_pass = Window.partitionBy("source", "mix_pass").orderBy(
        F.xxhash64(F.lit(seed), "mix_pass", "block"), "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("source", block.alias("block")).agg(F.sum("n").alias("n"))
    s, b = sources.alias("s"), blocks.alias("b")
    passes = F.ceil("s.seen").cast("int")
    plan = (b.join(s, F.col("b.source").eqNullSafe(F.col("s.source")))
            .select("b.source", "b.block", "b.n", "s.all", "s.seen", F.explode(F.sequence(F.lit(0), passes - 1)).alias("mix_pass"))
            .withColumn("before", F.coalesce(F.sum("n").over(in_pass), F.lit(0)))
            .withColumn("left", F.col("all") * F.least(F.lit(1.0), F.col("seen") - F.col("mix_pass")) - F.col("before"))
            .where((F.col("mix_pass") == 0) | (F.col("left") > 0)).checkpoint())
    # The block in which a budget ends is taken up to a document.
    whole = (F.col("mix_pass") == 0) | (F.col("left") >= F.col("n"))
    ending, r = plan.where(~whole).alias("e"), rows.withColumn("block", block).alias("r")
    so_far = Window.partitionBy("e.source", "e.mix_pass", "e.block").orderBy("r.place")
    last = (ending.join(r, F.col("e.source").eqNullSafe(F.col("r.source")) & (F.col("e.block") == F.col("r.block")))
            .select("e.*", "r.place", F.sum("r.n").over(so_far).alias("taken")).where(F.col("taken") <= F.col("left"))
            .groupBy("source", "block", "n", "all", "seen", "mix_pass", "before", "left").agg(F.max("place").alias("up_to")))
    plan = plan.where(whole).withColumn("up_to", F.lit(2**63 - 1)).unionByName(last).select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), F.col("n").alias("_n"), F.col("all").alias("_all"),
        F.col("seen").alias("_seen"), F.col("mix_pass").alias("_pass"), F.col("before").alias("_before"), "up_to").checkpoint()
    plan = F.broadcast(plan) if plan.count() <= SENT_ROWS else plan

    names = docs.columns
    dealt = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(source_col).alias("source"),
                        place.alias("place")).withColumn("block", block)
    inside = F.col("place") / F.lit(float(2**63))
    position = (F.col("_pass") + F.coalesce((F.col("_before") + inside * F.col("_n")) / F.nullif("_all", F.lit(0)), inside)) / F.col("_seen")
    return dealt.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
                      & (F.col("place") <= F.col("up_to"))).select(
        "row.*", F.col("_pass").alias("mix_pass"), F.least(F.lit(1.0), position).alias("mix_position"))
