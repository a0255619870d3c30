"""Revenue categories that changed their name between two years.

The year-over-year report compares categories found in both years, so a renamed one disappears from it.  Here each month's new names
are matched with names of the year before that are gone, by how much of the spelling they share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import percent_of_prior
from deskmetrics.operators import billing as ops


def likeness(a: str, b: str) -> F.Column:
    """1 minus the share of characters to insert, delete or replace to turn one text into the other."""
    return 1 - F.levenshtein(a, b) / F.greatest(F.char_length(a), F.char_length(b))


def one_to_one(pairs: str, left: str, right: str) -> F.Column:
    """From an array of structs, best first, those whose ``left`` and ``right`` no earlier one has taken."""
    def take(kept: F.Column, pair: F.Column) -> F.Column:
        clash = F.exists(kept, lambda k: (k[left] == pair[left]) | (k[right] == pair[right]))
        return F.when(clash, kept).otherwise(F.array_append(kept, pair))

    return F.aggregate(pairs, F.filter(pairs, lambda _: F.lit(False)), take)


def renamed_categories(bill_details: DataFrame, least_likeness: float = 0.5) -> DataFrame:
    """Old and new names of categories that were probably renamed, per month, with the costs of both years.

    Names are compared in lower case, without spaces at their ends.  A month needs counted lines in both years.  Pairs that share at least
    ``least_likeness`` of their spelling are taken one by one, the most alike first, then in the order of their names; no name is used twice.

    Lines are summed per month and name first.  What is joined and gathered after that has a row for each name of a month, and
    each pair of names is compared once however many months it occurs in.
    """
    lines = ops.counted_lines(bill_details).withColumn("category", F.trim(F.lower("category")))
    costs = ops.with_prior_year(ops.cost_by_period_category(lines))
    months = costs.groupBy(*ops.PERIOD).agg(F.max("ly_exact").alias("ly"), F.max("ty_exact").alias("ty")).where(
        "ly is not null and ty is not null").select(*ops.PERIOD)
    costs = costs.join(months, list(ops.PERIOD), "left_semi")
    old = costs.where("ty_exact is null").select(*ops.PERIOD, F.col("category").alias("prior_category"), F.col("ly_exact").alias("ly"))
    new = costs.where("ly_exact is null").select(*ops.PERIOD, "category", F.col("ty_exact").alias("ty"))
    both = old.join(new, list(ops.PERIOD))
    alike = both.select("prior_category", "category").distinct().withColumn("likeness", likeness("prior_category", "category")).where(
        F.col("likeness") >= least_likeness)
    pairs = both.join(alike, ["prior_category", "category"]).groupBy(*ops.PERIOD).agg(F.array_sort(F.collect_list(
        F.struct((-F.col("likeness")).alias("unlike"), "prior_category", "category", "ly", "ty"))).alias("pairs"))
    return pairs.select(*ops.PERIOD, F.explode(one_to_one("pairs", "prior_category", "category")).alias("p")).select(
        *ops.PERIOD, "p.prior_category", "p.category", (-F.col("p.unlike")).alias("likeness"),
        F.col("p.ly").cast("double").alias("ly_cost"), F.col("p.ty").cast("double").alias("ty_cost"),
        percent_of_prior("p.ty", "p.ly").alias("percent_of_prior"))
