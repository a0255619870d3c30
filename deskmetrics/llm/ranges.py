"""Cutting a table into parts by ranges of an integer id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def edges(df: DataFrame, id_col: str, parts: int) -> list[int]:
    """At most ``parts - 1`` ids that cut the rows into parts of about equal size."""
    if parts < 2:
        return []
    ids = df.select(F.col(id_col).cast("double").alias("id"))
    return sorted({int(x) for x in ids.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts)})


def part_of(ids: Column, cuts: list[int]) -> Column:
    """The number of ``cuts`` at or below each id, by bisection (null: after all)."""
    steps = F.sequence(F.lit(1), F.lit(max(1, len(cuts).bit_length())))
    bounds = F.lit(cuts) if cuts else F.array().cast("array<long>")
    span = F.struct(F.lit(0).alias("low"), F.lit(len(cuts)).alias("high"))

    def halve(s: Column, _: Column) -> Column:
        middle = F.floor((s["low"] + s["high"]) / 2).cast("int")
        below = F.coalesce(F.get(bounds, middle) <= ids, F.lit(True))
        done = s["low"] >= s["high"]
        return F.struct(F.when(done | ~below, s["low"]).otherwise(middle + 1).alias("low"),
                        F.when(done | below, s["high"]).otherwise(middle).alias("high"))

    return F.aggregate(steps, span, halve)["low"]
