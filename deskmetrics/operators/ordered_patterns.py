"""Frequent ordered patterns in many sequences of events, however long single sequences are."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.session import checkpointed

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this package


def shortened(word: str, length: int) -> str:
    """A shortest word that contains, in order, the same patterns of up to ``length`` letters.

    A letter's rank from the left is the length of the shortest pattern that is complete only there; likewise from the right.  Where
    both together exceed ``length + 1``, no pattern that short depends on the letter.  Replacing a part of a longer word
    by its shortened form changes none of the whole word's patterns either.
    """
    ranks, following = [], dict.fromkeys(word, 1)
    for c in word:
        rank = following[c]
        ranks.append(rank)
        following = {a: min(r, rank + 1) if a != c else rank + 1 for a, r in following.items()}
    kept, following = [], dict.fromkeys(word, 1)
    for c, rank in zip(reversed(word), reversed(ranks)):
        other = following[c]
        if rank + other <= length + 1:
            kept.append(c)
            following = {a: min(r, other + 1) if a != c else other + 1 for a, r in following.items()}
    return "".join(reversed(kept))


def short_form(words: Column, length: int) -> Column:
    """:func:`shortened` for a column; words that are short anyway stay in the JVM."""
    @F.pandas_udf("string")
    def shorten(column: pd.Series) -> pd.Series:
        return column.map(lambda w: shortened(w, length))

    return F.when(F.char_length(words) > length, shorten(words)).otherwise(words)


def longest_pattern(sizes: DataFrame, least: int) -> int:
    """The greatest ``n`` that ``least`` sequences or more reach; ``sizes`` has a row with ``n`` for each sequence."""
    more = Window.orderBy(F.desc("n"))  # one row for each size that occurs
    reached = sizes.groupBy("n").count().withColumn("sequences", F.sum("count").over(more))
    return reached.where(F.col("sequences") >= least).agg(F.max("n")).first()[0] or 0


def frequent_patterns(words: DataFrame, letters: list[str], least: int, longest: int) -> DataFrame:
    """All patterns that at least ``least`` sequences contain, as ``pattern`` and ``sequences``.

    ``words`` has distinct ``word`` values and how many ``sequences`` read like each.  Patterns grow letter by letter: a row says where in a
    word the pattern is first complete, and the next letter is looked up from there.  Patterns that are too rare are given up at once.
    """
    at = words.select("word", "sequences", F.lit("").alias("pattern"), F.lit(0).alias("at"))
    found = at.select("pattern", "sequences").limit(0)
    for _ in range(longest):
        longer = at.withColumn("letter", F.explode(F.lit(letters))).select(
            "word", "sequences", F.concat("pattern", "letter").alias("pattern"), F.expr("locate(letter, word, at + 1)").alias("at"))
        longer = checkpointed(longer.where("at > 0"))
        often = checkpointed(longer.groupBy("pattern").agg(F.sum("sequences").alias("sequences")).where(F.col("sequences") >= least))
        if often.isEmpty():
            break
        found = found.unionByName(often)
        at = longer.join(often.select("pattern"), "pattern", "left_semi")
    return found
