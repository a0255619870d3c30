"""The sequences of activities that many tickets go through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators import ordered_patterns as patterns
from deskmetrics.operators import tickets as ops
from deskmetrics.session import checkpointed
from deskmetrics.sources.tables import read_table


def common_ticket_paths_report(spark: SparkSession, source, min_percent: int = 5) -> DataFrame:
    """Activity types that at least ``min_percent`` percent of all ticket numbers go through in this order, with anything in between.

    A number's events are those of all its tickets, by time, then id; a number counts once however often it repeats a path.

    Types become letters and each number's events a word, put together from words for single days.  A standing ticket may have a large share of all events,
    so words are cut down to what decides about paths short enough to be common.  Most tickets then read alike, and
    only distinct words are searched.
    """
    activity = read_table(spark, source, "service_desk_activity").where("activity_type is not null and modified_date is not null").select(
        "recid", "service_desk_recid", "activity_type", "modified_date")
    events = ops.with_tickets(activity, ops.ticket_numbers(read_table(spark, source, "service_desk")))
    per_type = checkpointed(events.groupBy("sd_number", "activity_type").agg(F.count("*").alias("n")))
    total = per_type.select("sd_number").distinct().count()
    least = max(1, -(-total * min_percent // 100))
    # Each type here is in a path of one step in the result.
    types = [r.activity_type for r in per_type.groupBy("activity_type").count().where(F.col("count") >= least).orderBy("activity_type").collect()]
    letters = [chr(0x100 + i) for i in range(len(types))]
    common = per_type.where(F.col("activity_type").isin(types))
    longest = patterns.longest_pattern(common.groupBy("sd_number").agg(F.sum("n").alias("n")), least)

    def names(codes):
        return F.transform(F.split(codes, ""), lambda c: F.get(F.lit(types).cast("array<string>"), F.ascii(c) - 0x100))

    def word(rows):
        return F.array_join(F.transform(F.array_sort(F.collect_list(rows)), lambda r: r["word"]), "")

    letter = F.get(F.lit(letters).cast("array<string>"), F.array_position(F.lit(types).cast("array<string>"), F.col("activity_type")).cast("int") - 1)
    days = events.where(F.col("activity_type").isin(types)).groupBy("sd_number", F.to_date("modified_date").alias("day")).agg(
        word(F.struct("modified_date", "recid", letter.alias("word"))).alias("word"))
    words = days.withColumn("word", patterns.short_form(F.col("word"), longest)).groupBy("sd_number").agg(word(F.struct("day", "word")).alias("word"))
    words = checkpointed(words.withColumn("word", patterns.short_form(F.col("word"), longest)).groupBy("word").agg(F.count("*").alias("sequences")))
    found = patterns.frequent_patterns(words, letters, least, longest)
    return found.select(F.array_join(names("pattern"), " > ").alias("path"), F.char_length("pattern").alias("steps"), F.col("sequences").alias("tickets"),
                        (F.col("sequences") / F.lit(max(1, total))).alias("share"))
