"""How likely open tickets are to be completed soon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import DEFAULT_AS_OF, as_timestamp_ntz, micros_between, ntz_literal
from deskmetrics.operators import tickets as ops
from deskmetrics.plans.completion_reports import MICROS_PER_DAY
from deskmetrics.sources.tables import read_table


def open_ticket_outlook_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """For every ticket open at ``as_of``, the estimated ``chance`` that it is completed within the next ``days``.

    All that is known before ``as_of`` says how many of the tickets that were still open on each day of their life were completed on it.  A ticket's chance follows
    from the days ahead of it at its age.  The table of days has a row for each day that the oldest ticket has been open.
    """
    now = ntz_literal(as_timestamp_ntz(as_of))
    activity = read_table(spark, source, "service_desk_activity").where(F.col("modified_date") < now)
    tickets = ops.milestones_by_number(ops.ticket_activity_rollup(activity), read_table(spark, source, "service_desk")).where(
        "created_at is not null")
    age = F.floor(micros_between("created_at", F.coalesce("completed_at", now)) / F.lit(MICROS_PER_DAY))
    tickets = tickets.select("sd_number", "created_at", F.col("completed_at").isNotNull().alias("done"), F.greatest(age, F.lit(0)).alias("day"))
    counts = tickets.groupBy("day").agg(F.count("*").alias("n"), F.count_if("done").alias("d"))
    later, before = Window.orderBy(F.desc("day")), Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    calendar = counts.agg(F.max("day").alias("last")).select(F.explode(F.sequence(F.lit(0), F.col("last") + days)).alias("day"))
    risk = calendar.join(counts, "day", "left").fillna(0, ["n", "d"]).withColumn("left", F.sum("n").over(later))
    # At most all but half a ticket, so that the logarithm exists.
    share = F.coalesce(F.least(F.col("d"), F.col("left") - 0.5) / F.nullif("left", F.lit(0)), F.lit(0.0))
    curve = risk.withColumn("fall", F.log1p(-share)).select("day", F.coalesce(F.sum("fall").over(before), F.lit(0.0)).alias("fallen"))
    ahead = curve.select((F.col("day") - days).alias("day"), F.col("fallen").alias("fallen_then"))
    chances = curve.join(ahead, "day").select("day", (-F.expm1(F.col("fallen_then") - F.col("fallen"))).alias("chance"))
    return tickets.where("not done").join(chances, "day").select("sd_number", "created_at", "chance")
