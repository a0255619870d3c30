"""Time to completion, looked at more closely than by means of finished tickets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import (
    DEFAULT_AS_OF,
    MICROS_PER_MINUTE,
    as_timestamp_ntz,
    mean_minutes,
    micros_between,
    ntz_literal,
    week_ending,
)
from deskmetrics.plans.ticket_reports import SERVICE_ORDERS_SQL, service_orders_report, sourced_milestones_frame
from deskmetrics.sources.tables import TicketTables

MICROS_PER_DAY = 86_400_000_000


def survival_times(tickets: DataFrame, by: str, shares: dict[str, float]) -> DataFrame:
    """Kaplan-Meier quantiles of a duration per group.

    ``tickets`` has ``by``, whole ``micros`` and ``done``: false for tickets that were still open after that time.  Columns:
    ``by``, ``tickets``, ``open_tickets`` and one per entry of ``shares``: the shortest duration in minutes after which
    no more than that share of tickets is expected to be open, or null if it is never reached.

    Tickets are counted per distinct duration first.  Running sums are then taken within days of duration, and over one
    row for each day, so that no task holds a whole group however large it is.
    """
    steps = tickets.groupBy(by, "micros").agg(F.count("*").alias("n"), F.count_if("done").alias("d")).withColumn(
        "day", F.floor(F.col("micros") / F.lit(MICROS_PER_DAY)))
    longer = Window.partitionBy(by, "day").orderBy(F.desc("micros"))
    later_days = Window.partitionBy(by).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy(by, "day").agg(F.sum("n").alias("n")).select(by, "day", F.coalesce(F.sum("n").over(later_days), F.lit(0)).alias("later"))
    left = F.col("later") + F.sum("n").over(longer)
    # Logarithms turn the product over durations into a sum; nobody left is minus infinity.
    steps = steps.join(days, [by, "day"]).withColumn("left", left).withColumn(
        "fall", F.when(F.col("d") == F.col("left"), F.lit(-math.inf)).otherwise(F.log1p(-F.col("d") / F.col("left"))))
    before = Window.partitionBy(by).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    falls = steps.groupBy(by, "day").agg(F.sum("fall").alias("fall")).select(
        by, "day", F.coalesce(F.sum("fall").over(before), F.lit(0.0)).alias("fallen"))
    still_open = F.exp(F.col("fallen") + F.sum("fall").over(Window.partitionBy(by, "day").orderBy("micros")))
    reached = steps.join(falls, [by, "day"]).withColumn("still_open", still_open)
    minutes = F.when(F.col("d") > 0, F.col("micros") / F.lit(MICROS_PER_MINUTE))
    return reached.groupBy(by).agg(
        F.sum("n").alias("tickets"), (F.sum("n") - F.sum("d")).alias("open_tickets"),
        *(F.min(F.when(F.col("still_open") <= share + 1e-9, minutes)).alias(name) for name, share in shares.items()))


def completion_survival_by_source_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typical and long minutes to completion per source, with open tickets taken into account.

    A mean or median of completed tickets leaves out those that are still waiting, so a source looks faster the more it leaves
    undone.  Here an open ticket counts as one that takes longer than its present age.
    """
    now = ntz_literal(as_timestamp_ntz(as_of))
    done = F.coalesce(F.col("completed_at") <= now, F.lit(False))
    tickets = sourced_milestones_frame(TicketTables.read(spark, source)).where(F.col("created_at") <= now).select(
        "source", done.alias("done"), micros_between("created_at", F.when(done, F.col("completed_at")).otherwise(now)).alias("micros"))
    return survival_times(tickets, "source", {"p50_minutes": 0.5, "p75_minutes": 0.25, "p90_minutes": 0.1})


def completion_cube_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF, days: float = 30) -> DataFrame:
    """Recent tickets and their mean minutes to completion for each combination of source, department and week.

    ``level`` names the columns that a row is grouped by; the others are null.  All levels come from one pass.  Rows without a value in one
    of a level's columns are left out of that level, as in the single reports.
    """
    axes = ("source", "department", "week_end")
    orders = service_orders_report(spark, source, as_of, days).select(
        "source", "department", F.when(F.col("completion_minutes").isNotNull(), week_ending("completed_at")).alias("week_end"),
        micros_between("created_at", "completed_at").alias("micros"), F.lit(1).alias("ticket"))
    # A row that is no ticket makes sure of a total where there are none.
    nothing = spark.range(1).select(*(F.lit(None).cast(orders.schema[c].dataType).alias(c) for c in orders.columns))
    grouped = {c: F.grouping(c) == 0 for c in axes}
    level = F.concat_ws(",", *(F.when(grouped[c], F.lit(c.removesuffix("_end"))) for c in axes))
    cube = orders.unionByName(nothing).cube(*axes).agg(
        level.alias("level"), F.count("ticket").alias("tickets"), mean_minutes("micros").alias("mean_minutes"),
        *(grouped[c].alias(f"by_{c}") for c in axes))
    for c in axes:
        cube = cube.where(~F.col(f"by_{c}") | F.col(c).isNotNull())
    return cube.select(F.when(F.col("level") == "", F.lit("total")).otherwise(F.col("level")).alias("level"), *axes, "tickets", "mean_minutes")


# DuckDB SQL over the raw tables for the default parameters.

_NUMBERS_SQL = """
act AS (SELECT DISTINCT a.recid, s.sd_number, a.activity_type, a.modified_date, l.value AS source, d.recid AS dept
        FROM service_desk_activity a JOIN service_desk s ON a.service_desk_recid = s.recid
        LEFT JOIN lists l ON s.sd_source_lists_recid = l.recid
        LEFT JOIN contacts c ON s.requestor_contacts_recid = c.recid
        LEFT JOIN dept_hierarchy d ON c.dept_hierarchy_recid = d.recid),
numbers AS (
  SELECT sd_number,
         arg_min(modified_date, recid) FILTER (activity_type = 'typeCreated' AND modified_date IS NOT NULL) AS created_at,
         arg_min(modified_date, recid) FILTER (activity_type = 'typeCompleted' AND modified_date IS NOT NULL) AS completed_at,
         arg_min(source, recid) FILTER (source IS NOT NULL AND dept IS NOT NULL) AS source
  FROM act GROUP BY sd_number)"""

COMPLETION_SURVIVAL_BY_SOURCE_SQL = f"""
WITH {_NUMBERS_SQL},
tickets AS (
  SELECT source, coalesce(completed_at <= TIMESTAMP '2020-07-01', false) AS done,
         date_diff('microsecond', created_at, CASE WHEN completed_at <= TIMESTAMP '2020-07-01' THEN completed_at
                                                   ELSE TIMESTAMP '2020-07-01' END) / 60000000.0 AS minutes
  FROM numbers WHERE source IS NOT NULL AND created_at <= TIMESTAMP '2020-07-01'),
steps AS (SELECT source, minutes, count(*) AS n, count(*) FILTER (done) AS d FROM tickets GROUP BY ALL),
risk AS (SELECT *, sum(n) OVER (PARTITION BY source ORDER BY minutes DESC) AS at_risk FROM steps),
curve AS (SELECT *, exp(sum(CASE WHEN d = at_risk THEN -1000.0 ELSE ln(1 - d / at_risk) END)
                        OVER (PARTITION BY source ORDER BY minutes)) AS still_open FROM risk)
SELECT source, CAST(sum(n) AS BIGINT) AS tickets, CAST(sum(n - d) AS BIGINT) AS open_tickets,
       min(minutes) FILTER (d > 0 AND still_open <= 0.5 + 1e-9) AS p50_minutes,
       min(minutes) FILTER (d > 0 AND still_open <= 0.25 + 1e-9) AS p75_minutes,
       min(minutes) FILTER (d > 0 AND still_open <= 0.1 + 1e-9) AS p90_minutes
FROM curve GROUP BY source"""

COMPLETION_CUBE_SQL = f"""
WITH orders AS ({SERVICE_ORDERS_SQL}),
input AS (SELECT source, department, date_diff('microsecond', created_at, completed_at) AS us, CASE WHEN completion_minutes IS NOT NULL THEN
            CAST(date_trunc('week', completed_at) AS DATE) + 6 END AS week_end FROM orders),
cube AS (SELECT source, department, week_end, grouping(source) AS s, grouping(department) AS d, grouping(week_end) AS w,
                count(*) AS tickets, CAST(sum(us) AS DOUBLE) / nullif(count(us), 0) / 60000000.0 AS mean_minutes
         FROM input GROUP BY GROUPING SETS ((), (source), (department), (week_end), (source, department), (source, week_end),
                                            (department, week_end), (source, department, week_end)))
SELECT coalesce(nullif(concat_ws(',', CASE s WHEN 0 THEN 'source' END, CASE d WHEN 0 THEN 'department' END, CASE w WHEN 0 THEN 'week' END), ''),
                'total') AS level, source, department, week_end, tickets, mean_minutes
FROM cube WHERE (s = 1 OR source IS NOT NULL) AND (d = 1 OR department IS NOT NULL) AND (w = 1 OR week_end IS NOT NULL)"""
