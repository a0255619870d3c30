"""The ticket resolution reports.

Each public ``*_report`` function takes ``(spark, source, **params)``: a
session and a ticket source (a Parquet folder or a
:class:`~deskmetrics.sources.tables.JdbcSource`), and returns a lazy
DataFrame.  The ``*_frame`` functions take already-read
:class:`~deskmetrics.sources.tables.TicketTables` so that one read can
feed several reports.

Parameters shared by the recent-ticket reports:

* ``as_of`` - the report instant (default 2020-07-01 00:00:00, the end of
  the extract) and ``days`` - the look-back, possibly fractional.  A ticket
  number is in the cohort when one of its tickets has a ``typeCreated``
  event at or after ``as_of - days``; all of its activity then counts,
  older events included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import (
    DEFAULT_AS_OF,
    MICROS_PER_MINUTE,
    as_timestamp_ntz,
    lookback_cutoff,
    mean_minutes,
    micros_between,
    minutes_between,
    ntz_literal,
    week_ending,
)
from deskmetrics.operators import tickets as ops
from deskmetrics.session import checkpointed, tasks_for
from deskmetrics.sources.tables import TicketTables, read_table

# ---------------------------------------------------------------- frames


def service_orders_frame(t: TicketTables, as_of=DEFAULT_AS_OF, days: float = 30,
                         row_limit: int | None = None) -> DataFrame:
    """One row per recent ticket number: milestones, attributes, minutes.

    The cohort is resolved to ticket ids first (a pushed-down scan of recent
    creations, stored once), so only the cohort's activity is rolled up and only cohort
    tickets are joined to their lookups; ``row_limit`` overrides the
    broadcast budget of :func:`~deskmetrics.operators.tickets.rollup_for_tickets`.
    """
    cohort = checkpointed(ops.cohort_tickets(t.activity, t.service_desk, lookback_cutoff(as_of, days)).select("ticket_recid"))
    rollup = ops.rollup_for_tickets(t.activity, cohort, row_limit)
    sd = t.service_desk.join(cohort.select(F.col("ticket_recid").alias("recid")), "recid", "left_semi")
    attrs = ops.ticket_attributes(sd, t.lists, t.contacts, t.dept)
    return ops.orders_by_number(rollup, attrs)


def summary_frame(orders: DataFrame) -> DataFrame:
    """Headline numbers: tickets, completed, mean minutes, completed share."""
    us = micros_between("created_at", "completed_at")
    return orders.agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("completed_at").alias("completed"),
        mean_minutes(us).alias("mean_minutes"),
        F.try_divide(F.count("completed_at").cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("completion_rate"),
    )


def completion_by_frame(orders: DataFrame, by: str) -> DataFrame:
    """Mean minutes per group value, ranked fastest first (nulls last).

    Groups of open tickets only stay, with a null mean.  The ranking window
    sees one row per distinct group value, never ticket rows.
    """
    us = micros_between("created_at", "completed_at")
    groups = (orders.where(F.col(by).isNotNull()).groupBy(by)
              .agg(F.count(F.lit(1)).alias("tickets"), mean_minutes(us).alias("mean_minutes")))
    rank = Window.orderBy(F.asc_nulls_last("mean_minutes"), F.asc(by))
    return groups.withColumn("position", F.row_number().over(rank).cast("int"))


def weekly_frame(orders: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    cols = [*by, "week_end", "tickets", "mean_minutes"]
    return ops.weekly_means(orders, by).select(*cols)


def milestones_frame(t: TicketTables) -> DataFrame:
    rollup = ops.ticket_activity_rollup(t.activity)
    return ops.milestones_by_number(rollup, t.service_desk).select(
        "sd_number", "created_at", "completed_at", "completion_minutes")


def sourced_milestones_frame(t: TicketTables) -> DataFrame:
    """Milestones over all tickets of a number with the number's first source, for numbers that have one.

    Both come from one per-ticket rollup of the activity and one aggregation by number.
    """
    attrs = ops.ticket_attributes(t.service_desk, t.lists, t.contacts, t.dept, how="left")
    per_number = (ops.ticket_activity_rollup(t.activity).join(attrs, "ticket_recid").groupBy("sd_number").agg(
        F.bool_or("has_timed").alias("_timed"),
        F.min_by("created_at", F.when(F.col("has_timed"), F.col("created_recid"))).alias("created_at"),
        F.min_by("completed_at", F.when(F.col("has_timed"), F.col("completed_recid"))).alias("completed_at"),
        F.min_by("source", F.when(F.col("linked") & F.col("source").isNotNull(), F.col("first_recid"))).alias("source"),
    ))
    return per_number.where(F.col("_timed") & F.col("source").isNotNull()).drop("_timed")


def report_frame(orders: DataFrame, by: str = "source") -> DataFrame:
    """The whole report in long form: ``(section, label, position, value)``."""
    if by not in ("source", "department"):
        raise ValueError("by must be 'source' or 'department'")
    summary = summary_frame(orders)
    s = summary.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("label"), F.col(name).cast("double").alias("value"))
        for name in ("tickets", "completed", "mean_minutes", "completion_rate")])).alias("r"))
    s = s.select(F.lit("summary").alias("section"), "r.label",
                 F.lit(None).cast("int").alias("position"), "r.value")
    d = completion_by_frame(orders, by).select(
        F.lit("by_dimension").alias("section"), F.col(by).alias("label"), "position",
        F.col("mean_minutes").alias("value"))
    w = ops.fill_weekly_gaps(ops.weekly_means(orders))
    w = w.select(F.lit("weekly").alias("section"),
                 F.date_format("week_end", "yyyy-MM-dd").alias("label"),
                 F.row_number().over(Window.orderBy("week_end")).cast("int").alias("position"),
                 F.col("mean_minutes").alias("value"))
    return s.unionByName(d).unionByName(w)


# ---------------------------------------------------------------- reports


def service_orders_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF, days: float = 30) -> DataFrame:
    """One row per recently created ticket number with times, attributes, minutes."""
    return service_orders_frame(TicketTables.read(spark, source), as_of, days)


def recent_ticket_numbers_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF,
                                 days: float = 30) -> DataFrame:
    """The ticket number behind every recent creation event, one row per event."""
    t = TicketTables.read(spark, source)
    events = ops.distinct_activity(
        ops.recent_creations(t.activity, lookback_cutoff(as_of, days)).select("recid", "service_desk_recid"))
    nums = ops.ticket_numbers(t.service_desk)
    return (events.join(nums, events.service_desk_recid == nums.ticket_recid)
            .select(F.col("recid").alias("activity_recid"), "sd_number"))


def ticket_activity_detail_report(spark: SparkSession, source) -> DataFrame:
    """Every activity joined to its ticket, source, requester and department."""
    t = TicketTables.read(spark, source)
    attrs = ops.ticket_attributes(t.service_desk, t.lists, t.contacts, t.dept)
    return ops.activity_detail(t.activity, attrs)


def recent_ticket_activity_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF,
                                  days: float = 30) -> DataFrame:
    """All joined activity of the ticket numbers in the recent-creation cohort.

    The cohort is resolved to ticket ids first and stored; while it is small
    enough to be broadcast, only its own activity is shuffled.
    """
    t = TicketTables.read(spark, source)
    cohort = checkpointed(ops.cohort_tickets(t.activity, t.service_desk, lookback_cutoff(as_of, days)).select("ticket_recid"))
    sd = t.service_desk.join(cohort.select(F.col("ticket_recid").alias("recid")), "recid", "left_semi")
    attrs = ops.ticket_attributes(sd, t.lists, t.contacts, t.dept)
    return ops.activity_detail(ops.activity_of(t.activity, cohort), attrs)


def ticket_milestones_report(spark: SparkSession, source) -> DataFrame:
    """First creation and completion per ticket number over the whole log."""
    return milestones_frame(TicketTables.read(spark, source))


def ticket_first_attributes_report(spark: SparkSession, source) -> DataFrame:
    """First non-null source, last name and department per ticket number."""
    t = TicketTables.read(spark, source)
    rollup = ops.ticket_activity_rollup(t.activity)
    attrs = ops.ticket_attributes(t.service_desk, t.lists, t.contacts, t.dept)
    return ops.first_attributes_by_number(rollup, attrs)


def open_ticket_backlog_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tickets of each source that are open at the end of each week (labelled by its Sunday).

    A ticket adds one in the week of its creation and takes one away in a later week of its
    completion; running sums of these changes over the source's calendar are the backlog.
    Windows run over one row per source and week.
    """
    tickets = sourced_milestones_frame(TicketTables.read(spark, source)).where(F.col("created_at").isNotNull()).select(
        "source", week_ending("created_at").alias("opened"), week_ending("completed_at").alias("closed"))
    # A ticket completed within the week of its creation, or before, is open at no week's end.
    counts = F.when(F.col("closed") <= F.col("opened"), 0).otherwise(1)
    closed = F.when(F.col("closed") > F.col("opened"), F.struct(F.col("closed").alias("week_end"), F.lit(-1).alias("change")))
    changes = (tickets.select("source", F.explode(F.array(
        F.struct(F.col("opened").alias("week_end"), counts.alias("change")), closed)).alias("c"))
        .where(F.col("c").isNotNull()).groupBy("source", "c.week_end").agg(F.sum("c.change").alias("change")))
    last = F.date_sub(F.to_date(F.date_trunc("week", ntz_literal(as_timestamp_ntz(as_of)))), 1)
    first = changes.groupBy("source").agg(F.min("week_end").alias("first")).where(F.col("first") <= last)
    weeks = first.select("source", F.explode(F.sequence("first", last, F.expr("interval 7 days"))).alias("week_end"))
    so_far = Window.partitionBy("source").orderBy("week_end")
    return weeks.join(changes, ["source", "week_end"], "left").select(
        "source", "week_end", F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("long").alias("open_tickets"))


def pivot_milestones_report(spark: SparkSession, source, types=None) -> DataFrame:
    """One row per ticket number, one column per stored activity type with its first time."""
    t = TicketTables.read(spark, source)
    types = ops.stored_types(t.activity, t.service_desk) if types is None else types
    return ops.pivot_milestones(ops.type_first_times(t.activity, t.service_desk), types)


def ticket_type_first_times_report(spark: SparkSession, source) -> DataFrame:
    """Long-form pivot: first time, its id and event count per number and type."""
    t = TicketTables.read(spark, source)
    return ops.type_first_times(t.activity, t.service_desk)


def ticket_resolution_summary_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF,
                                     days: float = 30) -> DataFrame:
    """Tickets, completed, mean minutes and completed share of recent tickets."""
    return summary_frame(service_orders_report(spark, source, as_of, days))


def completion_by_source_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF,
                                days: float = 30) -> DataFrame:
    """Mean minutes per ticket source, ranked fastest first."""
    orders = service_orders_report(spark, source, as_of, days)
    return completion_by_frame(orders, "source").select("source", "tickets", "mean_minutes", "position")


def completion_by_department_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF,
                                    days: float = 30) -> DataFrame:
    """Mean minutes per requester department name, ranked fastest first."""
    orders = service_orders_report(spark, source, as_of, days)
    return completion_by_frame(orders, "department").select(
        "department", "tickets", "mean_minutes", "position")


def weekly_completion_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF,
                             days: float = 30) -> DataFrame:
    """Mean minutes per completion week, labelled by the week's Sunday."""
    return weekly_frame(service_orders_report(spark, source, as_of, days))


def weekly_completion_filled_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF,
                                    days: float = 30) -> DataFrame:
    """The weekly trend with every empty inner week shown as a gap."""
    orders = service_orders_report(spark, source, as_of, days)
    return ops.fill_weekly_gaps(ops.weekly_means(orders))


def weekly_completion_by_source_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF,
                                       days: float = 30) -> DataFrame:
    """Weekly mean minutes to completion per ticket source."""
    return weekly_frame(service_orders_report(spark, source, as_of, days), ("source",))


def weekly_completion_by_department_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF,
                                           days: float = 30) -> DataFrame:
    """Weekly mean minutes to completion per requester department name."""
    return weekly_frame(service_orders_report(spark, source, as_of, days), ("department",))


def ticket_resolution_report(spark: SparkSession, source, as_of=DEFAULT_AS_OF, days: float = 30,
                             by: str = "source") -> DataFrame:
    """Summary, ranked means by source or department, and the filled weekly trend."""
    # The three sections share the orders, which hold a row per recent ticket number.
    return report_frame(checkpointed(service_orders_report(spark, source, as_of, days)), by)


def completion_time_quantiles_by_source_report(spark: SparkSession, source,
                                               accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of minutes to completion per source.

    ``percentile_approx`` keeps a mergeable sketch per source, so
    a dominant source is aggregated map-side like any other; with the
    default accuracy the rank error is at most 0.01% of the group.
    """
    minutes = F.col("completion_minutes")
    rows = sourced_milestones_frame(TicketTables.read(spark, source)).withColumn(
        "completion_minutes", minutes_between("created_at", "completed_at")).where(minutes.isNotNull())
    return (rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.percentile_approx(minutes, [0.5, 0.9], accuracy).alias("_q"))
        .select("source", "tickets", F.col("_q")[0].alias("p50_minutes"),
                F.col("_q")[1].alias("p90_minutes")))


def resolution_time_by_team_report(spark: SparkSession, source) -> DataFrame:
    """How long each team held completed tickets between their creation and completion.

    A ticket number is held by the team of its latest assigned event (null before the first).
    A standing ticket can have a large share of all events, so events are ordered within
    days, and each day continues to the first event of the ticket's next one.  Completed tickets are
    found first, and the events of these alone are stored once for all that follows.
    """
    t = TicketTables.read(spark, source)
    tasks = tasks_for(t.activity)
    teams = read_table(spark, source, "activity_assignees").where("team is not null").select("recid", "team").repartition(tasks, "recid").distinct()
    done = checkpointed(milestones_frame(t).where("completed_at > created_at").select("sd_number", "created_at", "completed_at"))
    timed = t.activity.where("modified_date is not null").select("recid", "service_desk_recid", F.col("modified_date").alias("at"))
    events = checkpointed(ops.with_tickets(timed, ops.ticket_numbers(t.service_desk).join(done, "sd_number")).join(teams, "recid")
                          .select("sd_number", "created_at", "completed_at", "recid", "team", "at", F.to_date("at").alias("day"))
                          .repartition(tasks, "sd_number", "day"))
    days = (events.groupBy("sd_number", "day").agg(F.min("at").alias("first"))
            .withColumn("next_day", F.lead("first").over(Window.partitionBy("sd_number").orderBy("day")))
            .select("sd_number", "day", "next_day"))
    following = F.lead("at").over(Window.partitionBy("sd_number", "day").orderBy("at", "recid"))
    held = (events.withColumn("until", following).join(days, ["sd_number", "day"])
            .select("sd_number", "created_at", "completed_at", "team", "at", F.coalesce("until", "next_day").alias("until")))
    first = events.groupBy("sd_number").agg(F.min("at").alias("until"))
    unassigned = done.join(first, "sd_number", "left").select(
        "sd_number", "created_at", "completed_at", F.lit(None).cast("string").alias("team"), F.col("created_at").alias("at"),
        F.coalesce("until", "completed_at").alias("until"))
    spans = held.unionByName(unassigned).select("sd_number", "team", micros_between(
        F.greatest("at", "created_at"), F.least("until", "completed_at")).cast("decimal(20,0)").alias("held"))
    per_ticket = spans.where("held > 0").groupBy("team", "sd_number").agg(F.sum("held").alias("held"))
    minutes = F.sum("held").cast("double") / F.lit(MICROS_PER_MINUTE)
    return per_ticket.groupBy("team").agg(F.count("*").alias("tickets"), minutes.alias("held_minutes"),
                                          (minutes / F.count("*")).alias("mean_minutes"))


# ------------------------------------------------------- expected SQL
# DuckDB SQL over the raw tables (registered as views under their names)
# stating what the reports return for the default parameters.

_DETAIL_SQL = """
act AS (SELECT DISTINCT recid, service_desk_recid, activity_type, modified_date
        FROM service_desk_activity),
detail AS (
  SELECT a.recid, s.sd_number, a.activity_type, a.modified_date,
         l.value AS source, c.last_name, d.name AS department
  FROM act a
  JOIN service_desk s ON a.service_desk_recid = s.recid
  JOIN lists l ON s.sd_source_lists_recid = l.recid
  JOIN contacts c ON s.requestor_contacts_recid = c.recid
  JOIN dept_hierarchy d ON c.dept_hierarchy_recid = d.recid)"""

_COHORT_SQL = """
cohort AS (
  SELECT DISTINCT s.sd_number
  FROM service_desk_activity a JOIN service_desk s ON a.service_desk_recid = s.recid
  WHERE a.activity_type = 'typeCreated'
    AND a.modified_date >= TIMESTAMP '2020-07-01 00:00:00' - INTERVAL 30 DAY)"""

_ORDERS_SQL = f"""
WITH {_DETAIL_SQL}, {_COHORT_SQL},
orders AS (
  SELECT sd_number,
    arg_min(modified_date, recid) FILTER (WHERE activity_type = 'typeCreated' AND modified_date IS NOT NULL) AS created_at,
    arg_min(modified_date, recid) FILTER (WHERE activity_type = 'typeCompleted' AND modified_date IS NOT NULL) AS completed_at,
    arg_min(source, recid) FILTER (WHERE source IS NOT NULL) AS source,
    arg_min(last_name, recid) FILTER (WHERE last_name IS NOT NULL) AS last_name,
    arg_min(department, recid) FILTER (WHERE department IS NOT NULL) AS department
  FROM detail
  WHERE sd_number IN (SELECT sd_number FROM cohort)
  GROUP BY sd_number
  HAVING count(*) FILTER (WHERE activity_type IS NOT NULL AND modified_date IS NOT NULL) > 0),
orders_us AS (
  SELECT *, date_diff('microsecond', created_at, completed_at) AS us FROM orders)"""

SERVICE_ORDERS_SQL = f"""{_ORDERS_SQL}
SELECT sd_number, created_at, completed_at, source, last_name, department,
       us / 60000000.0 AS completion_minutes
FROM orders_us"""

TICKET_RESOLUTION_SUMMARY_SQL = f"""{_ORDERS_SQL}
SELECT count(*) AS tickets, count(completed_at) AS completed,
       CAST(sum(us) AS DOUBLE) / nullif(count(us), 0) / 60000000.0 AS mean_minutes,
       CAST(count(completed_at) AS DOUBLE) / nullif(count(*), 0) AS completion_rate
FROM orders_us"""


def _by_sql(by: str) -> str:
    return f"""{_ORDERS_SQL},
g AS (SELECT {by}, count(*) AS tickets,
             CAST(sum(us) AS DOUBLE) / nullif(count(us), 0) / 60000000.0 AS mean_minutes
      FROM orders_us WHERE {by} IS NOT NULL GROUP BY {by})
SELECT {by}, tickets, mean_minutes,
       CAST(row_number() OVER (ORDER BY mean_minutes ASC NULLS LAST, {by} ASC) AS INTEGER) AS position
FROM g"""


COMPLETION_BY_SOURCE_SQL = _by_sql("source")
COMPLETION_BY_DEPARTMENT_SQL = _by_sql("department")

_WEEK_SQL = "CAST(date_trunc('week', completed_at) + INTERVAL 6 DAY AS DATE)"


def _weekly_sql(by: str | None) -> str:
    keys = f"{by}, " if by else ""
    cond = f" AND {by} IS NOT NULL" if by else ""
    return f"""{_ORDERS_SQL}
SELECT {keys}{_WEEK_SQL} AS week_end, count(*) AS tickets,
       CAST(sum(us) AS DOUBLE) / count(us) / 60000000.0 AS mean_minutes
FROM orders_us WHERE us IS NOT NULL{cond}
GROUP BY {keys}{_WEEK_SQL}"""


WEEKLY_COMPLETION_SQL = _weekly_sql(None)
WEEKLY_COMPLETION_BY_SOURCE_SQL = _weekly_sql("source")
WEEKLY_COMPLETION_BY_DEPARTMENT_SQL = _weekly_sql("department")

WEEKLY_COMPLETION_FILLED_SQL = f"""
WITH w AS ({_weekly_sql(None)}),
cal AS (SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
        FROM w HAVING count(*) > 0)
SELECT cal.week_end, coalesce(w.tickets, 0) AS tickets, w.mean_minutes
FROM cal LEFT JOIN w ON cal.week_end = w.week_end"""

TICKET_RESOLUTION_REPORT_SQL = f"""
WITH s AS ({TICKET_RESOLUTION_SUMMARY_SQL}),
b AS ({COMPLETION_BY_SOURCE_SQL}),
w AS ({WEEKLY_COMPLETION_FILLED_SQL})
SELECT 'summary' AS section, 'tickets' AS label, CAST(NULL AS INTEGER) AS position, CAST(tickets AS DOUBLE) AS value FROM s
UNION ALL SELECT 'summary', 'completed', NULL, CAST(completed AS DOUBLE) FROM s
UNION ALL SELECT 'summary', 'mean_minutes', NULL, mean_minutes FROM s
UNION ALL SELECT 'summary', 'completion_rate', NULL, completion_rate FROM s
UNION ALL SELECT 'by_dimension', source, position, mean_minutes FROM b
UNION ALL SELECT 'weekly', strftime(week_end, '%Y-%m-%d'),
                 CAST(row_number() OVER (ORDER BY week_end) AS INTEGER), mean_minutes FROM w"""

RECENT_TICKET_NUMBERS_SQL = """
SELECT DISTINCT a.recid AS activity_recid, s.sd_number
FROM service_desk_activity a JOIN service_desk s ON a.service_desk_recid = s.recid
WHERE a.activity_type = 'typeCreated'
  AND a.modified_date >= TIMESTAMP '2020-07-01 00:00:00' - INTERVAL 30 DAY"""

TICKET_ACTIVITY_DETAIL_SQL = f"""
WITH {_DETAIL_SQL}
SELECT recid AS activity_recid, sd_number, activity_type, modified_date, source, last_name, department
FROM detail"""

RECENT_TICKET_ACTIVITY_SQL = f"""
WITH {_DETAIL_SQL}, {_COHORT_SQL}
SELECT recid AS activity_recid, sd_number, activity_type, modified_date, source, last_name, department
FROM detail WHERE sd_number IN (SELECT sd_number FROM cohort)"""

_MILESTONES_SQL = """
WITH act AS (SELECT DISTINCT a.recid, s.sd_number, a.activity_type, a.modified_date
             FROM service_desk_activity a JOIN service_desk s ON a.service_desk_recid = s.recid
             WHERE a.activity_type IS NOT NULL AND a.modified_date IS NOT NULL),
m AS (
  SELECT sd_number,
    arg_min(modified_date, recid) FILTER (WHERE activity_type = 'typeCreated') AS created_at,
    arg_min(modified_date, recid) FILTER (WHERE activity_type = 'typeCompleted') AS completed_at
  FROM act GROUP BY sd_number)"""

TICKET_MILESTONES_SQL = f"""{_MILESTONES_SQL}
SELECT sd_number, created_at, completed_at,
       date_diff('microsecond', created_at, completed_at) / 60000000.0 AS completion_minutes
FROM m"""

TICKET_FIRST_ATTRIBUTES_SQL = f"""
WITH {_DETAIL_SQL}
SELECT sd_number,
  arg_min(source, recid) FILTER (WHERE source IS NOT NULL) AS source,
  arg_min(last_name, recid) FILTER (WHERE last_name IS NOT NULL) AS last_name,
  arg_min(department, recid) FILTER (WHERE department IS NOT NULL) AS department
FROM detail GROUP BY sd_number"""

# The wide pivot for the two types every ticket report reads (the query also
# adds one column per other stored type).
PIVOT_MILESTONES_CORE_SQL = """
WITH act AS (SELECT DISTINCT a.recid, s.sd_number, a.activity_type, a.modified_date
             FROM service_desk_activity a JOIN service_desk s ON a.service_desk_recid = s.recid
             WHERE a.activity_type IS NOT NULL AND a.modified_date IS NOT NULL)
SELECT sd_number,
  arg_min(modified_date, recid) FILTER (WHERE activity_type = 'typeCompleted') AS typeCompleted,
  arg_min(modified_date, recid) FILTER (WHERE activity_type = 'typeCreated') AS typeCreated
FROM act GROUP BY sd_number"""

TICKET_TYPE_FIRST_TIMES_SQL = """
WITH act AS (SELECT DISTINCT a.recid, s.sd_number, a.activity_type, a.modified_date
             FROM service_desk_activity a JOIN service_desk s ON a.service_desk_recid = s.recid
             WHERE a.activity_type IS NOT NULL AND a.modified_date IS NOT NULL)
SELECT sd_number, activity_type, min(recid) AS first_recid,
       arg_min(modified_date, recid) AS first_time, count(DISTINCT recid) AS events
FROM act GROUP BY sd_number, activity_type"""

RESOLUTION_TIME_BY_TEAM_SQL = """
WITH act AS (SELECT DISTINCT a.recid, s.sd_number, a.activity_type, a.modified_date AS ts
             FROM service_desk_activity a JOIN service_desk s ON a.service_desk_recid = s.recid
             WHERE a.modified_date IS NOT NULL),
m AS (SELECT sd_number, arg_min(ts, recid) FILTER (WHERE activity_type = 'typeCreated') AS created_at,
             arg_min(ts, recid) FILTER (WHERE activity_type = 'typeCompleted') AS completed_at
      FROM act GROUP BY sd_number),
e AS (SELECT sd_number, recid, ts, team FROM act JOIN (SELECT DISTINCT recid, team FROM activity_assignees
                                                       WHERE team IS NOT NULL) USING (recid)
      UNION ALL SELECT sd_number, -1, TIMESTAMP '0001-01-01', NULL FROM m),
h AS (SELECT *, lead(ts) OVER (PARTITION BY sd_number ORDER BY ts, recid) AS until FROM e),
c AS (SELECT sd_number, team, date_diff('microsecond', greatest(ts, created_at), least(coalesce(until, completed_at), completed_at)) AS held
      FROM h JOIN m USING (sd_number) WHERE completed_at > created_at)
SELECT team, count(DISTINCT sd_number) AS tickets, CAST(sum(held) AS DOUBLE) / 60000000.0 AS held_minutes,
       CAST(sum(held) AS DOUBLE) / 60000000.0 / count(DISTINCT sd_number) AS mean_minutes
FROM c WHERE held > 0 GROUP BY team"""
