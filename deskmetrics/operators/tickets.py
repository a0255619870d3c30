"""Relational building blocks for the ticket reports.

Ticket activity is by far the largest table, and one standing ticket can
carry a large share of it.  The operators therefore collapse activity to
one row per ticket id *before* anything is joined or shuffled by ticket:
Spark's partial (map-side) aggregation turns a hot ticket into one row per
input split, so no task ever holds a hot ticket's raw rows.  Everything
after that works at ticket grain, where every key is small.

Conventions:

* "First" means the lowest activity ``recid``, never the earliest time.
* Rows that repeat an activity ``recid`` are copies of one another.  Min-
  and max-based aggregates are unaffected by copies, so only operators that
  return activity rows or count events remove them.
* Activity types compare exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import (
    COMPLETED,
    CREATED,
    micros_between,
    minutes_between,
)
from deskmetrics.session import checkpointed, tasks_for

ATTRIBUTES = ("source", "last_name", "department")
#: A ticket with more activity rows than this is too much for the task that also has others.
BUSY = 100_000


def _timed() -> F.Column:
    return F.col("activity_type").isNotNull() & F.col("modified_date").isNotNull()


def distinct_activity(activity: DataFrame) -> DataFrame:
    """Activity with each ``recid`` once.

    Rows sharing a ``recid`` are identical copies, so a ``distinct`` over
    the selected columns removes exactly the copies.  It plans as a hash
    aggregate (``dropDuplicates(["recid"])`` would need ``first()`` over
    strings, which falls back to a sort-based aggregate) with map-side
    de-duplication before the shuffle.
    """
    return activity.distinct()


def filter_activity_type(activity: DataFrame, activity_type: str = CREATED) -> DataFrame:
    """Activity of exactly one type (case- and space-sensitive)."""
    return activity.where(F.col("activity_type") == activity_type)


def filter_lookback(activity: DataFrame, cutoff: F.Column) -> DataFrame:
    """Activity at or after ``cutoff`` (see ``lookback_cutoff``); no upper bound."""
    return activity.where(F.col("modified_date") >= cutoff)


def recent_creations(activity: DataFrame, cutoff: F.Column) -> DataFrame:
    """Creation events at or after ``cutoff`` (inclusive, no upper bound).

    Both predicates reach the Parquet scan as pushed filters.
    """
    created = filter_activity_type(activity.where(F.col("service_desk_recid").isNotNull()), CREATED)
    return filter_lookback(created, cutoff)


def ticket_cohort(detail: DataFrame, numbers: DataFrame) -> DataFrame:
    """Rows whose ``sd_number`` is in ``numbers`` (a semi-join, never multiplying rows)."""
    return detail.join(numbers.select("sd_number"), "sd_number", "left_semi")


def filter_completed(orders: DataFrame) -> DataFrame:
    """Tickets with minutes to completion (both milestones present)."""
    return orders.where(F.col("completion_minutes").isNotNull())


def ticket_numbers(service_desk: DataFrame) -> DataFrame:
    """Ticket id to ticket number."""
    return service_desk.select(F.col("recid").alias("ticket_recid"), "sd_number")


def cohort_tickets(activity: DataFrame, service_desk: DataFrame, cutoff: F.Column) -> DataFrame:
    """Every ticket carrying a number that has a creation at or after ``cutoff``.

    The recent creations come from a scan with pushed-down type and time
    filters; the number set is then widened to all tickets sharing a
    cohort number, because tickets sharing a number merge.
    """
    recent = recent_creations(activity, cutoff).select("service_desk_recid")
    nums = ticket_numbers(service_desk)
    numbers = (nums.join(recent, nums.ticket_recid == recent.service_desk_recid, "left_semi")
               .select("sd_number").distinct())
    return ticket_cohort(nums, numbers)


def broadcast_row_limit(spark, bytes_per_row: int = 64) -> int:
    """Rows of a two-column id table that fit the session's broadcast threshold."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")).strip().lower()
    number = raw.rstrip("bkmgtp")
    unit = (raw[len(number):] or "b")[0]
    return max(int(number) << 10 * "bkmgtp".index(unit), 0) // bytes_per_row


def activity_of(activity: DataFrame, ids: DataFrame, row_limit: int | None = None) -> DataFrame:
    """The activity of the given tickets, if ``ids`` (column ``ticket_recid``, stored) fits the broadcast budget; else all activity."""
    limit = broadcast_row_limit(activity.sparkSession) if row_limit is None else row_limit
    if ids.count() > limit:
        return activity
    return activity.join(F.broadcast(ids.withColumnRenamed("ticket_recid", "service_desk_recid")), "service_desk_recid", "left_semi")


def rollup_for_tickets(activity: DataFrame, ids: DataFrame, row_limit: int | None = None) -> DataFrame:
    """Per-ticket rollup of the activity of the given tickets only.

    ``ids`` (column ``ticket_recid``) is counted first and should be stored, not recomputed
    (see ``checkpointed``).  When it provably fits the broadcast
    budget it is broadcast into the activity scan, so only the cohort's
    rows are aggregated and shuffled.  Otherwise the whole log is rolled up
    with map-side partial aggregation (which absorbs hot tickets) and the
    result is joined to the ticket set at ticket grain.
    """
    scoped = activity_of(activity, ids, row_limit)
    rollup = ticket_activity_rollup(scoped)
    return rollup if scoped is not activity else rollup.join(ids, "ticket_recid", "left_semi")


def ticket_attributes(service_desk: DataFrame, lists: DataFrame, contacts: DataFrame,
                      dept: DataFrame, how: str = "inner") -> DataFrame:
    """Each ticket with its source, requester last name and department.

    With ``how="inner"`` a null or unknown source, requester or department
    id drops the ticket, as the reports require; ``how="left"`` keeps every
    ticket and adds ``linked``, true when all three lookups matched.  The
    two fixed lookups are tiny and broadcast by the planner; contacts grow
    with the data, so Spark broadcasts them only while they are under the
    broadcast threshold and otherwise sort-merge joins, splitting the
    partitions of very active requesters.
    """
    sd = service_desk.select(
        F.col("recid").alias("ticket_recid"), "sd_number",
        F.col("sd_source_lists_recid").alias("source_recid"),
        F.col("requestor_contacts_recid").alias("contact_recid"))
    src = lists.select(F.col("recid").alias("source_recid"), F.col("value").alias("source"),
                       F.lit(True).alias("_src"))
    con = contacts.select(F.col("recid").alias("contact_recid"), "last_name",
                          F.col("dept_hierarchy_recid").alias("dept_recid"), F.lit(True).alias("_con"))
    dep = dept.select(F.col("recid").alias("dept_recid"), F.col("name").alias("department"),
                      F.lit(True).alias("_dep"))
    out = sd.join(src, "source_recid", how).join(con, "contact_recid", how).join(dep, "dept_recid", how)
    cols = ["ticket_recid", "sd_number", *ATTRIBUTES]
    if how == "inner":
        return out.select(*cols)
    linked = F.coalesce(F.col("_src") & F.col("_con") & F.col("_dep"), F.lit(False))
    return out.select(*cols, linked.alias("linked"))


def ticket_activity_rollup(activity: DataFrame) -> DataFrame:
    """Collapse activity to one row per ticket id.

    Columns: ``ticket_recid``; ``first_recid`` (lowest activity id of any
    row); ``has_timed`` (some row has a type and a time); ``created_recid``
    and ``created_at`` (lowest-id ``typeCreated`` row with a time); and
    ``completed_recid`` and ``completed_at`` likewise.
    """
    timed = _timed()
    created = timed & (F.col("activity_type") == CREATED)
    completed = timed & (F.col("activity_type") == COMPLETED)
    aggs = [
        F.min("recid").alias("first_recid"),
        F.bool_or(timed).alias("has_timed"),
        F.min(F.when(created, F.col("recid"))).alias("created_recid"),
        F.min_by(F.col("modified_date"), F.when(created, F.col("recid"))).alias("created_at"),
        F.min(F.when(completed, F.col("recid"))).alias("completed_recid"),
        F.min_by(F.col("modified_date"), F.when(completed, F.col("recid"))).alias("completed_at"),
    ]
    return (activity.where(F.col("service_desk_recid").isNotNull())
            .groupBy(F.col("service_desk_recid").alias("ticket_recid"))
            .agg(*aggs))


def _first_by_recid(value: str, recid: str, keep: F.Column | None = None) -> F.Column:
    """Value of the row with the lowest ``recid`` among rows where it is set."""
    cond = F.col(value).isNotNull() if keep is None else (keep & F.col(value).isNotNull())
    return F.min_by(F.col(value), F.when(cond, F.col(recid)))


def _minutes(df: DataFrame) -> DataFrame:
    return df.withColumn("completion_minutes", minutes_between("created_at", "completed_at"))


def milestones_by_number(rollup: DataFrame, service_desk: DataFrame) -> DataFrame:
    """First creation and completion per ticket number over the whole log.

    Tickets sharing a number merge; the lowest activity id wins across them.
    Only tickets with at least one typed, timed row make a number appear.
    """
    t = rollup.where("has_timed").join(ticket_numbers(service_desk), "ticket_recid")
    out = t.groupBy("sd_number").agg(
        F.min("created_recid").alias("created_recid"),
        F.min_by("created_at", "created_recid").alias("created_at"),
        F.min("completed_recid").alias("completed_recid"),
        F.min_by("completed_at", "completed_recid").alias("completed_at"),
    )
    return _minutes(out)


def orders_by_number(rollup: DataFrame, attributes: DataFrame) -> DataFrame:
    """One row per ticket number with milestones and first attributes.

    ``attributes`` is :func:`ticket_attributes` (inner joins) for the
    tickets in scope, so only tickets whose source, requester and
    department all match contribute; a number appears only if one of them
    has a typed, timed row.  One aggregation by number does it all.  With
    inner joins the planner can broadcast a small ticket set against the
    requester table instead of shuffling the requesters.
    """
    t = rollup.join(attributes, "ticket_recid")
    out = t.groupBy("sd_number").agg(
        F.bool_or("has_timed").alias("_detail"),
        F.min_by("created_at", "created_recid").alias("created_at"),
        F.min_by("completed_at", "completed_recid").alias("completed_at"),
        *[_first_by_recid(a, "first_recid").alias(a) for a in ATTRIBUTES],
    )
    out = out.where(F.col("_detail"))
    return _minutes(out).select("sd_number", "created_at", "completed_at", *ATTRIBUTES,
                                "completion_minutes")


def first_attributes_by_number(rollup: DataFrame, attributes: DataFrame) -> DataFrame:
    """First non-null source, last name and department per ticket number.

    ``attributes`` is :func:`ticket_attributes` with ``how="inner"``; every
    ticket with at least one activity row contributes, and each attribute is
    chosen independently by the lowest activity id.
    """
    t = rollup.join(attributes, "ticket_recid")
    return t.groupBy("sd_number").agg(*[_first_by_recid(a, "first_recid").alias(a) for a in ATTRIBUTES])


def with_tickets(activity: DataFrame, tickets: DataFrame, busy: int = BUSY) -> DataFrame:
    """``activity`` with each ``recid`` once, joined to ``tickets`` by ``ticket_recid``.

    All rows of a ticket meet in one task, which removes copies and joins the ticket.  A standing ticket can have a large share of the
    log, so tickets of more than ``busy`` rows, which are few, are sent to all tasks instead, and their rows are dealt out by ``recid``.
    """
    tasks = tasks_for(activity)
    rows = activity.where(F.col("service_desk_recid").isNotNull()).withColumnRenamed("service_desk_recid", "ticket_recid")
    # Tickets are counted only where many rows share a hash, so few of them are held in memory.
    share = F.pmod(F.xxhash64("ticket_recid"), F.lit(100 * tasks))
    full = rows.groupBy(share.alias("share")).count().where(F.col("count") > busy).select("share")
    large = checkpointed(rows.join(F.broadcast(full), share == F.col("share"), "left_semi").groupBy("ticket_recid").count()
                         .where(F.col("count") > busy).select("ticket_recid"))
    usual = rows.join(F.broadcast(large), "ticket_recid", "left_anti").repartition(tasks, "ticket_recid").distinct()
    standing = rows.join(F.broadcast(large), "ticket_recid", "left_semi").repartition(tasks, "recid").distinct()
    return usual.join(tickets, "ticket_recid").unionByName(
        standing.join(F.broadcast(tickets.join(F.broadcast(large), "ticket_recid", "left_semi")), "ticket_recid"))


def activity_detail(activity: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every activity row, once, joined to its ticket's number and attributes."""
    a = activity.select("recid", "service_desk_recid", "activity_type", "modified_date")
    return with_tickets(a, attributes).select(F.col("recid").alias("activity_recid"), "sd_number", "activity_type", "modified_date", *ATTRIBUTES)


def type_first_times(activity: DataFrame, service_desk: DataFrame) -> DataFrame:
    """First time, its activity id and the event count per number and type.

    The per-ticket aggregation counts distinct activity ids; Spark plans the
    distinct count as a two-step aggregation keyed first by the id, so a hot
    ticket is spread over many tasks.
    """
    per_ticket = (activity.where(_timed() & F.col("service_desk_recid").isNotNull())
                  .groupBy(F.col("service_desk_recid").alias("ticket_recid"), "activity_type")
                  .agg(F.min("recid").alias("first_recid"),
                       F.min_by("modified_date", "recid").alias("first_time"),
                       F.count_distinct("recid").alias("events")))
    t = per_ticket.join(ticket_numbers(service_desk), "ticket_recid")
    return (t.groupBy("sd_number", "activity_type")
            .agg(F.min("first_recid").alias("first_recid"),
                 F.min_by("first_time", "first_recid").alias("first_time"),
                 F.sum("events").alias("events")))


def weekly_means(orders: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean minutes to completion per completion week (and optional keys)."""
    from deskmetrics.functions.expressions import mean_minutes, week_ending

    done = filter_completed(orders)
    for b in by:
        done = done.where(F.col(b).isNotNull())
    done = done.withColumn("_us", micros_between("created_at", "completed_at"))
    return (done.groupBy(*by, week_ending("completed_at").alias("week_end"))
            .agg(F.count(F.lit(1)).alias("tickets"), mean_minutes("_us").alias("mean_minutes")))


def fill_weekly_gaps(weekly: DataFrame) -> DataFrame:
    """Add a ``tickets = 0``, null-mean row for each empty week inside the span.

    The span's ends come from one global aggregate (a single row), and the
    calendar has one row per week of the span, so neither grows with the
    number of tickets.
    """
    span = weekly.agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    return (calendar.join(weekly, "week_end", "left")
            .select("week_end", F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
                    "mean_minutes"))


def pivot_milestones(first_times: DataFrame, types=None) -> DataFrame:
    """Wide form of :func:`type_first_times`: one time column per activity type.

    ``typeCreated`` and ``typeCompleted`` columns always come first.  Pass
    ``types`` when they are known; otherwise the distinct stored types are
    looked up first (a small aggregate - the type list, not the rows).
    Spark resolves column names without regard to case, so a stored type
    that differs from an earlier one only in case (``typecompleted``) gets
    its column name suffixed ``#2``, ``#3``, ... and stays reachable.
    """
    if types is None:
        types = [r[0] for r in first_times.select("activity_type").distinct().collect()]
    # The two types the reports read claim their plain names first.
    wanted = [CREATED, COMPLETED] + sorted(set(types) - {CREATED, COMPLETED})
    seen: dict[str, int] = {}
    columns = []
    for t in wanted:
        n = seen[t.lower()] = seen.get(t.lower(), 0) + 1
        name = t if n == 1 else f"{t}#{n}"
        # One long-form row per (number, type), so min() returns that row's time.
        columns.append(F.min(F.when(F.col("activity_type") == t, F.col("first_time"))).alias(name))
    return first_times.groupBy("sd_number").agg(*columns)


def stored_types(activity: DataFrame, service_desk: DataFrame) -> list[str]:
    """Distinct activity types of the typed, timed rows of known tickets."""
    known = service_desk.select(F.col("recid").alias("service_desk_recid"))
    pairs = activity.where(_timed()).select("service_desk_recid", "activity_type").distinct()
    return [r[0] for r in pairs.join(known, "service_desk_recid", "left_semi").select("activity_type").distinct().collect()]
