"""How many different people had ticket activity, for any range of months.

Distinct people can't be added up over months.  So each month keeps a small sketch of who was active (HyperLogLog), and sketches of several months merge
into one that counts a person once.  Activity is read when a month is stored, never to answer a question.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.operators import tickets as ops
from deskmetrics.session import shared_checkpoint_dir
from deskmetrics.sources.tables import TicketTables

#: Base-2 logarithm of a sketch's registers: 32 KB a month, and a standard error of 0.6%.
REGISTERS = 15


def store_requester_months(spark: SparkSession, source, path: str, months: list[str] | None = None) -> None:
    """Store one sketch of the active requesters for each month with activity, or for the given ``months`` (``2020-05-01``) only.

    A month that is stored already is replaced, others stay.  Activity counts if its ticket has a known source, requester and department; it is reduced
    to one row per ticket and month before it is joined.
    """
    t = TicketTables.read(spark, source)
    active = t.activity.where("modified_date is not null").select(
        F.col("service_desk_recid").alias("ticket_recid"), F.trunc("modified_date", "month").alias("month"))
    if months is not None:
        active = active.where(F.col("month").isin([F.lit(m).cast("date") for m in months]))
    linked = ops.ticket_attributes(t.service_desk, t.lists, t.contacts, t.dept).select("ticket_recid")
    people = t.service_desk.select(F.col("recid").alias("ticket_recid"), "requestor_contacts_recid").join(linked, "ticket_recid", "left_semi")
    sketches = active.distinct().join(people, "ticket_recid").groupBy("month").agg(
        F.hll_sketch_agg("requestor_contacts_recid", REGISTERS).alias("people"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def active_requesters(spark: SparkSession, path: str) -> DataFrame:
    """The number of different requesters from ``first_month`` through ``last_month``, for all pairs of stored months.

    Each first month's sketches are merged month by month, in calendar order; months are few, however much activity they have.
    """
    stored = spark.read.schema("people binary, month date").parquet(path)
    up_to = F.collect_list("month").over(Window.orderBy("month"))  # each month and all before it
    ranges = stored.select("month").withColumn("starts", up_to).select(F.explode("starts").alias("first_month"), F.col("month").alias("last_month")).join(
        stored.withColumnRenamed("month", "last_month"), "last_month")
    so_far = Window.partitionBy("first_month").orderBy("last_month")
    merged = ranges.withColumn("people", F.hll_union_agg("people").over(so_far))
    return merged.select("first_month", "last_month", F.hll_sketch_estimate("people").alias("requesters"))


def active_requesters_report(spark: SparkSession, source, path: str | None = None) -> DataFrame:
    """Store all months' sketches, by default in a new folder below the shared checkpoint folder, and count every range from them."""
    path = path or f"{shared_checkpoint_dir(spark)}/deskmetrics_requesters-{uuid.uuid4().hex}"
    store_requester_months(spark, source, path)
    return active_requesters(spark, path)


# DuckDB SQL over the raw tables with the exact numbers, which the sketches come within 3% of.
ACTIVE_REQUESTERS_SQL = """
WITH active AS (
  SELECT DISTINCT CAST(date_trunc('month', a.modified_date) AS DATE) AS month, c.recid AS person
  FROM service_desk_activity a JOIN service_desk s ON a.service_desk_recid = s.recid
  JOIN lists l ON s.sd_source_lists_recid = l.recid JOIN contacts c ON s.requestor_contacts_recid = c.recid
  JOIN dept_hierarchy d ON c.dept_hierarchy_recid = d.recid WHERE a.modified_date IS NOT NULL),
months AS (SELECT DISTINCT month FROM active)
SELECT f.month AS first_month, l.month AS last_month, count(DISTINCT person) AS requesters
FROM months f JOIN months l ON f.month <= l.month JOIN active a ON a.month BETWEEN f.month AND l.month
GROUP BY ALL"""
