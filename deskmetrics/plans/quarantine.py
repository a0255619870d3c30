"""Rows the reports leave out, with the reason, written to side tables.

The ticket reports inner-join activity to tickets and tickets to their
source, requester and department; the bill history drops test bills and
non-positive totals.  These jobs make those silent drops visible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators import series
from deskmetrics.session import shared_checkpoint_dir
from deskmetrics.sources.tables import TicketTables, read_bills


def ticket_quarantine_frame(t: TicketTables) -> DataFrame:
    """Every ticket that contributes no joined activity row, with the first reason.

    Reasons, in order: null_source, unknown_source, null_requester,
    unknown_requester, null_department, unknown_department, no_activity.
    A null source label or department name is not a reason.  The activity
    check is a semi-join against the distinct ticket ids of the activity
    log, which Spark de-duplicates map-side before shuffling.
    """
    sd = t.service_desk.select("recid", "sd_number", "sd_source_lists_recid", "requestor_contacts_recid")
    src = t.lists.select(F.col("recid").alias("sd_source_lists_recid"), F.lit(True).alias("_src"))
    con = t.contacts.select(F.col("recid").alias("requestor_contacts_recid"), "dept_hierarchy_recid",
                            F.lit(True).alias("_con"))
    dep = t.dept.select(F.col("recid").alias("dept_hierarchy_recid"), F.lit(True).alias("_dep"))
    active = (t.activity.where(F.col("service_desk_recid").isNotNull())
              .select(F.col("service_desk_recid").alias("recid")).distinct()
              .select("recid", F.lit(True).alias("_act")))
    # Lookup ids are unique, so the left joins never multiply tickets.
    j = (sd.join(src, "sd_source_lists_recid", "left")
         .join(con, "requestor_contacts_recid", "left")
         .join(dep, "dept_hierarchy_recid", "left")
         .join(active, "recid", "left"))
    reason = (F.when(F.col("sd_source_lists_recid").isNull(), "null_source")
              .when(F.col("_src").isNull(), "unknown_source")
              .when(F.col("requestor_contacts_recid").isNull(), "null_requester")
              .when(F.col("_con").isNull(), "unknown_requester")
              .when(F.col("dept_hierarchy_recid").isNull(), "null_department")
              .when(F.col("_dep").isNull(), "unknown_department")
              .when(F.col("_act").isNull(), "no_activity"))
    return j.select("recid", "sd_number", reason.alias("reason")).where(F.col("reason").isNotNull())


def orphan_activity_frame(t: TicketTables) -> DataFrame:
    """Activity rows whose ticket id is null or matches no ticket."""
    known = t.service_desk.select(F.col("recid").alias("service_desk_recid"))
    a = t.activity
    nulls = a.where(F.col("service_desk_recid").isNull()).withColumn("reason", F.lit("null_ticket"))
    unknown = (a.where(F.col("service_desk_recid").isNotNull())
               .join(known, "service_desk_recid", "left_anti")
               .withColumn("reason", F.lit("unknown_ticket")))
    return nulls.unionByName(unknown)


def bill_quarantine_frame(bills: DataFrame) -> DataFrame:
    """Every bill left out of the clean history, with the first reason."""
    return (bills.select("recid", "account_recid", "bill_date", series.exclusion_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def default_side_dir(spark: SparkSession) -> str:
    """A new folder below the cluster's shared checkpoint folder, so that no run replaces what another returned."""
    return f"{shared_checkpoint_dir(spark)}/deskmetrics_quarantine-{uuid.uuid4().hex}"


def _side_table(side_dir: str, name: str) -> str:
    return f"{side_dir.rstrip('/')}/{name}.parquet"


def ticket_join_quarantine_report(spark: SparkSession, source, side_dir: str | None = None) -> DataFrame:
    """Tickets the reports drop, with the reason; also written as side tables.

    The quarantined tickets go to ``<side_dir>/ticket_quarantine.parquet``
    and activity rows with a null or unknown ticket id to
    ``<side_dir>/orphan_activity.parquet`` (replaced if they exist; by
    default in a new folder below the shared checkpoint folder); the returned frame reads
    the written ticket table back.
    """
    side_dir = side_dir or default_side_dir(spark)
    t = TicketTables.read(spark, source)
    q = ticket_quarantine_frame(t)
    path = _side_table(side_dir, "ticket_quarantine")
    q.write.mode("overwrite").parquet(path)
    orphan_activity_frame(t).write.mode("overwrite").parquet(_side_table(side_dir, "orphan_activity"))
    return spark.read.parquet(path)


def bill_quarantine_report(spark: SparkSession, source, side_dir: str | None = None) -> DataFrame:
    """Bills the clean history excludes, with the reason; also written as a side table."""
    q = bill_quarantine_frame(read_bills(spark, source))
    path = _side_table(side_dir or default_side_dir(spark), "bill_quarantine")
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------- expected SQL

TICKET_JOIN_QUARANTINE_SQL = """
WITH j AS (
  SELECT s.recid, s.sd_number,
    CASE WHEN s.sd_source_lists_recid IS NULL THEN 'null_source'
         WHEN NOT EXISTS (SELECT 1 FROM lists l WHERE l.recid = s.sd_source_lists_recid) THEN 'unknown_source'
         WHEN s.requestor_contacts_recid IS NULL THEN 'null_requester'
         WHEN NOT EXISTS (SELECT 1 FROM contacts c WHERE c.recid = s.requestor_contacts_recid) THEN 'unknown_requester'
         WHEN (SELECT c.dept_hierarchy_recid FROM contacts c WHERE c.recid = s.requestor_contacts_recid) IS NULL THEN 'null_department'
         WHEN NOT EXISTS (SELECT 1 FROM contacts c JOIN dept_hierarchy d ON d.recid = c.dept_hierarchy_recid
                          WHERE c.recid = s.requestor_contacts_recid) THEN 'unknown_department'
         WHEN NOT EXISTS (SELECT 1 FROM service_desk_activity a WHERE a.service_desk_recid = s.recid) THEN 'no_activity'
    END AS reason
  FROM service_desk s)
SELECT recid, sd_number, reason FROM j WHERE reason IS NOT NULL"""

BILL_QUARANTINE_SQL = """
SELECT recid, account_recid, bill_date,
  CASE WHEN test_bill IS NOT NULL AND test_bill <> 0 THEN 'test_bill'
       WHEN test_bill IS NULL THEN 'null_test_flag'
       WHEN total IS NULL THEN 'null_total'
       WHEN trunc(total) <= 0 THEN 'not_positive' END AS reason
FROM bills
WHERE NOT (test_bill IS NOT NULL AND test_bill = 0 AND total IS NOT NULL AND trunc(total) > 0)
   OR test_bill IS NULL OR total IS NULL"""
