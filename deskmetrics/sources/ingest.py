"""Copying operational tables into lake tables.

The jobs check every required column before writing anything, remove
re-delivered rows (rows that repeat a ``recid``), and write Parquet with
``mode("overwrite")``: a rerun, or a restart after a stop, replaces the
earlier output, so each table ends up written exactly once.  Spark's file
committer publishes a table only when its job commits.

Bill lines are written partitioned by ``bill_year`` and ``bill_month``.
They are range-partitioned on ``(bill_year, bill_month, recid)`` first:
sampling balances the tasks even when periods differ in size, copies of a
line meet in one task to be removed there, and each task writes into only
one or two period folders instead of a small file in every period.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators.billing import PERIOD, period_filter
from deskmetrics.session import shared_checkpoint_dir, tasks_for
from deskmetrics.sources.tables import BILLING_TABLES, TICKET_TABLES, read_table

LAKE_FOLDER = "deskmetrics_lake"


def default_lake_dir(spark: SparkSession) -> str:
    """A new lake root below the cluster's shared checkpoint folder."""
    return f"{shared_checkpoint_dir(spark)}/{LAKE_FOLDER}-{uuid.uuid4().hex}"


def lake_path(lake_dir: str, table: str) -> str:
    return f"{lake_dir.rstrip('/')}/{table}.parquet"


def _counts(name: str, read: DataFrame, written: DataFrame) -> DataFrame:
    """``(table_name, rows_read, rows_written)`` as one lazily counted row, for empty tables too."""
    r = read.select(F.lit(1).alias("r"), F.lit(0).alias("w"))
    w = written.select(F.lit(0).alias("r"), F.lit(1).alias("w"))
    total = r.unionByName(w).agg(F.sum("r").alias("r"), F.sum("w").alias("w"))
    return total.select(F.lit(name).alias("table_name"), F.coalesce("r", F.lit(0)).cast("long").alias("rows_read"),
                        F.coalesce("w", F.lit(0)).cast("long").alias("rows_written"))


def dedupe_bill_lines(lines: DataFrame) -> DataFrame:
    """Bill lines with each ``recid`` once, range-partitioned by period.

    Copies of a line are identical, so ``distinct`` removes exactly them;
    the range partitioning on ``(period, recid)`` already clusters copies,
    so the de-duplication adds no second shuffle.  There are more ranges the more lines there are.
    """
    return lines.repartitionByRange(tasks_for(lines, at_most=4), *PERIOD, "recid").distinct()


def ingest_ticket_tables(spark: SparkSession, source, lake_dir: str | None = None) -> DataFrame:
    """Copy the five ticket tables into the lake; report rows read and written.

    Activity rows repeating a ``recid`` are written once; the other tables
    are copied as they are.  All schemas are checked before the first write.
    """
    lake_dir = lake_dir or default_lake_dir(spark)
    tables = {name: read_table(spark, source, name) for name in TICKET_TABLES}
    results = []
    for name, df in tables.items():
        # Re-delivered activity rows are identical copies of a row.
        out = df.repartition(tasks_for(df), "recid").distinct() if name == "service_desk_activity" else df
        out.write.mode("overwrite").parquet(lake_path(lake_dir, name))
        results.append(_counts(name, df, spark.read.schema(df.schema).parquet(lake_path(lake_dir, name))))
    return reduce(DataFrame.unionByName, results)


def ingest_billing_tables(spark: SparkSession, source, lake_dir: str | None = None) -> DataFrame:
    """Copy bills and bill lines into the lake; bill lines partitioned by period."""
    lake_dir = lake_dir or default_lake_dir(spark)
    bills, lines = (read_table(spark, source, name) for name in BILLING_TABLES)
    bills.write.mode("overwrite").parquet(lake_path(lake_dir, "bills"))
    (dedupe_bill_lines(lines).write.mode("overwrite").partitionBy(*PERIOD)
     .parquet(lake_path(lake_dir, "bill_details")))
    return _counts("bills", bills, spark.read.schema(bills.schema).parquet(lake_path(lake_dir, "bills"))).unionByName(
        _counts("bill_details", lines, spark.read.schema(lines.schema).parquet(lake_path(lake_dir, "bill_details"))))


class MissingPeriodError(ValueError):
    """A requested billing period has no rows in the source."""


def reload_bill_periods(spark: SparkSession, source, periods, lake_dir: str | None = None) -> DataFrame:
    """Replace the lake partitions of the requested periods from the source.

    Every requested period must have source rows; otherwise the job fails
    naming the period before anything is written.  Other periods are left
    untouched (dynamic partition overwrite).  Returns one row per requested
    period: ``lines`` written and their ``positive_cost``.
    """
    lake_dir = lake_dir or default_lake_dir(spark)
    wanted = sorted({(int(y), int(m)) for y, m in periods})
    if not wanted:
        raise ValueError("no periods requested")
    lines = read_table(spark, source, "bill_details").where(period_filter(wanted))
    # One row per requested period that exists: a bounded, tiny result.
    present = {(r[0], r[1]) for r in lines.select(*PERIOD).distinct().collect()}
    missing = [p for p in wanted if p not in present]
    if missing:
        y, m = missing[0]
        raise MissingPeriodError(f"billing period {y:04d}-{m:02d} has no bill lines in the source")
    target = lake_path(lake_dir, "bill_details")
    (dedupe_bill_lines(lines).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PERIOD).parquet(target))
    written = spark.read.parquet(target).where(period_filter(wanted))
    return (written.groupBy(*PERIOD)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.when(F.col("cost") > 0, F.col("cost"))).cast("decimal(28,2)").alias("positive_cost"))
            .select(F.col("bill_year").cast("int"), F.col("bill_month").cast("int"), "lines", "positive_cost"))


def bill_table_name(year: int, month: int) -> str:
    """The operational table that holds a month's bill lines: ``BILL_DETAILS_<yy><mm>``."""
    if not (2000 <= year <= 2099 and 1 <= month <= 12):
        raise ValueError(f"no monthly table for {year}-{month}")
    return f"BILL_DETAILS_{year % 100:02d}{month:02d}"


def load_monthly_bill_tables(spark: SparkSession, source_dir: str, periods=None, lake_dir: str | None = None,
                             layout: str = "{table}.parquet") -> DataFrame:
    """Load bill lines kept in one table per month into one lake dataset with each line's billing period.

    The billing reports run on ``lake_dir`` afterwards.  ``periods`` are
    ``(year, month)`` pairs, by default all months that have a table; a
    requested month without one fails the load before anything is written.
    ``layout`` says where below ``source_dir`` a table lies.  Returns one row per table: rows
    read, distinct lines written and their positive cost.
    """
    lake_dir = lake_dir or default_lake_dir(spark)
    root = f"{source_dir.rstrip('/')}/{layout}"
    files = spark.read.parquet(root.format(table="BILL_DETAILS_[0-9][0-9][0-9][0-9]")).inputFiles()
    found = {m[0] for m in (re.search(r"BILL_DETAILS_\d{2}(0[1-9]|1[0-2])(?!\d)", f) for f in files) if m}
    names = sorted(found if periods is None else {bill_table_name(int(y), int(m)) for y, m in periods})
    missing = [name for name in names if name not in found]
    if missing or not names:
        raise MissingPeriodError(f"bill table {missing[0]} does not exist" if missing else "no bill tables to load")

    digits = F.regexp_extract("_metadata.file_path", r"BILL_DETAILS_(\d{4})", 1)
    lines = spark.read.parquet(*[root.format(table=name) for name in names]).withColumns({
        "bill_year": (F.substring(digits, 1, 2).cast("int") + 2000), "bill_month": F.substring(digits, 3, 2).cast("int")})
    target = lake_path(lake_dir, "bill_details")
    dedupe_bill_lines(lines).write.mode("overwrite").partitionBy(*PERIOD).parquet(target)

    cost = F.sum(F.when(F.col("cost") > 0, F.col("cost"))).cast("decimal(28,2)")
    read = lines.groupBy(*PERIOD).agg(F.count("*").alias("rows_read"))
    written = spark.read.schema(lines.schema).parquet(target).groupBy(*PERIOD).agg(
        F.count("*").alias("rows_written"), cost.alias("positive_cost"))
    tables = spark.createDataFrame([(n, 2000 + int(n[-4:-2]), int(n[-2:])) for n in names],
                                   "table_name string, bill_year int, bill_month int")
    return tables.join(read, list(PERIOD), "left").join(written, list(PERIOD), "left").select(
        "table_name", *PERIOD, F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"), "positive_cost")


DEFAULT_RELOAD_PERIODS = ((2020, 5), (2019, 5))


def ingest_ticket_tables_report(spark: SparkSession, source) -> DataFrame:
    """Copy the ticket tables into the lake below the shared checkpoint folder."""
    return ingest_ticket_tables(spark, source)


def ingest_billing_tables_report(spark: SparkSession, source) -> DataFrame:
    """Copy the billing tables into the lake below the shared checkpoint folder."""
    return ingest_billing_tables(spark, source)


def bill_period_reload_report(spark: SparkSession, source, periods=DEFAULT_RELOAD_PERIODS) -> DataFrame:
    """Reload May 2020 and May 2019 (by default) into the lake's bill lines."""
    return reload_bill_periods(spark, source, periods)


# ------------------------------------------------------- expected SQL

INGEST_TICKET_TABLES_SQL = """
SELECT 'service_desk' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM service_desk
UNION ALL SELECT 'service_desk_activity', count(*), count(DISTINCT recid) FROM service_desk_activity
UNION ALL SELECT 'lists', count(*), count(*) FROM lists
UNION ALL SELECT 'contacts', count(*), count(*) FROM contacts
UNION ALL SELECT 'dept_hierarchy', count(*), count(*) FROM dept_hierarchy"""

INGEST_BILLING_TABLES_SQL = """
SELECT 'bills' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM bills
UNION ALL SELECT 'bill_details', count(*), count(DISTINCT recid) FROM bill_details"""

BILL_PERIOD_RELOAD_SQL = """
WITH l AS (SELECT DISTINCT recid, bill_year, bill_month, cost FROM bill_details
           WHERE bill_month = 5 AND bill_year IN (2020, 2019))
SELECT CAST(bill_year AS INTEGER) AS bill_year, CAST(bill_month AS INTEGER) AS bill_month,
       count(*) AS lines, CAST(sum(cost) FILTER (WHERE cost > 0) AS DECIMAL(28, 2)) AS positive_cost
FROM l GROUP BY bill_year, bill_month"""
