"""Billing totals, past and expected, by customer, service and department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators import series as ops
from deskmetrics.plans.forecast_reports import billing_forecast_report
from deskmetrics.session import checkpointed
from deskmetrics.sources.tables import read_bills, read_table


def departments_above(dept: DataFrame) -> DataFrame:
    """Every department ``below`` with each one ``above`` it, at any distance.

    Each pass doubles the distance covered, so deep trees take few passes.
    In a loop of departments each is above all the others, never above itself.
    """
    pairs = checkpointed(dept.select(F.col("recid").alias("below"), F.col("parent_recid").alias("above"))
                         .where("below is not null and above is not null").distinct())
    count = pairs.count()
    while True:
        further = pairs.alias("a").join(pairs.alias("b"), F.col("a.above") == F.col("b.below")).select("a.below", "b.above")
        pairs = checkpointed(pairs.union(further).distinct())
        before, count = count, pairs.count()
        if count == before:
            return pairs.where("below <> above")


def rollup_totals(totals: DataFrame, accounts: DataFrame, dept: DataFrame) -> DataFrame:
    """``totals`` (``account_recid, bill_date, total``) per month by customer, service and department.

    ``own_total`` is the member's own; a department's ``total`` also holds all
    departments below it.  Totals are summed per account and month before they meet the
    accounts, and unlisted accounts count under a null member.
    """
    monthly = totals.groupBy("account_recid", F.trunc("bill_date", "month").alias("month")).agg(F.sum("total").alias("total"))
    listed = accounts.select(F.col("recid").alias("account_recid"), F.array(*[
        F.struct(F.lit(name).alias("grouping"), F.col(column).cast("string").alias("member")) for name, column in (
            ("customer", "customer_contacts_recid"), ("service", "service"), ("department", "dept_hierarchy_recid"))]).alias("groups"))
    unlisted = F.array(*[F.struct(F.lit(name).alias("grouping"), F.lit(None).cast("string").alias("member"))
                         for name in ("customer", "service", "department")])
    own = (monthly.join(listed, "account_recid", "left")
           .select("month", "total", F.explode(F.coalesce("groups", unlisted)).alias("g"))
           .groupBy("g.grouping", "g.member", "month").agg(F.sum("total").alias("own_total")))
    # A member's own total counts for itself and, in a department, for all departments above.
    above = departments_above(dept).groupBy(F.col("below").cast("string").alias("member")).agg(
        F.collect_set(F.col("above").cast("string")).alias("above")).withColumn("grouping", F.lit("department"))
    counted = F.concat(F.array(F.struct(F.col("member").alias("member"), F.col("own_total").alias("own"))), F.coalesce(
        F.transform("above", lambda a: F.struct(a.alias("member"), (F.col("own_total") * 0).alias("own"))), F.array()))
    return (own.join(above, ["grouping", "member"], "left").select("grouping", "month", "own_total", F.explode(counted).alias("c"))
            .groupBy("grouping", "c.member", "month").agg(F.sum("c.own").alias("own_total"), F.sum("own_total").alias("total"))
            .select("grouping", "member", "month", "own_total", "total"))


def bill_totals_rollup_report(spark: SparkSession, source) -> DataFrame:
    """Monthly clean billing by customer, service and department, with the departments below each."""
    return rollup_totals(ops.clean_bills(read_bills(spark, source)), read_table(spark, source, "accounts"),
                         read_table(spark, source, "dept_hierarchy"))


def bill_forecast_rollup_report(spark: SparkSession, source, status_dir: str | None = None) -> DataFrame:
    """Next year's expected billing by customer, service and department, from every account's own forecast.

    Accounts without a fitted model add nothing; their status is stored (see ``forecast_reports.recorded``).
    """
    ahead = billing_forecast_report(spark, source, status_dir=status_dir).where("kind = 'forecast'")
    return rollup_totals(ahead, read_table(spark, source, "accounts"), read_table(spark, source, "dept_hierarchy"))


# DuckDB SQL over the raw tables.
BILL_TOTALS_ROLLUP_SQL = """
WITH RECURSIVE up(below, above) AS (
  SELECT recid, parent_recid FROM dept_hierarchy WHERE parent_recid IS NOT NULL
  UNION SELECT up.below, d.parent_recid FROM up JOIN dept_hierarchy d ON d.recid = up.above WHERE d.parent_recid IS NOT NULL),
b AS (SELECT a.customer_contacts_recid AS customer, a.service, a.dept_hierarchy_recid AS dept,
             CAST(date_trunc('month', bill_date) AS DATE) AS month, CAST(trunc(total) AS BIGINT) AS total
      FROM bills LEFT JOIN accounts a ON a.recid = account_recid WHERE test_bill = 0 AND trunc(total) > 0),
r AS (SELECT 'customer' AS grouping, CAST(customer AS VARCHAR) AS member, month, total AS own, total FROM b
      UNION ALL SELECT 'service', service, month, total, total FROM b
      UNION ALL SELECT 'department', CAST(dept AS VARCHAR), month, total, total FROM b
      UNION ALL SELECT 'department', CAST(above AS VARCHAR), month, 0, total FROM b JOIN up ON below = dept AND below <> above)
SELECT grouping, member, month, CAST(sum(own) AS BIGINT) AS own_total, CAST(sum(total) AS BIGINT) AS total
FROM r GROUP BY ALL"""
