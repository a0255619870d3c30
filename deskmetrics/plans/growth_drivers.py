"""What is behind each month's billing growth over the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.operators import billing as ops
from deskmetrics.session import tasks_for
from deskmetrics.sources.tables import check_schema, read_bill_details, read_bills


def billing_growth_drivers_report(spark: SparkSession, source) -> DataFrame:
    """Each month's costs beside those of the same month a year earlier, per category and reason for the difference.

    ``driver`` says whether an account came or went (``account_gained``, ``account_lost``), took up or gave up the category
    (``category_added``, ``category_dropped``) or only pays something else for it (``changed``).  Lines whose bill is unknown are ``no_account``.
    A month's rows add up to its totals in the growth report.  Lines are summed per account, month and category before years are compared;
    all of an account's lines for one calendar month, whatever the year, meet in one task for that.
    """
    lines = check_schema(read_bill_details(spark, source), "bill_details", {"bills_recid": "integral"})
    tasks = tasks_for(lines)
    lines = ops.filter_positive_amount(lines.where("revenue_object_code_desc is not null")).select(
        "recid", "bills_recid", *ops.PERIOD, F.col("revenue_object_code_desc").alias("category"), "cost").repartition(tasks, "bills_recid").distinct()
    bills = read_bills(spark, source).select(F.col("recid").alias("bills_recid"), F.col("account_recid").alias("account"), F.lit(True).alias("known"))
    costs = lines.join(bills, "bills_recid", "left").withColumn("known", F.coalesce("known", F.lit(False))).repartition(
        tasks, "bill_month", "known", "account").groupBy(*ops.PERIOD, "known", "account", "category").agg(F.sum("cost").alias("cost_exact"))
    both = ops.with_prior_year(costs, ("known", "account", "category"))
    months = both.groupBy(*ops.PERIOD).agg(F.count("ty_exact").alias("ty"), F.count("ly_exact").alias("ly")).where("ty > 0 and ly > 0")
    account = Window.partitionBy(*ops.PERIOD, "known", "account")
    driver = (F.when(~F.col("known"), F.lit("no_account"))
              .when(F.count("ly_exact").over(account) == 0, F.lit("account_gained")).when(F.count("ty_exact").over(account) == 0, F.lit("account_lost"))
              .when(F.col("ly_exact").isNull(), F.lit("category_added")).when(F.col("ty_exact").isNull(), F.lit("category_dropped"))
              .otherwise(F.lit("changed")))

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)")

    found = both.join(months.select(*ops.PERIOD), list(ops.PERIOD), "left_semi").withColumn("driver", driver)
    return found.groupBy(*ops.PERIOD, "category", "driver").agg(
        F.count_if("known").alias("accounts"), total("ly_exact").alias("ly_cost"), total("ty_exact").alias("ty_cost")).withColumn(
        "difference", (F.col("ty_cost") - F.col("ly_cost")).cast("decimal(28,2)"))


# DuckDB SQL over the raw tables.
BILLING_GROWTH_DRIVERS_SQL = """
WITH l AS (SELECT DISTINCT d.recid, d.bill_year, d.bill_month, d.revenue_object_code_desc AS category, d.cost, b.recid IS NOT NULL AS known, b.account_recid AS account
           FROM bill_details d LEFT JOIN bills b ON d.bills_recid = b.recid WHERE d.revenue_object_code_desc IS NOT NULL AND d.cost > 0),
months AS (SELECT DISTINCT a.bill_year, a.bill_month FROM l a JOIN l b ON a.bill_year = b.bill_year + 1 AND a.bill_month = b.bill_month),
pairs AS (
  SELECT m.bill_year, m.bill_month, l.known, l.account, l.category,
         sum(cost) FILTER (l.bill_year = m.bill_year) AS ty, sum(cost) FILTER (l.bill_year < m.bill_year) AS ly
  FROM months m JOIN l ON l.bill_month = m.bill_month AND l.bill_year IN (m.bill_year, m.bill_year - 1) GROUP BY ALL),
driven AS (
  SELECT *, CASE WHEN NOT known THEN 'no_account' WHEN count(ly) OVER a = 0 THEN 'account_gained' WHEN count(ty) OVER a = 0 THEN 'account_lost'
                 WHEN ly IS NULL THEN 'category_added' WHEN ty IS NULL THEN 'category_dropped' ELSE 'changed' END AS driver
  FROM pairs WINDOW a AS (PARTITION BY bill_year, bill_month, known, account))
SELECT CAST(bill_year AS INTEGER) AS bill_year, CAST(bill_month AS INTEGER) AS bill_month, category, driver, count(DISTINCT account) AS accounts,
       CAST(coalesce(sum(ly), 0) AS DECIMAL(28, 2)) AS ly_cost, CAST(coalesce(sum(ty), 0) AS DECIMAL(28, 2)) AS ty_cost,
       CAST(coalesce(sum(ty), 0) - coalesce(sum(ly), 0) AS DECIMAL(28, 2)) AS difference
FROM driven GROUP BY ALL"""
