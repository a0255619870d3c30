"""The year-over-year billing reports.

``year`` is a four-digit year and ``month`` a month number; the prior
period is the same month of ``year - 1``.  Single-period reports read only
the two periods they need: the period predicate reaches the Parquet scan
(or prunes the partitions of a lake table partitioned by period).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import growth, percent_of_prior
from deskmetrics.operators import billing as ops
from deskmetrics.sources.tables import read_bill_details, read_bills

DEFAULT_YEAR = 2020
DEFAULT_MONTH = 5


def _two_period_costs(bill_details: DataFrame, year: int, month: int) -> DataFrame:
    lines = ops.counted_lines(bill_details, [(year, month), (year - 1, month)])
    return ops.cost_by_period_category(lines)


def cost_by_category_frame(bill_details: DataFrame, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    costs = ops.cost_by_period_category(ops.counted_lines(bill_details, [(year, month)]))
    return costs.select("category", F.col("cost_exact").cast("double").alias("cost"), "lines")


def yoy_category_change_frame(bill_details: DataFrame, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    costs = _two_period_costs(bill_details, year, month)
    return ops.align_prior_year(costs).select("category", "ty_cost", "ly_cost", "percent_of_prior")


def yoy_total_growth_frame(bill_details: DataFrame, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    """One row, even when a period has no counted lines (its total is null)."""
    lines = ops.counted_lines(bill_details, [(year, month), (year - 1, month)])
    totals = lines.agg(
        F.sum(F.when(F.col("bill_year") == year, F.col("cost"))).alias("ty"),
        F.sum(F.when(F.col("bill_year") == year - 1, F.col("cost"))).alias("ly"))
    return totals.select(F.col("ty").cast("double").alias("ty_total"),
                         F.col("ly").cast("double").alias("ly_total"),
                         growth("ty", "ly").alias("growth"))


def category_share_frame(bill_details: DataFrame, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    shares = ops.with_period_share(_two_period_costs(bill_details, year, month))
    return shares.select("bill_year", "category", "cost", "period_total", "share")


def billing_yoy_frame(bill_details: DataFrame, periods=((DEFAULT_YEAR, DEFAULT_MONTH),)) -> DataFrame:
    """The whole report for each ``(year, month)``, in long form: period, ``section, label, value``.

    Bill lines are read once.  Costs per category are paired with those of the
    prior year and gathered per month - one small row for each category - and
    each month then gives its rows.  A month without counted lines still has
    its growth row.
    """
    periods = sorted({(int(y), int(m)) for y, m in periods})
    lines = ops.counted_lines(bill_details, periods + [(y - 1, m) for y, m in periods])
    months = (ops.with_prior_year(ops.cost_by_period_category(lines)).groupBy(*ops.PERIOD)
              .agg(F.sum("ty_exact").alias("ty"), F.sum("ly_exact").alias("ly"),
                   F.collect_list(F.struct("category", "ty_exact", "ly_exact")).alias("categories")))
    asked = bill_details.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(y).alias("bill_year"), F.lit(m).alias("bill_month")) for y, m in periods])))

    def row(section: str, label, value) -> F.Column:
        return F.struct(F.lit(section).alias("section"), label.alias("label"), value.alias("value"))

    def shares(section: str, part: str, total: str) -> F.Column:
        present = F.filter("categories", lambda c: c[part].isNotNull())
        return F.transform(present, lambda c: row(section, c["category"], F.try_divide(
            c[part].cast("double"), F.col(total).cast("double"))))

    shared = F.filter("categories", lambda c: c["ty_exact"].isNotNull() & c["ly_exact"].isNotNull())
    percent = F.transform(shared, lambda c: row("percent_of_prior", c["category"], percent_of_prior(c["ty_exact"], c["ly_exact"])))
    rows = F.concat(F.array(row("growth", F.lit("total"), growth("ty", "ly"))), *[
        F.coalesce(part, F.array()) for part in (
            percent, shares("share_current", "ty_exact", "ty"), shares("share_prior", "ly_exact", "ly"))])
    return (F.broadcast(asked).join(months, list(ops.PERIOD), "left")
            .select(*ops.PERIOD, F.explode(rows).alias("r")).select(*ops.PERIOD, "r.section", "r.label", "r.value"))


def yoy_all_periods_frame(bill_details: DataFrame) -> DataFrame:
    costs = ops.cost_by_period_category(ops.counted_lines(bill_details))
    return ops.align_prior_year(costs).select(
        "bill_year", "bill_month", "category", "ty_cost", "ly_cost", "percent_of_prior")


def category_share_all_periods_frame(bill_details: DataFrame) -> DataFrame:
    costs = ops.cost_by_period_category(ops.counted_lines(bill_details))
    return ops.with_period_share(costs).select(
        "bill_year", "bill_month", "category", "cost", "period_total", "share")


def yoy_growth_all_periods_frame(bill_details: DataFrame) -> DataFrame:
    lines = ops.counted_lines(bill_details)
    totals = lines.groupBy(*ops.PERIOD).agg(F.sum("cost").alias("cost_exact"))
    return ops.growth_against_prior(totals)


# ---------------------------------------------------------------- reports


def cost_by_category_report(spark: SparkSession, source, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    """Total positive cost and line count per revenue category for one month."""
    return cost_by_category_frame(read_bill_details(spark, source), year, month)


def yoy_category_change_report(spark: SparkSession, source, year=DEFAULT_YEAR,
                               month=DEFAULT_MONTH) -> DataFrame:
    """This year's cost as a percentage of last year's, per shared category."""
    return yoy_category_change_frame(read_bill_details(spark, source), year, month)


def yoy_total_growth_report(spark: SparkSession, source, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    """Total positive cost of a month against the same month a year earlier."""
    return yoy_total_growth_frame(read_bill_details(spark, source), year, month)


def category_share_report(spark: SparkSession, source, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    """Each category's share of the month's and the prior year's month's cost."""
    return category_share_frame(read_bill_details(spark, source), year, month)


def billing_yoy_report(spark: SparkSession, source, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    """Percent of prior, both months' shares and total growth in one result."""
    return billing_yoy_frame(read_bill_details(spark, source), [(year, month)]).drop(*ops.PERIOD)


def yoy_all_periods_report(spark: SparkSession, source) -> DataFrame:
    """Percent of prior per category for every month that has a prior-year month."""
    return yoy_all_periods_frame(read_bill_details(spark, source))


def category_share_all_periods_report(spark: SparkSession, source) -> DataFrame:
    """Each category's share of total positive cost for every month."""
    return category_share_all_periods_frame(read_bill_details(spark, source))


def yoy_growth_all_periods_report(spark: SparkSession, source) -> DataFrame:
    """Total positive cost growth against the prior year for every month."""
    return yoy_growth_all_periods_frame(read_bill_details(spark, source))


def bill_line_reconciliation_report(spark: SparkSession, source) -> DataFrame:
    """Every bill's total against the sum of its lines, with bills without lines and lines without a bill.

    Lines are summed per bill, credits netted, before they meet the bills, so both sides have one row per id.
    """
    lines = (read_bill_details(spark, source).select("recid", "bills_recid", "cost").distinct().groupBy("bills_recid")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("cost").alias("line_total")))
    bills = read_bills(spark, source).select(F.col("recid").alias("bills_recid"), "account_recid", "test_bill", "total",
                                             F.lit(True).alias("billed"))
    both = bills.join(lines, "bills_recid", "full").select(
        "bills_recid", "account_recid", F.col("test_bill").cast("int").alias("test_bill"), "total",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("line_total", F.lit(0)).cast("decimal(28,2)").alias("line_total"), "billed")
    difference = (F.col("total") - F.col("line_total")).cast("decimal(28,2)")
    status = (F.when(F.col("billed").isNull(), "no_bill").when(F.col("lines") == 0, "no_lines")
              .when(F.col("total").isNull(), "no_total").when(difference == 0, "equal").otherwise("different"))
    return both.select("bills_recid", "account_recid", "test_bill", "total", "lines", "line_total",
                       difference.alias("difference"), status.alias("status"))


# ------------------------------------------------------- expected SQL
# DuckDB SQL over the raw tables for the default parameters (May 2020).

_LINES_SQL = """
lines AS (SELECT DISTINCT recid, bill_year, bill_month, revenue_object_code_desc AS category, cost
          FROM bill_details WHERE revenue_object_code_desc IS NOT NULL AND cost > 0),
costs AS (SELECT bill_year, bill_month, category, sum(cost) AS cost_exact, count(*) AS lines
          FROM lines GROUP BY bill_year, bill_month, category)"""

COST_BY_CATEGORY_SQL = f"""
WITH {_LINES_SQL}
SELECT category, CAST(cost_exact AS DOUBLE) AS cost, lines
FROM costs WHERE bill_year = 2020 AND bill_month = 5"""

YOY_ALL_PERIODS_SQL = f"""
WITH {_LINES_SQL}
SELECT t.bill_year, t.bill_month, t.category,
       CAST(t.cost_exact AS DOUBLE) AS ty_cost, CAST(l.cost_exact AS DOUBLE) AS ly_cost,
       CAST(t.cost_exact AS DOUBLE) / CAST(l.cost_exact AS DOUBLE) * 100 AS percent_of_prior
FROM costs t JOIN costs l
  ON l.bill_year = t.bill_year - 1 AND l.bill_month = t.bill_month AND l.category = t.category"""

YOY_CATEGORY_CHANGE_SQL = f"""
SELECT category, ty_cost, ly_cost, percent_of_prior FROM ({YOY_ALL_PERIODS_SQL})
WHERE bill_year = 2020 AND bill_month = 5"""

CATEGORY_SHARE_ALL_PERIODS_SQL = f"""
WITH {_LINES_SQL},
s AS (SELECT *, sum(cost_exact) OVER (PARTITION BY bill_year, bill_month) AS total FROM costs)
SELECT bill_year, bill_month, category, CAST(cost_exact AS DOUBLE) AS cost,
       CAST(total AS DOUBLE) AS period_total,
       CAST(cost_exact AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM s"""

CATEGORY_SHARE_SQL = f"""
SELECT bill_year, category, cost, period_total, share FROM ({CATEGORY_SHARE_ALL_PERIODS_SQL})
WHERE bill_month = 5 AND bill_year IN (2020, 2019)"""

YOY_GROWTH_ALL_PERIODS_SQL = f"""
WITH {_LINES_SQL},
t AS (SELECT bill_year, bill_month, sum(cost_exact) AS total FROM costs GROUP BY bill_year, bill_month)
SELECT a.bill_year, a.bill_month, CAST(a.total AS DOUBLE) AS ty_total, CAST(b.total AS DOUBLE) AS ly_total,
       CAST(a.total AS DOUBLE) / CAST(b.total AS DOUBLE) - 1 AS growth
FROM t a JOIN t b ON b.bill_year = a.bill_year - 1 AND b.bill_month = a.bill_month"""

YOY_TOTAL_GROWTH_SQL = f"""
WITH {_LINES_SQL}
SELECT CAST(sum(cost_exact) FILTER (WHERE bill_year = 2020) AS DOUBLE) AS ty_total,
       CAST(sum(cost_exact) FILTER (WHERE bill_year = 2019) AS DOUBLE) AS ly_total,
       CAST(sum(cost_exact) FILTER (WHERE bill_year = 2020) AS DOUBLE)
         / CAST(sum(cost_exact) FILTER (WHERE bill_year = 2019) AS DOUBLE) - 1 AS growth
FROM costs WHERE bill_month = 5"""

BILLING_YOY_REPORT_SQL = f"""
SELECT 'percent_of_prior' AS section, category AS label, percent_of_prior AS value
FROM ({YOY_CATEGORY_CHANGE_SQL})
UNION ALL SELECT 'share_current', category, share FROM ({CATEGORY_SHARE_SQL}) WHERE bill_year = 2020
UNION ALL SELECT 'share_prior', category, share FROM ({CATEGORY_SHARE_SQL}) WHERE bill_year = 2019
UNION ALL SELECT 'growth', 'total', growth FROM ({YOY_TOTAL_GROWTH_SQL})"""

BILL_LINE_RECONCILIATION_SQL = """
WITH l AS (SELECT bills_recid, count(*) AS lines, coalesce(sum(cost), 0) AS line_total
           FROM (SELECT DISTINCT recid, bills_recid, cost FROM bill_details) GROUP BY bills_recid),
j AS (SELECT coalesce(b.recid, l.bills_recid) AS bills_recid, b.account_recid, b.test_bill, b.total, b.recid AS billed,
             coalesce(l.lines, 0) AS lines, CAST(coalesce(l.line_total, 0) AS DECIMAL(28, 2)) AS line_total
      FROM bills b FULL JOIN l ON b.recid = l.bills_recid)
SELECT bills_recid, account_recid, test_bill, total, lines, line_total,
       CAST(total - line_total AS DECIMAL(28, 2)) AS difference,
       CASE WHEN billed IS NULL THEN 'no_bill' WHEN lines = 0 THEN 'no_lines' WHEN total IS NULL THEN 'no_total'
            WHEN total = line_total THEN 'equal' ELSE 'different' END AS status
FROM j"""
