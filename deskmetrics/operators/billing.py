"""Building blocks for the year-over-year billing reports.

Bill lines are counted one by one: a line counts when it has a category
and a positive cost, so credits are dropped, never netted.  Sums are
exact decimals and become doubles only at the end, which keeps results
independent of partitioning.

Copies of a line share its ``recid`` and are identical.  They are removed
with a shuffle keyed on the line (even whatever the category mix) before
the per-category aggregate, which is then partially aggregated map-side so the dominant
category ("a third of all lines") costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import growth, percent_of_prior

PERIOD = ("bill_year", "bill_month")


def period_filter(periods) -> F.Column:
    """``(bill_year, bill_month)`` in the given periods, as a pushable predicate."""
    periods = sorted(set((int(y), int(m)) for y, m in periods))
    conds = [(F.col("bill_year") == y) & (F.col("bill_month") == m) for y, m in periods]
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def filter_positive_amount(df: DataFrame, column: str = "cost") -> DataFrame:
    """Rows whose amount is above zero; zero, negative and null amounts drop."""
    return df.where(F.col(column) > 0)


def counted_lines(bill_details: DataFrame, periods=None) -> DataFrame:
    """Lines that count: category set, cost above zero, each ``recid`` once.

    The filters run before the de-duplication so that they reach the scan
    (and prune partitions of a period-partitioned lake table).
    """
    lines = bill_details
    if periods is not None:
        lines = lines.where(period_filter(periods))
    lines = filter_positive_amount(lines.where(F.col("revenue_object_code_desc").isNotNull()), "cost")
    lines = lines.select("recid", "bill_year", "bill_month",
                         F.col("revenue_object_code_desc").alias("category"), "cost")
    # Copies of a line are identical rows: a distinct over these columns
    # removes exactly them, as a hash aggregate keyed on the line id.
    return lines.distinct()


def cost_by_period_category(lines: DataFrame) -> DataFrame:
    """Exact summed cost and line count per period and category."""
    return (lines.groupBy(*PERIOD, "category")
            .agg(F.sum("cost").alias("cost_exact"), F.count(F.lit(1)).alias("lines")))


def with_period_share(costs: DataFrame, period=PERIOD) -> DataFrame:
    """Add ``period_total`` and ``share`` to per-category costs.

    The window runs over aggregated rows - one per category and period - so
    its partitions are as small as the category list.
    """
    w = Window.partitionBy(*period)
    return (costs.withColumn("_total", F.sum("cost_exact").over(w))
            .withColumn("cost", F.col("cost_exact").cast("double"))
            .withColumn("period_total", F.col("_total").cast("double"))
            .withColumn("share", F.try_divide(F.col("cost"), F.col("period_total"))))


def with_prior_year(costs: DataFrame, keys=("category",)) -> DataFrame:
    """Each period's exact cost (``ty_exact``) beside that of the same month a year earlier (``ly_exact``).

    A row of ``costs`` counts for its own year and as the prior year of the
    next, so one aggregation pairs the years and the costs are computed once.
    Keys found in one of the two years have a null for the other.
    """
    none, exact = F.lit(None).cast(costs.schema["cost_exact"].dataType), F.col("cost_exact")
    year = F.col("bill_year").cast("int")
    roles = F.array(F.struct(year.alias("bill_year"), exact.alias("ty"), none.alias("ly")),
                    F.struct((year + 1).alias("bill_year"), none.alias("ty"), exact.alias("ly")))
    dated = costs.where(F.col("bill_year").isNotNull() & F.col("bill_month").isNotNull())
    return (dated.select("bill_month", *keys, F.explode(roles).alias("r"))
            .groupBy("r.bill_year", "bill_month", *keys)
            .agg(F.max("r.ty").alias("ty_exact"), F.max("r.ly").alias("ly_exact")))


def align_prior_year(costs: DataFrame, keys=("category",)) -> DataFrame:
    """Each period's rows with the same keys' cost a year earlier, where both years have one."""
    both = with_prior_year(costs, keys).where(F.col("ty_exact").isNotNull() & F.col("ly_exact").isNotNull())
    return (both.withColumn("ty_cost", F.col("ty_exact").cast("double"))
            .withColumn("ly_cost", F.col("ly_exact").cast("double"))
            .withColumn("percent_of_prior", percent_of_prior("ty_exact", "ly_exact")))


def growth_against_prior(totals: DataFrame) -> DataFrame:
    """Growth of each period's total against the same month a year earlier."""
    aligned = align_prior_year(totals, keys=())
    return aligned.select(*PERIOD, F.col("ty_cost").alias("ty_total"),
                          F.col("ly_cost").alias("ly_total"),
                          growth("ty_exact", "ly_exact").alias("growth"))
