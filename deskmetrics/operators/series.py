"""Clean bill series and the calendar around them.

A series is the clean monthly bill history of one account: real bills
only (``test_bill = 0``), totals truncated toward zero and kept when
positive.  Bills are not summed by month and gaps are not filled; each
row is one time step, numbered by ``bill_date`` and then ``recid``.

Every window here is partitioned by the series key, and one series has at
most one row per bill, so no window partition grows with the number of
accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.expressions import truncate_total

SEASON = 12


def filter_real_bills(bills: DataFrame) -> DataFrame:
    """Real bills only: ``test_bill = 0``; a null flag is dropped."""
    return bills.where(F.col("test_bill").cast("int") == 0)


def project_bill_columns(bills: DataFrame, keys=("account_recid",)) -> DataFrame:
    """The series keys, ordering id, date, call count and total."""
    return bills.select(*keys, "recid", "bill_date", "call_count", "total")


def exclusion_reason() -> F.Column:
    """Why a bill row is left out of the clean history (null when it is kept)."""
    return (F.when(F.col("test_bill").isNotNull() & (F.col("test_bill") != 0), F.lit("test_bill"))
            .when(F.col("test_bill").isNull(), F.lit("null_test_flag"))
            .when(F.col("total").isNull(), F.lit("null_total"))
            .when(truncate_total("total") <= 0, F.lit("not_positive")))


def clean_bills(bills: DataFrame) -> DataFrame:
    """Clean bills with the truncated whole-unit total.

    Real bills, then the columns, then truncation toward zero, then the
    positivity test on the truncated total - so 0.99 drops and 100.99
    becomes 100.
    """
    real = project_bill_columns(filter_real_bills(bills).where(F.col("total").isNotNull()))
    return real.withColumn("total", truncate_total("total")).where(F.col("total") > 0)


def budget_series(bills: DataFrame) -> DataFrame:
    """Clean bills numbered ``step = 1, 2, ...`` per account in date order."""
    w = Window.partitionBy("account_recid").orderBy("bill_date", "recid")
    return (clean_bills(bills).withColumn("step", F.row_number().over(w).cast("int"))
            .select("account_recid", "step", "recid", "bill_date", "call_count", "total"))


def seasonal_difference(series: DataFrame, key: str = "account_recid", order: str = "step",
                        value: str = "total", period: int = SEASON) -> DataFrame:
    """``y[t] - y[t-1] - y[t-p] + y[t-p-1]``, null for the first ``p + 1`` steps."""
    w = Window.partitionBy(key).orderBy(order)
    y = F.col(value)
    d = y - F.lag(y, 1).over(w) - F.lag(y, period).over(w) + F.lag(y, period + 1).over(w)
    return series.withColumn("differenced", d)


def last_bill_dates(bills: DataFrame) -> DataFrame:
    """Forecast origin per account: its latest clean bill date and bill count.

    The highest step is the latest date, so a plain aggregate (partially
    aggregated map-side) replaces the numbering window.
    """
    return (clean_bills(bills).groupBy("account_recid")
            .agg(F.max("bill_date").alias("last_bill_date"), F.count(F.lit(1)).alias("n_obs")))


def future_dates(origins: DataFrame, horizon: int = 12, origin: str = "last_bill_date") -> DataFrame:
    """``origin + k`` calendar months for ``k = 1..horizon``, each from the origin.

    ``add_months`` keeps the origin's day when the target month has it and
    otherwise uses the month's last day, so 2020-01-31 gives 2020-02-29,
    2020-03-31, ...
    """
    steps = origins.withColumn("step_ahead", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))))
    return steps.withColumn("bill_date", F.add_months(F.col(origin), F.col("step_ahead")))
