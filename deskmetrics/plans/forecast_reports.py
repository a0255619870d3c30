"""Bill-history and forecasting reports.

Series work (numbering, differencing, calendar arithmetic) is plain Spark
SQL.  For model fitting and forecasting Spark gathers each series into one
row, which has one value per month and so doesn't grow with the number of
series, and hands batches of them to Python workers via ``mapInArrow``.
Forecast dates are computed back in Spark with ``add_months`` from each
series' origin.
"""

from __future__ import annotations

import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskmetrics.operators import billing as billing_ops
from deskmetrics.operators import level_shifts, sarima
from deskmetrics.operators import series as ops
from deskmetrics.session import checkpointed, shared_checkpoint_dir
from deskmetrics.sources.tables import read_bill_details, read_bills

# Workers receive the model code with the task, so they need not have this
# package installed.
cloudpickle.register_pickle_by_value(sarima)
cloudpickle.register_pickle_by_value(level_shifts)

HORIZON = 12
#: Values that one task fits, some 600 accounts' bills: series fitted together take far less time than in small groups.
TASK_VALUES = 40_000


def _fit_schema(key_type: T.DataType) -> T.StructType:
    arr = T.ArrayType(T.DoubleType())
    return T.StructType([
        T.StructField("series_key", key_type), T.StructField("n_obs", T.LongType()),
        T.StructField("status", T.StringType()), T.StructField("intercept", T.DoubleType()),
        T.StructField("ar", arr), T.StructField("ma", arr), T.StructField("seasonal_ar", arr),
        T.StructField("seasonal_ma", arr), T.StructField("sigma2", T.DoubleType()),
        T.StructField("loglik", T.DoubleType())])


def _forecast_schema(key_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("series_key", key_type), T.StructField("n_obs", T.LongType()),
        T.StructField("status", T.StringType()), T.StructField("step_ahead", T.IntegerType()),
        T.StructField("forecast", T.DoubleType())])


def _as_series(df: DataFrame, key: str, order, value: str) -> DataFrame:
    """One row per series: its ``series_key``, its values ``y`` in ``order``, and ``last``, the last value of the first order column.

    Model fitting is CPU-bound while the series rows are tiny, so adaptive
    execution would coalesce a planner-inserted shuffle into a handful of
    partitions.  An explicit hash repartition by the series key (which
    adaptive execution keeps) follows the number of values and occupies every core, and
    gathering the series reuses that partitioning without a second shuffle.  Null order values come last.
    """
    order = [order] if isinstance(order, str) else list(order)
    parts = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // TASK_VALUES)
    places = [c for i, name in enumerate(order) for c in (F.col(name).isNull().alias(f"n{i}"), F.col(name).alias(f"o{i}"))]
    rows = df.select(F.col(key).alias("series_key"), F.struct(*places, F.col(value).cast("double").alias("y")).alias("row"))
    return (rows.repartition(parts, "series_key").groupBy("series_key").agg(F.sort_array(F.collect_list("row")).alias("rows"))
            .select("series_key", F.col("rows.y").alias("y"), F.element_at("rows.o0", -1).alias("last")))


def _each_series(df: DataFrame, key: str, order, value: str, rows_of, schema: T.StructType) -> DataFrame:
    found = _as_series(df, key, order, value).mapInArrow(sarima.in_batches(rows_of, schema.names), schema)
    return found.withColumnRenamed("series_key", key)


def fit_series(df: DataFrame, key: str, order, value: str) -> DataFrame:
    """Fit the seasonal model to every series; one row per key with a status."""
    return _each_series(df, key, order, value, sarima.fit_rows, _fit_schema(df.schema[key].dataType))


def forecast_series(df: DataFrame, key: str, order, value: str, horizon: int = HORIZON,
                    coefficients: dict | None = None, min_obs: int = sarima.SEASON + 2) -> DataFrame:
    """Conditional-mean forecasts for every series, with each series' status.

    With ``coefficients`` (``ar``, ``ma1``, ``ma2``, ``sma``, ``intercept``;
    missing ones default to 0.5 for ``ar`` and 0 otherwise) all series share
    them; without, each series is fitted and forecast in the same task.
    Series with nothing to forecast give one row with a null ``step_ahead``.
    ``last`` is the series' last value of the (first) ``order`` column, from which forecasts are dated.
    """
    key_type = df.schema[key].dataType
    last_type = df.schema[order if isinstance(order, str) else order[0]].dataType
    coefs = None
    if coefficients is not None:
        coefs = {"ar": 0.5, "ma1": 0.0, "ma2": 0.0, "sma": 0.0, "intercept": 0.0, **coefficients}
    return _each_series(df, key, order, value, sarima.forecast_rows(int(horizon), coefs, int(min_obs)),
                        _forecast_schema(key_type).add("last", last_type))


def interval_series(df: DataFrame, key: str, order, value: str, horizon: int = HORIZON) -> DataFrame:
    """Like :func:`forecast_series` with each series' own fit, with the forecasts' ``error_sd`` and the ``coefficients``."""
    last_type = df.schema[order if isinstance(order, str) else order[0]].dataType
    schema = _forecast_schema(df.schema[key].dataType).add("error_sd", "double").add("coefficients", T.ArrayType(T.DoubleType())).add("last", last_type)
    return _each_series(df, key, order, value, sarima.forecast_rows(int(horizon), errors=True), schema)


def monthly_totals(clean: DataFrame) -> DataFrame:
    """All accounts' clean totals summed per calendar month, as one ``series``, which is stored."""
    return checkpointed(clean.groupBy(F.trunc("bill_date", "month").alias("month")).agg(F.sum("total").cast("double").alias("total")).withColumn(
        "series", F.lit("all")))


def holdout_series(df: DataFrame, key: str, order, value: str, horizon: int = HORIZON) -> DataFrame:
    """Score the model per series on its last ``horizon`` values (one row per key)."""
    key_type = df.schema[key].dataType
    schema = T.StructType([
        T.StructField("series_key", key_type), T.StructField("n_train", T.LongType()),
        T.StructField("status", T.StringType()), T.StructField("mae", T.DoubleType()),
        T.StructField("mape", T.DoubleType()), T.StructField("naive_mae", T.DoubleType())])
    return _each_series(df, key, order, value, sarima.holdout_rows(int(horizon)), schema)


def recorded(forecasts: DataFrame, key: str, name: str, status_dir: str | None = None) -> DataFrame:
    """Store the forecasts with their fit status, and return them as stored.

    Every series is fitted once.  ``<status_dir>/forecasts`` holds the rows and
    ``<status_dir>/status`` one row per series: its key, ``n_obs`` and ``status``.  By default
    the folder is a new one below the cluster's shared checkpoint folder.
    """
    spark = forecasts.sparkSession
    folder = status_dir or f"{shared_checkpoint_dir(spark)}/deskmetrics_fits/{name}-{uuid.uuid4().hex}"
    forecasts.write.mode("overwrite").parquet(f"{folder}/forecasts")
    stored = spark.read.schema(forecasts.schema).parquet(f"{folder}/forecasts")
    stored.select(key, "n_obs", "status").distinct().write.mode("overwrite").parquet(f"{folder}/status")
    return stored


# ---------------------------------------------------------------- frames


def history_frame(series: DataFrame) -> DataFrame:
    return series.select("account_recid", "step", F.lit("history").alias("kind"), "bill_date",
                         F.col("total").cast("double").alias("total"))


def forecast_rows(forecasts: DataFrame) -> DataFrame:
    """Forecasts placed after each account's history, dated from its latest clean bill."""
    return forecasts.where(F.col("step_ahead").isNotNull()).select(
        "account_recid", (F.col("n_obs") + F.col("step_ahead")).cast("int").alias("step"),
        F.lit("forecast").alias("kind"), F.add_months("last", F.col("step_ahead")).alias("bill_date"),
        F.col("forecast").alias("total"), "step_ahead")


# ---------------------------------------------------------------- reports


def budget_series_report(spark: SparkSession, source) -> DataFrame:
    """Clean monthly bill history per account, numbered in date order."""
    return ops.budget_series(read_bills(spark, source))


def seasonal_difference_report(spark: SparkSession, source) -> DataFrame:
    """First and 12-step seasonal difference of every account's clean series."""
    s = ops.seasonal_difference(ops.budget_series(read_bills(spark, source)))
    return s.select("account_recid", "step", "bill_date", "total", "differenced")


def last_bill_date_report(spark: SparkSession, source) -> DataFrame:
    """Each account's forecast origin and number of clean bills."""
    return ops.last_bill_dates(read_bills(spark, source))


def future_bill_dates_report(spark: SparkSession, source, horizon: int = HORIZON) -> DataFrame:
    """The next ``horizon`` monthly bill dates per account, from its origin."""
    origins = ops.last_bill_dates(read_bills(spark, source))
    return ops.future_dates(origins, horizon).select("account_recid", "step_ahead", "bill_date")


def sarima_fit_report(spark: SparkSession, source) -> DataFrame:
    """Seasonal ARIMA(1,1,2)(0,1,1,12) fitted to every account's clean series."""
    s = ops.clean_bills(read_bills(spark, source))
    return fit_series(s, "account_recid", ["bill_date", "recid"], "total").select(
        "account_recid", "n_obs", "status", "intercept", "ar", "ma", "seasonal_ar", "seasonal_ma",
        "sigma2", "loglik")


def sarima_forecast_report(spark: SparkSession, source, ar: float = 0.5, intercept: float = 0.0,
                           ma1: float = 0.0, ma2: float = 0.0, seasonal_ma: float = 0.0,
                           horizon: int = HORIZON) -> DataFrame:
    """Point forecasts for every account from one given set of coefficients."""
    bills = ops.clean_bills(read_bills(spark, source))
    coefs = {"ar": ar, "intercept": intercept, "ma1": ma1, "ma2": ma2, "sma": seasonal_ma}
    f = forecast_series(bills, "account_recid", ["bill_date", "recid"], "total", horizon, coefs)
    return forecast_rows(f).select("account_recid", "step_ahead", "bill_date",
                                          F.col("total").alias("forecast"))


def bill_history_with_forecast_report(spark: SparkSession, source, ar: float = 0.5,
                                      intercept: float = 0.0, ma1: float = 0.0, ma2: float = 0.0,
                                      seasonal_ma: float = 0.0, horizon: int = HORIZON) -> DataFrame:
    """History and forecasts from given coefficients on one timeline, by kind."""
    bills = read_bills(spark, source)
    coefs = {"ar": ar, "intercept": intercept, "ma1": ma1, "ma2": ma2, "sma": seasonal_ma}
    clean = ops.clean_bills(bills)
    f = forecast_series(clean, "account_recid", ["bill_date", "recid"], "total", horizon, coefs)
    return history_frame(ops.budget_series(bills)).unionByName(
        forecast_rows(f).drop("step_ahead"))


def billing_forecast_report(spark: SparkSession, source, horizon: int = HORIZON,
                            status_dir: str | None = None) -> DataFrame:
    """History plus twelve forecast months per account from its own fitted model.

    The clean series feeds both the fit and the forecast; accounts that are
    too short or fail to fit keep their history rows only; :func:`recorded`
    stores every account's fit status.
    """
    bills = read_bills(spark, source)
    clean = ops.clean_bills(bills)
    f = recorded(forecast_series(clean, "account_recid", ["bill_date", "recid"], "total", horizon),
                 "account_recid", "accounts", status_dir)
    return history_frame(ops.budget_series(bills)).unionByName(
        forecast_rows(f).drop("step_ahead"))


def forecast_holdout_accuracy_report(spark: SparkSession, source, horizon: int = HORIZON) -> DataFrame:
    """Held-out accuracy of the bill forecast per account.

    Each account's clean series is fitted without its last ``horizon``
    bills, which are then forecast and compared with the actual totals.
    ``naive_mae`` is the error of repeating the value twelve bills earlier,
    a yardstick for ``mae``.  Accounts with fewer than 36 training bills
    get the status ``too_short``.
    """
    clean = ops.clean_bills(read_bills(spark, source))
    return holdout_series(clean, "account_recid", ["bill_date", "recid"], "total", horizon).select(
        "account_recid", "n_train", "status", "mae", "mape", "naive_mae")


def category_cost_forecast_report(spark: SparkSession, source, horizon: int = HORIZON,
                                  status_dir: str | None = None) -> DataFrame:
    """Twelve months of positive cost forecast per revenue category.

    A category's series is its monthly counted cost, one value per month
    present, in calendar order.  :func:`recorded` stores every category's fit status.
    """
    lines = billing_ops.counted_lines(read_bill_details(spark, source))
    monthly = checkpointed(billing_ops.cost_by_period_category(lines)
                           .select("category", (F.col("bill_year") * 12 + F.col("bill_month") - 1).alias("month_index"),
                                   F.col("cost_exact").cast("double").alias("cost")))
    f = recorded(forecast_series(monthly, "category", "month_index", "cost", horizon), "category", "categories",
                 status_dir).where(F.col("step_ahead").isNotNull())
    target = F.col("last") + F.col("step_ahead")
    return (f.select("category", "step_ahead", F.floor(target / 12).cast("int").alias("bill_year"),
                     (target % 12 + 1).cast("int").alias("bill_month"), "forecast"))


def total_bill_forecast_report(spark: SparkSession, source, horizon: int = HORIZON,
                               status_dir: str | None = None) -> DataFrame:
    """The organisation's monthly billing and its forecast for the next twelve months.

    All accounts' clean totals are summed per calendar month first, so the one series has a
    row per month, however many bills there are.  Forecast rows carry the fitted coefficients;
    a series without a fit has history rows only, and :func:`recorded` stores its status.
    """
    monthly = monthly_totals(ops.clean_bills(read_bills(spark, source)))
    history = monthly.withColumn("step", F.row_number().over(Window.orderBy("month")).cast("int"))
    f = recorded(interval_series(monthly, "series", "month", "total", horizon), "series", "total", status_dir)
    ahead = f.where(F.col("step_ahead").isNotNull()).select(
        (F.col("n_obs") + F.col("step_ahead")).cast("int").alias("step"), F.lit("forecast").alias("kind"),
        F.add_months("last", F.col("step_ahead")).alias("month"), F.col("forecast").alias("total"), "coefficients")
    return history.select("step", F.lit("history").alias("kind"), "month", "total",
                          F.lit(None).cast("array<double>").alias("coefficients")).unionByName(ahead)


def outlying_bills(clean: DataFrame, factor: int = 100) -> DataFrame:
    """Clean bills with their account's ``median_total`` and, where they lie far outside, the ``direction``: high or low."""
    median = F.percentile("total", F.lit(0.5)).over(Window.partitionBy("account_recid"))
    return clean.withColumn("median_total", median).withColumn(
        "direction", F.when(F.col("total") >= F.col("median_total") * factor, F.lit("high"))
        .when(F.col("total") * factor <= F.col("median_total"), F.lit("low")))


def bill_total_outliers_report(spark: SparkSession, source, factor: int = 100, side_table: str | None = None) -> DataFrame:
    """Clean bills whose total is ``factor`` times the account's median or more, or that fraction of it or less.

    The outliers are written to ``side_table`` (by default a new folder below the shared
    checkpoint folder), which a model fit can leave out by ``recid``, and returned as written.
    """
    found = outlying_bills(ops.clean_bills(read_bills(spark, source)), factor).where(F.col("direction").isNotNull()).select(
        "recid", "account_recid", "bill_date", "total", "median_total", "direction")
    path = side_table or f"{shared_checkpoint_dir(spark)}/deskmetrics_outliers-{uuid.uuid4().hex}"
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def bill_level_shifts_report(spark: SparkSession, source, penalty: float = 0.2) -> DataFrame:
    """Lasting jumps in the accounts' bills, such as a new price, with the first bill after each and its ``ratio`` to what was due before.

    Outliers are left out first, and the season is taken out of the logarithms of the totals.  A shift is reported where two lines fit an account's
    bills better than one by more than ``penalty``; each needs twelve bills.  A series has one value per month, so groups stay small.
    """
    kept = outlying_bills(ops.clean_bills(read_bills(spark, source))).where(F.col("direction").isNull()).select(
        "account_recid", "recid", "bill_date", "total")
    schema = T.StructType([kept.schema[c] for c in ("account_recid", "recid", "bill_date")]).add("ratio", "double")
    return kept.groupBy("account_recid").applyInPandas(level_shifts.shift_group(penalty), schema)


# ------------------------------------------------------- expected SQL
# DuckDB SQL over the raw tables for the default parameters.

_SERIES_SQL = """
series AS (
  SELECT account_recid,
         CAST(row_number() OVER (PARTITION BY account_recid ORDER BY bill_date, recid) AS INTEGER) AS step,
         recid, bill_date, call_count, CAST(trunc(total) AS BIGINT) AS total
  FROM bills
  WHERE test_bill = 0 AND total IS NOT NULL AND trunc(total) > 0)"""

BUDGET_SERIES_SQL = f"WITH {_SERIES_SQL} SELECT * FROM series"

SEASONAL_DIFFERENCE_SQL = f"""
WITH {_SERIES_SQL}
SELECT account_recid, step, bill_date, total,
       total - lag(total, 1) OVER w - lag(total, 12) OVER w + lag(total, 13) OVER w AS differenced
FROM series WINDOW w AS (PARTITION BY account_recid ORDER BY step)"""

LAST_BILL_DATE_SQL = f"""
WITH {_SERIES_SQL}
SELECT account_recid, max(bill_date) AS last_bill_date, count(*) AS n_obs
FROM series GROUP BY account_recid"""

FUTURE_BILL_DATES_SQL = f"""
WITH o AS ({LAST_BILL_DATE_SQL})
SELECT account_recid, CAST(k AS INTEGER) AS step_ahead,
       CAST(last_bill_date + to_months(CAST(k AS INTEGER)) AS DATE) AS bill_date
FROM o, range(1, 13) r(k)"""

# With intercept and moving-average terms zero, the conditional mean is
# closed-form for h <= 12: y[n+h-12] + y[n] - y[n-12] + w[n] ar (1 - ar^h) / (1 - ar).
SARIMA_FORECAST_SQL = f"""
WITH d AS ({SEASONAL_DIFFERENCE_SQL}),
n AS (SELECT account_recid, max(step) AS n, max(bill_date) AS last_bill_date FROM d GROUP BY account_recid),
last AS (SELECT d.account_recid, n.n, n.last_bill_date, d.total AS y_n, d.differenced AS w_n
         FROM d JOIN n ON d.account_recid = n.account_recid AND d.step = n.n WHERE n.n >= 14),
h AS (SELECT last.*, CAST(k AS INTEGER) AS h FROM last, range(1, 13) r(k))
SELECT h.account_recid, h.h AS step_ahead,
       CAST(h.last_bill_date + to_months(h.h) AS DATE) AS bill_date,
       CAST(a.total AS DOUBLE) + CAST(h.y_n AS DOUBLE) - CAST(b.total AS DOUBLE)
         + CAST(h.w_n AS DOUBLE) * 0.5 * (1 - pow(0.5, h.h)) / (1 - 0.5) AS forecast
FROM h
JOIN d a ON a.account_recid = h.account_recid AND a.step = h.n + h.h - 12
JOIN d b ON b.account_recid = h.account_recid AND b.step = h.n - 12"""

BILL_HISTORY_WITH_FORECAST_SQL = f"""
WITH {_SERIES_SQL}, f AS ({SARIMA_FORECAST_SQL}),
n AS (SELECT account_recid, count(*) AS n FROM series GROUP BY account_recid)
SELECT account_recid, step, 'history' AS kind, bill_date, CAST(total AS DOUBLE) AS total FROM series
UNION ALL
SELECT f.account_recid, CAST(n.n + f.step_ahead AS INTEGER), 'forecast', f.bill_date, f.forecast
FROM f JOIN n ON f.account_recid = n.account_recid"""

BILL_TOTAL_OUTLIERS_SQL = f"""
WITH {_SERIES_SQL}, m AS (SELECT account_recid, median(total) AS median_total FROM series GROUP BY account_recid)
SELECT recid, account_recid, bill_date, total, CAST(median_total AS DOUBLE) AS median_total,
       CASE WHEN total >= 100 * median_total THEN 'high' ELSE 'low' END AS direction
FROM series JOIN m USING (account_recid)
WHERE total >= 100 * median_total OR total * 100 <= median_total"""
