"""Every requester's department over time, from dated extracts of the contacts.

What is stored is a log of changes: one partition per extract, with the contacts that came, went or moved since the one before.  So the log grows
with what happens, not with the number of extracts.  An extract that is merged again, after a stop or because it was delivered twice, replaces its own partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.session import checkpointed

CHANGES = "contact_recid long, dept_hierarchy_recid long, present boolean, extract date"


def _changes(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(CHANGES).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CHANGES)


def merge_contacts_extract(spark: SparkSession, path: str, contacts: DataFrame, extract_date: str) -> None:
    """Add what changed in an extract of ``contacts`` to the log at ``path``.  Extracts are merged in the order of their dates."""
    date = F.lit(extract_date).cast("date")
    before = _changes(spark, path).where(F.col("extract") < date).groupBy("contact_recid").agg(
        F.max_by(F.struct("dept_hierarchy_recid", "present"), "extract").alias("was")).where("was.present")
    now = contacts.select(F.col("recid").cast("long").alias("contact_recid"), F.col("dept_hierarchy_recid").cast("long"), F.lit(True).alias("is_there"))
    both = now.join(before, "contact_recid", "full")
    same = F.col("is_there").isNotNull() & F.col("was").isNotNull() & F.col("dept_hierarchy_recid").eqNullSafe(F.col("was.dept_hierarchy_recid"))
    changed = both.where(~same).select("contact_recid", "dept_hierarchy_recid", F.col("is_there").isNotNull().alias("present"), date.alias("extract"))
    # Stored before it is written, because it was read from the same table.
    checkpointed(changed).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extract").parquet(path)


def department_history(spark: SparkSession, path: str) -> DataFrame:
    """A row for each contact and unbroken time in one department: from the first extract that says so to the first that doesn't (null: up to now)."""
    following = F.lead("extract").over(Window.partitionBy("contact_recid").orderBy("extract"))
    return _changes(spark, path).withColumn("valid_to", following).where("present").select(
        "contact_recid", "dept_hierarchy_recid", F.col("extract").alias("valid_from"), "valid_to")
