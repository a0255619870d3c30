"""Positive cost per billing period and category, kept current from a stream.

Bill lines are read as a Structured Stream with a declared schema.  A line
counts once (streaming de-duplication on ``recid``, kept in the
checkpointed state store) and only with a category and a positive cost;
the running sums per ``(bill_year, bill_month, category)`` are upserted
into a versioned sink table in every micro-batch.  No watermark is set, so
lines arriving late for an old period still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskmetrics.streaming.store import VersionedTable, merge_name

BILL_LINE_SCHEMA = T.StructType([
    T.StructField("recid", T.LongType()),
    T.StructField("bill_year", T.IntegerType()),
    T.StructField("bill_month", T.IntegerType()),
    T.StructField("revenue_object_code_desc", T.StringType()),
    T.StructField("cost", T.DecimalType(18, 2)),
])

COST_SCHEMA = T.StructType([
    T.StructField("bill_year", T.IntegerType()),
    T.StructField("bill_month", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("cost", T.DecimalType(28, 2)),
    T.StructField("lines", T.LongType()),
])

KEYS = ("bill_year", "bill_month", "category")


def read_bill_line_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BILL_LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(path)


def streaming_costs(lines: DataFrame) -> DataFrame:
    """Running exact cost and line count per period and category (update mode).

    Filtering before de-duplicating keeps the state to counted lines only;
    copies of a line are identical, so the order does not change the result.
    """
    counted = lines.where(F.col("revenue_object_code_desc").isNotNull() & (F.col("cost") > 0))
    unique = counted.dropDuplicates(["recid"])
    return (unique.groupBy("bill_year", "bill_month", F.col("revenue_object_code_desc").alias("category"))
            .agg(F.sum("cost").cast("decimal(28,2)").alias("cost"), F.count(F.lit(1)).alias("lines")))


def start_cost_stream(spark: SparkSession, lines: DataFrame, sink_dir: str, checkpoint_dir: str,
                      available_now: bool = True):
    """Start the cost stream; returns the ``StreamingQuery``."""
    store = VersionedTable(spark, sink_dir, COST_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Written even if the sink already holds this micro-batch: Spark must
        # see its state advance, or the stream could not continue.
        path = f"{sink_dir.rstrip('/')}/_staging/batch={batch_id:012d}"
        batch.write.mode("overwrite").parquet(path)
        state, name = store.committed(), merge_name(checkpoint_dir, batch_id)
        if name in state[1]:
            return
        updates = spark.read.schema(COST_SCHEMA).parquet(path)
        kept = store.read(state[0]).join(updates.select(*KEYS), list(KEYS), "left_anti")
        store.commit(kept.unionByName(updates), name, state=state)

    writer = (streaming_costs(lines).writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_cost_stream(spark: SparkSession, lines_dir: str, sink_dir: str, checkpoint_dir: str,
                    files_per_trigger: int | None = 1) -> DataFrame:
    """Process every bill-line file under ``lines_dir`` and return the sink table."""
    q = start_cost_stream(spark, read_bill_line_stream(spark, lines_dir, files_per_trigger), sink_dir,
                          checkpoint_dir)
    q.awaitTermination()
    return VersionedTable(spark, sink_dir, COST_SCHEMA).read()
