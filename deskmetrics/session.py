"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings the library is tuned for.  Adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed join
# partitions; the session time zone only matters for display, because all
# ticket times are zone-free (timestamp_ntz).  Streams that remember every bill
# line keep that state on disk, outside the executors' heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "deskmetrics", cores: int | str = "*",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lake tables, stream checkpoints and versioned sinks that the library
    creates on its own go below this folder, so that every executor sees
    them.  A session without the setting is a configuration error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


#: Rows of a large table that one task sorts or compares at a time.
TASK_ROWS = 500_000
#: Parts into which Spark shuffles rows one by one; for more, a task first holds all that it read in memory.
DIRECT_PARTS = 200


def tasks_for(table: DataFrame, at_most: int = 1) -> int:
    """How many tasks should share the rows of ``table``, so that a task needs no more memory as the table grows.

    Rows are counted, which costs next to nothing for a table as it is stored.  Where tasks can take ``at_most`` times
    ``TASK_ROWS``, they do so before there are more than ``DIRECT_PARTS`` of them.
    """
    rows = table.count()
    return max(min(1 + rows // TASK_ROWS, DIRECT_PARTS), 1 + rows // (TASK_ROWS * at_most))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_checkpoint_dir(df.sparkSession))
    return df.checkpoint()
