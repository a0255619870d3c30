"""Tables kept current batch by batch, restartable without loss.

:class:`PartialsTable` suits results that combine from parts in any order:
each batch adds its own small part, and readers combine the parts.

:class:`VersionedTable` suits small keyed tables that a batch changes in place.
Open-source Spark has no ``MERGE INTO`` for plain Parquet, so the store
keeps immutable versions: ``<path>/v=<version>/`` holds the whole table
after one merge, and ``<path>/_log/`` holds one small JSON record per
committed version naming the batch that produced it.  A version counts
only once its log record exists:

* a merge interrupted before its record is rewritten on restart (the
  version folder is overwritten), so nothing is counted twice;
* a batch whose record exists is skipped, so replaying it changes nothing;
* readers always see the last committed version.

The log is read with Spark and holds one row per committed batch, so the
driver only ever collects a handful of numbers.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LATEST = object()

LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType()),
                           T.StructField("batch_id", T.StringType())])


def merge_name(checkpoint_dir: str, batch_id: int) -> str:
    """A micro-batch's name in the log.

    Batches are numbered per stream checkpoint, so a stream that starts anew
    on an existing sink is not mistaken for a replay of the earlier one.
    """
    return f"{checkpoint_dir.rstrip('/')}#{batch_id}"


class PartialsTable:
    """One part per batch under ``path``; what a batch costs depends on that batch alone.

    A part lies in a folder named for its batch and is recorded once complete.
    A batch that is recorded is skipped; one that was interrupted is written again over its remains.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def add(self, part: DataFrame, batch_id: str) -> bool:
        """Write a batch's part; false if the table already holds it."""
        folder = f"batch={hashlib.sha256(batch_id.encode()).hexdigest()[:32]}"
        record = self.spark.createDataFrame([(batch_id,)], "batch_id string")
        if not self._read(f"{self.path}/done/{folder}", record.schema).isEmpty():
            return False
        part.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/parts/{folder}")
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/done/{folder}")
        return True

    def read(self) -> DataFrame:
        """All parts' rows, not yet combined."""
        return self._read(f"{self.path}/parts", self.schema).select(*self.schema.fieldNames())


class VersionedTable:
    """A table under ``path`` replaced version by version."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _log_path(self) -> str:
        return f"{self.path}/_log"

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def _log(self):
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).json(self._log_path()).collect()
        except Exception as exc:  # the log folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return rows

    def committed(self) -> tuple[int | None, set]:
        """The latest committed version and the batch ids already merged."""
        rows = self._log()
        if not rows:
            return None, set()
        return max(r.version for r in rows), {r.batch_id for r in rows}

    def read(self, version=_LATEST) -> DataFrame:
        """The table at ``version`` (default: the latest committed one).

        ``None`` (no version committed yet) gives an empty table.
        """
        if version is _LATEST:
            version, _ = self.committed()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.version_path(version))

    def commit(self, df: DataFrame, batch_id: str, state: tuple[int | None, set] | None = None) -> int | None:
        """Write ``df`` as the next version.

        ``state`` is the caller's :meth:`committed` result, when it already
        read the log for this merge.  Returns the new version, or ``None``
        when ``batch_id`` was already committed.
        """
        latest, done = self.committed() if state is None else state
        if batch_id in done:
            return None
        version = 0 if latest is None else latest + 1
        df.write.mode("overwrite").parquet(self.version_path(version))
        record = self.spark.createDataFrame([(version, str(batch_id))], LOG_SCHEMA)
        record.coalesce(1).write.mode("append").json(self._log_path())
        return version
