"""Where the three layers live, and how they are read and written.

A warehouse is a root folder with one sub-folder per layer and one Parquet
table folder per table:

* ``bronze/<table>/batch=<id>/`` -- append-only histories, one folder per batch;
* ``silver/``, ``gold/`` -- current state and models, replaced in full;
* ``bronze_retracted/`` -- periods of faulty loads that the histories leave out;
* ``silver_merged/`` -- current state kept up to date by merges;
* ``replay/``, ``quarantine/``, ``reports/`` -- backfills, failed responses, reports;
* ``runs/<run id>/`` -- what one load landed (parsed documents, skipped URLs);
* ``stream/``, ``checkpoints/`` -- streaming outputs and their checkpoints.

A warehouse may also name a *landed* folder: read-only history that earlier
loads left behind as ``<landed>/<table>.parquet``.  Reading a history table
returns the landed rows together with everything appended under the root, so
jobs can run against a snapshot they may not modify.

Every table is read with its declared schema and written as Parquet.  Tables
declared as day-partitioned are split by ``fetched_date``, the UTC day of
``fetched_at``, so filters on the day prune whole folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from strata.functions.time import utc_date, utc_timestamp
from strata.session import new_scratch_dir
from strata.sources import schemas

PARTITION_COLUMN = "fetched_date"
# Folder level of a bronze history holding one appended batch.
BATCH_COLUMN = "batch"

# A period whose rows no longer count.
RETRACTED = T.StructType([T.StructField("since", T.TimestampType()), T.StructField("until", T.TimestampType())])


def with_fetched_date(df: DataFrame, ts: str = "fetched_at") -> DataFrame:
    """Add the UTC day of ``ts`` as the partition column."""
    return df.withColumn(PARTITION_COLUMN, utc_date(ts))


def by_day(df: DataFrame) -> DataFrame:
    """Group rows of one day into few tasks before a day-partitioned write.

    A rebalance lets adaptive execution give each day about one task (and
    split a day that is too large), instead of every task writing a small
    file into every day folder.
    """
    return df.hint("rebalance", PARTITION_COLUMN)


class Warehouse:
    """Layered Parquet tables under ``root``, optionally over a landed snapshot."""

    def __init__(self, spark: SparkSession, root: str | None, landed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.landed = landed.rstrip("/") if landed else None
        # Documents that repeat a key are valid JSON; the last value counts, whatever the session says.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        # Listing a table of many day folders takes two tasks for each core, not one for each folder.
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                       str(2 * spark.sparkContext.defaultParallelism))

    @classmethod
    def scratch(cls, spark: SparkSession, landed: str) -> "Warehouse":
        """A warehouse over ``landed`` whose writes go to a fresh shared folder."""
        return cls(spark, new_scratch_dir(spark, "warehouse"), landed)

    @classmethod
    def read_only(cls, spark: SparkSession, landed: str) -> "Warehouse":
        """A warehouse that only reads the landed history."""
        return cls(spark, None, landed)

    # ------------------------------------------------------------------ paths

    def path(self, layer: str, name: str) -> str:
        if not self.root:
            raise ValueError("this warehouse is read-only")
        return f"{self.root}/{layer}/{name}"

    def run_path(self, run_id: str, name: str) -> str:
        """Folder where one run lands an intermediate result."""
        return self.path("runs", f"{run_id}/{name}")

    # ------------------------------------------------------------------ reads

    def _read(self, path: str, schema: T.StructType,
              where: list[Column] | None = None) -> DataFrame | None:
        try:
            df = self.spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise
        for condition in where or []:
            df = df.filter(condition)
        return df.select(*schema.fieldNames())

    def history(self, name: str, since=None, until=None) -> DataFrame:
        """A bronze history table: landed rows plus every appended batch.

        ``since`` / ``until`` bound ``fetched_at`` (inclusive).  On appended,
        day-partitioned batches the bounds also filter ``fetched_date``, so
        whole day folders outside the window are never read.
        """
        schema = schemas.HISTORY[name]
        stamp_bounds: list[Column] = []
        day_bounds: list[Column] = []
        if since is not None:
            stamp_bounds.append(F.col("fetched_at") >= utc_timestamp(since))
            day_bounds.append(F.col(PARTITION_COLUMN) >= utc_date(utc_timestamp(since)))
        if until is not None:
            stamp_bounds.append(F.col("fetched_at") <= utc_timestamp(until))
            day_bounds.append(F.col(PARTITION_COLUMN) <= utc_date(utc_timestamp(until)))
        parts = []
        if self.landed:
            parts.append(self._read(f"{self.landed}/{name}.parquet", schema, stamp_bounds))
        if self.root:
            appended_bounds = stamp_bounds + (day_bounds if name in schemas.DATE_PARTITIONED
                                              else [])
            parts.append(self._read(self.path("bronze", name), schema, appended_bounds))
        parts = [p for p in parts if p is not None]
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        for begin, end in self._retracted(name):
            stamp = F.col("fetched_at")
            out = out.filter(stamp.isNull() | (stamp < F.lit(begin)) | (stamp >= F.lit(end)))
        return out

    def _retracted(self, name: str) -> list[tuple]:
        """The periods taken out of a history: a few rows, one for each call of ``retract``."""
        periods = self._read(self.path("bronze_retracted", name), RETRACTED) if self.root else None
        return [] if periods is None else [tuple(row) for row in periods.distinct().collect()]

    def table(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        """A silver or gold table written by ``replace``."""
        df = self._read(self.path(layer, name), schema)
        if df is None:
            raise FileNotFoundError(f"{layer}.{name} has not been written")
        return df

    # ----------------------------------------------------------------- writes

    def append(self, df: DataFrame, name: str, batch_id: str | None = None) -> None:
        """Append a batch to a bronze history; an empty batch adds no rows.

        Each batch goes to its own ``batch=<id>`` folder, written in
        overwrite mode: writing the same batch id again (a retried run, a
        replayed stream micro-batch) replaces that batch instead of adding
        it twice.
        """
        schema = schemas.HISTORY[name]
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        target = f"{self.path('bronze', name)}/{BATCH_COLUMN}={batch_id or new_run_id()}"
        if name in schemas.DATE_PARTITIONED:
            (by_day(with_fetched_date(df)).write.mode("overwrite")
             .option("partitionOverwriteMode", "static")
             .partitionBy(PARTITION_COLUMN).parquet(target))
        else:
            df.write.mode("overwrite").parquet(target)

    def retract(self, name: str, since, until) -> None:
        """Take the rows stamped from ``since`` up to, but not at, ``until`` out of a history.

        Only the period is noted: no stored file changes, landed ones included, and every later read
        leaves its rows out.  Documents that are loaded again need a stamp outside the period.
        """
        period = self.spark.range(1).select(utc_timestamp(since).alias("since"), utc_timestamp(until).alias("until"))
        if tuple(period.first()) not in self._retracted(name):
            period.write.mode("append").parquet(self.path("bronze_retracted", name))

    def read_batch(self, name: str, batch_id: str) -> DataFrame:
        """The rows one append wrote to a bronze history, as stored."""
        schema = schemas.HISTORY[name]
        df = self._read(f"{self.path('bronze', name)}/{BATCH_COLUMN}={batch_id}", schema)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def replace(self, df: DataFrame, layer: str, name: str, schema: T.StructType,
                partition_by_date: bool = False, sort_by: list[str] | None = None) -> DataFrame:
        """Replace a table in full and return it as read back from storage."""
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if partition_by_date:
            df = by_day(with_fetched_date(df))
        if sort_by:
            # Files hold ranges that do not overlap, each in order: read by name, they are sorted.
            df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by_date:
            writer = writer.partitionBy(PARTITION_COLUMN)
        writer.parquet(self.path(layer, name))
        return self.table(layer, name, schema)

    def bootstrap(self) -> None:
        """Create every bronze history as a typed, empty table; safe to repeat.

        A declared empty table reads back with its schema, so jobs can run
        before the first load.  Existing tables are left as they are.
        """
        for name, schema in schemas.HISTORY.items():
            path = f"{self.path('bronze', name)}/{BATCH_COLUMN}=r0"
            empty = self.spark.createDataFrame([], schema)
            if name in schemas.DATE_PARTITIONED:
                with_fetched_date(empty).write.mode("ignore").partitionBy(
                    PARTITION_COLUMN).parquet(path)
            else:
                empty.write.mode("ignore").parquet(path)

    def land(self, df: DataFrame, run_id: str, name: str) -> DataFrame:
        """Write an intermediate result of one run once and read it back.

        Landing cuts the lineage: later steps (several appends, a work list
        that reads the tables being appended to) see one fixed copy, and a
        lost executor re-reads files instead of recomputing the inputs.
        """
        path = self.run_path(run_id, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def new_run_id() -> str:
    """A fresh run or batch id (starts with a letter, so it always reads as text)."""
    return "r" + uuid.uuid4().hex[:16]
