"""A Parquet table in folders by key hash, of which single folders can be replaced.

All rows of a key lie in one ``key_bucket`` folder.  New folders are staged whole
before the old ones go, and a small log beside the table says where.  So a
replacement that is cut off loses nothing: readers take its folders from the stage, and the
next writer finishes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from strata.session import new_scratch_dir, remove_scratch

BUCKET_COLUMN = "key_bucket"
DEFAULT_BUCKETS = 64
# One row: the newest step, the table's bucket count, and a replacement that is under way.
LOG = T.StructType([T.StructField("step", T.LongType()), T.StructField("buckets", T.IntegerType()),
                    T.StructField("staged", T.StringType()),
                    T.StructField("replaced", T.ArrayType(T.IntegerType()))])


class BucketedTable:
    """The table at ``path``.  Its bucket count is stored with it and holds from then on."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.buckets = buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _parquet(self, path: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def _last_step(self) -> dict:
        """The newest of the two log entries; takes up the stored bucket count."""
        found = [self._parquet(f"{self.path}.log/{slot}", LOG) for slot in (0, 1)]
        rows = [row.asDict() for df in found if df is not None for row in df.collect()]
        last = max(rows, key=lambda row: row["step"], default={"step": 0, "buckets": self.buckets, "staged": None})
        self.buckets = last["buckets"]
        return last

    def _note(self, step: int, staged: str | None = None, replaced: Sequence[int] = ()) -> dict:
        """Entries take turns in two places, so that the last one stays whole while the next is written."""
        self.spark.createDataFrame([(step, self.buckets, staged, list(replaced))], LOG).coalesce(1).write.mode(
            "overwrite").option("partitionOverwriteMode", "static").parquet(f"{self.path}.log/{step % 2}")
        return {"step": step, "buckets": self.buckets, "staged": staged, "replaced": list(replaced)}

    def _with_bucket(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(BUCKET_COLUMN, T.IntegerType())])

    def exists(self) -> bool:
        return self._parquet(self.path, self._with_bucket()) is not None

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """The table, or only some of its folders.  Reading never writes.

        What was read before a replacement and is computed after it has to be read again.
        """
        return self._rows(self._last_step(), buckets)

    def _rows(self, last: dict, buckets: Sequence[int] | None = None) -> DataFrame:
        rows = self._parquet(self.path, self._with_bucket())
        if last["staged"]:
            staged = self.spark.read.schema(self._with_bucket()).parquet(last["staged"])
            rest = None if rows is None else rows.filter(~F.col(BUCKET_COLUMN).isin(last["replaced"]))
            rows = staged if rest is None else rest.unionByName(staged)
        if rows is None:
            raise FileNotFoundError(f"{self.path} has not been written")
        if buckets is not None:
            rows = rows.filter(F.col(BUCKET_COLUMN).isin(list(buckets)))
        return rows.select(*self.schema.fieldNames())

    def create(self, rows: DataFrame) -> None:
        """Write the table in full, with the bucket count asked for."""
        wanted = self.buckets
        step = self._last_step()["step"]
        self.buckets = wanted
        self._write(rows, self.path, "static")
        self._note(step + 1)

    def _write(self, rows: DataFrame, path: str, mode: str) -> None:
        (rows.select(*self.schema.fieldNames()).withColumn(BUCKET_COLUMN, self.bucket())
         .hint("rebalance", BUCKET_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", mode)
         .partitionBy(BUCKET_COLUMN).parquet(path))

    def finish(self) -> dict:
        """Complete a replacement that was cut off; every writer does this first.  The newest log entry."""
        last = self._last_step()
        if last["staged"]:
            last = self._put(last["step"], last["staged"], last["replaced"])
        return last

    def replace(self, buckets: Sequence[int], rows: DataFrame) -> None:
        """Put ``rows`` in the place of everything that some folders hold."""
        if buckets:
            self._replace(self.finish(), buckets, rows)

    def _replace(self, last: dict, buckets: Sequence[int], rows: DataFrame) -> None:
        step = last["step"] + 1
        staging = new_scratch_dir(self.spark, "buckets")
        self._write(rows, f"{staging}/rows", "static")
        self._note(step, f"{staging}/rows", sorted(buckets))
        self._put(step, f"{staging}/rows", buckets)
        remove_scratch(self.spark, staging)

    def _put(self, step: int, staged: str, buckets: Sequence[int]) -> dict:
        """Overwrite the folders from the stage.  Doing so again after a stop gives the same table."""
        rows = self.spark.read.schema(self._with_bucket()).parquet(staged)
        filled = {int(file.split(f"/{BUCKET_COLUMN}=")[1].split("/")[0]) for file in rows.inputFiles()}
        self._write(rows, self.path, "dynamic")
        for empty in sorted(set(buckets) - filled):
            rows.select(*self.schema.fieldNames()).limit(0).write.mode("overwrite").option(
                "partitionOverwriteMode", "static").parquet(f"{self.path}/{BUCKET_COLUMN}={empty}")
        return self._note(step + 1)
