"""Merging new rows into a table that holds the newest row of each key.

A merge rewrites only the folders that its batch touches (see ``buckets``):

1. reduce the batch to one candidate per key (partial aggregation first);
2. read the touched folders (the bucket filter prunes all others);
3. keep the winner per key among stored rows and candidates;
4. replace those folders.

The winner rule is a total order, so merging the same batch twice, or
replaying a batch after a failure, leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.operators.buckets import BUCKET_COLUMN, DEFAULT_BUCKETS, BucketedTable
from strata.session import new_scratch_dir, remove_scratch


class CurrentStateTable(BucketedTable):
    """A key -> newest row table at ``path``, updated in place by merges.

    ``newest`` reduces rows to one for each key.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 keys: Sequence[str], newest: Callable[[DataFrame], DataFrame],
                 buckets: int = DEFAULT_BUCKETS):
        super().__init__(spark, path, schema, keys, buckets)
        self.newest = newest

    def _winners(self, rows: DataFrame) -> DataFrame:
        return self.newest(rows.select(*self.schema.fieldNames()))

    def create(self, rows: DataFrame) -> None:
        """Write the table in full from ``rows`` (newest row per key)."""
        super().create(self._winners(rows))

    def merge(self, batch: DataFrame) -> None:
        """Merge ``batch`` (any rows, repeats and late rows included) into the table."""
        last = self.finish()
        if not self.exists():
            self.create(batch)
            return
        # Candidates are staged once: they decide the touched folders and feed the merge.
        staging = new_scratch_dir(self.spark, "merge")
        candidates = self._winners(batch).withColumn(BUCKET_COLUMN, self.bucket())
        candidates.write.parquet(staging)
        candidates = self.spark.read.schema(candidates.schema).parquet(staging)
        touched = [row[0] for row in candidates.select(BUCKET_COLUMN).distinct().collect()]
        if touched:
            stored = self._rows(last, touched)
            self._replace(last, touched, self._winners(stored.unionByName(candidates.drop(BUCKET_COLUMN))))
        remove_scratch(self.spark, staging)
