"""Streaming jobs over landed tables.

* shred details -- creature documents are shredded into the five detail
  histories as responses land, unusable ones go to a quarantine;
* latest details -- the current detail row per creature is upserted as
  history rows arrive, late rows never replacing newer ones;
* response counts -- responses per resource, status and UTC hour.

Every sink is written from ``foreachBatch`` in an idempotent way (a batch
folder overwritten by id, or a merge whose result does not change when
repeated), so a query restarted from its checkpoint neither loses nor
repeats rows.  None of the jobs uses a watermark: late rows must still
count, so state is kept per key (creature, or resource/status/hour).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.time import utc_hour
from strata.operators.merge import CurrentStateTable
from strata.plans import shred
from strata.plans.upserts import current_state_table
from strata.sources import schemas
from strata.sources.responses import STATUS_OK, failure_reason, with_document
from strata.sources.warehouse import Warehouse

QUARANTINE = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("request_url", T.StringType()),
    T.StructField("resource", T.StringType()), T.StructField("status_code", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("reason", T.StringType())])
# Parsed creature documents as the shredding stream lands them.
DOCUMENTS = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("creature_id", T.LongType()),
    T.StructField("body", T.StringType()), T.StructField("doc", schemas.CREATURE_DOC),
    T.StructField("fetched_at", T.TimestampType())])
COUNT_KEYS = ["resource", "status_code", "window_start"]
COUNTS = T.StructType([
    T.StructField("resource", T.StringType()), T.StructField("status_code", T.IntegerType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("n", T.LongType())])


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """A history table read as a stream of the Parquet files landing in ``folder``.

    By default the table is ``<name>.parquet`` there, a file or a folder of part
    files; pass ``file_glob`` (e.g. ``"*.parquet"``) when the folder holds only
    that table's part files.
    """
    reader = spark.readStream.schema(schemas.HISTORY[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(folder)
    # A pattern that only this name matches: a plain path to a single file is refused.
    return reader.parquet(f"{folder}/{name}.parque[t]")


def stream_tag(checkpoint: str) -> str:
    """A stable tag of one streaming query, derived from its checkpoint folder.

    Micro-batch outputs are named ``<tag>-<batch id>``: a restarted query
    (same checkpoint) rewrites its own batches, and two queries writing into
    one warehouse never overwrite each other's.
    """
    return "s" + hashlib.sha1(checkpoint.encode()).hexdigest()[:10]


def _batch_folder(wh: Warehouse, name: str, batch: str) -> str:
    return f"{wh.path('stream', name)}/batch={batch}"


def _read_stream_table(wh: Warehouse, name: str, schema: T.StructType) -> DataFrame:
    return wh.spark.read.schema(schema).parquet(wh.path("stream", name)).select(
        *schema.fieldNames())


# ------------------------------------------------------------ shred details

def shred_batch(wh: Warehouse, batch: DataFrame, batch_id: int, tag: str = "s") -> None:
    """Load one micro-batch of responses: documents, five histories, quarantine."""
    bid = f"{tag}-{batch_id}"
    creature = batch.filter(F.col("resource") == "creature")
    read = with_document(creature, schemas.CREATURE_DOC)
    failed = read.withColumn("reason", F.coalesce(
        failure_reason(F.col("status_code"), F.col("body")),
        F.when(F.col("doc").isNull(), F.lit("not_object"))))
    (failed.filter(F.col("reason").isNotNull()).select(*QUARANTINE.fieldNames())
     .write.mode("overwrite").parquet(_batch_folder(wh, "quarantine", bid)))
    parsed = with_document(creature.filter(F.col("status_code") == STATUS_OK),
                           schemas.CREATURE_DOC).filter(F.col("doc").isNotNull())
    docs = parsed.select("response_id", F.col("doc.id").alias("creature_id"), "body", "doc",
                         "fetched_at")
    # The parsed batch is written once; every history append reads this copy.
    doc_path = _batch_folder(wh, "documents", bid)
    docs.write.mode("overwrite").parquet(doc_path)
    docs = wh.spark.read.schema(docs.schema).parquet(doc_path)
    wh.append(shred.details_rows(docs), "creature_details", batch_id=bid)
    for table, rows in shred.CHILD_TABLES.items():
        wh.append(rows(docs), table, batch_id=bid)


def shredded_documents(wh: Warehouse) -> DataFrame:
    """Documents loaded by the stream so far, one row per response."""
    docs = wh.spark.read.schema(DOCUMENTS).parquet(wh.path("stream", "documents"))
    return docs.select("response_id", "creature_id", F.col("doc.height").alias("height"),
                       F.col("doc.weight").alias("weight"),
                       F.col("doc.base_experience").alias("base_experience"),
                       F.col("body").alias("raw_json"), "fetched_at")


def start_shred_details(wh: Warehouse, source: DataFrame, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    tag = stream_tag(checkpoint)
    writer = (source.writeStream.foreachBatch(lambda df, bid: shred_batch(wh, df, bid, tag))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ----------------------------------------------------------- latest details

def start_latest_details(table: CurrentStateTable, source: DataFrame, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch of detail history rows into the current-state table."""
    writer = (source.writeStream.foreachBatch(lambda df, bid: table.merge(df))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------- response counts

def response_counts(source: DataFrame) -> DataFrame:
    """Running count per (resource, status_code, UTC hour); no rows are dropped as late."""
    return source.groupBy("resource", "status_code",
                          utc_hour("fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"))


def counts_table(wh: Warehouse) -> CurrentStateTable:
    """Current counts per key; a key's newest count is its greatest one."""
    return CurrentStateTable(wh.spark, wh.path("stream", "response_counts"), COUNTS,
                             COUNT_KEYS, lambda rows: rows.groupBy(*COUNT_KEYS).agg(F.max("n").alias("n")), buckets=8)


def start_response_counts(wh: Warehouse, source: DataFrame, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Emit updated counts each micro-batch and merge them into the counts table."""
    table = counts_table(wh)
    writer = (response_counts(source).writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: table.merge(df))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------- entry points

def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_shred_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shred creature documents as responses land; return every loaded document."""
    wh = Warehouse.scratch(spark, data_dir)
    source = table_stream(spark, data_dir, "api_responses")
    _finish(start_shred_details(wh, source, wh.path("checkpoints", "shred_details")))
    return shredded_documents(wh)


def stream_latest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the current detail row per creature as history rows stream in."""
    wh = Warehouse.scratch(spark, data_dir)
    table = current_state_table(wh, "details")
    source = table_stream(spark, data_dir, "creature_details")
    _finish(start_latest_details(table, source, wh.path("checkpoints", "latest_details")))
    return table.read()


def stream_response_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per resource, status code and UTC hour over the response stream."""
    wh = Warehouse.scratch(spark, data_dir)
    source = table_stream(spark, data_dir, "api_responses")
    _finish(start_response_counts(wh, source, wh.path("checkpoints", "response_counts")))
    return counts_table(wh).read()
