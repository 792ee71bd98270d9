"""Retries, cut-off merges, changed settings and table layouts must not lose or repeat rows."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.json import is_json
from strata.operators.buckets import BucketedTable
from strata.operators.latest import latest_per_key
from strata.operators.merge import CurrentStateTable
from strata.plans import ingest
from strata.plans.gold import dense_chart, write_gold
from strata.plans.silver import rebuild_silver_tables
from strata.sources import schemas
from strata.sources.warehouse import Warehouse
from strata.streaming import jobs
from tests.conftest import data_root

SMALL = "sf0.001"
DETAIL_TABLES = ("creature_details", "creature_types", "creature_stats", "creature_abilities",
                 "creature_moves")
ROWS = T.StructType([T.StructField("id", T.LongType()), T.StructField("fetched_at", T.TimestampType())])


def test_repeating_a_load_under_its_run_id_keeps_every_history(spark, scratch):
    wh = Warehouse(spark, root=scratch, landed=f"{data_root()}/{SMALL}")
    for load, tables in ((ingest.load_details, DETAIL_TABLES), (ingest.load_species, ("creature_species",))):
        load(ingest.Load(wh, run_id="r1"))
        before = {name: wh.history(name).count() for name in tables}
        load(ingest.Load(wh, run_id="r1"))
        after = {name: wh.history(name).count() for name in tables}
        assert all(after[name] >= before[name] for name in tables), (before, after)


def _table(spark, path, buckets):
    return CurrentStateTable(spark, path, ROWS, ["id"], lambda rows: latest_per_key(rows, ["id"]), buckets)


def _rows(spark, first, last, stamp):
    return spark.range(first, last).select("id", F.timestamp_seconds(F.lit(stamp)).alias("fetched_at"))


def test_a_merge_with_another_bucket_count_keeps_every_key_once(spark, scratch):
    path = f"{scratch}/state"
    _table(spark, path, 16).merge(_rows(spark, 0, 300, 1))
    _table(spark, path, 7).merge(_rows(spark, 200, 400, 2))
    stored = _table(spark, path, 64).read().select("id", F.unix_seconds("fetched_at").alias("stamp"))
    rows = {r.id: r.stamp for r in stored.collect()}
    assert rows == {i: 1 if i < 200 else 2 for i in range(400)}
    assert _table(spark, path, 64).read().count() == 400


def test_readers_see_a_whole_table_while_a_merge_is_under_way_or_cut_off(spark, scratch, monkeypatch):
    path = f"{scratch}/state"
    _table(spark, path, 4).merge(_rows(spark, 0, 100, 1))
    write, seen = CurrentStateTable._write, []

    def cut_off(self, rows, target, mode):
        if target != path:
            return write(self, rows, target, mode)
        # What a crash leaves between dropping old folders and moving in the new ones.
        write(self, rows.limit(0), target, "static")
        seen.append(_table(spark, path, 4).read().filter("unix_seconds(fetched_at) = 2").count())
        raise OSError("cut off")

    def files():
        return sorted(str(file.relative_to(scratch)) for file in Path(scratch).rglob("*.parquet"))

    monkeypatch.setattr(CurrentStateTable, "_write", cut_off)
    with pytest.raises(OSError):
        _table(spark, path, 4).merge(_rows(spark, 0, 100, 2))
    monkeypatch.setattr(CurrentStateTable, "_write", write)
    before = files()
    assert seen == [100]
    assert _table(spark, path, 4).read().filter("unix_seconds(fetched_at) = 2").count() == 100
    assert files() == before
    _table(spark, path, 4).merge(_rows(spark, 100, 101, 3))
    assert _table(spark, path, 4).read().count() == 101


def test_the_log_of_a_merged_table_does_not_grow(spark, scratch):
    table = _table(spark, f"{scratch}/state", 2)
    for stamp in range(5):
        table.merge(_rows(spark, stamp, stamp + 1, stamp))
    assert len(list(Path(f"{scratch}/state.log").rglob("*.parquet"))) <= 2
    assert table.read().count() == 5


def test_folders_that_end_up_empty_lose_their_rows(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/plain", ROWS, ["id"], buckets=4)
    table.create(_rows(spark, 0, 40, 1))
    kept = table.read([0]).filter("id < 20")
    expected = {r.id for r in table.read([2, 3]).collect()} | {r.id for r in kept.collect()}
    table.replace([0, 1], kept)
    assert {r.id for r in table.read().collect()} == expected


def test_a_first_merge_without_rows_creates_the_table(spark, scratch):
    table = _table(spark, f"{scratch}/state", 4)
    table.merge(_rows(spark, 0, 0, 1))
    assert table.read().count() == 0


def test_streams_read_a_table_of_many_files(spark, scratch):
    folder = f"{scratch}/tables"
    rows = spark.read.parquet(f"{data_root()}/{SMALL}/api_responses.parquet")
    rows.repartition(5).write.parquet(f"{folder}/api_responses.parquet")
    stream = jobs.table_stream(spark, folder, "api_responses")
    query = (stream.writeStream.format("memory").queryName("many_files").trigger(availableNow=True)
             .option("checkpointLocation", f"{scratch}/checkpoint").start())
    query.awaitTermination()
    assert spark.table("many_files").count() == rows.count()


def test_only_one_complete_json_value_counts(spark, scratch):
    # Bodies made up for the test.
    bodies = {'{"id":1}': True, '{"id":1} junk': False, "[]": True, "1,2": False, "": False,
              '{"id":1': False, ' {"a":"x"} ': True, '"a","b"': False, "null": True,
              '{"id":1,"id":2}': True}
    Warehouse.read_only(spark, scratch)
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_json("body").alias("ok"))
    assert {r.body: r.ok for r in rows.collect()} == bodies


def test_gold_files_hold_ordered_ranges(spark, scratch):
    wh = Warehouse(spark, root=scratch, landed=f"{data_root()}/{SMALL}")
    rebuild_silver_tables(wh)
    write_gold(wh)
    stored = spark.read.schema(schemas.EFFECTIVENESS).parquet(wh.path("gold", "effectiveness"))
    ranges = sorted(tuple(r) for r in stored.groupBy(F.input_file_name()).agg(
        F.min(F.struct("creature_id", "attacker")), F.max(F.struct("creature_id", "attacker")))
        .toDF("file", "low", "high").select("low", "high").collect())
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_a_chart_takes_any_number_of_attackers(spark):
    names = spark.range(12_000).select(F.concat(F.lit("t"), "id").alias("attacker"))
    relations = spark.createDataFrame([("t5", "fire", 2.0)], "source string, target string, damage_multiplier double")
    chart = dense_chart(relations, names, spark.createDataFrame([("fire",), ("ice",)], "defender string"))
    assert chart.count() == 24_000
    assert chart.filter("damage_multiplier = 2.0").count() == 1
