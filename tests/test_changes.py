"""The change feed and the repair of half-finished loads."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.plans.audits import CHILD_ARRAYS, repair, repair_partial_loads, replay_rows
from strata.plans.changes import profile_change_feed
from strata.plans.gold import Gold
from strata.sources.warehouse import Warehouse
from tests.compare import spark_rows
from tests.conftest import data_root


def test_applying_the_feed_to_the_old_profiles_gives_the_new_ones(spark):
    data_dir = f"{data_root()}/sf0.01"
    wh = Warehouse.read_only(spark, data_dir)
    old = {r["creature_id"]: r for r in Gold(wh, until="2025-01-01 00:00:00").profile().collect()}
    new = {r["creature_id"]: r for r in Gold(wh).profile().collect()}
    feed = {r["creature_id"]: r for r in profile_change_feed(spark, data_dir).collect()}
    assert set(feed) == {k for k, row in new.items() if old.get(k) != row}
    for key, row in feed.items():
        assert [row[c] for c in new[key].asDict()] == list(new[key])
        before = old.get(key)
        assert row["change"] == ("changed" if before else "added")
        assert row["changed_columns"] == [c for c in new[key].asDict() if before and before[c] != new[key][c]]


def test_repair_restores_the_rows_of_stored_documents_once(spark, scratch):
    landed = Warehouse.read_only(spark, f"{data_root()}/sf0.001").history("creature_details")
    details = landed.groupBy("creature_id", "fetched_at").agg(
        *[F.min(c).alias(c) for c in landed.columns if c not in ("creature_id", "fetched_at")])
    wh = Warehouse(spark, scratch)
    wh.bootstrap()
    wh.append(details, "creature_details")
    added = repair(wh).groupBy("table_name").agg(F.sum("n_rows")).collect()
    assert {name for name, _ in added} == set(CHILD_ARRAYS)
    for table in CHILD_ARRAYS:
        assert spark_rows(wh.history(table)) == spark_rows(replay_rows(details, table).select(
            *wh.history(table).columns))
    assert repair(wh).isEmpty()


def test_repair_reads_only_documents_of_partial_loads(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.bootstrap()
    # Documents made up for the test.
    document = """{"types": [{"slot": 1, "type": {"name": "fire"}}]}"""
    details = spark.range(1, 4).selectExpr(
        "id as creature_id", "timestamp'2024-05-01 00:00:00' as fetched_at", "1L as height", "1L as weight",
        "1L as base_experience").withColumn("raw_json", F.lit(document))
    wh.append(details, "creature_details")
    for table in CHILD_ARRAYS:
        columns = wh.history(table).columns
        rows = details.filter("creature_id < 3" if table == "creature_types" else "true")
        wh.append(rows.select(*[F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in columns]), table)
    assert [tuple(r)[:2] + (r.n_rows,) for r in repair(wh).collect()] == [("creature_types", 3, 1)]
    assert [r.creature_id for r in spark.read.parquet(f"{scratch}/runs/*/partial_loads").collect()] == [3]


def test_repair_runs_on_odd_tables(spark):
    rows = repair_partial_loads(spark, f"{data_root()}/odd").collect()
    assert len({tuple(r)[:3] for r in rows}) == len(rows)
