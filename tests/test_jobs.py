"""Job-level properties: reruns, restarts, merges, error bounds and plan shape."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from strata.plans import history, ingest, reports, silver
from strata.plans.gold import effectiveness
from strata.plans.refresh import run_refresh
from strata.plans.silver import SILVER, current_state
from strata.plans.upserts import current_state_table
from strata.plans.worklists import detail_worklist
from strata.sources import schemas
from strata.sources.warehouse import Warehouse
from strata.streaming import jobs as streaming
from tests.compare import spark_rows
from tests.conftest import data_root


def _dir(name: str) -> str:
    return f"{data_root()}/{name}"


def test_species_rerun_appends_nothing(spark):
    wh = Warehouse.scratch(spark, _dir("sf0.01"))
    first = ingest.load_species(ingest.Load(wh)).count()
    assert first > 0
    assert ingest.load_species(ingest.Load(wh)).count() == 0


def test_relations_and_chains_reruns_append_nothing(spark):
    wh = Warehouse.scratch(spark, _dir("sf0.01"))
    assert ingest.load_relations(ingest.Load(wh)).count() > 0
    assert ingest.load_relations(ingest.Load(wh)).count() == 0
    assert ingest.load_chains(ingest.Load(wh)).count() > 0
    assert ingest.load_chains(ingest.Load(wh)).count() == 0


def test_details_rerun_loads_only_ids_still_pending(spark):
    wh = Warehouse.scratch(spark, _dir("sf0.01"))
    ingest.load_details(ingest.Load(wh))
    still = {r.id for r in detail_worklist(wh).collect()}
    again = {r.creature_id for r in ingest.load_details(ingest.Load(wh)).collect()}
    assert again <= still


def test_appending_the_same_batch_twice_keeps_one_copy(spark):
    wh = Warehouse.scratch(spark, _dir("odd"))
    before = wh.history("type_relations").count()
    batch = spark.createDataFrame([("x", "y", 2.0, None)], schemas.RELATIONS)
    wh.append(batch, "type_relations", batch_id="rsame")
    wh.append(batch, "type_relations", batch_id="rsame")
    assert wh.history("type_relations").count() == before + 1


def test_merges_equal_a_full_rebuild_and_repeat_as_no_ops(spark):
    wh = Warehouse.scratch(spark, _dir("odd"))
    stats = wh.history("creature_stats")
    rows = stats.collect()
    random.Random(1).shuffle(rows)
    third = len(rows) // 3
    parts = [rows[:third], rows[third:2 * third], rows[2 * third:]]
    table = current_state_table(wh, "stats")
    table.create(spark.createDataFrame(parts[0], stats.schema))
    for part in parts[1:]:
        table.merge(spark.createDataFrame(part, stats.schema))
    expected = spark_rows(current_state(stats, "stats"))
    assert spark_rows(table.read()) == expected
    table.merge(spark.createDataFrame(parts[1], stats.schema))
    assert spark_rows(table.read()) == expected


def test_stream_restart_from_checkpoint_neither_loses_nor_repeats(spark, scratch):
    details = Warehouse.read_only(spark, _dir("odd")).history("creature_details")
    rows = details.collect()
    landing = f"{scratch}/landing"
    spark.createDataFrame(rows[: len(rows) // 2], details.schema).write.parquet(landing)
    wh = Warehouse(spark, f"{scratch}/warehouse")
    table = current_state_table(wh, "details")
    checkpoint = f"{scratch}/checkpoint"

    def run():
        source = spark.readStream.schema(schemas.DETAILS).parquet(landing)
        query = streaming.start_latest_details(table, source, checkpoint)
        query.awaitTermination()

    run()
    spark.createDataFrame(rows[len(rows) // 2:], details.schema).write.mode("append").parquet(
        landing)
    run()
    run()
    assert spark_rows(table.read()) == spark_rows(current_state(details, "details"))


def test_approximate_learners_within_five_percent(spark):
    moves = Warehouse.read_only(spark, _dir("sf0.01")).history("creature_moves")
    exact = {r[0]: r[1] for r in moves.groupBy("move_name").agg(
        F.countDistinct("creature_id")).collect()}
    approx = {r[0]: r[1] for r in reports.approx_learners(moves).collect()}
    assert approx.keys() == exact.keys()
    for move, n in exact.items():
        assert abs(approx[move] - n) <= 0.05 * n, move


def test_approximate_quartiles_within_rank_bound(spark):
    from strata.plans.gold import Gold

    profile = Gold(Warehouse.read_only(spark, _dir("sf0.01"))).profile()
    groups = {}
    for r in profile.filter(F.col("bst").isNotNull()).collect():
        groups.setdefault(r.generation, []).append(r.bst)
    for r in reports.approx_total_quartiles(profile).collect():
        values = sorted(groups[r.generation])
        n = len(values)
        assert r.n == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(p - target) <= 0.01 * n + 1 for p in positions)


def test_no_python_udfs_and_no_cartesian_products(spark):
    from strata.plans import gold

    d = _dir("sf0.001")
    for df in (gold.type_chart_dense(spark, d), reports.quadruple_weakness(spark, d),
               reports.top3_by_type(spark, d), history.stats_validity_intervals(spark, d)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_time_travel_filter_reaches_the_scan(spark):
    df = history.details_as_of(spark, _dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(fetched_at), LessThanOrEqual(fetched_at" in plan


def test_silver_tables_lie_in_folders_of_their_utc_day(spark):
    wh = Warehouse.scratch(spark, _dir("odd"))
    rows = silver.write_silver(wh, "types")
    folders = {path.split("fetched_date=")[1].split("/")[0] for path in rows.inputFiles()}
    stored = spark.read.parquet(wh.path("silver", "types"))
    days = stored.select("fetched_date", F.expr("date(fetched_at)").alias("day")).distinct().collect()
    assert folders == {str(r.day) for r in days}
    assert all(r.fetched_date == r.day for r in days)


def test_daily_refresh_writes_every_layer(spark):
    wh = Warehouse.scratch(spark, _dir("sf0.001"))
    counts = {(r.step, r.table_name): r.row_count for r in run_refresh(wh).collect()}
    assert {s for s, _ in counts} == {"load", "silver", "gold", "report"}
    assert all(counts[("silver", name)] > 0 for name in SILVER)
    assert counts[("gold", "profile")] > 0
    assert counts[("report", "top10_total")] == 10


def test_a_load_searches_the_histories_for_its_work_list_once(spark):
    reads = {}

    class Recorded(Warehouse):
        def land(self, df, run_id, name):
            reads[name] = any("creature_moves" in path for path in df.inputFiles())
            return super().land(df, run_id, name)

    ingest.load_details(ingest.Load(Recorded.scratch(spark, _dir("sf0.001"))))
    assert [name for name, searched in reads.items() if searched] == ["details_pending"]


def test_many_day_folders_are_listed_by_few_tasks(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    days = max(40, 3 * cores)
    wh = Warehouse(spark, scratch)
    rows = spark.range(days).select(F.col("id").alias("creature_id"), F.lit("plain").alias("type_name"),
                                    F.lit(1).alias("slot"),
                                    F.timestamp_seconds(F.col("id") * 86400).alias("fetched_at"))
    wh.replace(rows, "silver", "types", schemas.HISTORY["creature_types"], partition_by_date=True)
    spark.sparkContext.setJobGroup("listing", "list the day folders")
    try:
        stored = wh.table("silver", "types", schemas.HISTORY["creature_types"])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("listing")
              for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= 2 * cores
    assert stored.count() == days


def test_creatures_are_not_broadcast_to_the_few_type_sets(spark):
    types = spark.createDataFrame([(1, "plain"), (2, "ember")], "creature_id long, type_name string")
    relations = spark.createDataFrame([("tide", "ember", 2.0)],
                                      "source string, target string, damage_multiplier double")
    matrix = effectiveness(types, relations)
    plan = matrix._jdf.queryExecution().executedPlan().toString()
    joined = next(line for line in plan.splitlines() if "Join [type_set" in line)
    assert "BroadcastHashJoin" in joined and "BuildRight" in joined
    assert {tuple(r) for r in matrix.collect()} == {(1, "tide", 1.0), (2, "tide", 2.0)}


def test_bounded_history_prunes_appended_day_folders(spark):
    wh = Warehouse.scratch(spark, _dir("odd"))
    wh.append(wh.history("creature_stats"), "creature_stats", batch_id="rcopy")
    bounded = wh.history("creature_stats", since="2025-06-01 00:00:00")
    plan = bounded._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fetched_date" in plan
    everything = wh.history("creature_stats")
    expected = everything.filter(F.col("fetched_at") >= F.lit("2025-06-01 00:00:00+00:00")
                                 .cast("timestamp")).count()
    assert bounded.count() == expected


def test_shred_stream_restart_loses_and_repeats_nothing(spark, scratch):
    responses = Warehouse.read_only(spark, _dir("odd")).history("api_responses")
    rows = responses.orderBy("response_id").collect()
    landing = f"{scratch}/landing"
    spark.createDataFrame(rows[: len(rows) // 2], responses.schema).write.parquet(landing)
    wh = Warehouse(spark, f"{scratch}/warehouse")
    checkpoint = f"{scratch}/checkpoint"

    def run():
        source = spark.readStream.schema(schemas.API_RESPONSES).parquet(landing)
        streaming.start_shred_details(wh, source, checkpoint).awaitTermination()

    run()
    spark.createDataFrame(rows[len(rows) // 2:], responses.schema).write.mode("append").parquet(
        landing)
    run()
    run()
    docs = streaming.shredded_documents(wh)
    expected = (responses.filter((F.col("resource") == "creature") & (F.col("status_code") == 200))
                .filter(F.try_variant_get(F.try_parse_json("body"), "$", "struct<id:bigint>")
                        .isNotNull()))
    assert docs.count() == expected.count()
    assert docs.select("response_id").distinct().count() == docs.count()
    assert wh.history("creature_details").count() == docs.count()


def test_capped_runs_converge_to_one_uncapped_run(spark):
    uncapped = ingest.load_species(ingest.Load(Warehouse.scratch(spark, _dir("sf0.01"))))
    expected = sorted(tuple(r)[:-1] for r in uncapped.collect())
    wh = Warehouse.scratch(spark, _dir("sf0.01"))
    loaded = []
    for _ in range(20):
        batch = ingest.load_species(ingest.Load(wh, batch_size=2)).collect()
        if not batch:
            break
        assert len(batch) <= 2
        loaded += [tuple(r)[:-1] for r in batch]
    assert sorted(loaded) == expected


def test_skipped_urls_are_recorded_with_a_reason(spark):
    from strata.plans.worklists import species_worklist

    wh = Warehouse.scratch(spark, _dir("sf0.01"))
    pending = species_worklist(wh).count()
    load = ingest.Load(wh)
    loaded = ingest.load_species(load).count()
    skipped = spark.read.parquet(wh.run_path(load.run_id, "species_skipped"))
    assert skipped.count() == pending - loaded
    assert {r.reason for r in skipped.select("reason").distinct().collect()} <= {
        "status", "unparsable", "not_object", "missing"}


def test_profile_never_reads_the_stored_documents(spark):
    from strata.plans.gold import Gold

    profile = Gold(Warehouse.read_only(spark, _dir("sf0.001"))).profile()
    plan = profile._jdf.queryExecution().executedPlan().toString()
    details_scans = [line for line in plan.split("\n")
                     if "FileScan" in line and "creature_details" in line]
    assert details_scans
    assert all("raw_json" not in line.split("ReadSchema")[1] for line in details_scans)


def test_key_only_reads_of_silver_drop_the_winner_aggregate(spark):
    from strata.plans.gold import Gold

    matrix = Gold(Warehouse.read_only(spark, _dir("sf0.001"))).effectiveness()
    plan = matrix._jdf.queryExecution().executedPlan().toString()
    # Types are only needed as (creature, type) keys, so no winner is chosen among slots.
    assert "min_by(struct(slot" not in plan
