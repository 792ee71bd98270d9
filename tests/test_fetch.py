"""The distributed fetch step with a fake transport (no network)."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.sources.fetch import fetch_responses
from strata.sources.warehouse import Warehouse


def fake_fetcher(url: str):
    # Made-up responses for the test: one page missing, one broken body.
    if url.endswith("/2/"):
        return 404, "Not Found"
    if url.endswith("/3/"):
        return 200, '{"id": 3, "name": "tru'
    return 200, '{"id": 1, "name": "one"}'


def test_fetch_then_land_is_idempotent(spark, scratch):
    urls = [(f"https://catalog.example/api/v2/creature-species/{i}/",) for i in (1, 2, 3, 3)]
    work = spark.createDataFrame(urls + [(None,)], "url string")
    got = fetch_responses(work, "url", "creature-species", fake_fetcher, "2026-01-02 00:00:00",
                          partitions=3)
    rows = sorted((r.request_url[-3:], r.status_code) for r in got.collect())
    assert rows == [("/1/", 200), ("/2/", 404), ("/3/", 200)]
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.append(got, "api_responses", batch_id="rfetch")
    wh.append(got, "api_responses", batch_id="rfetch")
    assert wh.history("api_responses").count() == 3
    assert wh.history("api_responses").select("response_id").distinct().count() == 3


def test_bootstrap_gives_typed_empty_histories(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.bootstrap()
    wh.bootstrap()
    moves = wh.history("creature_moves")
    assert moves.count() == 0
    assert moves.columns == ["creature_id", "move_name", "learn_method", "level_learned_at",
                             "fetched_at"]
    # Appends after the bootstrap read back next to the empty bootstrap batch.
    rows = spark.createDataFrame([(1, "ember", "machine", 0, None)], moves.schema)
    wh.append(rows.withColumn("fetched_at", F.lit("2025-03-04 05:06:07").cast("timestamp")),
              "creature_moves", batch_id="rafter")
    assert wh.history("creature_moves").count() == 1
    assert wh.history("creature_moves", since="2025-03-05 00:00:00").count() == 0


def test_fetched_documents_drain_the_species_work_list(spark):
    import json

    from strata.plans.ingest import Load, load_species
    from strata.plans.worklists import species_worklist
    from tests.conftest import data_root

    wh = Warehouse.scratch(spark, f"{data_root()}/sf0.001")
    work = species_worklist(wh)
    pending = work.count()
    assert pending > 0

    def species_fetcher(url: str):
        # Made-up species documents for the test.
        creature = int(url.rstrip("/").rsplit("/", 1)[-1])
        return 200, json.dumps({"id": creature, "name": f"made-up-{creature}",
                                "color": {"name": "red"}, "shape": None,
                                "generation": {"name": "generation-01"},
                                "evolution_chain": {"url": "https://catalog.example/x/1/"}})

    fetched = fetch_responses(work, "species_url", "creature-species", species_fetcher,
                              "2026-02-01 00:00:00", partitions=4)
    wh.append(fetched, "api_responses", batch_id="rspecies")
    loaded = load_species(Load(wh, "2026-02-01 00:00:00"))
    rows = loaded.collect()
    assert len(rows) == pending
    assert all(r.species_name == f"made-up-{r.creature_id}" and r.habitat == "" for r in rows)
    assert species_worklist(wh).count() == 0


def test_command_line_lists_every_job():
    from strata.cli import entry_points

    jobs = entry_points()
    assert {"top3_by_type", "daily_refresh", "ingest_details", "stream_latest_details",
            "load_progress", "rebuild_silver"} <= set(jobs)
