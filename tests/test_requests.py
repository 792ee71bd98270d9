"""Loads that request their own documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans.ingest import request_and_load
from strata.sources.fetch import answers_from
from strata.sources.warehouse import Warehouse
from tests.conftest import data_root

FILLED = {"details": "creature_details", "species": "creature_species", "chains": "evolution_edges",
          "relations": "type_relations"}


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_pending_documents_are_requested_once_and_loaded(spark, dataset):
    data_dir = f"{data_root()}/{dataset}"
    documents = spark.read.parquet(f"{data_dir}/remote_documents.parquet")
    wh = Warehouse.scratch(spark, data_dir)
    before = {table: wh.history(table).count() for table in FILLED.values()}
    rows = request_and_load(wh, answers_from(documents)).collect()
    assert len({(r["load_name"], r["request_url"]) for r in rows}) == len(rows) > 0
    newest = {r["request_url"]: r["status_code"] for r in documents.orderBy("document_id").collect()}
    assert all(r["status_code"] == newest.get(r["request_url"], 404) for r in rows)
    for name, table in FILLED.items():
        assert sum(r["n_rows"] for r in rows if r["load_name"] == name) == wh.history(table).count() - before[table]
    edges = wh.history("evolution_edges", since="2026-01-01 00:00:00")
    assert sum(r["n_unresolved"] for r in rows) == edges.filter(
        F.col("from_creature").isNull() | F.col("to_creature").isNull()).count()

    again = request_and_load(wh, answers_from(documents), "2026-01-02 00:00:00").collect()
    species = {r["request_url"] for r in rows if r["load_name"] == "species" and r["loaded"]}
    assert not species & {r["request_url"] for r in again}
