"""The daily refresh: every load, then silver, gold and the reports, in dependency order.

    catalog -> details            relations
            -> species -> chains
    \\____________ silver ____________/
                     |
                    gold -> reports

A load that reads what another one appended follows it (species rows loaded
today make today's chain list); the others run at the same time.  Silver
tables are independent of each other; gold follows silver, and the stat pivot
follows the profile it reads.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import ingest, reports
from strata.plans.gold import Gold, write_gold
from strata.plans.silver import SILVER, run_concurrently, write_silver
from strata.sources import schemas
from strata.sources.warehouse import Warehouse, new_run_id

LOADS = {
    "catalog": ingest.load_catalog,
    "details": ingest.load_details,
    "species": ingest.load_species,
    "chains": ingest.load_chains,
    "relations": ingest.load_relations,
}
# The loads that follow the catalog: those of one group run one after another, the groups side by side.
AFTER_CATALOG = [("details",), ("species", "chains"), ("relations",)]


def refresh_reports(wh: Warehouse, written: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Recompute the reports from the stored gold tables and store them."""
    gold = Gold(wh, from_tables=True, written=written)
    profile = wh.table("gold", "profile", schemas.PROFILE)
    pivot = wh.table("gold", "stats_pivot", schemas.STATS_PIVOT)
    effectiveness = wh.table("gold", "effectiveness", schemas.EFFECTIVENESS)
    hierarchy = wh.table("gold", "hierarchy", schemas.HIERARCHY)
    built = {
        "top10_total": reports.top_by(profile, "bst"),
        "top10_attack": reports.top_by(pivot, "attack"),
        "top10_speed": reports.top_by(pivot, "speed"),
        "top10_defense": reports.top_by(pivot, "defense"),
        "top3_by_type": reports.top_distinct_totals_by_type(profile),
        "top5_by_generation": reports.top_totals_by_generation(profile),
        "quadruple_weakness": reports.exact_multiplier_pairs(effectiveness, profile),
        "chain_strings": reports.chain_strings_of(hierarchy),
        "avg_stats_by_generation": reports.generation_averages(pivot, profile),
        "type_distribution": reports.creatures_per_type(gold.silver("types")),
    }

    def store(name: str) -> DataFrame:
        path = wh.path("reports", name)
        built[name].write.mode("overwrite").parquet(path)
        return wh.spark.read.schema(built[name].schema).parquet(path)

    return run_concurrently({name: (lambda n=name: store(n)) for name in built}, len(built))


def run_refresh(wh: Warehouse, run_ts=ingest.DEFAULT_RUN_TS) -> DataFrame:
    """Run the whole refresh; report (step, table_name, row_count) of what was written."""
    run_id = new_run_id()
    counts: list[DataFrame] = []

    def count(step: str, name: str, df: DataFrame) -> None:
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(step).alias("step"), F.lit(name).alias("table_name"), "row_count"))

    def load(name: str) -> DataFrame:
        return LOADS[name](ingest.Load(wh, run_ts, f"{run_id}-{name}"))

    count("load", "catalog", load("catalog"))
    groups = run_concurrently({names: (lambda n=names: {name: load(name) for name in n}) for names in AFTER_CATALOG},
                              len(AFTER_CATALOG))
    for loaded in groups.values():
        for name, df in loaded.items():
            count("load", name, df)
    silver = run_concurrently({name: (lambda n=name: write_silver(wh, n)) for name in SILVER}, len(SILVER))
    for name, df in silver.items():
        count("silver", name, df)
    for name, df in write_gold(wh, from_tables=True, written=silver).items():
        count("gold", name, df)
    for name, df in refresh_reports(wh, silver).items():
        count("report", name, df)
    return reduce(lambda a, b: a.unionByName(b), counts)


def daily_refresh(spark: SparkSession, data_dir: str, run_ts=ingest.DEFAULT_RUN_TS) -> DataFrame:
    """End-to-end refresh over the landed data; one row per table written."""
    return run_refresh(Warehouse.scratch(spark, data_dir), run_ts)
