"""Silver layer: the current state of every key, rebuilt in full from history.

For each history table the newest row per business key wins; rows tied on
``fetched_at`` are ordered by the remaining columns ascending, NULLs last, so
exact repeats collapse and same-stamp variants resolve deterministically.  A
child row missing from a newer document keeps its older version (state is
kept per key, not per document snapshot).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.latest import latest_per_key
from strata.sources import schemas
from strata.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SilverSpec:
    history: str
    keys: tuple[str, ...]
    tiebreak: tuple[str, ...]
    partition_by_date: bool = True

    @property
    def schema(self) -> T.StructType:
        return schemas.HISTORY[self.history]


# Silver table -> its history table, business key and same-stamp tie-break.
SILVER = {
    "details": SilverSpec("creature_details", ("creature_id",),
                          ("height", "weight", "base_experience", "raw_json")),
    "types": SilverSpec("creature_types", ("creature_id", "type_name"), ("slot",)),
    "stats": SilverSpec("creature_stats", ("creature_id", "stat_name"), ("base_stat", "effort")),
    "abilities": SilverSpec("creature_abilities", ("creature_id", "ability_name"),
                            ("is_hidden", "slot")),
    "moves": SilverSpec("creature_moves",
                        ("creature_id", "move_name", "learn_method", "level_learned_at"), ()),
    "species": SilverSpec("creature_species", ("creature_id",),
                          ("species_name", "evolution_chain_url", "color", "shape", "habitat",
                           "generation")),
    "chains": SilverSpec("evolution_edges", ("chain_id", "from_creature", "to_creature"),
                         ("min_level", "trigger")),
    "relations": SilverSpec("type_relations", ("source", "target"), ("damage_multiplier",),
                            partition_by_date=False),
}


def current_state(history: DataFrame, name: str) -> DataFrame:
    """The silver rows of one table computed from its history DataFrame."""
    spec = SILVER[name]
    return latest_per_key(history, spec.keys, "fetched_at", spec.tiebreak)


def silver_frame(wh: Warehouse, name: str, from_tables: bool = False, until=None) -> DataFrame:
    """A silver table: read from storage, or derived lazily from bronze history up to ``until``."""
    spec = SILVER[name]
    if from_tables:
        return wh.table("silver", name, spec.schema)
    return current_state(wh.history(spec.history, until=until), name)


def write_silver(wh: Warehouse, name: str) -> DataFrame:
    """Replace one silver table in full and return it as stored."""
    spec = SILVER[name]
    return wh.replace(current_state(wh.history(spec.history), name), "silver", name,
                      spec.schema, partition_by_date=spec.partition_by_date)


def rebuild_silver_tables(wh: Warehouse, parallel: int = 8) -> DataFrame:
    """Replace all eight silver tables; report (table_name, row_count) read back.

    The tables are independent, so up to ``parallel`` rebuilds are submitted
    as concurrent Spark jobs; the scheduler shares the executors among them.
    """
    written = run_concurrently({name: (lambda n=name: write_silver(wh, n)) for name in SILVER},
                               parallel)
    counts = None
    for name in SILVER:
        part = written[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def run_concurrently(jobs: dict, parallel: int) -> dict:
    """Run independent driver-side job submissions on a small thread pool."""
    if parallel <= 1:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}


# ------------------------------------------------------------- entry points

def _write(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return write_silver(Warehouse.scratch(spark, data_dir), name)


def silver_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each creature's details."""
    return _write(spark, data_dir, "details")


def silver_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each (creature, type); a replaced type survives beside its successor."""
    return _write(spark, data_dir, "types")


def silver_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each (creature, stat name)."""
    return _write(spark, data_dir, "stats")


def silver_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each (creature, ability)."""
    return _write(spark, data_dir, "abilities")


def silver_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stamp of each (creature, move, method, level)."""
    return _write(spark, data_dir, "moves")


def silver_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each creature's species row."""
    return _write(spark, data_dir, "species")


def silver_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each evolution edge (chain, from, to)."""
    return _write(spark, data_dir, "chains")


def silver_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest damage multiplier of each (source type, target type)."""
    return _write(spark, data_dir, "relations")


def rebuild_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole silver layer and report the size of each table."""
    return rebuild_silver_tables(Warehouse.scratch(spark, data_dir))
