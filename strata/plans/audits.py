"""Audits and replays over the landed data.

* failed responses are quarantined with the reason they cannot be loaded;
* repeated rows left by re-run loads are counted per history;
* stored detail rows are checked against their own raw document;
* child rows are rebuilt from the stored documents into a replay layer,
  leaving the histories untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.json import document, parse_variant
from strata.operators.latest import smallest_per_key
from strata.operators.nested import tree_to_edges
from strata.operators.similar_text import within_edits
from strata.plans import shred
from strata.plans.ingest import species_ids_by_name
from strata.plans.silver import run_concurrently
from strata.sources import schemas
from strata.sources.responses import failure_reason, newest_per_url, usable
from strata.sources.warehouse import Warehouse, new_run_id

# Histories audited for repeated rows.
AUDITED_HISTORIES = ["creature_roster", "creature_details", "creature_types", "creature_stats",
                     "creature_abilities", "creature_moves", "creature_species",
                     "evolution_edges", "type_relations"]

# History table -> the document array its rows come from.
CHILD_ARRAYS = {"creature_types": "types", "creature_stats": "stats",
                "creature_abilities": "abilities", "creature_moves": "moves"}

# Stored detail column -> field of the raw document it must agree with.
CHECKED_FIELDS = {"creature_id": "id", "height": "height", "weight": "weight",
                  "base_experience": "base_experience"}


def quarantine(responses: DataFrame) -> DataFrame:
    """Responses that cannot be loaded: non-200 status, or a missing or broken body."""
    reason = failure_reason(F.col("status_code"), F.col("body"))
    return (responses.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("response_id", "request_url", "resource", "status_code", "fetched_at",
                    "reason"))


def repeated_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows, distinct_rows, repeated_rows) per table, NULL equal to NULL.

    One pass per table: group by every column (partial aggregation collapses
    repeats before the shuffle), then sum the group sizes and count groups.
    """
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.sum("_n").alias("rows"),
                                F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows"),
            "distinct_rows",
            (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias("repeated_rows")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def parsed_details(details: DataFrame, schema: T.StructType = schemas.CREATURE_DOC) -> DataFrame:
    """Stored detail rows with their raw document parsed (``doc`` NULL unless an object)."""
    return details.withColumn("doc", document(parse_variant("raw_json"), schema))


def disagreements(details: DataFrame) -> DataFrame:
    """One row per stored field that disagrees with the row's own raw document."""
    scalars = T.StructType([schemas.CREATURE_DOC[f] for f in CHECKED_FIELDS.values()])
    parsed = parsed_details(details, scalars)
    checks = [F.struct(F.lit(field).alias("field"), F.col(col).alias("table_value"),
                       F.col(f"doc.{field}").alias("document_value"))
              for col, field in CHECKED_FIELDS.items()]
    broken = F.array(F.struct(F.lit("raw_json").alias("field"),
                              F.lit(None).cast("bigint").alias("table_value"),
                              F.lit(None).cast("bigint").alias("document_value")))
    differing = F.filter(F.array(*checks),
                         lambda c: ~c["table_value"].eqNullSafe(c["document_value"]))
    rows = F.when(F.col("doc").isNull(), broken).otherwise(differing)
    return parsed.select("creature_id", "fetched_at", F.inline(rows))


def replay_rows(details: DataFrame, table: str) -> DataFrame:
    """Child rows of one history rebuilt from every stored document."""
    # Only the array this table is built from is read out of each document.
    field = schemas.CREATURE_DOC[CHILD_ARRAYS[table]]
    parsed = parsed_details(details, T.StructType([field])).filter(F.col("doc").isNotNull())
    return shred.CHILD_TABLES[table](parsed)


def write_replay(wh: Warehouse, table: str) -> DataFrame:
    """Write the rebuilt rows to the replay layer and return them as stored."""
    rows = replay_rows(wh.history("creature_details"), table)
    return wh.replace(rows, "replay", table, schemas.HISTORY[table])


def repair(wh: Warehouse) -> DataFrame:
    """Append the child rows that stored documents list but a history lacks altogether.

    A load that stopped between its appends leaves fetches with details and
    without rows in some child history.  Returns (table_name, creature_id,
    fetched_at, n_rows) of what was appended; a second run finds nothing.
    """
    fetch = ["creature_id", "fetched_at"]
    # Which fetches lack rows is told without their documents; only those of such fetches are read.
    seen = reduce(DataFrame.unionByName, [wh.history(table).select(*fetch, F.lit(table).alias("_table"))
                                          for table in ["creature_details", *CHILD_ARRAYS]])
    stored = seen.groupBy(*fetch).agg(*[F.max(F.col("_table") == table).alias(f"_has_{table}")
                                        for table in ["creature_details", *CHILD_ARRAYS]])
    whole = reduce(Column.__and__, [F.col(f"_has_{table}") for table in CHILD_ARRAYS])
    partial = stored.filter(F.col("_has_creature_details") & ~whole).select(
        *[F.col(c).alias(f"_{c}") for c in fetch], *[f"_has_{table}" for table in CHILD_ARRAYS])
    same = F.col("creature_id").eqNullSafe(F.col("_creature_id")) & F.col("fetched_at").eqNullSafe(F.col("_fetched_at"))
    found = wh.history("creature_details").join(partial, same).drop("_creature_id", "_fetched_at")
    run = new_run_id()
    details = wh.land(smallest_per_key(found, [*fetch, *[f"_has_{table}" for table in CHILD_ARRAYS]],
                                       ["height", "weight", "base_experience", "raw_json"]), run, "partial_loads")

    def restore(table: str) -> DataFrame:
        wh.append(replay_rows(details.filter(~F.col(f"_has_{table}")), table), table, run)
        return wh.read_batch(table, run).groupBy(F.lit(table).alias("table_name"), *fetch).agg(
            F.count(F.lit(1)).alias("n_rows"))

    added = run_concurrently({table: (lambda t=table: restore(t)) for table in CHILD_ARRAYS}, len(CHILD_ARRAYS))
    return reduce(DataFrame.unionByName, added.values())


def name_suggestions(wh: Warehouse, edits: int = 2) -> DataFrame:
    """Species whose names nearly equal those of landed chain nodes that match no species.

    An edge whose node has no species gets a NULL end.  Returns ``chain_name``, ``species_name``,
    ``creature_id`` and ``distance`` (edits between the names, at most ``edits``).
    """
    chains = newest_per_url(usable(wh.history("api_responses"), schemas.CHAIN_DOC_VARIANT, "evolution-chain"))
    links = tree_to_edges(chains.select("request_url", F.col("doc.chain").alias("root")), "request_url", "root",
                          "$.evolves_to", "$.species.name", {})
    names = links.select(F.explode(F.array("parent_name", "child_name")).alias("chain_name")).distinct()
    # Names take far more memory than their compressed files suggest, too much to broadcast them.
    species = species_ids_by_name(wh.history("creature_species")).hint("merge")
    unknown = names.join(species, F.col("chain_name") == F.col("species_name"), "left_anti")
    return within_edits(unknown, species, "chain_name", "species_name", edits).join(species, "species_name").select(
        "chain_name", "species_name", "creature_id", "distance")


# ------------------------------------------------------------- entry points

def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of unusable responses and return it."""
    wh = Warehouse.scratch(spark, data_dir)
    rows = quarantine(wh.history("api_responses"))
    path = wh.path("quarantine", "failed_responses")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per history table."""
    wh = Warehouse.read_only(spark, data_dir)
    return repeated_rows({name: wh.history(name) for name in AUDITED_HISTORIES})


def raw_json_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored detail fields that disagree with their raw document."""
    return disagreements(Warehouse.read_only(spark, data_dir).history("creature_details"))


def backfill_types_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type rows rebuilt from every stored document, written to the replay layer."""
    return write_replay(Warehouse.scratch(spark, data_dir), "creature_types")


def backfill_stats_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stat rows rebuilt from every stored document, written to the replay layer."""
    return write_replay(Warehouse.scratch(spark, data_dir), "creature_stats")


def backfill_abilities_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ability rows rebuilt from every stored document, written to the replay layer."""
    return write_replay(Warehouse.scratch(spark, data_dir), "creature_abilities")


def backfill_moves_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move rows rebuilt from every stored document, written to the replay layer."""
    return write_replay(Warehouse.scratch(spark, data_dir), "creature_moves")


def repair_partial_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore child rows of fetches whose load stopped half-way; rows added per table and fetch."""
    return repair(Warehouse.scratch(spark, data_dir))


def suggested_species_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every name in a landed evolution chain that matches no species, the species it may stand for."""
    return name_suggestions(Warehouse.read_only(spark, data_dir))
