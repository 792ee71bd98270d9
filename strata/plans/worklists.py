"""Work lists of the incremental loads: what the source lists that is not loaded yet.

Every list is an anti join (or a presence check) against the tables the load
writes, so a load that stops half-way simply finds the rest still pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import document, parse_variant
from strata.functions.urls import url_from_id
from strata.operators.worklist import missing_in_any, pending, take_batch
from strata.plans.history import newest_roster_rows
from strata.sources import schemas
from strata.sources.responses import usable
from strata.sources.warehouse import Warehouse

# URL layout of the catalog API (from the landed documents).
API_BASE = "https://catalog.example/api/v2/"
SPECIES_URL_PREFIX = API_BASE + "creature-species/"
CHAIN_URL_PREFIX = API_BASE + "evolution-chain/"

# Detail history table -> presence flag reported by the detail work list.
DETAIL_TABLES = {
    "creature_details": "in_details",
    "creature_types": "in_types",
    "creature_stats": "in_stats",
    "creature_abilities": "in_abilities",
    "creature_moves": "in_moves",
}


def detail_worklist(wh: Warehouse) -> DataFrame:
    """Newest roster row of ids missing from at least one detail table, with flags."""
    roster = newest_roster_rows(wh.history("creature_roster")).select("id", "url")
    targets = {flag: wh.history(table) for table, flag in DETAIL_TABLES.items()}
    return missing_in_any(roster, "id", targets, "creature_id")


def species_worklist(wh: Warehouse) -> DataFrame:
    """Roster ids with no species row, with the species document URL."""
    ids = wh.history("creature_roster").filter(F.col("id").isNotNull()).select("id").distinct()
    loaded = wh.history("creature_species").select(F.col("creature_id").alias("id"))
    return pending(ids, loaded, "id").select(
        "id", url_from_id(SPECIES_URL_PREFIX, "id").alias("species_url"))


def chain_worklist(wh: Warehouse) -> DataFrame:
    """Chain URLs named by species rows whose chain has no loaded edge."""
    urls = (wh.history("creature_species").filter(F.col("evolution_chain_url").isNotNull())
            .select(F.col("evolution_chain_url").alias("url")).distinct())
    loaded = (wh.history("evolution_edges").select("chain_id").distinct()
              .select(url_from_id(CHAIN_URL_PREFIX, "chain_id").alias("url")))
    return pending(urls, loaded, "url")


def stale_worklist(wh: Warehouse) -> DataFrame:
    """Loaded creatures that were listed again after their newest detail fetch."""
    listed = newest_roster_rows(wh.history("creature_roster")).select(
        "id", "url", F.col("fetched_at").alias("last_listed"))
    fetched = wh.history("creature_details").groupBy(F.col("creature_id").alias("id")).agg(
        F.max("fetched_at").alias("last_fetched"))
    return listed.join(fetched, "id").filter("last_fetched < last_listed")


def latest_type_listing(wh: Warehouse) -> DataFrame:
    """(name, url) of the newest usable type listing, one row per listed element."""
    pages = usable(wh.history("api_responses"), schemas.LISTING_PAGE, "type-list",
                   require_object=False)
    newest = pages.orderBy(F.col("fetched_at").desc_nulls_last(),
                           F.col("response_id").desc_nulls_last()).limit(1)
    return newest.select(F.inline(F.coalesce(F.col("doc.results"),
                                             F.array().cast("array<struct<name:string,url:string>>"))))


def relation_worklist(wh: Warehouse) -> DataFrame:
    """Listed types never loaded as a relation source (a name listed twice repeats)."""
    sources = wh.history("type_relations").select(F.col("source").alias("_source")).distinct()
    listed = latest_type_listing(wh)
    return listed.join(sources, F.col("name") == F.col("_source"), "left_anti")


# ------------------------------------------------------------- entry points

def pending_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster entities whose detail load is missing or incomplete, with presence flags."""
    return detail_worklist(Warehouse.read_only(spark, data_dir))


def stale_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatures whose details are older than their newest listing: candidates for a re-fetch."""
    return stale_worklist(Warehouse.read_only(spark, data_dir))


def pending_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster entities with no species row, with the document URL to fetch."""
    return species_worklist(Warehouse.read_only(spark, data_dir))


def pending_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolution chain URLs whose chain has no loaded edge yet."""
    return chain_worklist(Warehouse.read_only(spark, data_dir))


def pending_relation_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types of the latest type listing never loaded as a relation source."""
    return relation_worklist(Warehouse.read_only(spark, data_dir))


def next_detail_batch(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The next capped batch of the detail work list, lowest ids first."""
    work = detail_worklist(Warehouse.read_only(spark, data_dir))
    return take_batch(work.select("id", "url"), ["id"], n)


# ------------------------------------------------------------- load progress

def _url_states(responses: DataFrame) -> DataFrame:
    """Per requested URL: whether any landed response is usable (200 and a JSON object)."""
    is_usable = ((F.col("status_code") == 200)
                 & document(parse_variant("body"), schemas.OBJECT_PROBE).isNotNull())
    return responses.groupBy("request_url").agg(
        F.max(F.coalesce(is_usable, F.lit(False))).alias("_usable"))


def _progress(load: str, universe: DataFrame, pending_urls: DataFrame,
              states: DataFrame) -> DataFrame:
    """One progress row: keys, loaded, and pending split by what has been landed for them."""
    pending_state = (pending_urls.join(states, pending_urls["url"] == states["request_url"],
                                       "left")
                     .select(F.lit(True).alias("_pending"), "_usable"))
    keys = universe.select(F.lit(False).alias("_pending"),
                           F.lit(None).cast("boolean").alias("_usable"))
    pending = F.col("_pending")
    counts = keys.unionByName(pending_state).agg(
        F.count(F.when(~pending, 1)).alias("keys"),
        F.count(F.when(pending, 1)).alias("pending"),
        F.count(F.when(pending & F.col("_usable"), 1)).alias("pending_ready"),
        F.count(F.when(pending & ~F.col("_usable"), 1)).alias("pending_failed"),
        F.count(F.when(pending & F.col("_usable").isNull(), 1)).alias("pending_unfetched"))
    return counts.select(
        F.lit(load).alias("load"), "keys", (F.col("keys") - F.col("pending")).alias("loaded"),
        "pending", "pending_ready", "pending_failed", "pending_unfetched")


def progress_of_loads(wh: Warehouse) -> DataFrame:
    """Backlog of each incremental load.

    Per load: the keys it covers, how many are loaded, and the pending ones
    split into ready (a usable response has landed, the next run loads it),
    failed (only unusable responses landed) and unfetched (nothing landed).
    """
    states = _url_states(wh.history("api_responses"))
    roster = newest_roster_rows(wh.history("creature_roster")).select("id", "url")
    details = _progress("details", roster, detail_worklist(wh).select("url"), states)
    species_ids = (wh.history("creature_roster").filter(F.col("id").isNotNull())
                   .select("id").distinct())
    species = _progress("species", species_ids,
                        species_worklist(wh).select(F.col("species_url").alias("url")), states)
    chain_urls = (wh.history("creature_species").filter(F.col("evolution_chain_url").isNotNull())
                  .select("evolution_chain_url").distinct())
    chains = _progress("chains", chain_urls, chain_worklist(wh), states)
    relations = _progress("relations", latest_type_listing(wh),
                          relation_worklist(wh).select("url"), states)
    return details.unionByName(species).unionByName(chains).unionByName(relations)


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog of the details, species, chains and relations loads."""
    return progress_of_loads(Warehouse.read_only(spark, data_dir))
