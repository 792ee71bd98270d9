"""Incremental loads from landed API responses into the bronze histories.

Every load follows the same shape:

1. compute its work list against the tables it writes (anti joins),
2. pick the newest usable response (status 200, body parses) per request URL,
3. shred the documents with declared schemas (unknown fields ignored),
4. append the batch to its history (one ``batch=<run id>`` folder).

The details load writes five tables from one batch of documents, so it
lands the parsed documents once in the run folder and shreds every table
from that copy; all five appends then see the same batch.  Work-list URLs
without any usable response are written to the run's ``<load>_skipped``
folder with the outcome of their newest response and stay pending for the
next run.
With a ``request`` function a load asks for its work list itself: the answers
are appended to the landed responses first, and only they are loaded.
Loads are at-least-once: a rerun after a stop loads the ids still pending,
and silver collapses any repeated rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import document, nesting, parse_variant
from strata.functions.time import utc_timestamp
from strata.functions.urls import id_from_url
from strata.operators.latest import (descending_nulls_last, latest_per_key, newest_first,
                                    ordering_struct)
from strata.operators.nested import labelled_edges, tree_to_edges
from strata.operators.worklist import take_batch
from strata.plans import shred
from strata.plans.silver import run_concurrently
from strata.plans.worklists import (chain_worklist, detail_worklist,
                                    relation_worklist, species_worklist)
from strata.sources import schemas
from strata.sources.fetch import answers_from
from strata.sources.responses import STATUS_OK, newest_per_url, usable, with_document
from strata.sources.warehouse import Warehouse, new_run_id

log = logging.getLogger(__name__)

# Run stamp used by the entry points when none is given.
DEFAULT_RUN_TS = "2026-01-01 00:00:00"

# Damage-relation list -> multiplier its elements carry.
RELATION_WEIGHTS = {
    "doc.damage_relations.double_damage_to": 2.0,
    "doc.damage_relations.half_damage_to": 0.5,
    "doc.damage_relations.no_damage_to": 0.0,
}
# Spark's JSON parser gives up beyond this many levels of objects and arrays.
MAX_NESTING = 990
# Row written for a type with no outgoing relations, so it is not fetched again.
NO_RELATIONS = ("none", 1.0)


# Requests URLs (column request_url): (urls, resource, run stamp) -> rows of api_responses.
Request = Callable[[DataFrame, str, object], DataFrame]


class Load:
    """One run of a load: its warehouse, run id and run stamp, and how it requests documents."""

    def __init__(self, wh: Warehouse, run_ts=DEFAULT_RUN_TS, run_id: str | None = None,
                 batch_size: int | None = None, request: Request | None = None):
        self.wh = wh
        self.request = request
        # Per requested URL: its answer, and the rows that it gave (kept when the load requests).
        self.answers: DataFrame | None = None
        self.added: DataFrame | None = None
        self.run_id = run_id or new_run_id()
        # Every attempt of a run appends under a name of its own: its work list leaves out
        # what earlier attempts have stored, so it must add to their rows, not replace them.
        self.attempt = f"{self.run_id}-{new_run_id()}"
        self.run_ts = utc_timestamp(run_ts)
        self.batch_size = batch_size

    def capped(self, work: DataFrame, key: str, url_col: str) -> DataFrame:
        """The work list, or its first ``batch_size`` keys when the run is capped.

        Keys whose URL has a usable response come first, lowest key first;
        keys with only failed or no responses come last, so they cannot
        fill every capped batch and starve the rest.
        """
        if self.batch_size is None:
            return work
        # Only bodies of the work list are parsed.
        urls = work.select(F.col(url_col).alias("request_url")).distinct()
        ready = (self.responses().filter(F.col("status_code") == STATUS_OK).join(urls, "request_url", "left_semi")
                 .withColumn("_doc", document(parse_variant("body"), schemas.OBJECT_PROBE))
                 .filter(F.col("_doc").isNotNull())
                 .select(F.col("request_url").alias("_ready_url")).distinct())
        ranked = work.join(ready, work[url_col] == ready["_ready_url"], "left").select(
            *work.columns, F.col("_ready_url").isNull().alias("_later"))
        return take_batch(ranked, ["_later", key], self.batch_size).drop("_later")

    def responses(self) -> DataFrame:
        return self.wh.history("api_responses")

    def responses_to(self, urls: DataFrame, resource: str) -> DataFrame:
        """Responses to some URLs: those that have landed, or those that this run requests."""
        if self.request is None:
            return self.responses().join(urls, "request_url", "left_semi")
        # Stored before anything reads them, so that no retry asks twice.
        self.wh.append(self.request(urls, resource, self.run_ts), "api_responses", self.attempt)
        return self.wh.read_batch("api_responses", self.attempt)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Give every row of the run the same UTC stamp."""
        return df.withColumn("fetched_at", self.run_ts)

    def land(self, df: DataFrame, name: str) -> DataFrame:
        return self.wh.land(df, self.run_id, name)

    def append(self, rows: DataFrame, table: str, whole: bool = False) -> DataFrame:
        """Append the run's rows to a history; return them as stored.

        ``whole`` rows do not depend on what is stored: a repeated run replaces them.

        The work list was planned before the write, over the files listed
        then, so appending to a table the plan reads is safe; a retried task
        re-reads the same files.
        """
        if self.request is not None and "request_url" in rows.columns:
            rows = self.added = self.land(rows, f"{table}_rows")
        batch = self.run_id if whole else self.attempt
        self.wh.append(rows, table, batch_id=batch)
        return self.wh.read_batch(table, batch)


def _resolve_documents(load: Load, work: DataFrame, url_col: str, schema,
                       name: str, resource: str) -> DataFrame:
    """Work-list rows joined to the newest usable object response of their URL.

    One pass over the responses of the work-list URLs only: the semi join
    comes first, so only those bodies are parsed.  Per URL it keeps the
    newest usable document (status 200, a JSON object) and the outcome of
    the newest response.  The per-URL result is landed once; URLs without
    a usable document are recorded as skipped, with the reason of their
    newest response ('missing' when none landed), and stay pending.
    The work list is landed too: it is read three times here, and finding it
    reads whole histories.
    """
    work = load.land(work, f"{name}_pending")
    urls = work.select(F.col(url_col).alias("request_url")).distinct()
    if load.request is not None:
        urls = load.land(urls.filter(F.col("request_url").isNotNull()), f"{name}_urls")
    responses = with_document(load.responses_to(urls, resource), schema)
    usable = (F.col("status_code") == STATUS_OK) & F.col("doc").isNotNull()
    order = ordering_struct(newest_first("fetched_at") + descending_nulls_last(["response_id"]))
    outcome = (F.when(F.col("status_code").isNull() | (F.col("status_code") != STATUS_OK),
                      F.lit("status"))
               .when(F.col("_variant").isNull() & (nesting("body") > MAX_NESTING), F.lit("too_deep"))
               .when(F.col("_variant").isNull(), F.lit("unparsable"))
               .when(F.col("doc").isNull(), F.lit("not_object")))
    per_url = responses.groupBy("request_url").agg(
        F.min_by(F.when(usable, F.struct("body", "doc")), F.when(usable, order)).alias("_best"),
        F.min_by(F.struct("response_id", "status_code", "fetched_at", outcome.alias("reason")),
                 order).alias("_newest"))
    landed = load.land(urls.join(per_url, "request_url", "left"), f"{name}_responses")
    load.answers = landed.select("request_url", "_newest.status_code", F.col("_best").isNotNull().alias("loaded"))
    skipped = load.land(landed.filter(F.col("_best").isNull()).select(
        "request_url", "_newest.response_id", "_newest.status_code", "_newest.fetched_at",
        F.coalesce("_newest.reason", F.lit("missing")).alias("reason")), f"{name}_skipped")
    count = skipped.count()
    if count:
        log.warning("run %s: %d %s URLs without a usable response, left pending",
                    load.run_id, count, name)
    docs = landed.filter(F.col("_best").isNotNull()).select(
        "request_url", F.col("_best.body").alias("body"), F.col("_best.doc").alias("doc"))
    return work.join(docs, work[url_col] == docs["request_url"])


# ------------------------------------------------------------------ loads

def load_catalog(load: Load) -> DataFrame:
    """Append every listed entity of every usable listing page (not incremental)."""
    pages = newest_per_url(usable(load.responses(), schemas.LISTING_PAGE, "creature-list",
                                  require_object=False).drop("body"))
    entries = pages.select(F.explode("doc.results").alias("r")).select(
        id_from_url(F.col("r.url")).alias("id"), F.col("r.name").alias("name"),
        F.col("r.url").alias("url"))
    return load.append(load.stamp(entries), "creature_roster", whole=True)


def load_details(load: Load) -> DataFrame:
    """Fetch documents of ids missing from any detail table; shred into all five."""
    work = load.capped(detail_worklist(load.wh).select("id", "url"), "id", "url")
    found = _resolve_documents(load, work, "url", schemas.CREATURE_DOC, "details", "creature")
    docs = load.stamp(found.select("request_url", F.col("doc.id").alias("creature_id"), "body", "doc"))
    # The parsed batch is landed once; all five appends read this one copy.
    landed = load.added = load.land(docs, "documents")
    # The five appends read the same landed copy and are independent jobs.
    appends = {table: (lambda t=table, r=rows: load.append(r(landed), t))
               for table, rows in shred.CHILD_TABLES.items()}
    appends["creature_details"] = lambda: load.append(shred.details_rows(landed),
                                                      "creature_details")
    return run_concurrently(appends, len(appends))["creature_details"]


def load_species(load: Load) -> DataFrame:
    """Fetch species documents for roster ids with no species row."""
    work = load.capped(species_worklist(load.wh), "id", "species_url")
    found = _resolve_documents(load, work, "species_url", schemas.SPECIES_DOC, "species", "creature-species")
    rows = found.select(
        "request_url",
        F.col("id").alias("creature_id"), F.col("doc.name").alias("species_name"),
        F.col("doc.evolution_chain.url").alias("evolution_chain_url"),
        F.col("doc.color.name").alias("color"), F.col("doc.shape.name").alias("shape"),
        F.coalesce(F.col("doc.habitat.name"), F.lit("")).alias("habitat"),
        F.col("doc.generation.name").alias("generation"))
    return load.append(load.stamp(rows), "creature_species")


def species_ids_by_name(species: DataFrame) -> DataFrame:
    """Name -> creature id from the newest species row of each name (ties: smallest id)."""
    newest = latest_per_key(species.select("species_name", "creature_id", "fetched_at"),
                            ["species_name"], "fetched_at", ["creature_id"])
    return newest.filter(F.col("species_name").isNotNull()).select("species_name",
                                                                    "creature_id")


def load_chains(load: Load) -> DataFrame:
    """Fetch every unloaded chain document and append one edge per parent-child link."""
    work = chain_worklist(load.wh)
    found = _resolve_documents(load, work, "url", schemas.CHAIN_DOC_VARIANT, "chains", "evolution-chain")
    trees = load.land(found.select(F.struct(F.col("doc.id").alias("chain_id"), "request_url").alias("of"),
                                   F.col("doc.chain").alias("root")), "trees")
    links = tree_to_edges(trees, "of", "root", "$.evolves_to", "$.species.name",
                          {"min_level": ("$.evolution_details[0].min_level", "bigint"),
                           "trigger": ("$.evolution_details[0].trigger.name", "string")}).select("of.*", "*").drop("of")
    names = species_ids_by_name(load.wh.history("creature_species"))
    parent = names.select(F.col("species_name").alias("parent_name"),
                          F.col("creature_id").alias("from_creature"))
    child = names.select(F.col("species_name").alias("child_name"),
                         F.col("creature_id").alias("to_creature"))
    edges = links.join(parent, "parent_name", "left").join(child, "child_name", "left")
    return load.append(load.stamp(edges), "evolution_edges")


def load_relations(load: Load) -> DataFrame:
    """Fetch relation documents of listed types never loaded as a source."""
    work = load.capped(relation_worklist(load.wh).select("name", "url").distinct(), "name",
                       "url")
    found = _resolve_documents(load, work, "url", schemas.TYPE_DOC, "relations", "type")
    rows = labelled_edges(found.select(F.col("name").alias("source"), "request_url", "doc"),
                          ["source", "request_url"],
                          RELATION_WEIGHTS, target="target", weight="damage_multiplier",
                          sentinel=NO_RELATIONS)
    return load.append(load.stamp(rows), "type_relations")


def _outcome(load: Load, name: str) -> DataFrame:
    """Per URL that a load requested: status, whether it was loaded, and the rows that it gave."""
    ends = [c for c in ("from_creature", "to_creature") if c in load.added.columns]
    open_end = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ends], F.lit(False))
    rows = load.added.groupBy("request_url").agg(F.count(F.lit(1)).alias("n_rows"),
                                                 F.count_if(open_end).alias("n_unresolved"))
    return load.answers.join(rows, "request_url", "left").select(
        F.lit(name).alias("load_name"), "request_url", "status_code", "loaded",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_unresolved", F.lit(0)).alias("n_unresolved"))


def request_and_load(wh: Warehouse, request: Request, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Request and load everything that is pending; each load sees what earlier ones added.

    Returns one row per load and requested URL.  A rerun requests only what is
    still pending.
    """
    outcomes = []
    for name, job in {"details": load_details, "species": load_species, "chains": load_chains,
                      "relations": load_relations}.items():
        load = Load(wh, run_ts, request=request)
        job(load)
        outcomes.append(_outcome(load, name))
    return reduce(DataFrame.unionByName, outcomes)


# ------------------------------------------------------------- entry points

def _run(spark: SparkSession, data_dir: str, run_ts, job) -> DataFrame:
    return job(Load(Warehouse.scratch(spark, data_dir), run_ts))


def ingest_catalog(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Append the whole landed listing to the roster history; return the appended rows."""
    return _run(spark, data_dir, run_ts, load_catalog)


def ingest_details(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Load pending creature documents into the five detail histories; return details rows."""
    return _run(spark, data_dir, run_ts, load_details)


def ingest_species(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Load species documents of roster ids without species; return the appended rows."""
    return _run(spark, data_dir, run_ts, load_species)


def ingest_chains(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Load every unloaded evolution chain as edges; return the appended rows."""
    return _run(spark, data_dir, run_ts, load_chains)


def ingest_relations(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Load damage relations of types not yet loaded; return the appended rows."""
    return _run(spark, data_dir, run_ts, load_relations)


def fetch_and_load(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Request and load all pending documents from a stored copy of the API, ``remote_documents``."""
    documents = spark.read.parquet(f"{data_dir}/remote_documents.parquet")
    return request_and_load(Warehouse.scratch(spark, data_dir), answers_from(documents), run_ts)
