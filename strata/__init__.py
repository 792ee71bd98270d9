"""strata: layered (bronze, silver, gold) catalog pipelines on Spark.

The library keeps an append-only history of landed JSON API documents
(bronze), derives the current state of every record from it (silver), and
builds analytical models and reports on top (gold).  Everything is written
with the DataFrame API so Catalyst plans, prunes and pushes down the work.

Sub-packages:

* ``functions``  -- column expressions (URL ids, JSON parsing, UTC days).
* ``operators``  -- reusable DataFrame -> DataFrame building blocks.
* ``sources``    -- declared schemas, the table layout and the sinks.
* ``plans``      -- the catalog's silver, gold, report, ingestion and audit jobs.
* ``streaming``  -- Structured Streaming variants of loading and upserts.
"""

__version__ = "0.1.0"
