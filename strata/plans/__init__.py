"""The catalog's jobs: silver current state, gold models, reports, loads and audits.

Each job comes in two forms: a builder over DataFrames (used to compose jobs
and tested directly) and an entry point ``name(spark, data_dir, ...)`` that
reads the history tables under ``data_dir`` and, where the job writes, writes
into a fresh warehouse folder below the session's checkpoint directory.
"""
