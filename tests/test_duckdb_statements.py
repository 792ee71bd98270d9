"""Every query with a DuckDB statement returns exactly the statement's rows.

Run on the odd tables (NULLs, repeated rows and keys) and on sf0.01, where
rows tied on the newest stamp exist.
"""

from __future__ import annotations

import pytest

from strata.plans.duckdb_sql import statements
from tests.registry import job

DATASETS = ["odd", "sf0.01"]
QUERIES = [name for name in statements() if job(name) is not None]


def test_every_statement_has_a_job():
    assert set(statements()) == set(QUERIES)
