"""Query name -> library job taking (spark, data_dir), as the command line finds them."""

from __future__ import annotations

from strata.cli import entry_points

_JOBS = entry_points()


def job(name: str):
    return _JOBS.get(name)
