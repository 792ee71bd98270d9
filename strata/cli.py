"""Command line: run any job's entry point over a data folder.

    python -m strata top3_by_type /data/catalog --show 20
    spark-submit --py-files strata.zip strata/cli.py daily_refresh /data/catalog \
        --output /data/out/refresh

``python -m strata --help`` lists every job.

The session comes from ``build_session`` (or the one ``spark-submit``
provides); jobs that write use a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from strata.plans import (audits, chains, changes, comparisons, documents, gold, history, ingest, profile_history,
                          refresh, reports, silver, validation, worklists)
from strata.streaming import jobs as streaming

_MODULES = [silver, gold, reports, comparisons, documents, history, profile_history, changes, worklists, ingest,
            refresh, audits, validation, chains, streaming]


def entry_points() -> dict:
    """Every public function of the plan modules that takes (spark, data_dir, ...)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = entry_points()
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the landed <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)

    from strata.session import build_session

    spark = build_session(f"strata-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
