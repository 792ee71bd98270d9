"""The as-of join and the approximate join of names against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from strata.operators.as_of import join_as_of
from strata.operators.similar_text import within_edits
from strata.plans.audits import suggested_species_names
from tests.conftest import data_root


@pytest.mark.parametrize("time_slice", ["month", "hour"])
def test_rows_get_the_newest_version_at_their_moment(spark, time_slice):
    rng = random.Random(7)

    def moment():
        return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=6 * rng.randrange(800))

    # One key holds most rows.
    versions = {(rng.choice([1, 1, 1, 2, 3]), moment()): rng.choice([None, *range(20)]) for _ in range(300)}
    rows = [(rng.choice([1, 1, 1, 2, 3, 4]), moment(), rng.randrange(5)) for _ in range(600)]
    rows += [rows[0], (1, None, 0)]
    found = join_as_of(spark.createDataFrame(rows, "k long, at timestamp, other int"),
                       spark.createDataFrame([(k, t, v) for (k, t), v in versions.items()], "k long, at timestamp, v int"),
                       ["k"], "at", "v", time_slice).collect()

    def in_force(key, at):
        known = [(t, v) for (k, t), v in versions.items() if k == key and at and t <= at and v is not None]
        return max(known)[1] if known else None

    assert Counter((r.k, r.at and r.at.astimezone(dt.timezone.utc), r.other, r.v) for r in found) == Counter(
        (k, at, other, in_force(k, at)) for k, at, other in rows)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2])
def test_every_name_within_the_distance_is_found(spark, most):
    rng = random.Random(most)
    left, right = ({"".join(rng.choices("abcé", k=rng.randint(0, 7))) for _ in range(120)} for _ in range(2))
    frames = [spark.createDataFrame([(name,) for name in [*names, None, *list(names)[:3]]], f"{column} string")
              for names, column in ((left, "x"), (right, "y"))]
    found = Counter((r.x, r.y, r.distance) for r in within_edits(*frames, "x", "y", most).collect())
    assert found == Counter((a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= most)


def test_forms_of_names_are_never_broadcast(spark, capsys):
    names = spark.range(3).selectExpr("string(id) as x")
    within_edits(names, names.withColumnRenamed("x", "y"), "x", "y").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_suggestions_are_near_and_never_equal(spark):
    rows = suggested_species_names(spark, f"{data_root()}/sf0.1").collect()
    assert all(0 < edits(r.chain_name, r.species_name) == r.distance <= 2 for r in rows)
