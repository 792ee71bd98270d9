"""Unbeaten rows, covering teams and profile versions against plain versions of themselves."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.skyline import unbeaten
from strata.plans.comparisons import pick_team
from strata.plans.documents import fields_by_day
from strata.plans.gold import Gold
from strata.plans.profile_history import profile_history
from strata.sources.warehouse import Warehouse
from tests.compare import spark_rows
from tests.conftest import data_root


@pytest.mark.parametrize("highest", [3, 1000])
def test_unbeaten_rows_equal_those_of_all_comparisons(spark, highest):
    rng = random.Random(highest)
    rows = [(i, *[None if rng.random() < 0.01 else rng.randrange(highest) for _ in range(4)]) for i in range(700)]
    rows += [(700, highest, 0, 0, 0), (701, highest, 0, 0, 0), (702, 0, 0, 0, -5)]
    columns = ["a", "b", "c", "d"]
    df = spark.createDataFrame(rows, "id long, a int, b int, c long, d int")
    whole = [r for r in rows if None not in r]
    expected = {r[0] for r in whole if not any(
        all(x >= y for x, y in zip(o[1:], r[1:])) and o[1:] != r[1:] for o in whole)}
    for block_rows in (20_000, 7):
        assert {r.id for r in unbeaten(df, columns, block_rows).collect()} == expected
    assert unbeaten(df.limit(0), columns).count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_team_equals_a_plain_greedy_choice(spark, dataset):
    gold = Gold(Warehouse.read_only(spark, f"{data_root()}/{dataset}"))
    profile = {r.creature_id: r for r in gold.profile().collect()}
    types, weak = {}, {}
    for r in gold.silver("types").collect():
        types.setdefault(r.creature_id, set()).add(r.type_name)
    for r in gold.effectiveness().filter("final_damage_multiplier > 1").collect():
        if r.creature_id in profile:
            weak.setdefault(r.attacker, set()).add(r.creature_id)
    left, expected = set(profile), []
    while True:
        hits = {i: left & set().union(*[weak.get(t, set()) for t in types.get(i, ())]) for i in profile}
        best = min(profile, key=lambda i: (-len(hits[i]), profile[i].bst is None, -(profile[i].bst or 0), i))
        if not hits[best]:
            break
        left -= hits[best]
        expected.append((len(expected) + 1, best, profile[best].species_name, profile[best].bst, len(hits[best]), len(left)))
    found = pick_team(gold.profile(), gold.silver("types"), gold.silver("relations")).collect()
    assert [tuple(r) for r in found] == expected


def test_fields_by_day_equal_a_plain_walk(spark):
    # Documents made up for the test: odd types, repeated names, and texts that are no objects.
    texts = ['{"a":1,"b":[{"c":null},{"c":"x"},2.5],"a":true}', '{"a":{"\\u0061":[]},"":[[1],["y"]]}', "[1]", "{", None,
             '{"a":NaN}', '{"a":1} x', "{}"]
    days = [dt.datetime(2024, 5, 1 + i % 2, 23, 59, tzinfo=dt.timezone.utc) for i in range(len(texts))]
    rows = spark.createDataFrame([*zip(days, texts), (days[0], texts[0])], "fetched_at timestamp, raw_json string")
    found = {(r.fetched_date.day, tuple(r.path), r.json_type): r.n_documents for r in fields_by_day(rows).collect()}
    assert found == {
        (1, (), "object"): 2, (1, ("a",), "boolean"): 2, (1, ("b",), "array"): 2, (1, ("b", "[]"), "object"): 2,
        (1, ("b", "[]"), "number"): 2, (1, ("b", "[]", "c"), "null"): 2, (1, ("b", "[]", "c"), "string"): 2,
        (2, (), "object"): 2, (2, ("a",), "object"): 1, (2, ("a", "a"), "array"): 1, (2, ("",), "array"): 1,
        (2, ("", "[]"), "array"): 1, (2, ("", "[]", "[]"), "number"): 1, (2, ("", "[]", "[]"), "string"): 1}


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_profile_versions_give_the_profile_of_any_moment(spark, dataset):
    data_dir = f"{data_root()}/{dataset}"
    versions = profile_history(spark, data_dir).cache()
    columns = [c for c in versions.columns if c not in ("valid_from", "valid_to", "is_current")]
    wh = Warehouse.read_only(spark, data_dir)
    stamps = [r[0] for r in versions.select("valid_from").distinct().orderBy("valid_from").collect()]
    for stamp in [stamps[0], stamps[len(stamps) // 2], stamps[-1]]:
        moment = F.lit(stamp)
        at = versions.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
        expected = Gold(wh, until=stamp).profile()
        assert spark_rows(at.select(*columns)) == spark_rows(expected.select(*columns))
    assert spark_rows(versions.filter("is_current").select(*columns)) == spark_rows(Gold(wh).profile().select(*columns))
    rows = sorted(versions.collect(), key=lambda r: (r.creature_id, r.valid_from))
    for a, b in zip(rows, rows[1:]):
        if a.creature_id == b.creature_id:
            assert a.valid_to == b.valid_from and [a[c] for c in columns] != [b[c] for c in columns]
        else:
            assert a.is_current and a.valid_to is None
