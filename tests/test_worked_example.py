"""A small hand-worked catalog through silver, gold and every report.

The rows are made up for the test; the expected values were worked out by
hand from the rules each job documents.
"""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import gold, reports
from strata.plans.silver import current_state
from strata.sources import schemas

DAY1 = dt.datetime(2024, 1, 1)
DAY2 = dt.datetime(2024, 1, 2)

SPECIES = [(1, "alpha", "g1"), (2, "beta", "g1"), (3, "gamma", "g1"), (4, "delta", "g2"),
           (5, "epsilon", "g2"), (6, "zeta", "g2"), (7, "eta", "g2")]
TYPES = [(1, "grass", 1, DAY1), (1, "grass", 1, DAY2), (2, "grass", 1, DAY1), (2, "bug", 2, DAY1),
         (3, "grass", 1, DAY1), (3, "flying", 2, DAY1), (4, "normal", 1, DAY1),
         (4, "fairy", 1, DAY2), (5, "grass", 1, DAY1), (6, "grass", 1, DAY1)]
STATS = [(1, "hp", 10, DAY1), (1, "hp", 40, DAY2), (1, "attack", 50, DAY1), (1, "speed", 10, DAY1),
         (2, "hp", 60, DAY1), (2, "attack", 90, DAY1), (3, "hp", 70, DAY1),
         (3, "attack", 80, DAY1), (4, "hp", 30, DAY1), (4, "luck", 5, DAY1),
         (5, "defense", 120, DAY1), (6, "speed", 90, DAY1), (8, "attack", 200, DAY1)]
RELATIONS = [("fire", "grass", 2.0), ("fire", "bug", 2.0), ("ground", "grass", 0.5),
             ("ground", "bug", 0.5), ("ground", "flying", 0.0), ("void", "none", 1.0)]
EDGES = [(10, 1, 2), (10, 2, 3), (20, 4, 5), (20, 4, 6)]


@pytest.fixture(scope="module")
def layers(spark):
    species = spark.createDataFrame(
        [(i, n, None, None, None, "", g, DAY1) for i, n, g in SPECIES], schemas.SPECIES)
    types = spark.createDataFrame(TYPES, schemas.TYPES)
    stats = spark.createDataFrame([(i, n, v, 0, t) for i, n, v, t in STATS], schemas.STATS)
    relations = spark.createDataFrame([r + (DAY1,) for r in RELATIONS], schemas.RELATIONS)
    edges = spark.createDataFrame([e + (None, None, DAY1) for e in EDGES], schemas.EDGES)
    details = spark.createDataFrame([], schemas.DETAILS)
    silver = {"species": current_state(species, "species"), "types": current_state(types, "types"),
              "stats": current_state(stats, "stats"),
              "relations": current_state(relations, "relations"),
              "chains": current_state(edges, "chains"), "details": current_state(details, "details")}
    profile = gold.profile(silver["species"], silver["details"], silver["stats"], silver["types"])
    return {
        "silver": silver,
        "effectiveness": gold.effectiveness(silver["types"], silver["relations"]),
        "profile": profile,
        "hierarchy": gold.hierarchy(silver["chains"], silver["species"]),
        "per_edge": gold.hierarchy(silver["chains"], silver["species"], distinct_roots=False),
        "pivot": gold.stats_pivot(silver["stats"], profile),
    }


def test_silver_keeps_replaced_types_and_newest_stats(layers):
    assert layers["silver"]["types"].count() == 9
    stats = {(r.creature_id, r.stat_name): r.base_stat for r in layers["silver"]["stats"].collect()}
    assert len(stats) == 12 and stats[(1, "hp")] == 40


def test_effectiveness(layers):
    got = {(r.creature_id, r.attacker): r.final_damage_multiplier
           for r in layers["effectiveness"].collect()}
    expected = {}
    for creature, values in {1: (2, 0.5, 1), 5: (2, 0.5, 1), 6: (2, 0.5, 1), 2: (4, 0.25, 1),
                             3: (2, 0, 1), 4: (1, 1, 1)}.items():
        for attacker, value in zip(("fire", "ground", "void"), values):
            expected[(creature, attacker)] = float(value)
    assert got == expected


def test_profile_and_pivot(layers):
    profile = {r.creature_id: r for r in layers["profile"].collect()}
    assert {i: r.bst for i, r in profile.items()} == {1: 100, 2: 150, 3: 150, 4: 35, 5: 120,
                                                      6: 90, 7: None}
    assert profile[4].primary_type == "normal"
    pivot = {r.creature_id: r for r in layers["pivot"].collect()}
    assert sorted(pivot) == [1, 2, 3, 4, 5, 6, 8]
    assert (pivot[4].hp, pivot[4].bst, pivot[8].species_name) == (30, 35, None)


def test_hierarchy_both_root_modes(layers):
    rows = sorted((r.chain_id, r.creature_id, r.stage) for r in layers["hierarchy"].collect())
    assert rows == [(10, 1, 0), (10, 2, 1), (10, 3, 2), (20, 4, 0), (20, 5, 1), (20, 6, 1)]
    assert layers["per_edge"].count() == 9


def test_reports(layers):
    profile, pivot = layers["profile"], layers["pivot"]
    assert [r.species_name for r in reports.top_by(profile, "bst").collect()] == [
        "beta", "gamma", "epsilon", "alpha", "zeta", "delta", "eta"]
    assert [tuple(r) for r in reports.top_by(pivot, "attack").collect()] == [
        (None, 200), ("beta", 90), ("gamma", 80), ("alpha", 50), ("delta", None),
        ("epsilon", None), ("zeta", None)]
    speed = [tuple(r) for r in reports.top_by(pivot, "speed").collect()]
    assert speed[:2] == [("zeta", 90), ("alpha", 10)] and len(speed) == 7
    top3 = sorted((r.primary_type or "", r.species_name, r.ranking)
                  for r in reports.top_distinct_totals_by_type(profile).collect())
    assert top3 == sorted([("grass", "beta", 1), ("grass", "gamma", 1), ("grass", "epsilon", 2),
                           ("grass", "alpha", 3), ("normal", "delta", 1), ("", "eta", 1)])
    top5 = sorted((r.generation, r.rn, r.species_name)
                  for r in reports.top_totals_by_generation(profile).collect())
    assert top5 == [("g1", 1, "beta"), ("g1", 2, "gamma"), ("g1", 3, "alpha"),
                    ("g2", 1, "epsilon"), ("g2", 2, "zeta"), ("g2", 3, "delta"), ("g2", 4, "eta")]
    assert [tuple(r) for r in reports.exact_multiplier_pairs(
        layers["effectiveness"], profile).collect()] == [("beta", "fire")]
    strings = {r.chain_id: r.evolution_chain
               for r in reports.chain_strings_of(layers["hierarchy"]).collect()}
    assert strings == {10: "alpha -> beta -> gamma", 20: "delta -> epsilon -> zeta"}
