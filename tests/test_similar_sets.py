"""The exact similarity join against all pairs by brute force."""

from __future__ import annotations

import random

import pytest

from strata.operators.similar_sets import candidate_pairs, similar_pairs

SCHEMA = "owner long, item string, size int"


def similarity(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def varied_sets(rng: random.Random, groups: int = 25, copies: int = 8) -> dict[int, set]:
    sets = []
    for _ in range(groups):
        base = rng.sample(range(400), rng.randint(1, 60))
        for copy in range(copies):
            changed = [x if rng.random() > copy / 30 else rng.randrange(400) for x in base]
            sets.append(set(changed[:rng.randint(max(1, len(base) * 3 // 4), len(base))]))
    sets += [{0}, {0}, {0}, sets[0], sets[0]]
    return dict(enumerate(sets))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pairs_equal_those_of_all_comparisons(spark, threshold):
    sets = varied_sets(random.Random(3))
    rows = [(i, f"item {x}", 0) for i, items in sets.items() for x in items]
    rows += [*rows[:50], (999, None, 0), (None, None, 0)]
    members = spark.createDataFrame(rows, SCHEMA)
    found = {(r.a, r.b): (r.n_shared, r.similarity) for r in similar_pairs(members, "owner", "item", threshold).collect()}
    expected = {(a, b): (len(sets[a] & sets[b]), similarity(sets[a], sets[b])) for a in sets for b in sets
                if a < b and similarity(sets[a], sets[b]) >= threshold}
    assert found == expected
    assert similar_pairs(members.limit(0), "owner", "item", threshold).count() == 0


def test_pairs_within_known_groups_are_left_out_and_no_other(spark):
    sets = varied_sets(random.Random(5))
    members = spark.createDataFrame([(i, str(x), 0) for i, items in sets.items() for x in items], SCHEMA)
    grouped = members.selectExpr("*", "owner % 3 as team")
    found = {(min(r), max(r)) for r in candidate_pairs(grouped, "owner", "item", 0.8, known="team").collect()}
    assert all(a % 3 != b % 3 for a, b in found)
    assert found >= {(a, b) for a in sets for b in sets
                     if a < b and a % 3 != b % 3 and similarity(sets[a], sets[b]) >= 0.8}


def test_edited_copies_of_one_set_are_not_paired_with_each_other(spark):
    # Every copy replaces a fifth of the items by its own, so none is similar to another.
    rows = [(i, f"{i}-{x}" if (x * 7 + i) % 5 == 0 else str(x), 0) for i in range(300) for x in range(100)]
    assert candidate_pairs(spark.createDataFrame(rows, SCHEMA), "owner", "item", 0.8).count() == 0


def test_sets_that_share_only_some_common_items_are_hardly_compared(spark):
    # With few items in all, every set meets most others in one of its first items.
    rng = random.Random(9)
    sets = {i: set(rng.sample(range(150), 20)) for i in range(400)}
    members = spark.createDataFrame([(i, str(x), 0) for i, items in sets.items() for x in items], SCHEMA)
    assert not any(similarity(sets[a], sets[b]) >= 0.5 for a in sets for b in sets if a < b)
    assert candidate_pairs(members, "owner", "item", 0.5).count() < 40
