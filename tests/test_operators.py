"""Operators on small rows built here, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from strata.functions.urls import id_from_url
from strata.operators.graph import cyclic_nodes, hierarchy_levels, maximal_paths
from strata.operators.latest import latest_per_key
from strata.operators.nested import labelled_edges, tree_to_edges
from strata.operators.ranking import top_n_per_group
from strata.plans.history import validity_intervals

T0 = dt.datetime(2024, 1, 1)


def ts(days: int) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# ------------------------------------------------------------ latest per key

def _brute_latest(rows):
    best = {}
    for row in rows:
        key, stamp, a, b = row
        rank = (-(stamp.timestamp()), a is None, a if a is not None else 0,
                b is None, b if b is not None else "")
        if key not in best or rank < best[key][0]:
            best[key] = (rank, row)
    return sorted((r for _, r in best.values()), key=repr)


def test_latest_per_key_matches_brute_force_under_any_partitioning(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        rows.append((rng.choice([1, 2, 3, None]), ts(rng.randint(0, 3)),
                     rng.choice([None, 1, 2]), rng.choice([None, "a", "b", "é"])))
    rows += rows[:50]  # exact repeats
    df = spark.createDataFrame(rows, "k long, fetched_at timestamp, a long, b string")
    expected = _brute_latest(rows)
    for parts in (1, 3, 11):
        got = latest_per_key(df.repartition(parts), ["k"], "fetched_at", ["a", "b"])
        assert rows_of(got) == expected


def test_latest_per_key_plans_partial_aggregation_before_the_shuffle(spark):
    df = spark.createDataFrame([(1, ts(0), 2)], "k long, fetched_at timestamp, a long")
    plan = latest_per_key(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_min(struct(" in plan
    assert plan.index("Exchange") < plan.rindex("partial_min(struct(")


# ------------------------------------------------------------------- urls

def test_id_from_url(spark):
    # Made-up URLs covering the trailing-slash rule.
    urls = [("https://catalog.example/api/v2/creature/25/", 25),
            ("https://catalog.example/api/v2/creature/25", None),
            ("nothing", None), (None, None),
            ("https://catalog.example/api/v2/creature/99999999999999999999/", None)]
    df = spark.createDataFrame([(u,) for u, _ in urls], "url string")
    got = [r[0] for r in df.select(id_from_url("url")).collect()]
    assert got == [e for _, e in urls]


# ---------------------------------------------------------- labelled edges

def test_labelled_edges_with_sentinel(spark):
    schema = ("src string, a array<struct<name:string>>, b array<struct<name:string>>")
    df = spark.createDataFrame(
        [("x", [{"name": "p"}, {"name": "p"}], None), ("y", [], None), ("z", None, [{"name": "q"}])],
        schema)
    out = labelled_edges(df, ["src"], {"a": 2.0, "b": 0.5}, sentinel=("none", 1.0))
    assert rows_of(out) == sorted([("x", "p", 2.0), ("x", "p", 2.0), ("y", "none", 1.0),
                                   ("z", "q", 0.5)], key=repr)


# --------------------------------------------------------------- hierarchy

EDGES = "g long, p long, c long"


def test_hierarchy_levels_roots_and_cycles(spark):
    edges = spark.createDataFrame(
        [(10, 1, 2), (10, 2, 3), (20, 4, 5), (20, 4, 6), (30, 7, 8), (30, 8, 9), (30, 9, 8),
         (40, None, 11), (50, 12, None)], EDGES)
    got = rows_of(hierarchy_levels(edges, "g", "p", "c"))
    assert got == sorted([(10, 1, 0), (10, 2, 1), (10, 3, 2), (20, 4, 0), (20, 5, 1),
                          (20, 6, 1), (30, 7, 0), (30, 8, 1), (30, 9, 2), (50, 12, 0),
                          (50, None, 1)], key=repr)
    per_edge = hierarchy_levels(edges, "g", "p", "c", distinct_roots=False)
    # A root with two edges repeats itself and its subtree twice.
    assert per_edge.filter(F.col("g") == 20).count() == 6


def _brute_cycles(edges):
    out = set()
    nodes = {(g, u) for g, u, v in edges} | {(g, v) for g, u, v in edges}
    for g, start in nodes:
        seen, todo = set(), [v for gg, u, v in edges if gg == g and u == start]
        while todo:
            n = todo.pop()
            if n == start:
                out.add((g, start))
                break
            if n in seen:
                continue
            seen.add(n)
            todo += [v for gg, u, v in edges if gg == g and u == n]
    return sorted(out)


def test_cyclic_nodes_matches_brute_force(spark):
    rng = random.Random(3)
    edges = [(rng.randint(1, 3), rng.randint(1, 8), rng.randint(1, 8)) for _ in range(40)]
    df = spark.createDataFrame(edges + [(4, None, 1), (4, 1, None)], EDGES)
    got = rows_of(cyclic_nodes(df, "g", "p", "c"))
    assert got == _brute_cycles(edges)


def _brute_paths(edges):
    children = {e[2] for e in edges if e[2] is not None}
    roots = sorted({(g, p) for g, p, c in edges if p is not None and p not in children})
    step = {(p, c) for g, p, c in edges if p is not None and c is not None}
    out = set()

    def walk(g, path):
        nxt = [c for p, c in step if p == path[-1] and c not in path]
        if not nxt:
            out.add((g, tuple(path)))
        for c in nxt:
            walk(g, path + [c])

    for g, r in roots:
        walk(g, [r])
    return sorted(out)


def test_maximal_paths_matches_brute_force(spark):
    rng = random.Random(5)
    edges = [(rng.randint(1, 2), rng.randint(1, 9), rng.choice([None] + list(range(1, 10))))
             for _ in range(25)]
    df = spark.createDataFrame(edges, EDGES)
    got = sorted((g, tuple(p)) for g, p in maximal_paths(df, "g", "p", "c").collect())
    assert got == _brute_paths(edges)


# ---------------------------------------------------------------- tree walk

def test_tree_to_edges_walks_any_depth(spark):
    # A made-up chain document: a root with two children, one of them with a child.
    doc = ('{"id": 7, "chain": {"species": {"name": "a"}, "evolution_details": [], "evolves_to": ['
           '{"species": {"name": "b"}, "evolution_details": [{"min_level": 5, "trigger": '
           '{"name": "level-up"}}, {"min_level": 9}], "evolves_to": [{"species": {"name": "c"},'
           ' "evolution_details": [], "evolves_to": []}]},'
           '{"species": {"name": "d"}, "evolution_details": [], "evolves_to": []}]}}')
    lone = '{"id": 8, "chain": {"species": {"name": "z"}, "evolution_details": [], "evolves_to": []}}'
    docs = spark.createDataFrame([(doc,), (lone,)], "body string").select(
        F.try_variant_get(F.try_parse_json("body"), "$.id", "bigint").alias("id"),
        F.try_variant_get(F.try_parse_json("body"), "$.chain", "variant").alias("root"))
    out = tree_to_edges(docs, "id", "root", "$.evolves_to", "$.species.name",
                        {"min_level": ("$.evolution_details[0].min_level", "bigint"),
                         "trigger": ("$.evolution_details[0].trigger.name", "string")})
    assert rows_of(out) == sorted([(7, "a", "b", 5, "level-up"), (7, "a", "d", None, None),
                                   (7, "b", "c", None, None)], key=repr)


# ---------------------------------------------------------------- rankings

def test_dense_top_n_keeps_ties_and_groups_nulls(spark):
    df = spark.createDataFrame(
        [("g", 1, 10), ("g", 2, 10), ("g", 3, 9), ("g", 4, 8), ("g", 5, 7), ("g", 6, None),
         (None, 7, 1)], "grp string, id long, v long")
    out = top_n_per_group(df, ["grp"], "v", 3, ties="dense")
    assert sorted(r["id"] for r in out.collect()) == [1, 2, 3, 4, 7]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


# ------------------------------------------------------- validity intervals

def test_validity_intervals_merge_runs(spark):
    rows = [(1, "hp", 5, 0, ts(0)), (1, "hp", 5, 0, ts(1)), (1, "hp", 6, 0, ts(2)),
            (1, "hp", 9, 0, ts(2)), (1, "hp", 5, 0, ts(3)), (1, "hp", None, None, ts(4)),
            (1, "hp", None, None, ts(5))]
    df = spark.createDataFrame(rows, "creature_id long, stat_name string, base_stat long, "
                                     "effort long, fetched_at timestamp")
    got = rows_of(validity_intervals(df, ["creature_id", "stat_name"], ["base_stat", "effort"]))
    assert got == sorted([(1, "hp", 5, 0, ts(0), ts(2), False), (1, "hp", 6, 0, ts(2), ts(3), False),
                          (1, "hp", 5, 0, ts(3), ts(4), False),
                          (1, "hp", None, None, ts(4), None, True)], key=repr)


# ---------------------------------------------------------------- time zones

def test_utc_helpers_ignore_the_session_time_zone(spark):
    from strata.functions.time import utc_date, utc_hour, utc_timestamp

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(
            utc_date(utc_timestamp("2024-03-02 01:30:00")).alias("day"),
            F.unix_micros(utc_hour(utc_timestamp("2024-03-02 01:30:00"))).alias("hour"),
            F.unix_micros(utc_timestamp("2024-03-02 01:30:00")).alias("stamp")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    midnight = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc).timestamp()
    assert row.day == dt.date(2024, 3, 2)
    assert row.hour == int((midnight + 3600) * 1_000_000)
    assert row.stamp == int((midnight + 5400) * 1_000_000)


def test_random_trees_give_one_edge_per_non_root_node(spark):
    import json

    rng = random.Random(11)
    docs, expected = [], []
    for chain in range(1, 6):
        size = rng.randint(1, 12)
        parents = {n: rng.randrange(n) for n in range(1, size)}
        nodes = {n: {"species": {"name": f"c{chain}n{n}"}, "evolution_details": [],
                     "evolves_to": []} for n in range(size)}
        for child, parent in parents.items():
            nodes[parent]["evolves_to"].append(nodes[child])
            expected.append((chain, f"c{chain}n{parent}", f"c{chain}n{child}"))
        # Made-up chain documents for the test.
        docs.append((json.dumps({"id": chain, "chain": nodes[0]}),))
    frame = spark.createDataFrame(docs, "body string").select(
        F.try_variant_get(F.try_parse_json("body"), "$.id", "bigint").alias("id"),
        F.try_variant_get(F.try_parse_json("body"), "$.chain", "variant").alias("root"))
    edges = tree_to_edges(frame, "id", "root", "$.evolves_to", "$.species.name", {})
    assert sorted(tuple(r) for r in edges.collect()) == sorted(expected)
