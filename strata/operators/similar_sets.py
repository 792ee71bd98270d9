"""Exact similarity join of sets: every pair whose overlap is a given share of its union.

Two similar sets agree in so many items that, with the items of all sets in one order,
the first few of each must meet.  Putting rare items first, only sets that share something
unusual are compared, and no similar pair is missed.

How many items must be looked at depends on both sizes.  The smaller set of a pair
therefore stands under its first items in a size class of its own, and the larger one
is looked up in each size class that it can be similar to.

Where many sets share even their rare items, most of those that meet are still not similar.
Each set therefore carries a sketch of its items, which tells most of them apart on the spot.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.graph import materialize

# Sizes in one class differ by less than this factor.
CLASS_RATIO = 1.03
# The same for sets with sketches: comparing these costs less than listing sets in many classes.
SKETCHED_CLASS_RATIO = 1.25
# Bits of a sketch, in words of 64.
SKETCH_WORDS = 4
# Keeps rounding from asking for one shared item too many.
SLACK = 1e-9


def _shared_items(members: DataFrame, set_id: str, item: str, group: str) -> DataFrame:
    """``set_id``, ``group``, ``size``, ``items`` and ``own``, for sets that share items with other groups.

    All items of all sets stand in one order: first those that one group has for itself, of which
    a set's ``own`` number is enough, then the shared ``items``, rare ones first.
    """
    shared = members.groupBy(item).agg(F.count("*").alias("_n"), F.min(group).alias("_a"), F.max(group).alias("_b"))
    shared = materialize(shared.filter("_a != _b").select(item, "_n"))
    ordered = F.array_sort(F.collect_list(F.struct("_n", item)))
    found = members.join(shared, item).groupBy(set_id).agg(ordered.alias("_ordered"))
    sizes = members.groupBy(set_id, group).agg(F.count("*").cast("int").alias("size"))
    return found.join(sizes, set_id).select(
        set_id, group, "size", F.transform("_ordered", lambda i: i[item]).alias("items"),
        (F.col("size") - F.size("_ordered")).alias("own"))


def _shared(a: Column, b: Column, similarity: float) -> Column:
    """The fewest items that sets of these sizes share if they are similar."""
    return F.ceil(similarity / (1 + similarity) * (a + b) - SLACK)


def _sketch(items: str) -> list[Column]:
    """Words with one bit set for each item; different items may have the same bit."""
    bits = F.transform(items, lambda i: F.pmod(F.xxhash64(i), F.lit(64 * SKETCH_WORDS)).cast("int"))

    def word(n: int) -> Column:
        own = F.filter(bits, lambda bit: F.floor(bit / 64) == n)
        return F.aggregate(own, F.lit(0).cast("long"), lambda all_bits, bit: all_bits.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)))))

    return [word(n).alias(f"sketch_{n}") for n in range(SKETCH_WORDS)]


def _most_shared(one: str, other: str) -> Column:
    """No more items than this are in both sets: each bit that only ``one`` has stands for an item that ``other`` lacks."""
    alone = [F.bit_count(F.col(f"{one}.sketch_{n}").bitwiseAND(F.bitwise_not(F.col(f"{other}.sketch_{n}"))))
             for n in range(SKETCH_WORDS)]
    return F.col(f"{one}.size") - reduce(lambda a, b: a + b, alone)


def _listed(sets: DataFrame, similarity: float, columns: list[str],
            class_ratio: float = CLASS_RATIO) -> tuple[DataFrame, DataFrame]:
    """The first items of every set, as the smaller and as the larger one of a pair."""
    size_class = F.floor(F.log("size") / math.log(class_ratio))
    size = F.col("size")

    def first(smallest: Column) -> list[Column]:
        wanted = (size - _shared(size, smallest, similarity) + 1 - F.col("own")).cast("int")
        return [F.col("own"), F.posexplode(F.slice("items", F.lit(1), F.greatest(wanted, F.lit(0)))).alias("_nth", "item")]

    columns = [*columns, "size"]
    small = sets.select(*columns, size_class.alias("size_class"), *first(size))
    lowest = F.floor(F.log(size * similarity * (1 - SLACK)) / math.log(class_ratio))
    classes = sets.select("*", F.explode(F.sequence(F.greatest(lowest, F.lit(0)), size_class)).alias("size_class"))
    smallest = F.greatest(F.floor(F.pow(F.lit(class_ratio), "size_class") * (1 - SLACK)),
                          F.ceil(size * similarity - SLACK))
    large = classes.select(*columns, "size_class", *first(F.least(smallest, size)))
    return tuple(rows.withColumn("place", F.col("own") + F.col("_nth")).drop("own", "_nth") for rows in (small, large))


def _meet(small: DataFrame, large: DataFrame, set_id: str, similarity: float, further: Column) -> DataFrame:
    """Pairs that share one of their first items; ``further`` is one more condition on s and l."""
    s, l = small.alias("s"), large.alias("l")
    both = _shared(F.col("s.size"), F.col("l.size"), similarity)
    ordered = (F.col("s.size") < F.col("l.size")) | (
        (F.col("s.size") == F.col("l.size")) & (F.col(f"s.{set_id}") < F.col(f"l.{set_id}")))
    condition = ((F.col("s.item") == F.col("l.item")) & (F.col("s.size_class") == F.col("l.size_class")) & ordered
                 & (F.col("s.place") <= F.col("s.size") - both) & (F.col("l.place") <= F.col("l.size") - both) & further)
    return s.join(l, condition).select(F.col(f"s.{set_id}").alias("a"), F.col(f"l.{set_id}").alias("b"))


def candidate_pairs(members: DataFrame, set_id: str, item: str, similarity: float,
                    known: str | None = None) -> DataFrame:
    """Pairs (a, b) of sets that may be similar: all that are, and few others.

    ``members`` has one row for each item of each set, without repeats.  Sets with one value of the
    column ``known`` are already known to belong together and are not paired.  The largest such group
    at an item is never matched with itself, so the work does not grow with the square of its size.
    """
    if known is None:
        rows = members.select(set_id, item, F.col(set_id).alias("_group"))
        sets = materialize(_shared_items(rows, set_id, item, "_group").select("*", *_sketch("items")))
        sketch = [f"sketch_{n}" for n in range(SKETCH_WORDS)]
        # Hashes are shorter than items; where two items have the same one, more pairs meet and none is lost.
        small, large = (listed.withColumn("item", F.xxhash64("item"))
                        for listed in _listed(sets, similarity, [set_id, *sketch], SKETCHED_CLASS_RATIO))
        both = _shared(F.col("s.size"), F.col("l.size"), similarity)
        alike = (_most_shared("s", "l") >= both) & (_most_shared("l", "s") >= both)
        return _meet(small, large, set_id, similarity, alike).distinct()
    sets = materialize(_shared_items(members, set_id, item, known))
    small, large = _listed(sets, similarity, [set_id, known])
    place = ["item", "size_class"]
    groups = (small.select(*place, known).unionByName(large.select(*place, known))
              .groupBy(*place, known).agg(F.count("*").alias("_n")))
    largest = (groups.groupBy(*place).agg(F.max(F.struct("_n", known)).alias("_top"), F.count("*").alias("_groups"))
               .filter("_groups > 1").select(*place, F.col(f"_top.{known}").alias("_largest")))
    small, large = small.join(largest, place), large.join(largest, place)
    apart = F.col(f"s.{known}") != F.col(f"l.{known}")
    outside = F.col(known) != F.col("_largest")
    return (_meet(small.filter(outside), large, set_id, similarity, apart)
            .unionByName(_meet(small.filter(~outside), large.filter(outside), set_id, similarity, apart)).distinct())


def similar_pairs(members: DataFrame, set_id: str, item: str, similarity: float) -> DataFrame:
    """All pairs of different sets at ``similarity`` (shared items by items of either) or more.

    ``members`` has a row for each item of each set; repeated rows and those without an item or a
    set count for nothing.  Returns ``a`` (the smaller id), ``b``, ``n_shared`` and
    ``similarity``.  Equal sets are compared with others once and paired at the end, so that only the
    result grows with their number.  Sets without items are in no pair.
    """
    sets = members.select(set_id, item).dropna().groupBy(set_id).agg(F.array_sort(F.collect_set(item)).alias("items"))
    sets = materialize(sets.select(set_id, "items", F.sha2(F.to_json("items"), 256).alias("_print")))
    # One set stands for all that are equal to it.
    first = materialize(sets.groupBy("_print").agg(F.min_by(F.struct(set_id, "items"), set_id).alias("_first"))
                        .select("_print", "_first.*"))
    left = first.select(F.col(set_id).alias("a"), F.col("items").alias("_left"))
    right = first.select(F.col(set_id).alias("b"), F.col("items").alias("_right"))
    shared = F.size(F.array_intersect("_left", "_right")).cast("long")
    union = F.size("_left") + F.size("_right") - F.col("n_shared")
    rows = first.select(set_id, F.explode("items").alias("item"))
    found = (candidate_pairs(rows, set_id, "item", similarity).join(left, "a").join(right, "b")
             .withColumn("n_shared", shared).withColumn("similarity", F.col("n_shared") / union)
             .filter(F.col("similarity") >= similarity).select("a", "b", "n_shared", "similarity"))
    equal = first.select(F.col(set_id).alias("a"), F.col(set_id).alias("b"), F.size("items").cast("long").alias("n_shared"),
                         F.lit(1.0).alias("similarity"))
    own = first.select("_print", F.col(set_id).alias("_first")).join(sets.select("_print", set_id), "_print")
    pairs = (found.unionByName(equal)
             .join(own.select(F.col("_first").alias("a"), F.col(set_id).alias("_a")), "a")
             .join(own.select(F.col("_first").alias("b"), F.col(set_id).alias("_b")), "b")
             .filter((F.col("a") != F.col("b")) | (F.col("_a") < F.col("_b"))))
    return pairs.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"), "n_shared", "similarity")
