"""Removal of boilerplate lines by their frequency within a site.

A line that stands on a large share of a site's pages (menus, notices, footers)
is part of the site's frame, while the same line may be content elsewhere.  So
lines are counted by host and measured against the host's own number of pages.
A page that a site has many times repeats its lines too, but always next to each
other, while what stands next to a frame differs from page to page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import unused
from strata.llm.near_dedup import components
from strata.session import new_scratch_dir

# Low, since sections and languages of a site have frames of their own.
MAX_RATIO = 0.01
MIN_PAGES = 5


def _line_keys(text: str) -> Column:
    """A hash for each line in order; blank lines have none."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line) != "")
    return F.transform(lines, lambda line: F.xxhash64(line))


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder, whose size the planner then knows."""
    path = new_scratch_dir(df.sparkSession, "frames")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _frames(pages: DataFrame, common: DataFrame, min_pages: int) -> DataFrame:
    """The rows of ``common`` (host, line) whose lines belong to a frame and not to copied pages.

    A frame's edge has no single neighbour on one of its sides for more than half
    of the time, and ``min_pages`` different ones at least.  Lines that mostly
    follow each other are one block, and an edge makes its whole block a frame.
    """
    keys = pages.select("host", _line_keys("text").alias("keys")).filter(F.size("keys") > 1)
    placed = keys.select("host", F.inline(F.transform("keys", lambda key, i: F.struct(
        key.alias("line"), F.get("keys", i - 1).alias("before"), F.get("keys", i + 1).alias("after")))))
    own = common.select(F.col("host").alias("own_host"), F.col("line").alias("own_line"))
    placed = placed.join(own, placed["host"].eqNullSafe(own["own_host"]) & (placed["line"] == own["own_line"]),
                         "left_semi")
    sides = placed.select("host", "line", F.inline(F.array(
        F.struct(F.lit(False).alias("below"), F.col("before").alias("other")),
        F.struct(F.lit(True).alias("below"), F.col("after").alias("other")))))
    sides = (sides.groupBy("host", "line", "below", "other").agg(F.count("*").alias("n"))
             .groupBy("host", "line", "below")
             .agg(F.sum("n").alias("total"), F.max(F.struct("n", "other")).alias("top"), F.count("other").alias("others"))
             .withColumn("held", F.col("top.n") * 2 > F.col("total")))

    def mostly(below: bool) -> Column:
        other = F.when((F.col("below") == below) & F.col("held"), F.col("top.other"))
        return F.max(F.when(other.isNotNull(), F.xxhash64("host", other)))

    lines = _written(sides.groupBy("host", "line").agg(
        (F.bool_or(~F.col("held")) & (F.sum("others") >= min_pages)).alias("edge"),
        mostly(False).alias("before"), mostly(True).alias("after")).withColumn("node", F.xxhash64("host", "line")))
    follows = lines.select("node", F.col("after").alias("next")).filter("next is not null")
    precedes = lines.select(F.col("before").alias("node"), F.col("node").alias("next")).filter("node is not null")
    blocks = components(follows.join(precedes, ["node", "next"], "left_semi"))
    lines = lines.join(blocks, "node", "left").withColumn("block", F.coalesce("class", "node"))
    edges = lines.filter("edge").select("block").distinct()
    found = lines.join(edges, "block", "left_semi").select(
        F.col("host").alias("own_host"), F.col("line").alias("own_line"))
    return common.join(found, common["host"].eqNullSafe(found["own_host"]) & (common["line"] == found["own_line"]),
                       "left_semi")


def boilerplate(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Frame lines on more than ``max_ratio`` of their host's pages, and on ``min_pages`` at least.

    ``pages`` has host and text.  Returns host, line (its hash), pages and
    ratio.  A host has fewer such lines than an average page has lines, divided
    by ``max_ratio``.
    """
    totals = pages.groupBy("host").agg(F.count("*").alias("total"))
    counts = (pages.select("host", F.explode(F.array_distinct(_line_keys("text"))).alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("pages"))
              .filter(F.col("pages") >= min_pages))
    ratio = F.col("pages") / F.col("total")
    common = (counts.join(totals, counts["host"].eqNullSafe(totals["host"])).drop(totals["host"])
              .withColumn("ratio", ratio).filter(F.col("ratio") > max_ratio))
    return _frames(pages, _written(common), min_pages)


def drop_boilerplate(docs: DataFrame, host_column: str = "source", text_column: str = "text",
                     max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of every text; all other columns stay.

    A page that is nothing but frame keeps no line.  Pages that the site has many
    times stay, without their frame, for near-duplicate removal to judge.  Null
    texts stay null, pages without a host count as one host, and blank lines
    stay.  Repeated rows count as pages each.  All rows are returned.
    """
    pages = docs.select(docs[host_column].alias("host"), docs[text_column].alias("text"))
    host, lines = unused(docs, "frame_host"), unused(docs, "frame_lines")
    # Written, so that the planner knows its size: it sends the hosts' lines to the
    # texts if they are small, and otherwise shuffles both by host and splits large hosts.
    frames = _written(boilerplate(pages, max_ratio, min_pages)
                      .groupBy(F.col("host").alias(host)).agg(F.collect_list("line").alias(lines)))

    joined = docs.join(frames, docs[host_column].eqNullSafe(frames[host]), "left")
    # A host can have many frame lines, a page holds few of them: only those are looked for line by line.
    own = unused(docs, "own_frame_lines")
    split = F.split(text_column, "\n")
    joined = joined.withColumn(own, F.array_intersect(F.transform(split, lambda line: F.xxhash64(line)), F.col(lines)))
    kept = F.array_join(F.filter(split, lambda line: ~F.array_contains(own, F.xxhash64(line))), "\n")
    cleaned = F.when(F.size(own) > 0, kept).otherwise(F.col(text_column))
    return joined.select(*[cleaned.alias(c) if c == text_column else c for c in docs.columns])
