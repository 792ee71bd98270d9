"""What each filter does in every order in which the filters can be applied.

Each document is reduced to a mask with a bit for every filter that it fails, and
documents with one mask are counted together.  A recursive query then extends
orders of filters by one unused filter at a time, carries the bits applied so far,
and says at each step what becomes of every mask.  Joined with the counts, that gives
the figures of all orders without looking at a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import new_scratch_dir

BLANK_RUN = r"[\x20\x09-\x0D]+"

# Failure conditions by letter, over the measurements of ``measure_texts``.
TEXT_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "has_symbol",
}
# The filter for texts that a document with a smaller id holds too.
COPY_FILTER = "E"

# One row for each mask and each order of some of the filters.  A row holds the mask, the
# order so far, the bits applied before its last filter, and that filter's own bit.
ORDERS = """
WITH RECURSIVE steps (mask, filters, before, bit, step) AS (
    SELECT explode(sequence(0L, (1L << :n) - 1)), '', 0L, 0L, 0
    UNION ALL
    SELECT mask, concat(filters, letter), before | bit, letter_bit, step + 1
    FROM steps LATERAL VIEW posexplode(split(:letters, '')) AS place, letter
               LATERAL VIEW explode(array(1L << place)) AS letter_bit
    WHERE (before | bit) & letter_bit = 0
)
SELECT mask, filters, right(filters, 1) AS letter, step,
       mask & (before | bit) = 0 AS kept,
       mask & bit != 0 AND mask & before = 0 AS removed,
       mask & bit != 0 AND mask & before != 0 AS redundant,
       mask = bit AS unique_fails
FROM steps WHERE step > 0
"""


def measure_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add what the text filters look at to every document; a null text counts as empty.

    Returns ``doc_id``, ``source``, ``print`` (a digest of the text) and the measurements.
    """
    rows = docs.select("doc_id", "source", F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.select("*", F.array_remove(F.split("text", BLANK_RUN), "").alias("words"))
    return rows.select(
        "doc_id", "source", F.md5("text").alias("print"), F.size("words").alias("n_words"),
        F.size(F.array_distinct("words")).alias("n_distinct"), F.char_length("text").cast("long").alias("n_chars"),
        F.char_length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.col("text").rlike("[#$%&*|]").alias("has_symbol"))


def failure_masks(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``doc_id``, ``source`` and ``mask``: bit i is set if the document fails filter i of A to E.

    A text is a copy if a row with a smaller id holds it too.  Repeated rows of one id are
    not copies of each other, and a row without an id is no copy.
    """
    bits = sum((F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                for i, rule in enumerate(TEXT_FILTERS.values())), F.lit(0).cast("long"))
    rows = measure_texts(docs, text_column).select("doc_id", "source", "print", bits.alias("bits"))
    # The texts are read once; what follows needs only these short rows.
    written = new_scratch_dir(docs.sparkSession, "masks")
    rows.write.parquet(written)
    rows = docs.sparkSession.read.schema(rows.schema).parquet(written)
    first = rows.groupBy("print").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.when(F.col("doc_id").isNotNull() & F.col("is_first").isNull(), F.lit(1 << len(TEXT_FILTERS))).otherwise(0)
    return (rows.join(first, ["doc_id", "print"], "left")
            .select("doc_id", "source", F.col("bits").bitwiseOR(copy.cast("long")).alias("mask")))


def audit_orders(masks: DataFrame, letters: str, part: Column, good: Column, toxic: Column) -> DataFrame:
    """Every step of every order of the filters ``letters``, within each part of the documents.

    ``masks`` has a row for each document with ``mask``; ``good`` and ``toxic`` say whether
    losing it matters, where null means no.  Returns one row for each ``part``, ``filter_order`` (all
    letters) and ``step`` from 1 on: ``kept`` (documents left after this step), ``removed`` by it,
    ``redundant`` (failing its filter, but removed before), ``unique_fails`` (failing no other
    filter), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley`` (what its filter
    removes, summed over all orders).  An empty table gives no rows.  The recursion makes a row for
    each mask and partial order, some 10,000 for five filters and too many beyond six.
    """
    if not 1 <= len(letters) <= 6 or len(set(letters)) < len(letters):
        raise ValueError("give one to six different letters")
    spark = masks.sparkSession
    cells = masks.groupBy(part.alias("part"), "mask").agg(
        F.count("*").alias("n"), F.count_if(good).alias("n_good"), F.count_if(toxic).alias("n_toxic"))
    steps = spark.sql(ORDERS, args={"n": len(letters), "letters": letters})

    def counted(flag: str, count: str = "n") -> Column:
        return F.sum(F.when(F.col(flag), F.col(count)).otherwise(0))

    metrics = cells.join(steps, "mask").groupBy("part", "filters", "letter", "step").agg(
        counted("kept").alias("kept"), counted("removed").alias("removed"), counted("redundant").alias("redundant"),
        counted("unique_fails").alias("unique_fails"), counted("removed", "n_good").alias("good_lost"),
        counted("removed", "n_toxic").alias("toxic_lost"))
    # A partial order begins several whole ones and stands in each of them.
    whole = steps.filter((F.col("mask") == 0) & (F.col("step") == len(letters))).select(
        F.col("filters").alias("filter_order"))
    begins = whole.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("length"))
    begins = begins.select("filter_order", F.left("filter_order", F.col("length")).alias("filters"))
    shapley = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return metrics.join(begins, "filters").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
        "toxic_lost", shapley.alias("shapley"))
