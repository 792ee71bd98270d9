"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once for each document.  The ledger stores what was
measured and one bit for each rule that failed.  Policies are versioned sets of
rules: applying one, or asking what a rule changes, only reads the bits and
never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are what stands between these characters.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

# Rules in the order of their bits; append new ones, never reorder. Each is true for a failure.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines",
    "capitals": "2 * n_capitals > word_chars",
}

# Rules in force by version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def _windows(words: Column) -> Column:
    """A hash for each run of WINDOW_WORDS words; null if there are fewer than two."""
    last = F.size(words) - WINDOW_WORDS
    return F.when(last > 0, F.transform(
        F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS))))


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``doc_id`` and the measurements of every whole text.

    word_chars, n_words, n_symbols, n_capitals (upper-case letters), n_lines
    (lines with a word), n_dup_lines (such lines equal to an earlier one) and
    n_repeat_words (words in 8-word windows found twice or more).  A null or
    empty text measures 0 throughout.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.select(
        "doc_id", F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.array_remove(F.split("text", BLANK_RUN), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"))
    rows = rows.select("*", _windows(F.col("words")).alias("windows"))
    # Only texts with a window twice go on: their windows are sorted by hash, those
    # equal to a neighbour are sorted by place, and each adds the words that the one
    # before it does not reach.
    distinct = F.size(F.array_distinct("windows"))
    places = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    ordered = F.sort_array(places)
    rows = rows.select("*", F.when(distinct < F.size("windows"), ordered).alias("ordered"))
    size = F.size("ordered")
    found = F.filter("ordered", lambda w, i: (
        ((i > 0) & (w["h"] == F.get("ordered", F.greatest(i - 1, F.lit(0)))["h"]))
        | ((i < size - 1) & (w["h"] == F.get("ordered", F.least(i + 1, size - 1))["h"]))))
    rows = rows.select("*", F.sort_array(F.transform(found, lambda w: w["i"])).alias("found"))
    covered = F.aggregate(
        "found", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("at")),
        lambda a, i: F.struct((a["n"] + F.least(i - a["at"], F.lit(WINDOW_WORDS))).alias("n"), i.alias("at")),
        lambda a: a["n"])
    return rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        "n_capitals", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def ledger(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The measurements of every document and ``failed``, a bit for each rule of RULES."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, text_column).withColumn("failed", failed)


def mask(policy: str) -> int:
    """The bits of the rules that a policy has in force."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def breaks(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) != 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and that fail nothing else.

    The ledger is first counted by bits, so its size does not matter after that.
    """
    own = mask(policy)
    counts = (rows.groupBy(F.col("failed").bitwiseAND(F.lit(own)).alias("bits"))
              .agg(F.count("*").alias("n")))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, name in enumerate(RULES) if own >> i & 1])
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (counts.select("bits", "n", F.inline(rules)).groupBy("rule")
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("failed_alone")))
