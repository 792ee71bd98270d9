"""Personal data, found by shape and by the words that announce it.

E-mail addresses, IP addresses, card and phone numbers of the usual shape are
found directly.  They are the seeds of a search for others: what stands right
before them ("phone: ", "write to ") makes lexical patterns.  Patterns and the identifiers
they announce form a graph.  A pattern is as good as the identifiers behind it, counted
against all its occurrences in the corpus, and an identifier as good as its best patterns
together.  Scores pass back and forth, and identifiers that good patterns announce are
reported as well, though their own shape would not do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import runs
from strata.session import new_scratch_dir

# In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+$")
FOUR_NUMBERS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS_IN_ROW = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PLUS_NUMBER = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Looser shapes, which count only where a good pattern announces them.
LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}\x20?(?:@|\(at\)|\[at\])\x20?\w[\w-]{0,62}"
                        r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?\w[\w-]{0,62}){0,8}"),
    "ip": re.compile(r"(?<![\w:])(?=[0-9A-Fa-f:]*:[0-9A-Fa-f]*:)[0-9A-Fa-f:]{3,39}(?![\w:])"),
    "card": re.compile(r"(?<![\w-])[0-9](?:[\x20-]?[0-9]){11,18}(?![\w-])"),
    "phone": re.compile(r"(?<![\w+])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){5,14}(?![\w-])"),
}
# What a text must hold for its loose shapes to be tried.
HINTS = {"email": re.compile(r"@|[(\[]at[)\]]"), "ip": re.compile(":[0-9A-Fa-f]*:"), "card": re.compile("[0-9]"),
         "phone": re.compile("[0-9]")}

# A pattern is a word and the signs after it, up to the identifier. The signs that can
# open an identifier are no part of it.
PATTERN = re.compile(r"[^\W\d_]{1,40}(?:[^\w+(]|_){0,8}")
PATTERN_BEFORE = re.compile(PATTERN.pattern + "$")
PATTERN_CHARS = 48

# A pattern needs so many different identifiers, and this share of its occurrences.
MIN_IDENTIFIERS = 3
MIN_SCORE = 0.5
ROUNDS = 3

SPAN = "struct<kind:int,start:int,end:int>"
HINTED = "struct<kind:int,start:int,end:int,identifier:string,pattern:string,seed:boolean>"


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address takes the longest run of letters before its @; the run never crosses an earlier one."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all identifiers of the usual shape, by kind, then start.

    The leftmost ones that do not overlap are taken for each kind; one that then fails its test
    (numbers up to 255, Luhn's checksum, count of digits) is dropped with all of its characters.
    """
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in FOUR_NUMBERS.finditer(text)
              if all(len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in m.group().split("."))]
    found += [(2, *m.span()) for m in DIGITS_IN_ROW.finditer(text)
              if 13 <= len(digits := _digits(m.group())) <= 19 and passes_luhn(digits)]
    if "+" in text:
        found += [(3, *m.span()) for m in PLUS_NUMBER.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


def _pattern(text: str) -> str:
    return " ".join(text.lower().split()) + (" " if text[-1:].isspace() else "")


def announced(text: str, seeds: list[tuple[int, int, int]]) -> list[dict]:
    """Seeds and loosely shaped identifiers apart from them, each with the pattern before it."""
    spans = [(*seed, True) for seed in seeds]
    taken = np.zeros(len(text) if seeds else 0, bool)
    for _, start, end in seeds:
        taken[start:end] = True
    for kind, name in enumerate(KINDS):
        if HINTS[name].search(text):
            spans += [(kind, *m.span(), False) for m in LOOSE[name].finditer(text)
                      if not taken[m.start():m.end()].any()]
    found = []
    for kind, start, end, seed in spans:
        before = PATTERN_BEFORE.search(text[max(0, start - PATTERN_CHARS):start])
        if before:
            found.append({"kind": kind, "start": start, "end": end, "identifier": text[start:end].lower()[:80],
                          "pattern": _pattern(before.group()), "seed": seed})
    return found


def _scan(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One numbered row for each document with its well-formed spans and all announced identifiers."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text if isinstance(text, str) else "" for text in batch["text"]]
            spans = [well_formed(text) for text in texts]
            yield pd.DataFrame({
                "doc_id": batch["id"], "row": batch["row"],
                "spans": [[{"kind": k, "start": s, "end": e} for k, s, e in found] for found in spans],
                "hinted": [announced(text, found) for text, found in zip(texts, spans)]})

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(scan, f"doc_id {kind}, row long, spans array<{SPAN}>, hinted array<{HINTED}>")


def _occurrences(docs: DataFrame, text_column: str) -> DataFrame:
    """How often each pattern occurs, whatever follows it: one row for each run of texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in runs(batch["text"]):
                found: Counter = Counter()
                for text, n in Counter(PATTERN.findall("\n".join(run))).items():
                    found[_pattern(text)] += n
                yield pd.DataFrame({"pattern": list(found), "n": list(found.values())})

    return docs.select(docs[text_column].alias("text")).mapInPandas(count, "pattern string, n long")


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder, whose size the planner then knows."""
    path = new_scratch_dir(df.sparkSession, "private")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def score_identifiers(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``kind`` and ``identifier`` of what good patterns announce.

    ``edges`` has a row for each ``kind``, ``pattern`` and ``identifier`` with ``n``
    (how often the pattern announces it), ``total`` (how often the pattern occurs at all)
    and ``seed``.  Seeds score 1.  A pattern scores the share of its occurrences that
    announce identifiers, each weighted by its score, if at least MIN_IDENTIFIERS different
    ones score MIN_SCORE.  Others score the chance that not all of their patterns are
    wrong.  Each round reaches identifiers one pattern further from the seeds.
    """
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = scored.groupBy("kind", "pattern").agg(
            F.least(F.sum(F.col("n") * F.col("score")) / F.max("total"), F.lit(1.0)).alias("trust"),
            F.count_if(F.col("score") >= MIN_SCORE).alias("known")).filter(
            (F.col("known") >= MIN_IDENTIFIERS) & (F.col("trust") >= MIN_SCORE))
        doubt = F.sum(F.log(1.0 + 1e-9 - F.col("trust")))
        found = (edges.filter("not seed").join(patterns, ["kind", "pattern"])
                 .groupBy("kind", "identifier").agg((1 - F.exp(doubt)).alias("found")))
        scored = _written(edges.join(found, ["kind", "identifier"], "left").select(
            *edges.columns, F.when(F.col("seed"), 1.0).otherwise(F.coalesce("found", F.lit(0.0))).alias("score")))
    return scored.filter((F.col("score") >= MIN_SCORE) & ~F.col("seed")).select("kind", "identifier").distinct()


def find_private_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      rounds: int = ROUNDS) -> DataFrame:
    """The personal data in every whole text: one row for each row of ``docs``.

    Returns ``doc_id``, ``spans`` (identifiers of the usual shape) and ``discovered`` (further
    ones that patterns announce), both arrays of kind (a place in KINDS), start and end in
    code points, end exclusive, ordered by kind, then start.  Discovered spans never overlap
    those of the usual shape.  A null or empty text has neither.  An identifier is
    discovered wherever a pattern that leads to it has been learnt; copies of a document
    add no weight to a pattern, since it takes different identifiers.
    """
    rows = _written(_scan(docs, id_column, text_column))
    hinted = rows.select("row", F.inline("hinted"))
    edges = hinted.groupBy("kind", "pattern", "identifier").agg(F.count("*").alias("n"), F.bool_or("seed").alias("seed"))
    edges = _written(edges)
    # Patterns with few identifiers can never count, so the corpus is not searched for them.
    many = _written(edges.groupBy("kind", "pattern").agg(F.count("*").alias("k")).filter(F.col("k") >= MIN_IDENTIFIERS)
                    .select("pattern").distinct())
    totals = (_occurrences(docs, text_column).join(many, "pattern", "left_semi")
              .groupBy("pattern").agg(F.sum("n").alias("total")))
    identifiers = score_identifiers(_written(edges.join(totals, "pattern")), rounds)
    accepted = _written(identifiers)
    discovered = (hinted.filter("not seed").join(accepted, ["kind", "identifier"], "left_semi")
                  .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("discovered")))
    return rows.join(discovered, "row", "left").select(
        "doc_id", "spans", F.coalesce("discovered", F.array().cast(f"array<{SPAN}>")).alias("discovered"))
