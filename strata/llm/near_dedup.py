"""Near-duplicate documents by DartMinHash.

A document is a weighted set of word shingles.  Darts are thrown at the region
of each shingle: as wide as its weight, and open-ended in rank.  Where they land
depends on the shingle alone, so two documents share the darts of what they
share.  Each signature coordinate keeps its earliest dart, and two signatures
agree in a coordinate as often as the sets overlap.  Documents that agree in a
whole band of coordinates are candidates, and an exact comparison decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import RUN_CHARS, code_points, forget, mixed, runs, word_hashes
from strata.operators.similar_sets import candidate_pairs
from strata.session import new_scratch_dir, shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the similarity meets in one of the bands with a chance of 0.999.
BANDS, BAND_ROWS = 24, 6
COORDINATES = BANDS * BAND_ROWS

# How often all texts of a key are compared with one of them before rare shingles decide.
HUB_ROUNDS = 2

TEXT_BITS = 20
ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(run: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a run: text, shingle (44 bits) and how often.

    Words stand between white space. A text of fewer than five words is one shingle.
    """
    codes, ends = code_points(run)
    words, first = word_hashes(codes)
    text = np.searchsorted(ends, first)
    n = len(words)
    sums, whole = np.zeros(n, np.uint64), np.zeros(n, bool)
    for j in range(min(SHINGLE_WORDS, n)):
        same = text[j:] == text[:n - j]
        sums[:n - j] += np.where(same, words[j:], np.uint64(0)) * np.uint64(2 * j + 1)
        sums[:n - j] = np.where(same, mixed(sums[:n - j]), sums[:n - j])
        if j == SHINGLE_WORDS - 1:
            whole[:n - j] = same
    sizes = np.bincount(text, minlength=len(run))
    begins = np.append(True, text[1:] != text[:-1])[:n]
    taken = whole | (begins & (sizes[text] < SHINGLE_WORDS))
    keys = np.sort((text[taken].astype(np.uint64) << np.uint64(64 - TEXT_BITS)) | (sums[taken] >> np.uint64(TEXT_BITS)))
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return ((keys >> np.uint64(64 - TEXT_BITS)).astype(np.int64),
            keys & np.uint64((1 << (64 - TEXT_BITS)) - 1), counts)


def throw_darts(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, n: int,
                coordinates: int = COORDINATES) -> np.ndarray:
    """The signature of each of ``n`` sets: a row of its earliest darts by coordinate.

    Set ``owner[i]`` holds ``elements[i]`` with ``weights[i]`` above 0.  Sets
    without elements have rows of 0.  A region is cut into cells one unit wide and one
    unit of rank high, in which darts arrive as a Poisson process seeded by the
    cell.  Ranks are searched as far as should fill all coordinates, and twice
    as far for sets that still have a gap, which never changes what was found.
    """
    signatures = np.zeros((n, coordinates), np.uint64)
    totals = np.bincount(owner, weights, n)
    reach = np.divide(coordinates * (np.log(coordinates) + 2), totals, out=np.zeros(n), where=totals > 0)
    todo = np.flatnonzero(totals > 0)
    while len(todo):
        own = np.isin(owner, todo, kind="table") if len(todo) < n else slice(None)
        sets, items, widths = owner[own], elements[own], weights[own]
        columns, levels = np.ceil(widths).astype(np.int64), np.ceil(reach[sets]).astype(np.int64)
        each = columns * levels
        at = np.repeat(np.arange(len(sets)), each)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(each) - each, each)
        column, level = nth // levels[at], nth % levels[at]
        cells = mixed(items[at] + mixed(column * (1 << 32) + level) * ODD)
        rank, found = np.zeros(len(at)), []
        while len(at):
            cells += ODD
            darts = mixed(cells)
            rank = rank - np.log(((darts >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53)
            inside = np.flatnonzero((rank < 1) & (level + rank < reach[sets[at]]))
            at, cells, rank, level, column, darts = (
                x[inside] for x in (at, cells, rank, level, column, darts))
            # Where the dart lands across its column; the last column can be narrower.
            hit = column + (mixed(darts) >> np.uint64(40)) * 2.0 ** -24 < widths[at]
            slot = sets[at] * coordinates + (mixed(darts ^ ODD) % np.uint64(coordinates)).astype(np.int64)
            found.append((slot[hit], (level + rank)[hit], darts[hit]))
        slots, ranks, darts = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((ranks, slots))
        first = order[np.append(True, np.diff(slots[order]) != 0)[:len(order)]]
        signatures.reshape(-1)[slots[first]] = darts[first]
        todo = todo[(signatures[todo] == 0).any(axis=1)]
        reach[todo] *= 2
    return signatures


def band_keys(run: list[str], weighted: bool = False) -> np.ndarray:
    """A key for each band of each text's signature; texts that share one are candidates."""
    text, items, counts = shingles(run)
    signatures = throw_darts(text, items, counts.astype(float) if weighted else np.ones(len(items)), len(run))
    bands = signatures.reshape(len(run), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(run), BANDS))
    for row in range(BAND_ROWS):
        keys = mixed(keys * ODD + bands[:, :, row])
    return keys.view(np.int64)


def elements(run: list[str], weighted: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The set that stands for each text of a run: text and element.

    With ``weighted``, a shingle that occurs n times gives n elements, so that the overlap of
    two sets is that of the weighted ones.
    """
    text, items, counts = shingles(run)
    if weighted:
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        text, items = np.repeat(text, counts), np.repeat(items, counts)
        again = nth > 0
        items[again] = mixed(items[again] + nth[again].astype(np.uint64) * ODD) >> np.uint64(TEXT_BITS)
    return text, items


def similarities(left: list[str], right: list[str], weighted: bool = False) -> np.ndarray:
    """The share of common shingles among all shingles of each pair of texts."""
    text, items = elements([*left, *right], weighted)
    text = text % len(left) if left else text
    pair, times = np.unique((text.astype(np.uint64) << np.uint64(64 - TEXT_BITS)) | items, return_counts=True)
    pair = (pair >> np.uint64(64 - TEXT_BITS)).astype(np.int64)
    return np.bincount(pair[times == 2], minlength=len(left)) / np.maximum(np.bincount(pair, minlength=len(left)), 1)


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder, whose size the planner then knows."""
    path = new_scratch_dir(df.sparkSession, "near")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sketch(rows: DataFrame, weighted: bool) -> DataFrame:
    @F.pandas_udf("array<long>")
    def bands(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget()
        for batch in texts:
            yield pd.Series([row for run in runs(batch) for row in band_keys(run, weighted)], dtype=object)

    return rows.select("doc_id", F.md5("text").alias("print"), bands("text").alias("bands"))


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float, weighted: bool) -> DataFrame:
    """Those of the pairs (node, hub) whose texts are similar."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget()
        for batch in batches:
            # As many pairs at a time as have RUN_CHARS characters together.
            chars = (batch["left"].str.len() + batch["right"].str.len()).cumsum()
            for _, part in batch.groupby(chars // RUN_CHARS):
                found = similarities(list(part["left"]), list(part["right"]), weighted) >= similarity
                yield part.loc[found, ["node", "hub"]]

    left = texts.select("node", F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("hub"), F.col("text").alias("right"))
    return (pairs.join(left, "node").join(right, "hub").select("node", "hub", "left", "right")
            .mapInPandas(compare, "node long, hub long"))


def _elements(texts: DataFrame, weighted: bool) -> DataFrame:
    """``node``, ``class`` and ``element``, a row for each element of each text's set."""
    def list_elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = 0
            for run in runs(batch["text"]):
                text, items = elements(run, weighted)
                yield pd.DataFrame({"node": batch["node"].to_numpy()[first + text],
                                    "class": batch["class"].to_numpy()[first + text],
                                    "element": items.view(np.int64)})
                first += len(run)

    return texts.select("node", "class", "text").mapInPandas(list_elements, "node long, class long, element long")


def _open_keys(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of the keys whose texts are in several classes, and whether each is outside the largest one."""
    members = (members.select("key", "node").join(classes, "node", "left")
               .select("key", "node", F.coalesce("class", "node").alias("class")))
    largest = (members.groupBy("key", "class").agg(F.count("*").alias("n"))
               .groupBy("key").agg(F.max(F.struct("n", "class")).alias("top"), F.count("*").alias("classes"))
               .filter("classes > 1").select("key", F.col("top.class").alias("largest")))
    return _written(members.join(largest, "key").select("key", "node", "class",
                                                        (F.col("class") != F.col("largest")).alias("outside")))


def _classes(members: DataFrame, texts: DataFrame, similarity: float, weighted: bool) -> DataFrame:
    """``node`` and ``class`` of all texts that similar ones connect, among those that share a band key.

    Within a key, all are first compared with one hub: the text with the most company over
    all its keys, which is often the one that others were made from.  That connects most
    copies without comparing them with each other.  A second hub comes from outside the
    largest class of each key.  Texts in keys that still hold several classes are then joined by
    their rare shingles, which finds every similar pair that is not connected yet.
    """
    links = texts.select("node", F.col("node").alias("hub")).limit(0)
    members = members.select("key", "node", F.col("node").alias("class"), F.lit(True).alias("outside"))
    for _ in range(HUB_ROUNDS):
        company = members.groupBy("node").agg(F.count("*").alias("company"))
        hubs = _written(members.filter("outside").join(company, "node").groupBy("key")
                        .agg(F.max(F.struct("company", (-F.col("node")).alias("first"), "class")).alias("top"))
                        .select("key", (-F.col("top.first")).alias("hub"), F.col("top.class").alias("hub_class")))
        met = members.join(hubs, "key").filter("class != hub_class").select("node", "hub").distinct()
        links = _written(links.unionByName(_similar(met, texts, similarity, weighted)))
        classes = _written(components(links))
        members = _open_keys(members, classes)
    rest = _written(members.select("node", "class").distinct())
    alone = texts.join(rest, "node", "left_semi").dropDuplicates(["node"])
    items = _elements(alone.join(rest, "node"), weighted)
    pairs = _written(candidate_pairs(_written(items), "node", "element", similarity, known="class"))
    found = _similar(pairs.select(F.col("a").alias("node"), F.col("b").alias("hub")), texts, similarity, weighted)
    return _written(components(classes.select("node", F.col("class").alias("hub")).unionByName(found)))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``class``, the smallest node it is connected with, for all linked nodes.

    Alternates two steps that hang neighbours on the smallest node around: first
    the larger neighbours of each node, then the smaller ones.  Work and state
    are one row for each link, and few passes are needed.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("up")).filter("node != up").distinct()
    before = None
    while True:
        both = links.select(F.col("node").alias("u"), F.col("up").alias("v")).unionByName(
            links.select(F.col("up").alias("u"), F.col("node").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (both.filter("v > u").join(least, "u").select(F.col("v").alias("node"), F.col("m").alias("up"))
                 .filter("node != up").distinct())
        least = large.groupBy("node").agg(F.min("up").alias("m"))
        small = (large.join(least, "node")
                 .select(F.inline(F.array(F.struct(F.col("node"), F.col("m").alias("up")),
                                          F.struct(F.col("up").alias("node"), F.col("m").alias("up")))))
                 .filter("node != up").distinct())
        links = small.checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("node", F.col("up").alias("class"))
        before = now


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, weighted: bool = True,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Returns ``doc_id`` and ``class_id``, the smallest id of the class, one row
    for each id.  Equal texts share a class, empty ones too.  Texts share one
    if their five-word shingles overlap by ``similarity`` or more, and
    so do those that such pairs connect.  Shingles weigh as much as they occur,
    or all the same without ``weighted``.  A null text is in a class of its
    own; rows without an id are left out.
    """
    rows = (docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
            .filter("doc_id is not null"))
    sketched = _written(_sketch(rows, weighted))
    copies = (sketched.filter("print is not null").groupBy("print")
              .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    copies = _written(copies)
    keys = copies.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    members = _written(keys.join(shared, "key", "left_semi").select("key", "node"))
    nodes = _written(members.select("node").distinct())
    texts = _written(rows.join(nodes, rows["doc_id"] == nodes["node"], "left_semi")
                     .select(F.col("doc_id").alias("node"), "text"))
    classes = _classes(members, texts, similarity, weighted)
    classes = (copies.select("print", "node").join(classes, "node", "left")
               .select("print", F.coalesce("class", "node").alias("class")))
    return (sketched.select("doc_id", "print").join(classes, "print", "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("class", "doc_id")).alias("class_id")))
