"""Concatenate-and-cut packing of tokenised documents into sequences of one length.

All documents form one long row of tokens that is cut every ``length`` tokens.
Where a document begins in that row follows from two prefix sums: one inside
each written partition, one over the partitions' token totals.  Only the totals
meet in one place, one row for each partition.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.text import kept, runs
from strata.session import new_scratch_dir

SEQUENCE_TOKENS = 2048
ID_BYTES = 4

# Most words, stems and punctuation tails that a worker remembers, twice over.
CACHED = (250_000, 300_000, 10_000)
# Punctuation that the tokenizer always cuts from letters before it.
TAIL = ".,;:!?|#$%&*)]}\""

# Byte-level vocabularies write bytes as printable characters: those of Latin-1
# that can be printed stand for themselves, the others follow from U+0100 on.
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in PRINTED)}


class Recent(dict):
    """A bounded dictionary: when full, it forgets what was not read since it last was."""

    def __init__(self, size: int):
        super().__init__()
        self._size, self._older = size, {}

    def put(self, key: str, value: bytes) -> bytes:
        if len(self) >= self._size:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value

    def shrink(self) -> None:
        """Forget what was not read lately."""
        self._older = {}

    def find(self, key: str) -> bytes | None:
        """``value`` of a key that ``get`` does not know, if it was known before."""
        value = self._older.get(key)
        return value if value is None else self.put(key, value)


class WordTokenizer:
    """Encodes each distinct word once.

    For tokenizers that drop white space, ignore case and never join a letter
    with punctuation after it, so that the ids of a text are those of its words
    in a row.
    """

    def __init__(self, tokenizer_json: str, cached: tuple[int, int, int] = CACHED):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._words, self._stems, self._tails = (Recent(n) for n in cached)

    def rest(self) -> None:
        """Give back memory between tasks."""
        for known in (self._words, self._stems, self._tails):
            known.shrink()

    def _letters(self, stem: str) -> bytes:
        """Ids of lower-case Latin letters, which the tokenizer neither changes nor cuts."""
        found = self._stems.get(stem) or self._stems.find(stem)
        if found is None:
            pieces = self._model.tokenize(
                stem if stem.isascii() else stem.encode().decode("latin-1").translate(BYTE_LETTERS))
            found = self._stems.put(stem, pack_ids([p.id for p in pieces]))
        return found

    def _any(self, word: str) -> bytes:
        return pack_ids(self._tokenizer.encode(word, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        found = self._words.find(word)
        if found is None:
            stem = word.rstrip(TAIL)
            # In other scripts, lower case can depend on the letters around.
            if stem.isalpha() and len(stem) <= 64 and max(stem) < "\u0130":
                found = self._letters(stem.lower())
                if tail := word[len(stem):]:
                    known = self._tails.get(tail)
                    found += self._tails.put(tail, self._any(tail)) if known is None else known
            else:
                found = self._any(word)
            if len(word) <= 64:
                self._words.put(word, found)
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if is_latin(text):
            # Lower case depends on no other letter here, so that more words are known ones.
            text = text.lower()
        words = text.replace("\n", " ").split(" ")
        found = list(map(self._words.get, words))
        if None in found:
            found = [self._word(word) if ids is None else ids for ids, word in zip(found, words)]
        return b"".join(found)


def is_latin(text: str) -> bool:
    """Whether all characters are of Latin-1."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


PACK = [struct.Struct(f"<{n}I").pack for n in range(33)]


def pack_ids(ids: list[int]) -> bytes:
    return PACK[len(ids)](*ids) if len(ids) < len(PACK) else struct.pack(f"<{len(ids)}I", *ids)


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int, id_column: str = "doc_id",
             text_column: str = "text", cached: tuple[int, int, int] = CACHED) -> DataFrame:
    """Token ids of every whole text, each closed by ``end_id``, numbered by partition.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers),
    ``tokens``, ``part`` and ``place`` (tokens before it in its partition).  A
    null text counts as empty and yields ``end_id`` alone.  Repeated rows each
    get their own ids.  ``cached`` says how much each worker remembers: less takes
    less memory and more time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = pack_ids([end_id])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = kept(("words", hash(shared.value), cached), lambda: WordTokenizer(shared.value, cached))
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            first = 0
            for run in runs(batch["text"]):
                ids = [tokenizer.encode(text) + end for text in run]
                tokens = np.array([len(x) // ID_BYTES for x in ids], np.int64)
                places = place + np.cumsum(tokens) - tokens
                place += int(tokens.sum())
                yield pd.DataFrame({"doc_id": batch["id"].array[first:first + len(run)],
                                    "ids": ids, "tokens": tokens, "part": part, "place": places})
                first += len(run)
        tokenizer.rest()

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(
        encode, f"doc_id {kind}, ids binary, tokens long, part long, place long")


def pack(tokenized: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut the rows of ``tokenize`` into sequences of ``length`` tokens.

    The rows are written to the session's shared folder first, so that their
    order is the same in every later read.  Returns one row for each piece of a
    document: ``doc_id``, ``start`` (its tokens before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, without gaps),
    ``ids`` and ``padded_length``: the length of the sequence with its padding.
    Only the last sequence can fall short; it is padded to ``length`` unless it
    ends at a power of two.  An empty table gives no rows.
    """
    spark = tokenized.sparkSession
    written = new_scratch_dir(spark, "packing")
    tokenized.write.option("compression", "zstd").parquet(written)
    rows = spark.read.schema(tokenized.schema).parquet(written)

    # One row for each partition that was written: as small as Spark's own task list.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy("part").agg(F.sum("tokens").alias("total"))
              .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"),
                      F.sum("total").over(Window.partitionBy()).alias("all_tokens")))
    begin = F.col("base") + F.col("place")
    end = begin + F.col("tokens")
    sequences = F.sequence(F.floor(begin / length), F.floor((end - 1) / length))
    fill = F.least(F.lit(length), F.col("all_tokens") - F.col("sequence_id") * length)
    return (rows.join(F.broadcast(totals), "part")
            .select("*", begin.alias("begin"), end.alias("end"),
                    F.explode(sequences).alias("sequence_id"))
            .withColumn("from", F.greatest("begin", F.col("sequence_id") * length))
            .withColumn("to", F.least("end", (F.col("sequence_id") + 1) * length))
            .select("doc_id", (F.col("from") - F.col("begin")).alias("start"),
                    (F.col("to") - F.col("from")).alias("length"),
                    F.col("tokens").alias("doc_tokens"), "sequence_id",
                    (F.col("from") - F.col("sequence_id") * length).alias("offset"),
                    F.substr("ids", ((F.col("from") - F.col("begin")) * ID_BYTES + 1).cast("int"),
                             ((F.col("to") - F.col("from")) * ID_BYTES).cast("int")).alias("ids"),
                    F.when(fill.bitwiseAND(fill - 1) == 0, fill)
                    .otherwise(length).alias("padded_length")))


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Put the pieces of each sequence together: ``sequence_id`` and its ``ids`` in order.

    A sequence has at most as many pieces as tokens.  Padding is left to the
    reader, who finds the length in ``padded_length``.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id", "padded_length").agg(parts.alias("parts"))
            .select("sequence_id", "padded_length",
                    F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids")))
