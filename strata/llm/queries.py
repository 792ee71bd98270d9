"""The operators of this package applied to the tables of a data folder.

Every function takes a session and the folder, reads whole tables and returns
one result.  Results that would hold long texts or rows of ids are given as
digests, which other systems can compute as well.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (byte_bpe, chat, filter_audit, language_id, licenses, line_dedup, near_dedup, packing,
                        periodic, private_data, quality, quality_rules, vantage)

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fold(folds: int) -> Column:
    """A fold from 0 on for each document, by a checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def train_quality(spark: SparkSession, data_dir: str) -> quality.AttentionModel:
    """The quality model, learnt from labels outside fold 1 of 3."""
    labels = _table(spark, data_dir, "labels").filter(fold(3) != 1)
    return quality.train(_table(spark, data_dir, "documents"), labels.withColumnRenamed("quality", "label"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1) and predicted (0 or 1)."""
    docs = _table(spark, data_dir, "documents")
    score = quality.score(docs, train_quality(spark, data_dir), F.col("text"))
    return (docs.select("doc_id", (fold(3) == 1).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut into sequences of 2048 tokens: one row for each piece of a document."""
    docs = _table(spark, data_dir, "documents")
    tokenizer = tokenizer_file(WORD_TOKENIZER).decode()
    pieces = packing.pack(packing.tokenize(docs, tokenizer, END_ID))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "padded_length")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and what they decode to, as digests."""
    ranks = tokenizer_file(BYTE_RANKS)
    encoded = byte_bpe.encode_texts(_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of every document, and whether the base rules and the current policy keep it."""
    rows = quality_rules.ledger(_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       quality_rules.breaks("base").alias("base_failed"),
                       (~quality_rules.breaks("v1")).alias("kept"), "failed")


def classify_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document: doc_id and class_id."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def digest_chats(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, read back from the formatted text as digests.

    ``conversations`` has conv_id, turn, role and text.
    """
    chats = chat.format_chats(chat.threads(conversations))
    rows = chats.select(F.col("tree").alias("conv_id"), "formatted",
                        chat.read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(chat.read_loss(F.col("formatted"), F.col("loss")), "").alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length("learnt").cast("long").alias("loss_chars"),
                       F.sha2("learnt", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


def train_languages(spark: SparkSession, data_dir: str) -> language_id.LanguageModels:
    """Character models of all languages, counted over every document outside fold 2 of 4."""
    docs = _table(spark, data_dir, "documents").filter(fold(4) != 2)
    return language_id.train(docs, F.col("text"), F.col("lang"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score (0 to 1) and rejected."""
    docs = _table(spark, data_dir, "documents")
    found = language_id.identify(docs, train_languages(spark, data_dir), F.col("text"))
    return (docs.select("doc_id", (fold(4) == 2).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score",
                    "found.rejected"))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the boilerplate lines of their source."""
    return line_dedup.drop_boilerplate(_table(spark, data_dir, "documents"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document declares."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows with the largest inner product for every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"),
                                                           F.col("embedding").alias("vector"))
    found = vantage.nearest(vectors, vectors.filter(F.col("id") % 20 == 0), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def digest_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text: how many, the longest, and digests of all and of what is left.

    ``docs`` has doc_id and text.
    """
    run = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = periodic.periodic_runs(docs).select("*", run.alias("longest"))
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    return rows.select("doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
                       period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                       F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                       F.sha2("collapsed", 256).alias("collapsed_sha256"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters do to the documents of each source, in every order of applying them."""
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    masks = filter_audit.failure_masks(_table(spark, data_dir, "documents")).join(labels, "doc_id", "left")
    letters = "".join(filter_audit.TEXT_FILTERS) + filter_audit.COPY_FILTER
    return filter_audit.audit_orders(masks, letters, F.coalesce("source", F.lit("")), F.col("good"), F.col("toxic"))


def find_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the usual shapes, and all spans as text."""
    names = F.array(*[F.lit(name) for name in private_data.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    rows = private_data.find_private_data(_table(spark, data_dir, "documents"))
    return rows.select("doc_id", *[count(i).alias(f"n_{name}") for i, name in enumerate(private_data.KINDS)],
                       F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                       listed(F.array_sort(F.concat("spans", "discovered"))).alias("spans"))
