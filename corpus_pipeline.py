"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept and is written as a
table, so that a run can go on from any stage and a lost executor costs no more
than its own tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language_id, line_dedup, near_dedup, packing, quality, queries
from strata.llm.columns import unused
from strata.session import new_scratch_dir

# Words, stems and tails that a worker remembers while packing: few, since the workers
# of all stages share the executors' memory with what Spark holds from earlier ones.
CACHED_WORDS = (30_000, 100_000, 5_000)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model scores 0.5 or more; null and empty texts go."""
    score = unused(docs, "score")
    scored = docs.withColumn(score, quality.score(docs, queries.train_quality(spark, sf_dir), F.col("text")))
    return scored.filter((F.col(score) >= 0.5) & (F.col("text") != "")).drop(score)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the models know; texts without letters go."""
    found = unused(docs, "found")
    models = queries.train_languages(spark, sf_dir)
    scored = docs.withColumn(found, language_id.identify(docs, models, F.col("text")))
    return scored.filter(~F.col(f"{found}.rejected")).drop(found)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without their source's boilerplate lines; n_chars follows the text."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id.

    Of rows with the same id and text one stays, and of rows without an id one
    for each text.
    """
    extra = near_dedup.near_duplicates(docs).filter("doc_id != class_id").select(F.col("doc_id").alias("extra_id"))
    written = new_scratch_dir(spark, "extra")
    extra.write.parquet(written)
    extra = spark.read.schema(extra.schema).parquet(written)
    kept = docs.join(extra, docs["doc_id"] == extra["extra_id"], "left_anti")

    # Only rows that are repeated are grouped whole; the others stay where they are.
    key, text_print = unused(docs, "repeated_id"), unused(docs, "text_print")
    repeated = (docs.groupBy(F.col("doc_id").alias(key), F.md5("text").alias(text_print))
                .agg(F.count("*").alias("n")).filter("n > 1").drop("n"))
    written = new_scratch_dir(spark, "repeated")
    repeated.write.parquet(written)
    repeated = spark.read.schema(repeated.schema).parquet(written)
    same = kept["doc_id"].eqNullSafe(repeated[key]) & F.md5(kept["text"]).eqNullSafe(repeated[text_print])
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(once)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of one length, as pieces of documents with their ids."""
    tokenizer = queries.tokenizer_file(queries.WORD_TOKENIZER).decode()
    return packing.pack(packing.tokenize(docs, tokenizer, queries.END_ID, cached=CACHED_WORDS))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_quality),
    ("language", keep_languages),
    ("lines", clean_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        written = new_scratch_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
