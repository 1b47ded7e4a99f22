"""The corpus pipeline: clean a table of documents step by step and encode what is left.

Each stage takes ``(spark, docs, sf_dir)``: the session, what the stage before kept, and the folder of
the other tables. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.bpe import encode_texts
from panelscore.llm.decontaminate import contaminated
from panelscore.llm.jobs import default_tokenizer
from panelscore.llm.language import UNDETERMINED, fit_languages, predict_language
from panelscore.llm.lines import repeated_lines, without_lines
from panelscore.llm.simhash import near_duplicates
from panelscore.workspace import checkpoint_dir, read_table, table_path

#: Up to so many document ids are broadcast (16 MB at most); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def without_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in ``rejected``; rows with a null id stay."""
    checkpoint_dir(docs.sparkSession)
    ids = rejected.select("doc_id").distinct().checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (null texts, texts without a letter); name the language of those that lack it."""
    samples = fit_languages(docs, F.lit(True))
    if not samples.texts:  # no row names its language, so there is nothing to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_language(docs, samples, with_rows=True).where(F.col("lang_pred") != UNDETERMINED)
    lang = F.coalesce(F.col("row.lang"), F.col("lang_pred")).alias("lang")
    return found.select(*[lang if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns])


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete lines that repeat an earlier document, and documents of which nothing is left."""
    left = without_lines(docs, repeated_lines(docs)).where(F.length("text") > 0)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_duplicates(docs, shingle_words=3, max_bits=3)
    return without_documents(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_documents(docs, contaminated(docs, read_table(spark, sf_dir, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The BPE ids of every document that is left."""
    return encode_texts(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written as Parquet and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = table_path(spark, sf_dir, f"corpus/{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
