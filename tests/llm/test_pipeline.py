"""The pipeline keeps clean documents and drops copies, leaked passages and texts in no language."""

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, data_dir):
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").orderBy("item_id").limit(1).collect()
    words = lambda seed, n: " ".join(f"{chr(97 + (seed * i) % 26)}{chr(97 + (seed + i * i) % 26)}word{(seed * i * i) % 89}" for i in range(n))
    texts = {
        1: words(3, 90),
        2: words(3, 90),
        3: words(5, 90),
        4: words(5, 89) + " changed",
        5: words(7, 60) + " " + items[0].text,
        6: words(11, 80),
        7: None,
        8: "1234 !!",
        9: words(13, 70) + "\n" + words(11, 80),
    }
    docs = spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in texts.items()], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = {row.doc_id: row.text for row in docs.collect()}
    assert left.keys() - {3, 4} == {1, 6, 9} and left[9] == words(13, 70)
    tokens = corpus_pipeline.tokens(spark, docs, data_dir).collect()
    assert {row.doc_id for row in tokens} == left.keys() and all(len(row.ids) == row.n_tokens > 0 for row in tokens)


def test_missing_languages_are_filled_in(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").where("lang is not null and text rlike '[a-z]{3}'")
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 5 != 0, F.col("lang"))).withColumn("extra.column", F.lit(1))
    kept = corpus_pipeline.known_language(spark, hidden, data_dir)
    assert kept.columns == hidden.columns
    pairs = kept.select("doc_id", F.col("lang").alias("found")).join(docs, "doc_id").select("doc_id", "found", "lang").collect()
    assert len(pairs) == docs.count() and all(row.found == row.lang for row in pairs if row.doc_id % 5)
    filled = [row.found == row.lang for row in pairs if row.doc_id % 5 == 0]
    assert sum(filled) > 0.95 * len(filled) > 0


def test_texts_stay_when_no_row_names_its_language(spark, data_dir):
    texts = ["a text with letters", None, "1234 !!", "", "猫"]
    docs = spark.createDataFrame([(i, text, None, "s", len(text or "")) for i, text in enumerate(texts)], SCHEMA)
    assert {row.doc_id for row in corpus_pipeline.known_language(spark, docs, data_dir).collect()} == {0, 4}


def test_empty_table(spark, data_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
    assert docs.count() == 0
