"""The text operators applied to whole tables of a folder, with production settings.

Each job takes ``(spark, data_dir)`` and returns a DataFrame with one row per document.
"""

from __future__ import annotations

import os
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import checkpoint_dir, read_table, table_path
from .bpe import encode_texts
from .decontaminate import contaminated
from .divergence import source_divergence
from .exact import exact_duplicates
from .language import fit_languages, predict_language
from .licenses import license_notices
from .lines import repeated_lines, without_lines
from .overlap import filter_overlap
from .passages import remove_passages
from .simhash import near_duplicates
from .suffixes import remove_repeats
from .tokens import read_tokens, write_tokens
from .toxicity import fit_severity, predict_severity


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no language model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    samples = fit_languages(docs, ~held_out(F.col("doc_id")))
    return predict_language(docs, samples).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of three-word shingles differ in three bits or fewer."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of BPE tokens of every document, with digests of its ids and of the decoded text."""
    return encode_texts(read_table(spark, data_dir, "documents"), default_tokenizer(), with_ids=False)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, each ended by id 0, and return what the files hold."""
    folder = table_path(spark, data_dir, f"token_files/{uuid.uuid4().hex}")
    write_tokens(read_table(spark, data_dir, "documents"), folder, default_tokenizer(), end_id=0)
    return read_tokens(spark, folder, with_ids=False).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document: counts and places of fixed phrases, and the labels found.

    ``score`` tells how specific the longest notice is: its words over two more than its words.
    """
    found = license_notices(read_table(spark, data_dir, "documents"))
    names = lambda notices: F.transform(notices, lambda notice: notice["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = F.transform("phrases", lambda phrase: phrase["start"].cast("long"))
    longest = F.coalesce(F.array_max(F.transform(F.concat("phrases", "notices"), lambda notice: notice["end"] - notice["start"])), F.lit(0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(names("phrases")).alias("base_labels"),
        joined(F.concat(names("phrases"), names("notices"))).alias("labels"),
        (longest / (longest + 2)).alias("score"),
    )


def document_toxicity(spark: SparkSession, data_dir: str, drawn_labels: int = 40_000) -> DataFrame:
    """Expected severity of every document, learned from the labels of two thirds of them.

    The models are fitted on documents of ``drawn_labels`` labels at most, drawn by a hash of their id. The
    labels only tell toxic from clean. A first model of the two splits the toxic texts into grade 1 and,
    where several words speak for it so that it is all but certain, grade 2.
    """
    checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("grade"))
    drawn = labels.where("grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(drawn_labels)
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").checkpoint()
    certain = predict_severity(labelled, fit_severity(labelled)).where(F.col("toxicity") > 0.999).select("doc_id").distinct()
    graded = labelled.join(certain.withColumn("certain", F.lit(1)), "doc_id", "left")
    return predict_severity(docs, fit_severity(graded.withColumn("grade", F.col("grade") * (1 + F.coalesce("certain", F.lit(0))))))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before and after those that repeat an earlier document are deleted."""
    count = lambda text: F.when(F.length(text) > 0, F.size(F.split(text, "\n"))).otherwise(0)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", count("text").alias("n_lines"))
    kept = without_lines(docs, repeated_lines(docs))
    return kept.select("doc_id", "n_lines", count("text").alias("n_kept"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that are left without strings of 100 bytes that begin earlier in the corpus."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that are left without windows of 35 words which stand elsewhere too."""
    found = remove_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms that mark each source."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def corpus_filters() -> dict[str, Column]:
    """When a document fails: A has few words, B repeats its words, C shouts, D holds signs of markup or code."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals.cast("long") > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from every source, in every order; E fails repeated texts."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_overlap(read_table(spark, data_dir, "documents"), corpus_filters(), "E", labels)
