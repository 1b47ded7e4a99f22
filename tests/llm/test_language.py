"""Language identification: phrase counts against a plain parse, held-out accuracy and odd texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelscore.llm.language import SEGMENT, LanguageSamples, build_parser, fit_languages, phrase_counts, predict_language


def plain_phrases(sample, text):
    """A byte that the sample lacks opens a phrase, which the longest match after it completes."""
    count = 0
    for start in range(0, len(text), SEGMENT):
        piece, at = text[start : start + SEGMENT], 0
        count += 1
        for end in range(1, len(piece) + 1):
            if piece[at:end] not in sample:
                count, at = count + 1, end - 1 if piece[end - 1 : end] in sample else end
    return count


def test_phrases_equal_a_plain_parse():
    rng = random.Random(2)
    samples = LanguageSamples(tuple((lang, bytes(rng.choice(letters) for _ in range(400))) for lang, letters in (("a", b"abc "), ("b", b"bcd "))))
    texts = [bytes(rng.choice(b"abcd ") for _ in range(n)) for n in (1, 2, 30, SEGMENT, SEGMENT + 1, 1000)]
    offsets = np.cumsum([0, *map(len, texts)])
    got = phrase_counts(build_parser(samples), np.frombuffer(b"".join(texts), np.uint8), offsets)
    assert got.tolist() == [[plain_phrases(sample, t) for t in texts] for _, sample in samples.texts]


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predicted = predict_language(docs, fit_languages(docs, ~held_out))
    scored = docs.where(held_out & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).join(predicted, "doc_id")
    right, worst, best = scored.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.95
    assert 0 <= worst <= best <= 1


def test_copies_do_not_fill_the_sample(spark):
    words = [first + second for first in "abcdef" for second in "uvwxyz"]
    docs = spark.createDataFrame([(word, "en") for word in words * 50], "text string, lang string")
    samples = fit_languages(docs, F.lit(True), passage_chars=10, total_chars=200)
    assert len(set(samples.texts[0][1].split())) == 20


@pytest.mark.parametrize("labelled", [True, False])
def test_odd_texts(spark, labelled):
    texts = [None, "", "123 ...", "the cat and the dog", "the cat and the dog", "le chat et le chien " * 5000, "猫"]
    rows = [(i, text, "en" if i in (3, 4) else "fr" if i == 5 else None, 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(docs, fit_languages(docs, F.lit(labelled))).collect()}
    assert len(got) == len(texts)
    assert all(got[i] == ("und", 0.0) for i in range(3))
    assert [got[i][0] for i in (3, 4, 5)] == (["en", "en", "fr"] if labelled else ["und"] * 3)
    assert predict_language(docs.limit(0), fit_languages(docs.limit(0), F.lit(True))).count() == 0
