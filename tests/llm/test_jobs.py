"""Counts and digests that the jobs return for whole tables, against plain versions of the same texts."""

import hashlib
import random

import pytest

from panelscore.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def docs(spark, scratch):
    rng = random.Random(8)
    sentence = lambda: " ".join("".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 8))) for _ in range(rng.randrange(5, 60)))
    shared = [sentence() + " " + sentence() for _ in range(4)]
    texts = [None, "", "CC BY 4.0, all rights reserved ", *("\n".join([sentence(), rng.choice(shared), sentence()]) for _ in range(60))]
    spark.createDataFrame([(i, text, "en", "web") for i, text in enumerate([*texts, *texts[:9]])], SCHEMA).write.parquet(f"{scratch}/corpus/documents.parquet")
    return f"{scratch}/corpus", dict(enumerate([*texts, *texts[:9]]))


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_passages(spark, docs):
    from test_passages import plain

    folder, texts = docs
    got = {r.doc_id: (r.n_words, r.n_removed, r.n_spans, r.kept_sha256) for r in jobs.document_passages(spark, folder).collect()}
    assert got == {i: (n, n - len(kept.split()), spans, sha(kept)) for i, (n, kept, spans) in plain(texts, 35).items()}


def test_repeats(spark, docs):
    from test_suffixes import plain

    folder, texts = docs
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in jobs.document_repeats(spark, folder).collect()}
    assert got == {i: (n, n - len(kept), spans, sha(kept)) for i, (n, kept, spans) in plain(texts).items()}


def test_licenses(spark, docs):
    from test_licenses import plain

    folder, texts = docs
    for r in jobs.document_licenses(spark, folder).collect():
        n_words, found = plain(texts[r.doc_id])
        starts = [start for _, start, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n_words, len(found), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for label, *_ in found})) and 0 <= r.score <= 1


def test_copies(spark, docs):
    folder, texts = docs
    for r in jobs.document_copies(spark, folder).collect():
        text = (texts[r.doc_id] or "").translate({i: i + 32 for i in range(65, 91)})
        same = [i for i, other in texts.items() if (other or "").translate({i: i + 32 for i in range(65, 91)}) == text]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(same), len(same), r.doc_id == max(same), sha(text))
