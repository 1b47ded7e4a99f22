"""Exact deduplication against plain grouping, with a text that holds most rows."""

import hashlib
import random
from collections import defaultdict

from panelscore.llm.exact import exact_duplicates


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_groups_equal_plain_grouping(spark):
    rng = random.Random(4)
    pool = [None, "", " ", "Same Text", "same text", "É", "é", "x" * 50_000, "X" * 50_000, *(f"text {i}" for i in range(200))]
    texts = [rng.choice(pool) if rng.random() < 0.6 else "Very Frequent" for _ in range(1500)]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[lowered(text)].append(i)
    # The extra columns carry names that the operator uses itself.
    rows = [(i, text, "d", 7) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, group_size int")
    for support in (0.001, 0.1):
        got = exact_duplicates(docs, support=support).collect()
        assert len(got) == len(texts)
        for row in got:
            key = lowered(texts[row.doc_id])
            assert (row.keep_id, row.group_size) == (max(groups[key]), len(groups[key]))
            assert row.kept == (row.doc_id == row.keep_id)
            assert row.text_sha256 == hashlib.sha256(key.encode()).hexdigest()


def test_null_and_repeated_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    got = exact_duplicates(spark.createDataFrame([(None, "a"), (1, "A"), (None, "b"), (2, "c"), (2, "c")], schema)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("1", "1", 2, True), ("2", "2", 2, True), ("2", "2", 2, True), ("None", "1", 2, False), ("None", "None", 1, True),
    ]
    assert exact_duplicates(spark.createDataFrame([], schema)).count() == 0
