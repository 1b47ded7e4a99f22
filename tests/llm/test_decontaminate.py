"""Decontamination against a plain comparison of every alignment."""

import random
import re
from itertools import combinations

from panelscore.llm.decontaminate import contaminated


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def plain(doc, item):
    """The most agreeing words in a passage of 13 (or the whole shorter item), over all alignments."""
    size, best = min(13, len(item)), 0
    for shift in range(-len(item), len(doc) + 1):
        same = [0 <= i + shift < len(doc) and doc[i + shift] == word for i, word in enumerate(item)]
        inside = [i for i in range(len(item) - size + 1) if 0 <= i + shift and i + shift + size <= len(doc)]
        best = max([best, *(sum(same[i : i + size]) for i in inside)])
    return best if best >= size - (2 if len(item) >= 8 else 0) else None


def test_equals_plain_comparison(spark):
    rng = random.Random(9)
    pool = ["the", "of", "in", "Öl"] + [f"w{i}" for i in range(40)]
    text = lambda n: [rng.choice(pool) for _ in range(n)]
    items = {i: text(rng.choice([9, 13, 15, 30, 60])) for i in range(25)} | {90: [], 91: ["the", "of"]}
    docs = {0: [], 1: ["the"]}
    for i in range(2, 160):
        doc = text(rng.randrange(60))
        if i % 2:
            item = items[rng.randrange(25)]
            start = rng.randrange(max(1, len(item) - 12))
            part = item[start : start + rng.choice([10, 13, 16, 60])]
            part = [rng.choice(pool) if rng.random() < 0.1 else word for word in part]
            at = rng.randrange(len(doc) + 1)
            doc = doc[:at] + part + doc[at:]
        docs[i] = doc
    left = spark.createDataFrame([(i, ", ".join(doc), 5) for i, doc in docs.items()] + [(200, None, 1)], "doc_id long, text string, item_id int").repartition(3)
    right = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()] + [(95, None)], "item_id long, text string")
    got = {(row.doc_id, row.item_id): row.same_words for row in contaminated(left, right).collect()}
    want = {(i, j): best for i, doc in docs.items() for j, item in items.items() if (best := plain(words(" ".join(doc)), words(" ".join(item))))}
    assert len([item for _, item in want if len(items[item]) >= 13]) > 30
    assert got == want


def test_short_items_are_found_whatever_words_differ(spark):
    items, docs, want = {}, {}, set()
    for size in range(1, 14):
        items[size] = [f"n{size}w{i}" for i in range(size)]
        for count in range(4):
            for changed in combinations(range(size), count):
                part = ["other" if i in changed else word for i, word in enumerate(items[size])]
                if count <= (2 if size >= 8 else 0):
                    want.add((len(docs), size, size - count))
                docs[len(docs)] = ["before"] * 13 + part + ["after"] * 13
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(words)) for i, words in rows.items()], f"{name} long, text string")
    assert {tuple(row) for row in contaminated(table(docs, "doc_id"), table(items, "item_id")).collect()} == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g h i j k l m")], "item_id long, text string")
    assert contaminated(empty, items).count() == 0
    assert contaminated(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
    assert contaminated(items.withColumnRenamed("item_id", "doc_id").unionAll(items), items).count() == 1
