"""Filter counts against removing documents one filter after another, in every order."""

import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from panelscore.llm import overlap
from panelscore.llm.jobs import corpus_filters
from panelscore.llm.overlap import filter_overlap

SCHEMA = "doc_id long, text string, source string, mask int, part string, n int"
LABELS = "doc_id long, good boolean, toxic boolean"


def plain(docs, labels):
    def fails(i, text):
        text = text or ""
        words = text.encode().split()
        found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text)}
        found |= {"D": any(c in "#$%&*|" for c in text), "E": any(j is not None and i is not None and j < i and (other or "") == text for j, other, _ in docs)}
        return {name for name, failed in found.items() if failed}

    rows = [(fails(i, text), source or "", labels.get(i, (False, False))) for i, text, source in docs]
    out, total = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {source for _, source, _ in rows}:
            left = [row for row in rows if row[1] == part]
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[0]]
                own = [row for row in rows if row[1] == part and name in row[0]]
                left = [row for row in left if name not in row[0]]
                total[part, name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), len(own) - len(gone), sum(row[0] == {name} for row in own), sum(row[2][0] for row in gone), sum(row[2][1] for row in gone)]
    return {key: (*values, total[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def run(spark, docs, labels):
    table = spark.createDataFrame([(*row, 7, "clash", 7) for row in docs], SCHEMA).repartition(3)
    got = filter_overlap(table, corpus_filters(), "E", spark.createDataFrame([(i, *marks) for i, marks in labels.items()], LABELS))
    return {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in got.collect()}


def test_equals_removal_in_every_order(spark):
    rng = random.Random(5)

    def text():
        words = [rng.choice(["a", "Bé", "c\x85d", "Euro€"]) + str(rng.randrange(rng.choice([60, 5000]))) for _ in range(rng.choice([150, 199, 200, 260]))]
        return rng.choice([" ", "\n\t"]).join(words) + rng.choice(["", "", " #", " XXXXXXXXXXXXXXXXXXXXXXX" * 3])

    texts = [None, "", " ", *(text() for _ in range(60))]
    docs = [(i, rng.choice(texts), rng.choice([None, "", "web", "web", "books"])) for i in range(150)]
    docs += [(None, texts[5], "web"), (None, texts[5], "web"), docs[9], docs[40]]
    labels = {i: (rng.random() < 0.5, rng.random() < 0.2) for i in range(0, 150, 2)}
    assert run(spark, docs, labels) == plain(docs, labels)


def test_full_counters_and_empty_table(spark, monkeypatch):
    assert run(spark, [], {}) == {}
    # With very few counters nearly every text may be a repeat, and the result is the same.
    monkeypatch.setattr(overlap, "GROUP_BITS", 8)
    monkeypatch.setattr(overlap, "MOST_GROUPS", 1)
    docs = [(i, f"text {i % 70}", "web") for i in range(100)]
    assert run(spark, docs, {}) == plain(docs, {})


def test_clears_unique_texts(spark):
    rows = spark.range(20_000).select(F.xxhash64(F.greatest("id", F.lit(1000))).alias("hash"), "id").checkpoint()
    possible = {row.id for row in overlap.possible_repeats(rows.select("hash"))(rows).collect()}
    assert set(range(1001)) <= possible and len(possible) < 5000
