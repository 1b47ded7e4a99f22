"""Removal of repeated passages against a plain search of every window of words."""

import random
from collections import defaultdict

import pytest

from panelscore.llm import passages, texts
from panelscore.llm.passages import remove_passages


def plain(docs, length):
    places = defaultdict(set)
    split = {i: (text or "").encode().split() for i, text in docs.items()}
    for i, words in split.items():
        for at in range(len(words) - length + 1):
            places[tuple(words[at : at + length])].add((i, at))
    gone = {i: bytearray(len(words)) for i, words in split.items()}
    for found in places.values():
        for i, at in found if len(found) > 1 else ():
            gone[i][at : at + length] = b"\x01" * length
    return {i: (len(words), b" ".join(w for w, g in zip(words, gone[i]) if not g).decode(), sum(g and not (k and gone[i][k - 1]) for k, g in enumerate(gone[i]))) for i, words in split.items()}


@pytest.mark.parametrize(("length", "gram", "few"), [(35, 8, 1_000_000), (12, 3, 0)])
def test_equals_plain_search(spark, monkeypatch, length, gram, few):
    monkeypatch.setattr(texts, "FEW_ROWS", few)
    monkeypatch.setattr(passages, "SLICE", 1 << 9)  # compares windows in many small parts
    rng = random.Random(length)
    word = lambda: "".join(rng.choice("abcdé  ") for _ in range(rng.randrange(1, 4)))
    shared = [[word() for _ in range(rng.randrange(length - 4, 4 * length))] for _ in range(12)]
    docs = {0: None, 1: "", 2: "x " * (length - 1), 3: "y " * length, 4: "z " * (3 * length), 5: "a b " * length, 6: " \t\n" + "a b\x0b" * length}
    for i in range(7, 120):
        parts = [[word() for _ in range(rng.randrange(60))]]
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(shared))[rng.randrange(9) :]
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "changed"
            parts += [passage, [word() for _ in range(rng.randrange(9))]]
        docs[i] = rng.choice([" ", "\n", " \r\n"]).join(w for part in parts for w in part)
    docs[120], docs[121] = docs[20], docs[20] + " tail"
    table = spark.createDataFrame([(i, text, 1) for i, text in docs.items()], "doc_id long, text string, spans int").repartition(4)
    got = {row.doc_id: (row.n_words, row.kept, len(row.spans)) for row in remove_passages(table, length, gram).collect()}
    want = plain(docs, length)
    assert {i for i in want if got[i] != want[i]} == set()
    assert sum(size - len(kept.split()) for size, kept, _ in want.values()) > 2_000


def test_empty_table_null_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert remove_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(str(i) for i in range(40))
    rows = [(None, text), (5, text), (5, text), (8, "other words")]
    assert sorted((row.doc_id or 0, row.n_words, len(row.spans)) for row in remove_passages(spark.createDataFrame(rows, schema)).collect()) == [(0, 40, 0), (5, 40, 0), (5, 40, 0), (8, 2, 0)]
    got = remove_passages(spark.createDataFrame([*rows, (9, "before " + text)], schema)).collect()
    assert sorted((row.doc_id or 0, row.kept == "") for row in got) == [(0, False), (5, True), (5, True), (8, False), (9, False)]


def test_long_text(spark):
    words = [str(i % 99_991) for i in range(300_000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[500:600]))]
    got = {row.doc_id: row for row in remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[2].kept == "" and got[1].spans == [[0, 300_000]]
