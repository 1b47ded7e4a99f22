"""Line deduplication: aligned blocks go from the later document, one copy of every line stays."""

import random

import numpy as np

from panelscore.llm.lines import passages, patience_matches, repeated_lines, without_lines

SCHEMA = "doc_id long, text string, removed int"


def line(i):
    return f"line {i} with enough characters to count as evidence"


def run(spark, texts):
    docs = spark.createDataFrame([(i, text, 1) for i, text in texts.items()], SCHEMA).repartition(3)
    return {row.doc_id: row.text for row in without_lines(docs, repeated_lines(docs)).collect()}


def test_matches_are_aligned_and_equal():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ([rng.randrange(12) for _ in range(rng.randrange(20))] for _ in range(2))
        pairs = patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(x < y and v < w for (x, v), (y, w) in zip(pairs, pairs[1:]))
    assert patience_matches([1, 2, 3, 9, 4], [0, 2, 3, 4]) == [(1, 1), (2, 2), (4, 3)]


def test_blocks_go_from_the_later_document(spark):
    block = [line(i) for i in range(4)]
    texts = {
        1: "\n".join(["start", *block, "end"]),
        2: "\n".join([line(10), *block, line(11)]),
        3: "\n".join(["start", *block, "end"]),
        4: line(12) + "\nstart\nend",
        5: None,
        6: "",
        7: "\n\n",
        8: "start\nend",
    }
    got = run(spark, texts)
    assert got == texts | {2: line(10) + "\n" + line(11), 3: ""}


def test_a_line_of_every_document_goes_too(spark):
    got = run(spark, {i: f"own {i}\n{line(0)}" for i in range(5000)})
    assert got == {i: f"own {i}" for i in range(5000)} | {0: f"own 0\n{line(0)}"}


def test_blocks_of_short_lines_go(spark):
    verse = ["roses are red", "", "violets are blue", "sugar is sweet"]
    texts = {1: "\n".join(["one", *verse, "end"]), 2: "\n".join([line(1), *verse, "two"]), 3: "\n".join(["three", *verse[:3]])}
    assert run(spark, texts) == texts | {2: line(1) + "\ntwo"}


def test_passages_equal_a_plain_search():
    rng = random.Random(4)
    docs = [[rng.choice([0, 1, 2, 3, 5, 10, 12]) for _ in range(rng.randrange(12))] for _ in range(200)]
    want = []
    for doc in docs:
        runs = [next((tuple(doc[i:j]) for j in range(i + 1, len(doc) + 1) if sum(doc[i:j]) >= 10), ()) for i in range(len(doc)) if doc[i]]
        want.append([run for run in runs if len(run) == 1 or run and run[-1] < 10])
    sizes = np.array([size for doc in docs for size in doc], np.int32)
    names = np.random.default_rng(4).integers(-(2**63), 2**63 - 1, 13)
    hashes, counts = passages(names[sizes], sizes, np.cumsum([0, *map(len, docs)]), 10)
    assert counts.tolist() == [len(runs) for runs in want]
    pairs = set(zip(hashes.tolist(), [run for runs in want for run in runs]))
    assert len(pairs) == len({value for value, _ in pairs}) == len({run for _, run in pairs}) > 50


def test_one_copy_of_every_line_stays(spark):
    rng = random.Random(8)
    texts = {}
    for i in range(120):
        start = rng.randrange(60)
        texts[i] = "\n".join([line(x) for x in range(start, start + rng.randrange(1, 8))] + [f"own {i}"])
    got = run(spark, texts)
    before = {x for text in texts.values() for x in text.split("\n")}
    after = [x for text in got.values() for x in text.split("\n") if x]
    assert set(after) == before and len(after) < sum(len(text.split("\n")) for text in texts.values())


def test_empty_table_and_null_ids(spark):
    assert repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, line(1), 1), (None, line(1), 1), (2, line(1), 1), (2, line(1), 1)], SCHEMA)
    assert without_lines(docs, repeated_lines(docs)).where("text is not null").count() == 4
