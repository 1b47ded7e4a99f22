"""Removal of repeated strings against a plain search of every 100-byte string."""

import random

from panelscore.llm.suffixes import remove_repeats


def plain(texts):
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone[at : at + 100] = b"\x01" * 100
            seen.add(part)
        out[i] = (len(data), bytes(b for b, g in zip(data, gone) if not g), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)))
    return out


def test_equals_plain_search(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randrange(15, 120))) for _ in range(12)]
    texts = {0: None, 1: "", 2: "x" * 99, 3: "x" * 100, 4: "x" * 450, 5: "ab" * 300, 6: "ab" * 120 + "c" + "ab" * 120, 7: "\x00" * 230}
    for i in range(8, 130):
        parts = [word() * rng.randrange(1, 4) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            a = rng.randrange(40)
            changed = list(passage[a : len(passage) - rng.randrange(40)])
            if rng.random() < 0.5:
                changed[rng.randrange(len(changed))] = "Q"
            parts.insert(rng.randrange(len(parts) + 1), "".join(changed))
        texts[i] = " ".join(parts)
    texts[130], texts[131] = texts[20], texts[20] + "tail"
    docs = spark.createDataFrame([(i, text, 1) for i, text in texts.items()], "doc_id long, text string, spans int").repartition(4)
    got = {row.doc_id: (row.n_bytes, bytes(row.kept), len(row.spans)) for row in remove_repeats(docs).collect()}
    want = plain(texts)
    assert {i for i in want if got[i] != want[i]} == set()
    assert sum(size - len(kept) for size, kept, _ in want.values()) > 10_000


def test_empty_table_null_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    text = "".join(chr(97 + i * i % 26) for i in range(50)) * 2 + "end"
    got = remove_repeats(spark.createDataFrame([(None, text), (5, text), (7, text)], schema)).collect()
    assert sorted((row.doc_id or 0, len(row.kept)) for row in got) == [(0, 103), (5, 103), (7, 0)]


def test_rows_that_repeat_an_id(spark):
    shared = " ".join(str(i * i) for i in range(30))
    rows = [(1, "first " + shared), (2, "second " + shared + " more"), (2, "second " + shared + " more")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = {i: kept for i, (_, kept, _) in plain(dict(rows)).items()}
    assert len(got) == 3 and all(bytes(row.kept) == want[row.doc_id] for row in got)


def test_runs_that_share_an_anchor_only(spark):
    anchor = "".join(chr(97 + i * i % 23) for i in range(40))
    texts = {i: "".join(chr(65 + (i * k + k * k) % 26) for k in range(1, 90)) + anchor + "".join(chr(48 + (i + 3 * k * k) % 10) for k in range(1, 90)) for i in range(20)}
    got = {row.doc_id: (row.n_bytes, bytes(row.kept), len(row.spans)) for row in remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == plain(texts)
