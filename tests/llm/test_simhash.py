"""SimHash near-duplicates against plain pairwise comparison."""

import random
import re

import numpy as np
import xxhash

from panelscore.llm.simhash import GrayTree, fingerprint, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_tree_finds_the_groups_of_plain_search():
    rng = random.Random(5)
    prints = set()
    for _ in range(30):
        center = rng.getrandbits(64)
        for _ in range(12):
            prints.add(center ^ sum(1 << rng.randrange(48) for _ in range(rng.randrange(5))) % 2**64)
    prints = sorted(prints, key=lambda x: (x >> 48, x))
    values = np.array(prints, np.uint64)
    got = GrayTree(values, (values >> np.uint64(48)).astype(np.int64)).groups(3)
    same_block = {i: p for i, p in enumerate(prints)}
    want = {}
    for block in {p >> 48 for p in prints}:
        want |= plain_groups({i: p for i, p in same_block.items() if p >> 48 == block}, 3)
    assert list(got) == [want[i] for i in range(len(prints))]


def test_near_duplicates_equal_plain_pairwise_search(spark):
    rng = random.Random(1)
    words = ["Ab", "cd", "é", "FG", "hi", "jk", "lm", "Öp", "qr"]
    texts = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "ONE", 5: "one two", 6: "a b c d", 7: "x " * 3000}
    for i in range(8, 80):
        base = " ".join(rng.choice(words) for _ in range(rng.randrange(3, 200)))
        texts[i] = base if i % 4 else texts[i - 1].replace("cd", "CD", 2) + " tail" * (i % 3)
    rows = [(i, t, "clash") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(5)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(prints, 3)
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == groups
    assert len(set(groups.values())) < len(groups)


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    got = near_duplicates(spark.createDataFrame([(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (None, "other words here")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (3, 3)]


def test_long_texts_are_hashed_in_parts():
    text = " ".join(str(i % 977) for i in range(70_000))
    assert fingerprint(text.encode(), 3) % 2**64 == plain_fingerprint(text)
