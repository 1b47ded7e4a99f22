"""Differences of sources against exact sums over all terms, and the quadtree against plain subtraction."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelscore.llm.divergence import differences, source_divergence


@pytest.mark.parametrize(("rows", "columns", "filled"), [(2, 1, 1.0), (5, 70, 0.1), (33, 200, 0.02), (70, 31, 0.5), (3, 5, 0.0), (4, 0, 0.0), (1, 9, 0.3)])
def test_quadtree_equals_subtraction(rows, columns, filled):
    rng = np.random.default_rng(rows)
    empty = rng.integers(1, 100, rows)
    counted = rng.random((rows, columns)) < filled
    shares = np.where(counted, rng.integers(100, 10_000, (rows, columns)), empty[:, None])
    got = {(a, b): total for part in differences(counted, shares, empty) for a, b, total in zip(*(x.tolist() for x in part), strict=True)}
    assert got == {(a, b): int(np.abs(shares[a] - shares[b]).sum()) for b in range(rows) for a in range(b)}


def plain(docs, least, top):
    split = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        held[lang or ""].update(set(split(text)))
        counts[lang or "", source or ""].update(split(text))
    out = set()
    for lang, docs_of in held.items():
        terms = [term for term, n in docs_of.items() if n >= least]
        groups = {source: {term: n[term] for term in terms} for (other, source), n in counts.items() if other == lang}
        groups[None] = {term: sum(group[term] for group in groups.values()) for term in terms}
        p = {source: {term: 1 + 10**9 * (n + 5) // (sum(group.values()) + 5 * len(terms)) for term, n in group.items()} for source, group in groups.items()}
        for source in p.keys() - {None}:
            pairs = [(-sum(abs(p[source][t] - p[other][t]) for t in terms), other.encode()) for other in p.keys() - {None, source}]
            marks = [(p[None][t] - p[source][t], t.encode()) for t in terms if groups[source][t] and p[source][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_equals_exact_sums(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcDÉß東") for _ in range(rng.randrange(1, 4))) for _ in range(3000)]
    docs = [(None, "en", "web"), ("", "en", "silent"), ("12 #", None, None), ("once", "xx", "a"), ("twice", "xx", "b"), ("a " * 40_000, "en", "web")]
    for i in range(1500):
        vocabulary = words[:2600] if i % 3 else words[400:]
        docs.append((rng.choice([" ", "-", "7\n"]).join(rng.choice(vocabulary) for _ in range(rng.randrange(40))), rng.choice(["en", "en", "de", None]), "web" if i % 3 else rng.choice(["books", "wiki", None, "wiki\n2"])))
    docs += docs[:200]
    table = spark.createDataFrame([(*row, 1, "clash") for row in docs], "text string, lang string, source string, n int, term string")
    got = [tuple(row) for row in source_divergence(table, least_docs=5, top=20).collect()]
    want = plain(docs, 5, 20)
    assert len(got) == len(want) and set(got) == want


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
