"""License notices against a plain search for the fixed phrases, and known notices."""

import random
import re

from pyspark.sql import functions as F

from panelscore.llm.licenses import PHRASES, license_notices, rules

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), sorted((label, i, i + len(phrase.split())) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())


def test_fixed_phrases_equal_a_plain_search(spark):
    rng = random.Random(7)
    pool = ["cc", "CC-BY", "by", "all", "rights", "Reserved.", "general", "public", "license", "é", "x", "\n", "  ", "1", "É"]
    texts = [None, "", " ", "...", "cc by cc by", "cc\nby", "cc byé", "all rights reserved all rights reserved", *(f"all rights reserved{end}" for end in "\x85\u2028\u2029\n\r")] + [" ".join(rng.choice(pool) for _ in range(rng.randrange(60))) for _ in range(400)]
    rows = [(i, text, 1) for i, text in enumerate(texts)]
    got = license_notices(spark.createDataFrame(rows, "doc_id long, text string, notices int")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.n_words, sorted(map(tuple, row.phrases))) == plain(texts[row.doc_id]), texts[row.doc_id]


def test_known_notices(spark):
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": {"gpl-3"},
        "Licensed under the Apache License, Version 2.0 (the License)": {"apache-2"},
        "Released under the MIT License.": {"mit"},
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4"},
        "SPDX-License-Identifier: MIT": {"mit"},
        "GNU Lesser General Public License v2.1": {"lgpl-2.1"},
        "Use of the public transport was general.": set(),
        "Mozilla Public License 2.0 and the ISC license": {"mpl-2", "isc"},
        "GNU Library General Public License, version 2": {"lgpl-2"},
        "Under the Expat License.": {"mit"},
        "The FreeBSD License": {"bsd-2"},
        "Beerware License": {"beerware"},
        "Beer-Ware License": {"beerware"},
        "Model weights: OpenRAIL-M": {"openrail"},
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {row.doc_id: set(row.labels) for row in license_notices(docs).select("doc_id", F.transform("notices", lambda n: n["label"]).alias("labels")).collect()}
    assert got == dict(enumerate(cases.values()))
    assert len(rules()) > 200


def spellings(pattern):
    """Texts that match a parsed pattern: every alternative, and optional parts both left out and present."""
    texts = [""]
    for kind, value in pattern:
        match str(kind):
            case "LITERAL":
                more = [chr(value)]
            case "IN":
                more = [chr(value[0][1]) if str(value[0][0]) == "LITERAL" else "1"]
            case "BRANCH":
                more = [text for part in value[1] for text in spellings(part)]
            case "SUBPATTERN":
                more = spellings(value[-1])
            case "MAX_REPEAT":
                least, most, part = value
                more = [text * count for count in {least, min(most, least + 1)} for text in spellings(part)]
            case "ASSERT" | "ASSERT_NOT":
                more = [""]
        texts = [text + end for text in texts for end in more]
    return texts


def test_every_spelling_contains_its_keyword():
    for rule in rules():
        for text in spellings(re._parser.parse(rule.pattern)):
            assert re.fullmatch(rule.pattern, text) and rule.keyword in text.split(), (rule, text)


def test_empty_table_repeated_rows_and_null_ids(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert license_notices(spark.createDataFrame([(None, "cc by"), (1, "x"), (1, "x")], "doc_id long, text string")).count() == 3


def test_containment_equals_comparing_all_notices(spark):
    rng = random.Random(1)
    pool = ["gnu", "lesser", "general", "public", "license", "version", "3", "2", "apache", "mit", "the", "all", "rights", "reserved", "spdx license identifier"]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.randrange(200))) for _ in range(100)]
    got = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in got:
        spaced = "".join(" " + word for word in WORD.findall(texts[row.doc_id]))
        found = [(spaced[: m.start()].count(" "), spaced[: m.end()].count(" "), order, rule.label) for order, rule in enumerate(rules()) if rule.keyword in spaced.split() for m in re.finditer(rule.pattern, spaced)]
        kept = sorted((label, a, b) for a, b, order, label in found if not any(c <= a and b <= d and other < order for c, d, other, _ in found))
        assert sorted(map(tuple, row.notices)) == kept


def test_very_many_notices(spark):
    text = "released under the mit license all rights reserved " * 100_000
    row = license_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.n_words == 800_000 and len(row.phrases) == 100_000 and len(row.notices) == 200_000
