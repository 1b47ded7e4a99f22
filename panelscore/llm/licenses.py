"""License notices found by ordered signature rules.

Texts are reduced to lower-case words, so that a rule is a regular expression
over words with one space before each. A rule runs only where its keyword
occurs. Where the words of one detection lie within those of another, the rule
that comes first wins. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import ascii_lower

#: Phrases that always give their label, wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: label; keyword, a word that every match of the name contains; name as a regular expression over words; versions
SIGNATURES = """
agpl; affero; (gnu )?affero general public licen[sc]e; 1 0, 3 0, 3
lgpl; lesser; (gnu )?lesser general public licen[sc]e; 2 0, 2 1, 2, 3 0, 3
lgpl; library; (gnu )?library general public licen[sc]e; 2 0, 2 1, 2, 3 0, 3
gpl; public; (gnu )?general public licen[sc]e; 1 0, 1, 2 0, 2, 3 0, 3
gfdl; documentation; (gnu )?free documentation licen[sc]e; 1 1, 1 2, 1 3
apache; apache; apache( software)? licen[sc]e; 1 0, 1 1, 2 0, 2
mit; mit; mit licen[sc]e
mit; expat; expat licen[sc]e
mit-0; attribution; mit no attribution( licen[sc]e)?
x11; x11; (mit )?x11 licen[sc]e
bsd-2; bsd; (2|two) clause bsd|simplified bsd|bsd 2 clause
bsd-2; freebsd; freebsd licen[sc]e
bsd-3; bsd; (3|three) clause bsd|(new|revised|modified) bsd|bsd 3 clause
bsd-4; bsd; (4|four) clause bsd|original bsd|bsd 4 clause
bsd-0; bsd; (0|zero) clause bsd|bsd zero clause
bsd; bsd; bsd( style)? licen[sc]e
isc; isc; isc licen[sc]e
mpl; mozilla; mozilla public licen[sc]e; 1 0, 1 1, 2 0
npl; netscape; netscape public licen[sc]e; 1 0, 1 1
epl; eclipse; eclipse public licen[sc]e; 1 0, 2 0
edl; eclipse; eclipse distribution licen[sc]e; 1 0
cpl; common; common public licen[sc]e; 0 5, 1 0
ipl; ibm; ibm public licen[sc]e; 1 0
cddl; development; common development and distribution licen[sc]e; 1 0, 1 1
cc-by-nc-nd; cc; cc by nc nd; 2 0, 2 5, 3 0, 4 0
cc-by-nc-sa; cc; cc by nc sa; 2 0, 2 5, 3 0, 4 0
cc-by-nc; cc; cc by nc; 1 0, 2 0, 2 5, 3 0, 4 0
cc-by-nd; cc; cc by nd; 1 0, 2 0, 2 5, 3 0, 4 0
cc-by-sa; cc; cc by sa; 1 0, 2 0, 2 5, 3 0, 4 0
cc-by; cc; cc by; 1 0, 2 0, 2 5, 3 0, 4 0
cc-by-nc-nd; commons; creative commons attribution non ?commercial no ?deriv(ative)?s; 3 0, 4 0
cc-by-nc-sa; commons; creative commons attribution non ?commercial share ?alike; 3 0, 4 0
cc-by-nc; commons; creative commons attribution non ?commercial; 3 0, 4 0
cc-by-nd; commons; creative commons attribution no ?deriv(ative)?s; 3 0, 4 0
cc-by-sa; commons; creative commons attribution share ?alike; 2 5, 3 0, 4 0
cc-by; commons; creative commons attribution; 2 0, 2 5, 3 0, 4 0
cc0; cc0; cc0( public domain dedication)?; 1 0
cc0; commons; creative commons zero; 1 0
public-domain; domain; (released|placed|dedicated|is) (in ?to|in|to) the public domain
unlicense; unlicense; (the )?unlicense
unlicense; unencumbered; free and unencumbered software
wtfpl; want; do what the f\\S+ you want to public licen[sc]e; 1, 2
wtfpl; wtfpl; wtfpl; 1, 2
zlib; zlib; zlib( libpng)? licen[sc]e
libpng; libpng; libpng licen[sc]e; 2 0, 2
bsl; boost; boost software licen[sc]e; 1 0
artistic; artistic; (perl )?artistic licen[sc]e; 1 0, 2 0
psf; python; python( software foundation)? licen[sc]e; 2 0, 2
ofl; font; (sil )?open font licen[sc]e; 1 0, 1 1
eupl; european; european union public licen[sc]e; 1 0, 1 1, 1 2
ecl; educational; educational community licen[sc]e; 1 0, 2 0
afl; academic; academic free licen[sc]e; 1 1, 1 2, 2 0, 2 1, 3 0
osl; open; open software licen[sc]e; 1 0, 1 1, 2 0, 2 1, 3 0
ms-pl; microsoft; microsoft public licen[sc]e
ms-rl; microsoft; microsoft reciprocal licen[sc]e
php; php; php licen[sc]e; 3 0, 3 01
ruby; ruby; ruby licen[sc]e
vim; vim; vim licen[sc]e
w3c; w3c; w3c software( notice and)? licen[sc]e
openssl; openssl; openssl licen[sc]e
postgresql; postgresql; postgresql licen[sc]e
ncsa; ncsa; (university of illinois )?ncsa( open source)? licen[sc]e
qpl; public; q public licen[sc]e; 1 0
sleepycat; sleepycat; sleepycat licen[sc]e
zpl; zope; zope public licen[sc]e; 1 1, 2 0, 2 1
upl; universal; universal permissive licen[sc]e; 1 0
odbl; database; open database licen[sc]e; 1 0
odc-by; data; open data commons attribution licen[sc]e; 1 0
pddl; dedication; public domain dedication and licen[sc]e; 1 0
cecill; cecill; cecill( free software)? licen[sc]e( agreement)?; 1 0, 2 0, 2 1
lppl; latex; latex project public licen[sc]e; 1 0, 1 2, 1 3
apsl; apple; apple public source licen[sc]e; 1 0, 1 2, 2 0
elastic; elastic; elastic licen[sc]e; 1 0, 2 0
sspl; server; server side public licen[sc]e; 1, 1 0
busl; business; business source licen[sc]e; 1 0, 1 1
commons-clause; clause; commons clause( licen[sc]e condition)?; 1 0
mulan; mulan; mulan( permissive software| psl)( licen[sc]e)?; 1, 2
blueoak; oak; blue oak model licen[sc]e; 1 0 0
beerware; beer; beer ware licen[sc]e
beerware; beerware; beerware licen[sc]e
json; json; json licen[sc]e
nasa; nasa; nasa open source agreement; 1 3
openrail; responsible; responsible ai licen[sc]e
openrail; openrail; openrail( m)?
gpl-text; redistribute; you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e
mit-text; granted; permission is hereby granted free of charge to any person obtaining a copy
isc-text; permission; permission to use copy modify and or distribute this software for any purpose
bsd-text; redistribution; redistribution and use in source and binary forms with or without modification are permitted
apache-text; compliance; you may not use this file except in compliance with the licen[sc]e
proprietary; proprietary; proprietary and confidential|proprietary licen[sc]e
no-copying; prohibited; (unauthori[sz]ed )?(copying|reproduction|distribution|use) (of this \\S+ )?(\\S+ ){0,6}is (strictly )?prohibited
reserved; reserved; (all|some) rights reserved
copyright; copyright; copyright( c)? (19|20)\\d\\d
"""


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str


def rules() -> list[Rule]:
    """All rules, the most specific first: identifiers, then names with a version, then names alone."""
    lines = [[part.strip() for part in line.split(";")] for line in SIGNATURES.strip().splitlines()]
    spelled = {label: label.replace("-", " ") for label, *_ in lines}
    tagged = [Rule(label, "spdx", f" spdx licen[sc]e identifier {words}(?![^ ])") for label, words in sorted(spelled.items(), key=lambda item: -len(item[1]))]
    versioned, named = [], []
    for label, keyword, name, *versions in lines:
        for version in sorted(versions[0].split(", ") if versions else [], key=len, reverse=True):
            number = version.replace(" ", ".").removesuffix(".0")
            versioned.append(Rule(f"{label}-{number}", keyword, f" (?:{name})(?: international| unported)?(?: as published by the free software foundation)?(?: either)?(?: version| v)? v?{version}(?![^ ])"))
        named.append(Rule(label, keyword, f" (?:{name})(?![^ ])"))
    return tagged + versioned + named


def spaced_words(text: Column) -> Column:
    """The words of a text, lower-cased, with one space before each."""
    return F.rtrim(F.concat(F.lit(" "), F.ltrim(F.regexp_replace(ascii_lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))))


def count_words(spaced: Column) -> Column:
    return F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))


def places(spaced: Column, pattern: Column) -> Column:
    """``start`` and ``end`` (in words) of every match of a pattern."""
    sizes = F.transform(F.regexp_extract_all(spaced, pattern, F.lit(0)), count_words)
    # Texts hold no control characters: a mark before each match shows where among the words it stands.
    marked = F.split(F.regexp_replace(spaced, pattern, F.lit(" \x01$0")), " ")
    marks = F.filter(F.transform(marked, lambda word, i: F.when(word == "\x01", i)), lambda i: i.isNotNull())
    starts = F.transform(marks, lambda i, before: i - before - 1)
    found = F.transform(F.arrays_zip(starts.alias("start"), sizes.alias("size")), lambda at: F.struct(at["start"].alias("start"), (at["start"] + at["size"]).alias("end")))
    return F.when(F.size(sizes) > 0, found).otherwise(F.array())


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices of every document.

    Returns one row per row of ``docs``: ``id_col``, ``n_words``, ``phrases`` and ``notices`` (arrays of
    ``label``, ``start``, ``end``, in words from 0). ``phrases`` has every place of the fixed phrases;
    ``notices`` has the detections of the rules that no earlier rule's detection contains. Null and
    empty texts have 0 words and empty arrays; repeated rows and null ids are kept. Other columns of
    ``docs`` are neither read nor returned.
    """
    known = rules()
    table = F.from_json(F.lit(json.dumps([{"order": order, **rule._asdict()} for order, rule in enumerate(known)])), "array<struct<order: int, label: string, keyword: string, pattern: string>>")
    fixed = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(f" {phrase}(?![^ ])").alias("pattern")) for phrase, label in PHRASES.items()])
    keywords = "|".join(sorted({rule.keyword for rule in known} | {phrase.split()[0] for phrase in PHRASES}))

    rows = docs.select(F.col(id_col).alias("id"), spaced_words(F.col(text_col)).alias("spaced"))
    rows = rows.select("id", "spaced", count_words(F.col("spaced")).cast("long").alias("n_words"), F.regexp_extract_all("spaced", F.lit(f" ({keywords})(?![^ ])")).alias("keywords"))
    label = lambda rule, extra: F.transform(places(F.col("spaced"), rule["pattern"]), lambda at: F.struct(at["start"].alias("start"), at["end"].alias("end"), rule["label"].alias("label"), *extra))
    candidates = F.filter(table, lambda rule: F.array_contains("keywords", rule["keyword"]))
    found = rows.select(
        "id",
        "n_words",
        F.when(F.size("keywords") > 0, F.flatten(F.transform(fixed, lambda rule: label(rule, [])))).alias("phrases"),
        F.when(F.size("keywords") > 0, F.flatten(F.transform(candidates, lambda rule: label(rule, [rule["order"].alias("order")])))).alias("all"),
    )
    found = found.withColumn("all", F.array_sort("all"))
    # A rule's matches do not overlap, so only so many notices begin within the words of the longest one.
    longest = F.array_max(F.transform("all", lambda one: one["end"] - one["start"]))
    found = found.withColumn("reach", (longest + 1) * F.size(F.array_distinct(F.transform("all", lambda one: one["order"]))))
    inside = lambda one, other: (other["start"] <= one["start"]) & (one["end"] <= other["end"]) & (other["order"] < one["order"])
    near = lambda i: F.slice("all", F.greatest(i + 1 - F.col("reach"), F.lit(1)), 2 * F.col("reach") + 1)
    kept = F.filter("all", lambda one, i: ~F.exists(near(i), lambda other: inside(one, other)))
    notice = lambda one: F.struct(*[one[name].alias(name) for name in ("label", "start", "end")])
    listed = lambda notices: F.coalesce(F.transform(notices, notice), F.array())
    return found.select(F.col("id").alias(id_col), "n_words", listed(F.col("phrases")).alias("phrases"), listed(kept).alias("notices"))
