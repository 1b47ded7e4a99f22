"""Language identification by cross-parsing entropy.

For every language a suffix automaton is built over a sample of labelled text.
A text is parsed against each automaton into the longest phrases that occur in
the sample; the fewer phrases a language needs, the closer the text is to it
(Ziv and Merhav's estimate of cross entropy: phrases x log2(sample size) / length).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .texts import slices, utf8_bytes

UNDETERMINED = "und"
#: ASCII bytes other than letters all count as a space.
FOLDED = bytes(byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256))
#: The parse starts anew after so many bytes, which adds one phrase at most to every language's count.
SEGMENT = 256


@dataclass(frozen=True)
class LanguageSamples:
    """The labelled text of each language, in UTF-8; languages in alphabetical order."""

    texts: tuple[tuple[str, bytes], ...]


def fit_languages(docs: DataFrame, labelled: Column, text_col: str = "text", lang_col: str = "lang", passage_chars: int = 512, total_chars: int = 131_072) -> LanguageSamples:
    """Draw the samples from the rows where ``labelled`` holds and a language is given.

    The sample is bounded: all languages share ``total_chars`` characters in equal parts, made of
    different passages of ``passage_chars`` characters in the order of their hashes.
    """
    rows = docs.where(labelled & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(F.col(lang_col).alias("lang"), F.lower(F.substring(text_col, 1, passage_chars)).alias("passage"))
    languages = rows.select("lang").distinct().count()
    passages = max(1, total_chars // passage_chars // max(1, languages))
    place = F.xxhash64("passage")
    places = rows.select("lang", place.alias("place")).distinct().withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
    last = places.where(F.col("number") <= passages).groupBy("lang").agg(F.max("place").alias("last"))
    drawn = rows.join(F.broadcast(last), "lang").where(place <= F.col("last")).groupBy("lang").agg(F.array_sort(F.collect_set("passage")).alias("passages")).orderBy("lang").collect()
    return LanguageSamples(tuple((row["lang"], "\n".join(row["passages"]).encode().translate(FOLDED)) for row in drawn))


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``text``; state 0 is the start."""
    step, link, length, last = [{}], [-1], [0], 0
    for byte in text:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in step[at]:
            step[at][byte] = new
            at = link[at]
        if at >= 0:
            to = step[at][byte]
            if length[to] != length[at] + 1:
                copy = len(step)
                step.append(dict(step[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and step[at].get(byte) == to:
                    step[at][byte] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    return step


@dataclass(frozen=True)
class Parser:
    """All automata in one table. A cell holds twice the next state's row, plus 1 where a phrase ends."""

    languages: list[str]
    bits: np.ndarray  # cost of one phrase, by language
    classes: np.ndarray  # byte -> column; the last column is padding and changes nothing
    table: np.ndarray
    starts: np.ndarray  # row of each language's start state


@lru_cache(maxsize=2)
def build_parser(samples: LanguageSamples) -> Parser:
    seen = sorted(set(b"".join(text for _, text in samples.texts)))
    width = len(seen) + 2  # one column for bytes that no sample has, one for padding
    classes = np.full(257, len(seen), np.int32)
    classes[seen] = np.arange(len(seen))
    classes[:256] = classes[np.frombuffer(FOLDED, np.uint8)]
    classes[256] = width - 1
    tables, starts, base = [], [], 0
    for _, text in samples.texts:
        step = suffix_automaton(text)
        restart = np.full(width, (base * width) << 1 | 1, np.int32)
        for byte, to in step[0].items():
            restart[classes[byte]] = ((base + to) * width) << 1 | 1
        table = np.tile(restart, (len(step), 1))
        for state, moves in enumerate(step):
            for byte, to in moves.items():
                table[state, classes[byte]] = ((base + to) * width) << 1
        table[:, -1] = ((base + np.arange(len(step))) * width) << 1
        tables.append(table.ravel())
        starts.append(base * width)
        base += len(step)
    bits = np.array([np.log2(max(2, len(text))) for _, text in samples.texts])
    return Parser([lang for lang, _ in samples.texts], bits, classes, np.concatenate(tables), np.array(starts, np.int32))


def phrase_counts(parser: Parser, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Phrases that each language (row) needs for each text (column)."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // SEGMENT)
    text_of = np.repeat(np.arange(len(sizes)), pieces)
    first = np.cumsum(pieces) - pieces
    start = offsets[:-1][text_of] + (np.arange(len(text_of)) - first[text_of]) * SEGMENT
    left = np.minimum(SEGMENT, offsets[1:][text_of] - start)
    steps = np.arange(SEGMENT)[:, None]
    symbols = np.where(steps < left, data[np.minimum(start + steps, len(data) - 1)].astype(np.int16), 256) if len(start) else np.zeros((0, 0), np.int64)
    columns = parser.classes[symbols]
    state = np.repeat(parser.starts[:, None], len(start), axis=1)
    phrases = np.ones(state.shape, np.int32)
    for column in columns:
        cell = parser.table.take(state + column)
        phrases += cell & 1
        state = cell >> 1
    counts = np.zeros((len(parser.starts), len(sizes)))
    for row, own in zip(counts, phrases, strict=True):
        row += np.bincount(text_of, own, len(sizes))
    return counts


def predict_language(docs: DataFrame, samples: LanguageSamples, id_col: str = "doc_id", text_col: str = "text", with_rows: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``lang_pred``, ``score``, ``bits_per_byte``.

    ``with_rows`` adds the struct ``row`` with all columns of ``docs``, so that what is decided by language
    needs no join.

    ``score`` is the margin in phrases over the second-best language, from 0 to 1 (1 with a single
    language). Texts that are null or have no letter, and all texts when no language was learned, give
    ``und``, score 0 and null bits; equal phrase counts go to the first language by name. Repeated rows
    are kept. Without ``with_rows``, other columns of ``docs`` are neither read nor returned.
    """
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.when(letters, F.lower(text_col)).alias("text"), *[F.struct("*").alias("row")] * with_rows)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = build_parser(samples) if samples.texts else None
        for batch in batches:
            known = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            lang, score, bits = np.full(len(known), UNDETERMINED, object), np.zeros(len(known)), np.full(len(known), np.nan)
            if parser:
                data, offsets = utf8_bytes(batch.column(1))
                for a, b in slices(offsets, 1 << 20):
                    costs = phrase_counts(parser, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) * parser.bits[:, None]
                    order = np.sort(costs, axis=0)
                    with np.errstate(invalid="ignore", divide="ignore"):
                        score[a:b] = 1 - order[0] / order[1] if len(order) > 1 else 1.0
                        bits[a:b] = order[0] / np.diff(offsets[a : b + 1])
                    lang[a:b] = np.array(parser.languages, object)[costs.argmin(axis=0)]
                lang[~known], score[~known], bits[~known] = UNDETERMINED, 0.0, np.nan
            yield pa.record_batch([batch.column(0), pa.array(lang, pa.string()), pa.array(score), pa.array(bits, from_pandas=True), *batch.columns[2:]], names=names)

    found = StructType([rows.schema["id"]]).add("lang_pred", "string").add("score", "double").add("bits_per_byte", "double")
    schema = StructType(found.fields + rows.schema.fields[2:])
    names = schema.names
    return rows.mapInArrow(parse, schema).withColumnRenamed("id", id_col)
