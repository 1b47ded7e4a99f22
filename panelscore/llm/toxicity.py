"""Toxicity by cumulative-link ordinal regression on the words of a text.

Severity grades 0, 1, 2, ... share one weight per word; ordered thresholds split
the sum of a text's weights into grades: P(grade <= k) = sigmoid(threshold_k - sum).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_keys(text: Column) -> Column:
    """Hashes of the distinct lower-cased words of a text."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


@dataclass(frozen=True)
class SeverityModel:
    keys: np.ndarray  # sorted word hashes
    weights: np.ndarray
    thresholds: np.ndarray  # ascending

    def sums(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum of the known words' weights for each text."""
        if not len(self.keys):
            return np.zeros(len(offsets) - 1)
        found = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        total = np.append(0.0, np.cumsum(np.where(self.keys[found] == words, self.weights[found], 0.0)))
        return total[offsets[1:]] - total[offsets[:-1]]

    def exceeding(self, sums: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text (row) and threshold (column)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - sums[:, None], -50, 50)))


def fit_severity(graded: DataFrame, text_col: str = "text", grade_col: str = "grade", sample_rows: int = 20_000, least_texts: int = 5, steps: int = 200, rate: float = 0.1, shrink: float = 0.003) -> SeverityModel:
    """Fit on at most ``sample_rows`` rows that have a grade (0, 1, ...), in the order of a hash of their text.

    Texts of the same words and grade count once, so that many copies cannot fill the sample.
    Words in fewer than ``least_texts`` texts of the sample are left out. Every step
    pulls each weight to 0 by ``shrink``, so that words without a say have none. With fewer than two grades no text is toxic.
    """
    rows = graded.where(F.col(grade_col).isNotNull()).select(F.col(grade_col).cast("int").alias("grade"), word_keys(F.col(text_col)).alias("words"))
    place = F.xxhash64("words")
    last = rows.select(place.alias("place"), "grade").distinct().orderBy("place", "grade").limit(sample_rows).agg(F.max("place")).first()[0]
    sample = rows.where(place <= F.lit(last)).distinct().orderBy(place, "grade").limit(sample_rows).toArrow().combine_chunks()
    grade = sample["grade"].to_numpy()
    if len(np.unique(grade)) < 2:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.full(1, 50.0))
    lists = sample["words"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    words, text = lists.flatten().to_numpy(), np.repeat(np.arange(len(grade)), lists.value_lengths().to_numpy())
    keys, place, count = np.unique(words, return_inverse=True, return_counts=True)
    often = count >= least_texts
    text, place = text[often[place]], (np.cumsum(often) - 1)[place[often[place]]]
    keys, levels = keys[often], int(grade.max())

    # P(grade = k) is a difference of two sigmoids; a padded threshold stands for plus and minus infinity.
    weights, gaps = np.zeros(len(keys)), np.zeros(levels)
    share = np.clip([(grade <= k).mean() for k in range(levels)], 1e-4, 1 - 1e-4)
    first = np.log(share / (1 - share))
    gaps[0], gaps[1:] = first[0], np.log(np.maximum(np.diff(first), 1e-2))
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, gaps)]
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.append(gaps[0], np.exp(gaps[1:])))
        score = np.bincount(text, weights[place], len(grade))
        below = 1 / (1 + np.exp(-np.clip(np.r_[-50.0, thresholds, 50.0][None, :] - score[:, None], -50, 50)))
        upper, lower = below[np.arange(len(grade)), grade + 1], below[np.arange(len(grade)), grade]
        chance = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_weight = np.bincount(place, (up - down)[text], len(keys)) / len(grade)
        by_threshold = np.array([(down[grade == k + 1].sum() - up[grade == k].sum()) / len(grade) for k in range(levels)])
        by_gap = np.cumsum(by_threshold[::-1])[::-1] * np.append(1.0, np.exp(gaps[1:]))
        for value, slope, (mean, square) in zip((weights, gaps), (by_weight, by_gap), state, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 0.01)
        weights[:] = np.sign(weights) * np.maximum(np.abs(weights) - shrink, 0)
    used = weights != 0
    return SeverityModel(keys[used], weights[used], np.cumsum(np.append(gaps[0], np.exp(gaps[1:]))))


def predict_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text", least_toxicity: float = 0.15) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``severity`` (the expected grade), ``toxicity`` (the
    chance of a grade above 0) and ``toxic`` (a chance of ``least_toxicity`` or more).

    A null or empty text has no words and gets the grade that the thresholds give to none. Repeated
    rows and null ids are kept. Other columns of ``docs`` are neither read nor returned.
    """
    rows = docs.select(F.col(id_col).alias("id"), word_keys(F.col(text_col)).alias("words"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(1)
            ends = np.append(0, np.cumsum(words.value_lengths().to_numpy()))
            above = model.exceeding(model.sums(words.flatten().to_numpy(), ends))
            yield pa.record_batch([batch.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= least_toxicity)], names=["id", "severity", "toxicity", "toxic"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, severity double, toxicity double, toxic boolean").withColumnRenamed("id", id_col)
