"""Removal of word passages that occur more than once, by seed and extend.

Every window of ``length`` words picks a seed in it: the run of ``gram`` words with the least hash. Equal
windows pick equal seeds, so documents only need to be joined on their seeds. Windows next to each other
with one seed form the seed's surroundings. A match is extended both ways in two steps: surroundings that
are equal as a whole match in all their windows; where a seed has different surroundings, as at the two
ends of a shared passage, one of each kind is compared window by window. All occurrences are extended
together, so no step lists pairs of documents. Matches that touch are joined to maximal passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import checkpoint_dir
from .texts import join_some, of_few, ragged_index, slices

SPACES = r"[\x20\x09-\x0D]+"
#: Words whose windows are hashed at once.
SLICE = 1 << 16

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))


def word_hashes(text: Column) -> Column:
    return F.transform(F.array_remove(F.split(text, SPACES), ""), lambda word: F.xxhash64(word))


def sequence_hashes(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Hashes of ``words[start : start + size]`` that do not depend on where the sequence stands."""
    power = np.cumprod(np.r_[np.uint64(1), np.full(len(words), FACTOR)])
    back = np.cumprod(np.r_[np.uint64(1), np.full(len(words), INVERSE)])
    total = np.r_[np.uint64(0), np.cumsum(words * power[:-1])]
    return (total[starts + sizes] - total[starts]) * back[starts]


def seeds(words: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> Iterator[dict[str, np.ndarray]]:
    """The seeds of all texts: text number, first window and number of windows with the seed, and hashes of
    the seed and of its surroundings. A seed may be cut in two anywhere; its windows stay the same."""
    for low in range(0, len(words) - length + 1, SLICE):
        part = words[low : low + SLICE + length - 1]
        grams = np.zeros(len(part) - gram + 1, np.uint64)
        for i in range(gram):
            grams = grams * FACTOR + part[i : i + len(grams)]
        grams ^= grams >> np.uint64(29)
        grams *= FACTOR
        # The least hash of each window, the first of equal ones.
        least, size, window = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64), 1, length - gram + 1
        while 2 * size <= window:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        least = np.minimum(least[: len(least) - (window - size)], least[window - size :])
        starts = np.arange(low, low + len(least))
        at = np.flatnonzero(starts + length <= offsets[np.searchsorted(offsets, starts, "right")])
        if not len(at):
            continue
        seed = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(seed) != 0)])
        first, count = at[new], np.diff(np.append(new, len(at)))
        text = np.searchsorted(offsets, low + first, "right") - 1
        around = sequence_hashes(part, first, count + length - 1)
        yield {"text": text, "start": low + first - offsets[text], "count": count, "seed": grams[seed[new]].view(np.int64), "around": around.view(np.int64)}


def flat(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The values of a list column one after another, with the offsets where each list begins and ends."""
    return lists.flatten(), np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))


def repeated_passages(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """``id``, ``from``, ``to`` of the word spans of ``texts`` (``id``, ``text``) that stand elsewhere too; they may overlap."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = flat(batch.column(1))
            for found in seeds(words.to_numpy().view(np.uint64), offsets, length, gram):
                yield pa.record_batch({"id": batch.column(0).take(pa.array(found.pop("text")))} | {name: pa.array(values) for name, values in found.items()})

    words = texts.select("id", word_hashes(F.col("text")).alias("words"))
    places = words.mapInArrow(find, "id long, start long, count long, seed long, around long")
    # Rows that repeat an id bring the same places again, so places are compared, not counted.
    first = F.min(F.struct("id", "start"))
    repeated = (first["id"] != F.max("id")) | (first["start"] != F.max("start"))
    kinds = places.groupBy("seed", "around").agg(first.alias("first"), repeated.alias("repeated"), F.min("count").alias("count")).checkpoint()
    equal = places.join(of_few(kinds.where("repeated").select("seed", "around")), ["seed", "around"])
    equal = equal.select("id", F.col("start").alias("from"), (F.col("start") + F.col("count") + length - 1).alias("to"))

    varied = kinds.groupBy("seed").count().where(F.col("count") > 1).select("seed").checkpoint()
    compared = kinds.join(of_few(varied), "seed").select("first.*", "count", "seed", "repeated")
    # One row per text, so that a long text is not copied for each of its seeds.
    compared = compared.groupBy("id").agg(F.collect_list(F.struct("start", "count", "seed", "repeated")).alias("places")).checkpoint()

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = flat(batch.column(1))
            words, (chosen, ends) = words.to_numpy().view(np.uint64), flat(batch.column(2))
            owner = np.repeat(np.arange(len(batch)), np.diff(ends))
            start, count, seed, repeated = (field.to_numpy(zero_copy_only=False) for field in chosen.flatten())
            cuts = np.append(0, np.cumsum(count + length - 1))
            for a, b in slices(cuts, SLICE):
                part = words[ragged_index((offsets[owner] + start)[a:b], np.diff(cuts[a : b + 1]))]
                windows = sequence_hashes(part, ragged_index(cuts[a:b] - cuts[a], count[a:b]), length)
                each = np.repeat(np.arange(a, b), count[a:b])
                yield pa.record_batch({"id": batch.column(0).take(pa.array(owner[each])), "start": pa.array(ragged_index(start[a:b], count[a:b])), "seed": pa.array(seed[each]), "window": pa.array(windows.view(np.int64)), "repeated": pa.array(repeated[each])})

    chosen = join_some(texts, compared, "inner").select("id", word_hashes(F.col("text")).alias("words"), "places")
    windows = chosen.mapInArrow(extend, "id long, start long, seed long, window long, repeated boolean").checkpoint()
    shared = windows.groupBy("seed", "window").agg(repeated.alias("shared")).where("shared").select("seed", "window").checkpoint()
    # Where the surroundings as a whole stand elsewhere, their windows are found already.
    edges = windows.where("not repeated").join(of_few(shared), ["seed", "window"]).select("id", F.col("start").alias("from"), (F.col("start") + length).alias("to"))
    return equal.unionByName(edges)


def remove_passages(docs: DataFrame, length: int = 35, gram: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a window of ``length`` words which also stands elsewhere, in another
    document or in the same one; no copy stays. Windows are judged on the input and never cross documents.
    Words are divided by ASCII white space and compared as they are.

    Returns one row per row of ``docs``: ``id_col`` (an integer), ``n_words``, ``spans`` (removed runs of
    words as [start, end)) and ``kept`` (the other words, joined by single spaces). Null texts have no words.
    Rows with a null id lose nothing and take nothing from others. Rows that repeat an id must repeat its
    text, and count as one document. Texts may be of any length. Other columns of ``docs`` are neither read
    nor returned.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = repeated_passages(texts.where(F.col("id").isNotNull()), length, gram)
    spans = spans.groupBy("id").agg(F.sort_array(F.collect_list(F.array("from", "to"))).alias("found")).checkpoint()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few texts at a time, as their words are single objects here.
        for batch in (batch.slice(at, 200) for batch in batches for at in range(0, len(batch), 200)):
            size, merged, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                words, own = text.as_py().encode().split(), []  # bytes are split at ASCII white space only
                for start, end in found.as_py() or []:
                    if own and start <= own[-1][1]:
                        own[-1][1] = max(own[-1][1], end)
                    else:
                        own.append([start, end])
                size.append(len(words))
                merged.append(own)
                edges = [0, *(edge for span in own for edge in span), len(words)]
                kept.append(b" ".join(word for a, b in zip(edges[::2], edges[1::2], strict=True) for word in words[a:b]).decode())
            yield pa.record_batch([batch.column(0), pa.array(size, pa.int64()), pa.array(merged, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.string())], names=["id", "n_words", "spans", "kept"])

    return join_some(texts, spans, "left").mapInArrow(remove, "id long, n_words long, spans array<array<long>>, kept string").withColumnRenamed("id", id_col)
