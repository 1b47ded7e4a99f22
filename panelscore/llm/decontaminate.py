"""Benchmark decontamination by spaced seeds.

A seed is a fixed mask over consecutive words that ignores some of them. Seeds
of test items and of documents that hash alike are joined; around every hit the
aligned words of both sides are compared, so that an overlap with a few
substituted words still counts. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word offsets that each mask reads. Together they hit every 12 aligned words with up to 2 substitutions.
MASKS = ((0, 1, 5, 6, 7), (0, 1, 3, 4, 7))
SPAN = 8
#: With these, every 8 aligned words with up to 2 substitutions are hit. Only items of fewer than 12 words need them.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4))
LEAST_LONG = 12
#: Seeds of test items that one pass over the documents broadcasts at most (about 150 MB).
SEEDS_PER_PASS = 2_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words (runs of letters and digits) of a text."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def with_seeds(rows: DataFrame, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """One row for each mask and place of ``rows.words``, with the place ``at`` and the hash ``seed``."""
    span = 1 + min(mask[-1] for mask in masks)
    places = rows.where(F.size("words") >= span).select("*", F.explode(F.sequence(F.lit(0), F.size("words") - span)).alias("at"))
    hashed = lambda mask: F.xxhash64(F.lit(sum(1 << offset for offset in mask)), *[F.get("words", F.col("at") + offset) for offset in mask])
    seeds = [hashed(mask) if mask[-1] < span else F.when(F.col("at") + mask[-1] < F.size("words"), hashed(mask)) for mask in masks]
    return places.select("*", F.explode(F.array(*seeds)).alias("seed"))


def masks_by_size(sizes: set[int]) -> dict[int, tuple[tuple[int, ...], ...]]:
    """The masks of items with so many words; those of fewer than ``SPAN`` are read whole."""
    return {size: MASKS + SHORT_MASKS if size >= SPAN else (tuple(range(size)),) for size in sorted(sizes)}


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", overlap: int = 13, substituted: int = 2) -> DataFrame:
    """Documents that share a passage with a test item.

    A passage is ``overlap`` consecutive words (the whole item where it is shorter) of which up to
    ``substituted`` differ; items of fewer than 8 words must be there word for word. Returns one row per
    pair: ``id_col``, ``item_col``, ``same_words`` (the most words that agree within one passage). Null and
    empty texts match nothing; repeated rows give one pair; a null id counts as an id. Other columns are not read.

    The items' seeds are broadcast in parts of ``SEEDS_PER_PASS``; larger benchmarks take more passes.
    """
    texts = docs.select(F.col(id_col).alias("id"), word_hashes(F.col(text_col)).alias("words"))
    own = items.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("words")).distinct()
    size = F.size("words")
    short = masks_by_size({row[0] for row in own.where((size > 0) & (size < LEAST_LONG)).select(size).distinct().collect()})
    parts = [with_seeds(own.where(size >= LEAST_LONG), MASKS), *[with_seeds(own.where(size == words), masks) for words, masks in short.items()]]
    seeds = reduce(DataFrame.unionByName, parts).where(F.col("seed").isNotNull()).select("seed", "item", F.col("words").alias("item_words"), F.col("at").alias("item_at"))
    masks = tuple(dict.fromkeys(mask for group in (MASKS, *short.values()) for mask in group))
    passes = 1 + seeds.count() // SEEDS_PER_PASS

    # Only as much of both sides as a passage around the hit can reach.
    reach = overlap - SPAN
    before = F.least(F.lit(reach), F.col("at"), F.col("item_at"))
    length = before + SPAN + reach
    around = lambda words, at: F.slice(words, F.col(at) - before + 1, length)
    same = F.zip_with(around("words", "at"), around("item_words", "item_at"), lambda a, b: F.when(a == b, 1).otherwise(0))
    needed = F.least(F.lit(overlap), F.size("item_words"))
    windows = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("same") - F.col("needed") + 1)), lambda start: F.aggregate(F.slice("same", start, F.col("needed")), F.lit(0), lambda total, x: total + x))

    # The filter stands after the aggregate: within the join it would make Spark copy every document's words for every seed.
    found = []
    for part in range(passes):
        mine = seeds.where(F.pmod(F.col("seed"), F.lit(passes)) == part)
        hits = with_seeds(texts, masks).join(F.broadcast(mine), "seed").select("id", "item", same.alias("same"), needed.alias("needed"))
        found.append(hits.select("id", "item", "needed", F.array_max(windows).alias("same_words")))
    pairs = reduce(DataFrame.unionByName, found).groupBy("id", "item").agg(F.min(F.col("needed") - F.col("same_words")).alias("differ"), F.max("same_words").alias("same_words")).where(F.col("differ") <= substituted)
    return pairs.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "same_words")
