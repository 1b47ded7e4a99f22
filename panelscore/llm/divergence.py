"""How the sources of a language differ in their use of terms, from quadtrees over counts by source and term.

The terms of a language are dealt to blocks by a hash. A block is a matrix with a row per source and a column
per term, and most of its cells are 0. A quadtree tells which of its quadrants hold a count at all. Two sources
are compared by walking down their quadrants together. Where both are empty, each source has one share for all
terms, so the quadrant is priced by one product; only what is left is compared cell by cell. The sums of all
blocks add up to the difference of two sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import checkpoint_dir
from .texts import ascii_lower, of_few

#: Terms of a block, and sources in a quadrant at the top (a power of 2): memory per task stays below 200 MB
#: for up to 10,000 sources.
BLOCK_TERMS, TILE = 1024, 32
PARTS = 1_000_000_000


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in its group, in parts per billion: exact, and 1 at least."""
    wide = lambda number: F.coalesce(number, F.lit(0)).cast("decimal(18,0)")
    return 1 + F.call_function("div", PARTS * (wide(count) + 5), F.greatest(wide(total) + 5 * wide(terms), F.lit(1)))


def differences(counted: np.ndarray, shares: np.ndarray, empty: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For all rows a < b of ``shares``: a, b and the sum of their absolute differences.

    ``counted`` tells which cells hold a count; the others of a row hold ``empty[row]``.
    """
    rows, columns = shares.shape
    levels = [np.pad(counted, [(0, -rows % TILE), (0, -columns % TILE)])]
    while 1 << len(levels) <= TILE:
        tall, wide = levels[-1].shape
        levels.append(levels[-1].reshape(tall // 2, 2, wide // 2, 2).any(axis=(1, 3)))
    empty = np.pad(empty, (0, -rows % TILE))
    for i, j in zip(*np.triu_indices(len(levels[-1])), strict=True):
        column = np.arange(levels[-1].shape[1])
        a, b = np.full(len(column), i), np.full(len(column), j)
        unpriced = np.zeros((1, 1), np.int64)  # terms that neither row has, for each two quadrants of rows
        for level in reversed(range(len(levels))):
            size, across = 1 << level, TILE >> level
            nothing = ~(levels[level][a, column] | levels[level][b, column])
            width = np.clip(columns - column * size, 0, size)[nothing]
            unpriced += np.bincount(((a - i * across) * across + b - j * across)[nothing], width, across**2).astype(np.int64).reshape(across, across)
            a, b, column = a[~nothing], b[~nothing], column[~nothing]
            if level:
                unpriced = unpriced.repeat(2, 0).repeat(2, 1)
                a, b, column = (np.add.outer(2 * x, half).ravel() for x, half in ((a, [0, 0, 0, 0, 1, 1, 1, 1]), (b, [0, 0, 1, 1] * 2), (column, [0, 1] * 4)))
                real = np.maximum(a, b) * (size // 2) < rows
                a, b, column = a[real], b[real], column[real]
        total = unpriced * np.abs(np.subtract.outer(empty[i * TILE : (i + 1) * TILE], empty[j * TILE : (j + 1) * TILE]))
        np.add.at(total, (a - i * TILE, b - j * TILE), np.abs(shares[a, column] - shares[b, column]))
        first, second = np.nonzero(np.add.outer(np.arange(i * TILE, (i + 1) * TILE), -np.arange(j * TILE, (j + 1) * TILE)) < 0)
        real = second + j * TILE < rows
        first, second = first[real], second[real]
        yield first + i * TILE, second + j * TILE, total[first, second]


def compare_sources(key: tuple, sources: pa.Table, cells: pa.Table) -> pa.Table:
    """The differences of all pairs of sources in one block of terms."""
    names = sources["source"].combine_chunks()
    row = pa.compute.index_in(cells["source"], names).to_numpy()
    column = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy() if len(cells) else row
    # Terms of the same sources stand side by side, which makes for large empty quadrants.
    holders = np.bincount(column, np.random.default_rng(0).random(len(names))[row])
    column = np.argsort(np.argsort(holders, kind="stable"))[column]
    empty = sources["empty"].to_numpy()
    shares = np.repeat(empty[:, None], len(holders), axis=1)
    counted = np.zeros(shares.shape, bool)
    shares[row, column], counted[row, column] = cells["share"].to_numpy(), True
    parts = [pa.table({"lang": pa.repeat(key[0], len(a)), "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": total}) for a, b, total in differences(counted, shares, empty)]
    return pa.concat_tables(parts)


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """How far each source of a language is from the others, and the terms that it uses most beyond the language.

    Terms are runs of letters (A-Z as a-z) and characters beyond ASCII. A language keeps the terms that
    ``least_docs`` of its documents hold. A term's share in a group is 5 more than its count over the sum
    of these, in parts per billion, rounded down, plus 1.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, by value, then item).
    Part ``pair``: the item is another source of the language, the value the sum of the absolute differences
    of all shares. Part ``term``: the item is a term of the source with a greater share than in the language,
    the value the difference; the ``top`` first ones are returned.

    Null texts, languages and sources count as empty; a group without terms is compared like any other. A
    language without kept terms has differences of 0. Repeated rows count each. Other columns are neither
    read nor returned.
    """
    checkpoint_dir(docs.sparkSession)
    terms = F.array_remove(F.split(ascii_lower(F.col(text_col)), r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"), "")
    group = ["lang", "source"]
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("")).alias("lang"), F.coalesce(F.col(source_col), F.lit("")).alias("source"), terms.alias("terms"))
    # Each text gives all its terms to be counted, and its different terms for the documents of a term.
    both = texts.select(*group, F.inline(F.array(F.struct("terms", F.lit(1).alias("n"), F.lit(0).alias("docs")), F.struct(F.array_distinct("terms").alias("terms"), F.lit(0).alias("n"), F.lit(1).alias("docs")))))
    counts = both.select(*group, F.explode_outer("terms").alias("term"), "n", "docs").groupBy(*group, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).checkpoint()

    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs")
    cells = counts.join(kept, ["lang", "term"]).select(*group, "term", "n", "in_lang").checkpoint()
    sums = cells.groupBy(*group).agg(F.sum("n").alias("total"))
    langs = cells.select("lang", "term", "in_lang").distinct().groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    groups = counts.select(*group).distinct().join(sums, group, "left").join(langs, "lang", "left").withColumn("blocks", F.coalesce(F.floor(F.col("terms") / BLOCK_TERMS), F.lit(0)) + 1).checkpoint()

    cells = cells.join(of_few(groups), group).withColumns({"share": share(F.col("n"), F.col("total"), F.col("terms")), "usual": share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))})
    dealt = cells.select(*group, "term", "share", F.pmod(F.xxhash64("term"), "blocks").alias("block")).toDF(*group, "term", "share", "block")
    sources = groups.select(*group, share(F.lit(0), F.col("total"), F.col("terms")).alias("empty"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    sums = sources.groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block")).applyInArrow(compare_sources, "lang string, a string, b string, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = sums.select("lang", "value", F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))))

    order = Window.partitionBy(*group).orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select(*group, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    marked = cells.where("share > usual").select(*group, F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    return ranked(pairs, "pair").unionByName(ranked(marked, "term").where(F.col("rank") <= top))
