"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints within ``max_bits`` differing bits agree on at least one of
``max_bits + 1`` blocks, so each is indexed once per block, rotated so that the
block leads. Within a block the fingerprints are sorted by Gray rank, which puts
patterns that differ in few bits next to each other. Runs of them form the
leaves of a tree whose nodes keep the bits that all members share; two nodes
whose shared bits already differ too often are pruned with all they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import checkpoint_dir
from .components import connected_components

FANOUT = 8
#: Rows and node pairs that one step of the search handles at once.
ROWS, PAIRS = 100_000, 200_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; repeated shingles count each time."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size)), strict=False))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    while part := b"".join(xxhash.xxh64_digest(shingle, 42) for shingle in islice(shingles, 1 << 16)):
        ones += np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``print`` (the fingerprint as a signed long) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], names=["id", "print"])

    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def gray_rank(pattern: Column) -> Column:
    """Place of a 64-bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        pattern = pattern.bitwiseXOR(F.shiftrightunsigned(pattern, shift))
    return pattern


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of ``a[i]`` and ``b[i]`` one label, the smallest index in the group."""
    while len(a):
        left, right = labels[a], labels[b]
        apart = left != right
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, nearer := labels[labels]):
            labels[:] = nearer


class GrayTree:
    """A tree over fingerprints in Gray order; no node spans two blocks."""

    def __init__(self, prints: np.ndarray, blocks: np.ndarray):
        self.ones, self.any, self.first = [prints], [prints], []
        while len(blocks) and (blocks[1:] == blocks[:-1]).any():
            new = np.r_[True, blocks[1:] != blocks[:-1]]
            place = np.arange(len(blocks)) - np.maximum.accumulate(np.where(new, np.arange(len(blocks)), 0))
            first = np.flatnonzero(place % FANOUT == 0)
            self.ones.append(np.bitwise_and.reduceat(self.ones[-1], first))
            self.any.append(np.bitwise_or.reduceat(self.any[-1], first))
            self.first.append(np.r_[first, len(blocks)])
            blocks = blocks[first]

    def groups(self, max_bits: int) -> np.ndarray:
        """For each fingerprint the smallest index that it reaches by links within its block."""
        labels = np.arange(len(self.ones[0]))
        top = len(self.first)
        roots = np.arange(len(self.ones[top]))
        todo = [(top, roots, roots)]
        low, high = self.spans(labels)
        while todo:
            level, a, b = todo.pop()
            if len(a) > PAIRS // FANOUT**2 and level:
                half = len(a) // 2
                todo += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            joined = (low[level][a] == high[level][a]) & (low[level][b] == high[level][b]) & (low[level][a] == low[level][b])
            differ = np.bitwise_count((self.ones[level][a] & ~self.any[level][b]) | (self.ones[level][b] & ~self.any[level][a]))
            keep = (differ <= max_bits) & ~(joined & ((a != b) | (level > 0)))
            a, b = a[keep], b[keep]
            if level:
                todo.append((level - 1, *self.below(level, a, b)))
            elif len(a):
                merge_labels(labels, a, b)
                low, high = self.spans(labels)
        return labels

    def below(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of children of the given pairs of nodes, each pair once."""
        first = self.first[level - 1]
        x, y = (grid.ravel() for grid in np.meshgrid(np.arange(FANOUT), np.arange(FANOUT)))
        left, right = first[a][:, None] + x, first[b][:, None] + y
        real = (left < first[a + 1][:, None]) & (right < first[b + 1][:, None]) & (left < right if level == 1 else left <= right)
        return left[real], right[real]

    def spans(self, labels: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Smallest and largest label below each node, by level."""
        low, high = [labels], [labels]
        for first in self.first:
            low.append(np.minimum.reduceat(low[-1], first[:-1]))
            high.append(np.maximum.reduceat(high[-1], first[:-1]))
        return low, high


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits.

    A group of near fingerprints is linked as a star, so there are fewer links than fingerprints in each block.
    """
    blocks = max_bits + 1
    width = 64 // blocks
    turned = [F.shiftleft("print", i * width).bitwiseOR(F.shiftrightunsigned("print", 64 - i * width)) if i else F.col("print") for i in range(blocks)]
    rows = prints.select(F.posexplode(F.array(*turned)).alias("turn", "pattern"))
    rows = rows.select(F.concat_ws(":", "turn", F.shiftrightunsigned("pattern", 64 - width)).alias("block"), "turn", "pattern")
    rows = rows.repartition("block").sortWithinPartitions("block", gray_rank(F.col("pattern")))

    def link(table: pa.Table) -> pa.RecordBatch:
        patterns = table["pattern"].to_numpy().view(np.uint64)
        names = table["block"].combine_chunks().dictionary_encode()
        names = names.combine_chunks() if isinstance(names, pa.ChunkedArray) else names
        labels = GrayTree(patterns, names.indices.to_numpy()).groups(max_bits)
        own = np.flatnonzero(labels != np.arange(len(labels)))
        back = (table["turn"].to_numpy()[own] * width).astype(np.uint64)
        restore = lambda x: ((x >> back) | (x << (np.uint64(64) - back) % np.uint64(64))).view(np.int64)
        return pa.record_batch([pa.array(restore(patterns[own])), pa.array(restore(patterns[labels[own]]))], names=["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, rows_held = [], None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if rows_held >= ROWS:
                block = batch.column(0).to_pylist()
                cut = next((i for i, name in enumerate(block) if name != last), None)
                if cut is not None:
                    yield link(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                    held, rows_held, batch = [], 0, batch.slice(cut)
            held.append(batch)
            rows_held += batch.num_rows
            last = batch.column(0)[-1].as_py()
        if held:
            yield link(pa.Table.from_batches(held))

    return rows.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others, by ``max_bits`` bits or fewer.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id in the group. Words are split at ASCII white space after
    lower-casing A-Z; a text with fewer words than a shingle is one shingle. Null, empty and blank texts
    have fingerprint 0 and form a group like any other. Null ids are kept and never name a group unless
    it has no other id. Other columns of ``docs`` are neither read nor returned.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("id").alias("least"))
    linked = connected_components(fingerprint_links(distinct.select("print"), max_bits)).withColumnRenamed("node", "print")
    members = distinct.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    names = members.groupBy("component").agg(F.min("least").alias("component_id"))
    named = members.join(names, "component").select("print", "component_id")
    return prints.join(named, "print").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
