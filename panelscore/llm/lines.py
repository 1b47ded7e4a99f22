"""Line deduplication by aligning overlapping documents.

Documents that share a long line or a run of short ones are paired: each document
with the first holder of every such passage, however common it is. The lines of a
pair are aligned by patience diff, and blocks that both have are deleted from the
later document. The first holder of a line is never the later one for it, so one
copy of every line stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import checkpoint_dir

#: Base of the hash of a run of lines; odd, so that it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C13


def longest_rising(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by the first place, whose second places rise."""
    tops, ends, back = [], [], [-1] * len(places)
    for i, (_, second) in enumerate(places):
        pile = bisect_left(tops, second)
        back[i] = ends[pile - 1] if pile else -1
        tops[pile : pile + 1], ends[pile : pile + 1] = [second], [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(places[i])
        i = back[i]
    return out[::-1]


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of the lines that patience diff aligns, in order."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {line: i for i, line in enumerate(b[b0:b1], b0) if in_b[line] == 1}
        anchors = longest_rising([(i, place[line]) for i, line in enumerate(a[a0:a1], a0) if in_a[line] == 1 and line in place])
        if anchors:
            edges = [*anchors, (a1, b1)]
            todo += [(x, next_x, y, next_y) for (x, y), (next_x, next_y) in zip(edges, edges[1:])]
            todo.append((a0, anchors[0][0], b0, anchors[0][1]))
    return sorted(found)


def common_blocks(earlier: list[int], later: list[int], sizes: list[int], least_chars: int) -> list[int]:
    """Lines of ``later`` in aligned blocks that hold ``least_chars`` characters or more."""
    out, block, last = [], [], None
    for place in [*patience_matches(earlier, later), None]:
        if block and (place is None or place != (last[0] + 1, last[1] + 1)):
            out += block if sum(sizes[i] for i in block) >= least_chars else []
            block = []
        if place:
            block.append(place[1])
        last = place
    return out


def passages(lines: np.ndarray, sizes: np.ndarray, offsets: np.ndarray, least_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shortest passages of ``least_chars`` characters, and how many each document has.

    ``lines`` and ``sizes`` hold the documents' lines one after the other, document i from ``offsets[i]``.
    A passage is a long line or a run of adjacent short ones; one begins at every line that is not empty,
    unless a long line or the end comes too soon. So every block of ``least_chars`` characters has one.
    """
    chars = np.append(0, np.cumsum(sizes, dtype=np.int64))
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    stop = np.searchsorted(chars, chars[:-1] + least_chars)
    first = np.flatnonzero((sizes > 0) & (stop <= offsets[1:][document]))
    first = first[(stop[first] == first + 1) | (sizes[stop[first] - 1] < least_chars)]
    power = lambda base: np.cumprod(np.append(np.uint64(1), np.full(len(lines), base, np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(lines.view(np.uint64) * power(BASE)[:-1]))
    hashes = (sums[stop[first]] - sums[first]) * power(pow(BASE, -1, 1 << 64))[first]
    return hashes.view(np.int64), np.bincount(document[first], minlength=len(offsets) - 1)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 40) -> DataFrame:
    """Lines that repeat a block of an earlier document (one with a smaller id).

    Returns ``id_col`` and ``removed`` (line numbers from 0) for documents that have such lines. Every
    document is compared with the first holder of each of its ``passages``, so the pairs are never more
    than the lines. Null and empty texts, rows with a null id and blocks
    shorter than ``least_chars`` lose nothing. Rows that repeat an id must repeat its text.
    """
    checkpoint_dir(docs.sparkSession)
    split = F.split(text_col, "\n")
    lines = docs.where(F.col(id_col).isNotNull() & (F.length(text_col) > 0)).select(F.col(id_col).alias("id"), F.transform(split, lambda line: F.xxhash64(line)).alias("lines"), F.transform(split, F.length).alias("sizes")).checkpoint()
    kind = lines.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.append(0, np.cumsum(batch.column(1).value_lengths().to_numpy(), dtype=np.int64))
            hashes, counts = passages(batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy(), ends, least_chars)
            found = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(hashes))
            yield pa.record_batch([batch.column(0), found], names=["id", "passages"])

    held = lines.mapInArrow(find, f"id {kind}, passages array<long>").select("id", F.explode(F.array_distinct("passages")).alias("passage"))
    shared = held.groupBy("passage").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    pairs = held.join(shared, "passage").where(F.col("first") < F.col("id")).select("id", "first").distinct()
    earlier = lines.select(F.col("id").alias("first"), F.col("lines").alias("earlier"))
    both = pairs.join(earlier, "first").join(lines, "id").select("id", "earlier", "lines", "sizes")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column for column in batch.columns[1:]), strict=True)
            found = [common_blocks(a.as_py(), b.as_py(), sizes.as_py(), least_chars) for a, b, sizes in rows]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["id", "removed"])

    found = both.mapInArrow(align, f"id {kind}, removed array<int>").where(F.size("removed") > 0)
    return found.groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("removed")))).alias("removed")).withColumnRenamed("id", id_col)


def without_lines(docs: DataFrame, removed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines of ``removed`` taken out of ``text_col``; all other columns stay as they are."""
    lost = removed.select(F.col(id_col).alias("_removed_id"), F.col("removed").alias("_removed_lines"))
    left = F.array_join(F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("_removed_lines", i)), "\n")
    joined = docs.join(lost, docs[id_col] == lost["_removed_id"], "left")
    return joined.withColumn(text_col, F.when(F.col("_removed_lines").isNull(), F.col(text_col)).otherwise(left)).drop("_removed_id", "_removed_lines")
