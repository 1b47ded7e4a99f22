"""Removal of repeated byte strings with merged Burrows-Wheeler transforms.

Every string of ``LENGTH`` bytes belongs to the anchor that a minimum hash picks
within it, so equal strings have equal anchors. Strings next to each other that
share an anchor form a run. One shuffle by anchor drops runs whose anchor occurs
once, as they cannot repeat, and lets equal runs count as one. The text of the
others is dealt out by anchor. In each task, shards of runs get their own
Burrows-Wheeler transforms. These are merged by refining the order in which they
interleave, two bytes a round, which also splits the merged order into intervals
of equal prefixes: in the end an interval holds all places of one repeated string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import checkpoint_dir
from .texts import FEW_ROWS, ragged_index, slices, utf8_bytes

LENGTH = 100
GRAM = 32  # bytes of an anchor
STEP = 17  # bytes by which the compared surroundings of an anchor are shifted
#: Bytes of text whose copies are marked, and that are cut, merged and given their own transform at once.
MARKED, SLICE, MERGED, SHARD = 1 << 23, 1 << 19, 1 << 18, 1 << 16

RANDOM = np.random.default_rng(42).integers(1, 2**63, 256, dtype=np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))


def part_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Gives hashes of ``data[low:high]`` that do not depend on where the part lies."""
    power = np.cumprod(np.r_[np.uint64(1), np.full(len(data), FACTOR)])
    back = np.cumprod(np.r_[np.uint64(1), np.full(len(data), INVERSE)])
    total = np.r_[np.uint64(0), np.cumsum(RANDOM[data] * power[:-1])]
    return lambda low, high: (total[high] - total[low]) * back[low]


def runs(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of all texts: text number, first start, number of starts, place of the anchor from there, and hashes of the anchor and of all their bytes."""
    gram, size = RANDOM[data], 1
    while size < GRAM:  # hash of the gram that begins at each byte
        gram = gram[:-size] * (FACTOR ^ np.uint64(size << 8)) + gram[size:]
        size *= 2
    gram ^= gram >> np.uint64(29)
    gram *= FACTOR
    least, size, window = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64), 1, LENGTH - GRAM + 1
    while 2 * size <= window:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[: len(least) - (window - size)], least[window - size :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)

    starts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    at = ragged_index(offsets[:-1], starts)
    text = np.repeat(np.arange(len(starts)), starts)
    new = np.flatnonzero(np.r_[True, (anchor[at[1:]] != anchor[at[:-1]]) | (text[1:] != text[:-1])])
    count = np.diff(np.append(new, len(at)))
    first = at[new]
    content = part_hashes(data)(first, first + count + LENGTH - 1)
    return {"text": text[new], "start": first - offsets[text[new]], "count": count, "place": anchor[first] - first, "anchor": gram[anchor[first]].view(np.int64), "content": content.view(np.int64)}


def transform(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted rotations of the strings, each ended by a 0: the byte before each, and where each begins.

    The bytes of ``data`` are 1 to 256, and ``offsets`` count the ends. No two strings may be equal.
    """
    size = np.repeat(np.diff(offsets), np.diff(offsets))
    begin = np.repeat(offsets[:-1], np.diff(offsets))
    place = np.arange(len(data)) - begin
    rank, step = data.astype(np.int64), 1
    while True:
        key = rank * (len(data) + 257) + rank[begin + (place + step) % size]
        order = np.argsort(key, kind="stable")
        new = np.r_[False, key[order][1:] != key[order][:-1]]
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(new)
        if new[1:].all():
            return data[begin[order] + (place[order] - 1) % size[order]], order
        step *= 2


def preceding_pairs(shard: np.ndarray) -> np.ndarray:
    """The two bytes before each place of a shard as one number, read from its transform alone."""
    order = np.argsort(shard, kind="stable")
    previous = np.empty(len(shard), np.int64)
    previous[order] = np.arange(len(shard))  # where the place one byte earlier is sorted
    return shard[previous].astype(np.uint32) * 257 + shard


def merge(shards: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave sorted shards by their transforms alone, two bytes a round.

    Returns for each merged place the shard it comes from, and the number of its interval: places have
    one number if the ``length`` bytes (an even number) from there are equal.
    """
    source = np.repeat(np.arange(len(shards), dtype=np.min_scalar_type(len(shards))), [len(shard) for shard in shards])
    interval = np.zeros(len(source), np.int32)
    pairs = np.concatenate([preceding_pairs(shard) for shard in shards])
    # Ranked by their order, the pairs of valid UTF-8 fit 16 bits, which sort fastest.
    used = np.bincount(pairs) > 0
    pairs = (np.cumsum(used) - 1).astype(np.min_scalar_type(int(used.sum())))[pairs]
    before = np.empty_like(pairs)
    for _ in range(length // 2):
        # The n-th place of a shard in the merged order has the n-th pair of its transform.
        before[np.argsort(source, kind="stable")] = pairs
        order = np.argsort(before, kind="stable")
        pair, interval, source = before[order], interval[order], source[order]
        interval = np.cumsum(np.r_[False, (pair[1:] != pair[:-1]) | (interval[1:] != interval[:-1])], dtype=np.int32)
    return source, interval


def may_repeat(data: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """False for runs that share too little around their anchor with any other to hold a common string.

    A string has ``LENGTH - GRAM`` bytes besides its anchor. However they are divided, it covers one of a
    few fixed surroundings of the anchor, and equal strings cover the same.
    """
    hashes, at, found = part_hashes(data), offsets[:-1] + places, np.zeros(len(places), bool)
    for left in range(0, LENGTH - GRAM + 1, STEP):
        low, high = at - left, at + GRAM + max(LENGTH - GRAM - left - STEP + 1, 0)
        own = np.flatnonzero((low >= offsets[:-1]) & (high <= offsets[1:]))
        _, kind, count = np.unique(hashes(low[own], high[own]), return_inverse=True, return_counts=True)
        found[own] |= count[kind] > 1
    return found


def repeats(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans (id, start, end) that an earlier equal string covers, among different strings of the given places."""
    sizes = np.diff(offsets)
    ends = offsets + np.arange(len(offsets))
    ended = np.zeros(ends[-1], np.int16)
    ended[ragged_index(ends[:-1], sizes)] = data.astype(np.int16) + 1
    parts = slices(ends, SHARD)
    made = [transform(ended[ends[a] : ends[b]], ends[a : b + 1] - ends[a]) for a, b in parts]
    source, interval = merge([shard for shard, _ in made], LENGTH)
    place = np.empty(len(source), np.int64)
    place[np.argsort(source, kind="stable")] = np.concatenate([ends[a] + order for (a, _), (_, order) in zip(parts, made, strict=True)])
    string = np.searchsorted(ends, place, "right") - 1
    offset = place - ends[string]
    whole = offset <= sizes[string] - LENGTH
    string, offset, interval = string[whole], offset[whole], interval[whole]
    order = np.lexsort([starts[string] + offset, ids[string], interval])
    later = order[np.r_[False, interval[order][1:] == interval[order][:-1]]]
    later = later[np.lexsort([offset[later], string[later]])]
    string, offset = string[later], offset[later]
    new = np.flatnonzero(np.r_[True, (string[1:] != string[:-1]) | (offset[1:] != offset[:-1] + 1)]) if len(later) else later
    last = np.append(new[1:], len(later)) - 1 if len(later) else later
    return list(zip(ids[string[new]].tolist(), (starts[string[new]] + offset[new]).tolist(), (starts[string[new]] + offset[last] + LENGTH).tolist(), strict=True))


def mark_copies(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Mark runs that repeat an earlier one of the same rows: they are copies, whatever other tasks hold.

    So a run that all documents share leaves each call once only. Marked runs next to each other become one
    row, and lie under their document's id instead of an anchor, which spreads them over all tasks.
    """
    ids, start, count, anchor, content = (found[name] for name in ("id", "start", "count", "anchor", "content"))
    key = anchor.view(np.uint64) * FACTOR + content.view(np.uint64)
    order = np.lexsort([start, ids, key])
    new = np.r_[True, key[order][1:] != key[order][:-1]]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    copy = np.empty(len(order), bool)
    copy[order] = (ids[order] != ids[first]) | (start[order] != start[first])
    follows = copy[1:] & copy[:-1] & (ids[1:] == ids[:-1]) & (start[1:] == start[:-1] + count[:-1])
    rows = np.flatnonzero(np.r_[True, ~follows])
    ids, start, copy = ids[rows], start[rows], copy[rows]
    return {"id": ids, "start": start, "count": np.add.reduceat(count, rows), "anchor": np.where(copy, ids, anchor[rows]), "content": np.where(copy, start, content[rows]), "place": found["place"][rows], "copy": copy}


def runs_by_text(texts: DataFrame) -> DataFrame:
    """One row per text of ``texts`` (``id``, ``bytes``) that may repeat something: ``covered``, its spans that
    are copies of a whole earlier run, and ``runs``, those that share their anchor with different runs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = utf8_bytes(batch.column(1).cast(pa.large_binary()))
            for low, high in slices(offsets, MARKED):
                parts = []
                for a, b in slices(offsets[low : high + 1], SLICE):
                    a, b = low + a, low + b
                    if (np.diff(offsets[a : b + 1]) >= LENGTH).any():
                        part = runs(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                        parts.append({"id": ids[a + part.pop("text")]} | part)
                if parts:
                    found = mark_copies({name: np.concatenate([part[name] for part in parts]) for name in parts[0]})
                    yield pa.record_batch({name: pa.array(values) for name, values in found.items()})

    # All steps up to the grouping by text use this one shuffle.
    places = texts.mapInArrow(cut, "id long, start long, count long, anchor long, content long, place long, copy boolean").repartition("anchor")
    equal, anchor = Window.partitionBy("anchor", "content").orderBy("id", "start"), Window.partitionBy("anchor")
    earlier = (F.first("id").over(equal) != F.col("id")) | (F.first("start").over(equal) != F.col("start"))
    judged = places.withColumn("copy", F.col("copy") | earlier).withColumn("varied", F.min("content").over(anchor) != F.max("content").over(anchor))
    covered = F.when(F.col("copy"), F.array(F.col("start"), F.col("start") + F.col("count") + LENGTH - 1))
    return judged.where("copy or varied").groupBy("id").agg(F.collect_list(covered).alias("covered"), F.collect_list(F.when(~F.col("copy"), F.struct("anchor", "start", "count", "place"))).alias("runs"))


def merged_spans(chosen: DataFrame) -> DataFrame:
    """``id``, ``from``, ``to`` of spans that earlier text covers, among the ``runs`` of the texts ``chosen``
    (``id``, ``bytes``, ``runs``); they may overlap."""

    def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1).cast(pa.large_binary()))
            owner = pa.compute.list_parent_indices(batch.column(2))
            anchor, start, count, place = batch.column(2).flatten().flatten()
            begin = offsets[owner.to_numpy()] + start.to_numpy()
            ends = np.cumsum(np.r_[0, count.to_numpy() + LENGTH - 1])
            for a, b in slices(ends, SLICE):
                part = data[ragged_index(begin[a:b], np.diff(ends[a : b + 1]))]
                texts = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer((ends[a : b + 1] - ends[a]).astype(np.int32)), pa.py_buffer(part)])
                yield pa.record_batch({"anchor": anchor[a:b], "id": batch.column(0).take(owner[a:b]), "start": start[a:b], "bytes": texts, "place": place[a:b]})

    cuts = chosen.mapInArrow(cut_runs, "anchor long, id long, start long, bytes binary, place long")

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(table: pa.Table) -> pa.RecordBatch:
            # Rows that repeat an id bring each of its runs again.
            again = np.all([table[name].to_numpy()[1:] == table[name].to_numpy()[:-1] for name in ("anchor", "id", "start")], axis=0)
            table = table.filter(pa.array(np.r_[True, ~again]))
            joined = lambda table: utf8_bytes(pa.concat_arrays([pa.array([], pa.large_binary()), *table["bytes"].cast(pa.large_binary()).chunks]))
            table = table.filter(pa.array(may_repeat(*joined(table), table["place"].to_numpy())))
            found = repeats(*joined(table), table["id"].to_numpy(), table["start"].to_numpy()) if len(table) else []
            return pa.record_batch([pa.array(column, pa.int64()) for column in (zip(*found, strict=True) if found else ([], [], []))], names=["id", "from", "to"])

        held, size = [], 0
        for batch in batches:
            for a, b in slices(utf8_bytes(batch.column(3).cast(pa.large_binary()))[1], MERGED // 4):
                part = batch.slice(a, b - a)
                if size >= MERGED:
                    # Runs of one anchor stay together.
                    anchors, last = part.column(0).to_numpy(), held[-1].column(0)[-1].as_py()
                    cut_at = int(np.argmax(anchors != last)) if (anchors != last).any() else len(anchors)
                    if cut_at < len(anchors):
                        yield spans(pa.Table.from_batches([*held, part.slice(0, cut_at)]))
                        held, size, part = [], 0, part.slice(cut_at)
                held.append(part)
                size += part.nbytes
        if held:
            yield spans(pa.Table.from_batches(held))

    return cuts.repartition("anchor").sortWithinPartitions("anchor", "id", "start").mapInArrow(merge_runs, "id long, `from` long, `to` long")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of 100 bytes which also begins earlier: in a document
    with a smaller id, or before in the same one. Strings are judged on the input and never cross documents.

    Returns one row per row of ``docs``: ``id_col`` (an integer), ``n_bytes``, ``spans`` (removed runs as
    [start, end)) and ``kept`` (the other bytes, which need not be whole characters). Null texts count
    as empty. Rows with a null id lose nothing and take nothing from others. Rows that repeat an id must
    repeat its text. Other columns of ``docs`` are neither read nor returned.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("bytes"))
    named = texts.where(F.col("id").isNotNull())
    known = runs_by_text(named).checkpoint()
    # Texts that repeat nothing are not shuffled, as long as the ids of the others are few enough to broadcast.
    ids = known.select("id")
    few = ids.count() <= FEW_ROWS
    held = named.join(F.broadcast(ids), "id", "left_semi") if few else named
    others = texts.join(F.broadcast(ids), "id", "left_anti") if few else texts.where(F.col("id").isNull())
    # Both joins of the texts are merge joins in one query, so that they share one shuffle of the texts.
    merged = merged_spans(held.join(known.where(F.size("runs") > 0).select("id", "runs").hint("merge"), "id"))
    merged = merged.groupBy("id").agg(F.collect_list(F.array("from", "to")).alias("merged"))
    spans = known.join(merged, "id", "left").select("id", F.sort_array(F.concat("covered", F.coalesce("merged", F.array()))).alias("found"))
    rows = held.join(spans.hint("merge"), "id", "left").unionByName(others, allowMissingColumns=True)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged, kept = [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                text, own = text.as_py(), []
                for start, end in found.as_py() or []:
                    if own and start <= own[-1][1]:
                        own[-1][1] = max(own[-1][1], end)
                    else:
                        own.append([start, end])
                merged.append(own)
                edges = [0, *(edge for span in own for edge in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            size = pa.compute.binary_length(batch.column(1)).cast(pa.int64())
            yield pa.record_batch([batch.column(0), size, pa.array(merged, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())], names=["id", "n_bytes", "spans", "kept"])

    return rows.mapInArrow(remove, "id long, n_bytes long, spans array<array<long>>, kept binary").withColumnRenamed("id", id_col)
