"""Token files: documents as packed blocks of BPE ids, in the order of their ids.

A file row is one document. Its token ids are cut into blocks of ``BLOCK``. A
block stores its minimum and the differences to it, packed at the bit width that
``FITTING`` of them fit; the others are stored whole in an exception list
(patched frame of reference). ``block_starts`` gives the byte where each block
begins, so any block can be read alone.

Block layout: the header ``HEADER``, the packed differences, then positions
(unsigned 16-bit) and differences (unsigned 32-bit) of the exceptions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .bpe import Vocabulary, encode_batch, load_vocabulary
from .texts import ragged_index, slices, utf8_bytes

BLOCK = 512
#: Bytes of text or of blocks that are coded at once.
SLICE = 8 << 20
FITTING = 0.95
HEADER = np.dtype([("least", "<u4"), ("size", "<u2"), ("outliers", "<u2"), ("width", "u1")])


def library_ids(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces by the tokenizers library, and how many each piece has."""
    raw = data.tobytes()
    pieces = [raw[a:b].decode() for a, b in zip(offsets, offsets[1:])]
    coded = vocabulary.tokenizer.encode_batch_fast([pieces[i : i + 1000] for i in range(0, len(pieces), 1000)], is_pretokenized=True, add_special_tokens=False)
    ids = np.concatenate([np.array(part.ids, np.uint32) for part in coded])
    ends = np.cumsum(np.diff(vocabulary.token_ends)[ids])
    return ids, np.diff(np.searchsorted(ends, offsets[1:]) + 1, prepend=0)


def pack_blocks(ids: np.ndarray, ends: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Pack each text's ids; returns the blocks, and the number of blocks of each text."""
    sizes = np.diff(ends)
    blocks = -(-sizes // BLOCK)
    text = np.repeat(np.arange(len(sizes)), blocks)
    start = ends[:-1][text] + (np.arange(len(text)) - (np.cumsum(blocks) - blocks)[text]) * BLOCK
    size = np.minimum(BLOCK, ends[1:][text] - start)
    least = np.minimum.reduceat(ids, start) if len(start) else np.zeros(0, np.uint32)
    real = np.arange(BLOCK) < size[:, None]
    above = np.zeros(real.shape, np.uint32)
    above[real] = ids[ragged_index(start, size)] - np.repeat(least, size)
    ordered = np.sort(np.where(real, above, np.iinfo(np.uint32).max), axis=1)
    fitting = ordered[np.arange(len(size)), np.ceil(size * FITTING).astype(np.int64) - 1]
    widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.int64)
    out = [b""] * len(size)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        outlier = above[rows] >> np.uint32(width) > 0 if width < 32 else np.zeros((len(rows), BLOCK), bool)
        kept = np.where(outlier, 0, above[rows])
        packed = np.packbits((kept[:, :, None] >> np.arange(width, dtype=np.uint32) & 1).astype(np.uint8).reshape(len(rows), -1), axis=1)
        for row, bits, odd in zip(rows, packed, outlier, strict=True):
            places = np.flatnonzero(odd)
            header = np.array((least[row], size[row], len(places), width), HEADER)
            out[row] = header.tobytes() + bits[: -(-size[row] * width // 8)].tobytes() + places.astype("<u2").tobytes() + above[row, places].astype("<u4").tobytes()
    return out, blocks


def unpack_blocks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the blocks that begin at ``starts``, one after another, and the number in each."""
    head = data[starts[:, None] + np.arange(HEADER.itemsize)].copy().view(HEADER)[:, 0]
    size, width = head["size"].astype(np.int64), head["width"].astype(np.int64)
    body, length = starts + HEADER.itemsize, -(-size * width // 8)
    values = np.zeros((len(starts), BLOCK), np.uint32)
    for bits in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == bits)
        packed = np.zeros((len(rows), BLOCK * bits // 8), np.uint8)
        packed[np.arange(packed.shape[1]) < length[rows][:, None]] = data[ragged_index(body[rows], length[rows])]
        values[rows] = np.unpackbits(packed, axis=1).reshape(len(rows), BLOCK, bits) @ (1 << np.arange(bits, dtype=np.uint32))
    for row in np.flatnonzero(head["outliers"]):
        count, at = int(head["outliers"][row]), body[row] + length[row]
        values[row, data[at : at + 2 * count].copy().view("<u2")] = data[at + 2 * count : at + 6 * count].copy().view("<u4")
    return (values + head["least"][:, None])[np.arange(BLOCK) < size[:, None]], size


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids to ``folder`` in ascending order of ``id_col``.

    Every row of ``docs`` becomes one row of the files. Null ids come first, rows with equal ids in any
    order. A null text counts as empty and has the end id alone. Other columns are not stored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, shard, written = load_vocabulary(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1))
            for a, b in slices(offsets, SLICE):
                ids, ends = encode_batch(vocabulary, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], library_ids)
                ids = np.insert(ids, ends[1:], np.uint32(end_id))
                ends = ends + np.arange(len(ends))
                blocks, counts = pack_blocks(ids, ends)
                edges = np.append(0, np.cumsum(counts))
                own = [blocks[x:y] for x, y in zip(edges, edges[1:])]
                yield pa.record_batch({
                    "id": batch.column(0)[a:b],
                    "shard": pa.array(np.full(b - a, shard, np.int32)),
                    "shard_start": pa.array(written + ends[:-1]),
                    "n_tokens": pa.array(np.diff(ends)),
                    "block_starts": pa.array([[0, *accumulate(map(len, part[:-1]))] for part in own], pa.list_(pa.int32())),
                    "blocks": pa.array([b"".join(part) for part in own], pa.binary()),
                })
                written += int(ends[-1])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, shard int, shard_start long, n_tokens long, block_starts array<int>, blocks binary"
    rows.mapInArrow(encode, schema).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Read token files back: ``id``, ``start`` (tokens of all documents before), ``n_tokens``,
    ``ids`` (array of int, only if ``with_ids``) and ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers)."""
    files = spark.read.parquet(folder)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("total")).select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column("blocks").cast(pa.large_binary()))
            for a, b in slices(offsets, SLICE):
                part = batch.slice(a, b - a)
                starts, counts = part.column("block_starts").flatten().to_numpy(), part.column("block_starts").value_lengths().to_numpy()
                ids, sizes = unpack_blocks(data, starts + np.repeat(offsets[a:b], counts))
                ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
                columns = {name: part.column(name) for name in ("id", "shard", "shard_start", "n_tokens")}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
                columns["ids_crc32"] = pa.array([crc32(ids[x:y].astype("<u4")) for x, y in zip(ends, ends[1:])], pa.int64())
                yield pa.record_batch(columns)

    kind = files.schema["id"].dataType.simpleString()
    read = files.mapInArrow(decode, f"id {kind}, shard int, shard_start long, n_tokens long, {'ids array<int>, ' * with_ids}ids_crc32 long")
    # One row for each file that was written: small enough to broadcast at any size of corpus.
    return read.join(F.broadcast(shards), "shard").select("id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", *["ids"] * with_ids, "ids_crc32")
