"""Byte-level BPE: encoding with a segment tree of merge ranks, and decoding.

Texts are first cut into pieces (a word with the space before it, a number, a
run of punctuation or of white space) for whole batches at once. Every distinct
piece is then merged on its own: the leaves of a segment tree hold the ranks of
its adjacent pairs, the root names the leftmost pair of lowest rank, and a merge
changes three leaves. Short pieces take their merges side by side; a few long ones
are merged one after another, so a text without spaces costs little more than prose.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .texts import ragged_index, slices, utf8_bytes

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
#: Bytes of text that are encoded at once. A worker needs about 20 times as much memory for them.
SLICE = 1 << 20
#: From so many pieces of one width on, merging them side by side is faster than one after another.
SIDE_BY_SIDE = 24


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(rest)}


class Vocabulary:
    """A byte-level BPE vocabulary read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, alphabet = content["model"]["vocab"], byte_alphabet()
        self.added = {token["content"].encode(): token["id"] for token in content["added_tokens"]}
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in alphabet.items():
            self.byte_ids[byte] = ids[char]
        merges = content["model"]["merges"]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges])
        self.merges = {pair: (rank, ids[a + b]) for rank, (pair, (a, b)) in enumerate(zip(pairs.tolist(), merges))}
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in merges])
        words = {i: bytes(alphabet[char] for char in word) for word, i in ids.items()} | {i: word for word, i in self.added.items()}
        tokens = [words.get(i, b"") for i in range(max(words) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_ends = np.cumsum([0, *map(len, tokens)])
        self.kinds = np.zeros(0x110000, np.uint8)
        self.kinds[32] = SPACE

    def classes(self, points: np.ndarray) -> np.ndarray:
        """LETTER, NUMBER, SPACE or OTHER for each code point, as the tokenizer's own splitter sees it."""
        for point in np.unique(points[self.kinds[points] == 0]):
            cuts = [start for _, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(f"a{chr(point)}1")]
            alone = len(self.tokenizer.pre_tokenizer.pre_tokenize_str(f"!{chr(point)}!")) == 1
            self.kinds[point] = LETTER if 1 not in cuts else NUMBER if 2 not in cuts else OTHER if alone else SPACE
        return self.kinds[points]


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def piece_offsets(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets where pieces begin, and the end; pieces never cross texts or added tokens."""
    raw, edges, whole = data.tobytes(), [offsets], []
    for token in vocabulary.added:
        at = raw.find(token)
        while at >= 0:
            row = np.searchsorted(offsets, at, "right")
            if at + len(token) <= offsets[row]:
                whole.append((at, at + len(token)))
                at += len(token) - 1
            at = raw.find(token, at + 1)
    edges = np.unique(np.concatenate([offsets, np.array(whole, np.int64).ravel()]))
    points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    if not len(points):
        return edges
    kind = vocabulary.classes(points)
    position = np.flatnonzero((data & 0xC0) != 0x80)  # byte offset of each character
    first = np.zeros(len(points) + 1, bool)
    first[np.searchsorted(position, edges)] = True
    blank = points == 32

    run = first[:-1].copy()
    run[1:] |= kind[1:] != kind[:-1]
    follows_blank = np.r_[False, blank[:-1]] & ~first[:-1]
    start = run & ~((kind != SPACE) & follows_blank)  # a space opens the piece of the word after it
    last_space = (kind == SPACE) & ~first[1:] & np.r_[kind[1:] != SPACE, False]
    start |= last_space

    # An apostrophe that opens a piece takes a following s, t, m, d, re, ve or ll with it.
    for at in np.flatnonzero((points == 39) & start):
        ending = points[at + 1 : at + 3].tobytes().decode("utf-32-le")
        size = 1 if ending[:1] in ("s", "t", "m", "d") else 2 if ending in ("re", "ve", "ll") else 0
        if size and not first[at + 1 : at + 1 + size].any():
            start[at + 1 : at + 1 + size] = False
            if at + 1 + size < len(start):
                start[at + 1 + size] = True
    begins = position[start]
    for a, b in whole:
        begins = begins[(begins <= a) | (begins >= b)]
    return np.append(begins, len(data))


def pair_leaves(vocabulary: Vocabulary, width: int, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Rank x width + place of each pair of ids; pairs that never merge come after all others."""
    pair = left << 32 | right
    found = np.minimum(np.searchsorted(vocabulary.pairs, pair), len(vocabulary.pairs) - 1)
    return np.where((vocabulary.pairs[found] == pair) & (right >= 0), vocabulary.ranks[found] * width + place, len(vocabulary.merged) * width)


def merge_piece(vocabulary: Vocabulary, row: np.ndarray) -> None:
    """As :func:`merge_group` for one piece. The time for n bytes grows with n log n, whatever they are."""
    width = len(row) - 1
    never, merges = len(vocabulary.merged) * width, vocabulary.merges
    levels = [pair_leaves(vocabulary, width, row[:-1], row[1:], np.arange(width))]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).min(axis=1))
    tree = array("q", np.concatenate([[never], *levels[::-1]]).tobytes())
    ids = array("q", row.tobytes())
    after, before = array("q", range(1, width + 2)), array("q", range(-1, width))

    def put(place: int, left: int, right: int) -> None:
        found = merges.get(left << 32 | right) if right >= 0 else None
        low, node = found[0] * width + place if found else never, place + width
        while tree[node] != low:
            tree[node] = low
            if node == 1:
                return
            other = tree[node ^ 1]
            low, node = low if low < other else other, node >> 1

    while tree[1] < never:
        at = tree[1] % width
        gone, back = after[at], before[at]
        ahead = after[gone]
        ids[at], ids[gone] = merges[ids[at] << 32 | ids[gone]][1], -1
        after[at] = ahead
        if ahead <= width:
            before[ahead] = at
        put(gone, -1, -1)
        put(at, ids[at], ids[ahead] if ahead <= width else -1)
        if back >= 0:
            put(back, ids[back], ids[at])
    row[:] = np.frombuffer(ids, np.int64)


def merge_group(vocabulary: Vocabulary, ids: np.ndarray) -> None:
    """Merge the rows of ``ids``, one piece each; merged-away places and those past the end are -1.

    Every row has a segment tree. Its leaves are rank x width + place of each pair, so that the root is
    the leftmost pair of lowest rank. All rows take their next merge at once.
    """
    count, width = ids.shape[0], ids.shape[1] - 1  # the last column stays -1: there is no pair to its right
    never = len(vocabulary.merged) * width
    leaves = partial(pair_leaves, vocabulary, width)
    place = np.arange(width + 1)
    after, before = np.tile(np.minimum(place + 1, width), (count, 1)), np.tile(np.where(place, place - 1, width), (count, 1))
    tree = np.full((count, 2 * width), never)
    tree[:, width:] = leaves(ids[:, :-1], ids[:, 1:], place[:-1])
    for node in range(width - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

    rows = np.arange(count)
    while True:
        root = tree[rows, 1]
        rows, root = rows[root < never], root[root < never]
        if not len(rows):
            return
        rank, at = np.divmod(root, width)
        gone = after[rows, at]
        ahead = after[rows, gone]
        ids[rows, at], ids[rows, gone] = vocabulary.merged[rank], -1
        after[rows, at], before[rows, ahead] = ahead, at
        back = before[rows, at]
        back = np.where(back == width, at, back)
        node = np.stack([gone, back, at]) + width
        tree[rows, node] = np.stack([np.full(len(rows), never), leaves(ids[rows, back], ids[rows, after[rows, back]], back), leaves(ids[rows, at], ids[rows, ahead], at)])
        for _ in range(width.bit_length() - 1):
            node >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])


Encoder = Callable[[Vocabulary, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def merge_pieces(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces, one after another, and how many each piece has."""
    sizes = np.diff(offsets)
    widths = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    counts, merged = np.zeros(len(sizes), np.int64), []
    for width in np.unique(widths):
        for rows in np.array_split(own := np.flatnonzero(widths == width), -(-len(own) * width // (1 << 20))):
            ids = np.full((len(rows), width + 1), -1)
            ids[np.arange(width + 1) < sizes[rows][:, None]] = vocabulary.byte_ids[data[ragged_index(offsets[rows], sizes[rows])]]
            if len(rows) < SIDE_BY_SIDE:
                for row in ids:
                    merge_piece(vocabulary, row)
            else:
                merge_group(vocabulary, ids)
            counts[rows] = (ids >= 0).sum(axis=1)
            merged.append((rows, ids[ids >= 0]))
    out, starts = np.empty(counts.sum(), np.uint32), np.cumsum(counts) - counts
    for rows, ids in merged:
        out[ragged_index(starts[rows], counts[rows])] = ids
    return out, counts


def encode_batch(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray, encode: Encoder = merge_pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts (unsigned 32-bit) and the offset where each text's ids begin, and the end."""
    begins = piece_offsets(vocabulary, data, offsets)
    if len(begins) < 2:
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    column = pa.Array.from_buffers(pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(data)])
    pieces = column.dictionary_encode()
    ids, counts = encode(vocabulary, *utf8_bytes(pieces.dictionary))
    for token, own in vocabulary.added.items():
        at = pa.compute.index(pieces.dictionary, pa.scalar(token, pa.large_binary())).as_py()
        if at >= 0:
            start = counts[:at].sum()
            ids = np.concatenate([ids[:start], np.array([own], np.uint32), ids[start + counts[at] :]])
            counts[at] = 1
    index = pieces.indices.to_numpy()
    lengths = counts[index]
    ends = np.append(0, np.cumsum(lengths))
    return ids[ragged_index((np.cumsum(counts) - counts)[index], lengths)], ends[np.searchsorted(begins, offsets)]


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray) -> bytes:
    """The bytes that the ids stand for; unknown ids stand for none."""
    ids = ids[ids < len(vocabulary.token_ends) - 1]
    starts = vocabulary.token_ends[ids]
    return vocabulary.token_bytes[ragged_index(starts, vocabulary.token_ends[ids + 1] - starts)].tobytes()


def encode_batches(tokenizer_path: str, with_ids: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns of :func:`encode_texts` for batches of ids and texts, in slices that bound the memory."""
    vocabulary = load_vocabulary(tokenizer_path)
    for batch in batches:
        data, offsets = utf8_bytes(batch.column(1))
        for a, b in slices(offsets, SLICE):
            ids, ends = encode_batch(vocabulary, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            texts = [ids[x:y] for x, y in zip(ends, ends[1:])]
            decoded = [decode_ids(vocabulary, own).decode(errors="replace").encode() for own in texts]
            columns = {
                "id": batch.column(0)[a:b],
                "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32))),
                "n_tokens": pa.array(np.diff(ends)),
                "ids_sha256": pa.array([sha256(own.astype("<u4")).hexdigest() for own in texts], pa.string()),
                "decoded_sha256": pa.array([sha256(text).hexdigest() for text in decoded], pa.string()),
            }
            if not with_ids:
                del columns["ids"]
            yield pa.record_batch(columns)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per row of ``docs``: ``id_col``, ``ids`` (array of int, only if ``with_ids``),
    ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (of the decoded text in UTF-8). Null texts count as empty and have no ids; added
    tokens that occur in a text get their own id. Repeated rows and null ids are kept. Other columns of
    ``docs`` are neither read nor returned.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    kind = rows.schema["id"].dataType.simpleString()
    coded = rows.mapInArrow(partial(encode_batches, tokenizer_path, with_ids), f"id {kind}, {'ids array<int>, ' * with_ids}n_tokens long, ids_sha256 string, decoded_sha256 string")
    return coded.withColumnRenamed("id", id_col)
