"""Token files: exact round trips."""

import os
import random
import uuid
import zlib

import numpy as np
from tokenizers import Tokenizer

from panelscore.llm.tokens import pack_blocks, read_tokens, unpack_blocks, write_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_blocks_round_trip():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, high, size, dtype=np.uint32) for high in (1, 2, 300, 50_000, 2**32 - 1) for size in (1, 7, 511, 512, 513, 3000)]
    texts += [np.where(rng.random(900) < 0.03, 4_000_000_000, 5).astype(np.uint32), np.zeros(0, np.uint32)]
    ids, ends = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    blocks, counts = pack_blocks(ids, ends)
    data = np.frombuffer(b"".join(blocks), np.uint8)
    got, sizes = unpack_blocks(data, np.cumsum([0, *map(len, blocks[:-1])]))
    assert np.array_equal(got, ids)
    assert np.array_equal(np.add.reduceat(np.append(sizes, 0), (np.cumsum(counts) - counts)[:-1]), np.diff(ends)[:-1])


def test_files_round_trip(spark, scratch):
    rng = random.Random(4)
    texts = [None, "", " ", "it's <|endoftext|> 'tis", "x" * 2000, "日本 " * 900] + [" ".join(rng.choice(["the", "Öl", "12", "!!", "can't"]) for _ in range(rng.randrange(2000))) for _ in range(60)]
    rows = [(i * 7 % 101, text, 1.5) for i, text in enumerate(texts)]
    folder = f"{scratch}/{uuid.uuid4().hex}"
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, start double").repartition(4), folder, PATH)
    got = {row.id: row for row in read_tokens(spark, folder).collect()}
    library, start = Tokenizer.from_file(PATH), 0
    for doc_id, text, _ in sorted(rows, key=lambda row: row[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        row = got[doc_id]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table_null_and_repeated_ids(spark, scratch):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), folder, PATH)
    assert read_tokens(spark, folder).count() == 0
    folder = f"{scratch}/{uuid.uuid4().hex}"
    write_tokens(spark.createDataFrame([(2, "a"), (2, "a"), (None, "b c")], "doc_id long, text string"), folder, PATH)
    assert sorted((row.start, row.id, row.n_tokens) for row in read_tokens(spark, folder).collect()) == [(0, None, 3), (3, 2, 2), (5, 2, 2)]
