"""The encoder against the tokenizers library, and exact round trips."""

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelscore.llm.bpe import decode_ids, encode_batch, encode_batches, encode_texts, load_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    "", " ", "  ", "a", " a", "a  b", "a \n b", "a\n\n", "\tx", "it's we'll they've I'd 'S 's's 'tis ''s  's x 'll", "'re", "don't!'s ?'s\n's",
    "5's 12ab34 x²½Ⅷ", "héllo wörld ñ 日本語テキスト 한국어 עברית العربية", "a b c　 d\u0085e", "\x1c\x1d a\x00b\x07", "é \U0001f600\U0001f468‍\U0001f469",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext", "|><|endoftext|>'s  ", "it'<|endoftext|>s", "x" * 5000, "ab" * 3000 + " ", " " * 3000 + "x", "!" * 999, "͸\U000e0001 ᲉꟋ",
]  # deliberately odd texts, made up for the test


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def encode_all(texts):
    parts = [text.encode() for text in texts]
    vocabulary = load_vocabulary(PATH)
    ids, ends = encode_batch(vocabulary, np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    return vocabulary, [ids[a:b] for a, b in zip(ends, ends[1:])]


def test_ids_equal_the_librarys(library):
    rng = random.Random(2)
    alphabet = ["a", "b", "the", "S", "s", "'", "'s", "re", " ", "  ", "\n", "\t", "1", "é", "!", "日", " ", "<|endoftext|>"]
    texts = ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 30))) for _ in range(3000)]
    vocabulary, got = encode_all(texts)
    for text, ids in zip(texts, got, strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert decode_ids(vocabulary, ids).decode() == text == library.decode(ids.tolist(), skip_special_tokens=False)


def test_long_texts_without_spaces(library):
    rng = random.Random(5)
    texts = ["".join(rng.choice("etaoinshrdlu") for _ in range(size)) for size in (100_000, *[700] * 40, 65_536, 65_537)] + ["na" * 50_000, "=" * 70_000]
    for text, ids in zip(texts, encode_all(texts)[1], strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_character_is_split_as_by_the_library(library):
    points = [p for p in range(0x3200) if not 0xD800 <= p < 0xE000] + list(range(0x1D400, 0x1D800, 7))
    texts = [f"a{chr(p)}1 {chr(p)}!{chr(p)}{chr(p)}b" for p in points]
    for text, ids in zip(texts, encode_all(texts)[1], strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_table_of_texts(spark, library):
    rows = [(i, text, "clash") for i, text in enumerate([None, *ODD, ODD[9]])] + [(None, "x y", None)]
    got = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3), PATH).collect()
    assert len(got) == len(rows)
    texts = {i: text or "" for i, text, _ in rows}
    for row in got:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_memory_does_not_grow_with_the_batch():
    load_vocabulary(PATH)
    text = "some words of a text made up for the test, " * 200
    batch = pa.record_batch({"id": pa.array(range(1000)), "text": pa.array([text] * 1000)})
    tracemalloc.start()
    try:
        rows = sum(len(part) for part in encode_batches(PATH, True, iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 1000
    assert peak < 8 * batch.nbytes
