"""Byte-level BPE against the tiktoken library, and its way back, on made-up texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from harmonia.llm import byte_pairs

TEXTS = [
    None, "", " ", "  \n ", "Hello, world! It's 42.", "a  b\n\tc\x1cd ", "Ünïcode ﬁ 漢字 é 👍🏽", "they'll we'Ll don't",
    "x" * 70_000, "no end " * 20_000, "<|endoftext|> x", "Hello, world! It's 42.", "a .b ,c. d, e. ²³ ",
]


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks_file) -> tiktoken.Encoding:
    ranks = byte_pairs.load_ranks(ranks_file)
    return tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_starts_and_decoding(spark, ranks_file, reference):
    # "ids" and "found" are names that the operator uses itself.
    docs = spark.createDataFrame([(i % 11, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, found int")
    found = byte_pairs.encoded_texts(docs.coalesce(2), ranks_file)
    assert found.columns == ["doc_id", "ids", "starts"]
    rows = found.withColumn("bytes", byte_pairs.bytes_of_ids(F.col("ids"), ranks_file)).collect()
    key = lambda pair: (pair[0], len(pair[1] or ""), pair[1] or "")
    texts = sorted(((i % 11, t) for i, t in enumerate(TEXTS)), key=key)
    rows = sorted(rows, key=lambda r: key((r.doc_id, bytes(r.bytes).decode())))
    assert len(rows) == len(texts)
    for row, (doc, text) in zip(rows, texts):
        text = text or ""
        assert (row.doc_id, bytes(row.bytes)) == (doc, text.encode())
        assert row.ids == reference.encode_ordinary(text)
        if row.ids:
            assert row.starts == reference.decode_with_offsets(row.ids)[1]


def test_ids_are_passed_on_in_parts(ranks_file, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", 10)
    batch = pa.record_batch({"doc_id": [1, 2, 3, 4], "text": ["long enough", None, "short", "as long as that"]})
    found = list(byte_pairs.id_batches(iter([batch]), ranks_file))
    assert [part["doc_id"].to_pylist() for part in found] == [[1], [2, 3], [4]]


def test_random_texts_encode_as_in_tiktoken(ranks_file, reference):
    parts = byte_pairs.PartIds(ranks_file)
    draw = random.Random(5)
    signs = ["a", "b", "ab", "the", "'s", " ", " ", "\n", "　", ",", ".", "é", "é", "漢", "1", "٣", "👍", "\x1f", "ʼ"]
    for _ in range(3000):
        text = "".join(draw.choice(signs) for _ in range(draw.randrange(30)))
        assert memoryview(parts.encode(text)).cast("i").tolist() == reference.encode_ordinary(text), repr(text)


def test_split_characters_decode(spark, ranks_file, reference):
    ids = reference.encode_ordinary("𓀀")
    assert len(ids) > 1
    rows = spark.createDataFrame([(0, ids), (1, ids[:1]), (2, []), (3, None)], "n int, ids array<int>")
    found = rows.select("n", byte_pairs.bytes_of_ids("ids", ranks_file), byte_pairs.text_of_ids("ids", ranks_file)).collect()
    whole = "𓀀".encode()
    assert [(r[1] if r[1] is None else bytes(r[1]), r[2]) for r in sorted(found)] == [
        (whole, "𓀀"), (reference.decode_single_token_bytes(ids[0]), "�"), (b"", ""), (None, None)
    ]


def test_no_documents(spark, ranks_file):
    assert byte_pairs.encoded_texts(spark.createDataFrame([], "doc_id long, text string"), ranks_file).collect() == []


def test_query_digests(spark, reference, small_dir):
    from hashlib import sha256

    found = {r.doc_id: r for r in byte_pairs.document_byte_pairs(spark, small_dir).collect()}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    assert len(found) == len(docs)
    for doc in docs:
        ids = reference.encode_ordinary(doc.text or "")
        expected = (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256((doc.text or "").encode()).hexdigest())
        assert found[doc.doc_id][1:] == expected
