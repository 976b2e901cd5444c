"""Token files, token counts and sampled segmentations: round trips and brute force on made-up rows."""

from __future__ import annotations

import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from harmonia.llm import encoding, segmentations, token_counts, token_files

TEXTS = ["Hello, world! It's 42.", None, "", "Ünïcode ﬁ 漢字 é", "a  b\n\tc\x1cd", "<|endoftext|> x", "word " * 30000, "Hello, world! It's 42."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i % 11, t, -1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids int").repartition(3)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    path = scratch("tokens") + "/files"
    tokens = token_files.tokenized(docs, tokenizer_file(), 2)
    token_files.write_tokens(tokens, path, encoding.id_type(tokenizer_file()))
    found = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}
    start = 0
    for doc, text in sorted((7 * i % 11, t) for i, t in enumerate(TEXTS)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(found[doc].ids, "<u4").tolist() == ids
        assert found[doc].start == start
        start += len(ids)


def test_ids_are_passed_on_in_parts(monkeypatch):
    monkeypatch.setattr(encoding, "BLOCK_BYTES", 10)
    batch = pa.record_batch({"doc_id": [1, 2, 3, 4], "text": ["long enough", None, "short", "as long as that"]})
    found = list(encoding.id_batches(iter([batch]), tokenizer_file(), 2))
    assert [part["doc_id"].to_pylist() for part in found] == [[1], [2, 3], [4]]


def test_latin_words_encode_as_in_whole_texts(monkeypatch):
    monkeypatch.setattr(encoding.WordIds, "most", 50)
    words = encoding.WordIds(tokenizer_file())
    assert words.latin
    draw = np.random.default_rng(3)
    signs = [*"aAbzZ.,!$(^`~-'<|>19", "the", "É", "é", "ß", "ÿ", "Þ", "×", "÷", "µ", "ª", "\u0301", "İ", "Σ", "漢"]
    for _ in range(2000):
        text = " ".join("".join(draw.choice(signs, draw.integers(1, 7))) for _ in range(3))
        assert np.frombuffer(words.encode(text.encode()), words.type).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, text
    assert len(words) + len(words.older) <= 2 * 50 + 2 * 3


def test_tokenizer_that_keeps_white_space_is_refused():
    with pytest.raises(ValueError, match="white space"):
        encoding.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 0])
    free, limited = token_files.code_lengths(counts, 16), token_files.code_lengths(counts, 5)
    assert free.max() == 11 and limited.max() == 5
    for lengths in (free, limited):
        assert sum(2.0 ** -int(n) for n in lengths if n) == 1
        assert lengths[0] == lengths[-1] == 0


@pytest.mark.parametrize("block_ids", [1, 4, 1000])
def test_documents_of_flat_files(spark, block_ids):
    # 9 ends a document; the second file doesn't end with one, the third is empty.
    files = {"a": [1, 2, 9, 9, 3, 9], "b": [4, 4, 4, 4, 4, 9, 5], "c": [], "d": [9]}
    rows = [
        (name, i, bytearray(np.array(ids[k : k + block_ids], "<u2").tobytes()))
        for name, ids in files.items()
        for i, k in enumerate(range(0, max(1, len(ids)), block_ids))
    ]
    blocks = spark.createDataFrame(rows, "file string, block bigint, ids binary").repartition(4)
    found = sorted(map(tuple, token_counts.document_lengths(blocks, 9).collect()))
    assert found == [
        ("a", 0, 0, 3, True), ("a", 1, 3, 1, True), ("a", 2, 4, 2, True),
        ("b", 0, 0, 6, True), ("b", 1, 6, 1, False), ("d", 0, 0, 1, True),
    ]


def test_flat_files_are_read_in_blocks(spark, scratch):
    folder = scratch("flat")
    ids = np.array([1, 2, 9, 3, 9], "<u2")
    ids.tofile(os.path.join(folder, "one.bin"))
    blocks = token_counts.blocks_of_files(spark, folder, 4)
    assert blocks.count() == 3
    assert [r.n_tokens for r in token_counts.document_lengths(blocks, 9).orderBy("document").collect()] == [3, 2]


def test_flat_files_of_more_than_2_gb(spark, scratch):
    folder = scratch("large flat")
    size = (1 << 31) + 6
    with open(os.path.join(folder, "one.bin"), "wb") as file:
        file.truncate(size)  # without contents, it takes no room
        file.seek(size - 4)
        file.write(np.array([9, 3], "<u2").tobytes())
    blocks = token_counts.blocks_of_files(spark, folder, 1 << 22)
    assert blocks.rdd.getNumPartitions() > 1
    found = token_counts.document_lengths(blocks, 9).orderBy("document").collect()
    assert [(r.n_tokens, r.ended) for r in found] == [(size // 2 - 1, True), (1, False)]


def test_segmentations_decode_and_differ(docs):
    rows = segmentations.sampled_segmentations(docs, segmentations.default_model(), 3).collect()
    by_doc: dict[int, list] = {}
    for row in rows:
        assert row.exact and row.log_prob <= 1e-9 and row.log_inclusion <= 0
        by_doc.setdefault(row.doc_id, []).append(tuple(row.ids))
    assert len(by_doc) == len(TEXTS)
    assert all(len(set(found)) == len(found) for found in by_doc.values())
    again = segmentations.sampled_segmentations(docs.repartition(1), segmentations.default_model(), 3).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, rows), key=repr)


def test_samples_follow_the_lattice_without_replacement():
    pieces = segmentations.load_pieces(segmentations.default_model())
    lattice = segmentations.build_lattice(["▁thes"], pieces)

    def paths(place):
        if place == lattice.end_of[0]:
            yield (), 1.0
            return
        for arc in range(lattice.first[place], lattice.first[place + 1]):
            for rest, share in paths(int(lattice.stop[arc])):
                yield (int(lattice.piece[arc]), *rest), share * lattice.share[arc]

    exact = dict(paths(0))
    assert math.isclose(sum(exact.values()), 1)
    n = 4000
    found = segmentations.sample_texts(["thes"] * n, np.arange(n, dtype=np.uint64), segmentations.Words(pieces), 2)
    for rank in (0, 1):
        seen = Counter(tuple(rows[rank][0].tolist()) for rows in found)
        for path, share in exact.items():
            if rank:
                share = sum(exact[o] * share / (1 - exact[o]) for o in exact if o != path)
            assert abs(seen[path] / n - share) < 4 * math.sqrt(share * (1 - share) / n) + 1e-3
    every = segmentations.sample_texts(["thes"], np.zeros(1, np.uint64), segmentations.Words(pieces), 50)[0]
    assert {tuple(ids.tolist()) for ids, _, _ in every} == set(exact)


def test_lattice_takes_little_room():
    lattice = segmentations.build_lattice(["▁these", "▁words"], segmentations.load_pieces(segmentations.default_model()))
    assert sum(x.nbytes for x in lattice if len(x) == len(lattice.start)) <= 24 * len(lattice.start)


def test_known_words_do_not_change_samples(monkeypatch):
    monkeypatch.setattr(segmentations, "MOST_PLACES", 30)
    pieces = segmentations.load_pieces(segmentations.default_model())
    known = segmentations.Words(pieces)
    for i, text in enumerate(["one two one", "", "three two \u4e00\U0001f600", "one  more, two\nlines", "three"]):
        key = np.array([i], np.uint64)
        kept, fresh = (segmentations.sample_texts([text], key, words, 3)[0] for words in (known, segmentations.Words(pieces)))
        assert [ids.tolist() for ids, _, _ in kept] == [ids.tolist() for ids, _, _ in fresh]
        assert all(segmentations.spelled_text(ids, pieces) == text for ids, _, _ in kept)


def test_segmentation_of_ever_new_words_takes_little_memory():
    # Made-up words, each of them new.
    pieces = segmentations.load_pieces(segmentations.default_model())
    known = segmentations.Words(pieces)
    tracemalloc.start()
    for block in range(8):
        texts = [" ".join(f"{chr(97 + i % 26)}er{block * 20_000 + i:x}tion" for i in range(first, first + 500)) for first in range(0, 20_000, 500)]
        found = segmentations.sample_texts(texts, np.arange(len(texts), dtype=np.uint64), known, 2)
        assert [len(rows) for rows in found] == [2] * len(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 130e6, most


def test_few_branches_of_long_texts_are_weighed():
    pieces = segmentations.load_pieces(segmentations.default_model())
    texts = ["these words are all well known to the model " * 500, "xqz " * 3, ""]
    keys = np.arange(3, dtype=np.uint64)
    kept = segmentations.sample_texts(texts, keys, segmentations.Words(pieces), 4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(segmentations, "FIRST_PLACES", 1 << 20)
        every = segmentations.sample_texts(texts, keys, segmentations.Words(pieces), 4)
    for some, all_ in zip(kept, every):
        assert [(ids.tolist(), a, b) for ids, a, b in some] == [(ids.tolist(), a, b) for ids, a, b in all_]


def test_words_keep_the_blanks_before_them():
    texts = ["a  b\n\n c \n   d ", "\n", " ", "", "x\n", "▁▁y z"]
    words = segmentations.split_words(texts).to_pylist()
    pattern = re.compile("▁*[^▁\n]+|\n|▁+")
    assert [w or [] for w in words] == [pattern.findall("▁" + t.replace(" ", "▁")) if t else [] for t in texts]
