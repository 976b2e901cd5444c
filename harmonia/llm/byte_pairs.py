"""Byte-level BPE ids of texts, with the character each one starts in, and their way back to bytes.

The tokenizers library merges characters, so each byte stands as one printable
character while it works.  Texts are cut before single spaces, where no match of
the split pattern can go on, and ids of short parts are remembered, as most recur.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from harmonia.llm.flat import Remembered, row_blocks
from harmonia.llm.tables import read_table

# What is merged apart from the rest of a text: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The longest part in characters whose ids a task remembers.
LONGEST_PART = 48
# Most bytes of text whose ids a task holds at once.
BLOCK_BYTES = 1 << 20

_BEFORE_WORDS = re.compile(r"(?<=\S)(?= \S)")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable in Latin-1, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


def load_ranks(ranks_file: str) -> dict[bytes, int]:
    """Tokens and their ids from a file of base64 tokens and ranks, one pair a line."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that joins neighbours whose union has the lowest rank first, as these ranks mean."""
    characters = byte_characters()
    spelled = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [
        (spelled[token[:i]], spelled[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    vocabulary = {spelled[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer


class PartIds(Remembered):
    """The ids of the parts of texts met so far, as 32-bit integers."""

    def __init__(self, ranks_file: str):
        super().__init__()
        # Spark already runs a task for each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ranks = load_ranks(ranks_file)
        self.tokenizer = byte_tokenizer(ranks)
        self.characters = dict(enumerate(byte_characters()))
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]

    most = 150_000

    def __missing__(self, part: str) -> bytes:
        return super().__missing__(part) if len(part) <= LONGEST_PART else self.find(part)

    def find(self, part: str) -> bytes:
        word = part.removeprefix(" ")
        if word.isalpha():
            # One match of the pattern, which goes to the merges at once.
            spelled = part.encode().decode("latin-1").translate(self.characters)
            found = [token.id for token in self.tokenizer.model.tokenize(spelled)]
        elif word[-1:] in (",", ".") and word[:-1].isalpha():
            return self[part[:-1]] + self[word[-1]]
        else:
            found = self.tokenizer.encode(part, add_special_tokens=False).ids
        return np.array(found, np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        self.make_room()
        return b"".join(map(self.__getitem__, _BEFORE_WORDS.split(text)))


@lru_cache(maxsize=1)
def _part_ids(ranks_file: str) -> PartIds:
    return PartIds(ranks_file)


@lru_cache(maxsize=1)
def _tokens(ranks_file: str) -> dict[int, bytes]:
    return {rank: token for token, rank in load_ranks(ranks_file).items()}


def _starts(ids: np.ndarray, sizes: np.ndarray, data: np.ndarray, first_byte: np.ndarray) -> np.ndarray:
    """The character of its text in which each token starts; ``first_byte`` is where the token's text starts."""
    character = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
    place = np.cumsum(sizes[ids], dtype=np.int64) - sizes[ids]
    return character[place] - character[first_byte]


def bytes_of_ids(ids: Column, ranks_file: str) -> Column:
    """The bytes that token ids stand for.

    Ids cut out of a text may start or end inside a character; their bytes are kept
    as they are.  Null ids give null, and an id that the file lacks is an error.
    """

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        token = _tokens(ranks_file).__getitem__
        return pa.array([None if row is None else b"".join(map(token, row)) for row in _id_rows(rows)], pa.binary())

    return decode(ids)


def text_of_ids(ids: Column, ranks_file: str) -> Column:
    """The text that token ids stand for, with U+FFFD for what is left of a character split at either end."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        token = _tokens(ranks_file).__getitem__
        return pa.array(
            [None if row is None else b"".join(map(token, row)).decode("utf-8", "replace") for row in _id_rows(rows)],
            pa.string(),
        )

    return decode(ids)


def _id_rows(rows: pa.Array):
    """The lists of a column one by one, so that few of their integers are Python objects at once."""
    for row in rows:
        yield row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else None


def id_batches(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    """The ids and starts of batches of doc_id and text, in parts, as an Arrow batch may hold many long texts."""
    parts = _part_ids(ranks_file)
    for batch in batches:
        for first, last, data, offsets in row_blocks(batch.column(1), BLOCK_BYTES):
            rows = batch.slice(first, last - first)
            found = [parts.encode(t or "") for t in rows.column(1).to_pylist()]
            n = np.array([len(ids) // 4 for ids in found])
            ids = np.frombuffer(b"".join(found), np.int32)
            starts = _starts(ids, parts.sizes, data, np.repeat(offsets[:-1], n)) if len(ids) else ids
            ends = np.append(0, np.cumsum(n)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, x) for x in (ids, starts)]
            yield pa.RecordBatch.from_arrays([rows.column(0), *lists], ["doc_id", "ids", "starts"])


def encoded_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """The token ids of every row of ``docs`` (doc_id, text; others are ignored): doc_id, ids, starts.

    ``starts`` counts characters from 0; the tokens of one split character all start in it.
    A null text has no tokens, like an empty one.  Rows are encoded one by one: repeated
    rows, null ids and an empty table come out as they are.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: id_batches(batches, ranks_file), f"doc_id {doc_type}, ids array<int>, starts array<int>"
    )


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the bytes that the ids give back."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = encoded_texts(read_table(spark, data_dir, "documents"), ranks_file)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bytes_of_ids(F.col("ids"), ranks_file), 256).alias("decoded_sha256"),
    )
