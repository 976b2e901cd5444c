"""Token ids of texts, encoded word by word with a tokenizer that drops white space."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from harmonia.llm.byte_pairs import byte_characters
from harmonia.llm.flat import Remembered, flat_texts, row_blocks

# Most bytes of text whose ids a task holds at once.
BLOCK_BYTES = 1 << 21

# Words of Latin-1 letters and ASCII signs, but for the apostrophe and "<", which may begin more than a sign.
_LATIN = re.compile("[!-&(-/:;=-~À-ÖØ-öø-ÿ]+")
_LATIN_PIECES = re.compile("[a-zß-öø-ÿ]+|[^a-zß-öø-ÿ]+")


def id_type(tokenizer_file: str) -> str:
    """The smallest unsigned little-endian type that holds all ids of a tokenizer."""
    return "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"


class WordIds(Remembered):
    """The ids of each word met so far, as bytes; new words go through the tokenizer's own steps.

    Words are what ASCII white space separates.  The tokenizer must give a text the
    ids of its words end to end; one that keeps white space is refused.
    """

    most = 500_000

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.type = id_type(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        whole = self.tokenizer.encode(" one  two\nthree", add_special_tokens=False).ids
        if whole != [i for w in ("one", "two", "three") for i in self.tokenizer.encode(w, add_special_tokens=False).ids]:
            raise ValueError("the tokenizer doesn't encode words apart from white space")
        latin = [c for c in map(chr, range(0x21, 0x100)) if _LATIN.fullmatch(c)]
        characters = byte_characters()
        self.spelled = {ord(c): "".join(characters[b] for b in c.encode()) for c in latin if not c.isascii()}
        # Whether Latin words pass the first steps as runs of lower-case letters and of signs, so that these can be skipped.
        probe = "".join(f"a{c}{c}B{c}" for c in latin)
        self.latin = self._pieces(probe) == self._latin_pieces(probe) and not any(map(_LATIN.fullmatch, self.special))

    def _pieces(self, text: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _latin_pieces(self, text: str) -> list[str]:
        pieces = _LATIN_PIECES.findall(text.lower())
        return pieces if text.isascii() else [piece.translate(self.spelled) for piece in pieces]

    def find(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if self.latin and _LATIN.fullmatch(text):
            pieces = self._latin_pieces(text)
        elif any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.type).tobytes()
        else:
            pieces = self._pieces(text)
        tokenize = self.tokenizer.model.tokenize
        return np.array([token.id for piece in pieces for token in tokenize(piece)], self.type).tobytes()

    def encode(self, text: bytes) -> bytes:
        self.make_room()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def encoded_texts(texts: pa.Array, tokenizer_file: str, end_id: int) -> Iterator[bytes]:
    """The ids of each text and then ``end_id``, for use inside a task."""
    words = _word_ids(tokenizer_file)
    end = np.array([end_id], words.type).tobytes()
    data, offsets = flat_texts(texts)
    data = memoryview(data)
    return (words.encode(bytes(data[i:j])) + end for i, j in zip(offsets[:-1], offsets[1:]))


def id_batches(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """The ids of batches of doc_id and text, in parts, as an Arrow batch may hold many long texts."""
    for batch in batches:
        for first, last, _, _ in row_blocks(batch.column(1), BLOCK_BYTES):
            part = batch.slice(first, last - first)
            ids = pa.array(encoded_texts(part.column(1), tokenizer_file, end_id), pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id`` and the ids of each text and then ``end_id``, as the bytes of :func:`id_type`; null counts as empty."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: id_batches(batches, tokenizer_file, end_id), f"doc_id {doc_type}, ids binary"
    )
