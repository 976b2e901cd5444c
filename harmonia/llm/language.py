"""Language identification by averaged embeddings of hashed subwords.

A text is the average of the embeddings of its subwords of one to four bytes,
hashed into buckets; a linear softmax on it tells the language.  Embeddings and
softmax are trained together by stochastic gradient descent on a bounded sample
of labelled texts.  As both are linear, tasks need just one table of scores for
each bucket.  A temperature fitted on sampled texts that training left out makes
the score a probability, and a language that is more likely wrong than right is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.flat import row_blocks
from harmonia.llm.tables import Carried, read_table

UNKNOWN = "und"
# Labelled texts sampled for each language, about, whatever the size of the table.
TEXTS_PER_LANGUAGE = 500
ACCEPTED_SCORE = 0.5

BUCKETS = 1 << 16
DIMENSIONS = 16
EPOCHS = 4
RATE = 0.5
# Each sampled text is also learned with another one quoted in it, which takes this share.
QUOTED_SHARE = 0.35
# Bytes of the excerpts that are learned beside each whole text, so that short texts are known too.
EXCERPT_BYTES = (60, 15)

_FOLDED = np.full(256, 32, np.uint32)
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


def subword_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each subword length, the bucket of the subword at each byte; BUCKETS where there is none.

    A subword lies in one text and has no blank inside; all but letters counts as blank.
    """
    folded = _FOLDED[data]
    blank = folded == 32
    packed = np.zeros(len(data), np.uint32)
    inside = np.zeros(len(data), bool)
    for n in range(1, 5):
        packed = (packed << np.uint32(8)) | _shifted(folded, n - 1)
        bucket = ((packed * np.uint32(0x9E3779B1) + np.uint32(n)) * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype(np.int32)
        if n > 2:
            inside |= _shifted(blank, n - 2)
        bucket[inside | (blank & (n == 1)) | (blank & _shifted(blank, 1) & (n == 2))] = BUCKETS
        for back in range(1, n):
            ends = offsets[1:] - back
            bucket[ends[ends >= offsets[:-1]]] = BUCKETS
        yield bucket


def _shifted(x: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros_like(x)
    out[: len(x) - n] = x[n:]
    return out


class Languages(NamedTuple):
    """A trained model: names, and each bucket's scores divided by the temperature."""

    names: list[str]
    scores: np.ndarray
    bias: np.ndarray

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row of probabilities of all languages for each text."""
        sums = np.zeros((len(offsets) - 1, self.scores.shape[1]))
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            for bucket in subword_buckets(data, offsets):
                sums[full] += np.add.reduceat(self.scores[bucket], offsets[full], axis=0)
        return _softmax(sums[:, :-1] / np.maximum(sums[:, -1:], 1) + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _bags(texts: DataFrame) -> DataFrame:
    """Buckets and their shares for each labelled text (lang, text) and for excerpts of it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, buckets, shares = [], [], []
            for first, last, data, offsets in row_blocks(batch.column(1)):
                for i in range(last - first):
                    text = data[offsets[i] : offsets[i + 1]]
                    at = int(text.sum(dtype=np.int64)) % max(1, len(text) - max(EXCERPT_BYTES))
                    for part in (text, *(text[at : at + n] for n in EXCERPT_BYTES)):
                        bucket = np.concatenate(list(subword_buckets(part, np.array([0, len(part)]))))
                        bucket, n = np.unique(bucket[bucket < BUCKETS], return_counts=True)
                        if len(bucket):
                            langs.append(batch.column(0)[first + i].as_py())
                            buckets.append(bucket)
                            shares.append((n / n.sum()).astype(np.float32))
            yield pa.record_batch(
                {
                    "lang": pa.array(langs, pa.string()),
                    "buckets": pa.array(buckets, pa.list_(pa.int32())),
                    "shares": pa.array(shares, pa.list_(pa.float32())),
                }
            )

    return texts.select("lang", "text").mapInArrow(scan, "lang string, buckets array<int>, shares array<float>")


def train_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> Languages:
    """Learn from ``docs`` (doc_id, text, lang) to tell the languages that lang names.

    Rows with a null lang or text teach nothing.  About ``per_language`` texts of
    each language are drawn by the hash of their doc_id, and only their subword
    counts reach the driver, each at most as many as there are buckets.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return Languages([], np.zeros((BUCKETS + 1, 1)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / (1 << 30) < F.element_at(share, F.col("lang"))
    rows = _bags(known.where(drawn)).toArrow().sort_by([("lang", "ascending")])
    names = sorted(counts)
    label = np.array([names.index(x) for x in rows["lang"].to_pylist()], np.int64)
    bags = [
        (b.values.to_numpy(), s.values.to_numpy().astype(np.float64)) for b, s in zip(rows["buckets"], rows["shares"])
    ]
    rng = np.random.default_rng(4)
    for i, j in enumerate(rng.permutation(len(bags)).tolist()):
        parts = ((bags[i], 1 - QUOTED_SHARE), (bags[j], QUOTED_SHARE))
        bags.append((np.concatenate([b for (b, _), _ in parts]), np.concatenate([s * part for (_, s), part in parts])))
    label = np.tile(label, 2)
    order = rng.permutation(len(bags))
    fit, left_out = order[len(order) // 5 :], order[: len(order) // 5]

    embeddings = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    softmax, bias = np.zeros((DIMENSIONS, len(names))), np.zeros(len(names))
    steps = EPOCHS * len(fit)
    for step, i in enumerate(np.concatenate([rng.permutation(fit) for _ in range(EPOCHS)])):
        bucket, share_ = bags[i]
        mean = share_ @ embeddings[bucket]
        error = _softmax(mean @ softmax + bias)
        error[label[i]] -= 1
        rate = RATE * (1 - step / steps)
        back = softmax @ error
        softmax -= rate * np.outer(mean, error)
        bias -= rate * 0.1 * error
        # A share is tiny in a long text; its square root keeps rare subwords learning.
        embeddings[bucket] -= rate * np.sqrt(share_)[:, None] * back
    scores = embeddings @ softmax
    raw = np.array([share_ @ scores[bucket] + bias for bucket, share_ in (bags[i] for i in left_out)])
    temperature = _temperature(raw.reshape(-1, len(names)), label[left_out])
    table = np.zeros((BUCKETS + 1, len(names) + 1))
    table[:-1, :-1] = scores / temperature
    table[:-1, -1] = 1
    return Languages(names, table, bias / temperature)


def _temperature(raw: np.ndarray, label: np.ndarray) -> float:
    """The divisor of raw scores that makes the left-out labels most likely."""
    if not len(raw):
        return 1.0
    loss = {t: -np.log(_softmax(raw / t)[np.arange(len(label)), label] + 1e-12).mean() for t in np.geomspace(0.02, 5, 60)}
    return float(min(loss, key=loss.get))


def language_of(model: Languages, text: Column) -> Column:
    """A struct column: lang (``und`` for null texts and those without letters), score and accepted."""
    broadcast = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, _, data, offsets in row_blocks(texts):
            found = broadcast.value.probabilities(data, offsets)
            best.append(found.argmax(axis=1))
            score.append(found.max(axis=1))
        names = pa.array(broadcast.value.names, pa.string())
        return pa.StructArray.from_arrays(
            [names.take(pa.array(np.concatenate(best))), pa.array(np.concatenate(score))], ["lang", "score"]
        )

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    found = identify(text) if model.names else unknown
    found = F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(unknown)
    return F.struct(found["lang"].alias("lang"), found["score"].alias("score"), (found["score"] >= ACCEPTED_SCORE).alias("accepted"))


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language is rejected: no letters, or more likely wrong than right."""
    model = train_languages(docs.select("doc_id", "text", "lang"))
    carried = Carried(docs, "text")
    return carried.restored(carried.table.withColumn("language", language_of(model, F.col("text"))).where("language.accepted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text of the documents table, learned from four fifths of its labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text")).alias("language")).select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )
