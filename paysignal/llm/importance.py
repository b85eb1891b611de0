"""Draw documents that resemble a target text, by importance weights of hashed words.

Every run of up to ``longest`` words is a feature, counted in one of a fixed
number of buckets. A bucket gains weight where the target uses it more than the
documents do. A document's score is the sum of its features' gains plus noise
that depends on its id and a seed only, so taking the highest scores samples
documents in proportion to how likely the target would hold them.

Buckets are CRC-32 values. A CRC is linear: each byte contributes a value that
depends only on the byte and its distance from the end. These contributions are
looked up for all words of a block at once and combined by exclusive or; spans
longer than the table are folded block by block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysignal.llm.common import LOWER, slices, stored
from paysignal.operators.model import global_rank

BUCKETS = 10_000
#: Words that a document needs to take part in the draw.
MIN_WORDS = 20
#: Gains are kept in thousandths, so that sums don't depend on their order.
UNIT = 1000
#: Distances from the end that the table covers.
REACH = 64
#: Bytes of text looked up at a time.
BLOCK = 1 << 20

# Letters and digits; every byte of a character beyond ASCII counts as a letter.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _position_table() -> np.ndarray:
    """What each byte contributes to a CRC-32, by its distance from the end."""
    table = np.zeros((REACH, 256), np.uint32)
    start = zlib.crc32(b"\0")
    table[0] = [zlib.crc32(bytes([b])) ^ start for b in range(256)]
    for distance in range(1, REACH):
        before = table[distance - 1]
        table[distance] = (before >> np.uint32(8)) ^ table[0][before & np.uint32(0xFF)]
    return table


TABLE = _position_table()
LENGTH_CONSTANTS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def _linear(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The part of each span's CRC that depends on its bytes; spans are at most ``REACH`` long and not empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    ends = np.cumsum(lengths)
    flat = np.arange(ends[-1])
    distance = np.repeat(ends, lengths) - 1 - flat
    value = data[flat + np.repeat(starts - ends + lengths, lengths)]
    return np.bitwise_xor.reduceat(TABLE[distance, value], ends - lengths)


def crc32(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``; no span is empty, and spans may overlap."""
    first = (lengths - 1) % REACH + 1
    value = _linear(data, starts, first)
    at, end = starts + first, starts + lengths
    left = np.flatnonzero(at < end)
    while len(left):  # the value so far is carried over the next block
        carried = value[left]
        value[left] = _linear(data, at[left], np.full(len(left), REACH))
        for byte in range(4):
            value[left] ^= TABLE[REACH - 1 - byte, (carried >> np.uint32(8 * byte)) & np.uint32(0xFF)]
        at[left] += REACH
        left = left[at[left] < end[left]]
    constants = LENGTH_CONSTANTS[np.minimum(lengths, REACH)]
    for i in np.flatnonzero(lengths > REACH):
        constants[i] = zlib.crc32(bytes(int(lengths[i])))
    return value ^ constants


def buckets(text: str | None, longest: int) -> tuple[int, np.ndarray]:
    """The number of words in a text, and the buckets of all its features."""
    data = np.frombuffer((text or "").encode().translate(LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(IS_WORD[data], prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    n = len(starts)
    if longest > 1 and n:  # words joined by one space each
        data = np.frombuffer(b" ".join(data[s : s + size].tobytes() for s, size in zip(starts, lengths)), np.uint8)
        starts = np.cumsum(lengths + 1) - lengths - 1
    found = []
    for size in range(1, min(longest, n) + 1):
        first = starts[: n - size + 1]
        span = starts[size - 1 :] + lengths[size - 1 :] - first
        cuts = np.flatnonzero(np.diff(np.cumsum(span) // BLOCK)) + 1
        parts = zip(np.split(first, cuts), np.split(span, cuts))
        found += [crc32(data, a, b) % np.uint32(BUCKETS) for a, b in parts]
    return n, np.concatenate(found) if found else np.zeros(0, np.uint32)


def bucket_counts(texts: DataFrame, longest: int = 1) -> DataFrame:
    """``bucket`` and ``n``, the number of features in it, over all rows of ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(buckets(text.as_py(), longest)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1) -> np.ndarray:
    """How much weight a feature in each bucket adds, in thousandths; one number per bucket."""
    own, wanted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for counts, texts in ((own, docs), (wanted, target)):
        for row in bucket_counts(texts, longest).collect():  # one row a bucket at most
            counts[row.bucket] = row.n
    ratio = (wanted + 1) * (own.sum() + BUCKETS) / ((own + 1) * (wanted.sum() + BUCKETS))
    return np.floor(UNIT * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, one row per document; a null text has no words."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for batch in slices(large, "text"):
                found = [buckets(text.as_py(), longest) for text in batch["text"]]
                columns = [
                    batch["doc_id"],
                    pa.array([n for n, _ in found], pa.int64()),
                    pa.array([len(own) for _, own in found], pa.int64()),
                    pa.array([int(gains[own].sum()) for _, own in found], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(add_up, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-UNIT * F.log(-F.log((drawn + 0.5) / 2.0**32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, longest: int = 1) -> DataFrame:
    """Every document with its ``score``, and its ``rank`` if it is drawn.

    ``percent`` of the documents with at least ``MIN_WORDS`` words are drawn,
    those with the highest scores; equal scores go to the lesser id, and a row
    without an id comes last. Texts without words weigh nothing. Columns other
    than ``doc_id`` and ``text`` are not read.
    """
    weighed = stored(weigh(docs, bucket_gains(docs, target, longest), longest), "weights")
    scored = weighed.withColumns({"score": F.col("weight") + noise(seed), "_able": F.col("n_words") >= MIN_WORDS})
    wanted = weighed.where(F.col("n_words") >= MIN_WORDS).count() * percent // 100
    order = [F.col("_able").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = global_rank(scored, order, "_place")
    drawn = F.col("_able") & (F.col("_place") <= wanted)
    return placed.withColumn("rank", F.when(drawn, F.col("_place"))).drop("_able", "_place")
