"""Language-model scores by logistic context mixing.

Every word has a hashed code of ``BITS`` bits. Bit by bit, predictors for
several hashed contexts (none, the word before, the word before that, and how
the bits repeat those two) say how likely a one is, from counts over all training documents. A gated
mixer adds up their log odds: each bit position has its own weights, which are
refined after every segment of a text. Within a code, words are told apart by
their corpus counts, so a text's score is a true probability.

Word counts grow with the corpus and never gather in one place: documents are
read in blocks, each block's own words are joined with their corpus counts, and
only the tables of bit counts, whose size is fixed, are shared with every task.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysignal.llm.common import ids_and_texts, numbered, stored, words

BITS = 12
CONTEXTS = 4
#: Values that a neighbouring word is hashed to.
HASHED = 256
#: Counters per context, and how many of them travel in one row.
SLOTS, PART = HASHED << BITS, 1 << 16
#: Neighbouring rows of the table that are scored together.
BLOCK_ROWS = 2_048
#: Weight of an unseen word, in occurrences.
UNSEEN = 0.1
#: How many observations a context needs to count as much as the more general one it refines.
TRUST = 20.0
FIRST_WEIGHTS = np.array([-0.4, 0.7, 0.7, 0.5], np.float32)
LEARNING_RATE = 1.0
SEGMENT = 64
#: Tokens whose bits are held in memory at once.
TOKENS_AT_ONCE = 1 << 15

END = b""


def tokens(text: str) -> list[bytes]:
    """Words with A-Z in lower case, then the end of the text."""
    return [*words(text), END]


def _slots(code: np.ndarray, before: np.ndarray, earlier: np.ndarray) -> Iterator[np.ndarray]:
    """For each context, the counter of each bit of each word.

    A counter stands for the bits of the word so far together with the context:
    nothing, a hash of the word before, a hash of the word before that, or
    whether the bits repeat those two words and how these would go on.
    """
    bits = np.arange(BITS, dtype=np.int32)
    code, before, earlier = (a.astype(np.int32)[:, None] & (1 << BITS) - 1 for a in (code, before, earlier))
    so_far = code >> (BITS - bits)
    node = 1 << bits | so_far
    yield node
    yield (before & HASHED - 1) << BITS | node
    yield (earlier & HASHED - 1) << BITS | node
    repeats = 0
    for word in (before, earlier):
        goes_on = 1 + (word >> (BITS - 1 - bits) & 1)
        repeats = repeats * 3 + np.where((word >> (BITS - bits)) == so_far, goes_on, 0)
    yield repeats * BITS + bits


def _contexts(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the word before and the one before that; zero across the start of a text."""
    before, earlier = np.zeros_like(hashes), np.zeros_like(hashes)
    before[1:], earlier[2:] = hashes[:-1], hashes[:-2]
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    before[starts] = earlier[starts] = 0
    seconds = starts[ends - starts > 1] + 1
    earlier[seconds] = 0
    return before, earlier


def _ones(code: np.ndarray) -> np.ndarray:
    return code.astype(np.int32)[:, None] >> (BITS - 1 - np.arange(BITS, dtype=np.int32)) & 1


def gather(docs: DataFrame) -> DataFrame:
    """What the corpus says: rows of (block, word, n) and parts of the tables of bit counts.

    ``docs`` has ``doc_id``, ``text``, ``train`` and ``block``, rows of a block
    in sequence. Words of documents that aren't trained on come with n = 0.
    """
    schema = pa.schema([("block", pa.int64()), ("word", pa.binary()), ("n", pa.int64()), ("part", pa.int32()), ("counts", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((CONTEXTS * SLOTS, 2), np.int32)
        counters, one = table.reshape(CONTEXTS, -1), np.int32(1)
        seen: Counter[bytes] = Counter()
        current = None

        def of_block() -> pa.RecordBatch:
            n = len(seen)
            columns = [pa.array([current] * n, pa.int64()), pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())]
            return pa.RecordBatch.from_arrays([*columns, pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], schema=schema)

        for large in batches:
            for at in range(0, large.num_rows, 64):
                batch = large.slice(at, 64)
                hashes, ends, total = [], [], 0
                for text, train, block in zip(*(batch[c].to_pylist() for c in ("text", "train", "block")), strict=True):
                    if block != current:
                        if seen:
                            yield of_block()
                        seen, current = Counter(), block
                    own = tokens(text)
                    if train:
                        seen.update(own)
                        hashes.append(np.fromiter(map(zlib.crc32, own), np.uint32, len(own)))
                        total += len(own)
                        ends.append(total)
                    else:
                        seen.update(dict.fromkeys(own, 0))
                if hashes:
                    word = np.concatenate(hashes)
                    code = (word & np.uint32((1 << BITS) - 1)).astype(np.int64)
                    bit = _ones(code)
                    for k, slot in enumerate(_slots(code, *_contexts(word, np.array(ends)))):
                        np.add.at(counters[k], (slot << 1 | bit).ravel(), one)
        if current is not None:
            yield of_block()
            for part in range(0, CONTEXTS * SLOTS, PART):
                piece = table[part : part + PART]
                if piece.any():
                    row = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64())]
                    row += [pa.array([part // PART], pa.int32()), pa.array([piece.tobytes()], pa.binary())]
                    yield pa.RecordBatch.from_arrays(row, schema=schema)

    return docs.mapInArrow(count, "block long, word binary, n long, part int, counts binary")


def bit_log_odds(gathered: DataFrame) -> np.ndarray:
    """The summed tables as log odds of a one: a fixed number of bytes."""

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(2 * PART, np.float32)
        for counts in parts["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.int32)
        return pa.table({"part": parts["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    parts = gathered.where("part is not null").select("part", "counts")
    summed = parts.groupBy("part").applyInArrow(add, "part int, counts binary")
    table = np.zeros((CONTEXTS * SLOTS, 2), np.float32)
    for row in summed.toLocalIterator():
        table[row.part * PART : (row.part + 1) * PART] = np.frombuffer(row.counts, np.float32).reshape(-1, 2)
    return log_odds_of(table.reshape(CONTEXTS, SLOTS, 2))


def log_odds_of(counts: np.ndarray) -> np.ndarray:
    """Log odds of a one for each counter; words' contexts fall back on the odds without context."""
    seen = counts.sum(axis=2)
    odds = np.empty((CONTEXTS, SLOTS), np.float32)
    general = np.float32(0.5)
    for k in range(CONTEXTS):
        chance = np.clip((counts[k, :, 1] + TRUST * general) / (seen[k] + TRUST), 1e-5, 1 - 1e-5)
        odds[k] = np.log(chance / (1 - chance))
        general = np.tile(chance[: 1 << BITS], HASHED) if k == 0 else general if k == 1 else np.float32(0.5)
    return odds


def code_log10(word: np.ndarray, ends: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """For each text, the log10 probability of its words' codes."""
    result = np.zeros(len(ends))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    sizes = ends - starts
    before, earlier = _contexts(word, ends)
    by_size = np.argsort(sizes, kind="stable")
    groups = np.cumsum(sizes[by_size]) // TOKENS_AT_ONCE
    for texts in np.split(by_size, np.flatnonzero(np.diff(groups)) + 1):
        weights = np.tile(FIRST_WEIGHTS, (len(texts), BITS, 1))
        for segment in range(0, int(sizes[texts].max()), SEGMENT):
            left = np.flatnonzero(sizes[texts] > segment)
            lengths = np.minimum(sizes[texts[left]] - segment, SEGMENT)
            first = np.cumsum(lengths) - lengths
            at = np.arange(lengths.sum()) + np.repeat(starts[texts[left]] + segment - first, lengths)
            code = (word[at] & np.uint32((1 << BITS) - 1)).astype(np.int64)
            inputs = np.stack([log_odds[k][slot] for k, slot in enumerate(_slots(code, before[at], earlier[at]))], axis=2)
            owner = np.repeat(left, lengths)
            odds = np.clip(np.einsum("tbk,tbk->tb", inputs, weights[owner]), -14, 14)
            one = 1 / (1 + np.exp(-odds))
            bit = _ones(code)
            chance = np.where(bit, one, 1 - one).prod(axis=1, dtype=np.float64)
            result[texts[left]] += np.add.reduceat(np.log10(chance), first)
            slope = np.add.reduceat((bit - one).astype(np.float32)[..., None] * inputs, first, axis=0)
            weights[left] += LEARNING_RATE / SEGMENT * slope
    return result


def score(docs: DataFrame, train: Column) -> DataFrame:
    """Each document with its score under a model of the documents where ``train`` holds.

    Returns ``doc_id``, ``train``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (word counts alone), ``score`` (log10 probability of the
    text) and ``bits_per_byte``. Null texts count as empty, which leaves the
    end as their only token. ``docs`` must be a stored table.
    """
    spark = docs.sparkSession
    blocks = numbered(ids_and_texts(docs), "row").select(
        "doc_id",
        "text",
        F.coalesce(train, F.lit(True)).alias("train"),
        F.expr(f"row div {BLOCK_ROWS}").alias("block"),
    )
    gathered = stored(gather(blocks), "corpus-counts")
    same_word = Window.partitionBy("word")
    counts = stored(
        gathered.where("word is not null").select(
            "block", "word", F.sum("n").over(same_word).alias("n"), (F.row_number().over(same_word.orderBy("block")) == 1).alias("first")
        ),
        "word-counts",
    )
    by_code = (
        counts.where("first and n > 0")
        .groupBy(F.crc32("word").bitwiseAND(F.lit((1 << BITS) - 1)).alias("code"))
        .agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    )
    totals = np.zeros((1 << BITS, 2))
    for row in by_code.collect():
        totals[row.code] = row.n, row.kinds
    shared = spark.sparkContext.broadcast((bit_log_odds(gathered), totals))

    def apply(texts: pa.Table, counts: pa.Table) -> pa.Table:
        table, totals = shared.value
        everything, kinds = totals.sum(axis=0)
        # A block that two tasks have read has some words twice, with the same total.
        known = dict(zip(counts["word"].to_pylist(), counts["n"].to_pylist()))
        place = {w: i for i, w in enumerate(known)}
        n = np.array(list(known.values()), float)
        crc = np.fromiter(map(zlib.crc32, place), np.uint32, len(place))
        in_code = totals[crc & np.uint32((1 << BITS) - 1)]
        base = np.log10((n + UNSEEN) / (everything + UNSEEN * (kinds + 1)))
        within = np.log10((n + UNSEEN) / (in_code[:, 0] + UNSEEN * (in_code[:, 1] + 1)))
        rows = [tokens(t) for t in texts["text"].to_pylist()]
        sizes = np.array([len(r) for r in rows])
        ends = np.cumsum(sizes)
        at = np.concatenate([np.fromiter(map(place.__getitem__, r), np.int64, len(r)) for r in rows])
        sums = lambda values: np.add.reduceat(values[at], ends - sizes)
        score = sums(within) + code_log10(crc[at], ends, table)
        size = np.array([max(1, len(t.as_buffer())) for t in texts["text"]])
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "train": texts["train"],
                "n_tokens": sizes,
                "n_known": sums((n > 0).astype(np.int64)),
                "train_tokens": np.full(len(rows), int(everything)),
                "base_score": sums(base),
                "score": score,
                "bits_per_byte": -score * np.log2(10) / size,
            }
        )

    result = "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return blocks.groupBy("block").cogroup(counts.select("block", "word", "n").groupBy("block")).applyInArrow(apply, result)
