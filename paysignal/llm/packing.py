"""Packing tokenised documents into training windows by best-fit decreasing.

A document longer than a window is first cut into full windows. What remains
of each document then goes, longest first, into the open window with the
tightest room for it, found in a segment tree over the remaining capacities.
Documents are dealt evenly into groups that are packed on their own, so the
work spreads over any number of tasks at the cost of one loose window a group.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysignal.llm.common import ids_and_texts, stored

WINDOW = 4096
#: The id that ends each document.
END_ID = 2
#: Pieces packed together, on average.
GROUP_PIECES = 2_000
#: Words whose ids each worker remembers, in about 250 MB; beyond that it starts anew.
CACHED_WORDS = 1_000_000
#: A character that the tokenizer keeps apart, put between words that are encoded in one call.
SEPARATOR = "\x01"

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words. Ids are little-endian unsigned 32-bit bytes.
    """

    def __init__(self, vocabulary: bytes):
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.known: dict[bytes, bytes] = {}
        (self.separator,) = self._encode(SEPARATOR)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, words: set[bytes]) -> None:
        mark = SEPARATOR.encode()
        for word in [w for w in words if mark in w]:
            self.known[word] = self._encode(word.decode()).tobytes()
            words.discard(word)
        if words:
            ids = self._encode(f" {SEPARATOR} ".join(w.decode() for w in words))
            ends = np.flatnonzero(ids == self.separator) * 4
            data = ids.tobytes()
            starts = [0, *(ends + 4).tolist()]
            for word, start, end in zip(words, starts, [*ends.tolist(), len(data)], strict=True):
                self.known[word] = data[start:end]

    def __call__(self, texts: list[str]) -> list[bytes]:
        rows = [text.encode().split() for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self._learn({word for row in rows for word in row if word not in self.known})
        return [b"".join(map(self.known.__getitem__, row)) for row in rows]


def worker_encoder(vocabulary: bytes) -> WordEncoder:
    """The encoder of this worker, kept from task to task with the words that it knows.

    Functions reach a worker with each task, and so do their modules' variables.
    Only a module registered in the worker itself outlasts a task.
    """
    kept = vars(sys.modules.setdefault("_kept_by_worker", ModuleType("_kept_by_worker")))
    if kept.get("vocabulary") != vocabulary:
        kept.update(vocabulary=vocabulary, encoder=WordEncoder(vocabulary))
    return kept["encoder"]


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Each document's ids, ended by ``END_ID``, as full windows and one shorter rest (see ``PIECES``).

    A null or empty text has the one id ``END_ID``. The vocabulary file is read
    here and sent to the workers, which need no access to it.
    """
    with open(tokenizer_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(vocabulary.value)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for large in batches:
            for at in range(0, large.num_rows, 256):
                batch = large.slice(at, 256)
                rows = []
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist()), strict=True):
                    ids += end
                    for start in range(0, len(ids), 4 * window):
                        piece = ids[start : start + 4 * window]
                        rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return ids_and_texts(docs).mapInArrow(cut, PIECES)


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree of how many there are.

    Node ``i`` has children ``2i`` and ``2i + 1``; leaves are capacities.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: dict[int, list[int]] = {}

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, capacity: int, number: int) -> None:
        self.at.setdefault(capacity, []).append(number)
        self._add(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Removes and returns (capacity, number) of the fullest window that still holds ``length``."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return capacity, self.at[capacity].pop()


def best_fit(lengths: list[int], window: int = WINDOW) -> tuple[list[int], list[int]]:
    """The number of the window and the offset in it of each piece."""
    numbers, offsets = [0] * len(lengths), [0] * len(lengths)
    windows, opened = OpenWindows(window), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = windows.take_tightest(lengths[i])
        if found is None:
            found, opened = (window, opened), opened + 1
        capacity, numbers[i] = found
        offsets[i] = window - capacity
        if capacity > lengths[i]:
            windows.put(capacity - lengths[i], numbers[i])
    return numbers, offsets


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` there."""
    pieces = stored(tokenised_pieces(docs, tokenizer_file, window), "token-pieces")
    groups = max(1, pieces.count() // GROUP_PIECES)

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        numbers, offsets = best_fit(table["length"].to_pylist(), window)
        first = table["pack"][0].as_py() << 32
        packed = table.drop(["pack"])
        packed = packed.append_column("sequence_id", pa.array([first + n for n in numbers], pa.int64()))
        return packed.append_column("offset", pa.array(offsets, pa.int64()))

    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("pack").applyInArrow(fill, f"{PIECES}, sequence_id long, offset long")


def vocabulary_file(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
