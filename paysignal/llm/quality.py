"""Text quality from a byte-level convolutional network in numpy.

A text is read as overlapping chunks of bytes that cover all of it. Learned
filters score every chunk, the highest score of each filter is kept, and these
maxima combine into one probability. Only the chunks that win a filter carry a
gradient, which keeps training cheap enough for a few thousand whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paysignal.llm.common import ids_and_texts

CHUNK, STEP = 16, 8
FILTERS, CHANNELS = 32, 8
#: Distances at which a repeated byte sequence marks its bytes, an input channel of its own.
ECHOES = range(2, 14)
#: Labelled texts that a model is fitted on at most, in order of a hash of their id.
TRAINING_TEXTS = 2_000
PASSES, BATCH, RATE = 12, 32, 0.01
#: Longest stretch of a text that is held as chunks at once.
STRETCH = 1 << 18


@dataclass
class ChunkNetwork:
    """``bytes``: a vector for each byte value; ``filters``: on a chunk's vectors; ``output``: on the filters' maxima."""

    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> ChunkNetwork:
        draw = np.random.default_rng(seed).standard_normal
        size = CHUNK * (CHANNELS + 1)
        return cls(
            *(
                a.astype(np.float32)
                for a in (
                    draw((256, CHANNELS)) * 0.5,
                    draw((size, FILTERS)) / np.sqrt(size),
                    np.zeros(FILTERS),
                    draw(FILTERS) * 0.3,
                    np.zeros(1),
                )
            )
        )

    def chunks(self, data: np.ndarray, echo: np.ndarray) -> np.ndarray:
        inputs = np.concatenate([self.bytes[data], echo[:, None]], axis=1)
        width = CHANNELS + 1
        count = (len(data) - CHUNK) // STEP + 1
        return np.lib.stride_tricks.as_strided(
            inputs, (count, CHUNK * width), (STEP * width * inputs.itemsize, inputs.itemsize), writeable=False
        )

    def maxima(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest score over the whole text, and where its chunk starts."""
        data, echo = padded(text)
        best = np.full(FILTERS, -np.inf, np.float32)
        where = np.zeros(FILTERS, np.int64)
        for at in range(0, len(data) - CHUNK + 1, STRETCH):
            part = slice(at, at + STRETCH + CHUNK - STEP)
            if len(data[part]) < CHUNK:
                break
            scores = self.chunks(data[part], echo[part]) @ self.filters
            top = scores.argmax(axis=0)
            value = scores[top, np.arange(FILTERS)]
            where = np.where(value > best, at + top * STEP, where)
            best = np.maximum(best, value)
        return best, where

    def probability(self, text: bytes) -> float:
        hidden = np.maximum(self.maxima(text)[0] + self.bias, 0)
        return float(1 / (1 + np.exp(-np.clip(hidden @ self.output + self.offset[0], -30, 30))))


def padded(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A text's bytes, filled with zeros to whole chunks, and which of them repeat a sequence just before."""
    length = max(CHUNK, -(-len(text) // STEP) * STEP)
    data = np.frombuffer(text.ljust(length, b"\0"), np.uint8)
    fours = np.frombuffer(b"".join((data.tobytes(), b"\0\0\0")), np.uint8).astype(np.uint32)
    fours = fours[:-3] | fours[1:-2] << 8 | fours[2:-1] << 16 | fours[3:] << 24
    echo = np.zeros(length, bool)
    for distance in ECHOES:
        echo[distance:] |= fours[distance:] == fours[:-distance]
    echo[len(text) :] = False
    return data, echo.astype(np.float32)


def fit(texts: list[bytes], targets: list[int], seed: int = 0) -> ChunkNetwork:
    """Adam on the log loss; the order of texts is shuffled with ``seed``."""
    net = ChunkNetwork.untrained(seed)
    names = list(net.__dataclass_fields__)
    moments = {n: [np.zeros_like(getattr(net, n)), np.zeros_like(getattr(net, n))] for n in names}
    shuffle, step = np.random.default_rng(seed), 0
    each_byte, width = np.arange(CHUNK), CHANNELS + 1
    steps = PASSES * -(-len(texts) // BATCH)
    for _ in range(PASSES):
        order = shuffle.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            grads = {n: np.zeros_like(getattr(net, n)) for n in names}
            batch = order[start : start + BATCH]
            for i in batch:
                best, where = net.maxima(texts[i])
                data, echo = padded(texts[i])
                hidden = np.maximum(best + net.bias, 0)
                error = 1 / (1 + np.exp(-np.clip(hidden @ net.output + net.offset[0], -30, 30))) - targets[i]
                back = error * net.output * (hidden > 0)
                grads["offset"] += error
                grads["output"] += error * hidden
                grads["bias"] += back
                at = where[:, None] + each_byte
                winners = np.concatenate([net.bytes[data[at]], echo[at][..., None]], axis=2).reshape(FILTERS, -1)
                grads["filters"] += winners.T * back
                to_bytes = (net.filters.T * back[:, None]).reshape(FILTERS, CHUNK, width)[..., :CHANNELS]
                np.add.at(grads["bytes"], data[at], to_bytes)
            step += 1
            rate = RATE * (1 - step / (steps + 1))
            for n in names:
                g, (m, v) = grads[n] / len(batch), moments[n]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                getattr(net, n)[...] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def score(docs: DataFrame, net: ChunkNetwork) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is good; null and empty texts are scored as blank."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [net.probability(text.as_buffer().to_pybytes()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return ids_and_texts(docs).mapInArrow(apply, "doc_id long, score double")
