"""Toxicity by compression distance.

Two zstandard dictionaries are made, one of the character sequences that mark
toxic texts, one of those that mark ordinary texts. Each short window of a text
is compressed with both: where the toxic dictionary shortens it more, the
window holds toxic wording. The largest savings, and how much of the text they
make up, become a probability with weights calibrated on labelled texts that
the dictionaries have not seen.

Null texts count as empty and get a score like any other text. Without labelled
texts of both kinds nothing can be learned, and every text scores 0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from paysignal.llm.common import ids_and_texts

#: Labelled texts that a model is fitted on at most, in order of a hash of their id.
TRAINING_TEXTS = 5_000
WINDOW = 64
#: Length of the sequences that are counted, and the shortest match in a dictionary.
SEQUENCE = 5
#: A sequence marks a kind of text if this share of its texts has it, and so many at least.
LEAST_SHARE, LEAST_TEXTS = 0.01, 3
#: It must also take up so many times the room that it has elsewhere, and occur in so many times the share of texts.
DENSER, WIDER = 10, 2
#: Most of one text's room that a sequence counts for, so that a repeated line decides nothing; and what every sequence has elsewhere.
MOST_ROOM, LEAST_ROOM = 0.01, 2e-6
DICTIONARY_BYTES = 16_384
#: Ends every window and dictionary. Its match leaves no window incompressible, so lengths compare byte by byte.
ENDING = bytes(range(1, 9)) * 2
#: What a text is judged by: a constant and what :meth:`CompressionDistance.features` gives.
FEATURES = 6

_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r.,;:!?\"'()", b"abcdefghijklmnopqrstuvwxyz" + b" " * 15
)


def plain(text: str) -> bytes:
    """Lower-case letters A-Z, spaces for white space and punctuation, a space at both ends."""
    return b" " + text.encode().translate(_PLAIN) + b" "


def _sequences(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    count = max(0, len(data) - SEQUENCE + 1)
    codes = np.zeros(count, np.uint64)
    for k in range(SEQUENCE):
        codes = codes << np.uint64(8) | data[k : k + count]
    return codes


def _common_sequences(texts: list[bytes]) -> np.ndarray:
    """Sequences that enough texts have. None crosses from one word to the next: that is chance, and matches ordinary word endings."""
    codes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.unique(_sequences(t)) for t in texts)]), return_counts=True)
    codes = codes[counts >= max(LEAST_TEXTS, LEAST_SHARE * len(texts))]
    inner = [codes >> np.uint64(8 * k) & np.uint64(255) for k in range(1, SEQUENCE - 1)]
    return codes[np.all([c != ord(" ") for c in inner], axis=0)]


def _spread(codes: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each sequence's mean share of a text's room, and the share of texts that have it."""
    room, having = np.zeros(len(codes)), np.zeros(len(codes))
    for sequences in map(_sequences, texts if len(codes) else []):
        at = np.searchsorted(codes, sequences).clip(0, len(codes) - 1)
        found, counts = np.unique(at[codes[at] == sequences], return_counts=True)
        room[found] += np.minimum(counts / max(1, len(sequences)), MOST_ROOM)
        having[found] += 1
    return room / max(1, len(texts)), having / max(1, len(texts))


def typical_passages(texts: list[bytes], others: list[bytes]) -> bytes:
    """Dictionary content: stretches of ``texts`` of which every sequence is far rarer in ``others``."""
    codes = _common_sequences(texts)
    (room, having), (other_room, other_having) = _spread(codes, texts), _spread(codes, others)
    typical = codes[(room > DENSER * (other_room + LEAST_ROOM)) & (having > WIDER * other_having)]
    stretches: Counter[bytes] = Counter()
    for text in texts:
        edges = np.flatnonzero(np.diff(np.isin(_sequences(text), typical).astype(np.int8), prepend=0, append=0))
        stretches.update(text[a : b + SEQUENCE - 1] for a, b in edges.reshape(-1, 2))
    chosen: list[bytes] = []
    for stretch, count in sorted(stretches.items(), key=lambda s: (-len(s[0]), s[0])):
        if count >= max(2, LEAST_SHARE * len(texts) / 2.5) and not any(stretch in c for c in chosen):
            chosen.append(stretch)
    return b"\0".join(sorted(chosen, key=lambda s: stretches[s]))[-DICTIONARY_BYTES:]


def _windows(text: bytes) -> Iterator[list[bytes]]:
    """Windows cut between words that cover the whole text, some thousands at a time."""
    windows, start, end = [], 0, len(text)
    while start < end - 1:
        stop = end if start + WINDOW >= end else text.rfind(b" ", start + 1, start + WINDOW) + 1
        if not stop:
            stop = start + WINDOW
        windows.append(text[start:stop] + ENDING)
        start = stop - 1 if stop < end else end
        if len(windows) == 4096:
            yield windows
            windows = []
    if windows:
        yield windows


class CompressionDistance:
    """How many bytes a toxic dictionary saves over an ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        # Equally long dictionaries: distances to the ending cost the same in both.
        size = max(len(toxic), len(ordinary))
        self.by_toxic, self.by_ordinary = (self._compressor(d.rjust(size, b"\0") + ENDING) for d in (toxic, ordinary))

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        # The fast strategy with a target length leaves literals as they are: only matches shorten a window.
        settings = zstandard.ZstdCompressionParameters(
            min_match=SEQUENCE,
            strategy=zstandard.STRATEGY_FAST,
            target_length=1,
            window_log=15,
            hash_log=15,
            chain_log=14,
            search_log=4,
            write_content_size=False,
            write_checksum=False,
            write_dict_id=False,
        )
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    @staticmethod
    def _lengths(compressor: zstandard.ZstdCompressor, windows: list[bytes]) -> np.ndarray:
        sizes = np.array([len(w) for w in windows], "<u8")
        segments = np.stack([np.cumsum(sizes, dtype="<u8") - sizes, sizes], 1)
        packed = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(b"".join(windows), segments.tobytes()))
        return np.array([len(packed[i]) for i in range(len(packed))])

    def features(self, text: str) -> list[float]:
        """The largest saving, the three largest, how many windows save much, and the saved share of the text, each kept in bounds."""
        data = plain(text)
        largest, many, total = np.zeros(3), 0, 0
        for windows in _windows(data):
            saved = self._lengths(self.by_ordinary, windows) - self._lengths(self.by_toxic, windows)
            largest = np.sort(np.concatenate([largest, saved]))[-3:]
            many += int((saved > 2).sum())
            total += int(saved.sum())
        share = max(0, total) / len(data)
        return [min(largest[-1], 8.0), min(largest.sum(), 15.0), float(np.log1p(many)), min(100 * share, 4.0), float(np.log1p(1000 * share))]


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray


def fit(texts: list[str], targets: list[int]) -> ToxicityModel:
    """Dictionaries from two thirds of the texts, calibrated on the rest."""
    kinds: dict[int, list[bytes]] = {0: [], 1: []}
    for i, (text, target) in enumerate(zip(texts, targets, strict=True)):
        if i % 3:
            kinds[target].append(plain(text))
    if len(set(targets)) < 2:
        return ToxicityModel(b"", b"", np.zeros(FEATURES))
    toxic, ordinary = typical_passages(kinds[1], kinds[0]), typical_passages(kinds[0], kinds[1])
    distance = CompressionDistance(toxic, ordinary)
    x = np.array([[1.0, *distance.features(t)] for t in texts[::3]]).reshape(-1, FEATURES)
    y = np.array(targets[::3], float)
    weights = np.zeros(FEATURES)
    for _ in range(30):  # Newton's method on the log loss, with a slight pull towards zero
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.05 * weights
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.05 * np.eye(FEATURES), slope)
    return ToxicityModel(toxic, ordinary, weights)


class Judge:
    """Probabilities that texts are toxic."""

    def __init__(self, model: ToxicityModel):
        self.weights, self.distance = model.weights, CompressionDistance(model.toxic, model.ordinary)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        x = np.array([[1.0, *self.distance.features(t.as_py() or "")] for t in texts]).reshape(-1, FEATURES)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic; null texts count as empty."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(judge(batch["text"]))], names=["doc_id", "score"])

    return ids_and_texts(docs).mapInArrow(apply, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float) -> DataFrame:
    """``docs`` without the rows whose text scores ``limit`` or more; all columns unchanged."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(model)
        for batch in batches:
            yield batch.filter(pa.array(judge(batch["text"]) < limit))

    return docs.mapInArrow(keep, docs.schema)
