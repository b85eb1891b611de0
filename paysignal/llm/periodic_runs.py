"""Find stretches of words that repeat with a period, and collapse them.

Generated or scraped text often gets stuck: the same few words or lines follow
each other again and again. Such a run is a stretch of words in which words one
period apart are equal, three times or more, and which no neighbour prolongs.

Runs are found with a dictionary of basic factors: all stretches of 1, 2, 4, 8,
... words get names, equal stretches the same. Where a stretch occurs again
within twice its length, the distance may be a period; occurrences at equal
distances form a progression, of which only the first is followed up. Periods
that hold for long enough are extended to the whole run.

A block of documents shares one dictionary. Marks between texts, each used
once, keep runs from crossing them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysignal.llm.common import slices

#: Words that a run has at least.
MIN_LENGTH = 24
#: Times that a run holds its period at least.
MIN_REPEATS = 3
#: Word pairs looked at before a period is checked in full.
PROBES = 8


def _proposed(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances at which basic factors occur again, for each length of factors."""
    at, name, length = np.arange(len(codes)), codes, 1
    while len(at):
        order = np.argsort(name, kind="stable")
        at, name = at[order], name[order]
        again = name[1:] == name[:-1]
        distance = np.diff(at)
        near = again & (distance <= 2 * length)
        yield at[:-1][near], distance[near]
        # Only factors that occur twice can be the beginning of a longer one that does.
        twice = np.append(again, False) | np.insert(again, 0, False)
        at, name = at[twice], name[twice]
        named = np.full(len(codes) + length, -1)
        named[at] = np.unique(name, return_inverse=True)[1]
        at = np.sort(at)
        at = at[named[at + length] >= 0]
        name = named[at] * len(codes) + named[at + length]
        length *= 2


def find_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a row of word numbers, by start and period."""
    runs = set()
    for start, period in _proposed(codes):
        needed = np.maximum(MIN_LENGTH, MIN_REPEATS * period)
        fits = start + needed <= len(codes)
        start, period, needed = start[fits], period[fits], needed[fits]
        # Anything later in a run has the same distance and a matching word before it.
        first = (start == 0) | (codes[start - 1] != codes[start + period - 1])
        for probe in range(PROBES):
            other = start + (needed - period - 1) * probe // (PROBES - 1)
            first &= codes[other] == codes[other + period]
        for i, p in zip(start[first].tolist(), period[first].tolist()):
            end, step = i + p, MIN_LENGTH
            while end < len(codes):
                same = codes[end : end + step] == codes[end - p : min(end + step, len(codes)) - p]
                if not same.all():
                    end += int(same.argmin())
                    break
                end, step = end + len(same), 2 * step
            if end - i >= max(MIN_LENGTH, MIN_REPEATS * p):
                runs.add((i, end - i, p))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _described(texts: list[str | None]) -> Iterator[tuple[list[dict], dict | None, str]]:
    """Each text's runs, the one that repeats most often, and the words that are kept."""
    split = [(text or "").encode().split() for text in texts]
    numbers: dict[bytes, int] = {}
    codes = []
    for k, own in enumerate(split):
        codes += [numbers.setdefault(word, len(numbers)) for word in own]
        codes.append(-1 - k)
    found = find_runs(np.array(codes, np.int64))
    at, begin = 0, 0
    for own in split:
        runs, kept = [], np.ones(len(own), bool)
        while at < len(found) and found[at][0] < begin + len(own):
            start, length, period = found[at]
            runs.append({"start": start - begin, "length": length, "period": period})
            kept[start - begin + period : start - begin + length] = False
            at += 1
        most = max(runs, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)
        yield runs, most, b" ".join(own if kept.all() else [own[i] for i in np.flatnonzero(kept)]).decode()
        begin += len(own) + 1


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs``, ``strongest`` and ``collapsed``, one row per document.

    ``strongest`` is the run with the most repeats, the first and shortest of
    equals, or null. ``collapsed`` holds the words, joined by one space, without
    those that repeat a run's first period. A null text has no words. Columns
    other than ``doc_id`` and ``text`` are not read.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for batch in slices(large, "text"):
                runs, most, kept = zip(*_described(batch["text"].to_pylist()))
                columns = [batch["doc_id"], pa.array(runs, pa.list_(RUN)), pa.array(most, RUN), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "strongest", "collapsed"])

    run = "struct<start: long, length: long, period: long>"
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(describe, f"doc_id long, runs array<{run}>, strongest {run}, collapsed string")
