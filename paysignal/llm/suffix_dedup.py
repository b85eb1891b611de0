"""Removal of byte strings that repeat across and within documents.

Every string of ``LENGTH`` bytes that also starts earlier goes. It is found
with suffix arrays, over shards that strings which may be equal always share:

1. Each such string has an anchor, the 16 bytes in it with the least hash.
   Neighbouring strings mostly share theirs, which cuts a text into stretches.
   Anchors that occur once in the corpus drop out here, and of stretches that
   are equal as a whole only the first is kept for comparison.
2. Stretches with the same anchor go to the same shard. There their suffixes
   are sorted by Larsson-Sadakane refinement, and Kasai's method finds those
   that have ``LENGTH`` bytes in common.
3. An anchor with very many different stretches is dealt to several shards,
   whose sorted results are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysignal.llm.common import ids_and_texts, numbered, stored

LENGTH = 100
ANCHOR = 16
#: Low bits that hold a position next to a hash.
PLACE_BITS = 28
#: Stretches of one anchor in a shard at most, and stretches in a shard on average.
ANCHOR_STRETCHES, SHARD_STRETCHES = 4_096, 8_192
#: Stretches that a task collects before it passes on the first of each kind.
COLLECTED = 1 << 20
BLOCK_ROWS = 2_048

STRETCH = np.dtype([("anchor", "u8"), ("digest", "u8"), ("doc", "i8"), ("row", "i8"), ("start", "i8"), ("strings", "i8")])
REMOVED = "block long, row long, start long, stop long"
COMPARED = f"{REMOVED}, anchor long, part long, doc long, shared boolean"


def stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of texts whose strings share an anchor, and the number of the text of each.

    ``start`` is that of the first string, ``strings`` how many there are.
    """
    data = b"".join(texts) + bytes(ANCHOR)
    sizes = np.array([len(t) for t in texts], np.int64)
    offsets = np.cumsum(sizes) - sizes
    strings = np.maximum(sizes - LENGTH + 1, 0)
    total = len(data) - ANCHOR
    if not strings.any():
        return np.zeros(0, STRETCH), np.zeros(0, np.int64)
    eights = np.ndarray((total + 8,), "<u8", data, strides=(1,))
    hashes = eights[:total] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= (eights[8:] + np.uint64(0x7F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, span, wanted = hashes & ~low | np.arange(total, dtype=np.uint64), 1, LENGTH - ANCHOR + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: total - LENGTH + 1], least[wanted - span : wanted - span + total - LENGTH + 1])
    text = np.repeat(np.arange(len(texts)), strings)
    at = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings - offsets, strings)
    anchor = (least[at] & low).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
    found = np.zeros(len(new), STRETCH)
    first, count = at[new], np.diff(new, append=len(text))
    found["anchor"], found["start"], found["strings"] = hashes[anchor[new]], first - offsets[text[new]], count
    view = memoryview(data)
    ends = first + count + LENGTH - 1
    found["digest"] = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(first.tolist(), ends.tolist(), strict=True)]
    return found, text[new]


def firsts(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``found`` sorted by anchor, digest and place, and which are the first of their kind."""
    found = found[np.lexsort([found[c] for c in ("start", "row", "doc", "digest", "anchor")])]
    new = (np.diff(found["anchor"], prepend=0) != 0) | (np.diff(found["digest"], prepend=0) != 0)
    new[:1] = True
    return found, new


def _removed(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> dict[str, np.ndarray]:
    return {"block": row // BLOCK_ROWS, "row": row, "start": start, "stop": stop}


def _whole_repeats(again: np.ndarray) -> dict[str, np.ndarray]:
    return _removed(again["row"], again["start"], again["start"] + again["strings"] + LENGTH - 1)


def _batch(columns: dict, schema: pa.Schema) -> pa.Table:
    n = max(len(c) for c in columns.values())
    return pa.table([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)


_FOUND = pa.schema(
    [(c, pa.int64()) for c in ("block", "row", "start", "stop", "bucket")] + [("packed", pa.binary())]
)
_TO_COMPARE = pa.schema(
    [(c, pa.int64()) for c in ("block", "row", "start", "stop", "anchor", "part", "doc")] + [("shared", pa.bool_())]
)


def _find(texts: DataFrame, buckets: int) -> DataFrame:
    """Repeats seen within a task, and packed stretches for each bucket of anchors."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def passed_on() -> Iterator[pa.RecordBatch]:
            found, new = firsts(np.concatenate(held))
            held.clear()
            yield from _batch(_whole_repeats(found[~new]), _FOUND).to_batches()
            found = found[new]
            bucket = (found["anchor"] % np.uint64(buckets)).astype(np.int64)
            found = found[np.argsort(bucket, kind="stable")]
            ends = np.cumsum(np.bincount(bucket, minlength=buckets))
            # Column by column, which compresses far better than record by record.
            packed = [b"".join(part[c].tobytes() for c in STRETCH.names) for part in np.split(found, ends[:-1])]
            rows = {"bucket": np.arange(buckets), "packed": pa.array(packed, pa.binary())}
            yield from _batch(rows, _FOUND).to_batches(max_chunksize=64)

        for large in batches:
            for at in range(0, large.num_rows, 128):
                batch = large.slice(at, 128)
                found, text = stretches([t.encode() for t in batch["text"].to_pylist()])
                found["doc"], found["row"] = batch["doc"].to_numpy()[text], batch["row"].to_numpy()[text]
                held.append(found)
                if sum(map(len, held)) > COLLECTED:
                    yield from passed_on()
        if held:
            yield from passed_on()

    return texts.mapInArrow(find, f"{REMOVED}, bucket long, packed binary")


def _compare_within(bucket: pa.Table) -> pa.Table:
    """Repeats of whole stretches, and the stretches whose anchor has several kinds."""
    parts = []
    for packed in bucket["packed"].to_pylist():
        part, at = np.zeros(len(packed) // STRETCH.itemsize, STRETCH), 0
        for c in STRETCH.names:
            part[c] = np.frombuffer(packed, STRETCH[c], len(part), at)
            at += 8 * len(part)
        parts.append(part)
    found, new = firsts(np.concatenate(parts))
    again, found = _whole_repeats(found[~new]), found[new]
    _, group, kinds = np.unique(found["anchor"], return_inverse=True, return_counts=True)
    kinds = kinds[group]
    several = kinds > 1
    found, kinds = found[several], kinds[several]
    split = -(-kinds // ANCHOR_STRETCHES)
    compare = _whole_repeats(found) | {
        "anchor": found["anchor"].view("i8"),
        "part": (found["digest"] % split.astype(np.uint64)).astype(np.int64),
        "doc": found["doc"],
        "shared": split > 1,
    }
    return pa.concat_tables([_batch(again, _TO_COMPARE), _batch(compare, _TO_COMPARE)])


def _cut_out(texts: pa.Table, wanted: pa.Table) -> pa.Table:
    """The bytes of the stretches to compare."""
    by_row = {r: t.encode() for r, t in zip(texts["row"].to_pylist(), texts["text"].to_pylist(), strict=True)}
    places = zip(*(wanted[c].to_pylist() for c in ("row", "start", "stop")), strict=True)
    return wanted.append_column("bytes", pa.array([by_row[r][a:b] for r, a, b in places], pa.binary()))


def suffix_order(data: np.ndarray) -> np.ndarray:
    """The suffix array of ``data``.

    Starts from eight bytes and refines, as Larsson and Sadakane do, only the
    groups that are still tied, by the rank of the position twice as far on.
    """
    n = len(data)
    eights = np.ndarray((n,), ">u8", data.tobytes() + bytes(8), strides=(1,)).astype(np.uint64)
    order = np.argsort(eights, kind="stable")
    rank = np.zeros(n + 1, np.int64)
    new = np.diff(eights[order], prepend=~eights[order[:1]]) != 0
    further = 8
    while True:
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            return order
        where = order[tied]
        group, beyond = rank[where], rank[np.minimum(where + further, n)]
        sort = np.lexsort([beyond, group])
        order[tied] = where[sort]
        new[tied] = (np.diff(group[sort], prepend=-1) != 0) | (np.diff(beyond[sort], prepend=-1) != 0)
        further *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, first: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """For each position in ``order``, how many bytes (up to ``LENGTH``) it shares with the one before.

    Kasai's method, for all stretches at once: going one position on in a text,
    at most one byte less is shared. ``order`` holds the strings of each stretch.
    """
    before = np.full(len(data) + 1, -1, np.int64)
    before[order[1:]] = order[:-1]
    present = np.zeros(len(data) + 1, bool)
    present[order] = True
    shared = np.zeros(len(data), np.int64)
    known, longest = np.zeros(len(first), np.int64), np.argsort(-strings, kind="stable")
    first, strings = first[longest], strings[longest]
    for step in range(int(strings.max(initial=0))):
        lanes = np.searchsorted(-strings, -step)  # those with more strings than this come first
        here = first[:lanes] + step
        other = before[here]
        length = known[:lanes]
        if step:  # the bound holds where the last neighbour's next position is a string too
            last = before[here - 1]
            length = np.where((last >= 0) & present[last + 1], np.maximum(known[:lanes] - 1, 0), 0)
        growing = np.flatnonzero((other >= 0) & (length < LENGTH))
        while len(growing):
            same = data[here[growing] + length[growing]] == data[other[growing] + length[growing]]
            growing = growing[same]
            length[growing] += 1
            growing = growing[length[growing] < LENGTH]
        known[:lanes] = length
        shared[here] = length
    return shared[order]


_SHARD = pa.schema([(c, pa.int64()) for c in ("block", "row", "start", "stop", "string", "doc")])


def _compare_shard(shard: pa.Table) -> pa.Table:
    """Strings of a shard that start earlier in it, and the first of those that other shards may have too."""
    texts = shard["bytes"].to_pylist()
    sizes = np.array([len(t) for t in texts])
    first, strings = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    data = np.frombuffer(b"".join(texts), np.uint8)
    owner = np.repeat(np.arange(len(texts)), sizes)
    is_string = np.arange(len(data)) - first[owner] < strings[owner]
    order = suffix_order(data)
    order = order[is_string[order]]
    group = np.cumsum(common_prefixes(data, order, first, strings) < LENGTH)
    stretch = owner[order]
    row, doc = shard["row"].to_numpy()[stretch], shard["doc"].to_numpy()[stretch]
    start = shard["start"].to_numpy()[stretch] + order - first[stretch]
    sort = np.lexsort([start, row, doc, group])
    new = np.diff(group[sort], prepend=-1) != 0
    again, ahead = sort[~new], sort[new]
    ahead = ahead[shard["shared"].to_numpy(zero_copy_only=False)[stretch[ahead]]]
    view = memoryview(data.tobytes())
    hashes = [xxhash.xxh3_64_intdigest(view[i : i + LENGTH]) for i in order[ahead].tolist()]
    shared = {"string": np.array(hashes, np.uint64).view("i8"), "doc": doc[ahead], "row": row[ahead], "start": start[ahead]}
    return pa.concat_tables([_batch(_joined(row[again], start[again]), _SHARD), _batch(shared, _SHARD)])


def _joined(row: np.ndarray, start: np.ndarray) -> dict[str, np.ndarray]:
    """Removed strings as runs of overlapping ones."""
    sort = np.lexsort([start, row])
    row, start = row[sort], start[sort]
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-LENGTH) > LENGTH))
    last = np.append(new[1:], len(row)) - 1
    return _removed(row[new], start[new], start[last] + LENGTH if len(new) else start[new])


def _merge(strings: pa.Table) -> pa.Table:
    """Of strings that several shards report, all but the first, found by binary search in the merged list."""
    string, doc, row, start = (strings[c].to_numpy() for c in ("string", "doc", "row", "start"))
    sort = np.lexsort([start, row, doc, string])
    merged = string[sort]
    first = sort[np.searchsorted(merged, string)]
    again = first != np.arange(len(string))
    return _batch(_joined(row[again], start[again]), pa.schema(list(_SHARD)[:4]))


def _clean(texts: pa.Table, removed: pa.Table) -> pa.Table:
    """Each document without its removed bytes."""
    row, start, stop = (removed[c].to_numpy() for c in ("row", "start", "stop"))
    sort = np.lexsort([start, row])
    row, start, stop = row[sort], start[sort], stop[sort]
    rows = texts["row"].to_numpy()
    bounds = zip(np.searchsorted(row, rows).tolist(), np.searchsorted(row, rows, "right").tolist(), strict=True)
    out = []
    for (low, high), text in zip(bounds, texts["text"].to_pylist(), strict=True):
        text, kept, spans, at = text.encode(), [], [], 0
        if high > low:
            reach = np.maximum.accumulate(stop[low:high])
            new = np.flatnonzero(np.append(True, start[low + 1 : high] > reach[:-1]))
            spans = list(zip(start[low:high][new].tolist(), reach[np.append(new[1:], high - low) - 1].tolist(), strict=True))
        for a, b in spans:
            kept.append(text[at:a])
            at = b
        kept.append(text[at:])
        left = b"".join(kept)
        out.append((len(text), len(text) - len(left), len(spans), hashlib.sha256(left).hexdigest(), left))
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    columns = dict(zip(names, zip(*out, strict=True), strict=True))
    return pa.table({"row": texts["row"], "doc_id": texts["doc_id"]} | {n: list(columns[n]) for n in names})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of ``LENGTH``-byte strings that also start earlier.

    Earlier is a smaller ``doc_id``, or further ahead in the same document;
    documents without id come last, rows with the same id in table order.
    Returns ``row``, ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` and the bytes ``kept``, which may cut a character in two.
    Null and empty texts stay empty. ``docs`` must be a stored table.
    """
    spark = docs.sparkSession
    texts = numbered(ids_and_texts(docs), "row").select(
        "doc_id",
        "text",
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"),
        "row",
        F.expr(f"row div {BLOCK_ROWS}").alias("block"),
    )
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    removed = ["block", "row", "start", "stop"]
    found = _find(texts.select("doc", "row", "text"), buckets)
    found = stored(found, "stretches")
    compared = stored(
        found.where("packed is not null")
        .groupBy("bucket")
        .applyInArrow(_compare_within, COMPARED),
        "compared-stretches",
    )
    wanted = compared.where("anchor is not null")
    shards = max(1, wanted.count() // SHARD_STRETCHES)
    cut = (
        texts.select("block", "row", "text")
        .groupBy("block")
        .cogroup(wanted.groupBy("block"))
        .applyInArrow(_cut_out, f"{COMPARED}, bytes binary")
        .withColumn("shard", F.pmod(F.xxhash64("anchor", "part"), F.lit(shards)))
    )
    strings = stored(
        cut.groupBy("shard").applyInArrow(_compare_shard, f"{REMOVED}, string long, doc long"), "strings"
    )
    several = strings.where("string is not null").withColumn("range", F.pmod("string", F.lit(buckets)))
    merged = several.groupBy("range").applyInArrow(_merge, REMOVED)
    gone = (
        found.where("packed is null")
        .select(removed)
        .union(compared.where("anchor is null").select(removed))
        .union(strings.where("string is null").select(removed))
        .union(merged)
    )
    result = "row long, doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return texts.groupBy("block").cogroup(gone.groupBy("block")).applyInArrow(_clean, result)
