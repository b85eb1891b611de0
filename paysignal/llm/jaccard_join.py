"""Near-duplicate documents by a size-aware join on shared word shingles.

Documents link when their sets of five-word shingles overlap by three quarters.
Equal sets are one set from the start.

Two linked small sets have a subset of known size in common, so each lists all
its subsets of such sizes. A larger set lists single shingles: if all sets order
their shingles in the same way, linked ones share a shingle among the first
quarter. The order is from rare to common, over the whole table, so a passage
that many documents share leads to no comparisons, and shingles that occur once
need no list at all. The boundary lies where subsets would cost more.

Members of a list are compared with one of them at a time, that with the fewest
shingles of its own. What is linked by then needs no more comparison, so a group
of near copies costs in proportion to its size. Once few pairs are left, these are
compared one by one. No pair that may link is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysignal.llm.common import ids_and_texts, numbered, slices, stored, words
from paysignal.operators.components import components

WORDS = 5
#: Sets link if their intersection has this many hundredths of their union.
LIKENESS = 75
#: Entries read for each listed shingle, as counted for the boundary between small and large sets.
READS_A_LIST = 8
#: Neighbouring rows whose shingles are counted together.
BLOCK_ROWS = 1024
#: Shingles counted in one group, roughly, taking six bytes of text for each.
GROUP_SHINGLES = 1 << 21
#: All remaining pairs are compared once there are at most this many for each entry that the lists had at first.
PAIRS_AN_ENTRY = 4


def shared_sizes(n: int) -> list[int]:
    """Sizes that the intersection of a set of ``n`` with a linked set must at least have."""
    partners = range(ceil(n * LIKENESS / 100), n * 100 // LIKENESS + 1)
    return sorted({ceil(LIKENESS * (n + m) / (100 + LIKENESS)) for m in partners})


def _largest_small() -> int:
    n = 1
    while sum(comb(n + 1, size) for size in shared_sizes(n + 1)) <= READS_A_LIST * (n + 1):
        n += 1
    return n


#: Pairs of sets up to this size meet by subsets, all others by single shingles.
SMALL = _largest_small()


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; a shorter text is one shingle, an empty one none."""
    own = words(text)
    if not own:
        return np.zeros(0, np.uint64)
    if len(own) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b"\0".join(own))], np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own))
    total = np.zeros(len(own) - WORDS + 1, np.uint64)
    for k in range(WORDS):
        total = (total ^ each[k : k + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def list_entries(hashes: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists in which a set meets those that it may link to, and how many of its shingles come before each.

    ``use`` is how common each shingle is, 0 if no other text has it.
    """
    keys, before = hashes[:0], np.zeros(0, np.int64)
    if len(hashes) > SMALL * LIKENESS / 100:
        order = np.lexsort([hashes, use])[: len(hashes) - ceil(len(hashes) * LIKENESS / 100) + 1]
        before = np.flatnonzero(use[order])
        keys = hashes[order[before]]
    if len(hashes) <= SMALL:
        subsets = (s for size in shared_sizes(len(hashes)) for s in combinations(hashes.tolist(), size))
        hashed = [xxhash.xxh3_64_intdigest(np.array(s, np.uint64).tobytes(), seed=1) for s in subsets]
        keys, before = np.append(keys, np.array(hashed, np.uint64)), np.append(before, np.zeros(len(hashed), np.int64))
    return keys, before


DESCRIBED = "row long, doc_id long, n long, digest binary, first long, part long, counted binary"


def _described(texts: DataFrame, parts: int) -> DataFrame:
    """A row for each text with the size and digest of its set, and rows with the distinct shingles of each block.

    A block is named by its ``first`` row; where the reader splits a file, a block ends too. Its shingles are
    dealt into ``parts`` by their leading bits. Of the rest, 32 bits are kept for counting.
    """
    schema = pa.schema([(c, pa.int64()) for c in ("row", "doc_id", "n")] + [("digest", pa.binary())])
    schema = pa.schema([*schema, ("first", pa.int64()), ("part", pa.int64()), ("counted", pa.binary())])

    def rows(**columns: pa.Array) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

    def of_block(first: int, sets: list[np.ndarray]) -> pa.RecordBatch:
        part, short = placed(np.unique(np.concatenate(sets)), parts)
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        pieces = [piece.tobytes() for piece in np.split(short, cuts[1:])] if len(part) else []
        return rows(first=pa.array([first] * len(cuts), pa.int64()), part=pa.array(part[cuts]), counted=pa.array(pieces, pa.binary()))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, gathered = 0, []
        for large in batches:
            for batch in slices(large, "text"):
                sets = [shingles(t) for t in batch["text"].to_pylist()]
                n, digests = pa.array(map(len, sets), pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets])
                yield rows(row=batch["row"], doc_id=batch["doc_id"], n=n, digest=digests.cast(pa.binary()))
                for row, own in zip(batch["row"].to_pylist(), sets):
                    if gathered and row // BLOCK_ROWS != first // BLOCK_ROWS:
                        yield of_block(first, gathered)
                        gathered = []
                    first = first if gathered else row
                    gathered.append(own)
        if gathered:
            yield of_block(first, gathered)

    return texts.mapInArrow(describe, DESCRIBED)


def placed(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that each hash belongs to, and the 32 bits after those that name it; ``parts`` is a power of two."""
    bits = parts.bit_length() - 1
    part = (hashes >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)
    return part, (hashes << np.uint64(bits) >> np.uint64(32)).astype("<u4")


def _count_part(found: pa.Table) -> pa.Table:
    """For each block's shingles in a part, how common they are: 0 for one block only, then in steps of an eighth of a power of two.

    A shingle may occur in several texts of a single block; that is told apart where the block is read again.
    """
    pieces = [np.frombuffer(p.as_buffer(), "<u4") for p in found["counted"]]
    _, inverse, counts = np.unique(np.concatenate(pieces), return_inverse=True, return_counts=True)
    use = np.minimum(255, np.round(8 * np.log2(counts))).astype(np.uint8)[inverse]
    cuts = np.cumsum([len(p) for p in pieces])[:-1]
    return pa.table({"first": found["first"], "part": found["part"], "used": pa.array([u.tobytes() for u in np.split(use, cuts)], pa.binary())})


NODES = "node long, n long, alone long, least_id long, digest binary, lists array<struct<list: long, before: long>>, shingles array<long>"


def _list_block(texts: pa.Table, known: pa.Table) -> pa.Table:
    """The sets of neighbouring rows that stand for all equal ones, with the lists that they enter."""
    texts = texts.sort_by("row")
    used: dict[int, list[bytes]] = {}
    for first, piece in zip(*(known.sort_by("part")[c].to_pylist() for c in ("first", "used"))):
        if piece is not None:
            used.setdefault(first, []).append(piece)
    wanted = {row: rest for row, *rest in zip(*(known[c].to_pylist() for c in ("row", "least_id", "digest"))) if row is not None}
    starts = np.searchsorted(texts["row"].to_numpy(), sorted(used)).tolist()
    out = []
    for first, start, end in zip(sorted(used), starts, [*starts[1:], len(texts)]):
        block = texts.slice(start, end - start)
        sets = [shingles(t) for t in block["text"].to_pylist()]
        distinct, within = np.unique(np.concatenate(sets), return_counts=True)
        use = np.frombuffer(b"".join(used[first]), np.uint8).astype(np.int64)
        # A shingle of one block that several of its texts have isn't alone.
        use = np.where((use == 0) & (within > 1), 1, use)
        for row, own in zip(block["row"].to_pylist(), sets):
            if row in wanted:
                common = use[np.searchsorted(distinct, own)]
                keys, before = list_entries(own, common)
                lists = [{"list": k, "before": b} for k, b in zip(keys.view(np.int64).tolist(), before.tolist())]
                out.append((row, len(own), int((common == 0).sum()), *wanted[row], lists, own.view(np.int64) if lists else None))
    entry = pa.list_(pa.struct([("list", pa.int64()), ("before", pa.int64())]))
    types = [pa.int64()] * 4 + [pa.binary(), entry, pa.list_(pa.int64())]
    columns = zip(*out) if out else [[]] * len(types)
    names = ["node", "n", "alone", "least_id", "digest", "lists", "shingles"]
    return pa.table({name: pa.array(column, kind) for name, column, kind in zip(names, columns, types)})


def _distinct_sets(texts: DataFrame, described: DataFrame) -> DataFrame:
    """One row for each distinct set that isn't empty, see ``NODES``."""
    counted = described.where("part is not null").select("first", "part", "counted")
    used = counted.groupBy("part").applyInArrow(_count_part, "first long, part long, used binary")
    sets = described.where("n > 0").groupBy("digest").agg(F.min("row").alias("row"), F.min("doc_id").alias("least_id"))
    known = used.unionByName(sets, allowMissingColumns=True)
    known = known.withColumn("block", F.expr(f"coalesce(first, row) div {BLOCK_ROWS}"))
    blocks = texts.select("row", "text", F.expr(f"row div {BLOCK_ROWS}").alias("block"))
    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_list_block, NODES)


def _needed(n: Column, m: Column) -> Column:
    """The least intersection of linked sets of these sizes."""
    return F.ceil(LIKENESS * (n + m) / (100 + LIKENESS))


def _mixed(entries: DataFrame) -> DataFrame:
    """The entries of lists whose members aren't all linked yet, without those that no other member can reach.

    A set that has passed over too many shingles before it enters a list can't
    share enough with even the smallest member.
    """
    lists = entries.groupBy("list").agg(F.min("_list").alias("_list"), F.min("n").alias("least"), (F.min("label") != F.max("label")).alias("mixed"))
    met = entries.join(lists.where("mixed"), ["list", "_list"])
    smallest = F.greatest(F.col("least"), F.ceil(F.col("n") * LIKENESS / 100))
    return met.where(F.col("n") - F.col("before") >= _needed(F.col("n"), smallest)).select(entries.columns)


def _may_link(a: str, b: str) -> Column:
    """Whether two members of a list can share enough, if this is the first list in which they meet."""
    left = F.least(F.col(f"{a}n") - F.col(f"{a}before"), F.col(f"{b}n") - F.col(f"{b}before"))
    return (F.col(f"{a}label") != F.col(f"{b}label")) & (left >= _needed(F.col(f"{a}n"), F.col(f"{b}n")))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are alike enough."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"_{side}")), side)
    shared = F.size(F.array_intersect("_a", "_b"))
    return pairs.where(shared * 100 >= (F.size("_a") + F.size("_b") - shared) * LIKENESS).select("a", "b")


def _links(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all linked sets, directly or through others."""
    sets = nodes.where("shingles is not null").select("node", "shingles")
    entries = nodes.select("node", "n", (F.col("alone") / F.col("n")).alias("own"), F.inline("lists"))
    entries = entries.withColumns({"_list": F.xxhash64("list"), "label": F.col("node")})
    affordable = PAIRS_AN_ENTRY * (nodes.agg(F.sum(F.size("lists"))).first()[0] or 0)
    member = F.struct("node", "n", "before", "label").alias("one")
    links, before = None, None
    while True:
        # Twice, since entries that can't reach any other may leave a list to members of one label.
        entries = stored(_mixed(_mixed(entries)), "list-entries")
        labels = entries.groupBy("list", "label").agg(F.min("_list").alias("_list"), F.count("*").alias("k"))
        lists = labels.groupBy("list").agg(
            F.min("_list").alias("_list"), F.sum("k").alias("k"), F.max(F.struct("k", "label")).alias("main")
        )
        lists = stored(lists.select("list", "_list", "k", "main.label", F.col("main.k").alias("in_main")), "lists")
        # Of two members with different labels, one at least lies outside the main label of their list.
        pairs = lists.agg(F.sum(F.col("k") * (F.col("k") - F.col("in_main")))).first()[0]
        if not pairs:
            break
        last = before is not None and (pairs <= affordable or pairs > before / 2)
        if last:
            main = lists.select("list", "_list", F.col("label").alias("main"))
            others = entries.join(main, ["list", "_list"]).where("label != main").select("list", "_list", member)
        else:
            one = F.min_by(member, F.struct("own", F.xxhash64("node"))).alias("one")
            others = entries.groupBy("list").agg(F.min("_list").alias("_list"), one)
        met = entries.join(others, ["list", "_list"]).where(_may_link("", "one."))
        met = met.select(F.greatest("node", "one.node").alias("a"), F.least("node", "one.node").alias("b")).distinct()
        found = stored(_linked(met, sets), "links")
        links = found if links is None else links.union(found)
        if last:
            break
        # Whoever has been compared with all others of a list has no more to find there.
        done = others.select("list", "_list", F.col("one.node").alias("node"))
        entries = entries.join(done, ["list", "_list", "node"], "left_anti")
        if not found.isEmpty():
            groups = components(links)
            entries = entries.join(groups, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
        before = pairs
    return nodes.sparkSession.createDataFrame([], "a long, b long") if links is None else links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``row``, ``doc_id``, ``n_shingles``, ``group`` and ``component_id``.

    Documents of a group are linked, directly or through others; its
    ``component_id`` is their least ``doc_id`` (null if none has an id).
    Documents without words are alone, whatever their number, as are rows
    repeated whole only if they have no words. ``docs`` must be a stored table.
    """
    texts = numbered(ids_and_texts(docs), "row")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 << (size // 6 // GROUP_SHINGLES).bit_length()
    described = stored(_described(texts, parts), "shingle-sets")
    nodes = stored(_distinct_sets(texts, described), "distinct-sets")
    groups = components(_links(nodes))
    labelled = nodes.select("node", "n", "digest", "least_id").join(groups, "node", "left")
    labelled = labelled.withColumn("group", F.coalesce("component", "node"))
    ids = labelled.groupBy("group").agg(F.min("least_id").alias("component_id"))
    labelled = stored(labelled.join(ids, "group").select("digest", "n", "group", "component_id"), "grouped-sets")
    return described.where("row is not null").join(labelled, ["digest", "n"], "left").select(
        "row",
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("group", "row").alias("group"),
        F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the least id; all columns unchanged."""
    position = "_position_in_table"
    groups = stored(near_duplicates(docs).select("row", "doc_id", "group"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = groups.groupBy("group").agg(first).select(F.col("first.row").alias(position))
    return numbered(docs, position).join(kept, position, "left_semi").drop(position)
