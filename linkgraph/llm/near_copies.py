"""Group documents whose word shingles overlap by a Jaccard similarity of 0.8 or more.

The join treats sets by size.  Small sets list all their subsets of the size that two linked
sets must share, so that equal subsets are links.  Large sets are found through inverted
lists of their rarest shingles, and compared.  The size that divides them is the one of the
least estimated cost.

Documents with equal sets are one entry from the start.  In an inverted list, every set is
first compared with the list's most typical one, its hub.  The links found so far make groups.
Then each set outside its hub's group is compared with the most similar set of another group, and
last, only sets of groups that are still apart are compared, once a sketch has ruled out most of
them.  So a group of many near copies needs about one comparison for each, and still loses
no link between groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.components import components
from linkgraph.session import BROADCAST_LIMIT_BYTES, materialize, shuffle_partitions

SHINGLE = 5
FREQUENT_SHINGLES = 1_000_000  # shingles whose frequency every task knows, the most frequent
FREQUENT = 16
FLUSH = 1_000_000
BLOCK = 2_000  # members of an inverted list that one task compares with as many others
MAX_SMALL = 40
HALF = np.uint64(1 << 63)
LIST_ENTRY = np.dtype([("gram", "<u8"), ("key", "<i8"), ("rare", "<i4"), ("size", "<i4")])


def shingles(text: str | bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text, in ASCII lower case.

    A text of fewer than five words is one shingle; one without words has none.
    """
    if isinstance(text, str):
        text = text.encode("utf-8", "surrogatepass")
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, "u8")
    if len(words) < SHINGLE:
        words = [b" ".join(words)]
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    found = hashes[: max(len(hashes) - SHINGLE + 1, 1)].copy()
    for i in range(1, min(SHINGLE, len(hashes))):
        found = found * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(found)]
        found = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(found)


def set_key(grams: np.ndarray) -> int:
    """A 64-bit name for a set of shingles: equal sets share it."""
    data = grams.tobytes()
    return int(pd.util.hash_array(np.array([data], object), categorize=False).view("i8")[0])


def least_overlap(size: int, other: int) -> int:
    """Shingles that sets of these sizes share at least if they are linked."""
    return -(-4 * (size + other) // 9)


def partner_sizes(size: int) -> range:
    return range(-(-4 * size // 5), 5 * size // 4 + 1)


def subset_count(size: int) -> int:
    return sum(comb(size, least_overlap(size, t)) for t in partner_sizes(size) if least_overlap(size, t) <= size)


def prefix_length(size: int) -> int:
    """Of two linked sets, the rarest so many shingles have one in common."""
    return size - -(-4 * size // 5) + 1


def choose_boundary(sizes: dict[int, int], scan_cost: int = 50) -> int:
    """The largest size to handle by subsets, by estimated cost.

    Each listed subset costs one; each shingle looked up in an inverted list ``scan_cost``,
    since it is stored, matched and leads to comparisons.
    """

    def cost(limit: int) -> int:
        listed = sum(n * subset_count(s) for s, n in sizes.items() if s <= limit)
        return listed + sum(n * scan_cost * prefix_length(s) for s, n in sizes.items() if s > limit)

    return min(range(1, MAX_SMALL + 1), key=cost)


def linked(first: np.ndarray, second: np.ndarray) -> bool:
    shared = len(first) + len(second) - len(np.union1d(first, second))
    return 100 * shared >= 80 * (len(first) + len(second) - shared)


def sketch(grams: np.ndarray) -> bytes:
    """Parity of the number of shingles in each of 1,024 bins.

    Sketches differ in at most as many bits as the sets do in shingles.
    """
    return np.packbits(np.bincount((grams >> np.uint64(54)).astype("i8"), minlength=1024) & 1).tobytes()


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    for text in batch.column(batch.num_columns - 1).cast(pa.large_binary()):
        yield text.as_py()


def _row() -> Column:
    """A 64-bit name for a row: only rows that agree in id and text share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text) for text in _texts(batch)]
        arrays = [
            batch.column(0),
            batch.column(1),
            pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
            pa.array(map(len, sets), pa.int64()),
            pa.array([s.tobytes() if len(s) <= MAX_SMALL else None for s in sets], pa.binary()),
            pa.array([sketch(s) for s in sets], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "row", "key", "size", "grams", "sketch"])


def _subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each size a partner may have, the subsets that a set would share with it."""
    for batch in batches:
        subsets, keys, smaller = [], [], []
        for key, data in zip(*(column.to_pylist() for column in batch.columns)):
            grams = np.frombuffer(data, "<u8").tolist()
            size = len(grams)
            for other in partner_sizes(size):
                pair, shared = (min(size, other), max(size, other)), least_overlap(size, other)
                found = [hash((pair, chosen)) for chosen in combinations(grams, shared)]
                subsets += found
                keys += [key] * len(found)
                smaller += [size == pair[0]] * len(found)
        arrays = [pa.array(subsets, pa.int64()), pa.array(keys, pa.int64()), pa.array(smaller, pa.bool_())]
        yield pa.RecordBatch.from_arrays(arrays, ["subset", "key", "smaller"])


def _small_links(described: DataFrame, boundary: int) -> DataFrame:
    """Links (a, b) that connect all linked sets of at most ``boundary`` shingles.

    Sets that share a subset of the size due for two sizes are linked with every one of
    them that has the smaller size, so one such set stands for all.
    """
    small = described.filter(F.col("size").between(2, boundary)).select("key", "grams").distinct()
    subsets = small.mapInArrow(_subsets, "subset long, key long, smaller boolean")
    hubs = subsets.filter("smaller").groupBy("subset").agg(F.min("key").alias("a"))
    return subsets.join(hubs, "subset").filter("key <> a").select("a", F.col("key").alias("b")).distinct()


def _packed(bucket: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    parts = [part.tobytes() for part in np.split(rows[order], starts[1:])] if len(found) else []
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(parts, pa.binary())], ["bucket", "data"])


def _frequent(docs: DataFrame, buckets: int) -> np.ndarray:
    """The most frequent shingles, sorted by hash, with their number of documents.

    Rare shingles stand in the order of their hashes, and an inverted list takes the first
    fifth or so.  Only the lower half of all hashes is counted; the rest seldom matters.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in _texts(batch):
                held.append(shingles(text))
                size += len(held[-1])
                if size > FLUSH:
                    yield sums(held)
                    held, size = [], 0
        yield sums(held)

    def sums(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate([*held, np.empty(0, "u8")]), return_counts=True)
        low = grams < HALF
        rows = np.rec.fromarrays([grams[low], n[low]], dtype=[("gram", "<u8"), ("n", "<u4")])
        return _packed((grams[low] % np.uint64(buckets)).astype("i4"), rows)

    def total(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table.column("data").to_pylist()), [("gram", "<u8"), ("n", "<u4")])
        grams, at = np.unique(rows["gram"], return_inverse=True)
        n = np.bincount(at, rows["n"], len(grams)).astype("i8")
        return pa.table([grams[n >= FREQUENT].view("i8"), n[n >= FREQUENT]], ["gram", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket int, data binary").groupBy("bucket")
    counted = counted.applyInArrow(total, "gram long, n long")
    top = counted.orderBy(F.desc("n"), "gram").limit(FREQUENT_SHINGLES).toArrow()
    known = np.rec.fromarrays(
        [top.column("gram").to_numpy().view("u8"), top.column("n").to_numpy()], dtype=[("gram", "<u8"), ("n", "<i8")]
    )
    return np.sort(known, order="gram")


def _inverted_lists(docs: DataFrame, least: int, buckets: int) -> DataFrame:
    """Lists of sets that share a rare shingle: gram, key, size, hub, the most typical set, and hub_size.

    The most typical set has the fewest shingles that are rare in the corpus.  A list names
    each set once, and lists of a single set are left out.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs, buckets))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size, seen = frequent.value, [], 0, set()
        for batch in batches:
            for text in _texts(batch):
                grams = shingles(text)
                if len(grams) < least or (key := set_key(grams)) in seen:
                    continue
                seen.add(key)
                counts = np.zeros(len(grams), "i8")
                if len(known):
                    at = np.minimum(np.searchsorted(known["gram"], grams), len(known) - 1)
                    counts = np.where(known["gram"][at] == grams, known["n"][at], 0)
                rarest = grams[np.argsort(counts, kind="stable")[: prefix_length(len(grams))]]
                rows = np.empty(len(rarest), LIST_ENTRY)
                rows["gram"], rows["key"], rows["size"] = rarest, key, len(grams)
                rows["rare"] = ((counts == 0) & (grams < HALF)).sum()
                held.append(rows)
                size += len(rows)
                if size > FLUSH:
                    rows = np.concatenate(held)
                    yield _packed((rows["gram"] % np.uint64(buckets)).astype("i4"), rows)
                    held, size, seen = [], 0, set()
        if held:
            rows = np.concatenate(held)
            yield _packed((rows["gram"] % np.uint64(buckets)).astype("i4"), rows)

    def gather(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table.column("data").to_pylist()), LIST_ENTRY)
        _, owner, n = np.unique(rows["gram"], return_inverse=True, return_counts=True)
        rows = rows[n[owner] > 1]
        rows = rows[np.lexsort((rows["key"], rows["rare"], rows["gram"]))]
        again = np.zeros(len(rows), bool)
        again[1:] = (rows["gram"][1:] == rows["gram"][:-1]) & (rows["key"][1:] == rows["key"][:-1])
        rows = rows[~again]
        _, first, owner, n = np.unique(rows["gram"], return_index=True, return_inverse=True, return_counts=True)
        hubs, many = rows[first][owner], n[owner] > 1
        columns = [rows["gram"].astype("i8"), rows["key"], rows["size"], hubs["key"], hubs["size"]]
        return pa.table([np.ascontiguousarray(c[many]) for c in columns], ["gram", "key", "size", "hub", "hub_size"])

    lists = docs.select("text").mapInArrow(post, "bucket int, data binary").groupBy("bucket")
    return lists.applyInArrow(gather, "gram long, key long, size int, hub long, hub_size int")


def _unless_apart(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that sketches do not prove to be no links."""

    @F.pandas_udf("boolean")
    def may_link(a: pd.Series, size_a: pd.Series, b: pd.Series, size_b: pd.Series) -> pd.Series:
        one, two = (np.frombuffer(b"".join(side), "<u8").reshape(len(side), -1) for side in (a, b))
        apart = np.bitwise_count(one ^ two).sum(axis=1, dtype="i8")
        return 9 * pd.Series(apart) <= size_a.reset_index(drop=True) + size_b.reset_index(drop=True)

    sides = [sets.select(*[F.col(c).alias(f"{c}_{side}") for c in ("key", "size", "sketch")]) for side in "ab"]
    known = pairs.join(sides[0], F.col("a") == F.col("key_a")).join(sides[1], F.col("b") == F.col("key_b"))
    return known.filter(may_link("sketch_a", "size_a", "sketch_b", "size_b")).select("a", "b")


def _compared(pairs: DataFrame, docs: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs (a, b) that are linked, by comparing their whole sets.

    Each set is read again from one row, so that only sets in question are shuffled.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text) for text in _texts(batch)]
            arrays = [pa.array(map(set_key, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "grams"])

    @F.pandas_udf("boolean")
    def similar(first: pd.Series, second: pd.Series) -> pd.Series:
        both = zip(first, second)
        return pd.Series([linked(np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8")) for a, b in both], dtype=bool)

    pairs = materialize(pairs)
    keys = materialize(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct())
    chosen = described.join(keys, "key").groupBy("key").agg(F.min("row").alias("row"))
    chosen = materialize(chosen.select("row").distinct())
    small = 64 * chosen.count() < BROADCAST_LIMIT_BYTES
    texts = docs.select("row", "text").join(F.broadcast(chosen) if small else chosen, "row", "left_semi")
    sets = materialize(texts.mapInArrow(read, "key long, grams binary"))
    if sets.count() > keys.count():  # rows that agree in id and text
        sets = materialize(sets.dropDuplicates(["key"]))
    one = sets.select(F.col("key").alias("a"), F.col("grams").alias("grams_a"))
    two = sets.select(F.col("key").alias("b"), F.col("grams").alias("grams_b"))
    return pairs.join(one, "a").join(two, "b").filter(similar("grams_a", "grams_b")).select("a", "b")


def _left_over(lists: DataFrame, groups: DataFrame, sets: DataFrame, tasks: int, nearest: bool) -> DataFrame:
    """Pairs within a list that ``groups`` does not connect yet, unless sketches prove them apart.

    ``groups`` has node and component.  Near copies share many lists, most of them with the same
    hub, so all lists of one hub are taken together and a pair that shares any is met once.  Sets outside the
    hub's group are called free; every pair in question has a free set, so only those meet the
    whole list.  With ``nearest``, each free set gives only the pair with the most similar sketch:
    no more pairs than sets, which connect most of a large group.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("hub", "ascending"), ("first", "ascending"), ("second", "ascending")])
        names = ("hub", "first", "second", "asks", "free", "key", "size", "component")
        hub, first, second, asks, free, keys, sizes, owners = (table.column(c).to_numpy() for c in names)
        bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), "<u8").reshape(len(keys), -1)
        new = (hub[1:] != hub[:-1]) | (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        grams = [frozenset(found) for found in table.column("grams").to_pylist()]
        starts, found = [0, *(np.flatnonzero(new) + 1).tolist(), len(keys)], []
        for start, end in zip(starts, starts[1:]):
            rows = np.arange(start, end)
            listed = rows[~asks[rows]]
            for i in rows[asks[rows]].tolist():
                # Two free sets meet twice; the one of the larger key asks.
                other = listed[(owners[listed] != owners[i]) & (~free[listed] | (keys[listed] < keys[i]))]
                other = other[5 * np.minimum(sizes[other], sizes[i]) >= 4 * np.maximum(sizes[other], sizes[i])]
                apart = np.bitwise_count(bits[other] ^ bits[i]).sum(axis=1, dtype="i8")
                near = 9 * apart <= sizes[other] + sizes[i]
                if near.any():
                    near[near] = [not grams[i].isdisjoint(grams[j]) for j in other[near].tolist()]
                other, apart = other[near], apart[near]
                if len(other):
                    other = other[[apart.argmin()]] if nearest else other
                    found.append(np.stack([np.minimum(keys[other], keys[i]), np.maximum(keys[other], keys[i])], axis=1))
        pairs = np.unique(np.concatenate([*found, np.empty((0, 2), "i8")]), axis=0)
        return pa.table([np.ascontiguousarray(pairs[:, 0]), np.ascontiguousarray(pairs[:, 1])], ["a", "b"])

    groups = F.broadcast(groups) if 64 * groups.count() < BROADCAST_LIMIT_BYTES else groups
    own = groups.select(F.col("node").alias("key"), F.col("component").alias("own"))
    hubs = groups.select(F.col("node").alias("hub"), F.col("component").alias("home"))
    members = lists.filter("key <> hub").groupBy("hub", "key", "size").agg(F.collect_set("gram").alias("grams"))
    marked = members.join(own, "key", "left").join(hubs, "hub", "left")
    marked = marked.select("hub", "key", "size", "grams", F.coalesce("own", "key").alias("component"), F.coalesce("home", "hub").alias("home"))
    marked = marked.withColumn("free", F.col("component") != F.col("home")).drop("home")
    open_lists = marked.groupBy("hub").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
        F.ceil(F.count_if("free") / BLOCK).cast("int").alias("free_blocks"),
        (F.min("component") != F.max("component")).alias("is_open"),
    )
    members = marked.join(open_lists.filter("is_open").drop("is_open"), "hub")

    # A long list is cut into blocks, its free sets too, and pairs of blocks go to all tasks.
    def place(first: Column, second: Column, asks: bool) -> Column:
        return F.struct(first.cast("int").alias("first"), second.cast("int").alias("second"), F.lit(asks).alias("asks"))

    def every(blocks: str) -> Column:
        return F.sequence(F.lit(0), F.col(blocks) - 1)

    block, free_block = (F.pmod(F.xxhash64("key"), F.col(n)) for n in ("blocks", "free_blocks"))
    listed = F.transform(every("free_blocks"), lambda other: place(block, other, False))
    asking = F.transform(every("blocks"), lambda other: place(other, free_block, True))
    places = F.when(F.col("free"), F.concat(listed, asking)).otherwise(listed)
    members = members.select("hub", "key", "size", "grams", "component", "free", F.inline(places))
    members = members.join(sets.select("key", "sketch"), "key")
    task = F.pmod(F.xxhash64("hub", "first", "second"), F.lit(tasks)).alias("task")
    return members.groupBy(task).applyInArrow(compare, "a long, b long").distinct()


def _grouped(documents: DataFrame) -> DataFrame:
    """Rows doc_id, row, size and component, a key of the group; null without words."""
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _row().alias("row"), "text")
    buckets = 2 * shuffle_partitions(docs.sparkSession) + 1
    described = materialize(docs.mapInArrow(_describe, "doc_id long, row long, key long, size long, grams binary, sketch binary"))
    sets = described.filter("key IS NOT NULL").select("key", "size").distinct()
    sizes = sets.filter(F.col("size") <= 2 * MAX_SMALL).groupBy("size").count().collect()
    boundary = choose_boundary(dict(map(tuple, sizes)))

    lists = materialize(_inverted_lists(docs, partner_sizes(boundary + 1)[0], buckets))
    known = materialize(described.filter("key IS NOT NULL").select("key", "size", "sketch").dropDuplicates(["key"]))
    # Sets are linked only if the smaller has four fifths of the larger one's size.
    pairs = lists.filter("key <> hub AND 5 * least(size, hub_size) >= 4 * greatest(size, hub_size)")
    pairs = pairs.select(F.col("hub").alias("a"), F.col("key").alias("b")).distinct()
    links = _compared(_unless_apart(pairs, known), docs, described).union(_small_links(described, boundary))
    groups = materialize(components(links))
    compared = pairs.limit(0)
    for nearest in (True, False):
        pairs = materialize(_left_over(lists, groups, known, buckets, nearest).join(compared, ["a", "b"], "left_anti"))
        more, compared = _compared(pairs, docs, described), pairs
        groups = materialize(components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)))

    grouped = described.join(groups, described.key == groups.node, "left")
    return grouped.select("doc_id", "row", "size", F.coalesce("component", "key").alias("component"))


def near_copies(documents: DataFrame) -> DataFrame:
    """Group documents by similarity: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that links lead to, the document's own included.
    Documents without words are linked with none.  Null ids count as larger than all others.
    Rows that repeat stay; other columns are ignored.
    """
    grouped = _grouped(documents)
    firsts = grouped.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = grouped.join(firsts, "component", "left")
    return grouped.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def first_of_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each group, of the smallest id (null last), with its columns unchanged.

    Documents without words are in no group and all stay.
    """
    grouped = materialize(_grouped(docs).filter("component IS NOT NULL").select("doc_id", "row", "component"))
    firsts = grouped.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))["row"].alias("first"))
    marked = grouped.join(firsts, "component")
    copies = marked.filter("row <> first").select(F.col("row").alias("copy")).distinct()
    kept = docs.join(copies, _row() == F.col("copy"), "left_anti")
    # Rows that agree in id and text may both be first; only those are compared again.
    again = materialize(marked.filter("row = first").groupBy(F.col("row").alias("again")).count().filter("count > 1").select("again"))
    if again.isEmpty():
        return kept
    once = kept.join(again, _row() == F.col("again"), "left_anti")
    twice = kept.join(again, _row() == F.col("again"), "left_semi").select(F.struct("*").alias("doc"), _row().alias("row"))
    return once.union(twice.dropDuplicates(["row"]).select("doc.*"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, by five-word shingles."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
