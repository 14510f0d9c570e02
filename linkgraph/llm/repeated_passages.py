"""Remove passages that occur earlier in the corpus, by windows of words of doubling length.

A window of n words can only repeat if its parts do.  The search starts with windows of a
quarter of that length; those that occur once are dropped, the others are extended to twice
their length, and again, until whole windows are compared.  Of the short windows inside a
long one only that of the least hash is looked up.  Equal long windows agree in it, so none
is missed, and one position in ten or so is shuffled.

Tasks exchange packed arrays instead of rows.  A task sends at most two places of any window
and settles the others itself, so a passage that half of the corpus shares loads no task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.session import shuffle_partitions

WINDOW = 20
FLUSH = 1_000_000  # places that a task holds before it sends them
# A place is a document (its id, and a checksum of its text in case ids repeat) and the
# position of a window's first word.
PLACE = np.dtype([("doc", "<i8"), ("start", "<i4"), ("tag", "<u4")])
PACKED = "bucket int, settled boolean, keys binary, hashes binary, places binary"
NAMES = ["bucket", "settled", "keys", "hashes", "places"]


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring windows as one."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


class Windows:
    """Hashes of a text's windows of n/4, n/2 and n words, by the position of the first word."""

    def __init__(self, text: bytes, n: int):
        self.words = text.split()
        self.tag = zlib.crc32(text)
        self.count = max(len(self.words) - n + 1, 0)
        if self.count:
            quarter = one = pd.util.hash_array(np.array(self.words, object), categorize=False)
            for _ in range(n // 4 - 1):
                quarter = joined(quarter[:-1], one[len(one) - len(quarter) + 1 :])
            self.quarter = quarter
            self.half = joined(quarter[: -(n // 4)], quarter[n // 4 :])
            self.whole = joined(self.half[: -(n // 2)], self.half[n // 2 :])
            self.short = self._least(quarter)
            self.middle = self.half[self._least(self.half)]

    def _least(self, hashes: np.ndarray) -> np.ndarray:
        """For each long window, where the shorter one of the least hash inside it starts."""
        inside = np.lib.stride_tricks.sliding_window_view(hashes, len(hashes) - self.count + 1)
        return inside.argmin(axis=1) + np.arange(self.count)

    def places(self, doc: int, starts: np.ndarray) -> np.ndarray:
        found = np.empty(len(starts), PLACE)
        found["doc"], found["start"], found["tag"] = doc, starts, self.tag
        return found


def _ranked(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the distinct entries are, and how many equal hashes stand at earlier places.

    A place that comes twice, from a row that repeats a document whole, is one entry.
    """
    order = np.lexsort((places["tag"], places["start"], places["doc"], hashes))
    ordered, at = hashes[order], places[order]
    again = np.zeros(len(order), bool)
    again[1:] = (ordered[1:] == ordered[:-1]) & (at[1:] == at[:-1])
    order, ordered = order[~again], ordered[~again]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)]
    at = np.arange(len(order))
    return order, at - np.maximum.accumulate(np.where(new, at, 0))


def _rows(buckets: np.ndarray, settled: bool, *arrays: np.ndarray) -> list[tuple]:
    """Pack arrays into one row for each bucket."""
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    ends = [*starts[1:].tolist(), len(order)]
    arrays = [a[order] for a in arrays]
    return [
        (b, settled, *[a[s:e].tobytes() for a in arrays]) for b, s, e in zip(found.tolist(), starts.tolist(), ends)
    ]


def _table(rows: list[tuple]) -> pa.Table:
    types = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*rows)) or [()] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], NAMES)


def _sent(keys: np.ndarray, hashes: np.ndarray, places: np.ndarray, buckets: int) -> list[tuple]:
    """Rows for what other tasks must see: two places of each window; the rest is settled."""
    chosen, ranks = _ranked(hashes, places)
    keys, hashes, places, rest = keys[chosen], hashes[chosen], places[chosen], ranks > 1
    home = (keys % np.uint64(buckets)).astype("i4")
    rows = _rows(home[~rest], False, keys[~rest], hashes[~rest], places[~rest])
    if rest.any():
        none = np.zeros(int(rest.sum()), "V0")
        rows += _rows((places["doc"][rest] % buckets).astype("i4"), True, none, none, places[rest])
    return rows


def _array(table: pa.Table, name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype)


def _repeats(packed: DataFrame, buckets: int, keep_first: bool) -> DataFrame:
    """Places of windows that occur more than once, packed by the home of their document."""

    def compare(table: pa.Table) -> pa.Table:
        settled = table.filter(table.column("settled"))
        open_ = table.filter(pa.compute.invert(table.column("settled")))
        keys, hashes, places = _array(open_, "keys", "u8"), _array(open_, "hashes", "u8"), _array(open_, "places", PLACE)
        # Shorter windows that occur alone end here; the others are compared at full length.
        _, owner, n = np.unique(keys, return_inverse=True, return_counts=True)
        alive = n[owner] > 1
        hashes, places = hashes[alive], places[alive]
        chosen, ranks = _ranked(hashes, places)
        hashes, places, found = hashes[chosen], places[chosen], ranks > 0
        if not keep_first:
            found = np.isin(hashes, hashes[found])
        found = np.concatenate([places[found], _array(settled, "places", PLACE)])
        none = np.zeros(len(found), "V0")
        return _table(_rows((found["doc"] % buckets).astype("i4"), True, none, none, found))

    return packed.groupBy("bucket").applyInArrow(compare, PACKED)


def remove_repeated_passages(docs: DataFrame, n: int = WINDOW) -> DataFrame:
    """Drop every word that lies in a window of n words which starts earlier in the corpus.

    Earlier means a smaller doc_id (null first), or the same and an earlier word.  Windows are
    judged on the texts as given.  Words are runs of anything but ASCII white space.

    Returns doc_id, n_words, n_removed and text, the words kept, joined by single spaces.
    Null, empty and short texts lose nothing.  Rows that repeat a document whole, id
    included, count as one place and keep the same words.  Other columns are ignored.
    """
    if n < 4 or n % 4:
        raise ValueError("the window length must be a multiple of 4")
    buckets = 2 * shuffle_partitions(docs.sparkSession) + 1  # odd, as ids may come in even steps
    smallest = -(2**62)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(smallest))
    texts = docs.select(key.alias("doc_id"), "text")

    def first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, places, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                windows = Windows(text.as_py() or b"", n)
                if windows.count:
                    at = np.unique(windows.short)
                    hashes.append(windows.quarter[at])
                    places.append(windows.places(doc, at))
                    held += len(at)
                if held > FLUSH:
                    found = np.concatenate(hashes)
                    yield from _table(_sent(found, found, np.concatenate(places), buckets)).to_batches()
                    hashes, places, held = [], [], 0
        if held:
            found = np.concatenate(hashes)
            yield from _table(_sent(found, found, np.concatenate(places), buckets)).to_batches()

    def by_document(table: pa.Table) -> dict[tuple[int, int], np.ndarray]:
        places = _array(table, "places", PLACE)
        places = places[np.lexsort((places["tag"], places["doc"]))]
        cuts = np.flatnonzero((places["doc"][1:] != places["doc"][:-1]) | (places["tag"][1:] != places["tag"][:-1])) + 1
        return {(int(p["doc"][0]), int(p["tag"][0])): p["start"] for p in np.split(places, cuts) if len(p)}

    def next_level(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        known, keys, hashes, places = by_document(repeats), [], [], []
        for doc, text in zip(texts.column("doc_id").to_pylist(), texts.column("text").cast(pa.large_binary())):
            text = text.as_py() or b""
            starts = known.get((doc, zlib.crc32(text)))
            if starts is not None:
                windows = Windows(text, n)
                repeated = np.zeros(len(windows.words), bool)
                repeated[starts] = True
                at = np.flatnonzero(repeated[windows.short])
                keys.append(windows.middle[at])
                hashes.append(windows.whole[at])
                places.append(windows.places(doc, at))
        if not keys:
            return _table([])
        return _table(_sent(np.concatenate(keys), np.concatenate(hashes), np.concatenate(places), buckets))

    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        known, rows = by_document(repeats), []
        for doc, text in zip(texts.column("doc_id").to_pylist(), texts.column("text").cast(pa.large_binary())):
            text = text.as_py() or b""
            words, starts = text.split(), known.get((doc, zlib.crc32(text)))
            kept = words
            if starts is not None:
                edges = np.zeros(len(words) + 1, "i8")
                starts = np.unique(starts)
                edges[starts] += 1
                edges[starts + n] -= 1
                kept = [w for w, covered in zip(words, np.cumsum(edges).tolist()) if not covered]
            rows.append((None if doc == smallest else doc, len(words), len(words) - len(kept), b" ".join(kept)))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        arrays = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, types)]
        arrays[3] = arrays[3].cast(pa.string())
        return pa.table(arrays, ["doc_id", "n_words", "n_removed", "text"])

    homed = texts.withColumn("home", F.pmod("doc_id", F.lit(buckets)).cast("int")).groupBy("home")
    short = _repeats(texts.mapInArrow(first_level, PACKED), buckets, keep_first=False)
    long = homed.cogroup(short.groupBy("bucket")).applyInArrow(next_level, PACKED)
    later = _repeats(long, buckets, keep_first=True)
    return homed.cogroup(later.groupBy("bucket")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat an earlier passage of 20 words, and a digest of the rest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
