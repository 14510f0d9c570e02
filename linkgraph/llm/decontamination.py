"""Find benchmark items that occur in documents, even with small changes.

An item occurs in a document if a passage turns into the whole item by few character edits.
By the q-gram lemma such a passage shares many character q-grams with the item, all on
nearly the same diagonal (document position minus item position).  The search counts shared
q-grams in overlapping bands of diagonals, keeps the bands that reach the count which the
edit budget implies, and verifies those by a banded alignment.  Short items share too few
q-grams for that and are searched as they are, at word borders.

Documents are read once and never shuffled.  The benchmark's q-grams go to every task; a
large benchmark is searched in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm import broadcast_object

Q = 10
EDIT_SHARE = 0.08
MIN_CHARS = 30  # of an item that may differ from its passage
PART_CHARS = 20_000_000  # benchmark characters that one pass over the documents searches
FILTER_BITS = 22
BASE = np.uint64(0x9E3779B97F4A7C15)


def codes(text: str | None) -> np.ndarray:
    """Characters as numbers, in lower case and with line ends and tabs as spaces.

    Positions stay those of the text: a letter whose lower case is longer is left alone.
    """
    text = text or ""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    found = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where((found >= 9) & (found <= 13), np.uint32(32), found)


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram at every position, built by doubling lengths."""
    if len(text) < Q:
        return np.empty(0, "u8")
    power = lambda n: np.uint64(pow(int(BASE), n, 1 << 64))
    one = (text.astype("u8") + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    two = one[:-1] + one[1:] * power(1)
    four = two[:-2] + two[2:] * power(2)
    eight = four[:-4] + four[4:] * power(4)
    return eight[: len(text) - Q + 1] + two[8:] * power(8)


def fewest_edits(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """Edits that turn some passage of ``text`` into the whole item, and where it ends.

    Only alignments between the diagonals ``low`` and ``high`` are tried.
    """
    width = high - low + 1
    padded = np.full(len(item) + width, 0xFFFFFFFF, "u4")
    start, end = max(low, 0), min(low + len(padded), len(text))
    padded[start - low : end - low] = text[start:end]
    steps = np.arange(width)
    row = np.zeros(width, "i8")
    for i, char in enumerate(item):
        kept = row + (padded[i : i + width] != char)
        kept[:-1] = np.minimum(kept[:-1], row[1:] + 1)
        row = np.minimum.accumulate(kept - steps) + steps
    best = int(row.argmin())
    return int(row[best]), low + len(item) + best


def as_text(found: np.ndarray) -> str:
    return found.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


class BenchmarkIndex(NamedTuple):
    """Items, their edit budgets, and their q-grams sorted by hash.

    A q-gram that an item repeats is kept once, at its first place.  ``needed`` is how many of an
    item's q-grams a passage within the budget has; an item that repeats itself a lot gets a
    smaller budget, so that this number means something.  ``short`` finds items that have no budget.
    """

    ids: list[int]
    items: list[np.ndarray]
    budgets: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    filter: np.ndarray
    needed: np.ndarray
    short: ahocorasick.Automaton | None

    @classmethod
    def build(cls, rows: list[tuple[int, str]], edit_share: float) -> BenchmarkIndex:
        items = [codes(text) for _, text in rows]
        lengths = np.array([len(item) for item in items], "i8")
        whole = lengths >= MIN_CHARS
        kept = [np.unique(gram_hashes(item if long else item[:0]), return_index=True) for item, long in zip(items, whole)]
        grams, first_places = [g for g, _ in kept], [places for _, places in kept]
        sizes = np.array([len(g) for g in grams], "i8")
        repeated = np.minimum(np.maximum(lengths - Q + 1, 0) - sizes, sizes // 2)
        budgets = np.maximum(np.minimum((edit_share * lengths).astype("i8"), (sizes - 1 - repeated) // Q), 0)
        short = ahocorasick.Automaton()
        for number in np.flatnonzero(~whole).tolist():
            text = as_text(items[number])
            short.add_word(text, (len(text), [*short.get(text, (0, []))[1], number]))
        short.make_automaton()
        hashes = np.concatenate([*grams, np.empty(0, "u8")])
        owners = np.repeat(np.arange(len(items)), sizes)
        places = np.concatenate([*first_places, np.empty(0, "i8")]).astype("i8")
        order = np.argsort(hashes, kind="stable")
        known = np.zeros(1 << FILTER_BITS, bool)
        known[hashes >> np.uint64(64 - FILTER_BITS)] = True
        ids, needed = [i for i, _ in rows], sizes - budgets * Q
        hashes, owners, places = hashes[order], owners[order], places[order]
        return cls(ids, items, budgets, hashes, owners, places, known, needed, short if len(short) else None)

    def search(self, text: np.ndarray) -> dict[int, tuple[int, int]]:
        """Items that occur in a text: item number to its fewest edits and the passage's end."""
        return self._search_short(as_text(text)) | self._search_long(text)

    def _search_short(self, text: str) -> dict[int, tuple[int, int]]:
        """Items without a budget, where no word of theirs goes on before or after them."""
        found: dict[int, tuple[int, int]] = {}
        for last, (size, numbers) in self.short.iter(text) if self.short else ():
            start, end = last - size + 1, last + 1
            if text[max(start - 1, 0) : start + 1].isalnum() and start or text[last : end + 1].isalnum() and end < len(text):
                continue
            for number in numbers:
                found.setdefault(number, (0, end))
        return found

    def _search_long(self, text: np.ndarray) -> dict[int, tuple[int, int]]:
        grams = gram_hashes(text)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - FILTER_BITS)])
        first = np.searchsorted(self.hashes, grams[at])
        n = np.searchsorted(self.hashes, grams[at], "right") - first
        if not n.any():
            return {}
        at, first, n = at[n > 0], first[n > 0], n[n > 0]
        entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        item = self.owners[entry]
        step = self.budgets[item] + 1
        # Diagonals of one occurrence span at most the budget, so one of the bands, each two
        # steps wide and starting every step, holds them all.
        band = (np.repeat(at, n) - self.places[entry]) // step
        keys = np.concatenate([item * (1 << 40) + band, item * (1 << 40) + band - 1]) + (1 << 39)
        keys, own = np.unique(keys, return_inverse=True)
        # A text may repeat a q-gram within a band; it counts once.
        width = int(self.places.max()) + 1
        shared = np.unique(own * width + np.tile(self.places[entry], 2))
        counts = np.bincount(shared // width, minlength=len(keys))
        item, band = keys >> 40, (keys & ((1 << 40) - 1)) - (1 << 39)
        budget, enough = self.budgets[item], counts >= self.needed[item]
        found: dict[int, tuple[int, int]] = {}
        for i, b, k in zip(item[enough].tolist(), band[enough].tolist(), budget[enough].tolist()):
            if found.get(i, (1,))[0] == 0:
                continue
            low, high = b * (k + 1) - k, (b + 2) * (k + 1) + k
            edits, end = fewest_edits(self.items[i], text, low, high)
            if edits <= k:
                found[i] = min(found.get(i, (edits, end)), (edits, end))
        return found


def _indexes(benchmark: DataFrame, edit_share: float) -> Iterator[Broadcast]:
    """The benchmark in parts of bounded size, of which the driver holds one at a time."""
    part, held = [], 0
    items = benchmark.filter(r"text RLIKE '\\S'").select(F.col("item_id").cast("long"), "text")
    for item_id, text in items.toLocalIterator():
        part.append((item_id, text))
        held += len(text)
        if held > PART_CHARS:
            yield broadcast_object(benchmark.sparkSession.sparkContext, BenchmarkIndex.build(part, edit_share))
            part, held = [], 0
    yield broadcast_object(benchmark.sparkSession.sparkContext, BenchmarkIndex.build(part, edit_share))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Every benchmark item that occurs in a document: doc_id, item_id, edits, end.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  At most ``edit_share`` of
    an item's characters may differ; letter case and the kind of white space do not count.
    ``end`` is where the closest passage ends.  Items shorter than 30 characters must occur
    unchanged, as whole words.  Null, empty and blank items occur nowhere, and null and empty
    texts hold no item.  Repeated rows give repeated results.
    """

    def searcher(shared):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = [
                    (doc, index.ids[i], edits, end)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for i, (edits, end) in index.search(codes(text.as_py())).items()
                ]
                columns = list(zip(*rows)) or [()] * 4
                names = ["doc_id", "item_id", "edits", "end"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        return search

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, edits long, end long"
    return reduce(
        DataFrame.union, [texts.mapInArrow(searcher(shared), schema) for shared in _indexes(benchmark, edit_share)]
    )


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The rows in whose text no benchmark item occurs, with their columns unchanged.

    Each row is judged by its own text, whatever its id; rows without a text stay.
    """

    def clean(shared):
        @F.arrow_udf("boolean")
        def is_clean(texts: pa.Array) -> pa.Array:
            return pa.array([not shared.value.search(codes(text.as_py())) for text in texts], pa.bool_())

        return is_clean

    for shared in _indexes(benchmark, edit_share):
        docs = docs.filter(clean(shared)(docs["text"]))
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, to keep test answers out of training data."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
