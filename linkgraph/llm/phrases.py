"""Find phrases whose words occur together far more often than chance would have it.

Frequent words are ranked by their frequency.  Pairs of neighbouring ranks are counted
in square tiles of the plane of all pairs: tiles that are well filled, those of the most frequent
ones, by a dense array with a cell for each pair, all others as sorted coordinates.  Frequent
pairs are ranked in turn and take the place of the words they start at, and pairs of neighbouring
pairs are phrases of three words; two more such steps give those of four and five.  A phrase is
frequent only if both its parts are, so no other phrase needs to be counted.

Documents are counted in groups (see ``groups``), each of which knows only its own words.  A group
sends its distinct pairs in compressed pieces, one for each range of their hashes, and gets back
which of them are frequent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.llm.groups import group_ids, pack, saved, unpack
from linkgraph.session import shuffle_partitions

LONGEST = 5
LEAST = 100  # occurrences of a phrase
BEST = 2000  # phrases reported for each language
GROUP_WORDS = 4_000_000
TILE_BITS = 11  # a tile has 2,048 ids on each side
NO_BREAK = bytes.maketrans(b".,;:!?\n\v\f\r", b"." * 10)
WORDS = "group long, items binary, place int, lang string, phrase string, n long"
PAIRS = "group long, items binary, bucket int, start int, first binary, second binary, n binary"
COUNTED = "home long, place binary, phrase binary, total binary, id long, first long, second long, n long"


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count pairs of ids ranked by frequency: the distinct pairs (two arrays), how often each
    occurs, and for every pair given, its place among the distinct ones.
    """
    if not len(first):
        return first, second, np.empty(0, "i8"), np.empty(0, "i8")
    side, cells = 1 << TILE_BITS, 1 << 2 * TILE_BITS
    width = int(max(first.max(), second.max())) // side + 1
    tile = (first >> TILE_BITS) * width + (second >> TILE_BITS)
    load, place = np.bincount(tile), np.empty(len(first), "i8")
    found, start = [], 0
    dense = np.flatnonzero(load >= cells // 16)
    for number in dense.tolist():
        chosen = np.flatnonzero(tile == number)
        cell = ((first[chosen] & (side - 1)) << TILE_BITS) | (second[chosen] & (side - 1))
        times = np.bincount(cell, minlength=cells)
        filled = np.flatnonzero(times)
        place[chosen] = start + (np.cumsum(times > 0) - 1)[cell]
        row, column = divmod(number, width)
        found.append((row * side + (filled >> TILE_BITS), column * side + (filled & (side - 1)), times[filled]))
        start += len(filled)
    chosen = np.flatnonzero(~np.isin(tile, dense))
    pairs, own, times = np.unique((first[chosen] << 32) | second[chosen], return_inverse=True, return_counts=True)
    place[chosen] = start + own
    found.append((pairs >> 32, pairs & 0xFFFFFFFF, times))
    return *[np.concatenate(column) for column in zip(*found)], place


def _rows(names: list[str], kinds: list[pa.DataType], size: int, columns: dict) -> pa.RecordBatch:
    arrays = [pa.array(columns[c], k) if c in columns else pa.nulls(size, k) for c, k in zip(names, kinds)]
    return pa.RecordBatch.from_arrays(arrays, names)


def _words(docs: DataFrame) -> DataFrame:
    """For each group of texts, one row with its running words as places, and one for each distinct word.

    A place of -1 separates pieces and texts.
    """
    names = [part.split()[0] for part in WORDS.split(", ")]
    kinds = [pa.int64(), pa.binary(), pa.int32(), pa.string(), pa.string(), pa.int64()]

    def flush(group: int, running: list[int], known: dict[str, dict[bytes, int]]) -> Iterator[pa.RecordBatch]:
        items = np.array(running, "i4")
        yield _rows(names, kinds, 1, {"group": [group], "items": [pack(items)]})
        times = np.bincount(items[items >= 0])
        for lang, words in known.items():
            del words[b"."]
            places = np.fromiter(words.values(), "i4", len(words))
            text = pa.array(list(words), pa.binary()).cast(pa.string())
            columns = {"group": np.full(len(words), group), "place": places, "lang": [lang] * len(words)}
            yield _rows(names, kinds, len(words), columns | {"phrase": text, "n": times[places]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = group_ids()

        def empty() -> tuple[list[int], dict[str, dict[bytes, int]]]:
            places = count()
            return [], defaultdict(lambda: defaultdict(places.__next__, {b".": -1}))

        running, known = empty()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                pieces = (text.as_py() or b"").lower().translate(NO_BREAK).replace(b".", b" . ")
                running += map(known[lang].__getitem__, pieces.split())
                running.append(-1)
                if len(running) > GROUP_WORDS:
                    yield from flush(next(groups), running, known)
                    running, known = empty()
        if running:
            yield from flush(next(groups), running, known)

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(read, WORDS)


def _numbers(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """A column of numbers, or of packed ones."""
    if not pa.types.is_binary(column.type):
        return column.to_numpy()
    return np.concatenate([np.empty(0, kind), *(unpack(data, kind) for data in column.to_pylist())])


def _pairs(parts: DataFrame, found: DataFrame, buckets: int) -> DataFrame:
    """Put frequent phrases in the place of their parts and count neighbouring ones in each group.

    ``found`` has home (the group), place, phrase (its id) and total of the frequent phrases.  In
    each group they are ranked by frequency.  New pairs are placed by bucket, a range of hashes.
    """
    names = [part.split()[0] for part in PAIRS.split(", ")]
    kinds = [pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]

    def pair(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows or not answers.num_rows:
            return pa.Table.from_batches([_rows(names, kinds, 0, {})])
        group, items = texts.column("group")[0].as_py(), unpack(texts.column("items")[0].as_py())
        places, ids = _numbers(answers.column("place"), "<i4"), _numbers(answers.column("phrase"), "<i8")
        order = np.lexsort((ids, -_numbers(answers.column("total"), "<i8")))
        ids, ranks = ids[order], np.full(max(items.max(), places.max()) + 2, -1, "i8")
        ranks[places[order]] = np.arange(len(ids))
        items = ranks[items]  # the last rank is -1, as is the place of a break
        starts = np.flatnonzero((items[:-1] >= 0) & (items[1:] >= 0))
        first, second, times, place = count_pairs(items[starts], items[starts + 1])
        first, second = ids[first], ids[second]
        mixed = (first.astype("u8") * np.uint64(0x9E3779B97F4A7C15) + second.astype("u8")) * np.uint64(0xC2B2AE3D27D4EB4F)
        bucket = ((mixed >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        order = np.lexsort((second, first, bucket))
        moved = np.empty(len(order), "i4")
        moved[order] = np.arange(len(order))
        following = np.full(len(items), -1, "i4")
        following[starts] = moved[place]
        filled, begin = np.unique(bucket[order], return_index=True)
        cuts = list(zip(begin, [*begin[1:], len(order)]))
        first, second, times = first[order], second[order], times[order]
        columns = {"group": np.full(len(filled), group), "bucket": filled.astype("i4"), "start": begin.astype("i4")}
        columns["first"] = [pack(np.diff(first[i:j], prepend=0), "<i8") for i, j in cuts]
        columns |= {"second": [pack(second[i:j], "<i8") for i, j in cuts], "n": [pack(times[i:j]) for i, j in cuts]}
        whole = _rows(names, kinds, 1, {"group": [group], "items": [pack(following)]})
        return pa.Table.from_batches([whole, _rows(names, kinds, len(filled), columns)])

    texts = parts.filter("items IS NOT NULL").select("group", "items")
    return texts.groupBy("group").cogroup(found.groupBy("home")).applyInArrow(pair, PAIRS)


def _frequent_pairs(parts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Pairs with at least ``least`` occurrences over all groups, and their places in the groups."""
    names = [part.split()[0] for part in COUNTED.split(", ")]
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), *[pa.int64()] * 4]

    def count_bucket(table: pa.Table) -> pa.Table:
        first = [np.cumsum(unpack(data, "<i8")) for data in table.column("first").to_pylist()]
        place = np.concatenate([np.arange(len(f)) + start for f, start in zip(first, table.column("start").to_pylist())])
        owner = np.repeat(np.arange(len(first)), [len(f) for f in first])
        first, second = np.concatenate(first), _numbers(table.column("second"), "<i8")
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        is_new = np.ones(len(order), bool)
        is_new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        number = np.cumsum(is_new) - 1
        total = np.bincount(number, _numbers(table.column("n"), "<i4")[order]).astype("i8")
        frequent = total >= least
        ids = (table.column("bucket")[0].as_py() << 32) + np.cumsum(frequent) - 1
        chosen = {"id": ids[frequent], "first": first[is_new][frequent], "second": second[is_new][frequent], "n": total[frequent]}
        # Tell every group which of its pairs are frequent.
        kept = np.flatnonzero(frequent[number])
        kept = kept[np.argsort(owner[order[kept]], kind="stable")]
        homes, begin = np.unique(owner[order[kept]], return_index=True)
        own = [kept[i:j] for i, j in zip(begin, [*begin[1:], len(kept)])]
        answers = {"home": table.column("group").to_numpy()[homes], "place": [pack(place[order[k]]) for k in own]}
        answers |= {"phrase": [pack(ids[number[k]], "<i8") for k in own], "total": [pack(total[number[k]], "<i8") for k in own]}
        sizes = len(chosen["id"]), len(homes)
        return pa.Table.from_batches([_rows(names, kinds, size, c) for size, c in zip(sizes, (chosen, answers))])

    pairs = parts.filter("bucket IS NOT NULL").drop("items")
    counted = saved(pairs.groupBy("bucket").applyInArrow(count_bucket, COUNTED), "phrases")
    answers = counted.filter("home IS NOT NULL").select("home", "place", "phrase", "total")
    return counted.filter("id IS NOT NULL").select("id", "first", "second", "n"), answers


def _frequent_words(parts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Words with at least ``least`` occurrences over all groups, and their places in the groups.

    A word's id is the number of its first row once rows are sorted by word.
    """
    keys = ["lang", "phrase"]
    rows = parts.filter("place IS NOT NULL").select("group", "place", *keys, "n")
    rows = rows.repartition(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    whole = Window.partitionBy(*keys)
    counted = rows.select("group", "place", *keys, "row", F.sum("n").over(whole).alias("n"), F.min("row").over(whole).alias("id"))
    is_first = (F.col("row") == F.col("id")).alias("is_first")
    # The text of a word is kept in its first row only.
    kept = [F.when(F.col("row") == F.col("id"), F.col(key)).alias(key) for key in keys]
    counted = saved(counted.filter(F.col("n") >= least).select("group", "place", *kept, "n", "id", is_first), "phrases")
    words = counted.filter("is_first").select("id", *keys, "n")
    return words, counted.select(F.col("group").alias("home"), "place", F.col("id").alias("phrase"), F.col("n").alias("total"))


def _described(phrases: DataFrame, shorter: DataFrame) -> DataFrame:
    """Give phrases their text and the counts of all their beginnings and ends, shortest first."""
    first = shorter.select(
        F.col("id").alias("first"), "lang", F.col("phrase").alias("start"),
        F.array_append("lefts", F.col("n")).alias("lefts"),
    )
    second = shorter.select(F.col("id").alias("second"), "last", F.array_append("rights", F.col("n")).alias("rights"))
    joined = phrases.join(first, "first").join(second, "second")
    text = F.concat_ws(" ", "start", "last").alias("phrase")
    return joined.select("id", "first", "second", "lang", text, "last", "n", "lefts", "rights")


def _scored(phrases: DataFrame, longer: DataFrame | None, words: int) -> DataFrame:
    """Phrases of so many words that no longer one covers: lang, phrase, a, and the weakest cut.

    A longer phrase with as many occurrences has, between the two, one with a single word more
    and as many, so only those are looked at.
    """
    if longer is not None:
        covers = longer.select(F.col("first").alias("id"), F.col("n").alias("cover"))
        covers = covers.union(longer.select("second", "n")).groupBy("id").agg(F.max("cover").alias("cover"))
        phrases = phrases.join(covers, "id", "left").filter("cover IS NULL OR cover < n")
    cuts = [F.struct(F.lit(k).alias("k"), F.col("lefts")[k - 1].alias("l"), F.col("rights")[words - k - 1].alias("r"))
            for k in range(1, words)]
    return phrases.select("lang", "phrase", F.col("n").alias("a"), F.array(*cuts).alias("cuts"))


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to five words in each language, from rows (lang, text).

    A phrase is scored by its weakest cut into two parts: 1000 * a * n / (l * r), rounded down,
    for ``a`` occurrences of the phrase, ``l`` and ``r`` of the parts and ``n`` running words.
    Phrases found only within a longer one are left out.  Letters A-Z count as lower case, and no
    phrase reaches over a punctuation mark or line end.  Null languages are ``und``; null and
    empty texts have no words; repeated rows count each time; other columns are ignored.
    """
    parts = saved(_words(docs), "phrase-words")
    sizes = parts.filter("place IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("size"))
    words, places = _frequent_words(parts, least)
    # As many buckets as groups, so that none grows with the corpus.
    buckets = max(shuffle_partitions(docs.sparkSession), parts.filter("items IS NOT NULL").count())
    none = F.array().cast("array<bigint>")
    levels = [words.select("id", "lang", "phrase", F.col("phrase").alias("last"), "n", none.alias("lefts"), none.alias("rights"))]
    for _ in range(2, LONGEST + 1):
        parts = saved(_pairs(parts, places, buckets), "phrase-pairs")
        phrases, places = _frequent_pairs(parts, least)
        levels.append(saved(_described(phrases, levels[-1]), "phrase-texts"))
    candidates = None
    for words_in, phrases in enumerate(levels[1:], 2):
        scored = _scored(phrases, levels[words_in] if words_in < LONGEST else None, words_in)
        candidates = scored if candidates is None else candidates.union(scored)
    # Decimals of 38 digits hold 1000 * a * n for corpora of up to 10^17 words.
    exact = "CAST({} AS DECIMAL(18, 0))".format
    score = f"(1000 * ({exact('a')} * {exact('size')})) DIV ({exact('cut.l')} * {exact('cut.r')})"
    rated = candidates.join(sizes, "lang").select(
        "lang", "phrase", "a", F.col("size").alias("n"),
        F.expr(f"array_min(transform(cuts, cut -> struct({score} AS score, cut.k AS k, cut.l AS l, cut.r AS r)))").alias("cut"),
    )
    rated = rated.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # The best of each part of a language first, so that no task sorts all its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    rated = rated.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    ranked = rated.filter(F.col("rank") <= best).withColumn("rank", rank).filter(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
