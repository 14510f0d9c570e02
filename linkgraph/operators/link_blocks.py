"""Sums of page scores along links, with the links kept as blocks of a square matrix.

Pages are dealt into ``side`` classes by id, and block (s, t) holds the links from class s to class
t as arrays.  The blocks are saved once.  A pass sends each page's score to the ``side`` blocks that
hold its links, and each block returns one sum for each page it links to.  So a pass exchanges
``2 * side`` numbers for each page, however many links there are, and no links at all.  Pages and
links with very many links are spread over ``side`` blocks too.

The functions that run in tasks are nested, so they ship to Python workers by value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.session import materialize_round, shuffle_partitions

# What one block may hold on average: 4 bytes for each link, 8 for each page at either end.
LINKS_PER_BLOCK = 80_000_000
PAGES_PER_BLOCK = 16_000_000
# Fewer links than this are not worth another task.  Links are counted once they are packed; until
# then each page stands for one.
LEAST_LINKS_PER_BLOCK = 25_000
# Links that a task sorts at once while it packs them.
LINKS_PER_PIECE = 2_000_000
# Pages of one class whose sums travel together.
PAGES_PER_SUM = 65_536

LINKS_SCHEMA = "block int, sources binary, degrees binary, counts binary, targets binary"
SCORES_SCHEMA = "block int, first bigint, numbers binary"
SUMS_SCHEMA = "range bigint, first bigint, carried boolean, numbers binary"


@dataclass
class LinkBlocks:
    """Saved links of pages 1 .. ``num_pages`` in ``side * side`` blocks."""

    table: DataFrame
    side: int
    num_pages: int


def link_blocks(known_edges: DataFrame, num_pages: int) -> LinkBlocks:
    """Pack links (src, dst) between pages 1 .. ``num_pages``; repeated links count each time.

    A row holds links of one block: its ``sources`` with their links in ``counts``, all ``targets``
    in that order, and in ``degrees`` the links that the same sources have in all blocks.
    """
    spark = known_edges.sparkSession
    tasks = min(spark.sparkContext.defaultParallelism, num_pages / LEAST_LINKS_PER_BLOCK)
    side = max(1, math.ceil(math.sqrt(tasks)), math.ceil(num_pages / PAGES_PER_BLOCK))
    blocks = _packed(known_edges, num_pages, side)
    links = (blocks.table.agg(F.sum(F.length("targets"))).first()[0] or 0) // 4
    if links > LINKS_PER_BLOCK * side * side:  # far more links than usual for each page
        blocks = _packed(known_edges, num_pages, math.ceil(math.sqrt(links / LINKS_PER_BLOCK)))
    return blocks


def _packed(known_edges: DataFrame, num_pages: int, side: int) -> LinkBlocks:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
            if (np.diff(src) < 0).any():
                order = np.argsort(src, kind="stable")
                src, dst = src[order], dst[order]
            starts = np.flatnonzero(np.diff(src, prepend=-1))
            sources, degrees = src[starts], np.diff(starts, append=len(src))
            place, target = np.repeat(np.arange(len(sources)), degrees), dst % side
            found = []
            for t in range(side):
                into = np.flatnonzero(target == t)
                counts, to = np.bincount(place[into], minlength=len(sources)), dst[into] // side
                giver = sources[place[into]] % side
                for s in range(side):
                    own = sources % side == s
                    arrays = sources[own] // side, degrees[own], counts[own], to[giver == s]
                    if own.any():
                        found.append((s * side + t, *[a.astype("<u4").tobytes() for a in arrays]))
            names = ["block", "sources", "degrees", "counts", "targets"]
            types = [pa.int32()] + [pa.binary()] * 4
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

        waiting, held = [], 0
        for batch in batches:
            waiting.append([batch.column(c).to_numpy(zero_copy_only=False) - 1 for c in ("src", "dst")])
            held += batch.num_rows
            if held >= LINKS_PER_PIECE:
                yield rows(*map(np.concatenate, zip(*waiting)))
                waiting, held = [], 0
        if held:
            yield rows(*map(np.concatenate, zip(*waiting)))

    packed = known_edges.select("src", "dst").mapInArrow(pack, LINKS_SCHEMA)
    partitions = shuffle_partitions(known_edges.sparkSession)
    table = materialize_round(packed.repartition(partitions, "block"), keep_partitions=True)
    return LinkBlocks(table=table, side=side, num_pages=num_pages)


def passed_scores(blocks: LinkBlocks, pages: DataFrame, scores: Sequence[str], carried: Sequence[str] = ()) -> DataFrame:
    """(id, scores..., carried...): for every page, the sum of what its linking pages pass on.

    Each page of ``pages`` divides each of its ``scores`` evenly among its links.  The numbers in the
    ``carried`` columns stay with their page, as doubles.  ``pages`` holds every page once, best in
    the order of ids, as the result of an earlier pass does: neighbours travel together.
    """
    side, num_pages = blocks.side, blocks.num_pages
    scores, carried = list(scores), list(carried)
    span = PAGES_PER_SUM * side

    def runs(batch: pa.RecordBatch, columns: list[str], width: int) -> Iterator[tuple[int, np.ndarray]]:
        """The first page, from 0, and the numbers of each run of successive pages within a width."""
        ids = batch.column("id").to_numpy(zero_copy_only=False) - 1
        numbers = np.array([batch.column(c).to_numpy(zero_copy_only=False) for c in columns], "<f8")
        cuts = np.flatnonzero((np.diff(ids) != 1) | (ids[1:] % width == 0)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(ids)]):
            if high > low:
                yield int(ids[low]), numbers[:, low:high]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, numbers in runs(batch, scores, num_pages):
                for skip in range(min(side, numbers.shape[1])):
                    place, source = divmod(first + skip, side)
                    data = numbers[:, skip::side].tobytes()
                    found += [(source * side + target, place, data) for target in range(side)]
            if found:
                columns = zip(zip(*found), (pa.int32(), pa.int64(), pa.binary()))
                yield pa.record_batch([pa.array(c, t) for c, t in columns], names=["block", "first", "numbers"])

    def sums_table(rows: list[tuple]) -> pa.Table:
        types = {"range": pa.int64(), "first": pa.int64(), "carried": pa.bool_(), "numbers": pa.binary()}
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], names=list(types))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(z // span, z % span, True, n.tobytes()) for z, n in runs(batch, carried, span)]
            yield from sums_table(rows).to_batches()

    def add_up(given: pa.Table, links: pa.Table) -> pa.Table:
        def array(column: str, row: int) -> np.ndarray:
            return np.frombuffer(links.column(column)[row].as_buffer(), "<u4")

        source, target = divmod(given.column("block")[0].as_py(), side)
        if not links.num_rows and source:
            return sums_table([])
        # Rows arrive in any order; sums of the same numbers in another order differ in their last digits.
        rows = sorted(range(links.num_rows), key=lambda row: bytes(links.column("targets")[row].as_buffer()[:256]))
        score = np.zeros((len(scores), len(range(source, num_pages, side))))
        for first, numbers in zip(given.column("first").to_pylist(), given.column("numbers")):
            part = np.frombuffer(numbers.as_buffer(), "<f8").reshape(len(scores), -1)
            score[:, first : first + part.shape[1]] = part
        degrees = np.zeros(score.shape[1], np.int64)
        for row in range(links.num_rows):
            degrees[array("sources", row)] += array("degrees", row)
        score /= np.maximum(degrees, 1)
        total = np.zeros((len(scores), len(range(target, num_pages, side))))
        for row in rows:
            sources, counts, targets = array("sources", row), array("counts", row), array("targets", row).astype(np.intp)
            for one, into in zip(score, total):
                np.add.at(into, targets, np.repeat(one[sources], counts))
        starts = range(0, total.shape[1], PAGES_PER_SUM)
        return sums_table([(i, target, False, total[:, z : z + PAGES_PER_SUM].tobytes()) for i, z in enumerate(starts)])

    def join_up(table: pa.Table) -> pa.Table:
        start = table.column("range")[0].as_py() * span
        size = min(span, num_pages - start)
        total, kept = np.zeros((len(scores), size)), np.zeros((len(carried), size))
        for first, own, numbers in zip(*[table.column(c).to_pylist() for c in ("first", "carried", "numbers")]):
            part = np.frombuffer(numbers, "<f8").reshape(len(carried if own else scores), -1)
            if own:
                kept[:, first : first + part.shape[1]] = part
            else:
                total[:, first::side] += part
        return pa.table([np.arange(start + 1, start + size + 1), *total, *kept], names=["id", *scores, *carried])

    given = pages.select("id", *scores).mapInArrow(send, SCORES_SCHEMA)
    sums = given.groupBy("block").cogroup(blocks.table.groupBy("block")).applyInArrow(add_up, SUMS_SCHEMA)
    if carried:
        sums = sums.union(pages.select("id", *[F.col(c).cast("double") for c in carried]).mapInArrow(keep, SUMS_SCHEMA))
    schema = ", ".join(["id bigint", *[f"`{c}` double" for c in scores + carried]])
    return sums.groupBy("range").applyInArrow(join_up, schema)
