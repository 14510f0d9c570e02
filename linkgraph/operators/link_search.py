"""Searches along saved blocks of links, with one small number for each page.

A search keeps how many clicks away each page is, as compressed arrays of successive pages.  A click
sends one bit for each page to the ``side`` blocks that hold its links, and each block returns one
bit for each page at their other end.  So no links are exchanged, whichever way they are followed
and however many pages are found at once, and no table of pages is joined.

The functions that run in tasks are nested, so they ship to Python workers by value.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.link_blocks import LinkBlocks
from linkgraph.session import materialize_round

# Pages of one class whose bits travel together.
PAGES_PER_RUN = 262_144
# Ways to follow links: from source to target, or back.
AHEAD, BACK = False, True
# In place of a class: the clicks that pages had before.
OWN = -1

BITS_SCHEMA = "block int, back boolean, range bigint, bits binary"
FOUND_SCHEMA = "range bigint, class int, bits binary"
CLICKS_SCHEMA = "range bigint, clicks binary, pages bigint"


def _packing() -> tuple[Callable, Callable, Callable, Callable]:
    """Functions that pack and unpack the bits and the clicks of successive pages; -1 clicks mean not found."""

    def pack_bits(flags: np.ndarray) -> bytes:
        return zlib.compress(np.packbits(flags).tobytes(), 1)

    def bits(data: bytes, size: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(zlib.decompress(data), np.uint8), count=size).astype(bool)

    def pack_clicks(clicks: np.ndarray) -> bytes:
        return zlib.compress(clicks.astype("<i4").tobytes(), 1)

    def clicks(data: bytes) -> np.ndarray:
        return np.frombuffer(zlib.decompress(data), "<i4")

    return pack_bits, bits, pack_clicks, clicks


def chosen_pages(blocks: LinkBlocks, page: int | None = None) -> DataFrame:
    """(range, clicks, pages): 0 clicks for one page, or for all; one row for each range of pages."""
    num_pages, span = blocks.num_pages, PAGES_PER_RUN * blocks.side
    pack_clicks = _packing()[2]

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.column("range").to_pylist():
                clicks = np.zeros(min(span, num_pages - place * span), np.int32)
                if page is not None:
                    clicks[np.arange(len(clicks)) + place * span + 1 != page] = -1
                columns = [[place], [pack_clicks(clicks)], [int((clicks == 0).sum())]]
                yield pa.record_batch([pa.array(c) for c in columns], names=["range", "clicks", "pages"])

    ranges = blocks.table.sparkSession.range(-(-num_pages // span)).withColumnRenamed("id", "range")
    return ranges.mapInArrow(start, CLICKS_SCHEMA)


def merged_pages(blocks: LinkBlocks, tables: Sequence[DataFrame], rule: Callable[..., np.ndarray]) -> DataFrame:
    """(range, clicks, pages): what ``rule`` makes of the clicks in each of ``tables``, page by page."""
    pack_clicks, clicks = _packing()[2:]

    def merge(rows: pa.Table) -> pa.Table:
        parts = dict(zip(rows.column("part").to_pylist(), rows.column("clicks").to_pylist()))
        made = rule(*[clicks(parts[i]) for i in sorted(parts)])
        columns = [[rows.column("range")[0].as_py()], [pack_clicks(made)], [int((made >= 0).sum())]]
        return pa.table([pa.array(c) for c in columns], names=["range", "clicks", "pages"])

    rows = [table.select("range", F.lit(i).alias("part"), "clicks") for i, table in enumerate(tables)]
    union = rows[0]
    for more in rows[1:]:
        union = union.union(more)
    return materialize_round(union.groupBy("range").applyInArrow(merge, CLICKS_SCHEMA))


def page_clicks(blocks: LinkBlocks, table: DataFrame) -> DataFrame:
    """(id, clicks) for every page found."""
    span = PAGES_PER_RUN * blocks.side
    unpack = _packing()[3]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, data in zip(batch.column("range").to_pylist(), batch.column("clicks").to_pylist()):
                clicks = unpack(data)
                found = np.flatnonzero(clicks >= 0)
                yield pa.record_batch([pa.array(found + (place * span + 1)), pa.array(clicks[found])], names=["id", "clicks"])

    return table.select("range", "clicks").mapInArrow(rows, "id bigint, clicks int")


def count_pages(table: DataFrame) -> int:
    return table.agg(F.sum("pages")).first()[0] or 0


def _click(blocks: LinkBlocks, table: DataFrame, ways: Sequence[bool], last: int, keep: bool) -> DataFrame:
    """Follow the links of the pages found at click ``last``.

    Pages found for the first time get ``last + 1`` clicks, and ``pages`` counts them.  With ``keep``
    no page is added; those that no link leads to are dropped, and ``pages`` counts the others.
    """
    side, num_pages, run = blocks.side, blocks.num_pages, PAGES_PER_RUN
    pack_bits, bits, pack_clicks, unpack = _packing()

    def made(rows: list[tuple], names: Sequence[str], types: Sequence[pa.DataType]) -> pa.Table:
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=list(names))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, data in zip(batch.column("range").to_pylist(), batch.column("clicks").to_pylist()):
                newest, rows = unpack(data) == last, []
                for own in range(side):
                    if newest[own::side].any():
                        packed = pack_bits(newest[own::side])
                        for way in ways:
                            rows += [(i * side + own if way else own * side + i, way, place, packed) for i in range(side)]
                types = pa.int32(), pa.bool_(), pa.int64(), pa.binary()
                yield from made(rows, ("block", "back", "range", "bits"), types).to_batches()

    def follow(given: pa.Table, links: pa.Table) -> pa.Table:
        def array(column: str, row: int) -> np.ndarray:
            return np.frombuffer(links.column(column)[row].as_buffer(), "<u4")

        found = []
        for way in set(given.column("back").to_pylist()) if links.num_rows else ():
            ends = divmod(given.column("block")[0].as_py(), side)
            giver, taker = ends[::-1] if way else ends
            newest = np.zeros(len(range(giver, num_pages, side)), bool)
            for back, place, data in zip(*[given.column(c).to_pylist() for c in ("back", "range", "bits")]):
                if back == way:
                    part = newest[place * run : (place + 1) * run]
                    part[:] = bits(data, len(part))
            into = np.zeros(len(range(taker, num_pages, side)), bool)
            for row in range(links.num_rows):
                sources, counts, targets = array("sources", row), array("counts", row), array("targets", row)
                if way:
                    into[np.repeat(sources, counts)[newest[targets]]] = True
                else:
                    into[targets[np.repeat(newest[sources], counts)]] = True
            for place, start in enumerate(range(0, len(into), run)):
                if into[start : start + run].any():
                    found.append((place, taker, pack_bits(into[start : start + run])))
        return made(found, ("range", "class", "bits"), (pa.int64(), pa.int32(), pa.binary()))

    def update(rows: pa.Table) -> pa.Table:
        parts = list(zip(rows.column("class").to_pylist(), rows.column("bits").to_pylist()))
        clicks = unpack(dict(parts)[OWN]).copy()
        led_to = np.zeros(len(clicks), bool)
        for own, data in parts:
            if own != OWN:
                led_to[own::side] |= bits(data, len(range(own, len(clicks), side)))
        if keep:
            clicks[~led_to] = -1
        else:
            clicks[led_to & (clicks < 0)] = last + 1
        counted = int((clicks == (last if keep else last + 1)).sum())
        row = (rows.column("range")[0].as_py(), pack_clicks(clicks), counted)
        return made([row], ("range", "clicks", "pages"), (pa.int64(), pa.binary(), pa.int64()))

    sent = table.select("range", "clicks").mapInArrow(send, BITS_SCHEMA)
    found = sent.groupBy("block").cogroup(blocks.table.groupBy("block")).applyInArrow(follow, FOUND_SCHEMA)
    # Not a second cogroup: it multiplies the estimated sizes of both sides, which then squares them with each click.
    rows = found.union(table.select("range", F.lit(OWN), "clicks"))
    return materialize_round(rows.groupBy("range").applyInArrow(update, CLICKS_SCHEMA))


def search(blocks: LinkBlocks, start: DataFrame, ways: Sequence[bool] = (AHEAD,)) -> DataFrame:
    """(range, clicks, pages): the fewest clicks to every page that links lead to from those with 0 clicks."""
    found, clicks = start, 0
    while True:
        found = _click(blocks, found, ways, clicks, keep=False)
        if not count_pages(found):
            return found
        clicks += 1


def without_ends(blocks: LinkBlocks, pages: DataFrame, least: int) -> tuple[DataFrame, int]:
    """The pages with links both from and to others of them, again and again, and their number.

    Pages on no circle drop out from the ends.  Stops early once fewer than ``least`` are left.
    """
    left, before = count_pages(pages), None
    while left and left >= least and left != before:
        before = left
        for way in (AHEAD, BACK):
            pages = _click(blocks, pages, (way,), 0, keep=True)
        left = count_pages(pages)
    return pages, left
