"""Damped power iteration over the link transition table.

With N pages and damping b, ranks start uniform and each round maps

    r_k(w) = b * sum over known links v->w of r_{k-1}(v) / d(v)  +  (1 - b) / N

where d(v) counts v's known links, repeats and self-links included.  Rank held by pages
without out-links is lost, never redistributed, and the round count is exact.

Physical design
---------------
* Rounds run on ``linkgraph.operators.link_blocks``: the links are packed once into blocks of the
  transition matrix and saved to shared storage.  A round exchanges a few numbers for each page and
  no links, and a page holding a third of all links is spread over several blocks.
* Each round yields the dense vector in the order of page ids: pages nothing links to keep their
  teleport share.
* Each round's vector is materialized to shared storage (a reliable checkpoint or the
  job's own round table), which keeps the plan and the recovery cost flat per round.
* Several damping factors can run side by side: each is one more rank column carried
  through the same exchanges.
* The transition table itself (src, dst, out_degree, weight) is computed only for those who read
  it.  It is kept in memory in two parts: **cold** sources, hash-partitioned by ``src``, and **hot**
  sources, whose links exceed half an even per-partition share and stay spread evenly over all
  tasks.  At most ``2 * partitions`` sources can be hot (their links would otherwise exceed the
  total).  So a source holding a third of all links never lands in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.operators.degrees import out_degree
from linkgraph.operators.link_blocks import LinkBlocks, link_blocks, passed_scores
from linkgraph.session import materialize_round, shuffle_partitions

# Sources with at least this many links can be hot even in a small graph; below it the
# skew is too small to matter.
MIN_HOT_LINKS = 10_000
# Links that one partition of the transition table holds at most on average.
LINKS_PER_PARTITION = 5_000_000


def check_damping(damping: float) -> float:
    if damping is None or isinstance(damping, bool) or not (0.0 <= float(damping) <= 1.0):
        raise ValueError(f"damping_factor must lie in [0, 1], got {damping!r}")
    return float(damping)


def check_iterations(iterations: int) -> int:
    if not isinstance(iterations, int) or isinstance(iterations, bool) or iterations < 1:
        raise ValueError(f"max_iterations must be an integer >= 1, got {iterations!r}")
    return iterations


@dataclass
class TransitionTable:
    """The persisted transition table, split into cold and hot sources."""

    cold: DataFrame  # src, dst, out_degree, weight; hash-partitioned by src
    hot: DataFrame  # src, dst, out_degree, weight; sources in hot_sources only
    hot_sources: list[int]
    num_links: int


class Transitions:
    """The known links (src, dst), as a transition table and as blocks for whole rounds.

    Either form is computed when it is first asked for.
    """

    def __init__(self, known: DataFrame, build: Callable[[], TransitionTable]):
        self.known = known
        self._build = build
        self._blocks: LinkBlocks | None = None

    @cached_property
    def parts(self) -> TransitionTable:
        return self._build()

    @property
    def cold(self) -> DataFrame:
        return self.parts.cold

    @property
    def hot(self) -> DataFrame:
        return self.parts.hot

    @property
    def hot_sources(self) -> list[int]:
        return self.parts.hot_sources

    @property
    def num_links(self) -> int:
        return self.parts.num_links

    def blocks(self, num_pages: int) -> LinkBlocks:
        if self._blocks is None or self._blocks.num_pages != num_pages:
            self._blocks = link_blocks(self.known, num_pages)
        return self._blocks

    def table(self) -> DataFrame:
        """All known links with their source's out-degree and weight 1/out_degree."""
        return self.cold.unionByName(self.hot)

    def sources(self) -> DataFrame:
        """(id) of every source with at least one known link."""
        return self.known.select(F.col("src").alias("id")).distinct()

    def unpersist(self) -> None:
        if "parts" in self.__dict__:
            self.cold.unpersist()
            self.hot.unpersist()


def link_partitions(spark: SparkSession, num_links: int) -> int:
    """Partitions of the transition table: the session's count, or more for many links."""
    return max(shuffle_partitions(spark), math.ceil(num_links / LINKS_PER_PARTITION))


def hot_threshold(num_links: int, partitions: int) -> int:
    """Out-degree from which a source is hot: half an even share of one partition.

    At most ``2 * partitions`` sources can reach it, which bounds the broadcast.
    """
    return max(MIN_HOT_LINKS, math.ceil(num_links / (2 * partitions)))


def _split(table: DataFrame, hot: list[int], partitions: int) -> tuple[DataFrame, DataFrame]:
    is_hot = F.col("src").isin(hot) if hot else F.lit(False)
    cold = table.filter(~is_hot).repartition(partitions, "src")
    return cold, table.filter(is_hot)


def build_transitions(known_edges: DataFrame, min_hot_links: int | None = None) -> Transitions:
    """Weight each known link by 1 / out-degree of its source.

    ``known_edges`` is (src, dst) with both ends pages; repeated links give repeated rows.
    """
    known = known_edges.select("src", "dst")
    return Transitions(known, lambda: _transition_table(known, min_hot_links))


def _transition_table(known_edges: DataFrame, min_hot_links: int | None) -> TransitionTable:
    spark = known_edges.sparkSession
    known = materialize_round(known_edges)
    degrees = materialize_round(out_degree(known))
    num_links = degrees.agg(F.sum("out_degree")).first()[0] or 0
    partitions = link_partitions(spark, num_links)
    threshold = hot_threshold(num_links, partitions)
    if min_hot_links is not None:
        threshold = max(1, min(threshold, min_hot_links))
    # Bounded by construction: no more than num_links / threshold rows.
    hot_rows = degrees.filter(F.col("out_degree") >= threshold).collect()
    hot = sorted(r["id"] for r in hot_rows)
    cold_links, hot_links = _split(known, hot, partitions)
    cold = cold_links.withColumn("out_degree", F.count(F.lit(1)).over(Window.partitionBy("src")))
    # Only the very table that was persisted can be unpersisted, so nothing is selected from it afterwards.
    cold = cold.select("src", "dst", "out_degree", (F.lit(1.0) / F.col("out_degree")).alias("weight"))
    cold = cold.persist(StorageLevel.MEMORY_AND_DISK)
    if hot:
        hot_degrees = spark.createDataFrame(
            [(r["id"], r["out_degree"]) for r in hot_rows], "src bigint, out_degree bigint"
        )
        hot_t = hot_links.join(F.broadcast(hot_degrees), "src").withColumn(
            "weight", F.lit(1.0) / F.col("out_degree")
        )
    else:
        hot_t = cold.limit(0)
    hot_t = hot_t.select("src", "dst", "out_degree", "weight").persist(StorageLevel.MEMORY_AND_DISK)
    return TransitionTable(cold=cold, hot=hot_t, hot_sources=hot, num_links=num_links)


def transitions_from_table(table: DataFrame, hot_sources: Sequence[int], num_links: int) -> Transitions:
    """Reload a saved transition table (src, dst, out_degree, weight) for iteration."""
    hot = sorted(int(h) for h in hot_sources)

    def build() -> TransitionTable:
        columns = table.select("src", "dst", "out_degree", "weight")
        cold, hot_t = _split(columns, hot, link_partitions(table.sparkSession, num_links))
        cold = cold.persist(StorageLevel.MEMORY_AND_DISK)
        hot_t = hot_t.persist(StorageLevel.MEMORY_AND_DISK)
        return TransitionTable(cold=cold, hot=hot_t, hot_sources=hot, num_links=num_links)

    return Transitions(table.select("src", "dst"), build)


def rank_columns(count: int) -> list[str]:
    return [f"rank_{j}" for j in range(count)]


def previous_columns(count: int) -> list[str]:
    return [f"before_{j}" for j in range(count)]


def rank_round(
    transitions: Transitions,
    prev: DataFrame | None,
    page_ids: DataFrame,
    num_pages: int,
    dampings: Sequence[float],
    keep_previous: bool = False,
    teleport: str | None = None,
) -> DataFrame:
    """One damped round as joins over the transition table, for looking into a single round.

    Gives (id, rank_0, ..., rank_m), a rank for each damping factor, for every page.

    ``prev`` is the previous dense vector with the same columns, or None for the uniform
    start vector 1/N, which needs no join at all.

    Every page enters the round's aggregation once, as a row of the previous vector (or of
    ``page_ids`` in round 1) with zero inflow, so one shuffle gives the dense vector.  Those
    rows can carry more: with ``keep_previous`` the previous ranks come out beside the new
    ones as ``before_j``, and any further columns of the page rows (such as a flag) are
    carried along unchanged, so per-round diagnostics need no join.

    ``teleport`` names such a column: each page's share of the teleported rank, 1/N by default.
    """
    share = F.lit(1.0 / num_pages) if teleport is None else F.col(teleport)
    cols = rank_columns(len(dampings))
    before = previous_columns(len(dampings))
    if prev is None:
        start = 1.0 / num_pages
        base = page_ids.select("*", *[F.lit(start).alias(c) for c in cols])

        def contrib(t: DataFrame) -> DataFrame:
            return t.select(F.col("dst").alias("id"), *[(F.col("weight") * F.lit(start)).alias(c) for c in cols])

        flows = [contrib(transitions.cold), contrib(transitions.hot)] if transitions.hot_sources else [
            contrib(transitions.cold)
        ]
    else:
        base = prev
        by_src = prev.select(F.col("id").alias("src"), *cols)

        def contrib_join(t: DataFrame, r: DataFrame) -> DataFrame:
            return t.join(r, "src").select(
                F.col("dst").alias("id"), *[(F.col("weight") * F.col(c)).alias(c) for c in cols]
            )

        flows = [contrib_join(transitions.cold, by_src)]
        if transitions.hot_sources:
            hot_ranks = by_src.filter(F.col("src").isin(transitions.hot_sources))
            flows.append(contrib_join(transitions.hot, F.broadcast(hot_ranks)))
    carry = [c for c in base.columns if c != "id" and c not in cols and c not in before]
    kept = before if keep_previous else []
    page_rows = base.select(
        "id",
        *[F.lit(0.0).alias(c) for c in cols],
        *[F.col(c).alias(k) for c, k in zip(cols, kept)],
        *carry,
    )
    union = page_rows
    for f in flows:
        union = union.unionByName(f, allowMissingColumns=True)
    summed = union.groupBy("id").agg(
        *[F.sum(c).alias(c) for c in cols + kept], *[F.max(c).alias(c) for c in carry]
    )
    return summed.select(
        "id",
        *[
            (F.lit(float(b)) * F.col(c) + F.lit(1.0 - float(b)) * share).alias(c)
            for b, c in zip(dampings, cols)
        ],
        *kept,
        *carry,
    )


def block_round(
    transitions: Transitions,
    prev: DataFrame | None,
    page_ids: DataFrame,
    num_pages: int,
    dampings: Sequence[float],
    keep_previous: bool = False,
    teleport: str | None = None,
) -> DataFrame:
    """The same round as ``rank_round``, from the saved blocks of links; for many rounds in a row."""
    cols, before = rank_columns(len(dampings)), previous_columns(len(dampings))
    if prev is None:
        prev = page_ids.select("*", *[F.lit(1.0 / num_pages).alias(c) for c in cols])
    carry = [c for c in prev.columns if c != "id" and c not in cols and c not in before]
    kept = before if keep_previous else []
    pages = prev.select("id", *cols, *[F.col(c).alias(k) for c, k in zip(cols, kept)], *carry)
    summed = passed_scores(transitions.blocks(num_pages), pages, cols, kept + carry)
    share = F.lit(1.0 / num_pages) if teleport is None else F.col(teleport)
    ranks = [(F.lit(float(b)) * F.col(c) + F.lit(1.0 - float(b)) * share).alias(c) for b, c in zip(dampings, cols)]
    return summed.select("id", *ranks, *kept, *[F.col(c).cast(prev.schema[c].dataType).alias(c) for c in carry])


RoundHook = Callable[[int, DataFrame], DataFrame]


def iterate_ranks(
    transitions: Transitions,
    page_ids: DataFrame,
    num_pages: int,
    dampings: Sequence[float],
    iterations: int,
    start: DataFrame | None = None,
    start_round: int = 0,
    save_round: RoundHook | None = None,
    keep_previous: bool = False,
    teleport: str | None = None,
) -> DataFrame | None:
    """Run rounds ``start_round + 1 .. iterations`` and return the last dense vector.

    ``save_round(k, vector)`` stores round k and returns the DataFrame to continue from;
    by default each round is checkpointed to shared storage.  Returns None when no round
    runs and no start vector is given (the uniform vector is implicit).  A ``teleport`` column
    must be among those of ``start``.  Further columns of the page rows must hold numbers.
    """
    for b in dampings:
        check_damping(b)
    check_iterations(iterations)
    if num_pages == 0:
        return page_ids.select("id", *[F.lit(0.0).alias(c) for c in rank_columns(len(dampings))])
    save = save_round or (lambda k, v: materialize_round(v))
    state = start
    for k in range(start_round + 1, iterations + 1):
        state = save(k, block_round(transitions, state, page_ids, num_pages, dampings, keep_previous, teleport))
    return state


def dense_vector(state: DataFrame | None, page_ids: DataFrame, num_pages: int, count: int) -> DataFrame:
    """The vector as (id, rank_j...), materializing the implicit uniform start if needed."""
    if state is not None:
        return state
    start = 1.0 / num_pages if num_pages else 0.0
    return page_ids.select("id", *[F.lit(start).alias(c) for c in rank_columns(count)])


# Single-step building blocks, for inspecting one round on its own.


def initial_ranks(page_ids: DataFrame, num_pages: int) -> DataFrame:
    """(id, rank): every page starts at 1/N."""
    return page_ids.select("id", F.lit(1.0 / num_pages if num_pages else 0.0).alias("rank"))


def first_contributions(transitions: DataFrame, num_pages: int) -> DataFrame:
    """(src, dst, contribution): what each known link passes on in round 1.

    Every source then has rank 1/N, so no join is needed and links stay where they are.
    """
    start = F.lit(1.0 / num_pages if num_pages else 0.0)
    return transitions.select("src", "dst", (F.col("weight") * start).alias("contribution"))


def rank_inflow(contribs: DataFrame) -> DataFrame:
    """(id, inflow): the sum of contributions per target page."""
    return contribs.groupBy(F.col("dst").alias("id")).agg(F.sum("contribution").alias("inflow"))


def damp(inflow: DataFrame, page_ids: DataFrame, num_pages: int, damping: float) -> DataFrame:
    """(id, rank) = damping * inflow + (1 - damping) / N for every page, inflow 0 if none."""
    check_damping(damping)
    teleport = (1.0 - damping) / num_pages if num_pages else 0.0
    zeros = page_ids.select("id", F.lit(0.0).alias("inflow"))
    summed = inflow.select("id", "inflow").unionByName(zeros).groupBy("id").agg(F.sum("inflow").alias("inflow"))
    return summed.select(
        "id", (F.lit(float(damping)) * F.col("inflow") + F.lit(teleport)).alias("rank")
    )
