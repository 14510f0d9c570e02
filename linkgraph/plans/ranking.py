"""Rank analyses over a loaded graph: vectors, reports and per-round diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.operators.degrees import in_degree
from linkgraph.operators.rank import (
    check_damping,
    check_iterations,
    damp,
    dense_vector,
    first_contributions,
    iterate_ranks,
    rank_inflow,
)
from linkgraph.operators.topn import check_top_results, titled_top_n, top_n, with_titles
from linkgraph.plans.graph import LinkGraph
from linkgraph.session import materialize_round


def iterate(graph: LinkGraph, pages: DataFrame, dampings: list[float], rounds: int, **options) -> DataFrame | None:
    """Run rounds of the graph's rank, then free the transition table, also if a round fails."""
    try:
        return iterate_ranks(graph.transitions, pages, graph.num_pages, dampings, rounds, **options)
    finally:
        graph.release()


def rank_vector(graph: LinkGraph, damping: float = 0.85, iterations: int = 2) -> DataFrame:
    """(id, rank) for every page after exactly ``iterations`` damped rounds."""
    check_damping(damping)
    check_iterations(iterations)
    state = iterate(graph, graph.page_ids(), [damping], iterations)
    return state.select("id", F.col("rank_0").alias("rank"))


def rank_report(graph: LinkGraph, damping: float = 0.85, iterations: int = 2, n: int = 100) -> DataFrame:
    """(id, title, rank): the n highest-ranked pages, best first, ties by smaller id."""
    return titled_top_n(rank_vector(graph, damping, iterations), "rank", n, graph.titles)


def transition_table(graph: LinkGraph) -> DataFrame:
    """(src, dst, out_degree, weight) of every known link, for a single use: nothing stays in memory."""
    table = graph.transitions.table()
    graph.release()
    return table


def first_round_contributions(graph: LinkGraph) -> DataFrame:
    """(src, dst, contribution) of every known link in round 1."""
    return first_contributions(transition_table(graph), graph.num_pages)


def first_round_inflow(graph: LinkGraph) -> DataFrame:
    return rank_inflow(first_round_contributions(graph))


def first_round_ranks(graph: LinkGraph, damping: float = 0.85) -> DataFrame:
    return damp(first_round_inflow(graph), graph.page_ids(), graph.num_pages, damping)


def dangling_ids(graph: LinkGraph) -> DataFrame:
    """(id) of pages with no known out-link."""
    return graph.page_ids().join(graph.transitions.sources(), "id", "left_anti")


def _flagged_pages(graph: LinkGraph) -> DataFrame:
    """(id, dangling) for every page, materialized once: 1 for pages without known out-links."""
    dangling = dangling_ids(graph).select("id", F.lit(1).alias("dangling"))
    pages = graph.page_ids().join(dangling, "id", "left").select("id", F.coalesce("dangling", F.lit(0)).alias("dangling"))
    return materialize_round(pages.repartitionByRange("id").sortWithinPartitions("id"))


def rank_mass_by_round(graph: LinkGraph, damping: float = 0.85, rounds: int = 10) -> DataFrame:
    """(round, total_rank, dangling_rank) for rounds 0..rounds.

    total_rank(k) = damping * (total_rank(k-1) - dangling_rank(k-1)) + (1 - damping).
    The dangling flag rides along with every page through each round's aggregation, so
    both sums come from one pass over the saved vector.
    """
    check_damping(damping)
    spark = graph.spark
    n = graph.num_pages
    if n == 0:
        return spark.createDataFrame([(0, 0.0, 0.0)], "round int, total_rank double, dangling_rank double")
    pages = _flagged_pages(graph)
    num_dangling = pages.agg(F.sum("dangling")).first()[0] or 0
    rows = [(0, 1.0, num_dangling / n)]

    def measure(k: int, vector: DataFrame) -> DataFrame:
        vector = materialize_round(vector)
        total, lost = vector.agg(
            F.sum("rank_0"), F.sum(F.when(F.col("dangling") == 1, F.col("rank_0")).otherwise(0.0))
        ).first()
        rows.append((k, float(total or 0.0), float(lost or 0.0)))
        return vector

    iterate(graph, pages, [damping], rounds, save_round=measure)
    return spark.createDataFrame(rows, "round int, total_rank double, dangling_rank double")


def _change(vector: DataFrame):
    """(L1 change, largest change) between ``rank_0`` and ``before_0`` of one vector."""
    d = F.abs(F.col("rank_0") - F.col("before_0"))
    return vector.agg(F.sum(d), F.max(d)).first()


def rank_change_by_round(graph: LinkGraph, damping: float = 0.85, rounds: int = 10) -> DataFrame:
    """(round, l1_change, max_change): how far the vector moves in each round."""
    spark = graph.spark
    rows: list[tuple] = []

    def measure(k: int, vector: DataFrame) -> DataFrame:
        vector = materialize_round(vector)
        l1, mx = _change(vector)
        rows.append((k, float(l1 or 0.0), float(mx or 0.0)))
        return vector

    iterate(graph, graph.page_ids(), [damping], rounds, save_round=measure, keep_previous=True)
    return spark.createDataFrame(rows, "round int, l1_change double, max_change double")


def rank_to_tolerance(
    graph: LinkGraph, damping: float = 0.85, tolerance: float = 1e-6, max_rounds: int = 100
) -> DataFrame:
    """(id, rank, rounds): iterate until the L1 change drops below ``tolerance``.

    ``rounds`` is the first round whose change is below the tolerance, or ``max_rounds``.
    Each round's change comes from the previous ranks carried through that round's own
    aggregation, with no join.
    """
    n = graph.num_pages
    state = {"last": None, "rounds": max_rounds}

    class Converged(Exception):
        pass

    def measure(k: int, vector: DataFrame) -> DataFrame:
        vector = materialize_round(vector)
        state["last"] = vector
        change = _change(vector)[0]
        if change is not None and change < tolerance:
            state["rounds"] = k
            raise Converged
        return vector

    try:
        iterate(graph, graph.page_ids(), [damping], max_rounds, save_round=measure, keep_previous=True)
    except Converged:
        pass
    last = state["last"] if state["last"] is not None else dense_vector(None, graph.page_ids(), n, 1)
    return last.select("id", F.col("rank_0").alias("rank"), F.lit(state["rounds"]).cast("int").alias("rounds"))


def dangling_rank_top(graph: LinkGraph, damping: float = 0.85, iterations: int = 2, n: int = 100) -> DataFrame:
    """(id, title, rank): pages without known out-links holding the most rank."""
    dangling = materialize_round(dangling_ids(graph))
    leaking = rank_vector(graph, damping, iterations).join(dangling, "id")
    return titled_top_n(leaking, "rank", n, graph.titles)


def rank_vs_in_links(graph: LinkGraph, damping: float = 0.85, iterations: int = 2, n: int = 100) -> DataFrame:
    """The rank leaderboard with each page's in-link count and in-link place.

    in_links_place = 1 + number of target ids with more links (NULL without links).
    """
    ranks = rank_vector(graph, damping, iterations)
    top = materialize_round(top_n(ranks, "rank", n))
    counts = in_degree(graph.edges)
    counts = materialize_round(counts)
    ids = [r["id"] for r in top.select("id").collect()]
    mine = counts.filter(F.col("id").isin(ids)) if ids else counts.limit(0)
    mine = materialize_round(mine)
    # For each leader, the number of targets with more links.  Distinct positive counts
    # summing to at most L number at most sqrt(2L), so the histogram of counts is small;
    # the leaders' own counts (at most n values) are broadcast against it.
    histogram = counts.groupBy("in_links").agg(F.count(F.lit(1)).alias("targets"))
    thresholds = mine.select(F.col("in_links").alias("t")).distinct()
    above = (
        histogram.join(F.broadcast(thresholds), F.col("in_links") > F.col("t"))
        .groupBy("t")
        .agg(F.sum("targets").alias("more"))
    )
    placed = mine.join(F.broadcast(above), mine["in_links"] == above["t"], "left").select(
        "id", "in_links", (F.coalesce(F.col("more"), F.lit(0)) + 1).cast("bigint").alias("in_links_place")
    )
    ranked = with_titles(top, graph.titles, n)
    order = Window.orderBy(F.desc("rank"), F.asc("id"))
    return (
        ranked.join(F.broadcast(placed), "id", "left")
        .select(
            "id",
            "title",
            "rank",
            F.row_number().over(order).cast("int").alias("rank_place"),
            F.coalesce(F.col("in_links"), F.lit(0)).cast("bigint").alias("in_links"),
            "in_links_place",
        )
        .orderBy("rank_place")
    )


def approx_rank_top(graph: LinkGraph, damping: float = 0.85, iterations: int = 2, n: int = 100) -> DataFrame:
    """(id, title, rank_est): the n highest-ranked pages with their estimated ranks.

    The estimate is the exact damped vector from the same iteration engine, so it carries
    no sampling error; only the report is cut to the leaders.
    """
    ranks = rank_vector(graph, damping, iterations)
    return titled_top_n(ranks, "rank", n, graph.titles).select("id", "title", F.col("rank").alias("rank_est"))


def explained_ranks(
    graph: LinkGraph, damping: float = 0.85, iterations: int = 2, n: int = 100, sources: int = 10
) -> DataFrame:
    """(id, src, src_title, passed, share): the pages that pass the n highest-ranked pages the most rank.

    ``passed`` is what all links from ``src`` to ``id`` carry in the last round, ``share`` its part
    of the page's rank.  Each page has at most ``sources`` rows, equal ones by smaller ``src``.
    """
    check_top_results(n)
    rounds = {}

    def save(k: int, vector: DataFrame) -> DataFrame:
        rounds[k] = materialize_round(vector)
        return rounds[k]

    try:
        table = graph.transitions.table()
        ranks = iterate_ranks(graph.transitions, graph.page_ids(), graph.num_pages, [damping], iterations, save_round=save)
        leaders = materialize_round(top_n(ranks.select(F.col("id").alias("dst"), F.col("rank_0").alias("rank")), "rank", n, "dst"))
        links = table.join(F.broadcast(leaders), "dst").groupBy("dst", "src", "rank", "out_degree")
        links = materialize_round(links.agg(F.count("*").alias("links")))
    finally:
        graph.release()
    before = dense_vector(rounds.get(iterations - 1), graph.page_ids(), graph.num_pages, 1)
    links = links.join(before.select(F.col("id").alias("src"), "rank_0"), "src")
    passed = F.lit(float(damping)) * F.col("links") * F.col("rank_0") / F.col("out_degree")
    links = links.select("dst", "src", passed.alias("passed"), (passed / F.col("rank")).alias("share"))
    # Sums of the same parts in another order differ in their last digits; they count as equal.
    best = Window.partitionBy("dst").orderBy(F.desc(F.round(F.log("passed"), 10)), "src")
    links = links.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= sources)
    named = with_titles(links.withColumnRenamed("src", "id"), graph.titles, n * sources)
    return named.select(F.col("dst").alias("id"), F.col("id").alias("src"), F.col("title").alias("src_title"), "passed", "share")
