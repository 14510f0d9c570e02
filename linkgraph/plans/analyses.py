"""Graph and dump profiles: in-link tables, page classes, distributions, dirt checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.degrees import (
    dealt_by_pair,
    degree_histogram,
    degree_per_page,
    in_degree,
    out_degree,
)
from linkgraph.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from linkgraph.operators.topn import titled_top_n, top_n, with_titles
from linkgraph.plans.graph import LinkGraph
from linkgraph.sources.links import with_parsed
from linkgraph.session import BROADCAST_LIMIT_BYTES, materialize
from linkgraph.sources.tables import report_lines


def in_links_report(graph: LinkGraph, n: int = 100) -> DataFrame:
    """(id, title, in_links): the n most-linked target ids, best first, ties by smaller id."""
    return titled_top_n(in_degree(graph.edges), "in_links", n, graph.titles)


def in_links_report_lines(graph: LinkGraph, n: int = 100) -> DataFrame:
    """(place, line): the in-link report as its text file holds it."""
    return report_lines(in_links_report(graph, n), "in_links")


def in_degree_titled(graph: LinkGraph) -> DataFrame:
    """(id, title, in_links) for every target id; NULL title outside 1..N.

    The full count table is joined to the titles on id, a shuffle join of two tables
    with one row per page.
    """
    return in_degree(graph.edges).join(graph.titles, "id", "left").select("id", "title", "in_links")


def top_out_degree(graph: LinkGraph, n: int = 100) -> DataFrame:
    """(id, title, out_degree): the n sources with the most links."""
    return titled_top_n(out_degree(graph.edges), "out_degree", n, graph.titles)


def _page_class(graph: LinkGraph, linked: DataFrame) -> DataFrame:
    """Pages (id, title) whose id is not in ``linked`` (a one-column id table).

    ``linked`` is deduplicated first: partial aggregation collapses repeats in each task,
    so the anti-join shuffles at most one row per id and task instead of every link.
    """
    return graph.titles.join(linked.distinct(), "id", "left_anti").select("id", "title")


def dangling_pages(graph: LinkGraph) -> DataFrame:
    """Pages that are the source of no known link."""
    n = graph.num_pages
    sources = graph.edges.filter(F.col("dst").between(1, n)).select(F.col("src").alias("id"))
    return _page_class(graph, sources)


def orphan_pages(graph: LinkGraph) -> DataFrame:
    """Pages that no link targets."""
    return _page_class(graph, graph.edges.select(F.col("dst").alias("id")))


def isolated_pages(graph: LinkGraph) -> DataFrame:
    """Pages that are neither source nor target of any link, whatever the other end."""
    ends = graph.edges.select(F.col("src").alias("id")).unionByName(graph.edges.select(F.col("dst").alias("id")))
    return _page_class(graph, ends)


def unknown_endpoints(graph: LinkGraph) -> DataFrame:
    """(id, as_source, as_target) for link ends outside 1..N."""
    n = graph.num_pages
    outside = ~F.col("id").between(1, n)
    ends = graph.edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("s"), F.lit(0).alias("t")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("s"), F.lit(1).alias("t")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        ends.filter(outside)
        .groupBy("id")
        .agg(F.sum("s").cast("bigint").alias("as_source"), F.sum("t").cast("bigint").alias("as_target"))
    )


def in_degree_distribution(graph: LinkGraph) -> DataFrame:
    """(in_links, pages) over pages 1..N, zero included."""
    per_page = degree_per_page(graph.edges, "dst", graph.page_ids(), graph.num_pages, "in_links")
    return degree_histogram(per_page, "in_links")


def out_degree_distribution(graph: LinkGraph) -> DataFrame:
    """(out_degree, pages) over pages 1..N, zero included; any target counts."""
    per_page = degree_per_page(graph.edges, "src", graph.page_ids(), graph.num_pages, "out_degree")
    return degree_histogram(per_page, "out_degree")


def duplicate_titles(graph: LinkGraph) -> DataFrame:
    """(title, pages, first_id) for titles on two or more lines, compared byte for byte."""
    return (
        graph.titles.groupBy("title")
        .agg(F.count(F.lit(1)).alias("pages"), F.min("id").alias("first_id"))
        .filter(F.col("pages") >= 2)
    )


def blank_titles(graph: LinkGraph) -> DataFrame:
    """Pages whose title is empty or only spaces, tabs and carriage returns."""
    return graph.titles.filter(F.col("title").rlike(r"^[ \t\r]*\z")).select("id", "title")


def copied_link_lines(graph: LinkGraph) -> DataFrame:
    """(line, copies) for line texts delivered two or more times, byte for byte.

    A first pass groups lines by (64-bit hash, length), which shuffles 16 bytes per line
    instead of its text.  When the candidate keys measure small enough they are broadcast,
    so only candidate lines carry their text into the exact grouping; otherwise every line
    is grouped by its text directly.  Either way copies are compared byte for byte.
    """
    keyed = graph.link_lines.select("line", F.xxhash64("line").alias("h"), F.length("line").alias("n"))
    candidates = materialize(
        keyed.groupBy("h", "n").agg(F.count(F.lit(1)).alias("c")).filter(F.col("c") >= 2).select("h", "n")
    )
    if candidates.count() * 16 <= BROADCAST_LIMIT_BYTES:
        lines = keyed.join(F.broadcast(candidates), ["h", "n"]).select("line")
    else:
        lines = graph.link_lines.select("line")
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def link_file_profile(graph: LinkGraph) -> DataFrame:
    """(path, lines, malformed_lines, links, max_line_links) per adjacency file."""
    parsed = with_parsed(graph.link_lines)
    size = F.size(F.col("parsed.dsts"))
    return parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("parsed").isNull(), 1).otherwise(0)).cast("bigint").alias("malformed_lines"),
        F.coalesce(F.sum(F.when(F.col("parsed").isNotNull(), size)), F.lit(0)).cast("bigint").alias("links"),
        F.max(F.when(F.col("parsed").isNotNull(), size)).cast("bigint").alias("max_line_links"),
    )


def graph_summary(graph: LinkGraph) -> DataFrame:
    """One row profiling the graph and its dump.

    The dump is parsed once into the table of distinct (source, target) pairs with their
    copy counts, in tasks of bounded size, and that table,
    checkpointed to shared storage, answers every link figure: totals directly, degrees
    by two small aggregations.  Only scalars reach the driver.
    """
    n = graph.num_pages
    parsed = with_parsed(graph.link_lines)
    link_lines, malformed = parsed.agg(
        F.count(F.lit(1)),
        F.sum(F.when(F.col("parsed").isNull(), 1).otherwise(0)),
    ).first()
    known = F.col("src").between(1, n) & F.col("dst").between(1, n)
    pairs = materialize(
        dealt_by_pair(graph.edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c")).withColumn("known", known.cast("int"))
    )
    links, known_count, self_count, distinct_pairs = pairs.agg(
        F.sum("c"),
        F.sum(F.col("c") * F.col("known")),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("c")).otherwise(0)),
        F.count(F.lit(1)),
    ).first()
    max_out, with_out = (
        pairs.groupBy("src").agg(F.sum("c").alias("d"), F.max("known").alias("k")).agg(F.max("d"), F.sum("k")).first()
    )
    max_in, with_in = (
        pairs.groupBy("dst").agg(F.sum("c").alias("d"), F.max("known").alias("k")).agg(F.max("d"), F.sum("k")).first()
    )
    row = (
        n,
        link_lines,
        malformed or 0,
        links or 0,
        known_count or 0,
        distinct_pairs,
        self_count or 0,
        n - (with_out or 0),
        n - (with_in or 0),
        max_in,
        max_out,
    )
    return graph.spark.createDataFrame(
        [row],
        "num_pages bigint, link_lines bigint, malformed_lines bigint, links bigint, known_links bigint, "
        "distinct_pairs bigint, self_links bigint, dangling_pages bigint, orphan_pages bigint, "
        "max_in_links bigint, max_out_degree bigint",
    )


def approx_top_in_links(graph: LinkGraph, n: int = 100, counters: int = 2000) -> DataFrame:
    """(id, title, in_links_est): the n most-linked targets from one small-memory pass.

    Each estimate is within L / (counters + 1) of the true count (L = number of links).
    """
    estimates = heavy_hitters(graph.edges, "dst", counters).withColumnRenamed("estimate", "in_links_est")
    return with_titles(top_n(estimates, "in_links_est", n), graph.titles, n).select("id", "title", "in_links_est")


def approx_distinct_links(graph: LinkGraph, lg_config_k: int = 16) -> DataFrame:
    """One row: estimated distinct sources, targets and (source, target) pairs."""
    return approx_distinct(
        graph.edges,
        {
            "distinct_sources": F.col("src"),
            "distinct_targets": F.col("dst"),
            "distinct_pairs": F.xxhash64("src", "dst"),
        },
        lg_config_k,
    )


def approx_in_degree_quantiles(
    graph: LinkGraph, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """(quantile, in_links) over every page's in-link count, zero included."""
    per_page = degree_per_page(graph.edges, "dst", graph.page_ids(), graph.num_pages, "in_links")
    return approx_quantiles(per_page, "in_links", list(quantiles), accuracy).select(
        "quantile", F.col("value").cast("bigint").alias("in_links")
    )


def title_file_offsets(graph: LinkGraph) -> DataFrame:
    """(path, lines, first_id, last_id) per title file."""
    return graph.index.files.offsets.select("path", "lines", "first_id", "last_id")

