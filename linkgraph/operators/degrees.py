"""Counts over the bag of links: in-degree, out-degree and their per-page forms.

Every count is a ``groupBy`` with partial aggregation, so a target that receives a large
share of all links (or a source with a huge line) adds one row per map task to the
shuffle, not one per link.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.session import materialize_round, shuffle_partitions

# Links that one task groups by pairs; most pairs occur once, so it holds nearly as many groups.
LINKS_PER_PAIR_TASK = 2_000_000


def known_links(edges: DataFrame, num_pages: int) -> DataFrame:
    """Links whose both ends are pages: ids 1..N, the dense range the title index gives."""
    return edges.filter(F.col("src").between(1, num_pages) & F.col("dst").between(1, num_pages))


def in_degree(edges: DataFrame) -> DataFrame:
    """(id, in_links) for every id that some link targets, page or not."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))


def out_degree(edges: DataFrame) -> DataFrame:
    """(id, out_degree) for every source with at least one link."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degree_per_page(edges: DataFrame, end: str, page_ids: DataFrame, num_pages: int, name: str) -> DataFrame:
    """(id, <name>) for every page 1..N, 0 for pages that are never ``end`` of a link.

    Pages enter the same aggregation as zero rows, so one shuffle gives every page its
    count; links whose ``end`` is not a page are filtered out before it.
    """
    links = edges.filter(F.col(end).between(1, num_pages)).select(F.col(end).alias("id"), F.lit(1).alias("n"))
    zeros = page_ids.select("id", F.lit(0).alias("n"))
    return links.unionByName(zeros).groupBy("id").agg(F.sum("n").cast("bigint").alias(name))


def degree_histogram(per_page: DataFrame, degree: str) -> DataFrame:
    """(degree, pages): how many pages have each count."""
    return per_page.groupBy(degree).agg(F.count(F.lit(1)).alias("pages"))


def dealt_by_pair(edges: DataFrame) -> DataFrame:
    """The links (src, dst) with all copies of a pair in one partition, ready for grouping by pairs.

    Few links repeat, so grouping them before the shuffle would hold nearly every link of a task in
    memory.  The number of partitions follows the number of links, which bounds each task's groups.
    """
    links = materialize_round(edges.groupBy().count()).first()[0]
    partitions = max(shuffle_partitions(edges.sparkSession), math.ceil(links / LINKS_PER_PAIR_TASK))
    return edges.select("src", "dst").repartition(partitions, "src", "dst")


def self_links(edges: DataFrame) -> DataFrame:
    """(id, self_links) for ids with at least one link to themselves."""
    return (
        edges.filter(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("self_links"))
    )


def repeated_links(edges: DataFrame) -> DataFrame:
    """(src, dst, copies) for pairs that occur at least twice."""
    return (
        dealt_by_pair(edges)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def repeated_source_lines(parsed_lines: DataFrame) -> DataFrame:
    """(src, lines, out_degree) for sources with two or more well-formed lines."""
    return (
        parsed_lines.groupBy("src")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.size("dsts")).cast("bigint").alias("out_degree"))
        .filter(F.col("lines") >= 2)
    )
