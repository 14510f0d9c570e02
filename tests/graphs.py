"""Small graphs written as adjacency lines and titles, for exact checks."""

from __future__ import annotations

from pyspark.sql import SparkSession

from linkgraph.plans.graph import LinkGraph

# Four-page textbook graphs and a multigraph; a '/' separates lines of the links file.
GOLDEN = {
    "basic": (4, "1: 2 3 4 / 2: 1 4 / 3: 1 / 4: 2 3"),
    "trap": (4, "1: 2 3 4 / 2: 1 4 / 3: 3 / 4: 2 3"),
    "dead_end": (4, "1: 2 3 4 / 2: 1 4 / 4: 2 3"),
    "multi": (5, "1: 2 2 3 / 2: 2 3 / 3: 1 / 4: 1"),
}


def title_rows(titles: list[str], path: str = "titles/t-00.txt") -> list[tuple]:
    return [(path, i + 1, t) for i, t in enumerate(titles)]


def link_rows(lines: list[str], path: str = "links/l-00.txt") -> list[tuple]:
    return [(path, i + 1, line) for i, line in enumerate(lines)]


def make_graph(spark: SparkSession, titles: list[str], lines: list[str]) -> LinkGraph:
    return LinkGraph(
        title_lines=spark.createDataFrame(title_rows(titles), "path string, line_no bigint, title string"),
        link_lines=spark.createDataFrame(link_rows(lines), "path string, line_no bigint, line string"),
    )


def golden(spark: SparkSession, name: str) -> LinkGraph:
    n, links = GOLDEN[name]
    titles = [chr(ord("A") + i) for i in range(n)]
    return make_graph(spark, titles, [s.strip() for s in links.split("/")])
