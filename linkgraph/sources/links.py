"""The adjacency dump: link lines parsed into typed rows, malformed lines set aside.

Input is a table of (path, line_no, line), one row per line of the adjacency files.
Parsing is a single projection of JVM expressions (see ``linkgraph.functions.linkline``),
so a scan of the dump splits like any Parquet scan and a long line stays one row until
``explode`` turns its targets into links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.session import spread_input
from linkgraph.functions.linkline import (
    is_well_formed,
    link_line_source,
    link_line_targets,
    parse_link_line,
)

LINK_LINES_SCHEMA = "path string, line_no bigint, line string"


def read_link_lines(spark: SparkSession, path: str) -> DataFrame:
    """Link lines as a table of (path, line_no, line)."""
    return spread_input(spark.read.parquet(path).select("path", "line_no", "line"))


def with_parsed(link_lines: DataFrame) -> DataFrame:
    """Add ``parsed``: struct<src, dsts> for a well-formed line, NULL otherwise."""
    return link_lines.withColumn("parsed", parse_link_line("line"))


def parse_link_lines(link_lines: DataFrame) -> DataFrame:
    """One row per well-formed line: (path, line_no, src, dsts), targets in line order."""
    return link_lines.filter(is_well_formed("line")).select(
        "path", "line_no", link_line_source("line").alias("src"), link_line_targets("line").alias("dsts")
    )


def quarantine_link_lines(link_lines: DataFrame) -> DataFrame:
    """Every malformed line with its file and line number, text unchanged."""
    return link_lines.filter(~is_well_formed("line")).select("path", "line_no", "line")


def scan_link_lines_strict(link_lines: DataFrame) -> DataFrame:
    """Parse every line; the first malformed line met stops the job with an error.

    The check is a filter on every line, so it runs whatever columns or counts a caller
    reads, and the error quotes the offending line with its file and line number.
    """
    place = F.concat(F.lit("malformed link line at "), "path", F.lit(":"), F.col("line_no").cast("string"))
    fail = F.raise_error(F.concat(place, F.lit(": "), F.to_json(F.array("line")))).cast("boolean")
    checked = link_lines.filter(F.when(is_well_formed("line"), F.lit(True)).otherwise(fail))
    return checked.select(
        "path", "line_no", link_line_source("line").alias("src"), link_line_targets("line").alias("dsts")
    )


def link_edges(parsed_lines: DataFrame) -> DataFrame:
    """The bag of links: one (src, dst) row per target token, repeats and self-links kept."""
    return parsed_lines.select("src", F.explode("dsts").alias("dst"))


def edges_from_lines(link_lines: DataFrame) -> DataFrame:
    """Links of all well-formed lines of a (path, line_no, line) table.

    Lines are checked first and split once.  A well-formed line always has a target, so
    ``explode_outer`` gives the same rows as ``explode`` here; it is used because it adds
    no inferred non-empty-array filter, which the optimizer would push below the split
    and so split every line twice.
    """
    return (
        link_lines.select("line")
        .filter(is_well_formed("line"))
        .select(link_line_source("line").alias("src"), F.explode_outer(link_line_targets("line")).alias("dst"))
    )
