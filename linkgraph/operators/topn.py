"""Top-n selection and title lookup for reports.

``top_n`` is ``orderBy(...).limit(n)``, which Spark plans as a per-partition bounded heap
and one merge of at most n rows per partition (``TakeOrderedAndProject``).  Ties are
broken by the smaller id, so the cut is deterministic.

The title lookup never shuffles the title table: the top rows are materialized once,
their ids (at most n) filter the titles map-side, and the few matching titles are
broadcast into a left join that keeps every top row, titled or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.session import materialize

# Above this many report rows, titles are matched by an ordinary join instead of an id
# list in the filter.
ID_LIST_LIMIT = 10_000


def check_top_results(n: int) -> int:
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"top_results must be an integer >= 1, got {n!r}")
    return n


def top_n(df: DataFrame, score: str, n: int, id_col: str = "id") -> DataFrame:
    """The n rows with the highest ``score``, ties broken by smaller ``id_col``."""
    check_top_results(n)
    return df.orderBy(F.desc(score), F.asc(id_col)).limit(n)


def with_titles(top: DataFrame, titles: DataFrame, max_rows: int = ID_LIST_LIMIT) -> DataFrame:
    """Attach ``title`` to each top row; NULL when no page has the id.

    ``top`` is a report of at most ``max_rows`` rows.  It is computed once and held as a
    local table, and its ids filter the titles as a literal list, which a saved index
    sorted by id can answer from Parquet statistics.  Longer reports are joined with the
    titles, and Spark chooses how by the sizes it measures.
    """
    if max_rows > ID_LIST_LIMIT:
        return materialize(top).join(titles.select("id", "title"), "id", "left")
    rows = top.collect()
    top = top.sparkSession.createDataFrame(rows, top.schema)
    wanted = sorted({r["id"] for r in rows if r["id"] is not None})
    hits = titles.filter(F.col("id").isin(wanted)) if wanted else titles.limit(0)
    return top.join(F.broadcast(hits.select("id", "title")), "id", "left")


def titled_top_n(df: DataFrame, score: str, n: int, titles: DataFrame) -> DataFrame:
    """(id, title, score) for the top n rows, best first."""
    top = top_n(df.select("id", score), score, n)
    return with_titles(top, titles, n).select("id", "title", score).orderBy(F.desc(score), F.asc("id"))


def with_place(report: DataFrame, score: str, max_rows: int = ID_LIST_LIMIT) -> DataFrame:
    """Add ``place``, which numbers the rows of a report 1.. in score order (ties by smaller id).

    One task numbers a report of at most ``ID_LIST_LIMIT`` rows.  Longer ones are dealt out by
    ranges of the score; each row's place is the rows in earlier ranges and its place in its own.
    """
    order = [F.desc(score), F.asc("id")]
    if max_rows <= ID_LIST_LIMIT:
        return report.withColumn("place", F.row_number().over(Window.orderBy(*order)).cast("int"))
    ranged = report.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = materialize(
        ranged.select("*", F.monotonically_increasing_id().alias("row_id"), F.spark_partition_id().alias("range"))
    )
    # One row for each partition.
    ranges = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_row_id"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("range", "first_row_id", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    place = F.col("rows_before") + F.col("row_id") - F.col("first_row_id") + 1
    numbered = ranged.join(F.broadcast(ranges), "range").withColumn("place", place.cast("int"))
    return numbered.drop("range", "row_id", "first_row_id", "rows_before")
