"""Link lines as a stream: quarantine, running in-link counts and a live leaderboard.

Each pipeline is a Structured Streaming query whose progress (source offsets and, for
counts, the aggregation state) lives in a checkpoint folder.  Sinks are written from
``foreachBatch`` into one folder per micro-batch id, replacing that folder if the
batch runs again after a failure, so a restart neither loses nor repeats a batch.

* ``quarantine_stream``: malformed lines to ``quarantine``, links of good lines to
  ``links``; stateless.
* ``in_link_count_stream``: a streaming ``groupBy(dst).count()`` in update mode; each
  batch writes the ids whose counts changed, with their new totals, to ``counts``.
  The current table is the latest total per id.  Every 16th batch first saves the whole
  table so far to ``snapshots``, so reading it takes one snapshot and at most 16 batches,
  however long the stream has run.
* with ``leaderboard_n``: after each batch the top-n leaderboard is rebuilt from the
  previous leaderboard and the changed counts only.  Counts never decrease, so an id
  outside the old leaderboard that did not change cannot enter the new one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.topn import top_n, with_titles
from linkgraph.plans.state import committed
from linkgraph.sources.links import LINK_LINES_SCHEMA, edges_from_lines, quarantine_link_lines

SNAPSHOT_EVERY = 16  # batches
COUNTS_SCHEMA = "id bigint, in_links bigint"


def read_link_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of (path, line_no, line) rows from Parquet files arriving in ``source``."""
    reader = spark.readStream.schema(LINK_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _batch_path(folder: str, table: str, batch_id: int) -> str:
    return f"{folder}/{table}/batch_id={batch_id}"


def _run(query_builder, folder: str, once: bool) -> None:
    writer = query_builder.option("checkpointLocation", f"{folder}/_progress")
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def quarantine_stream(lines: DataFrame, folder: str, once: bool = True):
    """Split streamed lines: malformed ones to ``folder/quarantine``, links to ``folder/links``."""
    folder = folder.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        # The compressed files are read twice: parsed lines kept in memory are many times larger.
        for table, rows in (("quarantine", quarantine_link_lines(batch)), ("links", edges_from_lines(batch))):
            rows.write.mode("overwrite").parquet(_batch_path(folder, table, batch_id))

    return _run(lines.writeStream.foreachBatch(write), folder, once)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LINK_LINES_SCHEMA + ", batch_id bigint").parquet(
        f"{folder.rstrip('/')}/quarantine"
    ).select("path", "line_no", "line")


def in_link_count_stream(
    lines: DataFrame,
    folder: str,
    once: bool = True,
    titles: DataFrame | None = None,
    leaderboard_n: int | None = None,
):
    """Keep in-link counts (and optionally a titled top-n leaderboard) current.

    ``titles`` is best a saved index (``load_title_index``): it is sorted by id, so the
    leaderboard's per-batch title lookup reads only the row groups holding its ids.
    """
    folder = folder.rstrip("/")
    spark = lines.sparkSession
    counts = edges_from_lines(lines).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))

    def write(changed: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            before = _counts_after(spark, folder, batch_id - 1)
            before.write.mode("overwrite").parquet(_batch_path(folder, "snapshots", batch_id))
        changed.write.mode("overwrite").parquet(_batch_path(folder, "counts", batch_id))
        if leaderboard_n is None:
            return
        fresh = spark.read.parquet(_batch_path(folder, "counts", batch_id)).select("id", "in_links")
        previous = _leaderboard(spark, folder, batch_id - 1)
        pool = fresh if previous is None else fresh.unionByName(previous.select("id", "in_links"))
        pool = pool.groupBy("id").agg(F.max("in_links").alias("in_links"))
        board = top_n(pool, "in_links", leaderboard_n)
        if titles is not None:
            board = with_titles(board, titles, leaderboard_n)
        else:
            board = board.withColumn("title", F.lit(None).cast("string"))
        board.select("id", "title", "in_links").coalesce(1).write.mode("overwrite").parquet(
            _batch_path(folder, "leaderboard", batch_id)
        )

    return _run(counts.writeStream.outputMode("update").foreachBatch(write), folder, once)


def _last_batch(spark: SparkSession, folder: str, table: str) -> int:
    """The newest committed batch, or -1.  Batches have no gaps, so it is found by bisection."""

    def done(batch_id: int) -> bool:
        return committed(spark, _batch_path(folder, table, batch_id))

    last, missing = -1, 0
    while done(missing):
        last, missing = missing, 2 * missing + 1
    while missing - last > 1:
        middle = (last + missing) // 2
        last, missing = (middle, missing) if done(middle) else (last, middle)
    return last


def _counts_after(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The count table as it stood after a batch: the last snapshot and the batches since."""
    start = batch_id - batch_id % SNAPSHOT_EVERY
    while start > 0 and not committed(spark, _batch_path(folder, "snapshots", start)):
        start -= SNAPSHOT_EVERY  # batches written before there were snapshots
    paths = [_batch_path(folder, "counts", b) for b in range(max(start, 0), batch_id + 1)]
    if start > 0:
        paths.append(_batch_path(folder, "snapshots", start))
    # Counts never decrease, so the largest total of an id is its latest.
    return spark.read.schema(COUNTS_SCHEMA).parquet(*paths).groupBy("id").agg(F.max("in_links").alias("in_links"))


def _leaderboard(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    path = _batch_path(folder, "leaderboard", batch_id)
    return spark.read.parquet(path) if batch_id >= 0 and committed(spark, path) else None


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The current (id, in_links) table; empty before the first batch."""
    folder = folder.rstrip("/")
    last = _last_batch(spark, folder, "counts")
    return spark.createDataFrame([], COUNTS_SCHEMA) if last < 0 else _counts_after(spark, folder, last)


def read_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    folder = folder.rstrip("/")
    board = _leaderboard(spark, folder, _last_batch(spark, folder, "leaderboard"))
    if board is None:
        return spark.createDataFrame([], "id bigint, title string, in_links bigint")
    return board.select("id", "title", "in_links")
