"""The page-title index: line positions over many title files become page ids.

A page's id is the position of its title line over all title files taken in path order
(paths compared as byte strings), counting from 1, so ids are exactly 1..N.  Numbering
never funnels lines through one task: each file's line count is aggregated, the small
per-file table is range-partitioned by path, and a prefix sum over the partitions gives
each file its first id.  A line's id is then ``first_id(path) + line_no - 1``, a map-side
lookup of the per-file table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.session import BROADCAST_LIMIT_BYTES, materialize, shuffle_partitions

TITLE_LINES_SCHEMA = "path string, line_no bigint, title string"
TITLE_INDEX_SCHEMA = "id bigint, title string"


def read_title_lines(spark: SparkSession, path: str) -> DataFrame:
    """Title lines as a table of (path, line_no, title)."""
    return spark.read.parquet(path).select("path", "line_no", "title")


@dataclass
class TitleFiles:
    """Per-file id ranges plus totals gathered while computing them."""

    offsets: DataFrame  # path, lines, first_id, last_id
    num_files: int
    num_pages: int
    path_bytes: int

    def fits_broadcast(self) -> bool:
        # Each row holds the path text and three longs.
        return self.path_bytes + 32 * self.num_files <= BROADCAST_LIMIT_BYTES


def title_file_offsets(title_lines: DataFrame) -> TitleFiles:
    """Give each title file its id range: first_id = 1 + lines of all files before it.

    Raises ``ValueError`` if a file's line numbers are not exactly 1..lines, because
    positions could then not be derived from ``line_no``.
    """
    spark = title_lines.sparkSession
    files = title_lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("min_line_no"),
        F.max("line_no").alias("max_line_no"),
    )
    # Range partitioning keeps partitions in path order; the partition number is fixed by
    # materializing once, so every later use sees the same blocks.
    ranged = materialize(
        files.repartitionByRange(shuffle_partitions(spark), "path").withColumn(
            "block", F.spark_partition_id()
        )
    )
    # One row per block: bounded by the partition count, safe to bring to the driver.
    blocks = (
        ranged.groupBy("block")
        .agg(
            F.sum("lines").alias("lines"),
            F.count(F.lit(1)).alias("files"),
            F.sum(F.length("path")).alias("path_bytes"),
            F.sum(
                F.when((F.col("min_line_no") != 1) | (F.col("max_line_no") != F.col("lines")), 1).otherwise(0)
            ).alias("bad_files"),
        )
        .orderBy("block")
        .collect()
    )
    if any(b["bad_files"] for b in blocks):
        bad = ranged.filter(
            (F.col("min_line_no") != 1) | (F.col("max_line_no") != F.col("lines"))
        ).first()
        raise ValueError(
            f"title file {bad['path']!r} has {bad['lines']} rows but line numbers "
            f"{bad['min_line_no']}..{bad['max_line_no']}; expected exactly 1..{bad['lines']}"
        )
    starts, total = [], 0
    for b in blocks:
        starts.append((b["block"], total))
        total += b["lines"]
    # One row per partition: a table whose size is bounded by the partition count.
    block_starts = spark.createDataFrame(starts, "block int, block_start bigint")
    within = Window.partitionBy("block").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.join(F.broadcast(block_starts), "block").select(
        "path",
        "lines",
        (F.col("block_start") + F.coalesce(F.sum("lines").over(within), F.lit(0)) + 1).alias("first_id"),
    )
    offsets = offsets.withColumn("last_id", F.col("first_id") + F.col("lines") - 1)
    return TitleFiles(
        offsets=offsets,
        num_files=sum(b["files"] for b in blocks),
        num_pages=total,
        path_bytes=sum(b["path_bytes"] or 0 for b in blocks),
    )


@dataclass
class TitleIndex:
    """Page ids 1..N with their titles, and N itself."""

    titles: DataFrame  # id, title
    num_pages: int
    files: TitleFiles | None = None

    def page_ids(self) -> DataFrame:
        """Every page id 1..N, generated without reading the titles."""
        spark = self.titles.sparkSession
        return spark.range(1, self.num_pages + 1).select(F.col("id").cast("bigint"))


def _number_lines(lines: DataFrame, files: TitleFiles, shift: int = 0) -> DataFrame:
    """(id, title): each line's id is its file's first id plus its line number, minus one.

    The per-file table is broadcast when its measured size allows.  Otherwise files are
    split: a file holding more than half an even per-partition share of the lines is hot
    (at most ``2 * partitions`` files can be), and hot files' offsets are broadcast to
    their lines, while the remaining files join by a shuffle on path.
    """
    base = files.offsets.select("path", (F.col("first_id") - 1 + F.lit(shift)).alias("id_base"))

    def numbered(df: DataFrame, offsets: DataFrame) -> DataFrame:
        return df.join(offsets, "path").select((F.col("id_base") + F.col("line_no")).alias("id"), "title")

    if files.fits_broadcast():
        return numbered(lines, F.broadcast(base))
    partitions = shuffle_partitions(lines.sparkSession)
    threshold = max(1, files.num_pages // (2 * partitions))
    # Bounded by construction: at most num_pages / threshold files reach the threshold.
    hot = [r["path"] for r in files.offsets.filter(F.col("lines") >= threshold).select("path").collect()]
    if not hot:
        return numbered(lines, base)
    is_hot = F.col("path").isin(hot)
    return numbered(lines.filter(~is_hot), base.filter(~is_hot)).unionByName(
        numbered(lines.filter(is_hot), F.broadcast(base.filter(is_hot)))
    )


def index_titles(title_lines: DataFrame) -> TitleIndex:
    """Number title lines continuously in path order: (id, title) for ids 1..N."""
    files = title_file_offsets(title_lines)
    return TitleIndex(titles=_number_lines(title_lines, files), num_pages=files.num_pages, files=files)


def write_title_index(index: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save the index sorted by id, so readers can prune row groups on id lookups."""
    spark = index.sparkSession
    (
        index.select("id", "title")
        .repartitionByRange(shuffle_partitions(spark), "id")
        .sortWithinPartitions("id")
        .write.mode(mode)
        .parquet(path)
    )


def read_title_index(spark: SparkSession, path: str) -> TitleIndex:
    titles = spark.read.schema(TITLE_INDEX_SCHEMA).parquet(path)
    n, max_id = titles.agg(F.count(F.lit(1)), F.max("id")).first()
    if n and max_id != n:
        raise ValueError(f"title index at {path} holds {n} rows but its largest id is {max_id}")
    return TitleIndex(titles=titles, num_pages=int(n or 0))


def save_title_index(index: TitleIndex, folder: str, mode: str = "errorifexists") -> None:
    """Save the index under ``folder/titles`` and its per-file id table under ``folder/files``.

    The file table lets a later append check that new files sort after every indexed one.
    """
    if index.files is None:
        raise ValueError("only an index made from title lines can be saved")
    folder = folder.rstrip("/")
    write_title_index(index.titles, f"{folder}/titles/after=0", mode=mode)
    index.files.offsets.select("path", "lines", "first_id", "last_id").write.mode(mode).parquet(f"{folder}/files")


def load_title_index(spark: SparkSession, folder: str) -> TitleIndex:
    """Read a saved index.  Its file table says how many pages are complete."""
    folder = folder.rstrip("/")
    num_pages = spark.read.parquet(f"{folder}/files").agg(F.max("last_id")).first()[0] or 0
    titles = spark.read.schema(f"{TITLE_INDEX_SCHEMA}, after bigint").parquet(f"{folder}/titles")
    return TitleIndex(titles=titles.filter(F.col("id") <= num_pages).select("id", "title"), num_pages=int(num_pages))


def append_title_lines(spark: SparkSession, folder: str, new_lines: DataFrame) -> TitleIndex:
    """Extend a saved index with title files whose paths sort after every indexed file.

    Existing ids never change: new files number on from the current N.  A new file whose
    path sorts before or at the last indexed path would shift ids, so it is rejected.

    The file table is written last.  An append that stops before that leaves the index as
    it was, and running it again overwrites what it had written.
    """
    folder = folder.rstrip("/")
    current = load_title_index(spark, folder)
    last_path = spark.read.parquet(f"{folder}/files").agg(F.max("path")).first()[0]
    new_files = title_file_offsets(new_lines)
    if last_path is not None:
        clash = new_files.offsets.filter(F.col("path") <= F.lit(last_path)).select("path").first()
        if clash is not None:
            raise ValueError(
                f"title file {clash['path']!r} sorts before or at indexed file {last_path!r}; "
                "appending it would renumber existing pages"
            )
    shift = F.lit(current.num_pages).cast("bigint")
    added = _number_lines(new_lines, new_files, current.num_pages)
    write_title_index(added, f"{folder}/titles/after={current.num_pages}", mode="overwrite")
    new_files.offsets.select(
        "path", "lines", (F.col("first_id") + shift).alias("first_id"), (F.col("last_id") + shift).alias("last_id")
    ).write.mode("append").parquet(f"{folder}/files")
    return load_title_index(spark, folder)
