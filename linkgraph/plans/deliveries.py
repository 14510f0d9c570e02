"""In-link counts that follow the dump when some of its files are delivered anew.

Counts are saved for each file as well as in total.  A new version of a file takes its old
counts out of the total and puts its own in, so unchanged files are never read again.

Every delivery writes into folders of its own name and becomes valid with its line in the
log, which is written last.  One that stops before that changes nothing and can be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.sources.links import parse_link_lines

LOG_SCHEMA = "number int, delivery string"
FILES_SCHEMA = "path string, delivery string"
FILE_COUNTS_SCHEMA = "path string, id bigint, in_links bigint, delivery string"
COUNTS_SCHEMA = "id bigint, in_links bigint"
# Up to this many changed files are looked up by name in the saved counts.
NAMED_FILES = 1_000


def _log(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/log")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _latest(log: DataFrame) -> tuple[int, str]:
    return log.orderBy(F.desc("number")).first()


def read_in_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(id, in_links) over all files as they stand after the latest delivery."""
    _, delivery = _latest(_log(spark, folder))
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{folder}/counts/delivery={delivery}")


def _replaced_counts(spark: SparkSession, folder: str, log: DataFrame, changed: DataFrame) -> DataFrame:
    """(id, in_links) of the versions that the changed files (path) had until now."""
    files = spark.read.schema(FILES_SCHEMA).parquet(f"{folder}/files").join(log, "delivery")
    files = files.join(changed, "path", "left_semi")
    latest = files.groupBy("path").agg(F.max_by("delivery", "number").alias("delivery"))
    counts = spark.read.schema(FILE_COUNTS_SCHEMA).parquet(f"{folder}/file_counts")
    names = [r["path"] for r in changed.limit(NAMED_FILES + 1).collect()]
    if len(names) <= NAMED_FILES:
        counts = counts.filter(F.col("path").isin(names))
    return counts.join(latest, ["path", "delivery"]).select("id", "in_links")


def deliver_link_files(spark: SparkSession, link_lines: DataFrame, folder: str, emptied: Sequence[str] = ()) -> DataFrame:
    """Count the links of new or changed files and bring the saved counts up to date.

    ``link_lines`` holds all lines of the delivered files, each of which replaces any earlier file
    of its path; ``emptied`` names files that have no lines any more.  The first delivery into a
    folder is the whole dump.  Returns (id, in_links); ids without links are absent.
    """
    folder, delivery = folder.rstrip("/"), uuid.uuid4().hex
    log = _log(spark, folder)
    paths = link_lines.select("path").distinct()
    if emptied:
        paths = paths.union(spark.createDataFrame([(p,) for p in emptied], "path string")).distinct()
    paths.write.parquet(f"{folder}/files/delivery={delivery}")
    links = parse_link_lines(link_lines).select("path", F.explode("dsts").alias("id"))
    counts = links.groupBy("path", "id").agg(F.count("*").alias("in_links"))
    own = f"{folder}/file_counts/delivery={delivery}"
    counts.repartitionByRange("path", "id").sortWithinPartitions("path", "id").write.parquet(own)

    changes, number = spark.read.schema("path string, " + COUNTS_SCHEMA).parquet(own).select("id", "in_links"), 0
    if log is not None:
        number = _latest(log)["number"] + 1
        changed = spark.read.schema("path string").parquet(f"{folder}/files/delivery={delivery}")
        replaced = _replaced_counts(spark, folder, log, changed).select("id", (-F.col("in_links")).alias("in_links"))
        changes = read_in_link_counts(spark, folder).union(replaced).union(changes)
    total = changes.groupBy("id").agg(F.sum("in_links").alias("in_links")).filter("in_links > 0")
    total.write.parquet(f"{folder}/counts/delivery={delivery}")
    spark.createDataFrame([(number, delivery)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    return read_in_link_counts(spark, folder)
