"""Title lines as a stream, indexed with the same ids as a batch build.

A page id depends on the line counts of every file that sorts before its own, so ids are
only final once all lines have arrived.  The stream therefore stages lines exactly once
per micro-batch (one folder per batch id, replaced if the batch is run again), and the
index is computed from the staged lines with the batch numbering, which looks only at
``path`` and ``line_no`` and never at arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgraph.sources.titles import TITLE_LINES_SCHEMA, TitleIndex, index_titles


def read_title_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TITLE_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def stage_title_stream(lines: DataFrame, folder: str, once: bool = True):
    """Stage streamed title lines under ``folder/lines``, each batch exactly once."""
    folder = folder.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("path", "line_no", "title").write.mode("overwrite").parquet(
            f"{folder}/lines/batch_id={batch_id}"
        )

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/_progress")
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def staged_title_index(spark: SparkSession, folder: str) -> TitleIndex:
    """The index over every staged line: ids 1..N in path order, as a batch build gives."""
    staged = spark.read.schema(TITLE_LINES_SCHEMA + ", batch_id bigint").parquet(f"{folder.rstrip('/')}/lines")
    return index_titles(staged.select("path", "line_no", "title"))
