"""Streams fed from several Parquet files, one file per micro-batch, with a restart."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from linkgraph.operators.degrees import in_degree
from linkgraph.plans import analyses
from linkgraph.sources.links import edges_from_lines, quarantine_link_lines
from linkgraph.sources.titles import index_titles
from linkgraph.streaming import links as link_streams
from linkgraph.streaming import titles as title_streams
from tests.graphs import link_rows, make_graph

LINES = ["1: 2 3", "2: 3 3", "bad line", "3: 1", "1: 2 3", "4: 9 1", "2:x", "5: 1 1 1", "1: 4"]
TITLES = ["A", "B", "C", "D", "E"]


def _write_parts(rows, names, folder, parts, start=0):
    """Deliver rows as single Parquet files, one per chunk, into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(parts, start):
        columns = list(zip(*[rows[j] for j in chunk]))
        table = pa.table({n: list(c) for n, c in zip(names, columns)})
        pq.write_table(table, f"{folder}/part-{i:02d}.parquet")


def test_counts_leaderboard_and_quarantine_survive_restart(spark, work_dir, monkeypatch):
    monkeypatch.setattr(link_streams, "SNAPSHOT_EVERY", 2)
    src = f"{work_dir}/in"
    rows = link_rows(LINES)
    schema = "path string, line_no bigint, line string"
    out = f"{work_dir}/out"
    q_out = f"{work_dir}/quarantine"
    g = make_graph(spark, TITLES, LINES)
    # First delivery: three files; the streams run to the end of what has arrived.
    names = ["path", "line_no", "line"]
    _write_parts(rows, names, src, [[0, 1], [2, 3], [4]])

    def run_streams():
        stream = link_streams.read_link_stream(spark, src, files_per_batch=1)
        link_streams.in_link_count_stream(stream, out, titles=g.titles, leaderboard_n=3)
        link_streams.quarantine_stream(link_streams.read_link_stream(spark, src, files_per_batch=1), q_out)

    run_streams()
    # Second delivery after the restart: the remaining lines.
    _write_parts(rows, names, src, [[5, 6], [7, 8]], start=3)
    run_streams()
    lines_df = spark.createDataFrame(rows, schema)
    want = sorted(tuple(r) for r in in_degree(edges_from_lines(lines_df)).collect())
    assert sorted(tuple(r) for r in link_streams.read_counts(spark, out).collect()) == want
    # The last of five batches follows a snapshot of the four before it; nothing older is read.
    read = {path.split("/")[-3] + "/" + path.split("/")[-2] for path in link_streams.read_counts(spark, out).inputFiles()}
    assert read == {"snapshots/batch_id=4", "counts/batch_id=4"}
    board = [tuple(r) for r in link_streams.read_leaderboard(spark, out).orderBy(F.desc("in_links"), "id").collect()]
    batch = [tuple(r) for r in analyses.in_links_report(g, 3).collect()]
    assert board == batch
    assert sorted(tuple(r) for r in link_streams.read_quarantine(spark, q_out).collect()) == sorted(
        tuple(r) for r in quarantine_link_lines(lines_df).collect()
    )


def test_streamed_title_index_matches_batch_whatever_the_order(spark, work_dir):
    rows = [(f"t/{f}.txt", i + 1, f"{f}{i}") for f in "cab" for i in range(3 if f != "a" else 2)]
    schema = "path string, line_no bigint, title string"
    src = f"{work_dir}/titles"
    # Files arrive in an order unrelated to their paths, and lines of one file are split.
    _write_parts(rows, ["path", "line_no", "title"], src, [[6, 0], [4, 2], [1, 5, 7], [3]])
    title_streams.stage_title_stream(title_streams.read_title_stream(spark, src, files_per_batch=1), f"{work_dir}/out")
    got = sorted(tuple(r) for r in title_streams.staged_title_index(spark, f"{work_dir}/out").titles.collect())
    want = sorted(tuple(r) for r in index_titles(spark.createDataFrame(rows, schema)).titles.collect())
    assert got == want
