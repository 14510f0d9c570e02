"""Results follow the dump that lies at a path now, and survive interrupted writes."""

import pytest
from pyspark.errors import PySparkException

from linkgraph.operators.sketches import heavy_hitters
from linkgraph.plans import queries as q
from linkgraph.sources.links import scan_link_lines_strict
from linkgraph.sources.titles import append_title_lines, index_titles, load_title_index, save_title_index


def _dump(spark, folder, links):
    titles = [("t/a", i, f"page {i}") for i in range(1, 5)]
    lines = [("l/a", i, line) for i, line in enumerate(links, 1)]
    spark.createDataFrame(titles, "path string, line_no long, title string").write.mode("overwrite").parquet(
        f"{folder}/title_lines.parquet"
    )
    spark.createDataFrame(lines, "path string, line_no long, line string").write.mode("overwrite").parquet(
        f"{folder}/link_lines.parquet"
    )


def test_a_new_dump_at_the_same_path_gives_new_ranks(spark, work_dir):
    _dump(spark, work_dir, ["1: 2", "2: 3"])
    assert sorted(r["dst"] for r in q.transitions(spark, work_dir).collect()) == [2, 3]
    assert q.rank_report(spark, work_dir).first()["id"] == 3
    _dump(spark, work_dir, ["1: 4", "2: 4", "3: 4"])
    spark.catalog.refreshByPath(work_dir)
    assert [r["dst"] for r in q.transitions(spark, work_dir).collect()] == [4, 4, 4]
    assert q.rank_report(spark, work_dir).first()["id"] == 4


def test_streams_read_tables_stored_as_folders(spark, work_dir):
    _dump(spark, work_dir, ["1: 2 2", "bad", "2: 3"])
    counts = {r["id"]: r["in_links"] for r in q.streaming_in_link_counts(spark, work_dir).collect()}
    assert counts == {2: 2, 3: 1}
    assert [r["line"] for r in q.streaming_link_quarantine(spark, work_dir).collect()] == ["bad"]
    assert q.streaming_title_index(spark, work_dir).count() == 4


def test_strict_scan_fails_whatever_is_read(spark):
    lines = spark.createDataFrame([("a", 1, "1: 2"), ("a", 2, "x")], "path string, line_no long, line string")
    with pytest.raises(PySparkException, match="malformed link line at a:2"):
        scan_link_lines_strict(lines).count()
    with pytest.raises(PySparkException, match="malformed link line"):
        scan_link_lines_strict(lines).select("path").collect()


def test_an_interrupted_append_can_be_run_again(spark, work_dir):
    schema = "path string, line_no long, title string"
    save_title_index(index_titles(spark.createDataFrame([("a", 1, "one"), ("a", 2, "two")], schema)), work_dir)
    # What an append leaves that stops before it writes the file table.
    left = spark.createDataFrame([(3, "three")], "id long, title string")
    left.write.parquet(f"{work_dir}/titles/after=2")
    assert load_title_index(spark, work_dir).num_pages == 2
    assert load_title_index(spark, work_dir).titles.count() == 2
    index = append_title_lines(spark, work_dir, spark.createDataFrame([("b", 1, "three")], schema))
    assert sorted(map(tuple, index.titles.collect())) == [(1, "one"), (2, "two"), (3, "three")]


def test_a_flat_distribution_still_names_k_values(spark):
    found = heavy_hitters(spark.range(5000).coalesce(1), "id", k=100)
    assert found.count() == 100
