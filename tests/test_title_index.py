import random

import pytest
from pyspark.sql import functions as F

from linkgraph.plans import jobs
from linkgraph.sources.titles import append_title_lines, index_titles, load_title_index

SCHEMA = "path string, line_no bigint, title string"


def test_files_number_on_in_byte_order_of_paths(spark):
    # Paths chosen so that byte order differs from case-insensitive order.
    rows = [("b.txt", 1, "b1"), ("b.txt", 2, "b2"), ("b.txt", 3, "b3"), ("a.txt", 2, "a2"), ("a.txt", 1, "a1"),
            ("B.txt", 1, "B1")]
    index = index_titles(spark.createDataFrame(rows, SCHEMA))
    got = sorted((r["id"], r["title"]) for r in index.titles.collect())
    assert got == [(1, "B1"), (2, "a1"), (3, "a2"), (4, "b1"), (5, "b2"), (6, "b3")]
    assert index.num_pages == 6


def test_blank_and_repeated_titles_keep_their_ids(spark):
    rows = [("t", 1, ""), ("t", 2, "x"), ("t", 3, "x"), ("t", 4, " \t")]
    got = sorted(tuple(r) for r in index_titles(spark.createDataFrame(rows, SCHEMA)).titles.collect())
    assert got == [(1, ""), (2, "x"), (3, "x"), (4, " \t")]


def test_many_files_in_any_row_order(spark):
    rnd = random.Random(7)
    sizes = [rnd.randint(1, 300) for _ in range(60)]
    rows = [(f"titles/p{f // 10:03d}/titles-{f:02d}.txt", i + 1, f"t{f}-{i}") for f, s in enumerate(sizes) for i in range(s)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(13)
    got = {r["title"]: r["id"] for r in index_titles(df).titles.collect()}
    expected, next_id = {}, 1
    for f, s in enumerate(sizes):
        for i in range(s):
            expected[f"t{f}-{i}"] = next_id
            next_id += 1
    assert got == expected


def test_gap_in_line_numbers_is_an_error(spark):
    rows = [("t", 1, "a"), ("t", 3, "c")]
    with pytest.raises(ValueError, match="line numbers"):
        index_titles(spark.createDataFrame(rows, SCHEMA))


def test_saved_index_reads_back_and_appends(spark, work_dir):
    first = [("t/a.txt", 1, "a1"), ("t/a.txt", 2, "a2")]
    later = [("t/b.txt", 1, "b1"), ("t/b.txt", 2, "b2"), ("t/b.txt", 3, "b3")]
    saved = jobs.title_index_job(spark, spark.createDataFrame(first, SCHEMA), work_dir)
    assert sorted(tuple(r) for r in saved.collect()) == [(1, "a1"), (2, "a2")]
    index = append_title_lines(spark, work_dir, spark.createDataFrame(later, SCHEMA))
    assert index.num_pages == 5
    assert sorted(tuple(r) for r in load_title_index(spark, work_dir).titles.collect()) == [
        (1, "a1"), (2, "a2"), (3, "b1"), (4, "b2"), (5, "b3")]
    with pytest.raises(ValueError, match="renumber"):
        append_title_lines(spark, work_dir, spark.createDataFrame([("t/a0.txt", 1, "x")], SCHEMA))
    assert load_title_index(spark, work_dir).num_pages == 5


def test_index_matches_row_number_over_sample_table(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/title_lines.parquet")
    from pyspark.sql import Window

    expected = lines.select(F.row_number().over(Window.orderBy("path", "line_no")).alias("id"), "title")
    got = index_titles(lines).titles
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_large_file_table_path_numbers_hot_files_the_same(spark, monkeypatch):
    import linkgraph.sources.titles as titles_module

    # Pretend the per-file table is too large to broadcast, so hot files take their own path.
    monkeypatch.setattr(titles_module, "BROADCAST_LIMIT_BYTES", 0)
    rows = [("a", i, f"a{i}") for i in range(1, 501)] + [(f"f{j:02d}", 1, f"f{j}") for j in range(30)]
    got = sorted(tuple(r) for r in index_titles(spark.createDataFrame(rows, SCHEMA)).titles.collect())
    assert got == [(i, f"a{i}") for i in range(1, 501)] + [(501 + j, f"f{j}") for j in range(30)]
