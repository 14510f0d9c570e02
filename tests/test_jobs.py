import pytest

from linkgraph.plans import jobs
from linkgraph.plans.state import StateMismatch
from tests.graphs import golden


def _rows(df):
    return [(r["id"], r["title"], r["rank"]) for r in df.collect()]


def test_rank_job_refuses_state_of_another_run(spark, work_dir):
    g = golden(spark, "multi")
    jobs.rank_job(spark, g.link_lines, g.title_lines, work_dir, 0.85, 2, 100, round_budget=1)
    with pytest.raises(StateMismatch, match="damping_factor"):
        jobs.rank_job(spark, g.link_lines, g.title_lines, work_dir, 0.8, 2, 100)
    other = golden(spark, "basic")
    with pytest.raises(StateMismatch, match="link_lines"):
        jobs.rank_job(spark, other.link_lines, other.title_lines, work_dir, 0.85, 2, 100)


def test_jobs_read_a_saved_title_index(spark, work_dir):
    from linkgraph.sources.titles import load_title_index

    g = golden(spark, "multi")
    jobs.title_index_job(spark, g.title_lines, f"{work_dir}/index")
    index = load_title_index(spark, f"{work_dir}/index")
    from_index = jobs.rank_job(spark, g.link_lines, index, f"{work_dir}/rank", 0.85, 2, 100)
    from_lines = jobs.rank_job(spark, g.link_lines, g.title_lines, f"{work_dir}/rank2", 0.85, 2, 100)
    assert _rows(from_index) == _rows(from_lines)
    rows = jobs.in_links_job(spark, g.link_lines, index, f"{work_dir}/in", 2).collect()
    assert [(r["id"], r["title"], r["in_links"]) for r in rows] == [(2, "B", 3), (1, "A", 2)]


def test_topic_rank_without_topic_pages(spark, work_dir):
    g = golden(spark, "multi")
    assert jobs.topic_rank_job(spark, g.link_lines, g.title_lines, f"{work_dir}/none", "_(film)").collect() == []
    found = jobs.topic_rank_job(spark, g.link_lines, g.title_lines, f"{work_dir}/a", "D", iterations=2).collect()
    # D holds all rank, passes it to A, and A to B (two of three links) and C.
    want = [("B", 0.85**2 * 2 / 3), ("C", 0.85**2 / 3), ("D", 0.15), ("A", 0.85 * 0.15)]
    assert [r["title"] for r in found] == [title for title, _ in want]
    assert [r["rank"] for r in found] == pytest.approx([rank for _, rank in want])
    ranks = {r["id"]: r["rank"] for r in spark.read.parquet(f"{work_dir}/a/ranks").collect()}
    assert len(ranks) == 5 and ranks[5] == 0
    with pytest.raises(StateMismatch, match="topic"):
        jobs.topic_rank_job(spark, g.link_lines, g.title_lines, f"{work_dir}/a", "A")
