import pytest

from linkgraph.operators.topn import top_n
from linkgraph.plans import analyses
from tests.graphs import golden, make_graph


def test_tie_at_the_cut_prefers_smaller_ids(spark):
    rows = analyses.in_links_report(golden(spark, "basic"), 2).collect()
    assert [r["id"] for r in rows] == [1, 2]


def test_report_is_limited_to_rows_present(spark):
    rows = analyses.in_links_report(golden(spark, "multi"), 100).collect()
    assert len(rows) == 3  # pages 4 and 5 have no in-links and never appear


@pytest.mark.parametrize("n", [0, -5])
def test_bad_top_results(spark, n):
    with pytest.raises(ValueError):
        top_n(spark.range(3), "id", n)


def test_page_classes(spark):
    g = golden(spark, "multi")
    assert sorted(r["id"] for r in analyses.dangling_pages(g).collect()) == [5]
    assert sorted(r["id"] for r in analyses.orphan_pages(g).collect()) == [4, 5]
    assert sorted(r["id"] for r in analyses.isolated_pages(g).collect()) == [5]
    dist = {r["in_links"]: r["pages"] for r in analyses.in_degree_distribution(g).collect()}
    assert dist == {2: 2, 3: 1, 0: 2}
    out = {r["out_degree"]: r["pages"] for r in analyses.out_degree_distribution(g).collect()}
    assert out == {3: 1, 2: 1, 1: 2, 0: 1}


def test_title_lookup_for_long_reports(spark):
    from linkgraph.operators.topn import ID_LIST_LIMIT, with_titles

    g = make_graph(spark, ["A", "B", "C"], ["1: 2 9 3"])
    top = spark.createDataFrame([(2, 5), (9, 4), (3, 1)], "id bigint, in_links bigint")
    short = sorted(tuple(r) for r in with_titles(top, g.titles, 3).select("id", "title", "in_links").collect())
    long = sorted(
        tuple(r) for r in with_titles(top, g.titles, ID_LIST_LIMIT + 1).select("id", "title", "in_links").collect()
    )
    assert short == long == [(2, "B", 5), (3, "C", 1), (9, None, 4)]


@pytest.mark.parametrize("limit", [0, 64 * 1024 * 1024])
def test_copied_lines_compare_bytes_in_both_plans(spark, monkeypatch, limit):
    import linkgraph.plans.analyses as analyses_module

    # Limit 0 takes the direct grouping; the default takes the hash pre-pass.
    monkeypatch.setattr(analyses_module, "BROADCAST_LIMIT_BYTES", limit)
    lines = ["1: 2", "1: 2", "1: 2 ", "1:  2", "bad", "bad", "bad", "2: 1"]
    g = make_graph(spark, ["A", "B"], lines)
    got = sorted(tuple(r) for r in analyses.copied_link_lines(g).collect())
    assert got == [("1: 2", 2), ("bad", 3)]
