"""Saved indexes, hub scores, distances and delivered counts on small graphs made up here."""

import random
from collections import Counter

import pytest
from linkgraph.plans import lookups, ranking
from linkgraph.plans.deliveries import deliver_link_files, read_in_link_counts
from tests.graphs import golden, make_graph


def _random_graph(spark, seed, n=40, links=90):
    draw = random.Random(seed)
    pairs = [(draw.randint(1, n + 1), draw.randint(1, n + 1)) for _ in range(links)]
    return make_graph(spark, [f"t{i}" for i in range(n)], [f"{a}: {b}" for a, b in pairs] + ["bad"]), pairs


def test_title_words_are_composed_and_lower_case(spark, work_dir):
    titles = ["Café (Café) 42", "", " - ", "CAFE_cafe", "ΣΟΦΟΣ", "a-b\tA"]
    graph = make_graph(spark, titles, ["1: 2"])
    lookups.save_title_words(graph.titles, graph.titles.selectExpr("id", "id / 10.0D AS rank"), f"{work_dir}/words")
    found = lookups.read_title_words(spark, f"{work_dir}/words").select("word", "id").collect()
    want = [("café", 1), ("42", 1), ("cafe", 4), ("σοφος", 5), ("a", 6), ("b", 6)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_one_page_of_the_backlinks_is_read_by_its_id(spark, work_dir):
    graph = make_graph(spark, ["A", "B"], ["1: 2 2 9", "7: 2", "2: 2"])
    lookups.save_backlinks(graph.edges, graph.titles, f"{work_dir}/backlinks")
    saved = lookups.read_backlinks(spark, f"{work_dir}/backlinks")
    assert sorted(map(tuple, saved.filter("id = 2").collect())) == [(2, "B", 1, "A", 2), (2, "B", 2, "B", 1), (2, "B", 7, None, 1)]
    assert list(map(tuple, saved.filter("id = 9").collect())) == [(9, None, 1, "A", 1)]


def test_what_is_passed_adds_up_to_the_rank(spark):
    graph = golden(spark, "multi")
    rank = {r["id"]: r["rank"] for r in ranking.rank_vector(graph, 0.85, 2).collect()}
    found = ranking.explained_ranks(golden(spark, "multi"), 0.85, 2, 5, 10).collect()
    for page, total in rank.items():
        rows = [r for r in found if r["id"] == page]
        assert sum(r["passed"] for r in rows) + 0.15 / 5 == pytest.approx(total)
        assert sum(r["share"] for r in rows) == pytest.approx(1 - 0.03 / total)
    assert [r["src"] for r in ranking.explained_ranks(golden(spark, "basic"), 0.85, 1, 1, 1).collect()] == [3]


def test_delivered_files_replace_their_old_counts(spark, work_dir):
    def lines(**files):
        rows = [(path, i, line) for path, file in files.items() for i, line in enumerate(file, 1)]
        return spark.createDataFrame(rows, "path string, line_no bigint, line string")

    def counts():
        return {r["id"]: r["in_links"] for r in read_in_link_counts(spark, work_dir).collect()}

    deliver_link_files(spark, lines(a=["1: 2 2 3", "bad"], b=["1: 3", "2: 4"]), work_dir)
    assert counts() == {2: 2, 3: 2, 4: 1}
    for _ in range(2):  # the same version again changes nothing
        deliver_link_files(spark, lines(b=["1: 3 5"]), work_dir)
        assert counts() == {2: 2, 3: 2, 5: 1}
    deliver_link_files(spark, lines(a=["bad"], c=["9: 9"]), work_dir)
    assert counts() == {3: 1, 5: 1, 9: 1}
    # A delivery that stopped before its line in the log does not count.
    lines(b=["x"]).select("path").write.parquet(f"{work_dir}/files/delivery=stopped")
    deliver_link_files(spark, lines(c=["9: 8"]), work_dir, emptied=["b"])
    assert counts() == {8: 1}


def test_backlinks_of_a_page_with_very_many_links_keep_their_titles(spark, work_dir, monkeypatch):
    """The most-linked pages are dealt over slices; titles may be null and ids may name no page."""
    monkeypatch.setattr(lookups, "MOST_HOT_PAGES", 2)
    sources = [*range(1, 301), *range(1, 11)]
    pages = [f"t{i}" if i % 7 else None for i in range(1, 300)]
    graph = make_graph(spark, pages, [f"{i}: 2 7 {i}" for i in sources] + ["1: 999"])
    lookups.save_backlinks(graph.edges, graph.titles, f"{work_dir}/backlinks")
    title = dict(enumerate(pages, 1))
    count = Counter([(d, s) for s in sources for d in (2, 7, s)] + [(999, 1)])
    found = lookups.read_backlinks(spark, f"{work_dir}/backlinks").collect()
    assert Counter(map(tuple, found)) == Counter((d, title.get(d), s, title.get(s), n) for (d, s), n in count.items())


def test_each_link_of_the_backlinks_is_shuffled_twice(spark, work_dir):
    """Rows with both titles are not shuffled again, which would take most of the disk."""
    graph = make_graph(spark, ["A" * 50, "B" * 50], ["1: 2", "2: 1"])
    plan = lookups.backlinks(graph.edges, graph.titles)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1
    assert plan.count("hashpartitioning(dst") == plan.count("hashpartitioning(id") == 0
