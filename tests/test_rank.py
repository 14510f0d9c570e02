import os
import time

import pytest
from pyspark.sql import functions as F

from linkgraph.operators.rank import build_transitions, iterate_ranks
from linkgraph.plans import ranking
from tests.graphs import golden, make_graph

# Ranks from the damped formula in exact fractions, rounded to 9 places, in id order.
EXPECTED = [
    ("basic", 0.85, 1, [0.356250000, 0.214583333, 0.214583333, 0.214583333]),
    ("basic", 0.85, 2, [0.311093750, 0.229635417, 0.229635417, 0.229635417]),
    ("basic", 1.0, 2, [0.312500000, 0.229166667, 0.229166667, 0.229166667]),
    ("trap", 0.8, 1, [0.150000000, 0.216666667, 0.416666667, 0.216666667]),
    ("trap", 0.8, 2, [0.136666667, 0.176666667, 0.510000000, 0.176666667]),
    ("dead_end", 0.85, 1, [0.143750000, 0.214583333, 0.214583333, 0.214583333]),
    ("dead_end", 0.85, 2, [0.128697917, 0.169427083, 0.169427083, 0.169427083]),
    ("multi", 0.85, 1, [0.370000000, 0.228333333, 0.171666667, 0.030000000, 0.030000000]),
    ("multi", 0.85, 2, [0.201416667, 0.336708333, 0.231875000, 0.030000000, 0.030000000]),
]


def ranks_of(df):
    return [r["rank"] for r in df.orderBy("id").collect()]


@pytest.mark.parametrize("name,damping,rounds,want", EXPECTED)
def test_golden_graphs(spark, name, damping, rounds, want):
    got = ranks_of(ranking.rank_vector(golden(spark, name), damping, rounds))
    assert got == pytest.approx(want, abs=1e-9)


@pytest.mark.parametrize("name,damping,rounds,want", EXPECTED)
def test_hot_source_path_gives_the_same_ranks(spark, name, damping, rounds, want):
    g = golden(spark, name)
    # Every source counts as hot: all links go through the broadcast branch.
    t = build_transitions(g.known_edges(), min_hot_links=1)
    assert t.hot_sources
    state = iterate_ranks(t, g.page_ids(), g.num_pages, [damping], rounds)
    assert ranks_of(state.select("id", F.col("rank_0").alias("rank"))) == pytest.approx(want, abs=1e-9)


def test_several_dampings_in_one_pass(spark):
    g = golden(spark, "basic")
    state = iterate_ranks(g.transitions, g.page_ids(), g.num_pages, [0.85, 1.0], 2).orderBy("id").collect()
    assert [r["rank_0"] for r in state] == pytest.approx(EXPECTED[1][3], abs=1e-9)
    assert [r["rank_1"] for r in state] == pytest.approx(EXPECTED[2][3], abs=1e-9)


def test_single_step_blocks_match_first_round(spark):
    g = golden(spark, "multi")
    assert ranks_of(ranking.first_round_ranks(g, 0.85)) == pytest.approx(EXPECTED[7][3], abs=1e-9)
    inflow = {r["id"]: r["inflow"] for r in ranking.first_round_inflow(g).collect()}
    assert set(inflow) == {1, 2, 3}  # nothing links to pages 4 and 5


def test_unlinked_pages_keep_teleport_share(spark):
    n = 10_001
    g = make_graph(spark, [f"p{i}" for i in range(1, n + 1)], ["1: 2", f"{n}: 1"])
    ranks = {r["id"]: r["rank"] for r in ranking.rank_vector(g, 0.85, 2).collect()}
    assert len(ranks) == n
    assert ranks[n] == pytest.approx(0.15 / n, rel=1e-12)
    assert min(ranks.values()) >= 0.15 / n * (1 - 1e-12)


def test_wide_source_keeps_exact_degree(spark):
    targets = " ".join(str(i) for i in range(2, 40_002))
    g = make_graph(spark, [f"p{i}" for i in range(1, 40_002)], [f"1: {targets}"])
    t = g.transitions.table()
    row = t.agg(F.min("out_degree"), F.max("out_degree"), F.min("weight"), F.max("weight"), F.count("*")).first()
    assert tuple(row) == (40_000, 40_000, 2.5e-5, 2.5e-5, 40_000)


def test_repeated_source_lines_share_one_degree(spark):
    g = make_graph(spark, list("ABCD"), ["1: 2", "1: 3 4"])
    rows = g.transitions.table().collect()
    assert {(r["out_degree"], r["weight"]) for r in rows} == {(3, 1 / 3)}


def test_unknown_targets_are_left_out(spark):
    g = make_graph(spark, ["A", "B"], ["1: 2 9", "2: 1"])
    rows = sorted((r["src"], r["dst"], r["out_degree"]) for r in g.transitions.table().collect())
    assert rows == [(1, 2, 1), (2, 1, 1)]


def test_total_rank_law_and_dangling_loss(spark):
    g = golden(spark, "dead_end")
    mass = ranking.rank_mass_by_round(g, 0.85, 4).orderBy("round").collect()
    assert mass[0]["total_rank"] == 1.0
    for prev, cur in zip(mass, mass[1:]):
        law = 0.85 * (prev["total_rank"] - prev["dangling_rank"]) + 0.15
        assert cur["total_rank"] == pytest.approx(law, abs=1e-12)
    assert mass[2]["total_rank"] == pytest.approx(0.636979167, abs=1e-9)


def test_results_do_not_depend_on_partitioning(spark):
    g = golden(spark, "trap")
    a = ranks_of(ranking.rank_vector(g, 0.8, 2))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = ranks_of(ranking.rank_vector(golden(spark, "trap"), 0.8, 2))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == pytest.approx(b, abs=1e-15)


def test_change_by_round_and_tolerance(spark):
    g = golden(spark, "basic")
    change = ranking.rank_change_by_round(g, 0.85, 3).orderBy("round").collect()
    r1 = EXPECTED[0][3]
    assert change[0]["l1_change"] == pytest.approx(sum(abs(x - 0.25) for x in r1), abs=1e-8)
    tol = ranking.rank_to_tolerance(g, 0.85, 1e-6, 100).collect()
    rounds = {r["rounds"] for r in tol}
    assert len(rounds) == 1 and 1 <= rounds.pop() < 100


@pytest.mark.parametrize("damping,rounds", [(1.5, 2), (-0.1, 2), (0.85, 0)])
def test_bad_options(spark, damping, rounds):
    with pytest.raises(ValueError):
        ranking.rank_vector(golden(spark, "basic"), damping, rounds)


def test_empty_title_dump_gives_empty_results(spark):
    from linkgraph.plans import analyses

    g = make_graph(spark, [], ["1: 2"])
    assert g.num_pages == 0
    assert ranking.rank_vector(g, 0.85, 2).count() == 0
    assert [r["id"] for r in analyses.in_links_report(g, 10).collect()] == [2]


def test_source_with_a_third_of_links_is_hot_by_default(spark):
    # 60,000 links from page 1 and 120,000 spread over pages 2..1001.
    n = 1001
    hub = "1: " + " ".join(str(2 + i % 1000) for i in range(60_000))
    others = [f"{s}: " + " ".join(str(1 + (s * 7 + j) % n) for j in range(120)) for s in range(2, 1002)]
    g = make_graph(spark, [f"p{i}" for i in range(1, n + 1)], [hub] + others)
    t = g.transitions
    assert t.hot_sources == [1]
    assert t.hot.count() == 60_000
    per_task = t.cold.groupBy(F.spark_partition_id().alias("p")).count().agg(F.max("count")).first()[0]
    assert per_task < 60_000
    state = iterate_ranks(t, g.page_ids(), g.num_pages, [0.85], 1).collect()
    total = sum(r["rank_0"] for r in state)
    assert total == pytest.approx(0.85 + 0.15, abs=1e-9)  # no page is dangling


def _shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {name for top in folders for _, _, names in os.walk(str(top)) for name in names if name.endswith(".data")}


def _left_on_disk(spark, before: set[str], most: int) -> int:
    """New shuffle files, once at most ``most`` are left or 20 seconds have passed: they are deleted in the background."""
    for _ in range(40):
        if len(_shuffle_files(spark) - before) <= most:
            break
        time.sleep(0.5)
    return len(_shuffle_files(spark) - before)


def test_the_transition_table_leaves_memory(spark):
    kept = set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    ranking.rank_vector(golden(spark, "multi"), 0.85, 2)
    assert set(spark.sparkContext._jsc.getPersistentRDDs().keySet()) <= kept
