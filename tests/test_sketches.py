"""Estimates checked against exact answers from the same data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkgraph.operators.degrees import in_degree
from linkgraph.operators.sketches import heavy_hitters
from linkgraph.plans import analyses
from linkgraph.plans.graph import LinkGraph


def test_misra_gries_bound_on_skewed_values(spark):
    rng = np.random.default_rng(3)
    # A third of all values on one key, a heavy tail, and many singletons.
    values = np.concatenate([np.full(40_000, 7), rng.zipf(1.3, 60_000) % 50_000, np.arange(100_000, 120_000)])
    rng.shuffle(values)
    df = spark.createDataFrame([(int(v),) for v in values], "v bigint").repartition(6)
    k = 200
    est = {r["id"]: r["estimate"] for r in heavy_hitters(df, "v", k).collect()}
    exact = dict(zip(*np.unique(values, return_counts=True)))
    bound = len(values) / (k + 1)
    for key, count in exact.items():
        e = est.get(key, 0)
        assert e <= count and count - e <= bound
    assert exact[7] - est[7] <= bound


def test_approximate_link_queries_within_bounds(spark, data_root):
    g = LinkGraph.load(spark, f"{data_root}/sf0.01")
    edges = g.edges
    total = edges.count()
    exact = {r["id"]: r["in_links"] for r in in_degree(edges).collect()}
    top = analyses.approx_top_in_links(g, 100).collect()
    assert len(top) == 100
    c100 = sorted(exact.values(), reverse=True)[99]
    ids = {r["id"] for r in top}
    for r in top:
        assert abs(r["in_links_est"] - exact[r["id"]]) <= 0.001 * total
    for key, c in exact.items():
        if c >= c100 + 0.002 * total:
            assert key in ids
        if c < c100 - 0.002 * total:
            assert key not in ids
    d = analyses.approx_distinct_links(g).first()
    truth = edges.agg(
        F.countDistinct("src"), F.countDistinct("dst"), F.countDistinct("src", "dst")
    ).first()
    for est, real in zip(d, truth):
        assert est == pytest.approx(real, rel=0.03)


def test_quantiles_within_rank_error(spark, data_root):
    g = LinkGraph.load(spark, f"{data_root}/sf0.01")
    n = g.num_pages
    counts = {r["id"]: r["in_links"] for r in in_degree(g.edges).collect()}
    per_page = np.array([counts.get(i, 0) for i in range(1, n + 1)])
    for r in analyses.approx_in_degree_quantiles(g).collect():
        q, v = r["quantile"], r["in_links"]
        assert (per_page < v).mean() <= q + 0.001
        assert (per_page <= v).mean() >= q - 0.001
