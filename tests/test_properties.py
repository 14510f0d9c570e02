"""Random multigraphs: the Spark results against a direct computation in Python."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkgraph.operators.degrees import in_degree, out_degree
from linkgraph.plans import ranking
from tests.graphs import make_graph


@st.composite
def graphs(draw):
    n = draw(st.integers(min_value=1, max_value=12))
    sources = draw(st.lists(st.integers(min_value=1, max_value=n + 2), max_size=10))
    lines = []
    for s in sources:
        targets = draw(st.lists(st.integers(min_value=1, max_value=n + 3), min_size=1, max_size=6))
        lines.append(f"{s}: " + " ".join(str(t) for t in targets))
    junk = draw(st.lists(st.sampled_from(["", "x: 1", "1:", "1: 2: 3"]), max_size=2))
    return n, lines + junk


def brute_force_ranks(n, lines, damping, rounds):
    links = []
    for line in lines:
        head, _, tail = line.partition(":")
        if not head.isdigit() or not tail.startswith(" ") or not tail.split() or ":" in tail:
            continue
        if not all(t.isdigit() for t in tail.split()):
            continue
        links += [(int(head), int(t)) for t in tail.split()]
    known = [(s, d) for s, d in links if 1 <= s <= n and 1 <= d <= n]
    degree = {}
    for s, _ in known:
        degree[s] = degree.get(s, 0) + 1
    r = np.full(n + 1, 1.0 / n)
    for _ in range(rounds):
        inflow = np.zeros(n + 1)
        for s, d in known:
            inflow[d] += r[s] / degree[s]
        r = damping * inflow + (1 - damping) / n
    return links, known, r[1:]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graphs(), st.sampled_from([0.85, 0.5, 1.0]), st.integers(min_value=1, max_value=3))
def test_random_graphs_match_direct_computation(spark, graph, damping, rounds):
    n, lines = graph
    g = make_graph(spark, [f"p{i}" for i in range(1, n + 1)], lines)
    links, known, want = brute_force_ranks(n, lines, damping, rounds)
    got = [r["rank"] for r in ranking.rank_vector(g, damping, rounds).orderBy("id").collect()]
    assert got == pytest.approx(list(want), abs=1e-12)
    assert min(got) >= (1 - damping) / n - 1e-15
    ins = in_degree(g.edges).agg(F.sum("in_links")).first()[0] or 0
    outs = out_degree(g.edges).agg(F.sum("out_degree")).first()[0] or 0
    assert ins == outs == len(links)
    if known:
        sums = g.transitions.table().groupBy("src").agg(F.sum("weight").alias("w")).collect()
        assert all(abs(r["w"] - 1.0) < 1e-12 for r in sums)
