"""Serving submitted runs, checked against running each request on its own."""

import pytest
from linkgraph.operators.topn import with_place

SCHEMA = (
    "run_id bigint, program string, top_results int, damping_factor double, max_iterations int, "
    "block_size int, submitted_at timestamp"
)

# Made-up requests: defaults, out-of-range options, and a resubmitted request.
REQUESTS = [
    (1, "title_index", None, None, None, None, None),
    (2, "in_links", None, None, None, None, None),
    (3, "in_links", 2, None, None, 0, None),
    (4, "in_links", 0, None, None, None, None),
    (5, "rank", 3, None, None, 10000, None),
    (6, "rank", 2, 0.8, 1, None, None),
    (7, "rank", 5, 1.5, 2, None, None),
    (8, "rank", 5, 0.5, 0, None, None),
    (9, "rank", 3, None, None, 40000, None),
    (10, "rank", None, 1.0, 3, None, None),
]


def test_long_reports_are_numbered_in_parallel(spark):
    scores = spark.range(5000).selectExpr("id", "CAST(pmod(id * 7919, 613) AS DOUBLE) AS score").repartition(7)
    places = {r["id"]: r["place"] for r in with_place(scores, "score", 10**6).collect()}
    want = sorted(range(5000), key=lambda i: (-(i * 7919 % 613), i))
    assert [places[i] for i in want] == list(range(1, 5001))
    assert with_place(scores.limit(0), "score", 10**6).count() == 0
