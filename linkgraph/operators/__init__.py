"""Table operators over links, pages and ranks."""

from linkgraph.operators.degrees import (
    degree_histogram,
    degree_per_page,
    in_degree,
    known_links,
    out_degree,
    repeated_links,
    repeated_source_lines,
    self_links,
)
from linkgraph.operators.rank import (
    Transitions,
    build_transitions,
    check_damping,
    check_iterations,
    first_contributions,
    damp,
    dense_vector,
    initial_ranks,
    iterate_ranks,
    rank_columns,
    rank_inflow,
    rank_round,
    transitions_from_table,
)
from linkgraph.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from linkgraph.operators.topn import check_top_results, titled_top_n, top_n, with_place, with_titles

__all__ = [
    "Transitions",
    "approx_distinct",
    "approx_quantiles",
    "build_transitions",
    "check_damping",
    "check_iterations",
    "check_top_results",
    "first_contributions",
    "damp",
    "degree_histogram",
    "degree_per_page",
    "dense_vector",
    "heavy_hitters",
    "in_degree",
    "initial_ranks",
    "iterate_ranks",
    "known_links",
    "out_degree",
    "rank_columns",
    "rank_inflow",
    "rank_round",
    "repeated_links",
    "repeated_source_lines",
    "self_links",
    "titled_top_n",
    "top_n",
    "transitions_from_table",
    "with_place",
    "with_titles",
]
