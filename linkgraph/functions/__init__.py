"""Column expressions used inside the operators."""

from linkgraph.functions.encoding import rank_fixed_point
from linkgraph.functions.linkline import (
    WELL_FORMED_LINK_LINE,
    is_well_formed,
    link_line_source,
    link_line_targets,
    link_line_tokens,
    parse_link_line,
)

__all__ = [
    "WELL_FORMED_LINK_LINE",
    "is_well_formed",
    "link_line_source",
    "link_line_targets",
    "link_line_tokens",
    "parse_link_line",
    "rank_fixed_point",
]
