"""Readers and writers: title lines, link lines, the title index, result tables, reports."""

from linkgraph.sources.links import (
    LINK_LINES_SCHEMA,
    edges_from_lines,
    link_edges,
    parse_link_lines,
    quarantine_link_lines,
    read_link_lines,
    scan_link_lines_strict,
    with_parsed,
)
from linkgraph.sources.titles import (
    TITLE_LINES_SCHEMA,
    TitleIndex,
    append_title_lines,
    index_titles,
    load_title_index,
    read_title_index,
    read_title_lines,
    save_title_index,
    title_file_offsets,
    write_title_index,
)

__all__ = [
    "LINK_LINES_SCHEMA",
    "TITLE_LINES_SCHEMA",
    "TitleIndex",
    "append_title_lines",
    "edges_from_lines",
    "index_titles",
    "link_edges",
    "load_title_index",
    "parse_link_lines",
    "quarantine_link_lines",
    "read_link_lines",
    "read_title_index",
    "read_title_lines",
    "save_title_index",
    "scan_link_lines_strict",
    "title_file_offsets",
    "with_parsed",
    "write_title_index",
]
