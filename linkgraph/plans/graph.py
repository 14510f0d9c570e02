"""A link graph loaded from its two dumps, with the derived tables computed on demand.

``LinkGraph`` holds the raw title lines and link lines and derives, lazily and at most
once each: the title index (ids 1..N), the bag of links, the known links (both ends
pages) and the persisted transition table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linkgraph.operators.degrees import known_links
from linkgraph.operators.rank import Transitions, build_transitions
from linkgraph.sources.links import edges_from_lines, parse_link_lines, read_link_lines
from linkgraph.sources.titles import TitleIndex, index_titles, read_title_lines


@dataclass
class LinkGraph:
    title_lines: DataFrame | None  # path, line_no, title
    link_lines: DataFrame | None  # path, line_no, line
    _index: TitleIndex | None = field(default=None, repr=False)
    _edges: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> LinkGraph:
        """Read ``title_lines`` and ``link_lines`` Parquet tables from ``data_dir``."""
        base = data_dir.rstrip("/")
        return cls(
            title_lines=read_title_lines(spark, f"{base}/title_lines.parquet"),
            link_lines=read_link_lines(spark, f"{base}/link_lines.parquet"),
        )

    @classmethod
    def from_tables(cls, titles: DataFrame, num_pages: int, edges: DataFrame) -> LinkGraph:
        """A graph given directly as pages (id, title) with ids 1..N and links (src, dst)."""
        return cls(
            title_lines=None,
            link_lines=None,
            _index=TitleIndex(titles=titles.select("id", "title"), num_pages=num_pages),
            _edges=edges.select("src", "dst"),
        )

    @property
    def spark(self) -> SparkSession:
        return self.titles.sparkSession

    @property
    def index(self) -> TitleIndex:
        if self._index is None:
            self._index = index_titles(self.title_lines)
        return self._index

    @property
    def titles(self) -> DataFrame:
        return self.index.titles

    @property
    def num_pages(self) -> int:
        return self.index.num_pages

    def page_ids(self) -> DataFrame:
        return self.index.page_ids()

    @cached_property
    def parsed(self) -> DataFrame:
        """Well-formed lines: (path, line_no, src, dsts)."""
        return parse_link_lines(self.link_lines)

    @property
    def edges(self) -> DataFrame:
        """Every link (src, dst) of every well-formed line; ids not checked."""
        if self._edges is None:
            self._edges = edges_from_lines(self.link_lines)
        return self._edges

    def known_edges(self) -> DataFrame:
        """Links whose both ends are pages."""
        return known_links(self.edges, self.num_pages)

    @cached_property
    def transitions(self) -> Transitions:
        return build_transitions(self.known_edges())

    def release(self) -> None:
        """Free the memory of the transition table; what was computed from it stays valid."""
        if "transitions" in self.__dict__:
            self.__dict__.pop("transitions").unpersist()
