"""linkgraph: page-link analytics on Spark.

Loads a page-title dump and an adjacency dump as DataFrames, numbers pages by title-line
position, counts in-links and out-links, scores pages by damped power iteration over the
link transition table, and writes titled top-n reports.
"""

from linkgraph.plans.graph import LinkGraph

__all__ = ["LinkGraph"]
