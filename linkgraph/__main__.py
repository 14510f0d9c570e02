"""Command line: the three programs, from dumps to folders.

    python -m linkgraph title-index --titles 'titles/*.txt' --out index/
    python -m linkgraph in-links --links 'links/*.txt' --index index/ --out inlinks/ [--top-results 100]
    python -m linkgraph rank --links 'links/*.txt' --index index/ --out rank/ \\
        [--top-results 100] [--damping-factor 0.85] [--max-iterations 2]

Dumps are text files by default; ``--format parquet`` reads line tables instead
((path, line_no, title) and (path, line_no, line)).  Run it with ``spark-submit`` or
``python``; the session comes from ``SparkSession.builder.getOrCreate()``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from linkgraph.operators.rank import check_damping, check_iterations
from linkgraph.operators.topn import check_top_results
from linkgraph.plans import jobs
from linkgraph.sources.links import read_link_lines
from linkgraph.sources.tables import read_report
from linkgraph.sources.text import read_link_text, read_title_text
from linkgraph.sources.titles import load_title_index, read_title_lines


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkgraph", description="Page-link analytics on Spark.")
    parser.add_argument("--format", choices=["text", "parquet"], default="text", help="input dump format")
    sub = parser.add_subparsers(dest="command", required=True)
    index = sub.add_parser("title-index", help="number title lines and save the index")
    index.add_argument("--titles", nargs="+", required=True)
    index.add_argument("--out", required=True)
    for name, help_text in (("in-links", "count in-links and report the top pages"), ("rank", "rank pages")):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--links", nargs="+", required=True)
        p.add_argument("--index", required=True, help="folder written by title-index")
        p.add_argument("--out", required=True)
        p.add_argument("--top-results", type=int, default=100)
        if name == "rank":
            p.add_argument("--damping-factor", type=float, default=0.85)
            p.add_argument("--max-iterations", type=int, default=2)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    # Options are checked before any data is read.
    if args.command != "title-index":
        check_top_results(args.top_results)
    if args.command == "rank":
        check_damping(args.damping_factor)
        check_iterations(args.max_iterations)
    spark = spark or SparkSession.builder.appName(f"linkgraph {args.command}").getOrCreate()
    text = args.format == "text"
    if args.command == "title-index":
        lines = read_title_text(spark, args.titles) if text else read_title_lines(spark, args.titles[0])
        jobs.title_index_job(spark, lines, args.out)
        return 0
    links = read_link_text(spark, args.links) if text else read_link_lines(spark, args.links[0])
    index = load_title_index(spark, args.index)
    if args.command == "in-links":
        jobs.in_links_job(spark, links, index, args.out, n=args.top_results)
    else:
        jobs.rank_job(
            spark, links, index, args.out, damping=args.damping_factor, iterations=args.max_iterations,
            n=args.top_results,
        )
    for row in read_report(spark, f"{args.out.rstrip('/')}/report").collect():
        print(row["line"])
    return 0


if __name__ == "__main__":
    sys.exit(main())
