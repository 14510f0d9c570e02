"""Named analyses over a data folder holding ``title_lines`` and ``link_lines`` tables.

Each function takes a SparkSession and the folder, and returns the result DataFrame.
Page ids are line positions over the title files in path order; links are the target
tokens of well-formed adjacency lines.  A link is *known* when both ends are pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators import degrees
from linkgraph.operators.rank import initial_ranks as _initial_ranks
from linkgraph.operators.topn import titled_top_n, with_place
from linkgraph.plans import analyses, jobs, lookups, ranking
from linkgraph.plans.graph import LinkGraph
from linkgraph.session import materialize, scratch_path
from linkgraph.sources.links import LINK_LINES_SCHEMA, quarantine_link_lines, scan_link_lines_strict
from linkgraph.sources.titles import load_title_index
from linkgraph.streaming import links as link_streams
from linkgraph.streaming import titles as title_streams


def _graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    return LinkGraph.load(spark, data_dir)


# Title index


def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title) for every title line."""
    return _graph(spark, data_dir).titles


def title_file_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, lines, first_id, last_id): each title file's id range, the offsets numbering rests on."""
    return analyses.title_file_offsets(_graph(spark, data_dir))


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(num_pages, max_id): N and the largest id, which equals N."""
    g = _graph(spark, data_dir)
    return g.titles.agg(F.count(F.lit(1)).cast("bigint").alias("num_pages"), F.max("id").cast("bigint").alias("max_id"))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(title, pages, first_id): titles on two or more lines, compared byte for byte."""
    return analyses.duplicate_titles(_graph(spark, data_dir))


def blank_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title): pages whose title is empty or only spaces, tabs and carriage returns."""
    return analyses.blank_titles(_graph(spark, data_dir))


# Link dump


def _quarantined(spark: SparkSession, graph: LinkGraph) -> DataFrame:
    path = scratch_path(spark, "link-quarantine")
    quarantine_link_lines(graph.link_lines).write.parquet(path)
    return spark.read.schema(LINK_LINES_SCHEMA).parquet(path)


def parse_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, line_no, src, dsts): every well-formed adjacency line, targets in line order.

    Malformed lines are saved as a quarantine table in the shared folder.
    """
    graph = _graph(spark, data_dir)
    _quarantined(spark, graph)
    return graph.parsed


def link_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, line_no, line): every malformed adjacency line, to repair while analyses skip it.

    The lines are saved as a table in the shared folder and read back from it.
    """
    return _quarantined(spark, _graph(spark, data_dir))


def link_scan_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, line_no, src, dsts), failing with the offending line if any line is malformed."""
    return scan_link_lines_strict(_graph(spark, data_dir).link_lines)


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst): the bag of links, one row per target token, repeats and self-links kept."""
    return _graph(spark, data_dir).edges


def link_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, lines, malformed_lines, links, max_line_links): accept or reject a dump file by file."""
    return analyses.link_file_profile(_graph(spark, data_dir))


def copied_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line, copies): line texts delivered more than once, which double-count their links."""
    return analyses.copied_link_lines(_graph(spark, data_dir))


def repeated_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, lines, out_degree): sources spread over several lines."""
    return degrees.repeated_source_lines(_graph(spark, data_dir).parsed)


def repeated_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst, copies): pairs occurring more than once; every analysis counts each copy."""
    return degrees.repeated_links(_graph(spark, data_dir).edges)


def self_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, self_links): links from a page to itself, which inflate degree, in-links and rank."""
    return degrees.self_links(_graph(spark, data_dir).edges)


# Degrees and page classes


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, in_links): links into every target id, page or not."""
    return degrees.in_degree(_graph(spark, data_dir).edges)


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, out_degree): links out of every source id over all its lines."""
    return degrees.out_degree(_graph(spark, data_dir).edges)


def in_degree_titled(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title, in_links): the full in-link table with titles, for lookups beyond the top."""
    return analyses.in_degree_titled(_graph(spark, data_dir))


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """(in_links, pages): how many pages have each in-link count, zero included."""
    return analyses.in_degree_distribution(_graph(spark, data_dir))


def out_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """(out_degree, pages): how many pages have each out-link count, zero included."""
    return analyses.out_degree_distribution(_graph(spark, data_dir))


def top_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title, out_degree): the 100 hub pages with the most out-links."""
    return analyses.top_out_degree(_graph(spark, data_dir))


def dangling_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title): pages without known out-links, whose rank is lost every round."""
    return analyses.dangling_pages(_graph(spark, data_dir))


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title): pages nothing links to; they get only the teleport share."""
    return analyses.orphan_pages(_graph(spark, data_dir))


def isolated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title): pages with no links in or out."""
    return analyses.isolated_pages(_graph(spark, data_dir))


def unknown_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, as_source, as_target): link ends naming no page, with how often each occurs."""
    return analyses.unknown_endpoints(_graph(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row profiling the graph and its dump, for checking a new dump before analysis."""
    return analyses.graph_summary(_graph(spark, data_dir))


# In-link report


def in_links_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title, in_links): the 100 most-linked target ids."""
    return analyses.in_links_report(_graph(spark, data_dir), 100)


# Rank


def transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst, out_degree, weight): every known link weighted by 1 / its source's out-degree."""
    return ranking.transition_table(_graph(spark, data_dir))


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, rank): the uniform start vector 1/N."""
    g = _graph(spark, data_dir)
    return _initial_ranks(g.page_ids(), g.num_pages)


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst, contribution): what each known link passes on in round 1."""
    return ranking.first_round_contributions(_graph(spark, data_dir))


def rank_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, inflow): round-1 rank flowing into each page, the sparse matrix-vector product."""
    return ranking.first_round_inflow(_graph(spark, data_dir))


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, rank): one damped round from the uniform vector."""
    return ranking.first_round_ranks(_graph(spark, data_dir), 0.85)


def rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, rank): every page after exactly 2 damped rounds."""
    return ranking.rank_vector(_graph(spark, data_dir), 0.85, 2)


def rank_pages_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, rank): every page after exactly 10 damped rounds."""
    return ranking.rank_vector(_graph(spark, data_dir), 0.85, 10)


def rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title, rank): the 100 highest-ranked pages after 2 rounds."""
    return ranking.rank_report(_graph(spark, data_dir), 0.85, 2, 100)


def rank_mass_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """(round, total_rank, dangling_rank): how much rank leaks, round by round."""
    return ranking.rank_mass_by_round(_graph(spark, data_dir), 0.85, 10)


def rank_change_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """(round, l1_change, max_change): how far the vector moves, to choose a round count."""
    return ranking.rank_change_by_round(_graph(spark, data_dir), 0.85, 10)


def rank_to_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, rank, rounds): iterate until the L1 change drops below 1e-6, at most 100 rounds."""
    return ranking.rank_to_tolerance(_graph(spark, data_dir), 0.85, 1e-6, 100)


def rank_vs_in_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank leaderboard beside each page's in-link count and in-link place."""
    return ranking.rank_vs_in_links(_graph(spark, data_dir), 0.85, 2, 100)


def dangling_rank_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title, rank): the pages without out-links that hold the most rank."""
    return ranking.dangling_rank_top(_graph(spark, data_dir), 0.85, 2, 100)


def rank_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, src, src_title, passed, share): the ten pages that pass each of the 100 leaders the most rank."""
    return ranking.explained_ranks(_graph(spark, data_dir), 0.85, 2, 100, 10)


# Estimates


def approx_top_in_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title, in_links_est): the 100 most-linked targets from one small-memory pass."""
    return analyses.approx_top_in_links(_graph(spark, data_dir), 100)


def approx_rank_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title, rank_est): the 100 leaders by rank with their ranks."""
    return ranking.approx_rank_top(_graph(spark, data_dir), 0.85, 2, 100)


def approx_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: estimated distinct sources, targets and source-target pairs."""
    return analyses.approx_distinct_links(_graph(spark, data_dir))


def approx_in_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(quantile, in_links): estimated quantiles of in-link counts over all pages."""
    return analyses.approx_in_degree_quantiles(_graph(spark, data_dir))


# Jobs from dumps to files; each run writes into a new folder below the checkpoint folder.


def title_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the title lines, save the index sorted by id, and return it as read back."""
    g = _graph(spark, data_dir)
    return jobs.title_index_job(spark, g.title_lines, scratch_path(spark, "title-index"))


def in_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole in-link job: quarantine, save all counts, write and return the top-100 report."""
    g = _graph(spark, data_dir)
    return jobs.in_links_job(spark, g.link_lines, g.title_lines, scratch_path(spark, "in-links"), n=100)


def rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole rank job: quarantine, transitions, every round's vector, and the top-100 report."""
    g = _graph(spark, data_dir)
    return jobs.rank_job(spark, g.link_lines, g.title_lines, scratch_path(spark, "rank"), 0.85, 2, 100)


def topic_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title, rank): the 100 pages closest to the topic of films, by rank that teleports to film pages only."""
    g = _graph(spark, data_dir)
    return jobs.topic_rank_job(spark, g.link_lines, g.title_lines, scratch_path(spark, "topic-rank"), "_(film)")


def reports_from_saved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """(program, place, id, title, score): reports of 200 rows cut from the results of 100-row runs."""
    g = _graph(spark, data_dir)
    folder = scratch_path(spark, "saved-results")
    found = None
    for program, score, job in (("in_links", "in_links", jobs.in_links_job), ("rank", "rank", jobs.rank_job)):
        job(spark, g.link_lines, g.title_lines, f"{folder}/{program}", n=100)
        report = job(spark, g.link_lines, g.title_lines, f"{folder}/{program}", n=200)
        report = with_place(report, score).select(
            F.lit(program).alias("program"), "place", "id", "title", F.col(score).cast("double").alias("score")
        )
        found = report if found is None else found.union(report)
    return found


# Indexes to look things up in


def what_links_here_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title, src, src_title, links): which pages link to each page, from the saved index."""
    g = _graph(spark, data_dir)
    path = scratch_path(spark, "backlinks")
    lookups.save_backlinks(g.edges, g.titles, path)
    return lookups.read_backlinks(spark, path)


def title_search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, id, rank): the pages whose titles hold each word, best rank first, from the saved index."""
    g = _graph(spark, data_dir)
    path = scratch_path(spark, "title-words")
    lookups.save_title_words(g.titles, ranking.rank_vector(g, 0.85, 2), path)
    return lookups.read_title_words(spark, path)


# Shape of the graph


# Submitted runs


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/run_requests.parquet")


# Streams: the folder's tables read as streams of Parquet files.


def _table_path(data_dir: str, table: str) -> str:
    """A table's path for a stream reader, which takes a single file only as a pattern."""
    return f"{data_dir}/{table}.{{parquet}}"


def streaming_link_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines as link lines stream in, each exactly once."""
    folder = scratch_path(spark, "link-quarantine-stream")
    link_streams.quarantine_stream(link_streams.read_link_stream(spark, _table_path(data_dir, "link_lines")), folder)
    return link_streams.read_quarantine(spark, folder)


def streaming_in_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-link counts kept current while link lines stream in."""
    folder = scratch_path(spark, "in-link-count-stream")
    link_streams.in_link_count_stream(link_streams.read_link_stream(spark, _table_path(data_dir, "link_lines")), folder)
    return link_streams.read_counts(spark, folder)


def streaming_top_in_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The titled top-100 in-link leaderboard, rebuilt after each micro-batch."""
    g = _graph(spark, data_dir)
    folder = scratch_path(spark, "top-in-links-stream")
    # The index is saved once, sorted by id, so each micro-batch's title lookup for the
    # leaderboard reads only the row groups holding its ids.
    jobs.title_index_job(spark, g.title_lines, f"{folder}/index")
    titles = load_title_index(spark, f"{folder}/index").titles
    link_streams.in_link_count_stream(
        link_streams.read_link_stream(spark, _table_path(data_dir, "link_lines")),
        f"{folder}/stream",
        titles=titles,
        leaderboard_n=100,
    )
    return link_streams.read_leaderboard(spark, f"{folder}/stream")


def streaming_title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title index built from streamed title lines, ids as a batch build gives them."""
    folder = scratch_path(spark, "title-index-stream")
    title_streams.stage_title_stream(title_streams.read_title_stream(spark, _table_path(data_dir, "title_lines")), folder)
    return title_streams.staged_title_index(spark, folder).titles
