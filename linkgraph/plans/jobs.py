"""The three batch programs, from dumps to files: title index, in-link report, rank report.

Each job writes into one folder:

* ``title_index_job``: ``titles`` (id, title) sorted by id, and ``files`` (per-file ids).
* ``in_links_job``: ``quarantine`` (malformed lines), ``in_links`` (full counts) and
  ``report/top_results=<n>`` (text lines ``in_links<TAB>title``, best first).
* ``rank_job``: ``quarantine``, ``transitions`` (src, dst, out_degree, weight),
  ``ranks/round=<k>`` (the full vector after each round) and ``report/top_results=<n>``
  (text lines ``rank<TAB>title``).
* ``topic_rank_job``: ``quarantine``, ``ranks`` (the final vector) and ``report/top_results=<n>``.

The analyses record a manifest of their inputs and of the options that shape their full
results.  Run again on the same folder with the same inputs and options, a job skips every
step whose output is committed and resumes after the last saved round; a folder holding
another run's state is refused.  The length of the report is no such option: another
length is cut from the saved results, and its report stands beside the earlier ones.  Saved round vectors also cut the lineage of the iteration, so a lost
executor never forces earlier rounds to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.degrees import in_degree, known_links
from linkgraph.operators.rank import (
    Transitions,
    build_transitions,
    check_damping,
    check_iterations,
    iterate_ranks,
    transitions_from_table,
)
from linkgraph.operators.topn import check_top_results, titled_top_n
from linkgraph.plans.state import JobFolder
from linkgraph.session import materialize
from linkgraph.sources.links import edges_from_lines, quarantine_link_lines
from linkgraph.sources.tables import write_report
from linkgraph.sources.titles import TitleIndex, index_titles, load_title_index, save_title_index

RANKS_SCHEMA = "id bigint, rank double"
TRANSITIONS_SCHEMA = "src bigint, dst bigint, out_degree bigint, weight double"


def title_index_job(spark: SparkSession, title_lines: DataFrame, folder: str) -> DataFrame:
    """Number the title lines and save the index; return it as read back from storage."""
    index = index_titles(title_lines)
    save_title_index(index, folder)
    return load_title_index(spark, folder).titles


def _parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _title_input(titles: DataFrame | TitleIndex) -> DataFrame:
    """The table a job fingerprints: the saved index's rows, or the raw title lines."""
    return titles.titles if isinstance(titles, TitleIndex) else titles


def _index(titles: DataFrame | TitleIndex, observed: DataFrame) -> TitleIndex:
    """A saved index (from ``load_title_index``) is used as it is; title lines are numbered."""
    if isinstance(titles, TitleIndex):
        return TitleIndex(titles=observed, num_pages=titles.num_pages)
    return index_titles(observed)


def _saved_report(job: JobFolder, scores: DataFrame, score: str, n: int, titles: DataFrame) -> DataFrame:
    """The top n of saved scores with titles; its text is written unless an earlier run did."""
    report = titled_top_n(scores, score, n, titles)
    name = f"report/top_results={n}"
    if not job.done(name):
        write_report(report, score, job.path(name), mode="overwrite")
    return report


def in_links_job(
    spark: SparkSession,
    link_lines: DataFrame,
    title_lines: DataFrame | TitleIndex,
    folder: str,
    n: int = 100,
    stop_after_counts: bool = False,
) -> DataFrame | None:
    """Count links per target, save all counts, and report the n most-linked pages.

    ``title_lines`` is the raw title table or a saved index from ``load_title_index``,
    which is sorted by id so the report's title lookups read only matching row groups.
    Returns (id, title, in_links), best first.  With ``stop_after_counts`` the job ends
    once the counts are saved and returns None; the next run reports from them.
    """
    check_top_results(n)
    job = JobFolder(
        spark,
        folder,
        {"job": "in_links"},
        {"link_lines": link_lines, "title_lines": _title_input(title_lines)},
    )
    links, titles_in = job.inputs["link_lines"], job.inputs["title_lines"]
    if not job.done("quarantine"):
        _parquet(quarantine_link_lines(links), job.path("quarantine"))
    index = _index(title_lines, titles_in)
    if isinstance(title_lines, TitleIndex):
        titles_in.count()
    job.seal()
    if not job.done("in_links"):
        _parquet(in_degree(edges_from_lines(link_lines)), job.path("in_links"))
    if stop_after_counts:
        return None
    counts = spark.read.schema("id bigint, in_links bigint").parquet(job.path("in_links"))
    return _saved_report(job, counts, "in_links", n, index.titles)


def _saved_transitions(job: JobFolder, link_lines: DataFrame, num_pages: int) -> Transitions:
    """The job's transition table, read back from storage; an earlier run may have saved it."""
    if not (job.done("transitions") and job.done("hot_sources")):
        built = build_transitions(known_links(edges_from_lines(link_lines), num_pages))
        try:
            _parquet(built.table(), job.path("transitions"))
            hot = job.spark.createDataFrame([(h,) for h in built.hot_sources], "src bigint")
            _parquet(hot.coalesce(1), job.path("hot_sources"))
        finally:
            built.unpersist()
    table = job.spark.read.schema(TRANSITIONS_SCHEMA).parquet(job.path("transitions"))
    hot = [r["src"] for r in job.spark.read.parquet(job.path("hot_sources")).collect()]
    return transitions_from_table(table, hot, table.count())


def rank_job(
    spark: SparkSession,
    link_lines: DataFrame,
    title_lines: DataFrame | TitleIndex,
    folder: str,
    damping: float = 0.85,
    iterations: int = 2,
    n: int = 100,
    round_budget: int | None = None,
) -> DataFrame | None:
    """Parse links, weight them, run exactly ``iterations`` damped rounds, report the top n.

    Returns (id, title, rank), best first.  ``round_budget`` caps the rounds run in this
    call; when it stops the job early, the saved rounds are kept and None is returned.
    """
    check_damping(damping)
    check_iterations(iterations)
    check_top_results(n)
    options = {"job": "rank", "damping_factor": float(damping), "max_iterations": iterations}
    job = JobFolder(spark, folder, options, {"link_lines": link_lines, "title_lines": _title_input(title_lines)})
    links, titles_in = job.inputs["link_lines"], job.inputs["title_lines"]
    if not job.done("quarantine"):
        _parquet(quarantine_link_lines(links), job.path("quarantine"))
    index = _index(title_lines, titles_in)
    if isinstance(title_lines, TitleIndex):
        titles_in.count()
    job.seal()
    num_pages = index.num_pages
    page_ids = index.page_ids()
    def round_path(k: int) -> str:
        return job.path(f"ranks/round={k}")

    done = 0
    while done < iterations and job.done(f"ranks/round={done + 1}"):
        done += 1
    start = None
    if done:
        start = spark.read.schema(RANKS_SCHEMA).parquet(round_path(done)).select(
            "id", F.col("rank").alias("rank_0")
        )
    target = iterations if round_budget is None else min(iterations, done + round_budget)

    def save(k: int, vector: DataFrame) -> DataFrame:
        vector.select("id", F.col("rank_0").alias("rank")).write.mode("overwrite").parquet(round_path(k))
        return spark.read.schema(RANKS_SCHEMA).parquet(round_path(k)).select("id", F.col("rank").alias("rank_0"))

    if target > done:
        transitions = _saved_transitions(job, link_lines, num_pages)
        try:
            start = iterate_ranks(
                transitions, page_ids, num_pages, [damping], target, start=start, start_round=done, save_round=save
            )
        finally:
            transitions.unpersist()
    if target < iterations:
        return None
    ranks = start.select("id", F.col("rank_0").alias("rank"))
    return _saved_report(job, ranks, "rank", n, index.titles)


def topic_rank_job(
    spark: SparkSession,
    link_lines: DataFrame,
    title_lines: DataFrame | TitleIndex,
    folder: str,
    topic: str,
    damping: float = 0.85,
    iterations: int = 2,
    n: int = 100,
) -> DataFrame:
    """Rank pages by closeness to a topic: its pages are those whose title contains ``topic``.

    Rank starts on the topic's pages, in equal shares, and teleports only there.  Returns (id,
    title, rank), best first, of pages with any rank; no rows if no title contains the topic.
    """
    check_damping(damping)
    check_iterations(iterations)
    check_top_results(n)
    options = {"job": "topic_rank", "topic": topic, "damping_factor": float(damping), "max_iterations": iterations}
    job = JobFolder(spark, folder, options, {"link_lines": link_lines, "title_lines": _title_input(title_lines)})
    if not job.done("quarantine"):
        _parquet(quarantine_link_lines(job.inputs["link_lines"]), job.path("quarantine"))
    index = _index(title_lines, job.inputs["title_lines"])
    on_topic = F.col("title").contains(topic)
    if not job.done("ranks"):
        size = index.titles.filter(on_topic).count()
        job.seal()
        share = F.when(on_topic, F.lit(1.0 / max(size, 1))).otherwise(0.0)
        start = materialize(index.titles.select("id", share.alias("rank_0"), share.alias("teleport")))
        transitions = build_transitions(known_links(edges_from_lines(link_lines), index.num_pages))
        try:
            ranks = iterate_ranks(
                transitions, index.page_ids(), index.num_pages, [damping], iterations, start=start, teleport="teleport"
            )
        finally:
            transitions.unpersist()
        _parquet(ranks.select("id", F.col("rank_0").alias("rank")), job.path("ranks"))
    ranks = spark.read.schema(RANKS_SCHEMA).parquet(job.path("ranks"))
    return _saved_report(job, ranks.filter("rank > 0"), "rank", n, index.titles)
