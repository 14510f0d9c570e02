"""Physical plans: JVM-side expressions, bounded top-n, and no re-shuffle of the links."""

from linkgraph.operators.degrees import in_degree
from linkgraph.operators.rank import rank_round
from linkgraph.operators.topn import top_n
from linkgraph.plans.graph import LinkGraph
from linkgraph.session import materialize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_and_counting_stay_in_the_jvm(spark, data_root):
    g = LinkGraph.load(spark, f"{data_root}/sf0.001")
    plan = _plan(in_degree(g.edges))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan


def test_top_n_is_take_ordered(spark, data_root):
    g = LinkGraph.load(spark, f"{data_root}/sf0.001")
    assert "TakeOrderedAndProject" in _plan(top_n(in_degree(g.edges), "in_links", 100))


def test_scan_reads_only_needed_columns(spark, data_root):
    g = LinkGraph.load(spark, f"{data_root}/sf0.001")
    plan = _plan(in_degree(g.edges))
    assert "ReadSchema: struct<line:string>" in plan


def _nodes(plan):
    """Walk a physical plan, through adaptive stages but not into cached relations."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _nodes(plan.executedPlan())
        return
    yield plan
    if name.endswith("QueryStage") and name != "TableCacheQueryStage":
        yield from _nodes(plan.plan())
        return
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def test_round_join_does_not_reshuffle_cold_links(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        g = LinkGraph.load(spark, f"{data_root}/sf0.001")
        t = g.transitions
        first = materialize(rank_round(t, None, g.page_ids(), g.num_pages, [0.85]))
        second = rank_round(t, first, g.page_ids(), g.num_pages, [0.85])
        second.collect()
        joins = [n for n in _nodes(second._jdf.queryExecution().executedPlan()) if n.nodeName() == "SortMergeJoin"]
        assert len(joins) == 1
        # The cold links come from the cache already partitioned by source: the join's
        # link side reaches the cached scan with no exchange.  Only the previous vector
        # (one row per page) moves to meet them.
        link_side = [n.nodeName() for n in _nodes(joins[0].left())]
        assert "Exchange" not in link_side and "ShuffleQueryStage" not in link_side
        assert "InMemoryTableScan" in link_side or "TableCacheQueryStage" in link_side
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_line_checks_run_after_spreading_a_single_file(spark, data_root):
    g = LinkGraph.load(spark, f"{data_root}/sf0.001")
    plan = _plan(in_degree(g.edges))
    # The regular expression is evaluated above the round-robin exchange, not in the scan.
    scan_side = plan.split("RoundRobinPartitioning")[1]
    assert "RLIKE" not in scan_side.split("FileScan")[0]


def test_no_single_partition_exchange_over_whole_tables(spark, data_root):
    from linkgraph.plans import queries as q

    folder = f"{data_root}/sf0.001"
    for name in ["title_index", "in_degree", "transitions", "link_file_profile", "in_degree_titled"]:
        df = getattr(q, name)(spark, folder)
        df.write.format("noop").mode("overwrite").save()
        assert "SinglePartition" not in _plan(df), name
