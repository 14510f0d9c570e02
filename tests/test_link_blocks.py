from pyspark.sql import functions as F

from linkgraph.operators import link_blocks
from linkgraph.operators.rank import block_round, build_transitions, rank_round


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rounds_from_blocks_equal_rounds_from_joins_and_move_no_links(spark, monkeypatch):
    monkeypatch.setattr(link_blocks, "LEAST_LINKS_PER_BLOCK", 100)
    monkeypatch.setattr(link_blocks, "PAGES_PER_SUM", 64)
    # Repeated links, pages without links, and page 3 with a third of all links.
    n, src, dst = 1001, F.when(F.col("id") % 3 == 0, 3).otherwise(F.col("id") * 7 % 900 + 1), F.col("id") * F.col("id") % 1001 + 1
    links = build_transitions(spark.range(3000).select(src.cast("bigint").alias("src"), dst.alias("dst")))
    assert links.blocks(n).side == 2
    pages = spark.range(1, n + 1).select("id", (F.col("id") % 2).cast("int").alias("odd"))
    start = pages.select("*", (1 / F.col("id")).alias("rank_0"), (F.lit(1.0) / n).alias("rank_1"))
    for prev in (None, start, start.repartition(5)):
        one, other = (f(links, prev, pages, n, [0.85, 0.5], keep_previous=True) for f in (block_round, rank_round))
        assert one.schema["odd"].dataType == other.schema["odd"].dataType
        numbers = ["rank_0", "rank_1", "before_0", "before_1", "odd"]
        both = one.alias("a").join(other.alias("b"), "id")
        gap = F.greatest(*[F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) for c in numbers])
        assert tuple(both.agg(F.count("*"), F.max(gap) < 1e-12).first()) == (n, True)
    links_side = _plan(block_round(links, start, pages, n, [0.85, 0.5])).split("targets")[2]
    assert "Exchange" not in links_side
    links.unpersist()


def test_more_links_than_expected_for_the_pages_get_more_blocks(spark, monkeypatch):
    monkeypatch.setattr(link_blocks, "LINKS_PER_BLOCK", 100)
    links = spark.range(900).selectExpr("id % 7 + 1 src", "id % 5 + 1 dst")
    assert link_blocks.link_blocks(links, 7).side == 3


def test_links_are_read_once_to_pack_them(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    links = spark.range(50).selectExpr("id % 7 + 1 src", "id % 5 + 1 dst").mapInArrow(counted, "src bigint, dst bigint")
    link_blocks.link_blocks(links, 7)
    assert read.value == 50
