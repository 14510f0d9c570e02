"""Saved indexes that answer questions about one page or one word.

Each is a Parquet table sorted by what it is asked for, so a reader that filters on it opens only
the files and row groups that hold the answer.  Files are cut by ranges of the whole sort key:
a page with very many links, or a very common word, spreads over several of them.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.operators.sketches import heavy_hitters
from linkgraph.operators.topn import top_n

WORD = r"[\p{L}\p{M}\p{N}]+"
BACKLINKS_SCHEMA = "id bigint, title string, src bigint, src_title string, links bigint"
# Every page with over 1 / MOST_HOT_PAGES of all links is among the hot ones.
MOST_HOT_PAGES = 1000
SLICES = 64
TITLE_WORDS_SCHEMA = "word string, id bigint, rank double"


def _save_sorted(table: DataFrame, keys: list, path: str) -> None:
    table.repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(path)


def backlinks(edges: DataFrame, titles: DataFrame) -> DataFrame:
    """Which pages link to each page, how often, and the titles of both, dealt out in the order of ids.

    Ids that name no page keep their rows, with a null title.  Each link is shuffled twice: to
    its source's title, and with that to its place in the index.
    """
    # Links of the few most-linked pages are dealt over slices, so that no task gets all of a page.
    most_linked = top_n(heavy_hitters(edges, "dst", MOST_HOT_PAGES).filter("estimate > 0"), "estimate", MOST_HOT_PAGES)
    hot = [r["id"] for r in most_linked.collect()]
    is_hot = F.col("id").isin(hot) if hot else F.lit(False)
    slices = F.sequence(F.lit(0), F.lit(SLICES - 1))
    sources = titles.select(F.col("id").alias("src"), F.col("title").alias("src_title"))
    links = edges.join(sources, "src", "left").withColumnRenamed("dst", "id")
    links = links.withColumn("slice", F.when(is_hot, F.pmod("src", F.lit(SLICES)).cast("int")).otherwise(0))
    # A page's title travels once to each of its slices, as a row without source that sorts first.
    heads = titles.withColumn("slice", F.explode(F.when(is_hot, slices).otherwise(F.array(F.lit(0)))))
    columns = ["id", "slice", "src", "src_title", "title"]
    rows = links.withColumn("title", F.lit(None).cast("string")).select(*columns)
    rows = rows.unionByName(heads.select("id", "slice", "title"), allowMissingColumns=True)
    counted = rows.repartitionByRange("id", "slice").groupBy(*columns).agg(F.count("src").alias("links"))
    page = Window.partitionBy("id", "slice").orderBy("src")
    named = counted.withColumn("title", F.first("title").over(page)).filter("src IS NOT NULL")
    return named.sortWithinPartitions("id", "slice", "src").select("id", "title", "src", "src_title", "links")


def save_backlinks(edges: DataFrame, titles: DataFrame, path: str) -> None:
    """Save ``backlinks`` so that one page's part is read by its id."""
    backlinks(edges, titles).write.option("compression", "zstd").parquet(path)


def read_backlinks(spark: SparkSession, path: str) -> DataFrame:
    """(id, title, src, src_title, links); filter on ``id`` to read one page's part."""
    return spark.read.schema(BACKLINKS_SCHEMA).parquet(path)


def title_words(title: str) -> Column:
    """The different words of a title: runs of letters, marks and numbers, in lower case and composed form.

    Only titles beyond ASCII pass through Python, as Spark has no function that composes letters.
    """

    @F.pandas_udf("string")
    def composed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: unicodedata.normalize("NFC", text.lower()), na_action="ignore")

    text = F.col(title)
    beyond_ascii = text.rlike(r"[^\x00-\x7F]")
    plain = F.coalesce(composed(F.when(beyond_ascii, text)), F.lower(text))
    return F.array_distinct(F.regexp_extract_all(plain, F.lit(WORD), F.lit(0)))


def save_title_words(titles: DataFrame, ranks: DataFrame, path: str) -> None:
    """Save the pages (id, title) under every word of their titles, best rank (id, rank) first."""
    words = titles.join(ranks, "id").select(F.explode(title_words("title")).alias("word"), "id", "rank")
    _save_sorted(words, [F.asc("word"), F.desc("rank"), F.asc("id")], path)


def read_title_words(spark: SparkSession, path: str) -> DataFrame:
    """(word, id, rank); filter on ``word`` to read one word's part."""
    return spark.read.schema(TITLE_WORDS_SCHEMA).parquet(path)
