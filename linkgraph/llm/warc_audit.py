"""Write web pages as WARC archives, and find where replicas of an archive differ.

Each replica gets a hash tree: records are hashed, the records of an offset range make a
leaf, and ranges of neighbouring nodes make the next level up to one root for each archive.
The audit compares roots and goes down only where hashes differ, so intact archives cost
one comparison and damage is narrowed down to single records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.session import materialize

END = "\r\n\r\n"
LEAF_BYTES = 64 * 1024
FAN_OUT = 64
LEVELS = 5  # the top level spans 64 KiB x 64^4, one tebibyte
ROOT = LEVELS - 1


def write_warc(pages: DataFrame, path: str) -> None:
    """Write rows (page_id, url, html) as gzip-compressed WARC files, one record for each row.

    Null texts are written as empty ones.  Other columns are ignored.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), text("page_id"),
        F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace(text("url"), r"[\r\n]", " "),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(text("html")).cast("string"),
    )
    record = F.concat(header, F.lit(END), text("html"))
    pages.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """List the records of WARC files: archive, offset, length, record_id and sha256.

    Offsets and lengths are bytes of the uncompressed archive, a record's end mark excluded.
    Archives are named without the part that tells one write from another.
    """
    start = "WARC/1.0\r\n"
    lines = spark.read.option("lineSep", END + start).text(path)
    name = F.regexp_replace(F.col("_metadata.file_name"), "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "")
    body = F.regexp_replace("value", f"^{start}", "")
    records = lines.select(name.alias("archive"), F.monotonically_increasing_id().alias("place"), body.alias("body"))
    # Only an archive's last record still has its end mark; a text may end in the same signs.
    header = F.substring_index("body", END, 1)
    declared = F.regexp_extract(header, r"Content-Length: (\d{1,18})", 1).try_cast("long")
    marked = F.octet_length("body") - F.octet_length(header) - 2 * len(END) == declared
    unmarked = F.substring("body", F.lit(1), F.length("body") - len(END))
    records = records.withColumn("body", F.when(marked, unmarked).otherwise(F.col("body")))
    records = records.select(
        "archive", "place", (F.octet_length("body") + len(start)).cast("long").alias("length"),
        F.regexp_extract(header, r"WARC-Record-ID: <([^>\r\n]*)>", 1).alias("record_id"),
        F.sha2("body", 256).alias("sha256"),
    )
    before = Window.partitionBy("archive").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.col("length") + len(END)).over(before), F.lit(0))
    return records.select("archive", offset.alias("offset"), "length", "record_id", "sha256")


def hash_tree(records: DataFrame) -> DataFrame:
    """Nodes of the trees over an archive's records: archive, level, node and hash.

    Node n of level 0 covers the records that start in the n-th 64 KiB; every higher node
    covers 64 of the level below.  Level 4 holds the roots.
    """
    leaf = F.floor(F.col("offset") / LEAF_BYTES)
    part = F.struct("offset", F.concat_ws(":", "offset", "length", "sha256").alias("hash"))
    levels, below = [], records.select("archive", leaf.alias("node"), part.alias("part"))
    for level in range(LEVELS):
        content = F.array_join(F.transform(F.sort_array(F.collect_list("part")), lambda p: p["hash"]), ",")
        nodes = below.groupBy("archive", "node").agg(F.sha2(content, 256).alias("hash"))
        nodes = materialize(nodes)
        levels.append(nodes.select("archive", F.lit(level).alias("level"), "node", "hash"))
        part = F.struct("node", "hash")
        below = nodes.select("archive", F.floor(F.col("node") / FAN_OUT).alias("node"), part.alias("part"))
    return reduce(DataFrame.union, levels)


def _differing(one: DataFrame, two: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows of either side whose value the other side does not have under the same keys."""
    other = two.withColumnRenamed(value, "other")
    return one.join(other, keys, "full").filter(~F.col(value).eqNullSafe(F.col("other")))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs from its original, both as ``read_warc`` lists them.

    Returns archive, offset, record_id, and state: changed, missing or added.  The offset is
    that in the original, for added records that in the replica.  Records are matched by id, so
    those that only moved, as all do behind one of another length, aren't reported.  Records
    that share an id are matched by content first, then in order.  Equal archives give no rows.
    """
    original, replica = materialize(original), materialize(replica)
    one, two = hash_tree(original), hash_tree(replica)
    branches = None
    for level in range(ROOT, -1, -1):
        here = [tree.filter(F.col("level") == level).drop("level") for tree in (one, two)]
        if branches is not None:
            parent = F.floor(F.col("node") / FAN_OUT).alias("parent")
            here = [t.select("*", parent).join(branches, ["archive", "parent"], "left_semi").drop("parent") for t in here]
        branches = _differing(*here, ["archive", "node"], "hash").select("archive", F.col("node").alias("parent"))
        branches = materialize(branches)
    leaf = F.floor(F.col("offset") / LEAF_BYTES).alias("parent")
    sides = [r.select("*", leaf).join(branches, ["archive", "parent"], "left_semi") for r in (original, replica)]
    sides = [side.select("archive", "record_id", "sha256", "offset", F.lit(i).alias("side")) for i, side in enumerate(sides)]
    records = sides[0].union(sides[1])
    # A record and its intact copy get the same number; what remains has no equal on the other side.
    alike = Window.partitionBy("archive", "record_id", "sha256", "side").orderBy("offset")
    records = records.withColumn("copy", F.row_number().over(alike))
    left = records.groupBy("archive", "record_id", "sha256", "copy").agg(
        F.count("*").alias("sides"), F.min("side").alias("side"), F.min("offset").alias("offset")
    ).filter("sides = 1")
    named = Window.partitionBy("archive", "record_id", "side").orderBy("offset")
    left = left.withColumn("place", F.row_number().over(named))
    found = left.groupBy("archive", "record_id", "place").agg(
        F.min_by("offset", "side").alias("offset"), F.min("side").alias("first"), F.max("side").alias("last")
    )
    state = F.when(F.col("last") == 0, "missing").when(F.col("first") == 1, "added").otherwise("changed")
    return found.select("archive", "offset", "record_id", state.alias("state"))
