"""Session helpers: the shared checkpoint folder and size limits for broadcasts.

Every job that cuts lineage or saves intermediate state writes below the folder the
session names in ``spark.checkpoint.dir``.  On a cluster that folder is shared storage,
so checkpoints survive the loss of any executor.  Only a session that names no folder
(a local session, as in tests) gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table, in estimated bytes, that the library broadcasts after measuring it.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Spark setting: delete an action's shuffle files when the action ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ADAPTIVE = "spark.sql.adaptive.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = tempfile.mkdtemp(prefix="linkgraph-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name below the checkpoint folder for one run's files."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint lives in shared storage, so a lost executor never forces the
    work that produced ``df`` to run again.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_round(df: DataFrame, keep_partitions: bool = False) -> DataFrame:
    """``materialize`` for a table that is only read through its checkpoint from then on.

    The shuffle files that produced it are deleted at once.  Otherwise they stay until the
    Spark driver happens to collect garbage, and an iteration fills the disks round by round.
    With ``keep_partitions`` later plans know by which columns ``df`` was repartitioned, and
    don't shuffle it by them again; adaptive execution would drop that knowledge.
    """
    conf = df.sparkSession.conf
    settings = {FREE_SHUFFLES: "true"} | ({ADAPTIVE: "false"} if keep_partitions else {})
    before = {name: conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        return materialize(df.select("*"))  # the settings count when a plan is made
    finally:
        for name, value in before.items():
            conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the session has cores.

    A dump delivered as one unsplittable file (one Parquet row group) would otherwise be
    parsed by a single task.  Large dumps arrive in many splits and pass through as they
    are, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        # The optimizer moves deterministic filters below a repartition, which would put
        # line checks back into the few scan tasks.  It never moves a filter below a
        # non-deterministic one, so this always-true check holds later filters above.
        return df.repartition(cores).filter(F.spark_partition_id() >= 0)
    return df
