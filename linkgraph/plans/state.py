"""Saved job state: input fingerprints, manifests and commit markers.

A job folder records what produced it in a small JSON manifest, written with Spark so
it lives on the same shared storage as the data.  A later run resumes only from state
whose manifest matches its own inputs and parameters.  Inputs are fingerprinted by
content, with an order-independent checksum computed by one distributed aggregation.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _fingerprint_exprs(df: DataFrame) -> list:
    cols = [F.col(c) for c in df.columns]
    return [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("checksum")]


def _format(rows, checksum) -> str:
    return f"{rows}:{checksum or 0}"


def fingerprint(df: DataFrame) -> str:
    """Row count and the sum of 64-bit row hashes: equal tables give equal fingerprints."""
    row = df.agg(*_fingerprint_exprs(df)).first()
    return _format(row["rows"], row["checksum"])


class ObservedFingerprint:
    """A fingerprint gathered while another action reads the table, with no extra pass."""

    def __init__(self, df: DataFrame, name: str):
        self._observation = Observation(name)
        self.df = df.observe(self._observation, *_fingerprint_exprs(df))

    def value(self) -> str:
        got = self._observation.get
        return _format(got["rows"], got["checksum"])


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def write_manifest(spark: SparkSession, folder: str, manifest: dict) -> None:
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{folder.rstrip('/')}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> dict | None:
    path = f"{folder.rstrip('/')}/manifest"
    if not committed(spark, path):
        return None
    rows = spark.read.text(path).collect()
    return json.loads(rows[0]["value"]) if rows else None


class StateMismatch(ValueError):
    """The job folder holds state made from other inputs or parameters."""


def check_manifest(folder: str, saved: dict, manifest: dict) -> None:
    """Raise ``StateMismatch`` unless ``saved`` describes the same run as ``manifest``."""
    if saved != json.loads(json.dumps(manifest, sort_keys=True)):
        differing = sorted(k for k in set(saved) | set(manifest) if saved.get(k) != manifest.get(k))
        raise StateMismatch(
            f"{folder} holds state of a run with other inputs or parameters ({', '.join(differing)}); "
            "use a new folder"
        )


class JobFolder:
    """A job's output folder and the manifest that says which run it belongs to.

    A folder without a manifest is new: every step runs, the inputs' fingerprints are
    observed during the first pass over each input, and the manifest is written once
    they are known; until then nothing in the folder is trusted.  A folder with a
    manifest is resumed only if fingerprints computed now and options match it.
    """

    def __init__(self, spark: SparkSession, folder: str, options: dict, inputs: dict[str, DataFrame]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.options = options
        saved = read_manifest(spark, self.folder)
        self.resumed = saved is not None
        self._observed: dict[str, ObservedFingerprint] = {}
        if self.resumed:
            manifest = dict(options, **{name: fingerprint(df) for name, df in inputs.items()})
            check_manifest(self.folder, saved, manifest)
            self.inputs = dict(inputs)
        else:
            self._observed = {name: ObservedFingerprint(df, name) for name, df in inputs.items()}
            self.inputs = {name: o.df for name, o in self._observed.items()}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def done(self, name: str) -> bool:
        """True when step ``name`` was committed by an earlier run of the same job."""
        return self.resumed and committed(self.spark, self.path(name))

    def seal(self) -> None:
        """Write the manifest once every input has been read once (fresh runs only)."""
        if not self.resumed:
            manifest = dict(self.options, **{name: o.value() for name, o in self._observed.items()})
            write_manifest(self.spark, self.folder, manifest)
            self.resumed = True
