"""Intermediate tables of operators that look corpus-wide counts up for whole groups of documents.

A task packs the documents it reads into groups of bounded size and lists each group's distinct
keys once.  The keys are counted over all groups, and every group gets back the counts of its
own.  So what is exchanged grows with the documents, and no task holds all keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from linkgraph.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back, so that it is made once."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_ids() -> Iterator[int]:
    """Ids for the groups that a task makes; no other task uses them."""
    return count(TaskContext.get().partitionId() << 32)


def pack(numbers: np.ndarray, kind: str = "<i4") -> bytes:
    """Compress whole numbers, 32-bit ones by default, byte by byte of all numbers."""
    import zstandard

    planes = np.ascontiguousarray(numbers.astype(kind).view("u1").reshape(-1, np.dtype(kind).itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: str = "<i4") -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "u1").reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()
