"""Small-memory estimates over the bag of links.

* Heavy hitters: each task folds its targets into a Misra-Gries summary of ``k`` counters
  (Arrow batches, counted with numpy), and the summaries are summed with one small
  aggregation.  Every estimate is at most the true count and at most ``L / (k + 1)``
  below it, where L is the number of links, so the error bound holds however skewed the
  targets are and whatever the partitioning.
* Distinct counts: HyperLogLog sketches (``hll_sketch_agg``), one compact sketch per task
  merged by partial aggregation.
* Quantiles: ``percentile_approx`` (Greenwald-Khanna summaries merged the same way).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def misra_gries_summaries(values: DataFrame, column: str, k: int) -> DataFrame:
    """One Misra-Gries summary (``id``, ``count``) of at most k rows per partition.

    The task function is self-contained (its helper is nested, not imported), so it
    ships to Python workers by value and needs no installed copy of this package there.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def fold(keys, counts, new_keys, new_counts):
            # Merge two summaries: lower the k largest counters by the next one.  Those that
            # fall to zero stay, so that a flat distribution still names k values.
            all_keys = np.concatenate([keys, new_keys])
            all_counts = np.concatenate([counts, new_counts])
            uniq, inverse = np.unique(all_keys, return_inverse=True)
            summed = np.bincount(inverse, weights=all_counts, minlength=len(uniq)).astype(np.int64)
            if len(uniq) > k:
                order = np.lexsort((uniq, -summed))
                kept = np.sort(order[:k])
                uniq, summed = uniq[kept], summed[kept] - summed[order[k]]
            return uniq, summed

        keys = np.empty(0, dtype=np.int64)
        counts = np.empty(0, dtype=np.int64)
        for pdf in batches:
            batch_keys, batch_counts = np.unique(pdf[column].to_numpy(dtype=np.int64), return_counts=True)
            keys, counts = fold(keys, counts, batch_keys, batch_counts.astype(np.int64))
        yield pd.DataFrame({"id": keys, "count": counts})

    return values.select(F.col(column).cast("bigint").alias(column)).mapInPandas(
        summarize, "id bigint, count bigint"
    )


def heavy_hitters(values: DataFrame, column: str, k: int = 2000) -> DataFrame:
    """(id, estimate) for up to k*partitions candidate values.

    ``estimate`` is a lower bound of the true count within ``total / (k + 1)``.
    """
    return (
        misra_gries_summaries(values, column, k)
        .groupBy("id")
        .agg(F.sum("count").cast("bigint").alias("estimate"))
    )


def approx_distinct(df: DataFrame, columns: dict[str, F.Column], lg_config_k: int = 16) -> DataFrame:
    """One row of HyperLogLog estimates, one per named column expression.

    Each task builds a compact HLL sketch of 2^lg_config_k registers and partial
    aggregation merges them; the relative standard error is about 1.04 / 2^(lg_config_k/2)
    (0.4% at the default).
    """
    return df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).alias(name) for name, c in columns.items()]
    )


def approx_quantiles(df: DataFrame, column: str, quantiles: list[float], accuracy: int = 10_000) -> DataFrame:
    """(quantile, value) rows from one ``percentile_approx`` pass.

    The rank error is at most 1/accuracy of the row count.
    """
    values = df.agg(F.percentile_approx(column, quantiles, accuracy).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("quantile"),
        F.col("value"),
    )
