"""Keep or reject documents by a learned decision list over text statistics.

Sequential covering learns the list from labelled documents: a rule, a conjunction of
thresholds, is grown on one part of the labels until it covers only rejected documents,
pruned on the other part, and kept while it stays precise there; the documents it covers
are set aside and the next rule is grown.  The list becomes one ordered Spark conditional
expression, so applying it needs no model at hand and a reader can check every rule.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SYMBOLS = "#*$%&|<>"
STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_lines", "n_digits", "n_upper",
)
# Learning reads at most this many labelled documents, the ones of the smallest id hash.
LABELLED_ROWS = 20_000
MIN_WORDS = 50


class Condition(NamedTuple):
    """One threshold: the feature is at most, or at least, the value."""

    feature: str
    at_most: bool
    value: float


def text_statistics(text: str | None) -> tuple[int, ...]:
    """Counts of one whole text, in the order of ``STATISTICS``; a missing text has zeros.

    Words are runs of anything but ASCII white space.  A repeated word lies in a window of
    three words that the text holds at least twice; a repeated line has a word and equals
    an earlier line.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    lines = text.split("\n")
    full = [line for line in lines if line.strip(" \t\v\f\r")]
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        covered = np.zeros(len(words), bool)
        starts = np.array([counts[window] > 1 for window in windows])
        for i in range(3):
            covered[i : i + len(starts)] |= starts
        repeated = int(covered.sum())
    return (
        len(words),
        len(text) - spaces,
        sum(map(text.count, SYMBOLS)),
        len(full) - len(set(full)),
        repeated,
        len(set(words)),
        len(full),
        sum(map(text.count, "0123456789")),
        sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def statistics(texts: pd.Series) -> pd.DataFrame:
    """The statistics of a text column, as a struct."""
    return pd.DataFrame([text_statistics(t) for t in texts], columns=list(STATISTICS), dtype="int64")


# Else a filter on a statistic would have the optimizer count every text twice.
statistics = statistics.asNondeterministic()


def features(stats: Column) -> dict[str, Column]:
    """What rules may test: shares of the text, so that length alone decides little."""
    words = F.greatest(stats["n_words"], F.lit(1))
    chars = F.greatest(stats["word_chars"], F.lit(1))
    return {
        "n_words": stats["n_words"].cast("double"),
        "mean_word_chars": stats["word_chars"] / words,
        "symbol_share": stats["n_symbols"] / chars,
        "dup_line_share": stats["n_dup_lines"] / F.greatest(stats["n_lines"], F.lit(1)),
        "repeat_word_share": stats["n_repeat_words"] / words,
        "distinct_word_share": stats["n_distinct_words"] / words,
        "words_per_line": stats["n_words"] / F.greatest(stats["n_lines"], F.lit(1)),
        "digit_share": stats["n_digits"] / chars,
        "upper_share": stats["n_upper"] / chars,
    }


def base_failure(stats: Column) -> Column:
    """Too short, or mostly repeated windows: rejected whatever the learned rules say."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def _covers(rule: list[Condition], rows: pd.DataFrame) -> np.ndarray:
    hit = np.ones(len(rows), bool)
    for c in rule:
        hit &= (rows[c.feature] <= c.value if c.at_most else rows[c.feature] >= c.value).to_numpy()
    return hit


def _grow(rows: pd.DataFrame, bad: np.ndarray, max_conditions: int) -> list[Condition]:
    """Add the threshold of the largest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    while len(rule) < max_conditions and bad.any() and not bad.all():
        before, best = np.log2(bad.mean()), (0.0, None)
        for name in rows.columns:
            order = np.argsort(rows[name].to_numpy(), kind="stable")
            values, hits = rows[name].to_numpy()[order], np.cumsum(bad[order])
            cuts = np.flatnonzero(np.diff(values))
            middles = (values[cuts] + values[cuts + 1]) / 2
            for at_most, p, n, value in (
                (True, hits[cuts], cuts + 1, middles),
                (False, hits[-1] - hits[cuts], len(values) - cuts - 1, middles),
            ):
                gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - before), 0)
                if len(gain) and gain.max() > best[0]:
                    at = int(gain.argmax())
                    best = (float(gain[at]), Condition(name, at_most, float(value[at])))
        if best[1] is None:
            break
        rule.append(best[1])
        keep = _covers(rule[-1:], rows)
        rows, bad = rows[keep], bad[keep]
    return rule


def learn_decision_list(
    rows: pd.DataFrame,
    bad: np.ndarray,
    min_precision: float = 0.95,
    min_covered: int = 8,
    max_conditions: int = 4,
    max_rules: int = 12,
) -> list[list[Condition]]:
    """Learn rejection rules from features and labels (true: reject).

    Two thirds of the rows grow rules, the rest prune them.  A rule is kept only if the
    pruning rows confirm its precision, so labels without a pattern give an empty list.
    """
    part = np.random.default_rng(7).random(len(rows)) < 2 / 3
    grow, grow_bad, prune, prune_bad = rows[part], bad[part], rows[~part], bad[~part]
    rules: list[list[Condition]] = []
    while len(rules) < max_rules and grow_bad.any():
        rule = _grow(grow, grow_bad, max_conditions)

        def worth(candidate: list[Condition]) -> tuple[float, int]:
            hit = _covers(candidate, prune)
            p, n = int((hit & prune_bad).sum()), int(hit.sum())
            return ((2 * p - n) / max(n, 1), p)

        if not rule:
            break
        rule = max((rule[: k + 1] for k in range(len(rule))), key=worth)
        hit, grown = _covers(rule, prune), _covers(rule, grow)
        covered = int(hit.sum()) + int(grown.sum())
        right = int((hit & prune_bad).sum())
        if covered < min_covered or right < min_precision * max(int(hit.sum()), 1):
            break
        rules.append(rule)
        grow, grow_bad, prune, prune_bad = grow[~grown], grow_bad[~grown], prune[~hit], prune_bad[~hit]
    return rules


def rejected_by(rules: list[list[Condition]], stats: Column) -> Column:
    """The list as an ordered conditional: the number of the first rule that holds, else null."""
    tested, chain = features(stats), None
    for number, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for c in rule:
            column = tested[c.feature]
            holds &= column <= c.value if c.at_most else column >= c.value
        chain = F.when(holds, number) if chain is None else chain.when(holds, number)
    return F.lit(None).cast("int") if chain is None else chain


def learn_from_labels(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_ROWS) -> list[list[Condition]]:
    """Learn the list from documents whose label has ``quality`` 0 (reject) or 1 (keep).

    At most ``limit`` labelled ids are used, those of the smallest hash.  Labels without a
    document, null labels and ids with contradicting labels are ignored.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .filter("quality = other").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = labelled.select("doc_id", "quality", statistics("text").alias("stats"))
    measured = measured.filter(~base_failure(F.col("stats")))
    columns = [c.alias(name) for name, c in features(F.col("stats")).items()]
    rows = measured.select("doc_id", "quality", *columns).limit(2 * limit).toPandas()
    rows = rows.sort_values(list(rows.columns)).reset_index(drop=True)
    return learn_decision_list(rows.drop(columns=["doc_id", "quality"]), (rows["quality"] == 0).to_numpy())


def with_verdicts(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Add struct ``quality``: the statistics, base_failed, rule (the first that rejects) and kept."""
    measured = docs.withColumn("quality", statistics("text"))
    stats = F.col("quality")
    failed, rule = base_failure(stats), rejected_by(rules, stats)
    return measured.withColumn(
        "quality",
        stats.withField("base_failed", failed).withField("rule", rule)
        .withField("kept", ~failed & rule.isNull()),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns unchanged."""
    whole = docs.select(F.struct("*").alias("doc"), "text")
    judged = with_verdicts(whole, learn_from_labels(docs, labels))
    return judged.filter("quality.kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the folder's labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rules = learn_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    judged = with_verdicts(docs, rules)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"]
    return judged.select("doc_id", *[F.col(f"quality.{name}") for name in names])
