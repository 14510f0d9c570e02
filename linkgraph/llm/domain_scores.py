"""Score documents by how much more they resemble a target domain than the whole corpus.

Two bigram models, of the target documents and of all documents, share one vocabulary and
one smoothing.  A document's score is the mean over its words of the target model's loss
minus the background model's: the lower, the closer to the target.

The models hold every word and every bigram of the corpus, so they are never in one place.
Documents are dealt into groups.  Each group sends its distinct words and bigrams, with
their counts, to the buckets that total them, and gets the totals back.  However frequent a
word or bigram is, a group sends it once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.session import BROADCAST_LIMIT_BYTES, shuffle_partitions

BACK_OFF = 8.0  # how many observations the unigram estimate weighs after each word
GROUP_BYTES = 8 * 1024 * 1024  # text that one task holds at a time
COUNTS = "bucket int, home int, keys binary, background binary, target binary"
TOTALS = "home int, bucket int, background binary, target binary, sizes binary"
SCORES = "doc_id long, n_words long, target_loss double, background_loss double, score double"


def _hashes(text: bytes | None) -> np.ndarray:
    words = (text or b"").split()
    return pd.util.hash_array(np.array(words, object), categorize=False) if words else np.empty(0, "u8")


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on: sorted or small numbers compress well so."""
    return values.view("u1").reshape(len(values), values.itemsize).T.tobytes()


class Terms:
    """Words and bigrams of a group of texts, as sorted distinct 64-bit keys.

    Keys of words are even and those of bigrams odd.  ``words`` and ``pairs`` say for every
    running word where its own key stands, and that of the bigram which it ends; the first
    word of a text ends none.
    """

    def __init__(self, texts: pa.ChunkedArray):
        hashed = [_hashes(text.as_py()) for text in texts.cast(pa.large_binary())]
        self.sizes = np.array([len(words) for words in hashed], "i8")
        words = np.concatenate([*hashed, np.empty(0, "u8")])
        self.owner = np.repeat(np.arange(len(hashed)), self.sizes)
        self.follows = np.zeros(len(words), bool)
        self.follows[1:] = self.owner[1:] == self.owner[:-1]
        pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
        pairs = (pairs ^ (pairs >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        self.words, distinct_words = pd.factorize(words & ~np.uint64(1))
        self.pairs, distinct_pairs = pd.factorize(pairs[self.follows[1:]] | np.uint64(1))
        distinct = np.concatenate([distinct_words, distinct_pairs])
        order = np.argsort(distinct)
        places = np.empty(len(order), "i8")
        places[order] = np.arange(len(order))
        self.keys = distinct[order]
        self.words, self.pairs = places[self.words], places[self.pairs + len(distinct_words)]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each key occurs in the chosen texts."""
        running = chosen[self.owner]
        places = np.concatenate([self.words[running], self.pairs[running[self.follows]]])
        return np.bincount(places, minlength=len(self.keys))


def _array(table: pa.Table, name: str, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    parts = [np.frombuffer(data, "u1").reshape(size, -1).T for data in table.column(name).to_pylist()]
    return np.ascontiguousarray(np.concatenate([*parts, np.empty((0, size), "u1")])).view(dtype).ravel()


def _total(table: pa.Table) -> pa.Table:
    """Answer every group's keys of one bucket with their totals, in the order they came.

    ``sizes`` holds the bucket's running words of both models and its distinct words.
    """
    keys, at = np.unique(_array(table, "keys", "u8"), return_inverse=True)
    totals = [np.bincount(at, _array(table, side, "u4"), len(keys)).astype("i8") for side in ("background", "target")]
    words = keys & np.uint64(1) == 0
    sizes = np.array([*[total[words].sum() for total in totals], (totals[0][words] > 0).sum()], "i8")
    cuts = np.cumsum([len(data) // 8 for data in table.column("keys").to_pylist()])[:-1]
    answers = [[_packed(part) for part in np.split(total[at], cuts)] for total in totals]
    columns = [table.column("home"), table.column("bucket"), *answers, [_packed(sizes)] * table.num_rows]
    return pa.table(columns, ["home", "bucket", "background", "target", "sizes"])


def _scores(rows: DataFrame) -> DataFrame:
    """Score the rows marked ``scored`` by models of those marked ``counted``."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(shuffle_partitions(rows.sparkSession), size // GROUP_BYTES) + 1
    buckets = groups

    def count(table: pa.Table) -> pa.Table:
        terms = Terms(table.column("text"))
        counted, target = (table.column(c).to_numpy() for c in ("counted", "is_target"))
        counts = [terms.counts(chosen).astype("u4") for chosen in (counted, counted & target)]
        # Buckets are ranges of keys.  Each gets a row, as its answer has sizes that all need.
        bucket = ((terms.keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        cuts = np.searchsorted(bucket, np.arange(1, buckets, dtype="u8"))
        packed = [[_packed(part) for part in np.split(a, cuts)] for a in (terms.keys, *counts)]
        home = pa.array([table.column("home")[0].as_py()] * buckets, pa.int32())
        columns = [pa.array(range(buckets), pa.int32()), home, *packed]
        return pa.table(columns, ["bucket", "home", "keys", "background", "target"])

    def score(table: pa.Table, totals: pa.Table) -> pa.Table:
        terms, totals = Terms(table.column("text")), totals.sort_by("bucket")
        *running, distinct = _array(totals, "sizes", "i8").reshape(-1, 3).sum(axis=0).tolist()
        losses = []
        for side, n in zip(("background", "target"), running):
            known = _array(totals, side, "i8")
            words, pairs, before = known[terms.words], np.zeros(len(terms.words)), np.zeros(len(terms.words))
            pairs[terms.follows] = known[terms.pairs]
            before[1:] = np.where(terms.follows[1:], words[:-1], 0)
            # One more word stands for all that the corpus lacks.
            unigrams = (words + 1) / (n + distinct + 1)
            loss = -np.log((pairs + BACK_OFF * unigrams) / (before + BACK_OFF))
            total = np.bincount(terms.owner, loss, len(terms.sizes))
            losses.append(np.divide(total, terms.sizes, out=np.full(len(total), np.nan), where=terms.sizes > 0))
        background, target = losses
        numbers = [pa.array(values, pa.float64(), from_pandas=True) for values in (target, background, target - background)]
        columns = [table.column("doc_id"), pa.array(terms.sizes), *numbers]
        found = pa.table(columns, ["doc_id", "n_words", "target_loss", "background_loss", "score"])
        return found.filter(table.column("scored"))

    home = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int")
    homed = rows.withColumn("home", home).groupBy("home")
    totals = homed.applyInArrow(count, COUNTS).groupBy("bucket").applyInArrow(_total, TOTALS)
    return homed.cogroup(totals.groupBy("home")).applyInArrow(score, SCORES)


def _rows(docs: DataFrame, doc_id: str, is_target: str, counted: bool, scored: bool) -> DataFrame:
    return docs.select(
        F.expr(doc_id).cast("long").alias("doc_id"), "text", F.coalesce(F.expr(is_target), F.lit(False)).alias("is_target"),
        F.lit(counted).alias("counted"), F.lit(scored).alias("scored"),
    )


def train(docs: DataFrame) -> DataFrame:
    """What both models are counted from: rows (text, is_target); the background is all rows.

    The counts are as large as the corpus has distinct bigrams.  They are made where
    documents are scored, and only there.
    """
    return _rows(docs, "NULL", "is_target", counted=True, scored=False)


def domain_scores(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Score rows (doc_id, text): n_words, target_loss, background_loss and score per word.

    The first word is scored as if it followed an unknown one.  Documents without words have
    null losses and a null score.
    """
    return _scores(model.union(_rows(docs, "doc_id", "false", counted=False, scored=True)))


def corpus_domain_scores(docs: DataFrame) -> DataFrame:
    """Score rows (doc_id, text, is_target) by models of the same rows, reading them once."""
    return _scores(_rows(docs, "doc_id", "is_target", counted=True, scored=True))


def document_domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents against all those labelled as good, to rank a corpus by quality."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1").select("doc_id").distinct()
    good = good.withColumn("is_target", F.lit(True))
    small = 64 * good.count() < BROADCAST_LIMIT_BYTES
    return corpus_domain_scores(docs.join(F.broadcast(good) if small else good, "doc_id", "left"))
