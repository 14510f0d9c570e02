"""Count a text's subword tokens without producing their ids.

The counter merges symbols as byte-pair encoding does: the characters of a word form a
linked list, a heap holds every adjacent pair that is a vocabulary piece, and the pair of
the best rank is merged until none is left.  The token count is the number of initial
symbols minus the merges.  A character outside the vocabulary counts as its UTF-8 bytes.

No piece of the vocabulary continues past the start of a new word, so words are counted
one by one and each worker remembers the counts of words it has met.
"""

from __future__ import annotations

import heapq
import os
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm import broadcast_object

SPACE = "▁"  # how the vocabulary writes a space
REMEMBERED_WORDS = 1_000_000
REMEMBERED_LENGTH = 80
TOKEN_LIMIT = 4096


class PieceCounter:
    """Token counts under one vocabulary: ``ranks`` maps a piece to its merge rank, low first.

    ``vocabulary`` holds the single characters that are tokens by themselves.
    """

    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=0)
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in ranks)
        self.by_line = self.by_word and not any("\n" in piece for piece in ranks)
        self.after_space: dict[str, int] = {}
        self.at_line_start: dict[str, int] = {}

    @classmethod
    def from_model(cls, path: str) -> PieceCounter:
        """Read a sentencepiece BPE model with byte fallback and no text normalisation."""
        from sentencepiece import sentencepiece_model_pb2 as schema

        model = schema.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        trained, normal = model.trainer_spec, model.normalizer_spec
        if trained.model_type != trained.BPE or not trained.byte_fallback:
            raise ValueError(f"{path} is not a byte-pair model with byte fallback")
        if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
            raise ValueError(f"{path} changes texts before splitting them, which is not supported")
        kinds = model.SentencePiece
        if any(p.type == kinds.USER_DEFINED for p in model.pieces):
            raise ValueError(f"{path} has user-defined pieces, which are not supported")
        return cls({p.piece: -p.score for p in model.pieces if p.type == kinds.NORMAL})

    def merged(self, symbols: str) -> int:
        """Tokens of one run of symbols: initial symbols minus merges."""
        ranks = self.ranks
        n = len(symbols)
        count = sum(1 if c in ranks else len(c.encode("utf-8", "surrogatepass")) for c in symbols)
        if n < 2:
            return count
        heap = [
            (ranks[pair], i, i + 2) for i in range(n - 1) if (pair := symbols[i : i + 2]) in ranks
        ]
        heapq.heapify(heap)
        # The linked list: where the symbol that starts at i ends, and where the one that
        # ends at i starts.  A merged pair is live while both its borders still fit.
        end = list(range(1, n + 1))
        start = list(range(-1, n))
        while heap:
            _, i, j = heapq.heappop(heap)
            middle = end[i]
            if middle <= i or middle >= j or end[middle] != j:
                continue
            count -= 1
            end[i], end[middle], start[j] = j, 0, i
            if i and (rank := ranks.get(symbols[start[i] : j])) is not None:
                heapq.heappush(heap, (rank, start[i], j))
            if j < n and (rank := ranks.get(symbols[i : end[j]])) is not None:
                heapq.heappush(heap, (rank, i, end[j]))
        return count

    def _known(self, memory: dict[str, int], words: list[str], before: str) -> int:
        total = 0
        for word in words:
            count = memory.get(word)
            if count is None:
                count = self.merged(before + word)
                if len(word) <= REMEMBERED_LENGTH:
                    if len(memory) >= REMEMBERED_WORDS:
                        memory.clear()
                    memory[word] = count
            total += count
        return total

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; an empty or missing text has none."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if not self.by_word:
            return self.merged(SPACE + text.replace(" ", SPACE))
        if not self.by_line:
            return self._line(" " + text)
        lines = text.split("\n")
        total = len(lines) - 1 + self._line(" " + lines[0])  # a line end is one byte token
        for line in lines[1:]:
            total += self._line(line)
        return total

    def _line(self, line: str) -> int:
        if "  " in line:  # a run of spaces belongs to the word after it
            line = line.replace(" ", SPACE)
            return sum(map(self.merged, re.findall(f"^[^{SPACE}]+|{SPACE}+[^{SPACE}]*", line)))
        first, *words = line.split(" ")
        total = self._known(self.after_space, words, SPACE)
        return total + self._known(self.at_line_start, [first], "") if first else total


def with_token_counts(
    docs: DataFrame, counter: PieceCounter, text: str = "text", name: str = "n_tokens"
) -> DataFrame:
    """Add column ``name`` with the token count of every whole text.

    Null and empty texts count 0.  All other columns stay; a column already called
    ``name`` is replaced.  The counter is broadcast (its size is the vocabulary's), and a
    worker keeps its remembered words from task to task.
    """
    shared = broadcast_object(docs.sparkSession.sparkContext, counter)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.count).astype("int64")

    return docs.withColumn(name, tokens(F.coalesce(F.col(text), F.lit(""))))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a 4,096-token context."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(docs, PieceCounter.from_model(model))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
