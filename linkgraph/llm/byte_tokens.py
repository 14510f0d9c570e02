"""Encode texts as byte-level token ids, and decode ids to the exact bytes they came from.

The split pattern lets white space only start a match, so a text may be cut before any white
space that follows another character.  Long texts are encoded in such pieces.  A very long run
of white space, on which the pattern's look-ahead would exhaust the stack, is one match but for
its last character if text follows, and is encoded as such.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm import broadcast_object

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 100_000  # characters that one call encodes, or somewhat more
WHITE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_RUN = re.compile(f"{WHITE}{{{PIECE // 2},}}")
BOUNDARY = re.compile(f"(?<!{WHITE}){WHITE}")


class ByteTokens:
    """A byte-level vocabulary: ``ranks`` maps the bytes of each token to its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.by_match = self.as_one = None

    @classmethod
    def from_file(cls, path: str) -> ByteTokens:
        """Read a rank file: on each line a token in base64 and its id."""
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "by_match": None, "as_one": None}

    def _load(self) -> None:
        from tiktoken import Encoding

        self.by_match = Encoding("by-match", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.as_one = Encoding("as-one", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for an empty or missing one."""
        if self.by_match is None:
            self._load()
        if len(text or "") <= PIECE:
            return self.by_match.encode_to_numpy(text or "")
        parts, at = [], 0
        for run in LONG_RUN.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            parts += map(self.by_match.encode_to_numpy, _pieces(text, at, run.start()))
            parts.append(self.as_one.encode_to_numpy(text[run.start() : end]))
            at = end
        parts += map(self.by_match.encode_to_numpy, _pieces(text, at, len(text)))
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a list of ids; they need not be valid UTF-8."""
        if self.by_match is None:
            self._load()
        return self.by_match.decode_bytes(ids.tolist())


def _pieces(text: str, start: int, end: int) -> Iterator[str]:
    """Cut a part of a text where every match of the pattern ends."""
    while start < end:
        cut = BOUNDARY.search(text, start + PIECE, end) if start + PIECE < end else None
        stop = cut.start() if cut else end
        yield text[start:stop]
        start = stop


def token_ids(text: Column | str, tokens: ByteTokens, spark: SparkSession) -> Column:
    """The token ids of every whole text, as an array; empty for null and empty texts."""
    shared = broadcast_object(spark.sparkContext, tokens)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = [shared.value.encode(text.as_py()) for text in texts]
        ends = np.cumsum([0, *map(len, found)], dtype="i4")
        ids = np.concatenate([*found, np.empty(0, "u4")]).astype("i4")
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))

    return encode(text)


def decoded(ids: Column | str, tokens: ByteTokens, spark: SparkSession) -> Column:
    """The bytes that each array of token ids stands for; empty for null and empty arrays."""
    shared = broadcast_object(spark.sparkContext, tokens)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        flat = np.asarray(lists.flatten())
        ends = np.cumsum([0, *np.asarray(lists.value_lengths().fill_null(0))]).tolist()
        return pa.array([shared.value.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())

    return decode(ids)


def document_byte_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents: token count and checksums of the ids and the decoded bytes."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = ByteTokens.from_file(path)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = docs.select("doc_id", token_ids("text", tokens, spark).alias("ids"))
    both = encoded.select("doc_id", "ids", decoded("ids", tokens, spark).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
