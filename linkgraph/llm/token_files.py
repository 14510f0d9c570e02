"""Store token ids as byte planes: a compact format for training corpora.

Documents are encoded in ascending id order and their token ids laid end to end in shards.
A shard is cut into blocks of a fixed number of ids.  Each block is transposed into four
planes, one for each byte of a 32-bit id, and every plane is compressed with zstandard:
the high planes are nearly constant and shrink to a few bytes.

A token folder holds two Parquet tables:

``blocks``  shard, block, first (position of the block's first id in its shard), n_ids,
            planes (the four compressed planes, low byte first) and docs, the chunk index:
            doc_id, start (position in the shard) and n_tokens of each document with ids
            in the block.
``shards``  shard, start (ids in all shards before it) and n_ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.llm import broadcast_object
from linkgraph.session import scratch_path

BLOCK_IDS = 65_536
REMEMBERED_WORDS = 300_000  # of about 200 bytes each, with their ids
REMEMBERED_LENGTH = 80
END_ID = 1
BLOCKS_SCHEMA = (
    "shard int, block int, first long, n_ids int, planes array<binary>, "
    "docs array<struct<doc_id: long, start: long, n_tokens: long>>"
)


class WordEncoder:
    """Encode texts with a lower-casing tokenizer whose words never reach across white space.

    Known words are looked up; the tokenizer encodes the others, many at a time.  Ids come
    as little-endian 32-bit integers.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json
        self.known: dict[bytes, bytes] = {}
        self.tokenizer = None

    def __getstate__(self) -> dict:
        return {"tokenizer_json": self.tokenizer_json, "known": {}, "tokenizer": None}

    def _load(self) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(self.tokenizer_json)
        pieces = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(pieces.values()) + 1, bool)
        self.ends_word[[i for piece, i in pieces.items() if piece.endswith("</w>")]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in found]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words: plain ones joined into lines, which is cheaper than one by one."""
        known, texts = self.known, [w.decode("utf-8", "replace") for w in words]
        plain = [(w, t) for w, t in zip(words, texts) if t.isalpha()]
        other = [(w, t) for w, t in zip(words, texts) if not t.isalpha()]
        for at in range(0, len(plain), 200):
            part = plain[at : at + 200]
            (ids,) = self._ids([" ".join(t for _, t in part)])
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            if len(ends) != len(part):  # a letter that the tokenizer splits from its mark
                other += part
                continue
            data, start = ids.tobytes(), 0
            for (word, _), end in zip(part, ends.tolist()):
                known[word] = data[start:end]
                start = end
        known.update((w, ids.tobytes()) for (w, _), ids in zip(other, self._ids([t for _, t in other])))

    def encode(self, text: str | None) -> bytes:
        if self.tokenizer is None:
            self._load()
        data = (text or "").encode("utf-8", "replace").replace(b"\n", b" ")
        if b"<|" not in data:  # special strings count only as written
            data = data.lower()
        words, known = data.split(b" "), self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = {word for word in words if word not in known}
        if new:
            # A comma or full stop after a letter is always a token of its own.
            ended = {w for w in new if w[-1:] in (b",", b".") and w[-2:-1].isalpha()}
            parts = {w[:-1] for w in ended} | {w[-1:] for w in ended} | (new - ended)
            self._learn([w for w in parts if w not in known])
            known.update((w, known[w[:-1]] + known[w[-1:]]) for w in ended)
        ids = b"".join([known[word] for word in words])
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del known[word]
        return ids


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Transpose 32-bit ids into four byte planes, each compressed."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(plane.tobytes()) for plane in ids.astype("<u4").view("u1").reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of a block, from its compressed planes."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(unpack(p), "u1") for p in planes], axis=1).reshape(-1).view("<u4")


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    doc_id: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Encode every text, end each document with ``end_id``, and write a token folder.

    Documents are laid out by ascending id, null ids first; documents that share an id
    follow each other in the order of their texts.  Null and empty texts hold only the end
    id.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = broadcast_object(spark.sparkContext, WordEncoder(file.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        pending, index, first, block = b"", [], 0, 0

        def cut(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal pending, index, first, block
            at, size = 0, 4 * block_ids
            while len(pending) - at >= size or (last and at < len(pending)):
                ids = np.frombuffer(pending[at : at + size], "<u4")
                till = first + len(ids)
                row = {
                    "shard": shard, "block": block, "first": first, "n_ids": len(ids),
                    "planes": to_planes(ids), "docs": [d for d in index if d["start"] < till],
                }
                yield pa.RecordBatch.from_pylist([row], schema=blocks_schema)
                index = [d for d in index if d["start"] + d["n_tokens"] > till]
                first, block, at = till, block + 1, at + size
            pending = pending[at:]

        written = 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            parts, held = [pending], len(pending)
            for key, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.value.encode(content.as_py()) + end
                index.append({"doc_id": key, "start": written, "n_tokens": len(ids) // 4})
                written += len(ids) // 4
                parts.append(ids)
                held += len(ids)
                if held >= 4 * block_ids:
                    pending = b"".join(parts)
                    yield from cut(last=False)
                    parts, held = [pending], len(pending)
            pending = b"".join(parts)
        yield from cut(last=True)

    entry = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
    blocks_schema = pa.schema(
        [
            ("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()),
            ("planes", pa.list_(pa.binary())), ("docs", pa.list_(entry)),
        ]
    )
    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCKS_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")
    sizes = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks").groupBy("shard")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.agg(F.sum("n_ids").alias("n_ids"))
    shards = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids")
    shards.write.parquet(f"{path}/shards")


def read_token_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read a token folder: the ids of each document, in one row for each block they lie in.

    Columns: doc_id, start (ids of all documents before it), n_tokens, at (offset of the
    piece in its document) and ids, little-endian 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, first, docs = from_planes(row["planes"]).tobytes(), row["first"], row["docs"]
                starts = [d["start"] for d in docs]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([d["doc_id"] for d in docs], pa.int64()),
                        pa.array([row["base"] + s for s in starts], pa.int64()),
                        pa.array([d["n_tokens"] for d in docs], pa.int64()),
                        pa.array([max(first - s, 0) for s in starts], pa.int64()),
                        pa.array(
                            [
                                data[4 * max(s - first, 0) : 4 * (s + d["n_tokens"] - first)]
                                for s, d in zip(starts, docs)
                            ],
                            pa.binary(),
                        ),
                    ],
                    ["doc_id", "start", "n_tokens", "at", "ids"],
                )

    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    shards = spark.read.parquet(f"{path}/shards").select("shard", F.col("start").alias("base"))
    return blocks.join(shards, "shard").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, at long, ids binary"
    )


def token_checksums(pieces: DataFrame) -> DataFrame:
    """CRC-32 of every document's ids, from its pieces: doc_id, start, n_tokens, ids_crc32.

    Each piece is summed where it is read; only the sums are shuffled and then combined.
    """

    @F.pandas_udf("long")
    def combine(rows: pd.Series) -> pd.Series:
        def one(parts) -> int:
            total = 0
            for part in sorted(parts, key=lambda p: p["at"]):
                zeros = bytes(part["length"])
                total = zlib.crc32(zeros, total) ^ zlib.crc32(zeros) ^ part["crc"]
            return total

        return rows.map(one).astype("int64")

    part = F.struct("at", F.octet_length("ids").alias("length"), F.crc32("ids").alias("crc"))
    summed = pieces.select("doc_id", "start", "n_tokens", part.alias("part"))
    whole = summed.groupBy("start", "doc_id", "n_tokens").agg(F.collect_list("part").alias("parts"))
    crc = F.when(F.size("parts") == 1, F.col("parts")[0]["crc"]).otherwise(combine("parts"))
    return whole.select("doc_id", "start", "n_tokens", crc.alias("ids_crc32"))


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as a token folder in the session's shared folder and verify it.

    Returns each document's place in the corpus, token count and checksum as read back.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, path)
    return token_checksums(read_token_pieces(spark, path))
