"""Align the tokens that two tokenizers make of the same text, and count which ids meet.

Both tokenizers cut the same bytes.  Wherever tokens of both end at the same byte, the text is
cut into a group: the tokens of the one and of the other between two cuts spell the same bytes.
Ends are found by intersecting the keys of two dictionaries, from end to position.

Every pair of tokens in a group is a link.  A pair of ids is worth as much as the number of
documents in which it is linked, which tells true counterparts from chance meetings.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm import broadcast_object
from linkgraph.llm.byte_tokens import ByteTokens
from linkgraph.llm.groups import group_ids, pack, saved, unpack

SPACE = "▁"  # how the second vocabulary writes a space
OTHER_WHITE = re.compile(r"[\t\v-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
WORD = re.compile(r"[ \n]+[^ \n]*")
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 60
RANGE_BYTES = 1 << 20  # part of a text whose ends are matched at once
WIDE = 4096  # links of a group beyond which its equal ids are linked together
GROUP_TOKENS = 6_000_000
SLICES = "struct<a_ids: array<int>, b_ids: array<int>, a_ends: array<int>, b_ends: array<int>>"
SCORES = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


class Alignment(NamedTuple):
    """Ids of both tokenizers, and how many ids of each lie before the end of every group."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray


NOTHING = Alignment(*[np.empty(0, "i4")] * 4)


def byte_alphabet() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_tokens_of(tokenizer_json: str) -> ByteTokens:
    """The ranks of a byte-level tokenizer file whose merges stand in the order of their ids."""
    model, letters = json.loads(tokenizer_json)["model"], byte_alphabet()
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [model["vocab"][piece] for piece in merged]
    if ids != sorted(set(ids)):
        raise ValueError("the merges of this tokenizer are not in the order of their ids")
    single = [letter for letter in letters if letter in model["vocab"]]
    return ByteTokens({bytes(letters[c] for c in piece): model["vocab"][piece] for piece in [*single, *merged]})


class Aligner:
    """Two tokenizers: byte-level tokens of a space and the text, and pieces of the text."""

    def __init__(self, first: ByteTokens, second_model: bytes):
        self.first, self.second_model = first, second_model
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})

    def __getstate__(self) -> dict:
        return {"first": self.first, "second_model": self.second_model, "known": ({}, {})}

    @classmethod
    def from_files(cls, first_json: str, second_model: str) -> Aligner:
        with open(first_json, encoding="utf-8") as first, open(second_model, "rb") as second:
            return cls(byte_tokens_of(first.read()), second.read())

    @cached_property
    def second(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.second_model)

    @cached_property
    def second_bytes(self) -> list[bytes]:
        model, pieces = self.second, range(self.second.get_piece_size())
        return [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace(SPACE, " ").encode()
            for i in pieces
        ]

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        first = np.zeros(max(self.first.ranks.values()) + 1, "i8")
        first[list(self.first.ranks.values())] = [len(token) for token in self.first.ranks]
        return first, np.array([len(token) for token in self.second_bytes], "i8")

    @cached_property
    def names(self) -> np.ndarray:
        """Texts of all ids in the order a, last a of a group, b, last b of a group."""
        sizes = [len(lengths) for lengths in self.lengths]
        written = [f"{i}{sign}" for n, signs in zip(sizes, (",|", ",;")) for sign in signs for i in range(n)]
        return np.array(written, object)

    @cached_property
    def by_word(self) -> bool:
        """Whether no piece of the second vocabulary reaches over a line end or into a new word."""
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        return not any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece in pieces)

    def _learn(self, words: list[str]) -> None:
        """Encode white space and the word after it, as both tokenizers do anywhere in a text.

        The words are encoded as one text, and its ids cut where words end.  Of white space
        without a word there is one at most, the last.
        """
        text = "".join(words)
        b_ids = self.second.encode("\n" + text)[2:]  # without the line end and the space put before it
        if b"".join(map(self.second_bytes.__getitem__, b_ids)) != text.encode():
            if len(words) > 1:
                for word in words:
                    self._learn([word])
                return
            b_ids = [-1]
        ends = np.cumsum([len(word.encode()) for word in words])
        for known, lengths, ids in zip(self.known, self.lengths, (self.first.encode(text), b_ids)):
            ids = np.array(ids, "<i4")
            cuts = 4 * np.searchsorted(np.cumsum(lengths[ids]), ends, "right")
            cuts[-1] = 4 * len(ids)
            data, cuts = ids.tobytes(), cuts.tolist()
            known.update(zip(words, [data[i:j] for i, j in zip([0, *cuts], cuts)]))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; -1 stands among the second ones if they spell another text."""
        if not self.by_word or OTHER_WHITE.search(text):
            b_ids = self.second.encode(text)
            same = b"".join(map(self.second_bytes.__getitem__, b_ids)) == b" " + text.encode()
            return self.first.encode(" " + text).astype("i4"), np.array(b_ids if same else [-1], "i4")
        words = WORD.findall(" " + text)
        if len(self.known[0]) > REMEMBERED_WORDS:
            self.known = ({}, {})
        new = {word for word in words if word not in self.known[0]}
        if new:
            self._learn(sorted(new, key=str.isspace))
        a_ids, b_ids = (np.frombuffer(b"".join(map(side.__getitem__, words)), "<i4") for side in self.known)
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.known[0][word], self.known[1][word]
        return a_ids, b_ids

    def align(self, text: str | None) -> Alignment:
        """Cut a text into groups; no tokens if it is empty or the second tokenizer alters it."""
        a_ids, b_ids = self.encode(text) if text else (NOTHING.a_ids, NOTHING.b_ids)
        if not text or (b_ids < 0).any():
            return NOTHING
        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a_ids, b_ids))]
        found: tuple[list[int], list[int]] = ([], [])
        for low in range(0, int(ends[0][-1]), RANGE_BYTES):
            places = []
            for side in ends:
                start, stop = np.searchsorted(side, [low, low + RANGE_BYTES], "right").tolist()
                places.append(dict(zip(side[start:stop].tolist(), range(start + 1, stop + 1))))
            shared = list(filter(places[1].__contains__, places[0]))  # in ascending order, as they were put in
            for cuts, place in zip(found, places):
                cuts += map(place.__getitem__, shared)
        return Alignment(a_ids, b_ids, np.array(found[0], "i4"), np.array(found[1], "i4"))

    def written(self, found: Alignment) -> str:
        """The groups as text: the ids of both sides in ``a1,a2|b1;a3|b2,b3``."""
        if not len(found.a_ends):
            return ""
        sizes, codes = [len(lengths) for lengths in self.lengths], np.empty(len(found.a_ids) + len(found.b_ids), "i8")
        a_counts, b_counts = (np.diff(ends, prepend=0) for ends in (found.a_ends, found.b_ends))
        # Each id goes behind all ids of its own side and of the other side's earlier groups.
        a_places = np.arange(len(found.a_ids)) + np.repeat(found.b_ends - b_counts, a_counts)
        b_places = np.arange(len(found.b_ids)) + np.repeat(found.a_ends, b_counts)
        a_codes, b_codes = found.a_ids.astype("i8"), found.b_ids + 2 * sizes[0]
        a_codes[found.a_ends - 1] += sizes[0]
        b_codes[found.b_ends - 1] += sizes[1]
        codes[a_places], codes[b_places] = a_codes, b_codes
        return "".join(self.names[codes].tolist())[:-1]

    def links(self, found: Alignment) -> tuple[np.ndarray, np.ndarray]:
        """The distinct linked pairs, as a * size of the second vocabulary + b, and their links."""
        width = len(self.second_bytes)
        a_counts, b_counts = (np.diff(ends, prepend=0).astype("i8") for ends in (found.a_ends, found.b_ends))
        wide = a_counts * b_counts > WIDE
        # Every a id meets all b ids of its group, which start at b_starts.
        partners = np.repeat(np.where(wide, 0, b_counts), a_counts)
        b_starts = np.repeat(found.b_ends - b_counts, a_counts)
        within = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        b_places = np.repeat(b_starts, partners) + within
        codes = np.repeat(found.a_ids.astype("i8") * width, partners) + found.b_ids[b_places]
        pairs, links = np.unique(codes, return_counts=True)
        if not wide.any():
            return pairs, links
        pairs, links = [pairs], [links]
        for group in np.flatnonzero(wide).tolist():
            a_end, b_end = found.a_ends[group], found.b_ends[group]
            a, a_links = np.unique(found.a_ids[a_end - a_counts[group] : a_end], return_counts=True)
            b, b_links = np.unique(found.b_ids[b_end - b_counts[group] : b_end], return_counts=True)
            pairs.append((a.astype("i8")[:, None] * width + b).ravel())
            links.append(np.outer(a_links, b_links).ravel())
        pairs, place = np.unique(np.concatenate(pairs), return_inverse=True)
        total = np.zeros(len(pairs), "i8")
        np.add.at(total, place, np.concatenate(links))
        return pairs, total


def aligned_tokens(text: Column | str, aligner: Aligner, spark: SparkSession) -> Column:
    """A column that aligns every whole text: a struct of the fields of ``Alignment``."""
    shared = broadcast_object(spark.sparkContext, aligner)

    @F.arrow_udf(SLICES)
    def align(texts: pa.Array) -> pa.Array:
        found = [shared.value.align(text.as_py()) for text in texts]
        fields = []
        for side in zip(*found):
            ends = np.cumsum([0, *map(len, side)], dtype="i4")
            fields.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(side))))
        return pa.StructArray.from_arrays(fields, list(Alignment._fields))

    return align(text)


PARTS = (
    "group long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, places binary, links binary, "
    "place int, a int, b int, n int"
)


def _parts(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Align all texts: a row for each document, and one for each pair of ids in a group of them.

    A document's row holds its pairs as places in the list of its group, and their links.
    """
    shared = broadcast_object(docs.sparkSession.sparkContext, aligner)
    names = [part.split()[0] for part in PARTS.split(", ")]

    def table(size: int, /, **columns: object) -> pa.RecordBatch:
        kinds = dict(zip(names, (pa.int64(),) * 5 + (pa.string(), pa.binary(), pa.binary()) + (pa.int32(),) * 4))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[c], kinds[c]) if c in columns else pa.nulls(size, kinds[c]) for c in names], names
        )

    def flush(group: int, held: list[tuple], found: list[tuple]) -> Iterator[pa.RecordBatch]:
        pairs, place = np.unique(np.concatenate([codes for codes, _ in found]), return_inverse=True)
        cuts = np.cumsum([len(codes) for codes, _ in found])[:-1]
        places = [pack(np.diff(part, prepend=0)) for part in np.split(place, cuts)]
        scalars = dict(zip(names[1:6], zip(*held)))
        wide = any((links > np.iinfo("i4").max).any() for _, links in found)
        if wide:
            raise OverflowError("a document links one pair of ids more than 2,147,483,647 times")
        yield table(
            len(held), group=[group] * len(held), places=places, links=[pack(links) for _, links in found], **scalars
        )
        a, b = np.divmod(pairs, len(shared.value.second_bytes))
        counted = np.bincount(place, minlength=len(pairs))
        columns = {"place": np.arange(len(pairs)), "a": a, "b": b, "n": counted}
        yield table(len(pairs), group=np.full(len(pairs), group), **{c: v.astype("i4") for c, v in columns.items()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, groups = shared.value, group_ids()
        held, found, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                one = aligner.align(text.as_py())
                written = aligner.written(one)
                digest = hashlib.sha256(written.encode()).hexdigest() if written else ""
                held.append((doc_id, len(one.a_ids), len(one.b_ids), len(one.a_ends), digest))
                found.append(aligner.links(one))
                size += len(one.a_ids)
                if size > GROUP_TOKENS:
                    yield from flush(next(groups), held, found)
                    held, found, size = [], [], 0
        if held:
            yield from flush(next(groups), held, found)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, PARTS)


def link_scores(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Align rows (doc_id, text) and rate every document's links by all documents' links.

    n_a, n_b and n_groups count tokens and groups; n_links the links; n_best those whose pair is
    linked in as many documents as any pair of the same a id; count_sum adds up these numbers of
    documents over all links.  groups_sha256 is the checksum of the groups as text.  Null and
    empty texts, and texts that the second tokenizer alters, have no tokens: zeros and an empty
    checksum.  Rows that repeat count as documents of their own; other columns are ignored.
    """
    parts = saved(_parts(docs, aligner), "token-alignment")
    pairs = parts.filter("place IS NOT NULL").select("group", "place", "a", "b", "n")
    totals = saved(pairs.groupBy("a", "b").agg(F.sum("n").alias("total")), "token-links")
    best = totals.groupBy("a").agg(F.max("total").alias("best"))
    totals = totals.join(best, "a").select("a", "b", "total", (F.col("total") == F.col("best")).alias("is_best"))
    answers = pairs.join(totals, ["a", "b"]).select(F.col("group").alias("home"), "place", "total", "is_best")

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        total, is_best = np.zeros(answers.num_rows, "i8"), np.zeros(answers.num_rows, bool)
        place = answers.column("place").to_numpy()
        total[place], is_best[place] = answers.column("total").to_numpy(), answers.column("is_best").to_numpy()
        sums = []
        for places, links in zip(docs.column("places"), docs.column("links")):
            places, links = np.cumsum(unpack(places.as_py())), unpack(links.as_py()).astype("i8")
            sums.append((links.sum(), links[is_best[places]].sum(), (links * total[places]).sum()))
        n_links, n_best, count_sum = np.array(sums, "i8").reshape(-1, 3).T
        counts = [docs.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")]
        numbers = [pa.array(np.ascontiguousarray(column)) for column in (n_links, n_best, count_sum)]
        names = [part.split()[0] for part in SCORES.split(", ")]
        return pa.table([*counts, *numbers, docs.column("groups_sha256")], names)

    whole = parts.filter("place IS NULL").drop("place", "a", "b", "n")
    return whole.groupBy("group").cogroup(answers.groupBy("home")).applyInArrow(score, SCORES)


def document_token_links(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align byte-level tokens with word pieces in all documents, and rate the links."""
    path = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligner = Aligner.from_files(os.path.join(path, "byte_bpe_50k.json"), os.path.join(path, "piece_bpe_32k.model"))
    return link_scores(spark.read.parquet(f"{folder}/documents.parquet"), aligner)
