"""Byte-level tokens and token alignment, against the tokenizer libraries used directly.

All texts are made up for the tests.
"""

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from linkgraph.llm import byte_tokens, token_alignment
from linkgraph.llm.byte_tokens import ByteTokens

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
SCHEMA = "doc_id long, text string, group string, place int, n string, ids string"
PARTS = ["a", "wait", " ", "  ", "\n", "\t", " the", "'s", "12", ".,", "é", "漢字", "▁", "<s>", "<|endoftext|>", "\x00", "\x85", "🎉"]


@pytest.fixture(scope="module")
def rows():
    """Random texts, nulls, repeats, and columns named like internal ones."""
    draw = random.Random(11)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(200)]
    texts += [None, "", " ", "\n\n ", "x" * 3000, " " * 500 + "end", "the cat sat on the mat " * 400, texts[0], texts[0]]
    return [(i, text, "g", 1, "n", "i") for i, text in enumerate(texts)] + [(None, "the cat", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ranks():
    return ByteTokens.from_file(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library():
    import tiktoken

    with open(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("direct", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def test_byte_tokens_equal_the_library_and_decode_to_the_text(spark, rows, docs, ranks, library):
    encoded = docs.select("doc_id", "text", byte_tokens.token_ids("text", ranks, spark).alias("token_ids"))
    got = encoded.withColumn("bytes", byte_tokens.decoded("token_ids", ranks, spark)).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert row["bytes"] == (row["text"] or "").encode()


def test_byte_tokens_of_an_empty_table(spark, docs, ranks):
    assert docs.limit(0).select(byte_tokens.token_ids("text", ranks, spark)).collect() == []


def test_long_texts_are_cut_where_matches_end(monkeypatch, ranks, library):
    import re

    monkeypatch.setattr(byte_tokens, "PIECE", 5)
    monkeypatch.setattr(byte_tokens, "LONG_RUN", re.compile(f"{byte_tokens.WHITE}{{3,}}"))
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choices([*PARTS, "\x1c", "　", "\r\n"], k=draw.randint(0, 30)))
        assert ranks.encode(text).tolist() == library.encode_ordinary(text)


def test_a_run_of_a_million_spaces_is_encoded(ranks):
    text = " " * 1_000_000 + "x"
    ids = ranks.encode(text)
    assert ranks.decode(ids) == text.encode()
    assert ranks.decode(ids[-1:]) == b" x"


def _bytes_of(piece):
    return bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()


def _aligned(text, first, second, letters):
    """Groups of a text as two lists of ids each, by comparing all ends."""
    if not text:
        return []
    sides = []
    found = first.encode(" " + text, add_special_tokens=False)
    sides.append([(i, bytes(letters[c] for c in first.id_to_token(i))) for i in found.ids])
    sides.append([(i, _bytes_of(second.id_to_piece(i))) for i in second.encode(text)])
    if any(b"".join(token for _, token in side) != b" " + text.encode() for side in sides):
        return []
    ends = []
    for side in sides:
        total, own = 0, []
        for _, token in side:
            total += len(token)
            own.append(total)
        ends.append(own)
    groups, starts = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stops = [own.index(end) + 1 for own in ends]
        groups.append([[i for i, _ in side[a:b]] for side, a, b in zip(sides, starts, stops)])
        starts = stops
    return groups


def test_link_scores_equal_a_direct_count(spark, rows, docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    aligned = [_aligned(text, first, second, token_alignment.byte_alphabet()) for _, text, *_ in rows]
    links = [Counter((a, b) for one, two in groups for a in one for b in two) for groups in aligned]
    documents = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    want = []
    for (doc_id, *_), groups, found in zip(rows, aligned, links):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        want.append(
            (
                doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
                sum(n for pair, n in found.items() if documents[pair] == best[pair[0]]),
                sum(n * documents[pair] for pair, n in found.items()),
                hashlib.sha256(text.encode()).hexdigest() if text else "",
            )
        )
    aligner = token_alignment.Aligner.from_files(*paths)
    got = [tuple(row) for row in token_alignment.link_scores(docs, aligner).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert token_alignment.link_scores(docs.limit(0), aligner).collect() == []

    slices = docs.select("doc_id", token_alignment.aligned_tokens("text", aligner, spark).alias("slices")).collect()
    counts = {doc_id: len(groups) for (doc_id, *_), groups in zip(rows, aligned)}
    assert {row["doc_id"]: len(row["slices"]["a_ends"]) for row in slices} == counts


def test_groups_of_many_links_are_counted_by_distinct_ids(monkeypatch):
    paths = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligner = token_alignment.Aligner.from_files(*paths)
    found = aligner.align("the wait " * 50 + "🎉漢字 " * 20 + "zzzzzzzzzzzzzzzzz" * 9)
    plain = [side.tolist() for side in aligner.links(found)]
    monkeypatch.setattr(token_alignment, "WIDE", 1)
    assert [side.tolist() for side in aligner.links(found)] == plain
