"""Phrase mining against a direct count.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from linkgraph.llm import phrases

SCHEMA = "doc_id long, text string, lang string, place int, n string, score string"


def _direct(rows, least, best):
    """Count every phrase of every length, and score those that are frequent."""
    counts, sizes = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    covered = set()
    for (lang, words), a in frequent.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words) and a >= counts[lang, words[i:j]]:
                    covered.add((lang, words[i:j]))
    found = {}
    for (lang, words), a in frequent.items():
        if (lang, words) in covered:
            continue
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, (left, right) = min((1000 * a * sizes[lang] // (l * r), k, (l, r)) for k, (l, r) in enumerate(parts))
        row = (-score, -a, " ".join(words).encode(), left, right)
        found.setdefault(lang, []).append(row)
    return [
        (lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1)
    ]


@pytest.fixture(scope="module")
def rows():
    """Texts with recurring phrases, odd separators, nulls and repeated rows."""
    draw = random.Random(4)
    words = [*"abcdefgh", "Été", "漢字", "x\x1cy", "non\xa0stop"]
    fixed = ["The quick brown fox jumps", "new york", "a b a b a b", "of course\tnot"]
    texts = []
    for _ in range(150):
        parts = draw.choices([*words, *words, *fixed], k=draw.randint(0, 40))
        texts.append("".join(part + draw.choice([" ", " ", " ", "  ", ". ", "\n", "\r\n", ","]) for part in parts))
    texts += [None, "", " ", "...", "new york " * 300, texts[3], texts[3]]
    return [(i, text, draw.choice(["en", "de", None, "und", ""]), 1, "n", "s") for i, text in enumerate(texts)]


@pytest.mark.parametrize("group_words", [phrases.GROUP_WORDS, 200])
def test_collocations_equal_a_direct_count(spark, monkeypatch, rows, group_words):
    monkeypatch.setattr(phrases, "GROUP_WORDS", group_words)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for least, best in ((5, 2000), (12, 7)):
        got = [tuple(row) for row in phrases.collocations(docs, least, best).collect()]
        assert sorted(got) == sorted(_direct(rows, least, best))


def test_collocations_of_tables_without_phrases(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert phrases.collocations(docs.limit(0), 5).collect() == []
    assert phrases.collocations(docs, 10**6).collect() == []


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    monkeypatch.setattr(phrases, "TILE_BITS", 3)
    draw = np.random.default_rng(1)
    first, second = (np.minimum(draw.geometric(0.1, 5000) - 1, 60) for _ in range(2))
    a, b, times, place = phrases.count_pairs(first, second)
    assert dict(zip(zip(a.tolist(), b.tolist()), times.tolist())) == Counter(zip(first.tolist(), second.tolist()))
    assert (a[place] == first).all() and (b[place] == second).all() and len(a) == len(times)
