import pytest
from pyspark.sql import functions as F

from linkgraph.functions.linkline import parse_link_line
from linkgraph.sources.links import parse_link_lines, quarantine_link_lines, scan_link_lines_strict
from tests.graphs import link_rows

# Each line and what the grammar makes of it: a (src, targets) pair or None (malformed).
CASES = [
    ("1: 2 3", (1, [2, 3])),
    ("1:\t2  3", (1, [2, 3])),
    ("1: 2 3 ", (1, [2, 3])),
    ("1: 2 3\r", (1, [2, 3])),
    ("17: 4 9 9 17", (17, [4, 9, 9, 17])),
    ("1: 3000000000", (1, [3000000000])),
    ("007: 08", (7, [8])),
    ("", None),
    ("5:", None),
    ("5: ", None),
    ("1:2 3", None),
    ("1: 2 y", None),
    ("x: 2", None),
    (" 1: 2", None),
    ("1: -2", None),
    ("1: 2: 3", None),
    ("1, 2 3", None),
    ("1: 0x1f", None),
    ("1: 2\n", None),
    ("1: 2\u00a0", None),
    ("1: 2\u2028", None),
    ("1: 99999999999999999999", None),
]


def test_grammar(spark):
    df = spark.createDataFrame([(line,) for line, _ in CASES], "line string")
    got = [r["p"] for r in df.select(parse_link_line("line").alias("p")).collect()]
    for (line, want), p in zip(CASES, got):
        assert (None if p is None else (p["src"], list(p["dsts"]))) == want, repr(line)


def test_long_line_parses_without_recursion(spark):
    # One line with 60,000 targets, then a malformed copy with a bad token at the end.
    targets = " ".join(str(i) for i in range(1, 60_001))
    df = spark.createDataFrame([(f"2: {targets}",), (f"2: {targets} y",)], "line string")
    got = df.select(parse_link_line("line").alias("p")).collect()
    assert len(got[0]["p"]["dsts"]) == 60_000
    assert got[1]["p"] is None


def test_quarantine_keeps_copies_and_positions(spark):
    rows = link_rows(["1: 2", "bad", "bad", "2: 1"])
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    q = sorted(tuple(r) for r in quarantine_link_lines(lines).collect())
    assert q == [("links/l-00.txt", 2, "bad"), ("links/l-00.txt", 3, "bad")]
    parsed = sorted((r["line_no"], r["src"], list(r["dsts"])) for r in parse_link_lines(lines).collect())
    assert parsed == [(1, 1, [2]), (4, 2, [1])]


def test_strict_scan_fails_quoting_the_line(spark):
    lines = spark.createDataFrame(link_rows(["1: 2", "1: 2: 3"]), "path string, line_no bigint, line string")
    with pytest.raises(Exception, match=r"links/l-00.txt:2.*1: 2: 3"):
        scan_link_lines_strict(lines).collect()


def test_strict_scan_keeps_large_ids(spark):
    lines = spark.createDataFrame(link_rows(["1: 3000000000 1 1"]), "path string, line_no bigint, line string")
    row = scan_link_lines_strict(lines).collect()[0]
    assert (row["src"], list(row["dsts"])) == (1, [3000000000, 1, 1])
    assert dict(scan_link_lines_strict(lines).dtypes)["dsts"] == "array<bigint>"


def test_edges_bag_keeps_repeats_and_self_links(spark):
    from linkgraph.sources.links import edges_from_lines

    lines = spark.createDataFrame(link_rows(["1: 1 2 2", "1: 2", "x: 1"]), "path string, line_no bigint, line string")
    edges = sorted(tuple(r) for r in edges_from_lines(lines).collect())
    assert edges == [(1, 1), (1, 2), (1, 2), (1, 2)]
    assert edges_from_lines(lines).filter(F.col("src") == 1).count() == 4


def _python_parse(line):
    """The grammar restated with Python's re module, as an independent check."""
    import re

    if not re.fullmatch(r"[0-9]+:[ \t\r]+[0-9]+(?:[ \t\r]+[0-9]+)*[ \t\r]*", line):
        return None
    head, tail = line.split(":", 1)
    ids = [int(head)] + [int(t) for t in re.split(r"[ \t\r]+", tail.strip(" \t\r"))]
    if any(i >= 2**63 for i in ids):
        return None
    return (ids[0], ids[1:])


def test_grammar_against_python_on_random_lines(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789") * 3 + [":", " ", "\t", "\r", "x", "-", ",", "\n"])
    digits = st.text(st.sampled_from("0123456789"), min_size=1, max_size=20)
    space = st.text(st.sampled_from(" \t\r"), min_size=1, max_size=3)
    junk = st.sampled_from(["", "", "", " ", "x", ":", "-1", "\u00a0"])
    shaped = st.builds(
        lambda src, sep, ids, gaps, end: src + ":" + sep + "".join(i + g for i, g in zip(ids, gaps)) + end,
        digits, space, st.lists(digits, min_size=0, max_size=5), st.lists(space, min_size=5, max_size=5), junk,
    )
    lines = st.lists(st.one_of(st.text(alphabet, max_size=30), shaped), min_size=50, max_size=200)

    @settings(max_examples=5, deadline=None)
    @given(lines)
    def check(batch):
        df = spark.createDataFrame([(line,) for line in batch], "line string")
        got = [r["p"] for r in df.select(parse_link_line("line").alias("p")).collect()]
        for line, p in zip(batch, got):
            assert (None if p is None else (p["src"], list(p["dsts"]))) == _python_parse(line), repr(line)

    check()
