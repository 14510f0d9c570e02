"""The command line runs the three programs from text dumps to folders."""

import os

import pytest

from linkgraph.__main__ import main


def test_three_programs_from_text_dumps(spark, work_dir, capsys):
    titles = os.path.join(work_dir, "titles.txt")
    links = os.path.join(work_dir, "links.txt")
    with open(titles, "w", encoding="utf-8") as f:
        f.write("A\nB\nC\nD\nE\n")
    with open(links, "w", encoding="utf-8") as f:
        f.write("1: 2 2 3\n2: 2 3\n3: 1\n4: 1\nbad line\n")
    assert main(["title-index", "--titles", titles, "--out", f"{work_dir}/index"], spark) == 0
    args = ["--links", links, "--index", f"{work_dir}/index", "--top-results", "100"]
    assert main(["in-links", *args, "--out", f"{work_dir}/in"], spark) == 0
    assert capsys.readouterr().out.splitlines() == ["3\tB", "2\tA", "2\tC"]
    assert main(["rank", *args, "--out", f"{work_dir}/rank", "--max-iterations", "2"], spark) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split("\t")[1] for line in lines] == ["B", "C", "A", "D", "E"]
    assert float(lines[0].split("\t")[0]) == pytest.approx(0.336708333, abs=1e-9)
    assert spark.read.parquet(f"{work_dir}/rank/quarantine").count() == 1


def test_bad_options_are_refused(spark, work_dir):
    with pytest.raises(ValueError):
        main(["rank", "--links", "x", "--index", work_dir, "--out", work_dir, "--damping-factor", "1.5"], spark)


def test_line_tables_as_input(spark, work_dir, capsys, data_root):
    folder = f"{data_root}/sf0.001"
    assert main(["--format", "parquet", "title-index", "--titles", f"{folder}/title_lines.parquet",
                 "--out", f"{work_dir}/index"], spark) == 0
    assert main(["--format", "parquet", "in-links", "--links", f"{folder}/link_lines.parquet",
                 "--index", f"{work_dir}/index", "--out", f"{work_dir}/in", "--top-results", "3"], spark) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 3 and lines[0] == "1085\tMain_Page"
