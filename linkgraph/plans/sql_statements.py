"""Plain-SQL statements of what the named analyses return, for checking them.

Each constant is a complete query over two views, ``title_lines`` and ``link_lines``,
written for an embedded SQL engine (DuckDB dialect: ``regexp_full_match``, list
functions, ``unnest``).  They restate the definitions directly, row by row, with no
attention to scale, and serve as independent oracles in tests.
"""

from __future__ import annotations

# Pages, N, well-formed lines and the bag of links, shared by every statement.
GRAPH_CTES = r"""WITH pages AS (
  SELECT CAST(row_number() OVER (ORDER BY path, line_no) AS BIGINT) AS id, title FROM title_lines),
c AS (SELECT count(*) AS n FROM title_lines),
checked AS (
  SELECT path, line_no, line,
         regexp_full_match(line, '[0-9]+:[ \t\r]+[0-9]+([ \t\r]+[0-9]+)*[ \t\r]*') AS ok
  FROM link_lines),
good AS (
  SELECT path, line_no,
         CAST(split_part(line, ':', 1) AS BIGINT) AS src,
         CAST(regexp_extract_all(substr(line, strpos(line, ':') + 1), '[0-9]+') AS BIGINT[]) AS dsts
  FROM checked WHERE ok),
links AS (SELECT src, unnest(dsts) AS dst FROM good),
known AS (SELECT src, dst FROM links CROSS JOIN c WHERE src BETWEEN 1 AND n AND dst BETWEEN 1 AND n),
m AS (
  SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree,
         1e0 / count(*) OVER (PARTITION BY src) AS weight
  FROM known),
r0 AS (SELECT id, 1e0 / n AS rank FROM pages CROSS JOIN c)"""


def rank_rounds(k: int, damping: str = "0.85e0") -> str:
    """CTEs s1, r1 .. sk, rk: k damped rounds from r0, as extra WITH items."""
    items = []
    for i in range(1, k + 1):
        items.append(
            f"s{i} AS (SELECT dst AS id, sum(weight * rank) AS inflow FROM m JOIN r{i - 1} ON src = r{i - 1}.id "
            f"GROUP BY dst),\n"
            f"r{i} AS (SELECT id, {damping} * coalesce(inflow, 0e0) + (1e0 - {damping}) / n AS rank "
            f"FROM pages LEFT JOIN s{i} USING (id) CROSS JOIN c)"
        )
    return ",\n".join(items)


def _with(*items: str) -> str:
    return GRAPH_CTES + "".join(",\n" + i for i in items if i) + "\n"


TITLE_INDEX_SQL = _with() + "SELECT id, title FROM pages"

TITLE_FILE_OFFSETS_SQL = (
    "SELECT path, count(*) AS lines, "
    "CAST(sum(count(*)) OVER (ORDER BY path) - count(*) + 1 AS BIGINT) AS first_id, "
    "CAST(sum(count(*)) OVER (ORDER BY path) AS BIGINT) AS last_id "
    "FROM title_lines GROUP BY path"
)

PAGE_COUNT_SQL = _with() + "SELECT count(*) AS num_pages, max(id) AS max_id FROM pages"

DUPLICATE_TITLES_SQL = (
    _with() + "SELECT title, count(*) AS pages, min(id) AS first_id FROM pages GROUP BY title HAVING count(*) >= 2"
)

BLANK_TITLES_SQL = _with() + r"SELECT id, title FROM pages WHERE regexp_full_match(title, '[ \t\r]*')"

PARSE_LINK_LINES_SQL = _with() + "SELECT path, line_no, src, dsts FROM good"

LINK_QUARANTINE_SQL = _with() + "SELECT path, line_no, line FROM checked WHERE NOT ok"

LINK_EDGES_SQL = _with() + "SELECT src, dst FROM links"

LINK_FILE_PROFILE_SQL = (
    _with()
    + """SELECT k.path, count(*) AS lines, count(*) FILTER (WHERE NOT k.ok) AS malformed_lines,
       CAST(coalesce(sum(len(g.dsts)), 0) AS BIGINT) AS links, CAST(max(len(g.dsts)) AS BIGINT) AS max_line_links
FROM checked k LEFT JOIN good g ON k.ok AND g.path = k.path AND g.line_no = k.line_no
GROUP BY k.path"""
)

COPIED_LINK_LINES_SQL = "SELECT line, count(*) AS copies FROM link_lines GROUP BY line HAVING count(*) >= 2"

REPEATED_SOURCE_LINES_SQL = (
    _with()
    + "SELECT src, count(*) AS lines, CAST(sum(len(dsts)) AS BIGINT) AS out_degree FROM good "
    "GROUP BY src HAVING count(*) >= 2"
)

REPEATED_LINKS_SQL = (
    _with() + "SELECT src, dst, count(*) AS copies FROM links GROUP BY src, dst HAVING count(*) >= 2"
)

SELF_LINKS_SQL = _with() + "SELECT src AS id, count(*) AS self_links FROM links WHERE src = dst GROUP BY src"

IN_DEGREE_SQL = _with() + "SELECT dst AS id, count(*) AS in_links FROM links GROUP BY dst"

OUT_DEGREE_SQL = _with() + "SELECT src AS id, count(*) AS out_degree FROM links GROUP BY src"

IN_DEGREE_TITLED_SQL = (
    _with("d AS (SELECT dst AS id, count(*) AS in_links FROM links GROUP BY dst)")
    + "SELECT d.id, p.title, d.in_links FROM d LEFT JOIN pages p USING (id)"
)

IN_DEGREE_DISTRIBUTION_SQL = (
    _with("d AS (SELECT p.id, count(l.dst) AS c FROM pages p LEFT JOIN links l ON l.dst = p.id GROUP BY p.id)")
    + "SELECT c AS in_links, count(*) AS pages FROM d GROUP BY c"
)

OUT_DEGREE_DISTRIBUTION_SQL = (
    _with("d AS (SELECT p.id, count(l.src) AS c FROM pages p LEFT JOIN links l ON l.src = p.id GROUP BY p.id)")
    + "SELECT c AS out_degree, count(*) AS pages FROM d GROUP BY c"
)

TOP_OUT_DEGREE_SQL = (
    _with(
        "best AS (SELECT src AS id, count(*) AS out_degree FROM links GROUP BY src "
        "ORDER BY out_degree DESC, id LIMIT 100)"
    )
    + "SELECT id, title, out_degree FROM best LEFT JOIN pages USING (id) ORDER BY out_degree DESC, id"
)

DANGLING_PAGES_SQL = (
    _with() + "SELECT id, title FROM pages WHERE id NOT IN (SELECT src FROM known)"
)

ORPHAN_PAGES_SQL = _with() + "SELECT id, title FROM pages WHERE id NOT IN (SELECT dst FROM links)"

ISOLATED_PAGES_SQL = (
    _with()
    + "SELECT id, title FROM pages WHERE id NOT IN (SELECT dst FROM links) AND id NOT IN (SELECT src FROM links)"
)

UNKNOWN_ENDPOINTS_SQL = (
    _with(
        "ends AS (SELECT src AS id, 1 AS s, 0 AS t FROM links UNION ALL SELECT dst AS id, 0 AS s, 1 AS t FROM links)"
    )
    + "SELECT id, CAST(sum(s) AS BIGINT) AS as_source, CAST(sum(t) AS BIGINT) AS as_target "
    "FROM ends CROSS JOIN c WHERE id NOT BETWEEN 1 AND n GROUP BY id"
)

GRAPH_SUMMARY_SQL = (
    _with()
    + """SELECT (SELECT n FROM c) AS num_pages,
       (SELECT count(*) FROM link_lines) AS link_lines,
       (SELECT count(*) FROM checked WHERE NOT ok) AS malformed_lines,
       (SELECT count(*) FROM links) AS links,
       (SELECT count(*) FROM known) AS known_links,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM links)) AS distinct_pairs,
       (SELECT count(*) FROM links WHERE src = dst) AS self_links,
       (SELECT count(*) FROM pages WHERE id NOT IN (SELECT src FROM known)) AS dangling_pages,
       (SELECT count(*) FROM pages WHERE id NOT IN (SELECT dst FROM known)) AS orphan_pages,
       (SELECT max(c) FROM (SELECT count(*) AS c FROM links GROUP BY dst)) AS max_in_links,
       (SELECT max(c) FROM (SELECT count(*) AS c FROM links GROUP BY src)) AS max_out_degree"""
)

IN_LINKS_REPORT_SQL = (
    _with("best AS (SELECT dst AS id, count(*) AS in_links FROM links GROUP BY dst ORDER BY in_links DESC, id LIMIT 100)")
    + "SELECT id, title, in_links FROM best LEFT JOIN pages USING (id) ORDER BY in_links DESC, id"
)

IN_LINKS_REPORT_LINES_SQL = (
    _with(
        "best AS (SELECT dst AS id, count(*) AS in_links FROM links GROUP BY dst ORDER BY in_links DESC, id LIMIT 100)"
    )
    + "SELECT CAST(row_number() OVER (ORDER BY in_links DESC, id) AS INTEGER) AS place, "
    "CAST(in_links AS VARCHAR) || chr(9) || coalesce(title, '') AS line "
    "FROM best LEFT JOIN pages USING (id)"
)

TRANSITIONS_SQL = _with() + "SELECT src, dst, out_degree, weight FROM m"

INITIAL_RANKS_SQL = _with() + "SELECT id, rank FROM r0"

RANK_CONTRIBUTIONS_SQL = _with() + "SELECT src, dst, weight * rank AS contribution FROM m JOIN r0 ON src = r0.id"

RANK_INFLOW_SQL = _with(rank_rounds(1)) + "SELECT id, inflow FROM s1"

RANK_STEP_SQL = _with(rank_rounds(1)) + "SELECT id, rank FROM r1"

RANK_PAGES_SQL = _with(rank_rounds(2)) + "SELECT id, rank FROM r2"

RANK_PAGES_10_SQL = _with(rank_rounds(10)) + "SELECT id, rank FROM r10"


def _rank_report(k: int) -> str:
    return (
        _with(rank_rounds(k), f"best AS (SELECT id, rank FROM r{k} ORDER BY rank DESC, id LIMIT 100)")
        + "SELECT id, title, rank FROM best LEFT JOIN pages USING (id) ORDER BY rank DESC, id"
    )


RANK_REPORT_SQL = _rank_report(2)

RANK_REPORT_10_SQL = _rank_report(10)

DANGLING_RANK_TOP_SQL = (
    _with(
        rank_rounds(2),
        "best AS (SELECT id, rank FROM r2 WHERE id NOT IN (SELECT src FROM known) ORDER BY rank DESC, id LIMIT 100)",
    )
    + "SELECT id, title, rank FROM best LEFT JOIN pages USING (id) ORDER BY rank DESC, id"
)

RANK_VS_IN_LINKS_SQL = (
    _with(
        rank_rounds(2),
        "best AS (SELECT id, rank, CAST(row_number() OVER (ORDER BY rank DESC, id) AS INTEGER) AS rank_place "
        "FROM r2 ORDER BY rank DESC, id LIMIT 100)",
        "d AS (SELECT dst AS id, count(*) AS in_links FROM links GROUP BY dst)",
        "placed AS (SELECT id, in_links, CAST(rank() OVER (ORDER BY in_links DESC) AS BIGINT) AS in_links_place FROM d)",
    )
    + "SELECT b.id, p.title, b.rank, b.rank_place, CAST(coalesce(x.in_links, 0) AS BIGINT) AS in_links, "
    "x.in_links_place FROM best b LEFT JOIN pages p USING (id) LEFT JOIN placed x USING (id) ORDER BY b.rank_place"
)


RANK_MASS_BY_ROUND_SQL = (
    _with(rank_rounds(10), "dangling AS (SELECT id FROM pages WHERE id NOT IN (SELECT src FROM known))")
    + " UNION ALL ".join(
        f"SELECT {i} AS round, (SELECT sum(rank) FROM r{i}) AS total_rank, "
        f"(SELECT coalesce(sum(rank), 0e0) FROM r{i} WHERE id IN (SELECT id FROM dangling)) AS dangling_rank"
        for i in range(0, 11)
    )
)

RANK_CHANGE_BY_ROUND_SQL = _with(rank_rounds(10)) + " UNION ALL ".join(
    f"SELECT {i} AS round, sum(abs(a.rank - b.rank)) AS l1_change, max(abs(a.rank - b.rank)) AS max_change "
    f"FROM r{i} a JOIN r{i - 1} b USING (id)"
    for i in range(1, 11)
)

VALIDATE_RUN_REQUESTS_SQL = """SELECT run_id, program,
  CASE WHEN program IN ('in_links', 'rank') THEN coalesce(top_results, 100) END AS top_results,
  CASE WHEN program = 'rank' THEN coalesce(damping_factor, 0.85e0) END AS damping_factor,
  CASE WHEN program = 'rank' THEN coalesce(max_iterations, 2) END AS max_iterations,
  CASE
    WHEN program = 'title_index' THEN true
    WHEN program = 'in_links' THEN coalesce(top_results, 100) >= 1
    WHEN program = 'rank' THEN coalesce(top_results, 100) >= 1
      AND coalesce(damping_factor, 0.85e0) BETWEEN 0 AND 1
      AND coalesce(max_iterations, 2) >= 1
    ELSE false
  END AS valid
FROM run_requests"""


def _topic_rounds(k: int) -> str:
    """CTEs t0 .. tk: k damped rounds that start at the pages of a topic and teleport there."""
    items = [
        "topic AS (SELECT id FROM pages WHERE contains(title, '_(film)'))",
        "t0 AS (SELECT id, CASE WHEN id IN (SELECT id FROM topic) THEN 1e0 / (SELECT count(*) FROM topic) "
        "ELSE 0e0 END AS rank FROM pages)",
    ]
    for i in range(1, k + 1):
        items.append(
            f"i{i} AS (SELECT dst AS id, sum(weight * rank) AS inflow FROM m JOIN t{i - 1} ON src = t{i - 1}.id GROUP BY dst),\n"
            f"t{i} AS (SELECT t0.id, 0.85e0 * coalesce(inflow, 0e0) + (1e0 - 0.85e0) * t0.rank AS rank "
            f"FROM t0 LEFT JOIN i{i} USING (id))"
        )
    return ",\n".join(items)


TOPIC_RANK_SQL = (
    _with(_topic_rounds(2), "best AS (SELECT id, rank FROM t2 WHERE rank > 0 ORDER BY rank DESC, id LIMIT 100)")
    + "SELECT id, title, rank FROM best JOIN pages USING (id) ORDER BY rank DESC, id"
)

REPORTS_OF_200_ROWS_SQL = (
    _with(
        rank_rounds(2),
        "scores AS (SELECT 'in_links' AS program, dst AS id, CAST(count(*) AS DOUBLE) AS score FROM links GROUP BY dst "
        "UNION ALL SELECT 'rank', id, rank FROM r2)",
        "placed AS (SELECT *, CAST(row_number() OVER (PARTITION BY program ORDER BY score DESC, id) AS INTEGER) AS place "
        "FROM scores)",
    )
    + "SELECT program, place, id, title, score FROM placed LEFT JOIN pages USING (id) WHERE place <= 200"
)

WHAT_LINKS_HERE_SQL = (
    _with("pairs AS (SELECT dst AS id, src, count(*) AS links FROM links GROUP BY dst, src)")
    + "SELECT id, p.title, src, s.title AS src_title, links FROM pairs LEFT JOIN pages p USING (id) "
    "LEFT JOIN pages s ON s.id = src"
)

TITLE_SEARCH_INDEX_SQL = (
    _with(
        rank_rounds(2),
        "words AS (SELECT id, unnest(list_distinct(regexp_extract_all("
        r"nfc_normalize(lower(title)), '[\p{L}\p{M}\p{N}]+'))) AS word FROM pages)",
    )
    + "SELECT word, id, rank FROM words JOIN r2 USING (id)"
)

RANK_EXPLAINED_SQL = (
    _with(
        rank_rounds(2),
        "best AS (SELECT id, rank FROM r2 ORDER BY rank DESC, id LIMIT 100)",
        "passing AS (SELECT best.id, src, 0.85e0 * count(*) * any_value(r1.rank) / any_value(out_degree) AS passed, "
        "any_value(best.rank) AS rank FROM m JOIN best ON dst = best.id JOIN r1 ON src = r1.id GROUP BY best.id, src)",
        "placed AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(ln(passed), 10) DESC, src) AS place "
        "FROM passing)",
    )
    + "SELECT placed.id, src, title AS src_title, passed, passed / rank AS share FROM placed "
    "JOIN pages ON pages.id = src WHERE place <= 10"
)


def _hub_rounds(k: int) -> str:
    """CTEs h0, a1, h1 .. ak, hk: k rounds of hub and authority scores, each divided by its largest."""
    items = ["pairs AS MATERIALIZED (SELECT src, dst, count(*) AS links FROM known GROUP BY src, dst)",
             "h0 AS (SELECT id, 1e0 AS score FROM pages)"]
    for i in range(1, k + 1):
        for new, old, giver, taker in ((f"a{i}", f"h{i - 1}", "src", "dst"), (f"h{i}", f"a{i}", "dst", "src")):
            items.append(
                f"{new} AS MATERIALIZED (SELECT id, s / max(s) OVER () AS score FROM (SELECT {taker} AS id, "
                f"sum(links * score) AS s FROM pairs JOIN {old} ON {giver} = {old}.id GROUP BY {taker}))"
            )
    return ",\n".join(items)


HUBS_AND_AUTHORITIES_SQL = (
    _with(_hub_rounds(10))
    + "SELECT id, title, coalesce(a10.score, 0e0) AS authority, coalesce(h10.score, 0e0) AS hub "
    "FROM pages LEFT JOIN a10 USING (id) LEFT JOIN h10 USING (id)"
)
