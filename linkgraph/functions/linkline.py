"""Column expressions for the adjacency-line grammar.

A well-formed line is a decimal source id, a colon, at least one white-space character,
then one or more decimal target ids separated by white space, with optional trailing
white space, e.g. ``17: 4 9 9 17``.  White space means space, tab or carriage return.
Ids must fit a signed 64-bit integer.  Everything stays in JVM expressions, so parsing
runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters of the grammar: space, tab, carriage return.
WHITE_SPACE_CLASS = "[ \\t\\r]"

# The whole-line grammar as a Java regular expression.  After the colon and its white
# space, a digit followed by any run of digits and white space is exactly "targets
# separated by white space, optional trailing white space".  Only character classes are
# repeated: Java matches a repeated group by recursion, which overflows the stack on a
# line with tens of thousands of targets.  ``\z`` is the absolute end of the text; ``$``
# would also accept a line ending in a line-separator character.
WELL_FORMED_LINK_LINE = r"^[0-9]+:[ \t\r]+[0-9][0-9 \t\r]*\z"

# Only a run of 19 or more digits can overflow a signed 64-bit id.
LONG_DIGIT_RUN = "[0-9]{19}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def link_line_tokens(line: Column | str) -> Column:
    """Target tokens of a line: the text after the first colon, split at white space."""
    line = _col(line)
    tail = line.substr(F.instr(line, ":") + 1, F.length(line))
    return F.array_remove(F.split(tail, WHITE_SPACE_CLASS + "+"), "")


def link_line_source(line: Column | str) -> Column:
    return F.substring_index(_col(line), ":", 1).try_cast("bigint")


def link_line_targets(line: Column | str) -> Column:
    """Target ids in line order; an id too large for 64 bits becomes NULL."""
    return link_line_tokens(line).try_cast("array<bigint>")


def is_well_formed(line: Column | str) -> Column:
    """True for a well-formed line whose ids all fit 64 bits, else False (never NULL).

    No higher-order function is used, so the expression compiles with whole-stage code
    generation; the overflow test runs only for lines holding a run of 19 digits.
    """
    line = _col(line)
    targets_fit = F.when(
        line.rlike(LONG_DIGIT_RUN),
        ~F.array_join(link_line_targets(line), " ", "-").contains("-"),
    ).otherwise(F.lit(True))
    ok = line.rlike(WELL_FORMED_LINK_LINE) & link_line_source(line).isNotNull() & targets_fit
    return F.coalesce(ok, F.lit(False))


def parse_link_line(line: Column | str) -> Column:
    """``struct<src, dsts>`` for a well-formed line, NULL for a malformed one.

    ``dsts`` keeps the targets in line order, repeats and self-links included.
    """
    line = _col(line)
    return F.when(
        is_well_formed(line),
        F.struct(link_line_source(line).alias("src"), link_line_targets(line).alias("dsts")),
    )
