"""Tokenizing and case folding of text lines.

Tokens follow the classic JVM ``line.split(" ")`` rule: only U+0020
separates tokens, leading and doubled spaces give empty tokens, trailing
spaces give none, a zero-length line is one empty token and a line of only
spaces has no tokens.  Tabs and other white space stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line: Column | str) -> Column:
    """Array of the space-separated tokens of ``line`` (see module doc)."""
    line = _col(line)
    trimmed = F.rtrim(line)
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, SPACE, -1)))


def _without_spaces_length(line: Column) -> Column:
    return F.length(F.replace(line, F.lit(SPACE), F.lit("")))


def space_token_count(line: Column | str) -> Column:
    """Number of tokens of ``line`` without building the token array: one
    more than the spaces left after removing trailing spaces."""
    line = _col(line)
    kept = F.length(F.rtrim(line))
    return (F.when(line == F.lit(""), F.lit(1))
            .when(kept == 0, F.lit(0))
            .otherwise(kept - _without_spaces_length(line) + 1)).cast("long")


def space_token_length_total(line: Column | str) -> Column:
    """Sum of the code-point lengths of the tokens of ``line``: every
    character that is not a space belongs to exactly one token."""
    return _without_spaces_length(_col(line)).cast("long")


def fold_case(text: Column | str) -> Column:
    """Locale-independent lower-casing of the whole text (no trimming)."""
    return F.lower(_col(text))
