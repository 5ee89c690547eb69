"""Rendering of rows as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_null(value: Column | str) -> Column:
    """Value as text; a null is written as the word ``null``."""
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(c.cast("string"), F.lit("null"))


def bracketed_row(*values: Column | str, suffix: str = "#") -> Column:
    """``[v1,v2,...]`` followed by ``suffix``; doubles keep one fraction digit."""
    parts = [text_or_null(v) for v in values]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]" + suffix))


def delimited_line(cols: list[Column | str], sep: str) -> Column:
    """Join values with ``sep``; a null becomes an empty field, dates ISO."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.concat_ws(sep, *parts)
