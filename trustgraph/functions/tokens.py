"""Splitting delimited text into tokens and fields.

Genres and tags are pipe-separated lists.  A token is kept exactly as written (case,
inner and outer spaces), repeats count, and empty tokens -- from ``a||b``, a trailing
``|`` or an empty string -- are dropped.  ``F.split`` takes a regular expression, so the
separator is escaped before use.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIPE = "|"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(col: str | Column, sep: str = PIPE) -> Column:
    """Array of the non-empty pieces of ``col`` split on the literal ``sep``; null stays null."""
    return F.array_remove(F.split(_col(col), re.escape(sep), -1), F.lit(""))


def explode_tokens(df: DataFrame, col: str, alias: str, sep: str = PIPE,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-empty token of ``col``; ``keep`` names columns carried along."""
    return df.select(*keep, F.explode(split_tokens(col, sep)).alias(alias))


def filter_by_token(df: DataFrame, col: str, token: str, sep: str = PIPE) -> DataFrame:
    """Rows whose ``col`` list holds ``token`` exactly (case-sensitive, no substrings)."""
    return df.where(F.coalesce(F.array_contains(split_tokens(col, sep), F.lit(token)),
                               F.lit(False)))


def select_field(col: str | Column, index: int, sep: str = ",") -> Column:
    """The ``index``-th (0-based) piece of ``col`` split blindly on ``sep``; -1 is the last.

    Quotes are not interpreted and empty pieces are kept, trailing ones included.  A line
    without ``index + 1`` pieces gives null; the last piece of a line without ``sep`` is
    the whole line.
    """
    parts = F.split(_col(col), re.escape(sep), -1)
    if index < 0:
        return F.try_element_at(parts, F.lit(index))
    return F.get(parts, F.lit(index))
