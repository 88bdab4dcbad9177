"""Tokenizing text columns.

Lines are split at one separator character (a space by default) the way
Java's ``String.split`` does it: empty tokens before or between separators
stay, empty tokens at the end are dropped, the empty line gives one empty
token and a line made only of separators gives none. Tabs and other white
space are ordinary characters. Tokens are compared exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tokens(line: Column, sep: str = " ") -> Column:
    """Array of tokens of ``line`` split at ``sep``."""
    esc = re.escape(sep)
    stripped = F.regexp_replace(line, rf"(?:{esc})+\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def non_empty_tokens(line: Column, sep: str = " ") -> Column:
    """Array of the non-empty tokens of ``line``."""
    return F.filter(tokens(line, sep), lambda t: t != "")


def explode_tokens(
    df: DataFrame,
    line_col: str = "line",
    keep: tuple[str, ...] = (),
    sep: str = " ",
    keep_empty: bool = True,
    with_pos: bool = False,
) -> DataFrame:
    """One row per token: ``(*keep, [pos,] word)``.

    ``pos`` is the 0-based index among the tokens kept (with ``keep_empty``
    false, among the non-empty ones).
    """
    arr = tokens(F.col(line_col), sep) if keep_empty else non_empty_tokens(F.col(line_col), sep)
    if with_pos:
        return df.select(*keep, F.posexplode(arr).alias("pos", "word"))
    return df.select(*keep, F.explode(arr).alias("word"))
