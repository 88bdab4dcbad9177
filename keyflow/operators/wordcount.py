"""Word counts over text lines, in batch and as a running history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import explode_tokens
from keyflow.operators.ordering import with_chunk
from keyflow.operators.scan import DEFAULT_TARGET_ROWS, Running, running_aggregates


def word_count(df: DataFrame, line_col: str = "line", sep: str = " ", keep_empty: bool = True) -> DataFrame:
    """``(word, cnt)`` over all tokens; the empty word counts when ``keep_empty``."""
    words = explode_tokens(df, line_col, sep=sep, keep_empty=keep_empty)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_counts(
    df: DataFrame,
    line_id: str = "line_id",
    line_col: str = "line",
    sep: str = " ",
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """``(line_id, pos, word, cnt)``: the count of each non-empty word at every occurrence.

    Occurrences are ordered by ``(line_id, pos)``. Words with more than ``target_rows``
    occurrences are counted in ranges of lines instead of in one task.
    """
    toks = explode_tokens(df, line_col, keep=(line_id,), sep=sep, keep_empty=False, with_pos=True)
    toks = with_chunk(toks.withColumn("pos", F.col("pos").cast("int")), F.col(line_id), "_chunk", target_rows, key="word")
    counted = running_aggregates(
        toks, ["word"], [F.col(line_id), F.col("pos")], "_chunk", [Running("cnt", "count", F.lit(1))]
    )
    return counted.select(line_id, "pos", "word", "cnt")
