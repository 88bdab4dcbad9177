"""Word-count jobs over text files read as lines (``text_lines``).

Lines are split at every single space (U+0020); tabs and other white space
stay inside tokens, and tokens are compared exactly (case, accents, Unicode
form and punctuation all count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import explode_tokens, non_empty_tokens
from keyflow.operators import wordcount
from keyflow.operators.aggregates import approx_distinct
from keyflow.operators.scan import DEFAULT_TARGET_ROWS
from keyflow.sinks.files import read_word_count_csv, write_word_count_csv
from keyflow.session import new_run_dir
from keyflow.sources.tables import read_table

TEXT_LINES = "text_lines"

# Word count with empty tokens: split at single spaces, trailing empty tokens dropped.
WORD_COUNT_SQL = """
WITH t AS (
  SELECT CASE WHEN line = '' THEN [''] 
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines
)
SELECT word, count(*) AS cnt FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""

WORD_COUNT_NON_EMPTY_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""

# The n most frequent non-empty words of each file (ties broken by the word).
TOP_WORDS_PER_FILE_SQL = """
WITH c AS (
  SELECT file_name, word, count(*) AS cnt
  FROM (SELECT file_name, unnest(string_split(line, ' ')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY file_name, word
)
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY cnt DESC, word) AS rank FROM c
) WHERE rank <= 10
"""

RUNNING_WORD_COUNT_SQL = """
WITH toks AS (
  SELECT line_id, list_filter(string_split(line, ' '), lambda x: x <> '') AS ws FROM text_lines
), occ AS (
  SELECT line_id, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word FROM toks
)
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM occ
"""


def text_lines(spark: SparkSession, data_dir: str, columns=("line_id", "line")) -> DataFrame:
    return read_table(spark, data_dir, TEXT_LINES, list(columns))


def word_count_batch(spark: SparkSession, data_dir: str, keep_empty: bool = True) -> DataFrame:
    """``(word, cnt)`` over every line; the empty word counts when ``keep_empty``."""
    return wordcount.word_count(text_lines(spark, data_dir, ("line",)), keep_empty=keep_empty)


def word_count_file_to_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count all tokens, write one headerless ``word,count`` CSV file, read it back.

    The counting is distributed; only the final write goes through a single
    task, because one output file is the point of this job.
    """
    counts = word_count_batch(spark, data_dir, keep_empty=True)
    target = out_dir or new_run_dir(spark, "word_count_csv")
    write_word_count_csv(counts, target)
    return read_word_count_csv(spark, target)


def word_count_running_history(
    spark: SparkSession, data_dir: str, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """The running count of each non-empty word at every occurrence, in line order."""
    lines = text_lines(spark, data_dir, ("line_id", "line"))
    return wordcount.running_word_counts(lines, "line_id", "line", target_rows=target_rows)


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-empty words per file (HyperLogLog++)."""
    toks = explode_tokens(text_lines(spark, data_dir, ("file_name", "line")), keep=("file_name",), keep_empty=False)
    return approx_distinct(toks, ["file_name"], "word", "distinct_words", rsd)


def heavy_hitter_words(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all non-empty tokens, with their counts.

    Counts come from a partial-then-final aggregate, so they are exact; the
    total token count is a scalar subquery over the same counts.
    """
    counts = word_count_batch(spark, data_dir, keep_empty=False)
    total = counts.agg(F.sum("cnt"))
    return counts.where(F.col("cnt") >= F.lit(support) * total.scalar()).select(
        "word", F.col("cnt").alias("approx_cnt")
    )


def top_words_per_file(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-empty words of each file, ranked; ties go to the smaller word.

    Counting is a partial-then-final aggregate per (file, word); the ranking
    keeps at most ``n`` rows per file and map task before its shuffle.
    """
    from pyspark.sql import Window

    toks = explode_tokens(text_lines(spark, data_dir, ("file_name", "line")), keep=("file_name",), keep_empty=False)
    counts = toks.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("file_name").orderBy(F.col("cnt").desc(), F.col("word"))
    ranked = counts.select("file_name", F.row_number().over(w).alias("rank"), "word", "cnt").where(F.col("rank") <= n)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one word follows another within a line, and by what factor more often than by chance."""
    lines = text_lines(spark, data_dir, ("line",)).select(non_empty_tokens(F.col("line")).alias("words"))
    followers = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = lines.where(F.size("words") > 1).select(F.explode(F.arrays_zip(F.col("words").alias("word"), followers.alias("next_word"))))
    pairs = pairs.select("col.*").where("next_word is not null")
    counts = pairs.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("cnt"))
    before = counts.groupBy("word").agg(F.sum("cnt").cast("double").alias("_before"))
    after = counts.groupBy("next_word").agg(F.sum("cnt").cast("double").alias("_after"))
    total = counts.agg(F.sum("cnt")).scalar()
    lift = F.col("cnt") * total.cast("double") / (F.col("_before") * F.col("_after"))
    return counts.join(before, "word").join(after, "next_word").select("word", "next_word", "cnt", lift.alias("lift"))


WORD_PAIR_COUNTS_SQL = """
WITH lines AS (
  SELECT list_filter(string_split(line, ' '), lambda w: w <> '') AS words FROM text_lines
), pairs AS (
  SELECT words[i] AS word, words[i + 1] AS next_word FROM (SELECT words, unnest(range(1, len(words))) AS i FROM lines)
), counts AS (SELECT word, next_word, count(*) AS cnt FROM pairs GROUP BY ALL)
SELECT word, next_word, cnt, CAST(cnt * sum(cnt) OVER () AS DOUBLE)
       / (sum(cnt) OVER (PARTITION BY word) * sum(cnt) OVER (PARTITION BY next_word)) AS lift
FROM counts
"""
