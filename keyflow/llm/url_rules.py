"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host, which stands for all its subdomains too, and the beginning
of a path. Each distinct URL is expanded into the expressions that a rule could be
written as: the last labels of its host with the first folders of its path, in the
sizes that occur among the rules. A short prefix of each expression's SHA-256
digest is joined with those of the rules; whole digests and paths then confirm a
match, and the longest rule wins. The cost does not depend on the number of rules,
and pages of one busy URL are looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import stored
from keyflow.session import table_path

PREFIX_DIGITS = 8
DEFAULT_VERDICT = "allow"

RULES_SQL = """
SELECT * FROM VALUES
    ('net/', 'block'), ('example.net/en/', 'allow'), ('example.com/de/', 'block'), ('org/fr/', 'allow')
AS rules(rule, action)
"""

URL_VERDICTS_SQL = """
WITH rules(host, path, action) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), split AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages
), parts AS (
    SELECT page_id,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM split
), ranked AS (
    SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, r.action,
           row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC NULLS LAST, action DESC) AS place
    FROM parts p LEFT JOIN rules r
    ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
)
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict FROM ranked WHERE place = 1
"""


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page of ``pages`` may be used, by the address it came from."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return judge_urls(pages.select("page_id", "url"), spark.sql(RULES_SQL))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per row of ``pages``: ``page_id, host, path, rule, verdict``.

    ``rules`` has ``rule`` (host, then a path that begins with ``/``) and
    ``action``. A rule without a path covers its whole host. Of rules of the same
    length and written alike, ``block`` wins over ``allow``. A URL that no rule
    fits is allowed; a null URL or one without ``://`` has an empty host and path.
    """
    parts = pages.select("page_id", *url_parts(F.col("url")))
    folders = F.regexp_extract("path", "^(.*/)?", 0)
    rules = rules.select(
        "rule", "action", F.substring_index("rule", "/", 1).alias("host"), F.regexp_extract("rule", "/.*", 0).alias("path")
    )
    rules = rules.select("*", digest(F.col("host"), folders).alias("digest"), *size(F.col("host"), folders))
    # A few pairs of (labels, folders), however many rules there are.
    sizes = [(row["labels"], row["folders"]) for row in rules.select("labels", "folders").distinct().collect()]
    rules = rules.select("rule", "action", "digest", F.col("path").alias("start"), prefix("digest"))
    targets = parts.select("host", "path").distinct()
    expressions = targets.select("host", "path", F.explode(digests_of(sizes)).alias("digest")).withColumn(
        "prefix", prefix("digest")
    )
    fits = expressions.join(rules, ["prefix", "digest"]).filter(F.expr("startswith(path, start)"))
    best = fits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "action", "rule")).alias("best"))
    return (
        parts.join(stored(best, "url_rules"), ["host", "path"], "left")
        .select("page_id", "host", "path", "best.rule", F.coalesce("best.action", F.lit(DEFAULT_VERDICT)).alias("verdict"))
    )


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL."""
    rest = F.coalesce(F.regexp_extract(url, "(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, letters, letters.lower()).alias("host"), path.alias("path")


def size(host: Column, folders: Column) -> tuple[Column, Column]:
    """How many labels a host has, and how many folders a path begins with."""

    def count(text: Column, sign: str) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(sign)))

    return (count(host, ".") + 1).alias("labels"), count(folders, "/").alias("folders")


def digest(host: Column, folders: Column) -> Column:
    return F.sha2(F.concat(host, folders), 256)


def prefix(name: str) -> Column:
    return F.substring(name, 1, PREFIX_DIGITS).alias("prefix")


def digests_of(sizes: list[tuple[int, int]]) -> Column:
    """Digests of a URL's expressions in the given sizes, each once."""
    host, path = F.col("host"), F.col("path")
    own = size(host, path)
    choices = [
        F.when(
            (own[0] >= labels) & (own[1] >= folders),
            digest(
                F.substring_index(host, ".", -labels),
                F.concat(F.substring_index(path, "/", folders), F.lit("/")) if folders else F.lit(""),
            ),
        )
        for labels, folders in sizes
    ]
    return F.array_distinct(F.array_compact(F.array(*choices))) if choices else F.array().cast("array<string>")
