"""URL rules against reference SQL and a plain model."""

from __future__ import annotations

import random

import duckdb
import pytest

from keyflow.llm.url_rules import URL_VERDICTS_SQL, judge_urls, page_verdicts


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW pages AS SELECT page_id, coalesce(url, '') AS url FROM '{data_root}/{folder}/pages.parquet'")
    got = page_verdicts(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, db.execute(URL_VERDICTS_SQL).fetchall()))


def fitting(host, path, rules):
    best = max(
        ((len(r), action, r) for r, action in rules
         if f".{host}".endswith(f".{r.partition('/')[0]}") and path.startswith(r[len(r.partition("/")[0]):])),
        default=(0, "allow", None),
    )
    return best[2], best[1]


def test_any_rules_match_a_plain_model(spark):
    rng = random.Random(4)

    def host():
        return ".".join(rng.choice("ab") for _ in range(rng.randrange(1, 5)))

    def path():
        return "".join("/" + rng.choice(["a", "b", "ab"]) for _ in range(rng.randrange(4))) + rng.choice(["", "/"])

    rules = list({host() + path(): rng.choice(["allow", "block"]) for _ in range(60)}.items())
    urls = {i: (host(), path()) for i in range(800)}
    pages = spark.createDataFrame([(i, f"x://{h}{p}?q/#") for i, (h, p) in urls.items()], "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(rules, "rule string, action string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
        i: (h, p, *fitting(h, p, rules)) for i, (h, p) in urls.items()
    }


def test_odd_urls(spark):
    urls = {
        1: None, 2: "", 3: "no scheme", 4: "http://", 5: "http://A.Example.NET", 6: "http://net/", 7: "http://net?x=/",
        8: "a://b://c.net/", 9: "http://" + "a." * 20_000 + "net/" + "x/" * 20_000, 10: "http://É.net/en/\n",
        11: "http://example.net/en/", 12: "http://notexample.net/en/",
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in urls.items()] + [(6, "http://net/", "")], "page_id long, url string, rule string")
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow")], "rule string, action string")
    got = judge_urls(pages, rules)
    verdicts = {r.page_id: r.verdict for r in got.collect()}
    assert {i for i, v in verdicts.items() if v == "block"} == {6, 9, 10, 12} and got.count() == 13
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).collect() == []
