import re

import pytest
from pyspark.sql.functions import col, lit

from caseledger.llm.url_filter import BloomFilter, canonical_url, filter_urls
from caseledger.schemas import LONG, STRING, build_schema
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_rows, collect_tuples

RULE = build_schema(host=STRING, path=STRING, verdict=STRING)
RULES = [
    ("net", "/", "block"),
    ("Example.net", "/en/", "allow"),
    ("example.com", "/de", "block"),
    ("example.org", None, "allow"),
    ("example.org", "", "block"),
    (None, "/", "block"),
    ("com", "/", "maybe"),
]

LONG_HOST = "a." * 5000 + "net"
LONG_PATH = "/" * 9000

# Each case is an input URL followed by its expected host, path, matched rule and verdict.
CASES = [
    (
        "https://A.Example.NET/en/1?x=/de/#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://counterexample.net/en/", "counterexample.net", "/en/", "net/", "block"),
    ("http://example.net?/", "example.net", "", None, "allow"),
    ("http://magnet/", "magnet", "/", None, "allow"),
    ("http://example.com/demo", "example.com", "/demo", "example.com/de", "block"),
    ("http://example.com/d", "example.com", "/d", None, "allow"),
    ("http://example.org", "example.org", "", "example.org", "block"),
    ("x://É.test/a://b.net/\n", "É.test", "/a://b.net/\n", None, "allow"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/", "block"),
]


def pages(spark, urls):
    rows = [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)]
    return make_df(spark, build_schema(page_id=LONG, url=STRING), rows)


@pytest.fixture
def rules(spark):
    return make_df(spark, RULE, [dict(zip(RULE.names, rule)) for rule in RULES])


def test_longest_matching_rule_takes_precedence(spark, rules):
    verdicts_df = filter_urls(
        with_conflicting_columns(pages(spark, [c[0] for c in CASES]), "host", "key"),
        rules,
    )
    actual = collect_tuples(
        verdicts_df, "page_id", "url", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == CASES
    assert not re.search(
        "Python|Pandas|MapInArrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )


def test_equivalent_urls_have_same_canonical_form(spark):
    equivalent_urls = [
        "HTTPS://me@WWW.Site.test:443/a//b/?z=1&utm_source=x&a=2#top",
        "ftp://site.test/a/b?a=2&z=1",
    ]
    result_df = pages(spark, [*equivalent_urls, "none"]).select(
        canonical_url(col("url")).alias("url")
    )
    assert collect_tuples(result_df, "url") == [
        (None,),
        ("site.test/a/b?a=2&z=1",),
        ("site.test/a/b?a=2&z=1",),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr("string(id) AS key", "id")
    candidates_df = BloomFilter.of(keys_df.where("id < 20000")).possible_hits(keys_df)
    assert candidates_df.where("id < 20000").count() == 20_000
    assert 0 < candidates_df.where("id >= 20000").count() < 200


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark, rules):
    urls = [f"http://site.test/{n}" for n in range(2000)] + ["http://example.net/en/"]
    blocklist_df = pages(spark, [None, *(f"{url}#again" for url in urls[::2] * 2)])
    verdicts_df = filter_urls(pages(spark, urls), rules, blocklist_df, bits_per_key=0.1)
    actual = collect_tuples(verdicts_df, "page_id", "verdict", "listed")
    expected = [
        (n, "allow", False) if n % 2 else (n, "block", True) for n in range(2000)
    ]
    assert actual == [*expected, (2000, "allow", True)]


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark, rules):
    duplicates_df = pages(spark, ["http://a.net/"] * 3).withColumn(
        "page_id", lit(None).cast("long")
    )
    assert (
        collect_tuples(filter_urls(duplicates_df, rules), "page_id", "verdict")
        == [(None, "block")] * 3
    )
    empty_df = pages(spark, [])
    assert (
        collect_tuples(filter_urls(duplicates_df, rules.limit(0), empty_df), "verdict")
        == [("allow",)] * 3
    )
    assert collect_rows(filter_urls(empty_df, rules)) == []
