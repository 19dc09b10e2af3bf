"""The range join selects the same URL rule as a brute-force search."""

from itertools import product
from random import Random

from degreewatch.llm.url_filter import (
    CRAWL_RULES,
    RULE_SCHEMA,
    apply_url_rules,
    url_verdicts,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import run_reference_sql, make_df, with_clashing_columns


def get_url_verdicts(spark, urls, rules, **options):
    pages_df = with_clashing_columns(
        make_df(spark, [(url,) for url in urls], "url STRING")
    )
    rows = apply_url_rules(
        pages_df, make_df(spark, rules, RULE_SCHEMA), **options
    ).collect()
    assert len(rows) == len(urls)
    return {row.url: (row.host, row.path, row.rule, row.verdict) for row in rows}


def test_url_parsing_and_rule_matching_edge_cases(spark):
    long_path = "/en/" + "x" * 200_000
    expected = {
        "HTTP://M.Example.NET/en/A?q=/#f": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://É.internet/?http://a.net/": ("É.internet", "/", None, "allow"),
        "http://a.net?x=/": ("a.net", "", None, "block"),
        "http://me@example.com.:80/de/": ("me@example.com.:80", "/de/", None, "block"),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        get_url_verdicts(
            spark, [*expected, *expected], [*CRAWL_RULES, ("block", None, "/")]
        )
        == expected
    )


def test_nested_rules_match_brute_force(spark):
    rng = Random(1)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(["a", "ab", "a-é"], repeat=n)
    ]
    paths = [
        "/" + "".join(chars) for n in range(4) for chars in product("x/😀", repeat=n)
    ]
    verdicts = ["allow", "block"]
    rules = [
        tuple(map(rng.choice, (verdicts, hosts, ["", *paths]))) for _ in range(250)
    ]
    expected = {}
    for host, path in product(hosts, paths):
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        best_match = max(matching_rules, default=(0, 0, None, "block"))
        expected[f"ftp://{host}{path}"] = (host, path, *best_match[2:])
    assert get_url_verdicts(spark, list(expected), rules, default="block") == expected


def test_empty_tables(spark):
    assert get_url_verdicts(spark, [], CRAWL_RULES) == {}
    assert get_url_verdicts(spark, ["x://a.net/"], []) == {
        "x://a.net/": ("a.net", "/", None, "allow")
    }


def test_url_verdicts_match_reference_sql_on_sample(spark, sample_dir):
    assert_same_rows(
        url_verdicts(spark, sample_dir), run_reference_sql("url_verdicts", sample_dir)
    )
