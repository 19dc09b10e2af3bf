"""Allow or block URLs using host and path rules, scaling to any number of rules.

Reversing a host's labels makes each parent domain a prefix: ``net.example.www.`` starts with
``net.``. One range join can then match a URL to the rule hosts it falls under, and a second matches
its path to those hosts' path prefixes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    struct,
)

from degreewatch.llm.prefix_join import prefix_join
from degreewatch.llm.tables import read_corpus_table
from degreewatch.llm.urls import extract_host, lower_ascii_column, extract_path
from degreewatch.session import materialize

RULE_SCHEMA = "verdict STRING, host STRING, path STRING"
CRAWL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict`` for each row's ``url``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains when its path is a
    prefix of the URL's. The longest rule wins; ties go to the longer host, then to a block rule.
    If none matches, ``rule`` is null and matching is retried on the normalized URL: no userinfo,
    port or trailing dot, and ``/`` for an empty path. If that also fails, ``default`` applies.

    A null URL, or one without ``://``, has an empty host and path. Rules with a null are ignored.
    Duplicate rows get the same verdict, URL length is unlimited, and empty input gives empty output.
    """
    added_columns = ["host", "path", "rule", "verdict"]
    parsed = pages.drop(*added_columns).select(
        struct("*").alias("row"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    winning_rules = materialize(
        _select_winning_rules(parsed.select("host", "path").distinct(), _keyed(rules))
    )
    with_verdicts = parsed.join(winning_rules, ["host", "path"], "left").fillna(
        {"verdict": default}
    )
    return with_verdicts.select("row.*", *added_columns)


def _keyed(rules: DataFrame) -> DataFrame:
    """Drop rules that cannot match, deduplicate, and add ``domain`` and ``prefix`` join keys."""
    return materialize(
        rules.dropna(subset=["verdict", "host", "path"])
        .where("host NOT RLIKE '[/?#]' AND path NOT RLIKE '[?#]'")
        .groupBy(lower_ascii_column(col("host")).alias("host"), "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("domain", _reverse_host(col("host")))
        .selectExpr(
            "domain",
            "domain || '#' || path AS prefix",
            "host || path AS rule",
            "verdict",
        )
    )


def _select_winning_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and ``verdict`` for each URL that matches a rule."""
    normalized_host = regexp_replace("host", r"^.*@|\.?(:\d*)?\z", "")
    raw_url = struct("host", "path")
    normalized_url = struct(
        normalized_host.alias("host"), expr("IF(path = '', '/', path) AS path")
    )
    variants = urls.withColumn(
        "form", explode(array_distinct(array(raw_url, normalized_url)))
    )
    # Append the rest of the URL to each join key so keys are unique and ranges can be balanced.
    by_host = variants.withColumn(
        "key", concat(_reverse_host(col("form.host")), "form.path")
    )
    domain_matches = prefix_join(by_host, rules.selectExpr("domain AS prefix"))
    by_path = domain_matches.withColumn(
        "key", expr("prefix || '#' || form.path || '?' || host")
    )
    rule_matches = prefix_join(by_path.drop("prefix"), rules).join(rules, "prefix")
    precedence = struct(
        (col("form") == raw_url).alias("as_written"),
        length("rule"),
        length("domain"),
        "rule",
        "verdict",
    )
    best_matches = rule_matches.groupBy("host", "path").agg(
        F.max(precedence).alias("best")
    )
    return best_matches.selectExpr(
        "host", "path", "IF(best.as_written, best.rule, NULL) AS rule", "best.verdict"
    )


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under the crawl rules."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.createDataFrame(CRAWL_RULES, RULE_SCHEMA)).drop(
        "url"
    )
