"""Allow and block lists for URLs, as joins of hashed host and path expressions.

A rule names a host and the beginning of a path. It fits that host and all
of its subdomains. Every URL is expanded into the host suffixes and directory
prefixes that a rule could name; these meet the rules in an equi-join on a
short hash, and the full digest and the exact path then confirm the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.session import table_path

# Rules of the page filter.
PAGE_RULES_SQL = """
VALUES ('com', '/', 'allow'),
       ('example.com', '/en/', 'block'),
       ('www.example.com', '/en/', 'allow'),
       ('net', '/es/', 'block'),
       ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _directory(path: Column) -> Column:
    """The path up to and including its last slash."""
    return F.regexp_extract(path, r"^(?s)(.*/)?", 0)


def _short_hash(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def _prepared_rules(rules: DataFrame) -> DataFrame:
    """One row per rule with its digest; of rules that differ only in verdict, block stays."""
    host = F.translate(F.col("host"), _UPPER, _LOWER)
    path = F.coalesce(F.col("path"), F.lit(""))
    return (rules.filter("host is not null and verdict is not null")
            .groupBy(host.alias("rule_host"), path.alias("rule_path"))
            .agg(F.max("verdict").alias("rule_verdict"))
            .withColumn("rule_digest", F.sha2(F.concat("rule_host", _directory(F.col("rule_path"))), 256))
            .withColumn("rule_hash", _short_hash(F.col("rule_digest"))))


def _expressions(rules: DataFrame) -> Column:
    """Digests of every host suffix joined with every directory prefix of ``_host`` and ``_path``.

    Suffixes and prefixes longer than the longest rule's cannot match and are
    left out, which also bounds the work on URLs with very many slashes.
    """
    labels, slashes = rules.agg(
        F.coalesce(F.max(_count(F.col("rule_host"), ".") + 1), F.lit(0)),
        F.coalesce(F.max(_count(F.col("rule_path"), "/")), F.lit(0))).first()
    suffix_counts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(_count(F.col("_host"), ".") + 1, F.lit(labels))))
    prefix_counts = F.sequence(F.lit(0), F.least(_count(F.col("_path"), "/"), F.lit(slashes)))
    suffixes = F.transform(suffix_counts, lambda k: F.call_function("substring_index", F.col("_host"), F.lit("."), -k))
    prefixes = F.transform(prefix_counts, lambda k: F.when(k == 0, "").otherwise(
        F.concat(F.call_function("substring_index", F.col("_path"), F.lit("/"), k), F.lit("/"))))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.sha2(F.concat(s, p), 256))))


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has the columns host, path and verdict (allow or block). Among
    the rules that fit, the longest host and path together wins, then the
    longest host. Without a fitting rule, ``rule`` is null and the verdict is
    ``default``. A null URL or one without ``://`` has an empty host and path.
    Each distinct URL is judged once, so a URL that fills much of the table
    costs no more than any other. Added columns replace columns of the same
    name. Rules with a null host or verdict are ignored; a null path is empty.
    """
    known = _prepared_rules(rules)
    names = ("host", "path", "rule", "verdict")
    rows = (urls.drop(*(n for n in names if n != url_col))
            .withColumns({"_host": url_host(F.col(url_col)), "_path": url_path(F.col(url_col))})
            .na.fill("", ["_host", "_path"]))
    fits = (rows.select("_host", "_path").distinct()
            .withColumn("digest", F.explode(_expressions(known)))
            .withColumn("hash", _short_hash(F.col("digest")))
            .join(known, F.col("hash") == F.col("rule_hash"))
            .filter("digest = rule_digest and startswith(_path, rule_path)"))
    rule = F.concat("rule_host", "rule_path")
    best = F.max_by(F.struct(rule.alias("rule"), F.col("rule_verdict").alias("verdict")),
                    F.struct(F.length(rule), F.length("rule_host"), rule))
    judged = (fits.groupBy(F.col("_host").alias("_fit_host"), F.col("_path").alias("_fit_path"))
              .agg(best.alias("_best")))
    return (rows.join(judged, (F.col("_host") == F.col("_fit_host")) & (F.col("_path") == F.col("_fit_path")), "left")
            .withColumns({"host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_best.rule"),
                          "verdict": F.coalesce("_best.verdict", F.lit(default))})
            .drop("_host", "_path", "_fit_host", "_fit_path", "_best"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page by the page rules."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, spark.sql(PAGE_RULES_SQL)).select("page_id", "host", "path", "rule", "verdict")
