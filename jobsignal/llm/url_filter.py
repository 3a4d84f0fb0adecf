"""URL filter: judge URLs by host and path rules, found through short hash prefixes.

A rule names a host and a path. It fits a URL whose host is that host or a subdomain of it and
whose path starts with the rule's path. Each URL is expanded into every (host suffix, path prefix)
expression that a rule could have; expressions and rules meet in an equi-join on 32 bits of their
digest, the full digest confirms the match, and the longest rule decides.

Path prefixes are cut only at lengths that occur among the rules, which the plan reads from the
rules themselves, so the expansion follows the rules and not the length of the URLs.

Defined cases: a null URL, or one without ``://``, has an empty host and path and meets no rule; a
URL that no rule fits gets the default verdict; rules with a null part are ignored; of several
rules of one length the block wins; repeated rows are judged alike; other columns stay, whatever
their names, except that ``host``, ``path``, ``rule`` and ``verdict`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
PREFIX_DIGITS = 8
RULE_SCHEMA = "host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws(" ", host, path), 256)


def host_suffixes(host: Column) -> Column:
    """The host and every parent domain of it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """``pages`` with the columns host, path, rule (host and path of the rule that decided, or
    null) and verdict."""
    placed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    given = rules.select("host", "path", "verdict").dropna().distinct().select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.length("path").alias("cut"),
        digest(F.col("host"), F.col("path")).alias("rule_digest"),
    ).withColumn("prefix", F.left("rule_digest", F.lit(PREFIX_DIGITS)))
    cuts = given.agg(F.sort_array(F.collect_set("cut")).alias("cuts"))

    # Each distinct address is looked up once; a popular one is then joined back to its rows.
    addresses = placed.select("host", "path").distinct().withColumn("cuts", cuts.scalar())
    expressions = (
        addresses.select("host", "path", F.explode(host_suffixes(F.col("host"))).alias("suffix"), "cuts")
        .select("host", "path", "suffix", F.explode(F.filter("cuts", lambda n: n <= F.length("path"))).alias("cut"))
        .withColumn("digest", digest(F.col("suffix"), F.left("path", F.col("cut"))))
        .withColumn("prefix", F.left("digest", F.lit(PREFIX_DIGITS)))
        .select("host", "path", "digest", "prefix")
    )
    best = (
        expressions.join(given, "prefix")
        .filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "verdict", "rule")).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    return (
        placed.drop("rule", "verdict")
        .join(best, ["host", "path"], "left")
        .select(
            *[F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
            "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"),
        )
    )
