"""Judge URLs against allow and block rules by hashed host and path expressions.

A rule names a host and a path prefix; it covers the host, all of its
subdomains and every path that starts with the prefix. Comparing each URL with
each rule would not scale, so every URL is expanded into the expressions that
some rule could equal (host suffixes times path prefixes), the expressions are
joined to the rules on a short hash prefix, and the full digest confirms each
hit. Only expression shapes that occur among the rules (numbers of host labels,
path lengths) are generated, so long hosts and paths stay cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_HEX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _hashed(df: DataFrame, expression: str) -> DataFrame:
    digest = F.sha2(F.col(expression), 256)
    return df.withColumn("digest", digest).withColumn("prefix", F.substring("digest", 1, PREFIX_HEX_DIGITS))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict per row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest rule that fits
    wins; among equally long ones the one with the longer host, and ``block``
    over ``allow`` for the same rule given twice. Returns ``page_id, host, path,
    rule, verdict``: ``rule`` is host and path of the winner, null when none
    fits, and then the verdict is ``default``. Null URLs and URLs without
    ``://`` have an empty host and path. Repeated rows are each judged; other
    columns are ignored; an empty rule table gives everything the default.
    """
    rules = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                          "verdict").where("host is not null and verdict is not null"))
    shapes = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
                       F.collect_set(F.length("path")).alias("lengths")).first()
    listed = _hashed(rules.withColumn("rule", F.concat("host", "path")), "rule")
    parsed = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    places = parsed.select("host", "path").distinct()
    counts = F.array(*[F.lit(n) for n in sorted(shapes.labels)]).cast("array<int>")
    lengths = F.array(*[F.lit(n) for n in sorted(shapes.lengths)]).cast("array<int>")
    expressions = (
        places.withColumn("labels", F.split("host", r"\."))
        .withColumn("count", F.explode(counts)).where("count <= size(labels)")
        .withColumn("suffix", F.expr("array_join(slice(labels, -count, count), '.')"))
        .withColumn("taken", F.explode(lengths)).where("taken <= length(path)")
        .withColumn("expression", F.expr("concat(suffix, left(path, taken))"))
        .select("host", "path", "expression"))
    order = F.struct(F.length("rule"), F.length("rule_host"), "rule", "verdict")
    best = (
        _hashed(expressions, "expression")
        .join(listed.select("prefix", F.col("digest").alias("rule_digest"), "rule", F.col("host").alias("rule_host"),
                            "verdict"), "prefix")
        .where("digest = rule_digest")
        .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best")))
    return parsed.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
