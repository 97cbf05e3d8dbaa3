"""Allow and block rules on hosts and paths, looked up by hash prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment; both empty without `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def url_verdicts(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """`pages` with `host`, `path`, `rule` and `verdict` for each `url`.

    `rules(host, path, verdict)` fit their host and its subdomains where the
    url's path starts with theirs. The longest fitting rule wins, then the one
    with the longer host, then `block`. Urls that no rule fits, NULL ones
    included, get a NULL `rule` and the verdict `otherwise`.

    Every distinct url is expanded into all pairs of a host suffix and a path
    prefix that are as long as those of some rule. Their digests meet those of the rules in an
    equality join on the first four bytes; full digests confirm. The work per
    url doesn't depend on the number of rules.
    """
    expression = F.concat("host", "path")
    rules = rules.select(
        F.col("host").alias("rule_host"),
        "verdict",
        expression.alias("rule"),
        F.length("path").alias("path_length"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.sha2(expression, 256).alias("rule_digest"),
    ).where("rule IS NOT NULL")
    # Lengths differ at most as often as the longest host and path of a rule have characters.
    lengths, sizes = map(sorted, rules.agg(F.collect_set("path_length"), F.collect_set("labels")).first())
    host, path = host_and_path(F.col("url"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.filter(F.array(*map(F.lit, sizes)).cast("array<int>"), lambda n: n <= F.size(labels)),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    matched = (
        pages.select("url")
        .where("url IS NOT NULL")
        .distinct()
        .select("url", host.alias("host"), path.alias("path"))
        .where("host != ''")
        .select("url", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("url", "suffix", F.explode("prefixes").alias("prefix"))
        .select("url", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest"))
        .join(rules, F.substring("digest", 1, 8) == F.substring("rule_digest", 1, 8))
        .where("digest = rule_digest")
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("n"), F.length("rule_host").alias("h"), "verdict", "rule")).alias("_best"))
        .select(F.col("url").alias("_url"), "_best")
    )
    return pages.join(matched, F.col("url") == F.col("_url"), "left").select(
        *(pages[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")),
        host.alias("host"),
        path.alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"),
    )
