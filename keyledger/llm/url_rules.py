"""Allow and block decisions for URLs, carried over redirects and canonical links.

A rule names a host, which includes its subdomains, and how the path begins.
URLs without a rule take the decision of the pages they are joined to by
redirects and canonical links: allow, if a joined URL is allowed by a rule,
else block, if one is blocked, else allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.components import connected_components
from keyledger.operators.stored import stored

CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """After the first ``://`` up to the path, query or fragment; A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule is a host and the path's beginning."""
    found = F.when(F.lit(False), "")
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = found.when(fits, rule)
    return found


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule and verdict of each page (page_id, url, html).

    ``rules`` maps rules such as ``example.org/es/`` to allow or block. Null
    URLs, and those without ``://``, have an empty host and path, fit no rule
    and are allowed. Repeated pages are judged as often as they come.
    """
    decision = F.when(F.lit(False), "")
    for rule, verdict in rules.items():
        decision = decision.when(F.col("rule") == rule, verdict)

    def ruled(df: DataFrame) -> DataFrame:
        with_parts = df.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
        return with_parts.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules)).withColumn("verdict", decision)

    linked = pages.where(F.col("html").rlike("(?i)canonical|refresh"))
    targets = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    edges = linked.select(F.col("url").alias("a"), F.explode(targets).alias("target")).where("target != '' and a is not null")
    root = F.regexp_extract("a", r"^([^/?#]*://[^/?#]*)", 1)
    absolute = (
        F.when(F.col("target").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(F.regexp_extract("a", "^([^:]*:)", 1), "target"))
        .when(F.col("target").startswith("/"), F.concat(root, "target"))
        .otherwise(F.concat(F.regexp_extract("a", r"^([^?#]*/)", 1), "target"))
    )
    groups = connected_components(edges.select("a", absolute.alias("b")))
    known = ruled(groups.withColumnRenamed("node", "url")).where("verdict is not null")
    allowed = F.min("verdict")  # allow comes before block
    inherited = stored(
        groups.join(known.groupBy("component").agg(allowed.alias("inherited")), "component").select(
            F.col("node").alias("alias"), "inherited"
        ),
        "url_decisions",
    )
    judged = ruled(pages.select("page_id", "url"))
    if inherited.isEmpty():
        return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    # A URL that has a rule needs no join: a key of its own keeps such rows spread out.
    key = F.when(F.col("rule").isNull() & F.col("url").isNotNull(), F.col("url")).otherwise(F.concat(F.lit("\x00"), F.col("page_id")))
    return (
        judged.withColumn("alias", key)
        .join(inherited, "alias", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"))
    )
