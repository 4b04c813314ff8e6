"""Blocking web pages by URL rules, with decisions shared between aliases of a page.

Crawls meet one page under several URLs: redirects and canonical links say so. A
block rule that knows one of these URLs should hold for all of them.

Odd input: a NULL URL or one without ``://`` has an empty host and path, fits no rule
and is allowed. Repeated rows each get their verdict. NULL or empty HTML has no links.
Columns other than the id, the URL and the HTML are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SITE = r"(?s)^.*?://[^/?#]*"
# Links that declare another URL of the same page; each pattern's first group is the target.
ALIAS_LINKS = [
    r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
]


def host_of(url: Column) -> Column:
    """The host, with A-Z in lower case; empty if the URL is NULL or has no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or the fragment."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def same_form(url: Column) -> Column:
    """The URL without its fragment and with scheme and host in lower case, so that equal addresses are equal strings."""
    whole = F.regexp_replace(url, r"(?s)#.*", "")
    site = F.regexp_extract(whole, SITE, 0)
    return F.concat(F.translate(site, UPPER, LOWER), F.substr(whole, F.length(site) + 1))


def _without_dots(path: Column) -> Column:
    """A path that starts with ``/`` with its ``.`` and ``..`` steps taken."""
    def step(done: Column, part: Column) -> Column:
        return (F.when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
                .when(part == ".", done).otherwise(F.concat(done, F.array(part))))

    parts = F.split(F.substr(path, F.lit(2)), "/")
    # A last step of dots names a folder, whose path ends with a slash.
    parts = F.when(path.rlike(r"/\.\.?$"), F.concat(parts, F.array(F.lit("")))).otherwise(parts)
    return F.concat(F.lit("/"), F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/"))


def resolved(target: Column, base: Column) -> Column:
    """The absolute URL that a link's ``target`` means on the page ``base``, which has no fragment."""
    site, path = F.regexp_extract(base, SITE, 0), F.regexp_extract(base, URL, 2)
    folder = F.when(path == "", F.lit("/")).otherwise(F.regexp_replace(path, r"[^/]*$", ""))
    start, query = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)\?[^#]*", 0)
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(base, r"^[^:]*:", 0), target))
            .when(F.startswith(target, F.lit("/")), F.concat(site, _without_dots(start), query))
            .when(F.startswith(target, F.lit("?")), F.concat(site, path, query))
            .when(F.startswith(target, F.lit("#")), base)
            .otherwise(F.concat(site, _without_dots(F.concat(folder, start)), query)))


def rules_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """(host, path, action) from pairs such as ``("block", "example.com/en/")``.

    For short lists written in code; long ones are tables with the same columns.
    """
    rows = []
    for action, rule in rules:
        host, slash, path = rule.partition("/")
        rows.append(F.struct(F.lit(host).alias("host"), F.lit(slash + path).alias("path"), F.lit(action).alias("action")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct (host, path), for those that any fits.

    A rule fits its host and all subdomains, if the path starts with the rule's path.
    Of equally long rules an allow rule wins. The join key is the host's suffixes, so
    the work per URL does not depend on the number of rules.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = places.select("host", "path").distinct().withColumn("suffix", F.explode(suffixes))
    rules = rules.select(F.col("host").alias("suffix"), F.col("path").alias("start"), "action")
    best = F.max(F.struct(F.length(F.concat("suffix", "start")).alias("length"),
                          (F.col("action") == "allow").alias("allows"),
                          F.concat("suffix", "start").alias("rule"), "action"))
    return (asked.join(rules, "suffix").where(F.startswith("path", "start"))
            .groupBy("host", "path").agg(best.alias("best"))
            .select("host", "path", "best.rule", "best.action"))


def alias_edges(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(src, dst) of URLs that redirects or canonical links declare to be one page.

    URLs are compared in the form that ``same_form`` gives. Relative targets are
    resolved against the URL of their page.
    """
    targets = F.array(*[F.regexp_extract(html_col, pattern, 1) for pattern in ALIAS_LINKS])
    links = pages.where(F.col(html_col).isNotNull()).select(
        same_form(F.col(url_col)).alias("src"), F.explode(targets).alias("target")).where("target != ''")
    # In HTML, an ampersand in a link is written as an entity.
    links = links.withColumn("target", F.replace("target", F.lit("&amp;"), F.lit("&")))
    return links.select("src", same_form(resolved(F.col("target"), F.col("src"))).alias("dst")).where(
        F.contains(F.col("src"), F.lit("://")) & F.contains(F.col("dst"), F.lit("://")) & (F.col("src") != F.col("dst"))).distinct()


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """(page_id, host, path, rule, verdict) for each page.

    A page's own longest rule decides. Without one, its aliases decide: allowed if a
    rule explicitly allows one of them, else blocked if a rule blocks one of them.
    Pages that no rule reaches are allowed.
    """
    url = F.col(url_col)
    judged = pages.select(F.col(id_col).alias("page_id"), same_form(url).alias("url"),
                          host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.join(match_rules(judged, rules), ["host", "path"], "left")

    members = connected_components(alias_edges(pages, url_col, html_col))
    aliases = members.select("component", F.col("node").alias("url"), host_of(F.col("node")).alias("host"),
                             path_of(F.col("node")).alias("path"))
    ruled = aliases.join(match_rules(aliases, rules), ["host", "path"])
    # "allow" sorts before "block", so the smallest action gives explicit allows precedence.
    decisions = ruled.groupBy("component").agg(F.min("action").alias("shared"))
    shared = aliases.join(decisions, "component").select("url", "shared")
    return judged.join(shared, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("action", "shared", F.lit("allow")).alias("verdict"))
