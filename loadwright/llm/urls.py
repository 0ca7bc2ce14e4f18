"""URL filter: written rules first, then a tree of path templates per host.

Written rules judge the URLs that they fit. The rest are judged by the company
they keep: a URL counts as bad if its host or path names unwanted content, or if
the quality rules reject its page's main text. Each host's paths form a tree of
templates: rare segments, such as numbers and titles, become wildcards; frequent
ones that are no better or worse than usual join them, and those that differ
become up to two branches: one of segments that are bad enough to block, one of
the others. A template is blocked if its own labels say so: its share of bad URLs,
smoothed towards a usual share below the threshold, must reach it. A directory
that a rule decides as a whole says nothing about the ones beside it.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.html import extract_texts, learn_weights
from loadwright.llm.quality import BASE_RULES, MORE_RULES, rejected_by
from loadwright.session import checkpoint_root

#: Segments of a path that get levels of their own; the rest share the last one.
DEPTH = 3
#: A segment is a branch if it has so many URLs and such a share of its siblings.
BRANCH_ROWS, BRANCH_SHARE = 20, 0.02
#: Squared z value from which a branch differs from the usual (99 %).
DIFFERS = 6.63
#: Share of bad URLs to assume without labels, its weight in URLs, and the share
#: that blocks a template.
USUAL, SMOOTHING, BLOCKED_SHARE = 0.25, 10.0, 0.5
#: Names of pornography, gambling and drug sales, anywhere in a URL; and words that
#: tell as much in a host, but not in a path (``/adult-education/``).
UNWANTED = r"(?i)porn|casino|viagra|(?<![a-z])(?:xxx|escorts|gambling|betting|poker)(?![a-z])"
UNWANTED_HOSTS = r"(?<![a-z])(?:adult|sex|bets?|pills|ads)(?![a-z])"


@dataclass(frozen=True)
class UrlRule:
    """``block`` or allow a host and its subdomains below a path: ``host/path``."""

    block: bool
    pattern: str

    @property
    def directory(self) -> str:
        """The directory below the host that the rule decides as a whole, else empty."""
        below = self.pattern.partition("/")[2]
        return f"/{below}" if below.endswith("/") else ""

    def fits(self, host: Column, path: Column) -> Column:
        name, _, below = self.pattern.partition("/")
        return (((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{below}"))


RULES = (UrlRule(False, "com/"), UrlRule(True, "example.com/en/"),
         UrlRule(False, "www.example.com/en/"), UrlRule(True, "net/es/"), UrlRule(True, "net/fr/"))


def host_of(url: Column) -> Column:
    """Host in lower case (ASCII letters only); empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """(pattern, block) of the longest rule that fits, else NULL; ties: block."""
    found = F.lit(None).cast("struct<pattern:string,block:boolean>")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.block)):
        found = F.when(rule.fits(host, path), F.struct(
            F.lit(rule.pattern).alias("pattern"), F.lit(rule.block).alias("block"))
        ).otherwise(found)
    return found


def names_unwanted(host: Column, path: Column) -> Column:
    return host.rlike(UNWANTED) | host.rlike(UNWANTED_HOSTS) | path.rlike(UNWANTED)


def label_urls(pages: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """page_id, host, path, rule and ``bad`` (0, 1 or NULL: unknown) of each row of ``pages``.

    The longest fitting rule decides, then an unwanted name, then the text of the
    page. Only texts that decide are extracted; without html they say nothing.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    no_text = F.lit(None).cast("string").alias("text")
    rows = pages.select("page_id", "url", no_text)
    if "html" in pages.columns:
        by_text = (longest_rule(host, path, rules).isNull() & ~names_unwanted(host, path)
                   & F.col("html").isNotNull())
        rows = (extract_texts(pages.where(by_text), learn_weights(pages))
                .unionByName(pages.where(~by_text).select("page_id", "url", no_text)))
    poor = rejected_by(F.col("text"), [*BASE_RULES, *MORE_RULES]).isNotNull()
    return (rows.select("page_id", host.alias("host"), path.alias("path"),
                        F.when(F.col("text").isNotNull(), poor).alias("poor"))
            .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
            .withColumn("bad", F.coalesce(
                "rule.block", F.when(names_unwanted(F.col("host"), F.col("path")), True), "poor"
            ).cast("int")).drop("poor"))


def _branches(rows: DataFrame) -> DataFrame:
    """Branch names of the frequent segments that differ from the usual share."""
    node = ["host", "template"]
    counts = (rows.where(F.col("segment").isNotNull()).groupBy(*node, "segment")
              .agg(F.count(F.lit(1)).alias("n"), F.count("bad").alias("labelled"),
                   F.sum("bad").alias("wrong")))
    siblings = counts.groupBy(*node).agg(F.sum("n").alias("all"))
    off = F.col("wrong") / F.col("labelled") - USUAL
    noise = F.lit(USUAL * (1 - USUAL)) / F.col("labelled")
    different = (counts.join(siblings, node)
                 .where((F.col("n") >= BRANCH_ROWS) & (F.col("n") >= BRANCH_SHARE * F.col("all"))
                        & (F.col("labelled") > 0) & (off * off > DIFFERS * noise))
                 .withColumn("side", F.col("wrong") / F.col("labelled") >= BLOCKED_SHARE))
    # at most 1 / BRANCH_SHARE segments of a node are frequent enough
    names = different.groupBy(*node, "side").agg(
        F.sort_array(F.collect_list("segment")).alias("segments"))
    return names.select(*node, F.explode("segments").alias("segment"),
                        F.array_join("segments", "|").alias("branch"))


def path_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to ``urls``, which have host, path and a 0/1/NULL ``bad``."""
    checkpoint_root(urls.sparkSession)
    rows = urls.withColumn("template", F.lit(""))
    for level in range(DEPTH):
        segments = F.split(F.substr("path", F.lit(2)), "/", DEPTH)
        segment = F.when(F.col("path") != "", F.get(segments, F.lit(level)))
        # each level reads its rows twice
        rows = rows.withColumn("segment", segment).checkpoint()
        branch = F.coalesce("branch", F.when(F.col("segment").isNotNull(), F.lit("*")))
        rows = (rows.join(_branches(rows), ["host", "template", "segment"], "left")
                .withColumn("template", F.concat_ws("/", "template", branch))
                .select(*urls.columns, "template"))
    return rows


def judge_templates(urls: DataFrame) -> DataFrame:
    """Templates of ``urls`` with ``share`` (smoothed share of bad URLs) and ``blocked``."""
    share = ((F.coalesce(F.sum("bad"), F.lit(0)) + SMOOTHING * USUAL)
             / (F.count("bad") + SMOOTHING))
    return (urls.groupBy("host", "template").agg(share.alias("share"))
            .withColumn("blocked", F.col("share") >= BLOCKED_SHARE))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and template of each row of ``pages``.

    ``pages`` has page_id, url and, where known, html. The longest fitting rule
    decides; the templates of a host judge its other URLs, and learn from all labels
    of ``label_urls``. Directories that a rule decides as a whole are templates of
    their own, and URLs whose template has no labels are allowed. A NULL url has an
    empty host and path. Repeated rows are judged alike; an empty table gives an
    empty result.
    """
    checkpoint_root(pages.sparkSession)
    # read twice below; texts are extracted once
    ruled = label_urls(pages, rules).checkpoint()
    directory = F.lit(None).cast("string")
    for rule in sorted((r for r in rules if r.directory), key=lambda r: len(r.directory)):
        directory = F.when(rule.fits(F.col("host"), F.col("path")), rule.directory).otherwise(directory)
    inside = ruled.withColumn("template", directory).where("template IS NOT NULL")
    placed = path_templates(ruled.where(directory.isNull())).unionByName(inside).checkpoint()
    verdict = F.when(F.coalesce("rule.block", "blocked"), "block").otherwise("allow")
    return (placed.join(judge_templates(placed), ["host", "template"])
            .select("page_id", "host", "path", F.col("rule.pattern").alias("rule"),
                    verdict.alias("verdict"), "template"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
