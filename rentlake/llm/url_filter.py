"""URL filter: explicit rules first, then trust and distrust spread over the link graph.

A rule names a host and a path prefix; it covers the host's subdomains and the longest
fitting rule decides. Hosts whose pages are mostly allowed by rules are trusted seeds, hosts
whose pages are mostly blocked are distrusted ones. Trust flows along links from host to
host (personalised PageRank), distrust flows back to the hosts that link there. A host that
no rule decides is blocked when its distrust outweighs its trust.

All steps are DataFrame expressions; ranks live in stored tables, one per iteration.

Defined cases: a null URL or one without ``://`` has an empty host and path, no rule and is
allowed. Pages without links, or a table without any, leave the seeds as they are.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.tables import stored

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
LINK = r"""(?i)href\s{0,9}=\s{0,9}["']?(?:https?:)?//([^/?#"'\s<>]+)"""

SMALLEST = 1e-300  # ranks below lose their digits and would never settle


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules such as ``("example.com/de/", "block")`` as ``rule_host, rule_path, rule, rule_verdict``."""
    rows = [(r[:r.index("/")], r[r.index("/"):], r, v) for r, v in rules]
    return spark.createDataFrame(rows, "rule_host string, rule_path string, rule string, rule_verdict string")


def with_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``.

    Rules are looked up once per distinct host, by each of its parent domains.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (pages.select("host").distinct().withColumn("rule_host", F.explode(parents)).join(rules, "rule_host")
               .groupBy(F.col("host").alias("_host"))
               .agg(F.collect_list(F.struct(F.length("rule").alias("size"), "rule", "rule_path", "rule_verdict")).alias("_rules")))
    own = F.array_max(F.filter("_rules", lambda r: F.startswith(F.col("path"), r["rule_path"])))
    return (pages.join(fitting, F.col("host") == F.col("_host"), "left").withColumn("_rule", own)
            .withColumn("rule", F.col("_rule.rule")).withColumn("rule_verdict", F.col("_rule.rule_verdict"))
            .drop("_host", "_rules", "_rule"))


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, share``: links between different hosts, as a share of the source's links."""
    targets = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1)))
    links = (pages.where(F.contains("html", F.lit("//"))).select(F.col("host").alias("source"), targets.alias("target"))
             .withColumn("target", lower_ascii(F.col("target"))).where("source <> '' AND source <> target")
             .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))
    total = links.groupBy(F.col("source").alias("_source")).agg(F.sum("n").alias("total"))
    back = links.groupBy(F.col("target").alias("_target")).agg(F.sum("n").alias("back_total"))
    return (links.join(total, links["source"] == total["_source"]).join(back, links["target"] == back["_target"])
            .select("source", "target", (F.col("n") / F.col("total")).alias("share"), (F.col("n") / F.col("back_total")).alias("back_share")))


def spread_trust(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``host, trust, distrust`` from seeds with the same columns, until the ranks settle.

    A verdict compares a host's own two ranks, however small they are, so every rank has to
    settle to within ``tolerance`` of itself; a host just reached keeps the passes going.
    """
    links = stored(links, "host-links")
    start = seeds.agg(F.sum("trust").alias("t"), F.sum("distrust").alias("d")).first()
    share = seeds.select("host", (F.col("trust") / (start["t"] or 1.0)).alias("trust"), (F.col("distrust") / (start["d"] or 1.0)).alias("distrust"))
    seeds = ranks = stored(share, "trust")
    none = F.lit(0.0)
    moving = True
    while moving:
        sent = ranks.join(links, ranks["host"] == links["source"]).select(
            F.col("target").alias("host"), (damping * F.col("trust") * F.col("share")).alias("trust"), none.alias("distrust"))
        returned = ranks.join(links, ranks["host"] == links["target"]).select(
            F.col("source").alias("host"), none.alias("trust"), (damping * F.col("distrust") * F.col("back_share")).alias("distrust"))
        seeded = seeds.select("host", ((1 - damping) * F.col("trust")).alias("trust"), ((1 - damping) * F.col("distrust")).alias("distrust"))
        new = stored(seeded.union(sent).union(returned).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")), "trust")
        before = ranks.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d"))
        moved = [F.abs(F.col(rank) - F.coalesce(old, none)) > tolerance * F.col(rank) + SMALLEST for rank, old in (("trust", "t"), ("distrust", "d"))]
        moving = not new.join(before, "host", "left").where(moved[0] | moved[1]).isEmpty()
        ranks = new
    return ranks


def judge_urls(pages: DataFrame, rules: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``page_id, url, html``."""
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    judged = with_rules(parts.drop("html"), rules)
    verdicts = judged.where("host <> ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("rule_verdict") == "allow").alias("good"), F.count_if(F.col("rule_verdict") == "block").alias("bad"))
    seeds = verdicts.select("host", (2 * F.col("good") > F.col("n")).cast("double").alias("trust"), (2 * F.col("bad") > F.col("n")).cast("double").alias("distrust"))
    ranks = spread_trust(seeds, host_links(parts)).select(F.col("host").alias("_host"), "trust", "distrust")
    doubtful = F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))
    verdict = F.coalesce("rule_verdict", F.when(doubtful, "block").otherwise("allow"))
    return (judged.join(ranks, F.col("host") == F.col("_host"), "left")
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every saved page by its URL."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return judge_urls(pages, rule_table(spark, RULES))
