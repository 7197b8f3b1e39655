"""URL filter: host rules first, then path templates learned from what the rules decide.

A rule names a host and the start of a path, and allows or blocks it together
with all subdomains; the longest fitting rule wins.  URLs that a rule decides
are the labelled examples for the others.  Per host, path segments that vary
(numbers, codes and values that are rare at their place) become a wildcard, so
that many URLs share one template.  The templates form a tree; a branch whose
labels look statistically like its parent's is merged with it.  A URL that no
rule fits is blocked if the smoothed share of blocked examples in its branch
reaches a threshold; what a rule says of one part of a host decides nothing
about parts without examples, which are allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.llm.common import ascii_lower, stored
from caremap.tables import read_table


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"),
         Rule("org", "/fr/", "allow"))


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else ''."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct of name and verdict of the longest rule that fits, or NULL."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return F.coalesce(*[
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))) for r in ordered],
        F.lit(None).cast("struct<name:string,verdict:string>"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id", url_col: str = "url",
               rare_share: float = 0.02, min_urls: int = 20, prior_weight: float = 4.0, similar: float = 1.96,
               block_at: float = 0.5) -> DataFrame:
    """Host, path, rule and verdict of every row of ``pages``.

    A segment is variable if it holds a digit, or if at its place in the
    host's paths, seen in at least ``min_urls`` URLs, it makes up less than
    ``rare_share`` of them.  A branch is merged with its parent (the template
    without its last segment) unless its share of blocked examples differs by
    more than ``similar`` standard errors.  Shares are smoothed with
    ``prior_weight`` examples at the parent's share, and the parent's with as
    many at half of ``block_at``, so that a branch without examples is allowed.

    NULL URLs and those without ``://`` have empty host and path and are
    judged as the host '' is; rows that occur repeatedly are judged alike; an
    empty table gives an empty result.  Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    # A page's template depends on its host and path alone: work on counts of those from here on.
    paths = stored(rows.groupBy("host", "path").agg(F.count(F.lit(1)).alias("urls"))
                   .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)), "url-paths")
    placed = (paths.select("host", "path", "urls", F.posexplode(F.split(F.expr("substr(path, 2)"), "/")).alias("depth", "segment"))
              .withColumn("fixed", ~F.col("segment").rlike("[0-9]")))
    counts = placed.filter("fixed").groupBy("host", "depth", "segment").agg(F.sum("urls").alias("n"))
    places = placed.groupBy("host", "depth").agg(F.sum("urls").alias("all_n"))
    kept = (counts.join(places, ["host", "depth"])
            .filter((F.col("all_n") < min_urls) | (F.col("n") >= rare_share * F.col("all_n")))
            .select("host", "depth", "segment", F.lit(True).alias("keep")))
    marked = placed.join(kept, ["host", "depth", "segment"], "left")
    general = F.when(F.col("keep"), F.col("segment")).otherwise(F.lit("*"))
    steps = F.array_sort(F.collect_list(F.struct("depth", general.alias("step"))))
    templates = stored(marked.groupBy("host", "path").agg(steps.alias("steps"))
                       .select("host", "path", F.col("steps.step").alias("steps"))
                       .join(paths, ["host", "path"]), "url-templates")
    blocked = F.sum(F.when(F.col("rule.verdict") == "block", F.col("urls")).otherwise(0)).alias("bad")
    labelled = F.sum(F.when(F.col("rule").isNotNull(), F.col("urls")).otherwise(0)).alias("n")
    leaf = templates.select("host", "rule", "urls", "steps")
    parent_of = F.expr("slice(steps, 1, greatest(size(steps) - 1, 0))")
    branches = leaf.groupBy("host", "steps").agg(blocked, labelled).withColumn("parent", parent_of)
    parents = branches.groupBy("host", "parent").agg(F.sum("bad").alias("p_bad"), F.sum("n").alias("p_n"))
    k = F.lit(prior_weight)
    scored = (branches.join(parents, ["host", "parent"])
              .withColumn("p_share", (F.col("p_bad") + k * F.lit(block_at / 2)) / (F.col("p_n") + k))
              .withColumn("error", F.sqrt(F.col("p_share") * (1 - F.col("p_share")) / F.greatest("n", F.lit(1))))
              .withColumn("own", F.abs(F.col("bad") / F.greatest("n", F.lit(1)) - F.col("p_share"))
                          > F.lit(similar) * F.col("error"))
              .withColumn("share", F.when((F.col("n") > 0) & F.col("own"),
                                          (F.col("bad") + k * F.col("p_share")) / (F.col("n") + k))
                          .otherwise(F.col("p_share")))
              .select("host", "steps", "share"))
    learned = F.when(F.col("share") >= block_at, "block").otherwise("allow")
    verdicts = (templates.join(scored, ["host", "steps"])
                .select("host", "path", F.col("rule.name").alias("rule"),
                        F.coalesce(F.col("rule.verdict"), learned).alias("verdict"),
                        F.concat(F.lit("/"), F.array_join("steps", "/")).alias("template"), "share"))
    return rows.join(verdicts, ["host", "path"]).select("id", "host", "path", "rule", "verdict", "template", "share")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, tables_dir, "pages")).withColumnRenamed("id", "page_id")
