"""URL filter: host and path rules first, then association rules mined from what they decided.

Pages that a rule decides are the labels. Frequent-pattern growth finds combinations of URL tokens
that go with one verdict; rules of enough support and confidence judge the remaining pages. URLs
of equal tokens are judged once, through an inverted index from token to rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pulseboard.llm.tables import kept, read_table

# (verdict, host, path): a rule fits its host, all subdomains, and paths that start with its path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next slash, question mark or hash; empty if none."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(after, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """Struct of the longest fitting rule (``rule`` and ``verdict``), or null."""
    fitting = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                      F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
               for verdict, h, p in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))]
    return F.coalesce(*fitting)


def url_tokens(host: Column, path: Column) -> Column:
    """Sorted distinct tokens: the domain's labels with their side, and path parts without digits."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.filter(F.split(path, "/"), lambda x: (x != "") & ~x.rlike("[0-9]")),
                        lambda x: F.concat(F.lit("path:"), x))
    return F.array_sort(F.array_distinct(F.concat(labels, parts)))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Rules (``tokens``, ``verdict``, ``confidence``, ``support``) from (``tokens``, ``verdict``).

    Rows without a verdict count against a rule too: a host of which only some paths are decided does not
    get their verdict as a whole.
    """
    baskets = labelled.select(F.array_compact(F.array_append(
        "tokens", F.concat(F.lit("="), "verdict"))).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT,
                     minConfidence=MIN_CONFIDENCE).fit(baskets).associationRules
    return (mined.where(F.element_at("consequent", 1).startswith("=")
                        & ~F.exists("antecedent", lambda x: x.startswith("=")))
            .select(F.array_sort("antecedent").alias("tokens"),
                    F.substring(F.element_at("consequent", 1), 2, 100).alias("verdict"),
                    "confidence", "support"))


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple = RULES,
               default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, replacing columns so named.

    Where no given rule fits, the fitting mined rule of the highest confidence decides, then the
    one of more tokens, more support, and ``block`` before ``allow``; without any, ``default``.
    Null URLs and URLs without ``://`` have an empty host and path and get ``default``.
    """
    judged = (pages.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
              .withColumn("__fit", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("rule", F.col("__fit.rule"))
              .withColumn("__tokens", url_tokens(F.col("host"), F.col("path"))))
    tokens = F.col("__tokens").alias("tokens")
    mined = kept(mine_rules(judged.select(tokens, F.col("__fit.verdict").alias("verdict"))), "urls")
    index = mined.select(F.explode("tokens").alias("token"), F.size("tokens").alias("size"),
                         F.struct("confidence", F.size("tokens").alias("size"), "support",
                                  "verdict", "tokens").alias("mined"))
    unknown = judged.where("__fit is null").select(tokens).distinct()
    decided = (unknown.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
               .groupBy("tokens", "mined").agg(F.count("*").alias("matched"))
               .where("matched = mined.size")
               .groupBy("tokens").agg(F.max("mined").alias("mined"))
               .select(F.col("tokens").alias("__tokens"), F.col("mined.verdict").alias("__mined")))
    return (judged.join(decided, "__tokens", "left")
            .withColumn("verdict", F.coalesce("__fit.verdict", "__mined", F.lit(default)))
            .drop("__tokens", "__fit", "__mined"))


def run_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
