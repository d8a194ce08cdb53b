"""URL filter: a rule list, and association rules mined from the pages that it judges.

Listed rules name a host with a path ("net/es/") and cover the host, its
subdomains and every path below; the longest rule decides.  Their verdicts are
the labels for all other pages: FP-growth finds combinations of URL tokens that
go with one verdict.  Rules are pruned by support and confidence, and by more
general rules that are as sure.  They are matched through an inverted index that
holds each rule under its rarest token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import stored
from tidemark.sources.tables import read_table

# (host, path, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
DEFAULT = "allow"
# Up to this many mined rules the index is sent to every executor; beyond it both sides are shuffled.
BROADCAST_RULES = 100_000

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty without "://" or for null."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.regexp_extract(url, _PARTS, 2)


def listed_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest listed rule that fits ``host`` and ``path``: a struct (size, rule, verdict), or null."""
    fits = []
    for host, path, verdict in rules:
        fit = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.struct(F.lit(len(host + path)).alias("size"), F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(fit, found))
    return F.array_max(F.array(*fits))


def url_tokens() -> Column:
    """Sorted distinct tokens of ``host`` and ``path``: domain ending, words of the host, words of the path.

    Numbers are left out: they name single pages.
    """
    host = F.transform(F.split("host", r"[.\-]"), lambda w: F.concat(F.lit("host:"), w))
    path = F.transform(F.split(F.lower("path"), r"[^\p{L}\p{N}]+"), lambda w: F.concat(F.lit("path:"), w))
    ending = F.array(F.concat(F.lit("ending:"), F.substring_index("host", ".", -1)))
    return F.array_sort(F.array_distinct(F.filter(F.concat(ending, host, path), lambda w: ~w.rlike(r":\d*$"))))


def mined_rules(labelled: DataFrame) -> DataFrame:
    """(tokens, verdict, confidence, support) learned from rows (tokens, verdict)."""
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("verdict:")).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"), "confidence", "support",
    )
    rules = stored(rules.where(~F.exists("tokens", lambda w: w.startswith("verdict:"))), "url-filter")
    # A rule is superfluous when one with fewer of its tokens is as sure of the same verdict.
    shorter = F.explode(F.transform("tokens", lambda w: F.array_remove("tokens", w)))
    general = rules.select(F.col("tokens").alias("fewer"), F.col("verdict").alias("v"), F.col("confidence").alias("c"))
    superfluous = (
        rules.withColumn("fewer", shorter)
        .join(general, "fewer")
        .where("v = verdict AND c >= confidence")
        .select("tokens", "verdict")
        .distinct()
    )
    return rules.join(superfluous, ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, confidence) of every row of ``pages``.

    ``rule`` is the listed rule, or null where a mined rule or, for want of
    one, ``DEFAULT`` decides; ``confidence`` belongs to the mined rule.  Repeated
    rows are judged alike, and columns other than ``page_id`` and ``url`` are ignored.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("listed", listed_rule(rules)).withColumn("tokens", url_tokens())
    judged = stored(judged, "url-filter")
    mined = mined_rules(judged.where("listed IS NOT NULL").select("tokens", F.col("listed.verdict").alias("verdict")))

    left = judged.where("listed IS NULL")
    frequency = left.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("uses"))
    index = (
        mined.withColumn("token", F.explode("tokens"))
        .join(frequency, "token")
        .groupBy("tokens", "verdict", "confidence", "support")
        .agg(F.min_by("token", F.struct("uses", "token")).alias("token"))
        .withColumnRenamed("tokens", "needed")
    )
    index = stored(index, "url-filter")
    if index.count() <= BROADCAST_RULES:
        index = F.broadcast(index)
    best = F.max(F.struct("confidence", "support", "verdict")).alias("mined")
    verdicts = (
        left.select("tokens").distinct()
        .withColumn("token", F.explode("tokens"))
        .join(index, "token")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("tokens")
        .agg(best)
    )
    return judged.join(verdicts, "tokens", "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "mined.verdict", F.lit(DEFAULT)).alias("verdict"),
        F.when(F.col("listed").isNull(), F.col("mined.confidence")).alias("confidence"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages``."""
    return judge_urls(read_table(spark, folder, "pages"))
