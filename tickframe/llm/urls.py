"""URL filtering by listed rules and by association rules mined from labelled URLs.

Listed rules name a host (with all its subdomains) and the beginning of a path; the longest that fits a
URL decides it. URLs that no listed rule fits are judged by what the labelled ones have in common:
FP-growth finds the token combinations that occur often together with a verdict, and those with enough
support and confidence become rules. An inverted index from token to rule finds the rules whose tokens
a URL all has; the most confident one decides, and without any the URL is allowed.

URLs without a label take part in the mining, so a combination is confident only if most URLs that have
it, labelled or not, carry the verdict.

Everything runs on DataFrame operations. A URL has one token for each of a fixed set of places (top-level
name, domain, site, subdomain, first folder, page type, query key), which bounds the combinations.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.storage import read_corpus_table, stored

#: Listed rules: (host, beginning of the path, verdict).
HOST_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.6
BLOCK, ALLOW = "block", "allow"
_LABEL = "verdict="


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-cased; else empty."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = HOST_RULES) -> Column:
    """Struct ``rule, verdict`` of the longest listed rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of a URL, at most one for each place."""
    names = F.reverse(F.split(host, r"\."))
    places = {
        "top": F.get(names, F.lit(0)), "domain": F.get(names, F.lit(1)), "site": F.get(names, F.lit(2)), "sub": F.get(names, F.lit(3)),
        "folder": F.regexp_extract(path, r"^/([^/]+)/", 1), "type": F.regexp_extract(path, r"\.([A-Za-z0-9]{1,5})$", 1),
        "query": F.regexp_extract(url, r"\?([^=&#]+)", 1),
    }
    tokens = F.array(*[F.when(v != "", F.concat(F.lit(f"{k}="), v)) for k, v in places.items()])
    return F.filter(tokens, lambda t: t.isNotNull())


def mine_rules(urls: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``rule_id, tokens, verdict, confidence`` from ``tokens`` and ``verdict`` (null if not labelled).

    A rule is dropped when a part of its tokens gives the same verdict at least as surely.
    """
    labelled = F.when(F.col("verdict").isNotNull(), F.array(F.concat(F.lit(_LABEL), "verdict"))).otherwise(F.array().cast("array<string>"))
    baskets = urls.select(F.concat("tokens", labelled).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith(_LABEL)).select(
        F.sort_array("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], len(_LABEL) + 1, 100).alias("verdict"), "confidence"
    )
    rules = stored(rules.withColumn("rule_id", F.xxhash64("tokens", "verdict")), "url_rules")
    # A shorter rule shares a token with every longer one that it makes needless.
    shorter = rules.select(F.explode("tokens").alias("token"), F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("sure"))
    needless = rules.select("rule_id", F.explode("tokens").alias("token"), "tokens", "verdict", "confidence").join(shorter, ["token", "verdict"]).where(
        (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0) & (F.col("sure") >= F.col("confidence"))
    )
    return rules.join(needless.select("rule_id").distinct(), "rule_id", "left_anti")


def mined_verdicts(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """``basket, mined`` for each distinct ``basket`` (array of tokens) that a mined rule fits."""
    index = rules.select(F.explode("tokens").alias("token"), "rule_id", F.size("tokens").alias("needed"), "verdict", "confidence")
    hits = baskets.select("basket", F.explode("basket").alias("token")).join(index, "token")
    fitting = hits.groupBy("basket", "rule_id", "needed", "verdict", "confidence").count().where("count = needed")
    # The surest rule wins, then the more specific one, then "block".
    return fitting.groupBy("basket").agg(F.max_by("verdict", F.struct("confidence", "needed", "verdict", "rule_id")).alias("mined"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = HOST_RULES) -> DataFrame:
    """One row per row of ``pages``: ``page_id, host, path, rule, verdict``.

    A null URL, or one without ``://``, has an empty host and path and is allowed unless a rule says
    otherwise. Repeated rows are judged alike.
    """
    url = F.col("url")
    parsed = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    listed = parsed.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "basket", url_tokens(F.coalesce(url, F.lit("")), F.col("host"), F.col("path"))
    )
    judged = stored(listed.select("page_id", "host", "path", "listed.rule", F.col("listed.verdict").alias("known"), "basket"), "urls")
    mined = mine_rules(judged.select(F.col("basket").alias("tokens"), F.col("known").alias("verdict")))
    verdicts = mined_verdicts(judged.where("known IS NULL").select("basket").distinct(), mined)
    verdict = F.coalesce("known", "mined", F.lit(ALLOW)).alias("verdict")
    return judged.join(verdicts, "basket", "left").select("page_id", "host", "path", "rule", verdict)


def url_filter_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page, by listed rules and by rules mined from them."""
    return filter_urls(read_corpus_table(spark, sf_dir, "pages").select("page_id", "url"))
