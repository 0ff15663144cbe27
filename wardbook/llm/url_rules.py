"""Allow and block decisions for urls: stated rules first, then rules mined from them.

A stated rule names a host and the start of a path. Urls that none of them
fits are judged by association rules. Frequent combinations of url tokens are
mined with FP-growth from urls labelled as unwanted or not; a combination
blocks if nearly all urls that hold it are unwanted and no smaller one says so
already. Every word of the host and every part of the path can be in a rule.
FP-growth gets only what can be part of a larger combination: no token that is
rare among unwanted urls or blocks alone, and one for all tokens that always
stand together. That loses no rule, and long urls that many pages share don't
multiply the combinations. Without labels of its own, a table's urls are labelled by a few words
that stand for unwanted sites, and the rules add what goes along with them.
"""

from __future__ import annotations

import math
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.tables import stored
from wardbook.sources.tables import read_table

# (verdict, host, start of the path); the longest rule that fits a url decides.
STATED = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Words in a host name that label a url as unwanted.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "viagra", "warez")
MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.9
UNWANTED = "=unwanted"


def url_host(url: str | Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z lower-cased; empty without it."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host, up to `?` or `#`; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def stated_rule(host: Column, path: Column, stated=STATED) -> Column:
    """The longest stated rule that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for verdict, name, start in sorted(stated, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_words(host: Column) -> Column:
    """The words of a host name before its last label."""
    labels = F.split(host, r"\.")
    return F.split(F.array_join(F.slice(labels, 1, F.greatest(F.size(labels) - 1, F.lit(1))), "-"), "-")


def url_tokens(host: Column, path: Column) -> Column:
    """The words of the host name, its last label, and the parts of the path, digits generalised."""
    ending = F.concat(F.lit("."), F.substring_index(host, ".", -1))
    parts = F.filter(F.split(path, "/"), lambda x: x != "")
    steps = F.transform(parts, lambda x: F.concat(F.lit("/"), F.regexp_replace(F.lower(x), r"\d+", "0")))
    return F.array_distinct(F.concat(F.filter(host_words(host), lambda x: x != ""), F.array(ending), steps))


def token_names(labelled: DataFrame) -> DataFrame:
    """The tokens that can be in a rule, as (token, name, support, confidence).

    Tokens that stand in the same urls share a name, the smallest of them.
    support is the share of urls that hold the token and are unwanted.
    """
    kinds = labelled.groupBy(F.array_sort("tokens").alias("tokens")).agg(
        F.count(F.lit(1)).alias("urls"), F.count_if("unwanted").alias("unwanted"))
    found = kinds.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").alias("kind"), "urls", "unwanted").groupBy(
        "token").agg(F.bit_xor("kind").alias("kinds"), F.sum("urls").alias("urls"), F.sum("unwanted").alias("unwanted"))
    found = found.where(F.col("unwanted") >= max(1, math.ceil(MIN_SUPPORT * labelled.count())))
    same = found.groupBy("kinds", "urls", "unwanted").agg(F.min("token").alias("name"), F.collect_list("token").alias("tokens"))
    total = labelled.agg(F.count(F.lit(1))).scalar()
    return stored(same.select(F.explode("tokens").alias("token"), "name", (F.col("unwanted") / total).alias("support"),
                              (F.col("unwanted") / F.col("urls")).alias("confidence")), "url_tokens")


def named(tokens: Column, names: Column) -> Column:
    """The names of a url's tokens, by a map that holds those that can be in a rule."""
    return F.array_distinct(F.array_compact(F.transform(tokens, lambda t: F.try_element_at(names, t))))


def name_index(names: DataFrame) -> Column:
    """All tokens that can be in a rule as one value: a map to their names."""
    return names.agg(F.map_from_entries(F.collect_list(F.struct("token", "name")))).scalar()


def mine(labelled: DataFrame, names: DataFrame) -> DataFrame:
    """Blocking combinations (tokens, support, confidence) from urls given as (tokens, unwanted).

    They hold the tokens' names. Only combinations without a smaller blocking
    one inside them are kept.
    """
    alone = names.where(F.col("confidence") >= MIN_CONFIDENCE)
    others = name_index(names.where(F.col("confidence") < MIN_CONFIDENCE))
    items = labelled.withColumn("names", others).select("unwanted", named(F.col("tokens"), F.col("names")).alias("tokens"))
    items = items.select(F.when(F.col("unwanted"), F.array_append("tokens", F.lit(UNWANTED))).otherwise(
        F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(items)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(UNWANTED))).select(
        F.array_sort("antecedent").alias("tokens"), "support", "confidence")
    smaller = F.exists("all", lambda other: (F.size(other) < F.size("tokens"))
                       & (F.size(F.array_except(other, F.col("tokens"))) == 0))
    larger = rules.withColumn("all", rules.agg(F.collect_list("tokens")).scalar()).where(~smaller).drop("all")
    return alone.where("token = name").select(F.array("name").alias("tokens"), "support", "confidence").union(larger)


def rule_index(rules: DataFrame) -> Column:
    """All mined combinations as one value: a map from each one's last token to those listed there."""
    listed = rules.groupBy(F.element_at("tokens", -1).alias("token")).agg(F.collect_list("tokens").alias("found"))
    return listed.agg(F.map_from_entries(F.collect_list(F.struct("token", "found")))).scalar()


def mined_rule(tokens: Column, index: Column) -> Column:
    """The first mined combination that a url's tokens hold, joined by spaces; null if none.

    Only combinations whose last token the url has are compared.
    """
    near = F.flatten(F.array_compact(F.transform(tokens, lambda t: F.try_element_at(index, t))))
    held = F.filter(near, lambda rule: F.size(F.array_except(rule, tokens)) == 0)
    return F.array_min(F.transform(held, lambda rule: F.array_join(rule, " ")))


def judge(urls: DataFrame, stated=STATED, labelled: DataFrame | None = None) -> DataFrame:
    """Add host, path, rule, verdict and mined to the rows of urls (page_id, url).

    labelled (url, unwanted) teaches the mined rules; by default UNWANTED_WORDS
    label the urls themselves. rule is the stated rule that decided, like
    `net/es/`. Where none fits, mined is the combination that blocks the url,
    and a url without one is allowed; so are null urls and those without `://`.
    """
    parts = urls.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    parts = parts.withColumn("stated", stated_rule(F.col("host"), F.col("path"), stated)).withColumn(
        "tokens", url_tokens(F.col("host"), F.col("path")))
    if labelled is None:
        words = F.array(*[F.lit(w) for w in UNWANTED_WORDS])
        known = parts.select("tokens", F.arrays_overlap(host_words(F.col("host")), words).alias("unwanted"))
    else:
        known = labelled.select(url_tokens(url_host("url"), url_path("url")).alias("tokens"), "unwanted")
    names = token_names(known)
    mined = F.when(F.col("stated").isNull(), mined_rule(named(F.col("tokens"), F.col("names")), F.col("index")))
    judged = parts.withColumns({"names": name_index(names), "index": rule_index(mine(known, names))}).withColumn("mined", mined)
    verdict = F.coalesce("stated.verdict", F.when(F.col("mined").isNotNull(), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("stated.rule").alias("rule"), verdict.alias("verdict"), "mined")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed or blocked."""
    return judge(read_table(spark, root, "pages"))
