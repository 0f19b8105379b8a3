"""URL filters: a rule list first, then association rules mined from labelled URLs.

A listed rule is a host and a path prefix (``example.net/en/``); it covers the
host and its subdomains, and the longest one that fits decides.  For all other
URLs, FP-growth finds combinations of URL tokens that go with bad labels.
Tokens that always occur together count as one, since every choice among them
would be a rule of its own.  Rules below the support or confidence asked for are
dropped.  Each remaining rule is indexed under its rarest token, so a URL meets
only the rules of its own tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (rule, verdict)
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
# Labelled URLs that a rule must rest on, however few there are.
LEAST_ROWS = 20
_BAD = "label=bad"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def document_number(path: Column) -> Column:
    """The number that names the document at the end of a path (``/en/12.html``); else null."""
    return F.regexp_extract(path, r"/([0-9]+)(?:\.[A-Za-z]+)?/?$", 1).try_cast("long")


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest listed rule that fits, as (rule, verdict); else null."""
    found = F.lit(None).cast("struct<rule:string, verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct words of host and path, each marked with where it stands; numbers are left out."""
    marked = [
        F.transform(F.regexp_extract_all(part, F.lit("([a-z]+)"), F.lit(1)), lambda w, m=mark: F.concat(F.lit(m), w))
        for mark, part in (("host:", host), ("path:", F.translate(path, UPPER, LOWER)))
    ]
    return F.array_distinct(F.concat(*marked))


def token_names(token_lists: DataFrame) -> DataFrame:
    """``token`` and ``name``: one name for all tokens that occur in the same lists of ``tokens``."""
    lists = token_lists.select("tokens").distinct()
    hashes = [F.xxhash64(F.lit(k), "tokens").alias(f"hash{k}") for k in range(2)]
    where = ["n", "hash0", "hash1"]
    signed = (
        lists.select(F.explode("tokens").alias("token"), *hashes)
        .groupBy("token")
        .agg(F.count("*").alias("n"), *[F.bit_xor(name).alias(name) for name in where[1:]])
    )
    return signed.join(signed.groupBy(*where).agg(F.min("token").alias("name")), where).select("token", "name")


def with_names(token_lists: DataFrame, names: DataFrame) -> DataFrame:
    """Each distinct list of ``tokens`` with the ``named`` tokens in it; tokens without a name keep theirs."""
    single = token_lists.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    name = F.coalesce("name", "token")
    return single.join(names, "token", "left").groupBy("tokens").agg(F.sort_array(F.collect_set(name)).alias("named"))


def mine_rules(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Token combinations that go with bad labels: ``tokens``, ``anchor``, ``confidence``, ``support``.

    ``labelled`` has ``tokens`` (array of distinct strings) and ``bad``
    (boolean); all its rows count.  ``anchor`` is the rule's rarest token.
    A rule rests on at least ``LEAST_ROWS`` bad rows.
    """
    rows = labelled.count()
    support = min(1.0, max(min_support, LEAST_ROWS / max(1, rows)))
    items = labelled.select(
        F.when(F.col("bad"), F.array_append("tokens", F.lit(_BAD))).otherwise(F.col("tokens")).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0] == _BAD)
    rules = rules.where(F.round(F.col("support") * rows) >= LEAST_ROWS)
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    return (
        rules.select(
            F.col("antecedent").alias("tokens"),
            "confidence",
            "support",
            F.explode("antecedent").alias("token"),
        )
        .join(single, "token")
        .groupBy("tokens", "confidence", "support")
        .agg(F.min_by("token", F.struct("freq", "token")).alias("anchor"))
    )


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) labels pages by the document
    number in their URL's path: bad is low quality or toxic, and a null label
    counts as good.  Null URLs and URLs
    without ``://`` have empty host and path and are allowed.  Repeated rows
    give repeated results.
    """
    parsed = pages.select("page_id", F.col("url").cast("string").alias("url")).select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    parsed = parsed.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    bad = F.max(F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False)))
    labelled = parsed.withColumn("doc_id", document_number(F.col("path"))).join(
        labels.groupBy("doc_id").agg(bad.alias("bad")), "doc_id"
    )
    names = staged(token_names(labelled), "token-names")
    known = labelled.join(with_names(labelled, names), "tokens")
    mined = mine_rules(known.select(F.col("named").alias("tokens"), "bad"))

    listed = listed_rule(F.col("host"), F.col("path"), rules)
    patterns = (
        with_names(parsed.where(listed.isNull()), names)
        .select("tokens", "named", F.explode("named").alias("anchor"))
        .join(mined.select("anchor", F.col("tokens").alias("needed")), "anchor")
        .where(F.size(F.array_except("needed", "named")) == 0)
        .select("tokens", F.lit("block").alias("mined"))
        .distinct()
    )
    return parsed.join(patterns, "tokens", "left").select(
        "page_id",
        "host",
        "path",
        listed["rule"].alias("rule"),
        F.coalesce(listed["verdict"], F.col("mined"), F.lit("allow")).alias("verdict"),
    )
