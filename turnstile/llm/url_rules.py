"""URL filters: given rules first, then rules mined from labelled URLs.

Given rules name a host, with its subdomains, and the start of a path.  The
URLs they judge serve as labels: FP-growth mines which combinations of URL
tokens go with a verdict, and combinations with enough support and confidence
become rules of their own.  An index from tokens to rules finds those that fit a
URL that no given rule judges.

Not every token teaches something.  Those that the given rules name go with a
verdict by definition.  Under a top-level domain that is always judged alike, so
does every other token.  Of the rest only those count whose verdicts differ from
the usual mix by more than chance: tracking parameters do not.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.frames import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that start alike."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct parts of a URL that others can share: labels of the host,
    path steps without digits, and names of query parameters."""
    def parts(kind: str, text: Column, split: str) -> Column:
        found = F.filter(F.split(text, split), lambda t: (t != "") & ~t.rlike("[0-9]"))
        return F.transform(found, lambda t: F.concat(F.lit(kind), t))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    names = F.regexp_replace(query, r"=[^&]*", "")
    return F.array_sort(F.array_distinct(F.concat(
        parts("host:", host, r"\."), parts("path:", path, r"[/.]"), parts("query:", names, "&"))))


def unnamed(tokens: Column, rules: list[Rule]) -> Column:
    """``tokens`` without those that stem from the host or path of a rule."""
    steps = [re.split(r"[/.]", r.path) for r in rules]
    named = {f"host:{label}" for r in rules for label in r.host.split(".")} | {f"path:{s}" for own in steps for s in own[:-1]}
    begun = sorted({f"path:{own[-1]}" for own in steps if own[-1]})  # a path may end inside a step

    def other(token: Column) -> Column:
        fits = token.isin(sorted(named))
        for start in begun:
            fits = fits | token.startswith(start)
        return ~fits

    return F.filter(tokens, other)


def telling_tokens(labelled: DataFrame, min_surprise: float) -> DataFrame:
    """``(token, item)`` for the tokens of ``(tokens, verdict)`` whose count with some
    verdict lies ``min_surprise`` standard deviations from what is usual.

    Tokens that occur on exactly the same URLs share one ``item``, so that many
    parameters of one site do not multiply into all their combinations."""
    usual = {r["verdict"]: r["count"] for r in labelled.groupBy("verdict").count().collect()}  # one row a verdict
    total = sum(usual.values())
    with_verdict = [F.count_if(F.col("verdict") == v).alias(f"with_{i}") for i, v in enumerate(usual)]
    urls = F.sum(F.xxhash64("tokens").cast("decimal(38, 0)")).alias("urls")
    counts = (labelled.select("tokens", "verdict", F.explode("tokens").alias("token")).groupBy("token")
              .agg(F.count("*").alias("n"), urls, *with_verdict))
    surprising = F.lit(False)
    for i, count in enumerate(usual.values()):
        share = count / total
        apart = F.abs(F.col(f"with_{i}") - F.col("n") * share)
        surprising |= (apart > 0) & (apart >= min_surprise * F.sqrt(F.col("n") * share * (1 - share)))
    return counts.where(surprising).select("token", F.min("token").over(Window.partitionBy("n", "urls")).alias("item"))


def to_items(token_sets: DataFrame, telling: DataFrame) -> DataFrame:
    """``(tokens, items)`` for the distinct ``tokens`` that have telling ones."""
    return (token_sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(telling, "token")
            .groupBy("tokens").agg(F.array_sort(F.collect_set("item")).alias("items")))


def mine(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules from ``(items, verdict)``, one struct ``mined`` each; the surest is least."""
    verdict = F.concat(F.lit("verdict:"), "verdict")
    rows = labelled.select(F.array_append("items", verdict).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(rows)
    found = model.associationRules.where(F.col("consequent")[0].startswith("verdict:") & (F.col("lift") > 1))
    return found.select(F.struct(
        (-F.col("confidence")).alias("doubt"), (-F.col("support")).alias("rarity"), F.size("antecedent").alias("needs"),
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 9, 1 << 20).alias("verdict")).alias("mined"))


def judge(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
          min_support: float = 0.01, min_confidence: float = 0.8, min_surprise: float = 4.0,
          default: str = "allow") -> DataFrame:
    """``(id, host, path, rule, verdict, tokens)`` for every row of ``pages``.

    The longest given rule that fits decides; ``rule`` names it.  Else ``rule``
    is null and the surest mined rule that fits decides, named by ``tokens``, of
    which each stands for all that occur on the same URLs;
    where none fits, or nothing could be mined, the verdict is ``default``.
    Null URLs and those without ``://`` have an empty host and path and fit no
    rule.  Rows may repeat and ids may be null; other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    given = [(F.when((F.col("host").eqNullSafe(r.host) | F.endswith("host", F.lit(f".{r.host}")))
                     & F.startswith("path", F.lit(r.path)), F.struct(F.lit(r.host + r.path), F.lit(r.verdict))))
             for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r))]
    nothing = F.lit(None).cast("struct<col1: string, col2: string>")
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
            .withColumn("fits", F.coalesce(*given, nothing))
            .withColumn("url_tokens", url_tokens(F.col("url"), F.col("host"), F.col("path")))
            .select("id", "host", "path", "url_tokens", F.col("fits.col1").alias("rule"), F.col("fits.col2").alias("given")))
    rows = stored(rows, "urls")

    top = F.substring_index("host", ".", -1)
    given = rows.where("given is not null").withColumn("top", top)
    mixed = given.groupBy("top").agg(F.min("given").alias("_a"), F.max("given").alias("_b")).where("_a <> _b").select("top")
    labelled = stored(given.join(mixed, "top").select(unnamed(F.col("url_tokens"), rules).alias("tokens"),
                                                      F.col("given").alias("verdict")), "judged-urls")
    telling = stored(telling_tokens(labelled, min_surprise), "url-tokens")
    items = labelled.join(to_items(labelled, telling), "tokens", "left").select(
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "verdict")
    mined = stored(mine(items, min_support, min_confidence), "url-rules")
    index = mined.select("mined", F.explode("mined.tokens").alias("item"))
    unjudged = to_items(rows.where("given is null").select(F.col("url_tokens").alias("tokens")), telling)
    fitting = (unjudged.select(F.col("tokens").alias("_tokens"), F.explode("items").alias("item")).join(index, "item")
               .groupBy("_tokens", "mined").count().where("count = mined.needs")
               .groupBy("_tokens").agg(F.min("mined").alias("mined")))
    return (rows.join(fitting, (rows["url_tokens"] == fitting["_tokens"]) & F.col("given").isNull(), "left")
            .select("id", "host", "path", "rule", F.coalesce("given", "mined.verdict", F.lit(default)).alias("verdict"),
                    F.col("mined.tokens").alias("tokens")))
