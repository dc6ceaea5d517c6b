"""URL filter from curated rules and mined token combinations.

Curated rules judge the hosts and paths that they name.  The addresses that they
judge are labelled examples for FP-growth, which finds token combinations that go
with a verdict; combinations with enough support and confidence judge the rest."""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarmesh.session import materialize

Rule = tuple[str, str]  # "host/path", verdict

RULES: tuple[Rule, ...] = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
                           ("com/fr/", "allow"), ("com/de/", "block"))
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.005, 0.8


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    part = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(part[0], string.ascii_uppercase, string.ascii_lowercase), part[1]


def curated_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and the start of the path."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(url: str, host: Column, path: Column) -> Column:
    """Every part of an address, each marked with its kind: all host labels, the site, all
    folders and the name, its type, the names of all query parameters and the scheme.
    Digits of the path count alike, so that numbered pages share tokens."""
    labels, steps = F.split(host, r"\."), F.split(F.regexp_replace(F.rtrim(path, F.lit("/")), r"[0-9]+", "0"), "/")
    last = F.size(labels) - 1
    query = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    parts = {
        "top": F.array(F.element_at(labels, -1)), "site": F.array(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1)),
        "label": F.slice(labels, 1, last), "folder": F.slice(steps, 1, F.size(steps) - 1), "name": F.array(F.element_at(steps, -1)),
        "type": F.array(F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1)),
        "query": F.transform(query, lambda q: F.substring_index(q, "=", 1)), "scheme": F.array(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*)://", 1)),
    }
    marked = [F.transform(F.filter(values, lambda v: v != ""), lambda v, kind=kind: F.concat(F.lit(f"{kind}:"), v)) for kind, values in parts.items()]
    return F.when(F.col(url).isNull(), F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(*marked)))


def token_groups(examples: DataFrame) -> DataFrame:
    """The frequent tokens (``token``) of (``tokens``, ``verdict``) rows, each with the ``item`` that it is mined as.

    Tokens that occur in the same examples say the same and are one item. Without that, the
    combinations of a long address that many examples share would double with each of its parts."""
    spread = examples.select(F.xxhash64("tokens").cast("decimal(20,0)").alias("code"), F.explode("tokens").alias("token"))
    least = examples.agg(F.count(F.lit(1)) * F.lit(LEAST_SUPPORT)).scalar()
    often = spread.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("code").alias("places")).where(F.col("n") >= least)
    same = often.groupBy("n", "places").agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
    return same.select(F.explode("tokens").alias("token"), "item")


def mine_rules(examples: DataFrame) -> DataFrame:
    """Rules (``tokens``, ``verdict``, ``confidence``, ``support``) from (``tokens``, ``verdict``) rows.

    Only combinations in at least ``LEAST_SUPPORT`` of the examples are mined."""
    baskets = examples.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=LEAST_SUPPORT, minConfidence=LEAST_CONFIDENCE).fit(baskets)
    verdict = F.element_at("consequent", 1)
    return (model.associationRules.where(verdict.startswith("verdict:"))
            .select(F.col("antecedent").alias("tokens"), F.substring_index(verdict, ":", -1).alias("verdict"), "confidence", "support"))


def _rule_index(rules: DataFrame) -> DataFrame:
    """One row: a map from a token to the rules listed under it, each under its least frequent one."""
    listed = rules.withColumn("rule", F.struct("confidence", F.size("tokens").alias("size"), "support", "verdict", "tokens"))
    spread = listed.select("rule", F.explode("tokens").alias("token"))
    often = spread.groupBy("token").count()
    under = spread.join(often, "token").groupBy("rule").agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    lists = under.groupBy("token").agg(F.collect_list("rule").alias("rules"))
    return lists.agg(F.map_from_entries(F.collect_list(F.struct("token", "rules"))).alias("index"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """Verdict on every row of ``pages``: ``page`` (all its columns), ``host``, ``path``,
    ``rule`` (the curated rule that decided, else null) and ``verdict``.

    Without a curated rule the mined one with the highest confidence decides, then the
    one with more tokens, more support and ``block`` before ``allow``; without either
    the page is allowed.  A null address has an empty host and path and no tokens."""
    host, path = url_parts(url)
    read = pages.select(F.struct("*").alias("page"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    verdicts = F.create_map(*(F.lit(x) for rule in rules for x in rule))
    rule = curated_rule(F.col("host"), F.col("path"), rules)
    judged = (read.withColumn("tokens", url_tokens("url", F.col("host"), F.col("path")))
              .withColumn("rule", rule).withColumn("given", verdicts[F.col("rule")]))
    examples = judged.where("given is not null").select("tokens", F.col("given").alias("verdict"))
    groups = materialize(token_groups(examples), "url-tokens").agg(F.map_from_entries(F.collect_list(F.struct("token", "item"))).alias("items"))
    as_items = F.array_distinct(F.array_compact(F.transform("tokens", lambda t: F.col("items")[t])))
    judged = judged.withColumn("items", groups.scalar()).withColumn("tokens", as_items).drop("items")
    examples = judged.where("given is not null").select("tokens", F.col("given").alias("verdict"))
    index = _rule_index(materialize(mine_rules(examples), "url-rules"))
    listed = F.flatten(F.transform(F.col("tokens"), lambda t: F.coalesce(F.col("index")[t], F.array())))
    fitting = F.filter(listed, lambda r: F.size(F.array_except(r["tokens"], F.col("tokens"))) == 0)
    ranked = F.transform(fitting, lambda r: F.struct(r["confidence"], r["size"], r["support"], r["verdict"]))
    return (judged.withColumn("index", index.scalar()).withColumn("best", F.array_max(ranked))
            .select("page", "host", "path", "rule", F.coalesce("given", F.col("best.verdict"), F.lit("allow")).alias("verdict")))
