"""Allow or block URLs using curated rules, falling back to association rules mined from labelled URLs.

Token itemsets that are frequent among blocked URLs are grown from conditional pattern bases, as in FP-growth.
Allowed URLs are counted in the same pass, so a branch is pruned as soon as it can't produce a rule. Rules are indexed
by their rarest token, so each URL is tested only against the few candidate rules indexed under its tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.operators.joins import lookup_join, union_all
from wardcast.runtime import evaluate_once, materialize

MAX_TOKEN_CHARS = 64

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_url_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, lowercasing ASCII letters only.

    Returns an empty string if the URL has no ``://``.
    """
    return F.translate(_extract_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def extract_url_path(url: Column) -> Column:
    """Extract the text after the host up to ``?``, ``#`` or the end."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group_idx)


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct alphabetic tokens, each prefixed with its URL component, such as ``host:example``."""

    def tokenize_component(component: str, group_idx: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_idx)),
            F.lit(rf"\p{{L}}{{1,{MAX_TOKEN_CHARS}}}"),
            0,
        )
        return F.transform(
            tokens, lambda token: F.concat(F.lit(f"{component}:"), token)
        )

    return F.array_distinct(
        F.concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


@dataclass(frozen=True)
class MiningSettings:
    """Support and confidence thresholds for rule mining.

    A rule must match at least ``min_count`` blocked URLs, and at least ``min_confidence`` of its matches must be
    blocked. Minimum support is an absolute count over all labelled URLs: with a relative threshold or a sample, one
    large site would dominate the others.
    """

    min_count: int = 2
    min_confidence: float = 0.9


def mine_block_rules(
    labelled: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine association rules (items, support, confidence) that predict blocked URLs from (url, blocked) rows.

    ``items`` starts with the rule's rarest token. A rule is pruned if a proper subset has equal or higher confidence.
    URLs are deduplicated and count as blocked if any duplicate is. Nulls are dropped. The result is empty if there
    are no blocked URLs.
    """
    by_url = labelled.dropna(subset=["url", "blocked"]).groupBy("url")
    examples = by_url.agg(F.max(F.col("blocked").cast("int")).alias("blocked"))
    examples = materialize(examples.withColumn("tokens", tokenize_url(F.col("url"))))
    n_blocked = examples.filter("blocked = 1").count()
    min_count = max(settings.min_count, 1)
    if n_blocked < min_count:
        return labelled.sparkSession.createDataFrame(
            [], "items array<string>, support double, confidence double"
        )

    url_tokens = examples.select("url", "blocked", F.explode("tokens").alias("token"))
    frequent_tokens = url_tokens.groupBy("token").agg(
        F.count("*").alias("n_urls"), F.sum("blocked").alias("n_blocked")
    )
    frequent_tokens = materialize(
        frequent_tokens.filter(F.col("n_blocked") >= min_count)
    )
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("n_urls", "token")))[
        "token"
    ]
    baskets = lookup_join(url_tokens, frequent_tokens, ["token"], "inner").groupBy(
        "url", "blocked"
    )
    itemsets = union_all(
        _generate_frequent_itemsets(
            baskets.agg(tokens_by_frequency.alias("tokens")), min_count
        )
    )
    rules = itemsets.filter(F.col("confidence") >= settings.min_confidence).filter(
        "confidence > best_part"
    )
    return materialize(
        rules.select(
            "items", (F.col("n_blocked") / n_blocked).alias("support"), "confidence"
        )
    )


def _generate_frequent_itemsets(
    baskets: DataFrame, min_count: int
) -> Iterator[DataFrame]:
    """Yield the itemsets in ``baskets`` (tokens, blocked) that could form or extend to a rule, one size at a time.

    Each has ``items``, ``n_blocked``, ``confidence`` and ``best_part``, the highest confidence of any proper subset.

    Every token in an itemset must exclude an allowed URL that the remaining tokens match. Otherwise the itemset and
    all its supersets have equal or higher confidence without that token. Pruning therefore loses no rules, even though
    tokens that always co-occur are never combined and itemsets that match no allowed URL are not extended.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("n_blocked", "n_allowed")]
    empty_itemset = F.array().cast("array<string>")
    # An itemset's conditional pattern base is the suffix (``rest``) of each basket containing it, grouped by suffix.
    pattern_bases = baskets.selectExpr(
        "tokens AS rest", "blocked AS n_blocked", "1 - blocked AS n_allowed"
    )
    pattern_bases = pattern_bases.withColumn("items", empty_itemset)
    frontier = None
    while frontier is None or not frontier.isEmpty():
        extensions = materialize(pattern_bases.groupBy("items", "rest").agg(*sum_exprs))
        extensions = extensions.select(
            "*", F.posexplode("rest").alias("place", "token")
        )
        extensions = extensions.withColumn(
            "items", F.array_append("items", F.col("token"))
        )
        candidates = (
            extensions.groupBy("items")
            .agg(*sum_exprs)
            .filter(F.col("n_blocked") >= min_count)
        )
        itemsets = (
            candidates.withColumn("best_part", F.lit(0.0))
            if frontier is None
            else _prune_redundant_itemsets(candidates, frontier)
        )
        itemsets = materialize(
            itemsets.withColumn(
                "confidence", F.expr("n_blocked / (n_blocked + n_allowed)")
            )
        )
        yield itemsets
        frontier = itemsets.filter("n_allowed > 0")
        pattern_bases = lookup_join(
            extensions.filter("place + 1 < size(rest)"),
            frontier.select("items"),
            ["items"],
            "left_semi",
        )
        pattern_bases = pattern_bases.withColumn(
            "rest", F.slice("rest", F.col("place") + 2, F.size("rest"))
        )


def _prune_redundant_itemsets(itemsets: DataFrame, subsets: DataFrame) -> DataFrame:
    """Keep itemsets for which every leave-one-out subset is in ``subsets`` and matches more allowed URLs."""
    subsets = subsets.selectExpr(
        "items AS part",
        "n_allowed AS part_allowed",
        "greatest(confidence, best_part) AS best",
    )
    leave_one_out = F.transform("items", lambda token: F.array_remove("items", token))
    joined = lookup_join(
        itemsets.withColumn("part", F.explode(leave_one_out)),
        subsets,
        ["part"],
        "inner",
    )
    more_selective = joined.filter("n_allowed < part_allowed").groupBy(
        *itemsets.columns
    )
    more_selective = more_selective.agg(
        F.count("*").alias("n_parts"), F.max("best").alias("best_part")
    )
    return more_selective.filter("n_parts = size(items)").drop("n_parts")


def _matches(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``items`` are a subset of its ``tokens``, using an inverted index."""
    inverted_index = rules.withColumn("token", F.col("items")[0])
    candidates = lookup_join(
        df.withColumn("token", F.explode("tokens")), inverted_index, ["token"], "inner"
    )
    return candidates.filter(F.size(F.array_except("items", "tokens")) == 0)


def classify_urls(
    pages: DataFrame, curated_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, mined_rule and confidence for each (page_id, url) row.

    A curated rule (host, path, verdict) matches URLs on its host or any subdomain whose path starts with the rule's.
    The longest match is reported as ``rule`` and sets the verdict, with ties resolved to block. Without a curated
    match, the URL is blocked if a mined rule matches and allowed otherwise. The highest-confidence mined match is
    always reported.

    URLs that are null or lack ``://`` get an empty host and path and are allowed. Duplicate rows and null ids are
    preserved, and other columns are ignored. Rows are keyed by page to avoid skew from frequent URLs or hosts.
    """
    urls = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    urls = urls.select(
        F.struct("page_id", "url").alias("page"),
        extract_url_host(urls.url).alias("host"),
        "url",
    )
    urls = urls.withColumn("path", extract_url_path(urls.url))
    best_rule = F.max(
        F.struct("confidence", "support", F.array_join("items", " & ").alias("name"))
    )
    mined_matches = _matches(
        evaluate_once(urls, "tokens", tokenize_url(urls.url)), mined_rules
    )
    mined_matches = mined_matches.groupBy("page").agg(best_rule.alias("mined"))
    joined = urls.join(_match_longest_rules(urls, curated_rules), "page", "left").join(
        mined_matches, "page", "left"
    )
    return joined.select(
        "page.page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.expr("if(mined IS NULL, 'allow', 'block')")).alias(
            "verdict"
        ),
        F.col("mined.name").alias("mined_rule"),
        "mined.confidence",
    )


def _match_longest_rules(urls: DataFrame, curated_rules: DataFrame) -> DataFrame:
    rules = curated_rules.select(
        F.col("host").alias("domain"), F.col("path").alias("prefix"), "verdict"
    ).dropna()
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    matches = lookup_join(
        urls.withColumn("domain", F.explode(domains)), rules, ["domain"], "inner"
    )
    matches = matches.filter(F.startswith("path", "prefix")).withColumn(
        "rule", F.concat("domain", "prefix")
    )
    longest_match = F.max(F.struct(F.length("rule"), "verdict", "rule")).alias(
        "longest"
    )
    return (
        matches.groupBy("page")
        .agg(longest_match)
        .select("page", "longest.rule", "longest.verdict")
    )
