"""URL filtering with a curated rule list, extended by association rules mined from labelled URLs.

Each URL is tokenized into a basket: its domains, and the words of its host, path and parameter
names. The public suffix, such as `com` or `co.uk`, says nothing about a site and is excluded.
FP-growth finds the itemsets that are frequent among blocked URLs. Those with high confidence become
rules, and a URL that contains all tokens of a rule is blocked.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_repeat,
    array_union,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from roadledger.llm.corpus import unique_column_name
from roadledger.operators.frames import create_empty_df
from roadledger.runtime.scratch import materialize, materialize_with_count
from roadledger.runtime.session import shuffle_partitions

ALLOW, BLOCK = "allow", "block"

RULES_SCHEMA = "tokens array<string>, support long, confidence double"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Matches the top-level domain, any common second-level domain of a country code, and any port.
_PUBLIC_SUFFIX_PATTERN = (
    r"(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.:]++)\.?(?::\d*+)?\z"
)

# Skip mining a basket whose allowed-to-blocked ratio exceeds a rule's limit by this factor.
_SLACK = 4
_COPIES_PER_BATCH = 1024


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first `://` to the next `/`, `?` or `#`, or ''."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text between the host and the next `?` or `#`, or '' if there is no `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def extract_registered_domain(url: Column) -> Column:
    """Return the public suffix with its preceding label, or the whole host if it has one label."""
    domain = regexp_extract(
        extract_host(url), rf"(?<![^.])[^.]++{_PUBLIC_SUFFIX_PATTERN}", 0
    )
    return when(domain == "", extract_host(url)).otherwise(domain)


def tokenize_url(url: Column) -> Column:
    """Return the URL's sorted, distinct tokens, such as `domain:example.org` and `path:news`."""

    def add_prefix(prefix: str, values: Column) -> Column:
        return transform(values, lambda value: concat(lit(f"{prefix}:"), value))

    def extract_words(part: Column) -> Column:
        return regexp_extract_all(lower(part), lit(r"\p{L}+"), 0)

    host = extract_host(url)
    domain = extract_registered_domain(url)
    subdomain = regexp_extract(
        host, rf"(?<![^.])[^.]++\.[^.]++{_PUBLIC_SUFFIX_PATTERN}", 0
    )
    query_params = regexp_extract_all(coalesce(url, lit("")), lit(r"[?&]([\w-]+)="), 1)
    return sort_array(
        array_distinct(
            concat(
                add_prefix("domain", array_remove(array(domain, subdomain), "")),
                add_prefix(
                    "host",
                    extract_words(regexp_replace(host, _PUBLIC_SUFFIX_PATTERN, "")),
                ),
                add_prefix("path", extract_words(extract_path(url))),
                add_prefix("query", query_params),
            )
        )
    )


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Add `host`, `path`, and the `rule` and `verdict` of the longest matching listed rule.

    `rule` and `verdict` are null if no rule matches. Ties in length go to the earlier rule.
    """
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(reversed(listed_rules), key=lambda rule: len(rule.name)):
        rule_struct = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = when(rule.fits(col("host"), col("path")), rule_struct).otherwise(
            best_match
        )
    parsed = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.02,
    min_confidence: float = 0.95,
    min_urls: int = 3,
    min_sites: int = 1,
) -> DataFrame:
    """Mine blocking rules (`tokens`, `support`, `confidence`) from rows of `url` and `verdict`.

    A rule's support is the number of blocked rows that contain its tokens. It must reach both
    `min_urls` and the fraction `min_support` of all blocked rows. Its confidence is the fraction of
    matching labelled rows that are blocked. Rules that are supersets of another rule are pruned.

    Rows with a null or unknown verdict are ignored, and empty input yields no rules. Duplicate rows
    are counted separately, and URLs are never truncated. The search is limited to itemsets that can
    reach `min_confidence`, so long near-duplicate URLs add no cost unless they are almost always
    blocked. In that case, if none of their tokens is a rule on its own, the search space doubles
    with each varying token.

    Args:
        min_sites: Minimum number of distinct sites among a rule's blocked rows. Use at least 2 for
            labels derived from a curated list, or a single listed path will block its entire site.
    """
    spark = labelled_urls.sparkSession
    is_blocked = col("verdict") == BLOCK
    url = col("url")
    basket_counts = materialize(
        labelled_urls.where(is_blocked | (col("verdict") == ALLOW))
        .groupBy(
            tokenize_url(url).alias("basket"),
            extract_registered_domain(url).alias("site"),
        )
        .agg(
            count_if(is_blocked).alias("support"),
            count_if(~is_blocked).alias("allowed"),
        )
    )
    n_blocked = basket_counts.agg(F.sum("support")).first()[0] or 0
    min_count = max(min_urls, math.ceil(min_support * n_blocked), 1)
    if n_blocked < min_count:
        return create_empty_df(spark, RULES_SCHEMA)

    n_sites = count_distinct(when(col("support") > 0, col("site"))).alias("n_sites")
    aggregates = [*_support_aggregates(), n_sites]
    confidence = col("support") / (col("support") + col("allowed"))
    is_frequent = (col("support") >= min_count) & (col("n_sites") >= min_sites)
    is_confident = confidence >= min_confidence

    tokens = (
        basket_counts.withColumn("token", explode("basket"))
        .groupBy("token")
        .agg(*aggregates)
    )
    tokens = materialize(tokens.where(is_frequent).withColumn("tokens", array("token")))
    rules = tokens.where(is_confident).select("tokens", "support", "allowed")

    # Supersets of a single-token rule are redundant, so combine only the remaining tokens.
    candidate_tokens, baskets = _prune_by_confidence(
        tokens.where(~is_confident), basket_counts, is_confident
    )
    # By Markov's inequality, at most 1 / `_SLACK` of a rule's support is outside candidate baskets.
    allowed_bound = _SLACK * (1 - min_confidence) * col("support")
    candidate_baskets = baskets.where(min_confidence * col("allowed") <= allowed_bound)
    token_classes, n_frontier = materialize_with_count(
        _with_equivalence_classes(candidate_tokens, candidate_baskets)
    )
    relaxed_min_count = math.ceil(min_count * (1 - 1 / _SLACK))
    extensions = (
        _find_frequent_extensions(candidate_baskets, token_classes, relaxed_min_count)
        if n_frontier > 1
        else None
    )
    frontier = token_classes.selectExpr(
        "tokens", "array(kind) AS kinds", "token AS last", "allowed"
    )
    while extensions is not None and n_frontier > 1:
        candidates, n_candidates = materialize_with_count(
            _extend_itemsets(frontier, extensions, token_classes)
        )
        if not n_candidates:
            break
        candidate_counts = (
            _match_rules(basket_counts, candidates).groupBy("rule").agg(*aggregates)
        )
        # A token that excludes no more allowed rows cannot raise confidence here or in a superset.
        viable_itemsets = materialize(
            candidate_counts.where(
                is_frequent & (col("allowed") < col("rule.fewest"))
            ).select("rule.tokens", "rule.kinds", "rule.last", "support", "allowed")
        )
        rules = rules.union(viable_itemsets.where(is_confident).select(rules.columns))
        frontier = viable_itemsets.where(~is_confident).select(frontier.columns)
        n_frontier = frontier.count()
    return materialize(
        rules.select("tokens", "support", confidence.alias("confidence"))
    )


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Add the `apply_listed_rules` columns and `mined_rule`, with a `verdict` for every row.

    Listed rules take precedence. Other URLs are blocked if they match a mined rule and allowed
    otherwise, as are null or malformed URLs. `mined_rule` is the match with the highest confidence,
    with ties broken by support.
    """
    join_key = unique_column_name(pages, "_basket")
    best_rule_col = unique_column_name(pages, "_best")
    basket = tokenize_url(col("url"))
    baskets = pages.select(basket.alias("basket")).distinct()
    best_rule_tokens = F.max(struct("rule.confidence", "rule.support", "rule.tokens"))[
        "tokens"
    ]
    matched = _match_rules(baskets, mined_rules).groupBy(col("basket").alias(join_key))
    matched = materialize(
        matched.agg(array_join(best_rule_tokens, " ").alias(best_rule_col))
    )
    verdict = coalesce("verdict", when(isnull(best_rule_col), ALLOW).otherwise(BLOCK))
    joined = apply_listed_rules(pages, listed_rules).join(
        matched, basket == col(join_key), "left"
    )
    return joined.withColumns(
        {"verdict": verdict, "mined_rule": col(best_rule_col)}
    ).drop(join_key, best_rule_col)


def _support_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("support", "allowed")]


def _prune_by_confidence(
    tokens: DataFrame, basket_counts: DataFrame, is_confident: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the tokens that can appear in a rule, and the baskets restricted to those tokens.

    A rule's confidence is a weighted mean over the baskets that contain it, so at least one of them
    must meet the threshold. Dropping tokens that appear in no such basket makes more baskets
    identical, so pruning repeats until it converges.
    """
    n_tokens = tokens.count()
    while True:
        # The number of frequent tokens is at most the mean tokens per URL divided by `min_support`.
        pruned_basket = array_intersect(
            "basket", tokens.agg(collect_set("token")).scalar()
        )
        baskets = materialize(
            basket_counts.withColumn("basket", pruned_basket)
            .groupBy("basket")
            .agg(*_support_aggregates())
        )
        candidate_tokens = (
            baskets.where(is_confident)
            .select(explode("basket").alias("token"))
            .distinct()
        )
        tokens, n_remaining = materialize_with_count(
            tokens.join(candidate_tokens, "token", "left_semi")
        )
        if n_remaining in (0, n_tokens):
            return tokens, baskets
        n_tokens = n_remaining


def _with_equivalence_classes(tokens: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add `kind`, the smallest token among those that occur in exactly the same blocked baskets."""
    blocked = baskets.where(col("support") > 0).withColumn("hash", xxhash64("basket"))
    occurrences = blocked.select("hash", explode("basket").alias("token"))
    signature = struct(bit_xor("hash").alias("hash"), count("*").alias("n")).alias(
        "holders"
    )
    token_signatures = tokens.join(occurrences.groupBy("token").agg(signature), "token")
    representatives = token_signatures.groupBy("holders").agg(
        F.min("token").alias("kind")
    )
    return token_signatures.join(representatives, "holders").drop("holders")


def _find_frequent_extensions(
    baskets: DataFrame, token_classes: DataFrame, min_count: int
) -> DataFrame | None:
    """Pair each frequent set of `kinds` with every `kind` that can extend it, including its last."""
    items = array_intersect(
        token_classes.agg(collect_set("kind")).scalar(), "basket"
    ).alias("items")
    # FP-growth has no weights, so replicate baskets. More than `min_count` copies add no itemsets.
    remaining_counts = sequence(
        least("support", lit(min_count)), lit(0), lit(-_COPIES_PER_BATCH)
    )
    batches = baskets.select(
        items, explode(remaining_counts).alias("left")
    ).repartition("items", "left")
    copies = array_repeat("items", least("left", lit(_COPIES_PER_BATCH)).cast("int"))
    items, n_blocked = materialize_with_count(
        batches.select(explode(copies).alias("items"))
    )
    if n_blocked < min_count:
        return None
    n_partitions = shuffle_partitions(baskets.sparkSession)
    model = FPGrowth(
        minSupport=(min_count - 0.5) / n_blocked, numPartitions=n_partitions
    ).fit(items)
    sorted_classes = sort_array("items")
    return materialize(
        model.freqItemsets.select(
            explode(
                array(
                    sorted_classes, F.slice(sorted_classes, 1, size(sorted_classes) - 1)
                )
            ).alias("kinds"),
            array_max("items").alias("kind"),
            col("freq").alias("support"),
        )
    )


def _extend_itemsets(
    frontier: DataFrame, extensions: DataFrame, token_classes: DataFrame
) -> DataFrame:
    """Generate frequent itemsets one token larger whose subsets are all below minimum confidence.

    Tokens are appended in (`kind`, `token`) order, so each itemset is generated once.
    `fewest` is the minimum allowed-row count among those subsets.
    """
    tokens = sort_array(array_append("tokens", col("token"))).alias("tokens")
    classes = array_union("kinds", array("kind")).alias("kinds")
    candidates = (
        frontier.join(extensions, "kinds")
        .join(broadcast(token_classes.select("kind", "token")), "kind")
        .where((col("kind") > array_max("kinds")) | (col("token") > col("last")))
        .select(tokens, classes, col("token").alias("last"), "support")
    )
    subsets = transform("tokens", lambda token: array_except("tokens", array(token)))
    return (
        candidates.withColumn("subset", explode(subsets))
        .join(frontier.select(col("tokens").alias("subset"), "allowed"), "subset")
        .groupBy(candidates.columns)
        .agg(F.min("allowed").alias("fewest"), count("*").alias("n_open"))
        .where(col("n_open") == size("tokens"))
        .drop("n_open")
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of `baskets` to every `rule` whose tokens are a subset of its `basket`.

    The inverted index stores each rule under a single token, the one whose rules have the lowest
    support. A URL is therefore compared with each rule at most once, and very common tokens produce
    few candidate pairs.
    """
    rule_tokens = rules.select(
        struct("*").alias("rule"), explode("tokens").alias("token")
    )
    token_support = rule_tokens.groupBy("token").agg(
        F.max("rule.support").alias("commonness")
    )
    rarest_token = F.min(struct("commonness", "token"))["token"].alias("token")
    inverted_index = materialize(
        rule_tokens.join(token_support, "token").groupBy("rule").agg(rarest_token)
    )
    candidates = baskets.withColumn("token", explode("basket")).join(
        inverted_index, "token"
    )
    return candidates.where(size(array_except("rule.tokens", "basket")) == 0).drop(
        "token"
    )
