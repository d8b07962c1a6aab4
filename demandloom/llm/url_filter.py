"""Filter URLs using allowlists, blocklists and association rules mined from labelled URLs with FP-growth."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    array_sort,
    array_union,
    bit_xor,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    forall,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from demandloom.llm.expressions import lower_ascii
from demandloom.operators.combining import fits_broadcast, lookup_join, union_by_name
from demandloom.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_BLOCKED_ITEM = "label:blocked"

# FP-growth enumerates every subset of a frequent URL, so URLs with more items than this use a level-wise search.
_SHORT_URL_LIMIT = 8


class ListedRule(NamedTuple):
    """Allowlist or blocklist entry matching a lowercase `host` and its subdomains, for paths prefixed with `path`."""

    verdict: str
    host: str
    path: str = "/"


def apply_lists(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, and longest matching `rule` and its `verdict` (null if unmatched).

    The host runs from the first `://` to `/`, `?`, `#` or the end of the URL, with ASCII letters lowercased. The path
    runs from there to `?`, `#` or the end. Both are empty if the URL is null or has no `://`. Ties between rules of
    equal length prefer the longer host, then `block`.
    """
    url = coalesce(url_column, lit(""))
    host = col("host")
    path = col("path")
    parsed_urls = pages.select(
        col(id_column).alias("page_id"),
        lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    rule_matches = (
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            listed_rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule),
            reverse=True,
        )
    )
    best_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed_urls.withColumn("listed", best_match).select(
        *parsed_urls.columns, "listed.*"
    )


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    min_count: int = 10,
) -> DataFrame:
    """Mine token combinations that predict a blocked URL, from `host`, `path` and the boolean label `blocked`.

    Returns `tokens`, `confidence` and `support`. The blocked rows matching a rule must number at least `min_count`
    and make up at least `min_support` of all labelled rows. A rule is dropped if a proper subset of its tokens is
    already a rule. Null labels are ignored, duplicate rows count separately, and unlabelled input yields no rules.

    All tokens of every URL are considered. Each token doubles the number of itemsets, so the search is pruned
    without affecting the result: tokens that are rules on their own are excluded from combinations, and tokens that
    always co-occur are merged into one item.
    """
    examples = materialize(
        labelled.dropna(subset="blocked").select(
            _tokenize_url().alias("tokens"), "blocked"
        )
    )
    num_examples = examples.count()
    min_support_count = max(min_count, math.ceil(min_support * num_examples), 1)
    is_frequent = col("bad") >= min_support_count
    confidence = col("bad") / col("all")
    is_confident = confidence >= min_confidence

    urls = materialize(
        examples.groupBy("tokens").agg(
            count_if("blocked").alias("bad"), count("*").alias("all")
        )
    )
    frequent_tokens = materialize(_token_counts(urls).filter(is_frequent))
    cooccurring = frequent_tokens.filter(~is_confident).groupBy("occurrences")
    items = materialize(
        cooccurring.agg(
            F.min("token").alias("item"), collect_list("token").alias("members")
        )
    )
    url_items = materialize(_with_items(urls, items))
    baskets = materialize(url_items.groupBy(col("items").alias("tokens")).agg(*_sums()))

    # A rule that matches no long blocked URL has the same support, and no lower confidence, on short URLs alone.
    short_urls = lookup_join(examples, url_items, ["tokens"]).filter(
        size("items").between(2, _SHORT_URL_LIMIT)
    )
    items_with_label = when(
        col("blocked"), array_append("items", _BLOCKED_ITEM)
    ).otherwise(col("items"))
    transactions = materialize(short_urls.select(items_with_label.alias("items")))
    fp_growth = FPGrowth(
        minSupport=(min_support_count - 0.5)
        / max(transactions.count(), min_support_count),
        minConfidence=min_confidence,
    )
    block_rules = fp_growth.fit(transactions).associationRules.filter(
        col("consequent")[0] == _BLOCKED_ITEM
    )
    short_url_rules = block_rules.select(array_sort("antecedent").alias("tokens"))
    candidates = materialize(
        union_by_name(
            [short_url_rules, *_rules_in_long_urls(baskets, is_frequent, is_confident)]
        ).distinct()
    )

    candidate_counts = (
        _join_matching_rules(baskets, candidates)
        .groupBy(col("mined.tokens").alias("tokens"))
        .agg(*_sums())
    )
    rules = materialize(candidate_counts.filter(is_frequent & is_confident))
    redundant = _join_matching_rules(rules.select("tokens"), rules).filter(
        col("tokens") != col("mined.tokens")
    )
    multi_token_rules = _expand_rules(
        rules.join(redundant, "tokens", "left_anti"), items
    )
    single_token_rules = frequent_tokens.filter(is_confident).select(
        array("token").alias("tokens"), "bad", "all"
    )
    metrics = confidence.alias("confidence"), (col("bad") / max(num_examples, 1)).alias(
        "support"
    )
    return materialize(
        union_by_name([single_token_rules, multi_token_rules]).select(
            "tokens", *metrics
        )
    )


def filter_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Extend `apply_lists` with a `verdict` for every row, plus the best matching `mined_rule` and its `confidence`.

    Listed rules take precedence. Otherwise, a URL is blocked if it contains all tokens of a mined rule, with ties in
    confidence broken by ascending rule name. A URL with no host or path is allowed. Each input row produces one
    output row, including duplicates and null ids. Other columns are ignored, and empty input returns no rows.
    """
    urls = apply_lists(pages, listed_rules, id_column, url_column)
    tokenized = urls.withColumn("tokens", _tokenize_url())
    matches = _join_matching_rules(tokenized.select("tokens").distinct(), mined_rules)
    rule_name = array_join("mined.tokens", " ")
    confidence = col("mined.confidence")
    best_matches = matches.groupBy("tokens").agg(
        min_by(rule_name, struct(-confidence, rule_name)).alias("mined_rule"),
        F.max(confidence).alias("confidence"),
    )
    verdict = coalesce(
        "verdict", when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    )
    classified = lookup_join(
        tokenized, materialize(best_matches), ["tokens"]
    ).withColumn("verdict", verdict)
    return classified.select(*urls.columns, "mined_rule", "confidence")


def _tokenize_url() -> Column:
    """Return the distinct tokens of `host` and `path`, prefixed by source column. Numbers are normalized to 0."""

    def tokenize(column: str) -> Column:
        words = regexp_extract_all(
            regexp_replace(lower_ascii(column), r"\d+", "0"), lit(r"\p{L}+|0"), 0
        )
        return transform(words, lambda word: concat(lit(f"{column}:"), word))

    return array_union(tokenize("host"), tokenize("path"))


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("bad", "all")]


def _token_counts(urls: DataFrame) -> DataFrame:
    """Sum `bad` and `all` per `token`, and add `occurrences`, a 128-bit digest of the distinct URLs containing it."""
    digests = {half: xxhash64(lit(half), "tokens") for half in ("low", "high")}
    postings = urls.withColumns(digests).withColumn("token", explode("tokens"))
    return postings.groupBy("token").agg(
        *_sums(), array(*map(bit_xor, digests)).alias("occurrences")
    )


def _with_items(urls: DataFrame, items: DataFrame) -> DataFrame:
    """Add an `items` column with the sorted items found among each URL's tokens."""
    item_lookup = items.select(col("item").alias("token"), "item")
    postings = lookup_join(
        urls.withColumn("token", explode("tokens")), item_lookup, ["token"]
    )
    return postings.groupBy(*urls.columns).agg(
        array_sort(collect_list("item")).alias("items")
    )


def _rules_in_long_urls(
    baskets: DataFrame, is_frequent: Column, is_confident: Column
) -> Iterator[DataFrame]:
    """Yield the `tokens` of the minimal rules that match a long blocked URL, one DataFrame per itemset size.

    Counts are computed over all `baskets`. An itemset is extended only while it can still become such a rule: it must
    occur in a basket that itself meets the confidence threshold, it must not contain a rule, and each of its items
    must exclude an allowed URL that the remaining items match.
    """
    is_long_blocked = (size("basket") > _SHORT_URL_LIMIT) & (col("bad") > 0)
    allowed_count = col("all") - col("bad")
    candidates = baskets.withColumnRenamed("tokens", "basket")
    if candidates.filter(is_long_blocked).isEmpty():
        return
    candidates = candidates.withColumns(
        {"tokens": array().cast("array<string>"), "last": lit("")}
    )
    frontier = None
    while frontier is None or not frontier.isEmpty():
        candidates = candidates.withColumn(
            "last", explode(F.filter("basket", lambda item: item > col("last")))
        )
        candidates = candidates.withColumn(
            "tokens", array_append("tokens", col("last"))
        )
        is_promising = (bool_or(is_long_blocked) & bool_or(is_confident)).alias(
            "promising"
        )
        itemsets = (
            candidates.groupBy("tokens")
            .agg(is_promising, *_sums())
            .filter(is_frequent & col("promising"))
        )
        if frontier is not None:
            subsets = transform("tokens", lambda item: array_remove("tokens", item))
            previous_level = frontier.toDF("subset", "allowed_before")
            with_subsets = itemsets.withColumn("subset", explode(subsets)).join(
                previous_level, "subset"
            )
            more_selective = (
                with_subsets.filter(allowed_count < col("allowed_before"))
                .groupBy("tokens", "bad", "all")
                .count()
            )
            itemsets = more_selective.filter(col("count") == size("tokens"))
        itemsets = materialize(itemsets)
        yield itemsets.filter(is_confident).select("tokens")
        frontier = itemsets.filter(~is_confident).select(
            "tokens", allowed_count.alias("allowed")
        )
        candidates = candidates.join(
            broadcast(frontier) if fits_broadcast(frontier) else frontier,
            "tokens",
            "left_semi",
        )


def _expand_rules(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Expand each item-level rule into token-level rules, using the Cartesian product of its items' member tokens."""
    rule_items = lookup_join(
        rules.withColumn("item", explode("tokens")), items, ["item"]
    )
    grouped = rule_items.groupBy(*rules.columns).agg(
        collect_list("members").alias("choices")
    )

    def extend_combinations(acc: Column, members: Column) -> Column:
        return flatten(
            transform(
                acc,
                lambda prefix: transform(
                    members, lambda token: array_append(prefix, token)
                ),
            )
        )

    combinations = aggregate(
        "choices", array(array()).cast("array<array<string>>"), extend_combinations
    )
    expanded = grouped.select(explode(combinations).alias("tokens"), "bad", "all")
    return expanded.withColumn("tokens", array_sort("tokens"))


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of its `tokens`, adding the rule as the struct `mined`.

    The inverted index keys each rule only by its least common token among the rules, so a row matches it at most once.
    """
    postings = rules.select(
        explode("tokens").alias("token"), struct("*").alias("mined")
    )
    with_counts = postings.join(postings.groupBy("token").count(), "token")
    index = materialize(
        with_counts.groupBy("mined").agg(
            min_by("token", struct("count", "token")).alias("token")
        )
    )
    probes = df.withColumn("token", explode("tokens"))
    candidates = probes.join(
        broadcast(index) if fits_broadcast(index) else index, "token"
    )
    return candidates.filter(
        forall("mined.tokens", lambda token: array_contains("tokens", token))
    ).drop("token")
