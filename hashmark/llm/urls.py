"""URL filtering with an explicit allow/block list, falling back to association rules mined from labelled URLs.

Only built-in SQL functions and MLlib's FP-growth are used.
"""

import math
import string
from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.llm.documents import Materializer, pack_rows, unpack_rows, working_tables
from hashmark.operators.joins import lookup_join
from hashmark.scratch import materialize
from hashmark.session import shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group_index)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty without ``://``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Tokenize a URL into distinct lowercase words prefixed by URL part, such as ``host:casino`` or ``path:bonus``."""

    def tokenize_part(group_index: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_index)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.sort_array(
        F.array_distinct(
            F.concat(
                tokenize_part(1, "host"),
                tokenize_part(2, "path"),
                tokenize_part(3, "query"),
            )
        )
    )


def _repartition_evenly(df: DataFrame) -> DataFrame:
    """Hash-partition small but compute-heavy data with an explicit partition count, so AQE does not coalesce it."""
    return df.repartition(shuffle_partitions(df.sparkSession), F.xxhash64(*df.columns))


def _join_matching_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``pattern`` is a subset of its ``tokens``.

    The inverted index keys each rule on its ``rarest`` token only, which limits join fan-out on common tokens.
    """
    postings_df = _repartition_evenly(df).withColumn("rarest", F.explode("tokens"))
    return postings_df.join(rules_df, "rarest").filter(
        F.size(F.array_except("pattern", "tokens")) == 0
    )


def _url_count_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_urls", "n_blocked")]


def _block_rate() -> Column:
    return F.col("n_blocked") / F.col("n_urls")


def _frequent_tokens(occurrences_df: DataFrame, min_blocked: int) -> DataFrame:
    """Return the tokens found in at least ``min_blocked`` blocked URLs. Tokens that always co-occur share an ``item``.

    Co-occurrence is detected by comparing 128-bit hashes of the sets of URLs that contain each token.
    """
    url_set_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (0, 1))
    ).alias("holders")
    frequent_df = (
        occurrences_df.groupBy("token")
        .agg(*_url_count_sums(), url_set_hash)
        .filter(F.col("n_blocked") >= min_blocked)
    )
    # Prefix each token with its zero-padded count so that the rarest token in a pattern sorts first.
    prefixed_df = frequent_df.withColumn(
        "marked", F.format_string("%020d%s", "n_urls", "token")
    )
    return prefixed_df.withColumn(
        "item", F.min("marked").over(Window.partitionBy("n_urls", "holders"))
    ).drop("holders")


def _mine_short_basket_rules(
    baskets_df: DataFrame, min_blocked: int, is_confident: Column, store: Materializer
) -> DataFrame:
    """Use FP-growth to mine the minimal high-confidence patterns with enough blocked URLs in short baskets alone."""
    # FP-growth has no weights, so replicate rows. Copies beyond ``min_blocked`` cannot make more patterns frequent.
    replica_index = F.explode(
        F.sequence(F.lit(1), F.least("n_blocked", F.lit(min_blocked)))
    )
    short_baskets_df = baskets_df.filter(~F.col("is_long") & (F.col("n_blocked") > 0))
    blocked_df = store(
        short_baskets_df.select(F.col("tokens").alias("items"), replica_index).select(
            "items"
        )
    )
    n_blocked = blocked_df.count()
    if n_blocked < min_blocked:
        return baskets_df.select(
            F.col("tokens").alias("pattern"), "n_urls", "n_blocked"
        ).filter(F.lit(False))
    fp_growth = FPGrowth(
        minSupport=(min_blocked - 0.5) / n_blocked,
        numPartitions=shuffle_partitions(baskets_df.sparkSession),
    )
    itemsets_df = fp_growth.fit(blocked_df).freqItemsets
    patterns_df = store(
        itemsets_df.select(
            F.sort_array("items").alias("pattern"), F.array_min("items").alias("rarest")
        )
    )

    confident_df = store(
        _join_matching_rules(baskets_df, patterns_df)
        .groupBy("pattern", "rarest")
        .agg(*_url_count_sums())
        .filter(is_confident)
    )
    matches_df = _join_matching_rules(
        confident_df.select(F.col("pattern").alias("tokens")), confident_df
    )
    supersets_df = matches_df.filter(F.col("tokens") != F.col("pattern")).select(
        F.col("tokens").alias("pattern")
    )
    return confident_df.join(supersets_df, "pattern", "left_anti").drop("rarest")


def _prune_redundant_patterns(
    patterns_df: DataFrame, parents_df: DataFrame
) -> DataFrame:
    """Keep patterns for which removing any one item gives a pattern in ``parents_df`` that matches more allowed URLs.

    An item that excludes no allowed URLs cannot increase the confidence of the pattern or any of its supersets.
    """
    n_allowed = F.col("n_urls") - F.col("n_blocked")
    parent_counts_df = parents_df.select(
        F.col("pattern").alias("parent"), n_allowed.alias("parent_allowed")
    )
    subsets = F.transform("pattern", lambda item: F.array_remove("pattern", item))
    pairs_df = patterns_df.withColumn("parent", F.explode(subsets)).join(
        parent_counts_df, "parent"
    )
    more_selective_df = (
        pairs_df.filter(n_allowed < F.col("parent_allowed"))
        .groupBy(*patterns_df.columns)
        .count()
    )
    return more_selective_df.filter(F.col("count") == F.size("pattern")).drop("count")


def _mine_long_basket_rules(
    baskets_df: DataFrame, min_blocked: int, is_confident: Column, store: Materializer
) -> Iterator[DataFrame]:
    """Yield the minimal high-confidence patterns that occur in a long blocked basket, one DataFrame per length.

    The search is level-wise: patterns are extended by one item and counted over all baskets until no candidates remain.
    """
    is_long_blocked = F.col("is_long") & (F.col("n_blocked") > 0)
    projected_df = _repartition_evenly(baskets_df).withColumn(
        "pattern", F.array().cast("array<string>")
    )
    parents_df = baskets_df.filter(is_long_blocked)
    for length in count(1):
        if parents_df.isEmpty():
            return
        if length > 1:
            projected_df = store(
                projected_df.filter(F.size("tokens") > 0).join(
                    parents_df.select("pattern"), "pattern", "left_semi"
                )
            )
        # A projected basket keeps only the items after its pattern, so each pattern is generated once per basket.
        exploded_df = projected_df.select(
            "*", F.posexplode("tokens").alias("place", "item")
        )
        suffix = F.slice("tokens", F.col("place") + 2, F.size("tokens"))
        extension_columns = {
            "pattern": F.concat("pattern", F.array("item")),
            "tokens": suffix,
        }
        projected_df = exploded_df.withColumns(extension_columns).drop("place", "item")

        # A pattern's confidence cannot exceed the highest confidence of any basket that contains it.
        is_candidate = (F.bool_or(is_long_blocked) & F.bool_or(is_confident)).alias(
            "is_hopeful"
        )
        counts_df = projected_df.groupBy("pattern").agg(
            is_candidate, *_url_count_sums()
        )
        frequent_df = counts_df.filter(
            F.col("is_hopeful") & (F.col("n_blocked") >= min_blocked)
        ).drop("is_hopeful")
        level_df = store(
            _prune_redundant_patterns(frequent_df, parents_df)
            if length > 1
            else frequent_df
        )
        yield level_df.filter(is_confident)
        parents_df = level_df.filter(~is_confident)


def _expand_item_patterns(rules_df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Expand item patterns into every combination of one token per item, as a ``pattern`` and its ``rarest`` token."""
    item_tokens_df = frequent_df.groupBy("item").agg(
        F.collect_list("marked").alias("choice")
    )
    rule_items_df = rules_df.withColumn("item", F.explode("pattern")).join(
        item_tokens_df, "item"
    )
    expanded_df = rule_items_df.groupBy(*rules_df.columns).agg(
        F.collect_list("choice").alias("choices")
    )
    token_columns = [
        f"token_{index}"
        for index in range(rules_df.agg(F.max(F.size("pattern"))).first()[0] or 1)
    ]
    for index, name in enumerate(token_columns):
        expanded_df = expanded_df.withColumn(
            name, F.explode_outer(F.get("choices", index))
        )
    tokens = F.transform(
        F.sort_array(F.array_compact(F.array(*token_columns))),
        lambda prefixed: F.substr(prefixed, F.lit(21)),
    )
    return expanded_df.select(
        F.sort_array(tokens).alias("pattern"),
        tokens[0].alias("rarest"),
        "n_urls",
        "n_blocked",
    )


def mine_block_rules(
    labelled_df: DataFrame,
    min_support: float = 0.001,
    min_urls: int = 5,
    min_confidence: float = 0.6,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine association rules of the form "a URL with all these tokens is blocked" from (url, blocked) rows.

    A rule must match at least ``min_urls`` blocked URLs. These must make up at least ``min_support`` of all labelled
    URLs and ``min_confidence`` of the URLs it matches. Supersets of other rules are omitted. Rows with nulls are
    dropped, duplicate rows count once, and a URL with both labels counts toward both classes.

    The search is exhaustive. A URL's basket contains its frequent tokens that are not rules on their own, with tokens
    that always co-occur merged into one item. FP-growth enumerates every subset of a frequent basket, so baskets with
    more than ``basket_tokens`` items use a level-wise search instead. This cutoff does not affect the result.

    Returns a materialized DataFrame of (pattern, rarest, support, confidence).
    """
    with working_tables(labelled_df.sparkSession) as store:
        distinct_df = (
            labelled_df.select("url", F.col("blocked").cast("boolean"))
            .dropna()
            .distinct()
        )
        by_tokens = distinct_df.groupBy(url_tokens("url").alias("tokens"))
        counts_df = by_tokens.agg(
            F.count("*").alias("n_urls"), F.count_if("blocked").alias("n_blocked")
        )
        token_sets_df = store(
            counts_df.withColumn("basket", F.monotonically_increasing_id())
        )
        n_examples = token_sets_df.agg(F.sum("n_urls")).first()[0] or 1
        min_blocked = max(min_urls, math.ceil(min_support * n_examples), 1)
        is_confident = _block_rate() >= min_confidence

        occurrences_df = token_sets_df.select(
            "basket", "n_urls", "n_blocked", F.explode("tokens").alias("token")
        )
        frequent_df = store(_frequent_tokens(occurrences_df, min_blocked))
        low_confidence_df = occurrences_df.join(
            frequent_df.filter(~is_confident).select("token", "item"), "token"
        )
        items = F.sort_array(F.collect_set("item")).alias("tokens")
        itemsets_df = (
            low_confidence_df.groupBy("basket", "n_urls", "n_blocked")
            .agg(items)
            .groupBy("tokens")
            .agg(*_url_count_sums())
        )
        baskets_df = store(
            itemsets_df.withColumn("is_long", F.size("tokens") > basket_tokens)
        )

        rule_dfs = [
            frequent_df.filter(is_confident).select(
                F.array("item").alias("pattern"), "n_urls", "n_blocked"
            ),
            _mine_short_basket_rules(baskets_df, min_blocked, is_confident, store),
            *_mine_long_basket_rules(baskets_df, min_blocked, is_confident, store),
        ]
        rules_df = _expand_item_patterns(
            store(reduce(DataFrame.unionByName, rule_dfs).distinct()), frequent_df
        )
        support = (F.col("n_blocked") / n_examples).alias("support")
        return materialize(
            rules_df.select(
                "pattern", "rarest", support, _block_rate().alias("confidence")
            )
        )


def _match_list_entries(urls_df: DataFrame, filter_list_df: DataFrame) -> DataFrame:
    """Return (url, entry) rows with the longest matching allow/block list entry for each URL."""
    entries_df = filter_list_df.select(
        F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias(
            "domain"
        ),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    ).dropna()
    max_depth = entries_df.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    suffixes = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    parsed_df = urls_df.select(
        "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    matches_df = parsed_df.withColumn("domain", F.explode(suffixes)).join(
        entries_df, "domain"
    )
    rule = F.concat("domain", "prefix")
    longest_match = F.max(F.struct(F.length(rule), "verdict", rule.alias("rule")))
    return (
        matches_df.filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("url")
        .agg(longest_match.alias("entry"))
    )


def with_url_verdicts(
    pages_df: DataFrame, filter_list_df: DataFrame, mined_rules_df: DataFrame
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``verdict``, ``pattern`` and ``confidence``.

    ``filter_list_df`` has columns (host, path, verdict). An entry matches URLs on its host or any subdomain by path
    prefix. The longest match becomes the ``rule`` and sets the verdict; block wins ties. Unlisted URLs are blocked if
    they match a rule from ``mine_block_rules``. ``pattern`` is the highest-confidence matching mined rule, if any.

    A URL that is null or has no ``://`` has an empty host and path and is allowed. Each distinct URL is evaluated once.
    """
    packed_df = pack_rows(pages_df, F.coalesce("url", F.lit("")).alias("url"))
    urls_df = packed_df.select("url").distinct()
    matches_df = _join_matching_rules(
        urls_df.withColumn("tokens", url_tokens("url")), mined_rules_df
    )
    best_matches_df = matches_df.groupBy("url").agg(
        F.max(F.struct("confidence", "pattern")).alias("mined")
    )
    decisions_df = _match_list_entries(urls_df, filter_list_df).join(
        best_matches_df, "url", "full"
    )
    return unpack_rows(
        lookup_join(packed_df, decisions_df, ["url"]),
        {
            "host": url_host("url"),
            "path": url_path("url"),
            "rule": F.col("entry.rule"),
            "verdict": F.coalesce(
                "entry.verdict", F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
            ),
            "pattern": F.col("mined.pattern"),
            "confidence": F.col("mined.confidence"),
        },
    )
