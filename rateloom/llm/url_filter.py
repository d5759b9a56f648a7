"""Classify URLs with allowlist/blocklist rules and association rules mined from labelled URLs, without Python UDFs."""

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    explode,
    expr,
    getbit,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from rateloom.llm.spreading import Materializer
from rateloom.operators.skew import salted_join, get_shuffle_partitions
from rateloom.sources.storage import (
    checkpoint,
    empty_dataframe,
    scratch_tables,
    unique_name,
)

ALLOW, BLOCK = "allow", "block"

_COUNTED_RULE_SCHEMA = (
    "tokens ARRAY<STRING>, verdict STRING, confidence DOUBLE, n_right BIGINT"
)
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"


class ListedRule(NamedTuple):
    """An allowlist or blocklist entry for a lowercase host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without a ``://``."""
    return translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's sorted, distinct tokens, each prefixed with its URL component, as in ``path:casino``."""

    def extract_tokens(component: str, group_index: int) -> Column:
        words = regexp_extract_all(
            lower(_url_part(url, group_index)), lit(r"\p{L}{2,}"), 0
        )
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return sort_array(
        array_distinct(
            concat(
                extract_tokens("host", 1),
                extract_tokens("path", 2),
                extract_tokens("query", 3),
            )
        )
    )


def match_listed_rule(
    host: Column, path: Column, rules: Sequence[ListedRule]
) -> Column:
    """Return the ``rule`` (host and path) and ``verdict`` of the longest match, or null. Block rules win ties."""
    cases = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def mine_rules(
    labelled_df: DataFrame,
    min_confidence: float = 0.9,
    min_support: float = 0.002,
    min_urls: int = 10,
    max_rule_tokens: int = 4,
    tree_tokens: int = 10,
) -> DataFrame:
    """Mine association rules that predict the ``verdict`` of a ``url`` from its tokens, using FP-growth.

    A rule has up to ``max_rule_tokens`` sorted ``tokens``, a ``verdict``, its ``confidence`` and ``support``, and its
    rarest token as ``anchor``. It must be correct for at least ``min_confidence`` of the URLs it matches,
    ``min_support`` of all URLs, and ``min_urls`` URLs. It is pruned if a subset of its tokens predicts at least as well.

    Tokens are never truncated. FP-growth enumerates all 2 ** n itemsets of n shared tokens, so URLs with more than
    ``tree_tokens`` frequent tokens are excluded from the FP-trees and their itemsets are counted with joins instead.
    This limit affects performance only, not the result.

    Rows are deduplicated, and those whose verdict is neither allow nor block are dropped. A null or empty URL has no
    tokens. Other columns are ignored, and empty input produces no rules.
    """
    valid_df = (
        labelled_df.filter(col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .distinct()
    )
    with scratch_tables(labelled_df.sparkSession) as materialize:
        urls_df = materialize(
            valid_df.select(
                sha2("url", 256).alias("key"),
                "verdict",
                url_tokens(col("url")).alias("held"),
            )
        )
        n_urls = urls_df.count()
        min_count = max(min_urls, min_support * n_urls, 1)
        postings_df = urls_df.select("key", "verdict", explode("held").alias("token"))
        frequent_tokens_df = materialize(
            postings_df.groupBy("token")
            .agg(count("*").alias("n"))
            .filter(col("n") >= min_count)
        )
        baskets_df = materialize(
            _build_baskets(postings_df, frequent_tokens_df).withColumn(
                "is_long", size("held") > tree_tokens
            )
        )

        def select_strong_rules(rules_df: DataFrame) -> DataFrame:
            strong_df = rules_df.filter(
                (col("confidence") >= min_confidence)
                & (size("tokens") <= max_rule_tokens)
            )
            return materialize(
                _with_anchor_token(
                    strong_df.withColumn("support", col("n_right") / n_urls).drop(
                        "n_right"
                    ),
                    frequent_tokens_df,
                )
            )

        rules_df = select_strong_rules(
            _mine_fp_growth_rules(
                baskets_df.filter("NOT is_long"), min_count, min_confidence
            )
        )
        if baskets_df.filter("is_long").count():
            undercounted_df = (
                _join_matching_itemsets(baskets_df.filter("is_long"), "held", rules_df)
                .select("tokens")
                .distinct()
            )
            recounted_df = select_strong_rules(
                _mine_long_basket_rules(
                    baskets_df, min_count, max_rule_tokens, materialize
                )
            )
            rules_df = materialize(
                rules_df.join(undercounted_df, "tokens", "anti").unionByName(
                    recounted_df
                )
            )
        return checkpoint(_drop_redundant_rules(rules_df))


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules_df: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its listed ``rule``, its ``mined_rule`` and its ``verdict``.

    A matching listed rule takes precedence. Next is the highest-confidence mined rule whose tokens all occur in the
    URL, with ties broken by higher support and then in favour of blocking. If no rule matches, ``default`` applies.
    Mined rules are joined on their anchor token once per distinct token set, so a hot host adds no extra cost.

    A URL that is null, empty or missing ``://`` has an empty host and path and gets the default verdict. URLs are
    never truncated. Each row is classified independently, including duplicates, and empty input returns an empty
    result. All input columns are preserved, but any that share a name with the five added columns are overwritten.
    """
    tokens_col = unique_name("tokens")
    best_rule_col = unique_name("best")
    tokenized_df = pages.withColumn(tokens_col, url_tokens(col("url")))
    matches_df = _join_matching_itemsets(
        tokenized_df.select(tokens_col).distinct(), tokens_col, mined_rules_df
    )
    best_rules_df = matches_df.groupBy(tokens_col).agg(
        F.max(struct("confidence", "support", "verdict", "tokens")).alias(best_rule_col)
    )
    joined_df = salted_join(
        tokenized_df, checkpoint(best_rules_df), [tokens_col], "left"
    )
    parsed_df = joined_df.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    listed_match = match_listed_rule(col("host"), col("path"), listed_rules)
    mined_match = col(best_rule_col)
    verdict_cols = {
        "rule": listed_match.rule,
        "verdict": coalesce(listed_match.verdict, mined_match.verdict, lit(default)),
        "mined_rule": array_join(mined_match.tokens, " "),
    }
    return parsed_df.withColumns(verdict_cols).drop(tokens_col, best_rule_col)


def _url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group_index)


def _join_matching_itemsets(
    df: DataFrame, tokens_col: str, itemsets_df: DataFrame
) -> DataFrame:
    """Join rows to the itemsets whose ``tokens`` are a subset of ``tokens_col``, using ``anchor`` as the join key."""
    candidates_df = salted_join(
        df.withColumn("anchor", explode(tokens_col)), itemsets_df, ["anchor"]
    )
    return candidates_df.filter(size(array_except("tokens", tokens_col)) == 0)


def _build_baskets(postings_df: DataFrame, frequent_tokens_df: DataFrame) -> DataFrame:
    """Build one basket per URL, with its ``verdict`` and its frequent tokens in the ``held`` column."""
    postings_by_url = salted_join(postings_df, frequent_tokens_df, ["token"]).groupBy(
        "key", "verdict"
    )
    return postings_by_url.agg(sort_array(collect_list("token")).alias("held")).drop(
        "key"
    )


def _mine_fp_growth_rules(
    baskets_df: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    spark = baskets_df.sparkSession
    n_baskets = baskets_df.count()
    if min_count > n_baskets:
        return empty_dataframe(spark, _COUNTED_RULE_SCHEMA)
    min_support = (min_count - 1e-6) / n_baskets
    fp_growth = FPGrowth(
        minSupport=min_support,
        minConfidence=min_confidence,
        numPartitions=get_shuffle_partitions(spark),
    )
    model = fp_growth.fit(
        baskets_df.select(array_append("held", col("verdict")).alias("items"))
    )
    return model.associationRules.select(
        sort_array("antecedent").alias("tokens"),
        col("consequent")[0].alias("verdict"),
        "confidence",
        F.round(col("support") * n_baskets).cast("long").alias("n_right"),
    ).filter(col("verdict").isin(ALLOW, BLOCK))


def _mine_long_basket_rules(
    baskets_df: DataFrame, min_count: float, max_tokens: int, materialize: Materializer
) -> DataFrame:
    """Mine the itemsets that occur in long baskets level by level (Apriori-style), counting them over all baskets.

    An itemset is not extended if it is infrequent, if all its URLs have the same verdict, or if its last token did not
    narrow the matching URLs. In those cases no extension could outperform its own subsets.
    """
    n, n_blocked = col("n"), col("n_blocked")
    basket_aggs = count("*").alias("n"), count_if(col("verdict") == BLOCK).alias(
        "n_blocked"
    )
    baskets_df = materialize(baskets_df.groupBy("held", "is_long").agg(*basket_aggs))
    next_tokens = F.filter("held", lambda token: token > col("anchor"))
    extended_itemset = explode(
        transform(next_tokens, lambda token: array_append("tokens", token))
    )
    itemset_aggs = (
        F.sum(n).alias("n"),
        F.sum(n_blocked).alias("n_blocked"),
        bool_or("is_long").alias("is_long"),
    )
    should_keep = (
        col("is_long")
        & (greatest(n_blocked, n - n_blocked) >= min_count)
        & ~n.eqNullSafe(col("n_before"))
    )

    initial_cols = {
        "tokens": array().cast("array<string>"),
        "anchor": lit(""),
        "n_before": lit(None).cast("long"),
    }
    frontier_df = baskets_df.withColumns(initial_cols)
    levels = []
    while True:
        candidates_df = (
            frontier_df.withColumn("tokens", extended_itemset)
            .groupBy("tokens", "n_before")
            .agg(*itemset_aggs)
        )
        levels.append(materialize(candidates_df.filter(should_keep)))
        mixed_verdict_df = levels[-1].filter(n_blocked.between(1, n - 1))
        if len(levels) >= max_tokens or mixed_verdict_df.count() == 0:
            break
        prefixes_df = mixed_verdict_df.select(
            "tokens", array_max("tokens").alias("anchor"), n.alias("n_before")
        )
        frontier_df = _join_matching_itemsets(baskets_df, "held", prefixes_df)
    verdict_counts = explode(
        create_map(lit(BLOCK), n_blocked, lit(ALLOW), n - n_blocked)
    )
    counts_df = reduce(DataFrame.unionByName, levels).select(
        "tokens", n, verdict_counts.alias("verdict", "n_right")
    )
    return (
        counts_df.filter(col("n_right") >= min_count)
        .withColumn("confidence", col("n_right") / n)
        .drop("n")
    )


def _drop_redundant_rules(rules_df: DataFrame) -> DataFrame:
    def select_subset(bitmask: Column) -> Column:
        return F.filter("tokens", lambda _, i: getbit(bitmask, i) == 1)

    proper_subset = explode(
        transform(
            sequence(lit(0), expr("shiftleft(1, size(tokens)) - 2")), select_subset
        )
    )
    parents_df = rules_df.select(
        col("tokens").alias("shorter"), "verdict", col("confidence").alias("without")
    )
    rule_pairs_df = rules_df.withColumn("shorter", proper_subset).join(
        parents_df, ["shorter", "verdict"]
    )
    redundant_df = rule_pairs_df.filter("without >= confidence").select(
        "tokens", "verdict"
    )
    return rules_df.join(redundant_df, ["tokens", "verdict"], "anti")


def _with_anchor_token(rules_df: DataFrame, frequent_tokens_df: DataFrame) -> DataFrame:
    token_counts_df = rules_df.withColumn("token", explode("tokens")).join(
        frequent_tokens_df, "token"
    )
    return token_counts_df.groupBy(*rules_df.columns).agg(
        F.min(struct("n", "token")).token.alias("anchor")
    )
