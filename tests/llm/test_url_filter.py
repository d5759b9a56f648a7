"""Test URL filtering with listed and mined rules. All hosts and labels are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import pytest

from rateloom.llm import plans
from rateloom.llm.plans_sql import LISTED_URL_RULES
from rateloom.llm.url_filter import ALLOW, BLOCK, classify_urls, mine_rules
from tests.llm.sql import assert_matches_corpus_sql
from tests.llm.support import has_no_python_operators, with_conflicting_columns
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows

LABELLED_URL_SCHEMA = "url STRING, verdict STRING"


def generate_labelled_urls(seed, count):
    """Yield (url, label, tokens), blocking casino hosts and paths with both "free" and "pills", with 2% label noise."""
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["news", "shop", "wiki", "casino"])
        first, second = rng.sample(["free", "pills", "maps", "help"], 2)
        is_blocked = (host == "casino" or {first, second} == {"free", "pills"}) != (
            rng.random() < 0.02
        )
        tokens = sorted(
            [f"host:{host}", "host:invalid", f"path:{first}", f"path:{second}"]
        )
        yield f"https://{host}.invalid/{first}/{second}/{i}", (
            BLOCK if is_blocked else ALLOW
        ), tokens


def iter_token_subsets(tokens, max_size):
    return (
        subset for n in range(1, max_size + 1) for subset in combinations(tokens, n)
    )


def mine_rules_brute_force(rows, n_urls):
    counts = Counter(
        (itemset, verdict)
        for _, verdict, tokens in rows
        for itemset in iter_token_subsets(tokens, 4)
    )
    confidences = {
        rule: n / (counts[rule[0], ALLOW] + counts[rule[0], BLOCK])
        for rule, n in counts.items()
    }
    strong_rules = {
        rule: confidence
        for rule, confidence in confidences.items()
        if confidence >= 0.9 and counts[rule] >= 10
    }
    return [
        (list(itemset), verdict, confidence, counts[itemset, verdict] / n_urls)
        for (itemset, verdict), confidence in strong_rules.items()
        if all(
            strong_rules.get((subset, verdict), 0) < confidence
            for subset in iter_token_subsets(itemset, len(itemset) - 1)
        )
    ]


def test_mined_rules_match_brute_force_and_classify_held_out_urls(spark):
    rows = list(generate_labelled_urls(1, 2000))
    noise = [(None, BLOCK), (rows[0][0], None), *[rows[1][:2]] * 500]
    rules_df = mine_rules(
        with_conflicting_columns(
            make_df(spark, [*(row[:2] for row in rows), *noise], LABELLED_URL_SCHEMA)
        )
    )
    assert_same_rows(
        rules_df.drop("anchor"),
        mine_rules_brute_force(rows, len(rows) + 1),
        tolerance=1e-12,
    )

    held_out_df = make_df(
        spark,
        [row[:2] for row in generate_labelled_urls(2, 1000)],
        "url STRING, truth STRING",
    )
    assert (
        classify_urls(held_out_df, [], rules_df).filter("verdict = truth").count()
        >= 965
    )
    casino_urls_df = make_df(
        spark, [("https://casino.org/",), ("https://casino.net/",)], "url STRING"
    )
    classified_df = classify_urls(casino_urls_df, plans.URL_RULES, rules_df).select(
        "rule", "verdict"
    )
    assert_same_rows(classified_df, [("org/", ALLOW), (None, BLOCK)])


@pytest.mark.parametrize("tree_tokens", [0, 7, 20])
def test_rule_mining_counts_all_tokens_of_long_urls(spark, tree_tokens):
    rng = random.Random(3)
    segments = "free pills maps help news shop wiki bets jobs cars food toys".split()
    rows = []
    for i in range(400):
        path = rng.sample(segments, rng.choice([2, 3, 3, 4, 4, 5]) if i % 50 else 7)
        is_blocked = ("bets" in path or {"free", "pills"} <= set(path)) != (
            rng.random() < 0.04
        )
        tokens = sorted(["host:invalid", *(f"path:{segment}" for segment in path)])
        rows.append(
            (
                f"https://invalid/{'/'.join(path)}/{i}",
                BLOCK if is_blocked else ALLOW,
                tokens,
            )
        )
    rules_df = mine_rules(
        make_df(spark, [row[:2] for row in rows], LABELLED_URL_SCHEMA),
        tree_tokens=tree_tokens,
    )
    assert_same_rows(
        rules_df.drop("anchor"),
        mine_rules_brute_force(rows, len(rows)),
        tolerance=1e-12,
    )


def test_rule_mining_avoids_combinatorial_explosion_on_frequent_tokens(spark):
    segments = [
        first + second for first, second in combinations("abcdefghijklmnopqrstu", 2)
    ]
    rows = [
        (f"http://invalid/{'/'.join(segments)}/{i}", BLOCK if i else ALLOW)
        for i in range(30)
    ]
    expected = [
        ([token], BLOCK)
        for token in ["host:invalid", *(f"path:{segment}" for segment in segments)]
    ]
    assert_same_rows(
        mine_rules(make_df(spark, rows, LABELLED_URL_SCHEMA)).select(
            "tokens", "verdict"
        ),
        expected,
    )


def test_listed_rules_handle_edge_case_urls(spark):
    long_path = "/es/" + "x/" * 100_000
    cases = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        *[
            (
                "HTTP://WWW.Example.ORG/es/É?a#b",
                "www.example.org",
                "/es/É",
                "example.org/es/",
                BLOCK,
            )
        ]
        * 2,
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, ALLOW),
        ("x?u=http://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", BLOCK),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            BLOCK,
        ),
    ]
    pages_df = make_df(
        spark, [(case[0], "stale") for case in cases], "url STRING, verdict STRING"
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df),
        plans.URL_RULES,
        mine_rules(make_df(spark, [], LABELLED_URL_SCHEMA)),
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )
    assert collect_rows(classified_df.select("tokens", "confidence").distinct()) == [
        ("clash", "clash")
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], LABELLED_URL_SCHEMA)
    assert (
        classify_urls(empty_df, plans.URL_RULES, mine_rules(empty_df)).collect() == []
    )


def test_url_verdicts_matches_reference_sql_without_python_operators(
    spark, sample_dir, written_plans
):
    classified_df = plans.url_verdicts(spark, sample_dir)
    assert_matches_corpus_sql(classified_df, sample_dir, LISTED_URL_RULES)
    assert has_no_python_operators([*written_plans, get_physical_plan(classified_df)])
