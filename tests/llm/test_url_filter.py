"""Test the URL filter and its character-level Markov models. All URLs are fake test data."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from regmill.llm.markov import SYMBOLS, UNIFORM_WEIGHT, fit_likelihood_ratio_model
from regmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from tests.llm.corpus import generate_text, has_native_plan, table


def create_pages_df(spark, urls):
    rows = [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)]
    return table(spark, rows, page_id="int64", url="string")


def steps(text, order):
    padded = (
        "\x1f" * order
        + "".join(c if " " <= c <= "~" else "\x7f" for c in text)
        + "\x1f"
    )
    return [
        (padded[end - order : end], padded[end]) for end in range(order, len(padded))
    ]


def compute_reference_log_ratio(examples, text, order, min_share):
    counts = {label: defaultdict(Counter) for label in (True, False)}
    for example, label in examples:
        for context, symbol in steps(example, order):
            for start in range(order + 1):
                counts[label][context[start:]][symbol] += 1

    def compute_probability(label, context, symbol):
        prob = 1 / SYMBOLS
        for suffix in (context[start:] for start in range(order, -1, -1)):
            if any(
                c[suffix].total() >= max(1, min_share * c[""].total())
                for c in counts.values()
            ):
                symbol_counts = counts[label][suffix]
                num_distinct = max(len(counts[label][suffix]), 1)
                prob = (symbol_counts[symbol] + num_distinct * prob) / (
                    symbol_counts.total() + num_distinct
                )
        return (1 - UNIFORM_WEIGHT) * prob + UNIFORM_WEIGHT / SYMBOLS

    return sum(
        math.log(compute_probability(True, *s) / compute_probability(False, *s))
        for s in steps(text, order)
    )


def test_log_ratios_match_reference_witten_bell_model(spark):
    rng = Random(1)
    examples = [(generate_text(rng, 3), False) for _ in range(40)]
    examples += [(generate_text(rng, 1) + "é1", True) for _ in range(20)]
    train_df = spark.createDataFrame(
        [*examples, (None, True)], "text string, is_positive boolean"
    )
    model = fit_likelihood_ratio_model(train_df, order=3, min_share=0.01)
    texts = spark.createDataFrame(
        [(text,) for text in ("", "bace di", "tö1", "?\n")], "text string"
    )
    for text, score in model.mean_log_ratios(texts, ["text"]).collect():
        expected = compute_reference_log_ratio(examples, text, 3, 0.01) / (
            len(text) + 1
        )
        assert score == pytest.approx(expected, abs=1e-5)
    for text, total in texts.select("text", model.first_order()(texts.text)).collect():
        assert total == pytest.approx(
            compute_reference_log_ratio(examples, text, 1, 0.01), abs=0.01
        )
    assert model.contexts.count() < len(
        {c for text, _ in examples for c, _ in steps(text, 3)}
    )


def test_longest_rule_takes_precedence_and_block_wins_ties(spark):
    rules = [
        UrlRule(ALLOW, "a.test"),
        UrlRule(BLOCK, "test", "/xy"),
        UrlRule(ALLOW, "a.test", "/xyz"),
    ]
    urls = [
        "s://B.A.test/xyz?q",
        "s://a.test/xy",
        "s://a.test/x",
        "s://ba.test/x",
        "s://a.test",
    ]
    verdicts = [
        row.verdict
        for row in sorted(apply_rules(create_pages_df(spark, urls), rules).collect())
    ]
    assert verdicts == [ALLOW, BLOCK, ALLOW, None, None]


def test_model_generalizes_to_unlisted_hosts(spark):
    rng = Random(2)

    def generate_url(is_spam, tld):
        name, page = generate_text(rng, 2).split()
        if is_spam:
            spam_keyword = rng.choice(["casino", "bet"])
            return f"http://{name}-{spam_keyword}{rng.randrange(999)}.{tld}/go"
        return f"http://{rng.choice(['docs', 'news'])}.{name}.{tld}/articles/{page}"

    urls = [generate_url(index % 2, "test") for index in range(200)]
    urls += [
        generate_url(is_spam, "invalid" if is_spam else "example")
        for is_spam in (True, False) * 400
    ]
    pages = create_pages_df(spark, [*urls, None])
    rules = [UrlRule(BLOCK, "invalid"), UrlRule(ALLOW, "example")]
    classified_df = classify_urls(
        pages, rules, fit_url_model(apply_rules(pages, rules))
    )
    rows = sorted(classified_df.collect())
    assert sum((row.verdict == BLOCK) == row.page_id % 2 for row in rows[:200]) >= 195
    assert (rows[-1].verdict, rows[-1].score) == (ALLOW, None)
    assert has_native_plan(classified_df)


def test_model_trained_on_single_class_allows_all_urls(spark):
    pages = create_pages_df(spark, [f"s://{index}.test/" for index in range(30)])
    model = fit_url_model(apply_rules(pages, [UrlRule(BLOCK, "test")]))
    assert {row.verdict for row in classify_urls(pages, [], model).collect()} == {ALLOW}
