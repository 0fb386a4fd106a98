"""Test quality metrics and rule ordering in the filter cascade."""

import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from lakeshape.llm import quality
from lakeshape.llm.queries import quality_verdicts
from tests.llm.corpus import (
    as_frame,
    as_tuples,
    assert_query_matches_sql,
    generate_clean_documents,
    generate_text,
)
from tests.support import assert_rows


def make_cascade(*rules):
    return quality.RuleCascade([quality.CascadeStep(rule, 0, 1) for rule in rules])


def test_quality_verdicts_match_reference_sql(spark, odd_corpus, sample_source):
    for source in (odd_corpus, sample_source):
        assert_query_matches_sql(spark, quality_verdicts, source, "documents")


def test_metrics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e x a b c d e y": (12, 12, 0, 0, 10),
        "a b c d e A b c d e": (10, 10, 0, 0, 0),
        "<é😀>\n \n \n<é😀>\n<é😀> ": (3, 12, 6, 1, 0),
    }
    metrics_df = quality.add_quality_metrics(
        as_frame(spark, [{"text": text} for text in cases]), make_cascade()
    )
    counts_df = metrics_df.select(
        "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows(counts_df, [(text, *expected) for text, expected in cases.items()])


def test_low_quality_texts_fail_expected_rule_and_clean_text_passes(spark):
    words = generate_text(random.Random(0), 60).split()
    text_by_rule = {
        None: " ".join(words),
        "too_few_words": " ".join(words[:9]),
        "repeated_passages": " ".join(words + words[:10]),
        "symbols": " | ".join(words),
        "shouting": " ".join(words).upper(),
        "mostly_numbers": " ".join(map(str, range(100, 140))),
        "duplicate_lines": "".join(f"menu\nhome\n{word}\n" for word in words),
        "stutter": " ".join(f"{word} {word}" for word in words),
        "odd_word_length": " ".join(word * 6 for word in words),
    }
    documents = as_frame(
        spark, [{"source": name, "text": text} for name, text in text_by_rule.items()]
    )
    metrics_df = quality.add_quality_metrics(
        documents, make_cascade(*quality.BASE_RULES, *quality.STYLE_RULES)
    )
    assert_rows(
        metrics_df.select("source", "rejected_by"),
        [(name, name) for name in text_by_rule],
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        quality.QualityRule(name, None) for name in ("slow", "twin", "quick", "idle")
    ]
    costs = [100, 11, 10, 1]
    counts = {
        (False, True, True, False): 30,
        (True, False, False, False): 50,
        (False, False, False, False): 20,
    }
    outcomes = [
        Row(rejected=mask, documents=n, nanoseconds=[n * cost for cost in costs])
        for mask, n in counts.items()
    ]
    steps = quality.order_rules(rules, outcomes).steps
    assert [step.rule.name for step in steps] == ["quick", "slow", "idle", "twin"]
    assert [step.rejected_share for step in steps] == [30 / 100, 50 / 70, 0, 0]


def test_equivalent_rules_are_ordered_by_measured_cost(spark):
    def is_odd_len(text):
        return F.length(text) % 2 == 1

    costly = quality.QualityRule(
        "costly",
        lambda text, _: (F.sha2(F.repeat(text, 3000), 512) != "") & is_odd_len(text),
    )
    cheap = quality.QualityRule("cheap", lambda text, _: is_odd_len(text))
    cascade = quality.plan_cascade(
        as_frame(spark, generate_clean_documents(200)), [costly, cheap]
    )
    assert [step.rule for step in cascade.steps] == [cheap, costly]


def test_cascade_short_circuits_after_rejection(spark, odd, odd_rows):
    error_rule = quality.QualityRule(
        "trap",
        lambda _, words: F.when(
            F.size(words) < 10, F.raise_error("evaluated")
        ).isNotNull(),
    )
    filtered_df = quality.filter_by_quality(
        odd, make_cascade(quality.BASE_RULES[0], error_rule)
    )
    assert_rows(
        filtered_df,
        as_tuples(
            [row for row in odd_rows if len((row["text"] or "").encode().split()) >= 10]
        ),
    )
