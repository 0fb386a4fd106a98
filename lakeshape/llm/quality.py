"""Document quality rules, evaluated as a cascade that short-circuits on the first rejection.

Rules are profiled on a sample and ordered by rejections per unit of time. The order affects the evaluation
cost and which rule is reported for a rejection, but never whether a document is kept.
All rules are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakeshape.llm.texts import WORD, let, split_words, with_struct_fields

SYMBOL = "[#*$%&|<>]"
CAPITALS = r"\p{Lu}{2,}"
NUMBER = r"\d(?<!\S\d)[\d.,]*+(?!\S)"
PASSAGE_WORDS = 5


def word_chars(words: Column) -> Column:
    """Count the code points across all words."""
    return F.length(F.array_join(words, "")).cast("bigint")


def symbol_count(text: Column) -> Column:
    """Count the markup and currency symbols."""
    return F.regexp_count(text, F.lit(SYMBOL)).cast("bigint")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _duplicate_count(values: Column) -> Column:
    return (F.size(values) - F.size(F.array_distinct(values))).cast("bigint")


def duplicate_line_count(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(_non_blank_lines(text), _duplicate_count)


def _filter_repeated(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the elements whose key occurs more than once. Elements with equal keys must be adjacent when sorted."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)


def repeated_word_count(words: Column, ngram_size: int = PASSAGE_WORDS) -> Column:
    """Count the words covered by an n-gram of ``ngram_size`` words that occurs more than once in the text.

    N-grams are first compared by hash, packed with their position into one integer. Only those with matching hashes
    are converted to strings and compared exactly.
    """

    def pack_ngram(start: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(*(words[start + i] for i in range(ngram_size))), 32)
            + start
        )

    def unpack_ngram(ngram: Column) -> Column:
        start = ngram.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, ngram_size), " ").alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(ngram_size)),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(F.sequence(F.lit(0), F.size(words) - ngram_size), pack_ngram)
    candidates = F.transform(
        _filter_repeated(ngrams, lambda ngram: F.shiftright(ngram, 32)), unpack_ngram
    )
    starts = F.sort_array(
        _filter_repeated(candidates, lambda ngram: ngram["words"])["start"]
    )
    return (
        F.when(F.size(words) > ngram_size, let(starts, count_covered_words))
        .otherwise(0)
        .cast("bigint")
    )


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate on a document's non-null text and its words. A null result doesn't reject."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _exceeds_percent(count: Column, percent: int, items: Column) -> Column:
    return 100 * count.cast("bigint") > percent * F.size(items).cast("bigint")


def _consecutive_repeat_count(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1)))


def _has_abnormal_word_length(words: Column) -> Column:
    return let(
        F.try_divide(word_chars(words), F.size(words)),
        lambda mean: (mean < 2) | (mean > 20),
    )


BASE_RULES = (
    QualityRule("too_few_words", lambda text, words: F.size(words) < 10),
    QualityRule(
        "repeated_passages",
        lambda text, words: _exceeds_percent(repeated_word_count(words), 20, words),
    ),
)

STYLE_RULES = (
    QualityRule(
        "symbols", lambda text, words: _exceeds_percent(symbol_count(text), 25, words)
    ),
    QualityRule(
        "shouting",
        lambda text, words: _exceeds_percent(
            F.regexp_count(text, F.lit(CAPITALS)), 50, words
        ),
    ),
    QualityRule(
        "mostly_numbers",
        lambda text, words: _exceeds_percent(
            F.regexp_count(text, F.lit(NUMBER)), 60, words
        ),
    ),
    QualityRule(
        "duplicate_lines",
        lambda text, words: let(
            _non_blank_lines(text),
            lambda lines: _exceeds_percent(_duplicate_count(lines), 50, lines),
        ),
    ),
    QualityRule(
        "stutter",
        lambda text, words: _exceeds_percent(
            _consecutive_repeat_count(words), 35, words
        ),
    ),
    QualityRule(
        "odd_word_length", lambda text, words: _has_abnormal_word_length(words)
    ),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its rejection rate and mean cost on the sampled documents that reach it."""

    rule: QualityRule
    rejected_share: float
    nanoseconds: float


@dataclass(frozen=True)
class RuleCascade:
    """Quality rules in evaluation order."""

    steps: Sequence[CascadeStep]

    def first_rejection(self, text: Column, words: Column) -> Column:
        """Return the name of the first rule that rejects the document, or null. Later rules aren't evaluated."""
        rejections = (
            F.when(step.rule.rejects(text, words), step.rule.name)
            for step in self.steps
        )
        return F.coalesce(*rejections, F.lit(None).cast("string"))


def _apply_text_measure(measure: Callable[[Column, Column], Column]) -> Column:
    text = F.coalesce("text", F.lit(""))
    return let(split_words(text), lambda words: measure(text, words))


def order_rules(rules: Sequence[QualityRule], outcomes: Sequence[Row]) -> RuleCascade:
    """Order rules greedily, each time picking the one that rejects the most remaining documents per unit of time.

    Each outcome aggregates documents with identical rule results. It holds their count in ``documents`` and, per
    rule, a ``rejected`` flag and the elapsed ``nanoseconds``. A rule that is redundant with an earlier one therefore
    moves to the end. Ties go to the cheaper rule.
    """
    steps, pending_rules, remaining_outcomes = (
        [],
        list(range(len(rules))),
        list(outcomes),
    )
    while pending_rules:
        doc_count = max(1, sum(outcome.documents for outcome in remaining_outcomes))
        estimates = {
            i: CascadeStep(
                rules[i],
                sum(
                    outcome.documents
                    for outcome in remaining_outcomes
                    if outcome.rejected[i]
                )
                / doc_count,
                max(
                    1.0,
                    sum(outcome.nanoseconds[i] for outcome in remaining_outcomes)
                    / doc_count,
                ),
            )
            for i in pending_rules
        }
        best_index, step = min(
            estimates.items(), key=lambda item: _step_sort_key(item[1])
        )
        steps.append(step)
        pending_rules.remove(best_index)
        remaining_outcomes = [
            outcome
            for outcome in remaining_outcomes
            if not outcome.rejected[best_index]
        ]
    return RuleCascade(steps)


def _step_sort_key(step: CascadeStep) -> tuple[float, float]:
    return -step.rejected_share / step.nanoseconds, step.nanoseconds


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[QualityRule] = (*BASE_RULES, *STYLE_RULES),
    sample_size: int = 2_000,
) -> RuleCascade:
    """Profile all rules in one job on a uniform sample of about ``sample_size`` documents, then order them."""

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")

    def profile_rules(text: Column, words: Column) -> Column:
        checks = (
            rule.rejects(text, words).eqNullSafe(True).alias("rejected")
            for rule in rules
        )
        return F.array(
            *(
                F.struct(nano_time().alias("began"), check, nano_time().alias("ended"))
                for check in checks
            )
        )

    if not rules:
        return RuleCascade([])
    sample = documents.select("text").sample(
        fraction=min(1.0, sample_size / max(documents.count(), 1)), seed=0
    )
    results = F.col("tried")
    durations = (
        F.sum(results[i]["ended"] - results[i]["began"]) for i in range(len(rules))
    )
    outcomes = (
        sample.select(_apply_text_measure(profile_rules).alias("tried"))
        .groupBy(results["rejected"].alias("rejected"))
        .agg(F.count("*").alias("documents"), F.array(*durations).alias("nanoseconds"))
    )
    return order_rules(rules, outcomes.collect())


def filter_by_quality(documents: DataFrame, cascade: RuleCascade) -> DataFrame:
    """Return the documents that pass all rules, unchanged. The base rules reject null and empty texts as too short."""
    return documents.filter(_apply_text_measure(cascade.first_rejection).isNull())


def add_quality_metrics(documents: DataFrame, cascade: RuleCascade) -> DataFrame:
    """Add quality metrics (all 0 for a null text) and ``rejected_by``, which is null if the document passes all rules.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
    """

    def compute_metrics(text: Column, words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            word_chars(words).alias("word_chars"),
            symbol_count(text).alias("n_symbols"),
            duplicate_line_count(text).alias("n_dup_lines"),
            repeated_word_count(words).alias("n_repeat_words"),
            cascade.first_rejection(text, words).alias("rejected_by"),
        )

    return with_struct_fields(documents, _apply_text_measure(compute_metrics))
