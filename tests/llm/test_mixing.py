"""Test mix targets against hand-computed values, and thresholds against sorting each source by sampling hash."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from lakeshape.llm import mixing
from lakeshape.llm.queries import source_mix
from tests.llm.corpus import as_frame, as_tuples, split_words
from tests.support import assert_rows, collect_records


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 700, "b": 90, "é": 0, None: 200}
    documents = as_frame(
        spark,
        [{"source": source, "text": "w " * size} for source, size in sizes.items()],
    )
    sized_df = mixing.add_size_and_sampling_hash(documents)
    plan = mixing.plan_mix(
        sized_df, mixing.assign_cyclic_weights(sized_df, [3, 1, 2]), [1.5, 5]
    )
    # Of 1500 words, B gets 20 and b gets 180. Equal weights would split the rest evenly, but null is capped at 400.
    targets = {"B": 20.0, "a": 900.0, "b": 180.0, "é": 0.0, None: 400.0}
    expected = [(1.5, *item) for item in targets.items()] + [
        (5.0, name, 2.0 * size) for name, size in sizes.items()
    ]
    assert_rows(plan.select("budget", "source", "target"), expected)


def test_thresholds_match_sorted_selection_and_samples_nest_across_budgets(spark):
    # The hot source has several documents per bucket, so its boundary is refined.
    columns = (
        "id AS doc_id",
        "repeat('w ', int(id % 7)) AS text",
        "id % 9 DIV 7 AS source",
    )
    documents = spark.range(30_000).selectExpr(*columns)
    sized_df = mixing.add_size_and_sampling_hash(documents)
    budgets = [0.1, 0.3, 1.2]
    plan = mixing.plan_mix(
        sized_df,
        spark.createDataFrame([(0, 2), (1, 1)], "source long, weight int"),
        budgets,
    )
    previous_copies = Counter()
    for budget in budgets:
        rows = sorted(
            collect_records(mixing.add_copy_counts(sized_df, plan, budget)),
            key=lambda row: row["draw"],
        )
        for group in (
            [row for row in rows if row["source"] == source] for source in (0, 1)
        ):
            totals = accumulate((row["size"] for row in group * 2), initial=0)
            nearest = min(totals, key=lambda total: abs(total - group[0]["target"]))
            assert sum(row["size"] * row["copies"] for row in group) == nearest
            assert [row["copies"] for row in group] == sorted(
                (row["copies"] for row in group), reverse=True
            )
        current_copies = Counter({row["doc_id"]: row["copies"] for row in rows})
        assert previous_copies < current_copies
        previous_copies = current_copies


def test_edge_case_documents_are_sized_and_upsampled_unchanged(
    spark, odd, odd_corpus, odd_rows
):
    rows = collect_records(source_mix(spark, odd_corpus))
    by_source = defaultdict(list)
    sizes = Counter((row["doc_id"], len(split_words(row["text"]))) for row in odd_rows)
    assert Counter((row["doc_id"], row["size"]) for row in rows) == sizes
    for row in rows:
        by_source[row["source"]].append(row)
    assert sum(group[0]["target"] for group in by_source.values()) == pytest.approx(
        1.5 * sum(r["size"] for r in rows)
    )
    for group in by_source.values():
        assert (
            abs(sum(row["taken"] for row in group) - group[0]["target"])
            <= max(row["size"] for row in group) / 2
        )

    copies = {(row["doc_id"], row["size"]): row["copies"] for row in rows}
    assert set(copies.values()) == {1, 2}
    mixed_df = mixing.mix_sources(
        odd.repartition(2), mixing.assign_cyclic_weights(odd, [3, 1, 2]), 1.5
    )
    expected = [
        row
        for row in odd_rows
        for _ in range(copies[row["doc_id"], len(split_words(row["text"]))])
    ]
    assert_rows(mixed_df, as_tuples(expected))
