"""Test training the toxicity classifier from a few labeled positives. All insults and texts are synthetic."""

import random

import pyarrow as pa
import pytest

from lakeshape.llm import toxicity
from lakeshape.llm.queries import toxicity_scores
from tests.llm.corpus import (
    as_frame,
    generate_clean_documents,
    assign_fold,
    generate_text,
    write_source,
)
from tests.support import assert_rows, collect_records

INSULTS = ["blorgface", "Snarfwit,", "“GRUMPÖD”", "дрянка!"]


@pytest.fixture(scope="module")
def rows():
    """Generate documents, inserting one insult into every eighth."""
    rng = random.Random(2)
    documents = generate_clean_documents(1600)
    for row in documents[::8]:
        row["text"] = row["text"].replace(" ", f" {rng.choice(INSULTS)} ", 1)
    return documents


def test_detects_unlabeled_toxic_documents_regardless_of_insult_position(spark, rows):
    documents = as_frame(spark, rows)
    classifier = toxicity.train_classifier(
        documents, documents.filter("doc_id % 16 = 0"), prior=1 / 8
    )
    predictions = toxicity.score_toxicity(documents, classifier).select(
        "doc_id", "predicted"
    )
    assert_rows(predictions, [(n, int(n % 8 == 0)) for n in range(len(rows))])

    long_text = generate_text(random.Random(3), 200_000)
    null, empty, clean, toxic = classifier.scores(
        pa.array([None, "", long_text, long_text + " grumpöd"])
    ).to_pylist()
    assert 0 < null == empty <= clean < 0.5 < toxic < 1


def test_learns_each_insult_from_three_labeled_positives(spark):
    small_corpus = generate_clean_documents(192)
    for n, row in enumerate(small_corpus[::8]):
        row["text"] += f" {INSULTS[n % 4]}"
    documents = as_frame(spark, small_corpus)
    classifier = toxicity.train_classifier(
        documents, documents.filter("doc_id % 8 = 0 AND doc_id < 96"), prior=1 / 8
    )
    predictions = toxicity.score_toxicity(documents, classifier).select(
        "doc_id", "predicted"
    )
    assert_rows(predictions, [(n, int(n % 8 == 0)) for n in range(len(small_corpus))])


def test_held_out_labels_do_not_leak_into_training(spark, rows, tmp_path):
    # All held-out labels are deliberately flipped.
    labels = [
        {"doc_id": n, "toxic": int((n % 8 == 0) != (assign_fold(n, 5) == 0))}
        for n in range(1000)
    ]
    predictions = toxicity_scores(
        spark, write_source(tmp_path, documents=rows, labels=labels)
    ).drop("score")
    assert_rows(
        predictions,
        [(n, assign_fold(n, 5) == 0, int(n % 8 == 0)) for n in range(len(rows))],
    )


def test_edge_case_documents_with_uninformative_labels_score_near_prior(
    spark, odd_corpus, odd_rows
):
    scored = collect_records(toxicity_scores(spark, odd_corpus))
    assert len(scored) == len(odd_rows)
    assert all(
        row["score"] == pytest.approx(0.25, abs=0.05) and row["predicted"] == 0
        for row in scored
    )


def test_predicts_non_toxic_without_labels(spark, rows, tmp_path):
    predictions = toxicity_scores(spark, write_source(tmp_path, documents=rows[:3]))
    assert_rows(predictions.select("score", "predicted"), [(0.0, 0)] * 3)
