"""Test each pipeline stage and the behavior shared by all queries."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from lakeshape.llm import queries
from lakeshape.storage import materialize
from tests.llm.corpus import write_source
from tests.support import collect_records

NATIVE_QUERIES = [queries.source_mix, queries.shuffled_shards, queries.quality_verdicts]
NON_NATIVE_QUERIES = [
    queries.simhash_components,
    queries.predicted_languages,
    queries.stored_token_ids,
    queries.toxicity_scores,
    queries.text_likelihoods,
    queries.nearest_embeddings,
    queries.sampled_segmentations,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(spark, odd_rows, tmp_path):
    rng = random.Random(4)
    symbols_only_row = {
        "doc_id": 200,
        "text": " ".join("".join(rng.choices("+-=~^", k=6)) for _ in range(20)),
    }
    source = write_source(tmp_path, documents=[*odd_rows, symbols_only_row])
    docs, stage_counts, schemas = queries.read_documents(spark, source), [], []
    for _, stage in corpus_pipeline.STAGES:
        schemas.append(docs.dtypes)
        docs = materialize(stage(spark, docs, source))
        stage_counts.append(
            Counter(row["doc_id"] for row in collect_records(docs.select("doc_id")))
        )
    assert schemas == [schemas[0]] * 5

    quality_filtered, language_filtered, deduplicated, mixed, encoded = stage_counts
    # 108 repeats only a few lines, 111 is the long text, 112 its near-duplicate, and 113 a duplicate of 0.
    originals = Counter([*range(60), 108, 111, -7, None])
    assert quality_filtered == language_filtered + Counter([200])
    assert language_filtered == originals + Counter([1, 1, 112, 113])
    assert deduplicated == originals
    assert deduplicated < mixed < deduplicated + deduplicated
    assert encoded == mixed + mixed


@pytest.mark.parametrize("query", [*NATIVE_QUERIES, *NON_NATIVE_QUERIES])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_do_not_start_python_workers(
    spark, odd_corpus, odd_rows, monkeypatch, query
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    assert len(query(spark, odd_corpus).collect()) == len(odd_rows)
