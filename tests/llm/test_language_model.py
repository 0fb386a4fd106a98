"""Test token counts against plain Python, gradients against finite differences, and held-out likelihood."""

import math
import pickle
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from lakeshape.llm.language_model import score_texts, train_language_model
from lakeshape.llm.maxent import MaxEnt
from lakeshape.llm.queries import text_likelihoods
from lakeshape.llm.token_index import TokenIndex
from tests.llm.corpus import as_frame, ascii_lower, assign_fold, split_words
from tests.support import assert_rows, read_table, collect_records

MASSES = np.array([[5.0, 4, 3, 2], [2, 1, 0, 0], [0, 0, 0, 0], [7, 0, 0, 0]])


@pytest.fixture
def model():
    untrained = MaxEnt.untrained(MASSES, hash_bits=2)
    return replace(
        untrained,
        weights=np.random.default_rng(0)
        .normal(size=untrained.weights.shape)
        .astype(np.float32),
    )


def assert_counts(scored, rows, train_rows):
    def tokenize(row):
        return [*split_words(ascii_lower(row["text"])), None]

    counts = Counter(token for row in train_rows for token in tokenize(row))
    mass = counts.total() + 0.5 * (len(counts) + 1)
    scored = sorted(scored, key=lambda row: (str(row["doc_id"]), row["n_tokens"]))
    for actual, row in zip(
        scored,
        sorted(rows, key=lambda row: (str(row["doc_id"]), len(tokenize(row)))),
        strict=True,
    ):
        tokens = tokenize(row)
        assert (actual["n_tokens"], actual["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert actual["base_score"] == pytest.approx(
            sum(math.log10((counts[t] + 0.5) / mass) for t in tokens), 1e-9
        )
        assert -math.inf < actual["score"] < 0
    return counts.total()


def test_output_probabilities_are_normalized_in_any_context(model):
    outputs = np.flatnonzero(MASSES)
    for context in ((0, 0), (3, 9)):
        events = np.array([(output, *context) for output in outputs]).T
        assert np.exp(model.log_gains(events)) @ MASSES.flat[outputs] == pytest.approx(
            MASSES.sum(), rel=1e-5
        )


def test_gradient_matches_finite_differences(model):
    events = np.array([(0, 1, 2), (5, 1, 2), (5, 1, 2), (12, 4, 1), (3, 0, 0)]).T
    step = 1e-3 * np.random.default_rng(1).normal(size=model.weights.shape).astype(
        np.float32
    )
    f_minus, f_plus = (
        replace(model, weights=model.weights + sign * step).log_gains(events).sum()
        for sign in (-1, 1)
    )
    assert (model.gradient(events) * step).sum() == pytest.approx(
        (f_minus - f_plus) / 2, rel=0.01
    )


def test_counts_are_exact_when_most_tokens_are_in_vocabulary_tail(odd, odd_rows):
    trained = train_language_model(
        odd.filter("doc_id < 110"), width=4, hash_bits=6, head_size=20, cycles=1
    )
    train_rows = [
        row for row in odd_rows if row["doc_id"] is not None and row["doc_id"] < 110
    ]
    assert trained.train_tokens == assert_counts(
        collect_records(score_texts(odd, trained)), odd_rows, train_rows
    )


def test_context_improves_held_out_likelihood(spark, sample_source):
    rows = read_table(sample_source, "documents")
    scored = collect_records(text_likelihoods(spark, sample_source))
    total = assert_counts(
        scored, rows, [row for row in rows if assign_fold(row["doc_id"], 5) != 1]
    )
    assert {row["train_tokens"] for row in scored} == {total}
    held_out = [row for row in scored if row["held_out"]]
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0.1 * sum(
        row["n_tokens"] for row in held_out
    )


def test_score_reflects_word_order_and_skip_grams(spark):
    templates = ("if filler{} then", "or filler{} else")
    train_rows = [
        {"doc_id": n, "text": template.format(n)}
        for n in range(300)
        for template in templates
    ]
    test_texts = ["if new then", "if new else", "then new if"]
    trained = train_language_model(as_frame(spark, train_rows).repartition(2))
    scored = score_texts(
        as_frame(
            spark, [{"doc_id": n, "text": text} for n, text in enumerate(test_texts)]
        ),
        trained,
    )
    matching, mismatched, reversed_order = (
        row["score"] for row in collect_records(scored.orderBy("doc_id"))
    )
    assert matching - 0.3 > mismatched > reversed_order


def test_rare_words_with_same_suffix_are_distinct_contexts_and_outputs(spark):
    common = " ".join(f"word{n}" for n in range(30))
    texts = [common, common, "raining pouring", "singing dancing"] * 60
    train_df = as_frame(
        spark, [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    ).coalesce(1)
    trained = train_language_model(train_df, width=4, head_size=20)
    test_texts = ["raining pouring", "raining dancing", "singing pouring"]
    scored = score_texts(
        as_frame(
            spark, [{"doc_id": n, "text": text} for n, text in enumerate(test_texts)]
        ),
        trained,
    )
    matching, other_output, other_context = (
        row["score"] for row in collect_records(scored.orderBy("doc_id"))
    )
    assert matching - 0.3 > max(other_output, other_context)

    predictor = trained.predictor
    vocabulary = trained.vocabulary.toArrow().to_pydict()
    tokens = pa.array([*vocabulary["token"], b"unknown"], pa.large_binary())
    outputs = predictor.outputs(tokens, predictor.ranks(tokens))
    assert len(set(outputs)) == len(tokens)
    gains = predictor.contexts.log_gains(
        np.array([(output, 0, 0) for output in outputs]).T
    )
    assert np.exp(gains) @ (np.array([*vocabulary["count"], 0]) + 0.5) == pytest.approx(
        trained.total_mass, rel=1e-5
    )


def test_weight_count_scales_with_vocabulary_size(spark):
    train_df = as_frame(
        spark, [{"doc_id": 1, "text": " ".join(map(str, range(40_000)))}]
    )
    assert (
        train_language_model(
            train_df, width=4, cycles=1
        ).predictor.contexts.weights.size
        >= 8 * 40_000
    )


def test_empty_training_set_gives_no_known_tokens_and_zero_scores(spark):
    scored = score_texts(
        as_frame(spark, [{"doc_id": 1, "text": "a b"}]),
        train_language_model(as_frame(spark, [])),
    )
    assert_rows(scored, [(1, 3, 0, 0.0, 0.0)])


def test_gradient_matches_finite_differences_within_last_class(model):
    model = replace(
        MaxEnt.untrained(MASSES, hash_bits=2, last_class=[3, 1, 1, 1.5, 0.5]),
        weights=model.weights,
    )
    events = np.array([(12, 1, 2), (15, 1, 2), (15, 1, 2), (16, 4, 1), (13, 0, 0)]).T
    step = 1e-3 * np.random.default_rng(1).normal(size=model.weights.shape).astype(
        np.float32
    )
    f_minus, f_plus = (
        replace(model, weights=model.weights + sign * step).log_gains(events).sum()
        for sign in (-1, 1)
    )
    assert (model.gradient(events) * step).sum() == pytest.approx(
        (f_minus - f_plus) / 2, rel=0.01
    )


def test_vocabulary_tail_grows_shards_but_not_broadcast_size(spark):
    def train_model(vocab_size):
        train_df = as_frame(
            spark, [{"doc_id": 1, "text": " ".join(map(str, range(vocab_size)))}]
        )
        return train_language_model(train_df, width=4, head_size=100, cycles=1)

    small = train_model(2_000)
    large = train_model(100_000)
    assert len(pickle.dumps(large.predictor)) < 1.1 * len(pickle.dumps(small.predictor))
    shards = collect_records(large.shards)
    assert sum(len(shard["tokens"].split()) for shard in shards) == 100_001
    assert max(len(shard["tokens"].split()) for shard in shards) < 10_000
    assert (
        sum(
            np.count_nonzero(np.frombuffer(shard["weights"], np.float16))
            for shard in shards
        )
        >= 8 * 100_000
    )


def test_shard_probabilities_use_context_and_stay_normalized(spark):
    words = [f"rare{n}" for n in range(400)]
    texts = ["left right " * 100, " ".join(words), *["left rare1", "right rare2"] * 40]
    train_rows = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    trained = train_language_model(
        as_frame(spark, train_rows), width=4, head_size=3, cycles=1
    )
    predictor = trained.predictor

    # Zero the broadcast weights so that any context gain comes only from the shard weights.
    zeroed = replace(
        predictor.contexts, weights=np.zeros_like(predictor.contexts.weights)
    )
    shards_only = replace(trained, predictor=replace(predictor, contexts=zeroed))
    unknown = [f"rare{n}" for n in range(400, 420)]
    test_rows = [
        {"doc_id": n, "text": f"left {word}"} for n, word in enumerate(words + unknown)
    ]
    df = as_frame(spark, test_rows).repartition(4)
    scored, rescored = (
        collect_records(score_texts(df, shards_only, size).orderBy("doc_id"))
        for size in (1_000, 3)
    )
    assert_counts(rescored, test_rows, train_rows)
    assert [row["score"] for row in rescored] == pytest.approx(
        [row["score"] for row in scored]
    )
    gains = np.array([row["score"] - row["base_score"] for row in scored])
    masses = np.array([41.5 if word in ("rare1", "rare2") else 1.5 for word in words])
    assert gains[1] > 0.03 and gains.min() < -0.3
    assert 10 ** gains[:400] @ masses == pytest.approx(masses.sum(), rel=1e-5)
    assert gains[400:] == pytest.approx(0, abs=1e-5)


def test_vocabulary_head_is_not_rehashed_per_batch(spark, monkeypatch):
    train_df = as_frame(spark, [{"doc_id": 1, "text": " ".join(map(str, range(500)))}])
    predictor = train_language_model(train_df, width=4, cycles=1).predictor
    hashed_sizes = []
    index_in = pc.index_in

    def index_in_spy(tokens, value_set):
        hashed_sizes.append(len(value_set))
        return index_in(tokens, value_set=value_set)

    monkeypatch.setattr(pc, "index_in", index_in_spy)
    assert [
        predictor.score(pa.array([f"{n} new"]))[0]["n_known"].as_py() for n in range(10)
    ] == [2] * 10
    assert sum(hashed_sizes) <= len(predictor.tokens)


@pytest.mark.parametrize("listed", [0, 1, 5_000])
def test_token_index_distinguishes_tokens_by_bytes_and_length(listed):
    # The synthetic tokens are mostly zero bytes, so many differ only in one byte or in length.
    rng = np.random.default_rng(2)
    byte_matrix = rng.choice(np.uint8([0, 16, 255]), (40_000, 20), p=[0.8, 0.1, 0.1])
    tokens = [row[: 1 + n % 20].tobytes() for n, row in enumerate(byte_matrix)]
    indices = {
        token: index
        for index, token in enumerate(list(dict.fromkeys(tokens))[::2][:listed])
    }
    actual = TokenIndex(pa.array(list(indices), pa.large_binary())).places(
        pa.array(tokens, pa.large_binary())
    )
    assert actual.tolist() == [indices.get(token, -1) for token in tokens]


def test_batched_gains_and_gradient_match_per_event_results(model):
    model = replace(
        MaxEnt.untrained(MASSES, hash_bits=2, last_class=[7 / 40] * 40),
        weights=model.weights,
    )
    rng = np.random.default_rng(3)
    events = np.stack(
        [rng.choice([*range(6), *range(12, 52)], 60), *rng.integers(0, 5, (2, 60))]
    )
    indices = rng.zipf(1.3, 3_000) % 60
    gains = np.concatenate([model.log_gains(event[:, None]) for event in events.T])
    gradients = np.stack(
        [model.gradient(event[:, None]) for event in events.T], dtype=float
    )
    assert model.log_gains(events[:, indices]) == pytest.approx(gains[indices])
    assert model.gradient(events[:, indices]) == pytest.approx(
        gradients[indices].sum(axis=0), rel=1e-3, abs=1e-3
    )
