"""Test code lengths against a reference PPM coder, and language identification accuracy on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lakeshape.llm import language_id
from lakeshape.llm.queries import predicted_languages
from tests.llm.corpus import as_frame, as_tuples, generate_clean_documents, assign_fold
from tests.support import assert_rows, read_table, collect_records


def reference_code_length(train_texts, text, order=3):
    counts_by_context = defaultdict(Counter)
    for padded in (b"\n" * order + train_text.encode() for train_text in train_texts):
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                counts_by_context[padded[pos - length : pos]][padded[pos]] += 1
    bits, padded = 0.0, b"\n" * order + text.encode()
    for pos in range(order, len(padded)):
        excluded = set()
        for counts in filter(
            None,
            (
                counts_by_context[padded[start:pos]]
                for start in range(pos - order, pos + 1)
            ),
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits -= math.log2((counts[padded[pos]] or len(counts)) / total)
            if padded[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def has_letter(row):
    return any(character.isalpha() for character in row["text"] or "")


@pytest.fixture(scope="module")
def identifier(spark):
    return language_id.train_identifier(as_frame(spark, generate_clean_documents(30)))


def test_code_lengths_match_reference(identifier):
    texts = ["Kalo mitu.", "", "k", "schür жора 😀\0", "never seen: qqq"]
    for lang, bits in zip(
        identifier.trees, identifier.code_lengths(pa.array(texts)), strict=True
    ):
        train_texts = [
            row["text"] for row in generate_clean_documents(30) if row["lang"] == lang
        ]
        assert list(bits) == pytest.approx(
            [reference_code_length(train_texts, text) for text in texts]
        )


def test_rare_ngrams_are_retained_in_large_training_corpus(spark):
    train_texts = [row["text"] for row in generate_clean_documents(6000)] + ["Jq zK"]
    assert sum(len(text.encode()) for text in train_texts) > 3_000_000
    model = language_id.train_identifier(
        as_frame(spark, [{"lang": "aa", "text": text} for text in train_texts])
    )
    text = "Jq zK kalo mitu"
    assert model.code_lengths(pa.array([text]))[0, 0] == pytest.approx(
        reference_code_length(train_texts, text)
    )


@pytest.mark.parametrize("max_nodes", [1, 600])
def test_predictions_are_unchanged_when_model_exceeds_broadcast_limit(
    spark, identifier, max_nodes
):
    capped_model = language_id.train_identifier(
        as_frame(spark, generate_clean_documents(30)), max_nodes=max_nodes
    )
    assert (
        sum(
            len(level.grams)
            for tree in capped_model.trees.values()
            for level in tree._levels
        )
        <= max_nodes
    )
    texts = [row["text"] for row in generate_clean_documents(6, seed=9)]
    texts += [
        None,
        "",
        "k",
        "schür жора 😀\0",
        "これは文章です。",
        "Kalo mitu 0123456789 #%&",
    ]
    documents = as_frame(
        spark, [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    )
    actual = language_id.identify_languages(documents, capped_model).orderBy("doc_id")
    expected = identifier.predict(pa.array(texts)).to_pylist()
    assert collect_records(actual.select("lang_pred", "score", "bits_per_byte")) == [
        pytest.approx(row) for row in expected
    ]
    expected_rows = language_id.filter_by_language(
        documents, identifier, max_bits_per_byte=4
    ).collect()
    assert_rows(
        language_id.filter_by_language(documents, capped_model, max_bits_per_byte=4),
        map(tuple, expected_rows),
    )
    with pytest.raises(ValueError, match="in a table"):
        capped_model.predict(pa.array(texts))


def test_pruned_tree_probabilities_sum_to_one_in_every_context(spark):
    tree, *_ = language_id.train_identifier(
        as_frame(spark, generate_clean_documents(30)), max_nodes=3000
    ).trees.values()
    for context in (b"kal", b"xal", b"xxl", b"xxx", b"\n\n\n"):
        assert np.exp2(
            -tree.code_lengths(int.from_bytes(context) << 8 | np.arange(256))
        ).sum() == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark, sample_source):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table(sample_source, "documents")
    }
    held_out = [
        row
        for row in collect_records(predicted_languages(spark, sample_source))
        if row["held_out"]
    ]
    assert sorted(row["doc_id"] for row in held_out) == sorted(
        key for key in labels if assign_fold(key, 3) == 1
    )
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) > 0.98 * len(held_out)


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus, odd_rows):
    predictions = predicted_languages(spark, odd_corpus)
    actual = predictions.selectExpr(
        "doc_id", "lang_pred <> 'und'", "score BETWEEN 0.33 AND 1"
    )
    assert_rows(
        actual, [(row["doc_id"], has_letter(row), has_letter(row)) for row in odd_rows]
    )


def test_ties_resolve_to_first_language_in_sort_order(spark):
    same_text_df = as_frame(
        spark, [{"lang": lang, "text": "the same"} for lang in ("y", "x")]
    )
    actual = language_id.identify_languages(
        same_text_df, language_id.train_identifier(same_text_df)
    )
    assert_rows(actual.select("lang_pred", "score"), [("x", 0.5)] * 2)


def test_filter_returns_matching_rows_unchanged(odd, odd_rows, identifier):
    documents = odd.filter("doc_id BETWEEN 0 AND 102")
    expected = [row for row in odd_rows if row["lang"] == "bb"]
    assert_rows(
        language_id.filter_by_language(documents, identifier, ["bb"]),
        as_tuples(expected),
    )
    untrained = language_id.LanguageIdentifier(3, {})
    assert_rows(
        language_id.filter_by_language(odd, untrained),
        as_tuples(list(filter(has_letter, odd_rows))),
    )
    assert untrained.predict(pa.array(["text"])).to_pylist() == [
        {"lang_pred": "und", "score": 0, "bits_per_byte": None}
    ]


def test_filter_drops_languages_absent_from_training_data(spark, identifier):
    held_out = [row["text"] for row in generate_clean_documents(6, seed=9)]
    unknown_lang_texts = [
        "これは習ったことのない言語で書かれた文章です。",
        "هذا نص مكتوب بلغة لم يتعلمها النموذج",
    ]
    # The phone numbers are fictitious.
    texts = [
        *held_out,
        f"{held_out[0]} 東京",
        "Kalo mitu +1 (555) 010-4136 +1 (555) 010-8272",
        *unknown_lang_texts,
    ]
    documents = as_frame(
        spark, [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    )
    assert_rows(
        language_id.filter_by_language(documents, identifier).select("doc_id"),
        [(n,) for n in range(8)],
    )
    assert language_id.filter_by_language(
        documents, identifier, max_bits_per_byte=math.inf
    ).count() == len(texts)
