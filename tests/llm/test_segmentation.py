"""Test segmentation sampling against exhaustive enumeration, and decoding against SentencePiece."""

import math
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from lakeshape.llm.lattice import SegmentationLattice, PieceTrie
from lakeshape.llm.queries import (
    PIECE_MODEL_FILE,
    sampled_segmentations,
    tokenizer_path,
)
from lakeshape.llm.segmentation import GumbelSearch, decode_pieces, sample_segmentations
from tests.support import assert_rows, collect_records


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def pieces(model_file):
    return PieceTrie(Path(model_file).read_bytes(), alpha=0.1)


def all_segmentations(sp, trie, text):
    """Map every possible segmentation of the text to its probability."""

    def segment(rest):
        prefixes = [
            (end, sp.piece_to_id(rest[:end])) for end in range(1, len(rest) + 1)
        ]
        return (
            [
                (n, *tail)
                for end, n in prefixes
                if n != sp.unk_id()
                for tail in segment(rest[end:])
            ]
            if rest
            else [()]
        )

    weights = {
        ids: math.exp(trie.log_weights[list(ids)].sum())
        for ids in segment(f" {text}".replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw_samples(trie, text, n_rows, n_samples):
    """Return the per-row piece IDs, log probabilities and log inclusion probabilities for each sample."""
    search = GumbelSearch(
        SegmentationLattice(trie, pa.array([text] * n_rows)),
        np.random.default_rng(0).integers(2**63, size=n_rows),
    )
    samples = [search.next_samples() for _ in range(n_samples)]
    return [
        (list(map(tuple, s.ids.to_pylist())), s.log_probs, search.log_inclusions(s))
        for s in samples
    ]


def test_requesting_too_many_samples_returns_each_segmentation_once(library, pieces):
    expected = all_segmentations(library, pieces, "the cat")
    actual = [
        row
        for sample in draw_samples(pieces, "the cat", 1, len(expected) + 3)
        for row in zip(*sample, strict=True)
    ]
    assert len(actual) == len(expected) > 30
    assert {ids: math.exp(log_prob) for ids, log_prob, _ in actual} == pytest.approx(
        expected, rel=1e-5
    )
    assert {log_inclusion for _, _, log_inclusion in actual} == {0}


def test_samples_are_drawn_without_replacement_and_weights_are_unbiased(
    library, pieces
):
    probs = all_segmentations(library, pieces, "to a")
    n_rows = 40_000
    samples = draw_samples(pieces, "to a", n_rows, 3)
    observed = Counter(zip(*(ids for ids, _, _ in samples), strict=True))
    for a, b, c in permutations(probs, 3):
        expected = (
            n_rows
            * probs[a]
            * probs[b]
            / (1 - probs[a])
            * probs[c]
            / (1 - probs[a] - probs[b])
        )
        assert abs(observed.pop((a, b, c), 0) - expected) < 5 * math.sqrt(expected) + 1
    assert not observed
    estimates = defaultdict(float)
    for sample in samples:
        for ids, log_prob, log_inclusion in zip(*sample, strict=True):
            estimates[ids] += math.exp(log_prob - log_inclusion) / n_rows
    assert estimates == pytest.approx(probs, rel=0.1)


def test_edge_case_texts_get_distinct_samples_that_round_trip(
    spark, odd_corpus, odd_rows, library, model_file
):
    decoded = collect_records(
        decode_pieces(sampled_segmentations(spark, odd_corpus), model_file)
    )
    first_samples = Counter(
        (row["doc_id"], row["text"]) for row in decoded if row["sample"] == 1
    )
    assert first_samples == Counter(
        (row["doc_id"], row["text"] or "") for row in odd_rows
    )
    samples_by_doc = defaultdict(set)
    for row in decoded:
        assert row["round_trip"] and library.decode(row["ids"]) == row["text"]
        assert (
            -math.inf < row["log_prob"] <= 0 and -math.inf < row["log_inclusion"] <= 0
        )
        samples_by_doc[row["doc_id"], row["text"]].add(tuple(row["ids"]))
    # Digits are always single-character pieces, so the numeric text has only one segmentation, like the empty text.
    expected = {
        (doc_id, text): 1 if text[:2] in ("", "12") else 2
        for doc_id, text in first_samples
    }
    assert {key: len(samples) for key, samples in samples_by_doc.items()} == expected


def test_samples_depend_on_seed_and_key_but_not_partitioning(odd, model_file):
    def get_samples(df, seed):
        return sorted(
            tuple(row.values())
            for row in collect_records(sample_segmentations(df, model_file, seed=seed))
        )

    clean_df = odd.filter("doc_id < 60").coalesce(1)
    assert (
        get_samples(clean_df.repartition(2), 0)
        == get_samples(clean_df, 0)
        != get_samples(clean_df, 1)
    )


def test_decode_handles_nulls_control_ids_and_invalid_utf8(spark, model_file, library):
    # The last case is a synthetic, truncated UTF-8 sequence.
    id_lists = [
        None,
        [],
        [library.bos_id(), None, *library.encode("a")],
        [library.piece_to_id("<0xC3>")],
    ]
    decoded = decode_pieces(
        spark.createDataFrame(pa.table({"ids": id_lists})), model_file
    )
    assert_rows(decoded.select("text"), [("",), ("",), ("a",), ("\ufffd",)])
