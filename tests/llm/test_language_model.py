"""Tests that the distributed language model matches a dict-based reference and generalises to held-out text."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
)
from tillhouse.llm import jobs
from tillhouse.llm.language_model import fit_weights, score_documents

COLUMNS = "n_tokens", "n_known", "train_tokens", "base_score", "score"


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_brute_force(small_blocks, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 25, 60) for seed in range(30)),
        *(apply_random_edits(generate_text(1, 60), n, 5) for n in range(6)),
    ]
    actual = collect_by_doc_id(
        score_documents(documents(texts), F.col("doc_id") % 4 == 1, order), *COLUMNS
    )
    expected = brute_force.compute_lm_scores(
        texts, [doc_id % 4 == 1 for doc_id in range(len(texts))], order
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:4] == pytest.approx(expected_row[:4], rel=1e-12)
        assert actual_row[4] == pytest.approx(expected_row[4], rel=0.01)


def test_expectation_maximisation_recovers_mixture_weights():
    higher_order_probs = np.array([0.7, 0.3, 0.0])
    lower_order_probs = np.array([0.2, 0.3, 0.5])
    token_counts = np.array(
        [
            1e6 * (weight * higher_order_probs + (1 - weight) * lower_order_probs)
            for weight in (0.15, 0.8)
        ]
    )
    assert fit_weights(
        token_counts, np.array([higher_order_probs / lower_order_probs] * 2)
    ) == pytest.approx([0.15, 0.8], abs=1e-4)


def test_word_order_affects_held_out_scores():
    rng = random.Random(0)

    def generate_sentences(count):
        return [
            word
            for _ in range(count)
            for word in ("the", rng.choice("ABC"), "saw", "a", rng.choice("XYZ"))
        ]

    ordered_words = generate_sentences(20)
    texts = [
        " ".join(words)
        for words in [
            ordered_words,
            rng.sample(ordered_words, 100),
            *(generate_sentences(20) for _ in range(30)),
        ]
    ]
    (base_score, score), (shuffled_base_score, shuffled_score), *_ = collect_by_doc_id(
        score_documents(documents(texts), F.col("doc_id") < 2), "base_score", "score"
    )
    assert base_score == pytest.approx(shuffled_base_score)
    assert shuffled_score < base_score < 3 * score


def test_scores_are_zero_without_training_documents():
    assert collect_by_doc_id(
        score_documents(documents(["a b", None]), F.lit(True)), *COLUMNS
    ) == [(3, 0, 0, 0, 0), (1, 0, 0, 0, 0)]


def test_job_outperforms_unigram_baseline_on_held_out_samples(spark, sample_data):
    held_out_df = jobs.language_model_scores(spark, sample_data).where("held_out")
    base_score, score = held_out_df.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0
