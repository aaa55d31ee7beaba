"""Tests that document statistics are exact and both quality models detect low-quality text in held-out data."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_sample_column,
)
from tests.support import make_df, collect_rows
from tillhouse.llm import jobs
from tillhouse.llm.boosting import TreeEnsemble
from tillhouse.llm.byte_network import CHUNK_BYTES, ByteNetwork, split_into_chunks
from tillhouse.llm.examples import fetch_examples
from tillhouse.llm.quality_classifier import QualityClassifier
from tillhouse.llm.quality_rules import COUNT_COLUMNS, QualityRules, statistics
from tillhouse.llm.texts import TextBatch


def labelled(rows):
    return make_df("doc_id long, quality int", rows)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text("aaé#  \n\n\r ", max_size=30) | st.sampled_from(EDGE_CASE_TEXTS),
        min_size=1,
        max_size=5,
    )
)
def test_statistics_match_brute_force(texts):
    counts = statistics(TextBatch.of(pa.array(texts, pa.string())))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == [
        brute_force.compute_text_stats(text) for text in texts
    ]


def test_fixed_thresholds_apply_without_labels():
    def make_text(start, count):
        return " ".join(f"w{i}" for i in range(start, start + count))

    texts = [
        make_text(0, 49),
        make_text(0, 50),
        *(f"{make_text(0, 15)} {make_text(0, 15 + n_extra)}" for n_extra in (30, 29)),
        None,
    ]
    result_df = QualityRules.fit(documents(texts), labelled([])).apply(documents(texts))
    assert collect_by_doc_id(result_df, "base_failed", "kept") == [
        (failed, not failed) for failed in (True, False, False, True, True)
    ]


def test_tree_ensemble_enforces_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + np.cos(9 * features[:, 1])
        + np.sin(9 * features[:, 2])
        > 0
    ).astype(float)
    constrained_model = TreeEnsemble.fit(features, labels, np.array([1, -1, 0]))

    def compute_slopes(feature_index):
        feature_sweep = [
            np.where(np.arange(3) == feature_index, value, features[:200])
            for value in np.linspace(0, 1, 40)
        ]
        return np.diff(
            [constrained_model.probabilities(batch) for batch in feature_sweep], axis=0
        )

    assert compute_slopes(0).min() >= 0 >= compute_slopes(1).max()
    assert compute_slopes(2).min() < 0 < compute_slopes(2).max()
    unconstrained_model = TreeEnsemble.fit(
        features[:1500], labels[:1500], np.zeros(3, int)
    )
    assert (
        np.mean(
            unconstrained_model.probabilities(features[1500:]).round() == labels[1500:]
        )
        > 0.92
    )


def test_rules_on_held_out_samples(spark, sample_data):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    result_df = QualityRules.fit(docs_df, labels_df.where("doc_id % 2 = 0")).apply(
        docs_df.where("doc_id % 2 = 1")
    )
    predictions = collect_rows(
        result_df.where("not base_failed")
        .join(labels_df, "doc_id")
        .select("quality", "kept")
    )
    assert np.mean([kept for quality, kept in predictions if quality]) > 0.99
    assert np.mean([kept for quality, kept in predictions if not quality]) < 0.05


def test_examples_are_capped_valid_and_independent_of_partitioning():
    docs_df = documents(
        [str(doc_id) for doc_id in range(50)] + ["copy"] * 50, [*range(50), *[7] * 50]
    )
    labels_df = labelled(
        [(doc_id, doc_id % 2) for doc_id in range(100)]
        + [(None, 1), (1, None), (2, 5), (3, 1)]
    )

    def fetch(df, max_examples):
        return fetch_examples(
            df,
            labels_df,
            lambda sample_df: sample_df.withColumn("seen", F.col("text")),
            max_examples,
        )

    assert len(fetch(docs_df, 1000)) == 100
    assert len(fetch(docs_df, 60)) == 60
    assert fetch(docs_df, 10) == fetch(docs_df.repartition(7), 10)


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 252, 253, 1000])
def test_chunks_cover_every_five_byte_window(length):
    data = bytes(np.random.default_rng(length).integers(0, 200, length, np.uint8))
    chunks, offsets = split_into_chunks(
        TextBatch.of(pa.array([b"\xf0" * 9, data, b"\xf0" * 9]))
    )
    doc_chunks = [chunk.tobytes() for chunk in chunks[offsets[1] : offsets[2]]]
    assert doc_chunks and not any(b"\xf0" in chunk for chunk in doc_chunks)
    assert all(
        any(data[start : start + 5] in chunk for chunk in doc_chunks)
        for start in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(
            weights + rng.normal(0, 0.2, weights.shape)
            for weights in ByteNetwork.untrained(rng)
        )
    )
    chunks = rng.integers(0, 256, (4, 2, CHUNK_BYTES))
    labels = np.array([1.0, 0, 0, 1])

    def compute_loss(model):
        scores = model.probabilities(chunks.reshape(8, -1), np.arange(0, 9, 2))
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in network.gradients(chunks, labels)._asdict().items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        perturbed_network = network._replace(
            **{name: getattr(network, name) + perturbation}
        )
        assert compute_loss(perturbed_network) - compute_loss(network) == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )


def test_classifier_scores_full_text_without_truncation():
    # Synthetic low-quality text: prose with symbols appended to each word.
    texts = [
        (
            generate_text(seed, 80)
            if seed % 3
            else generate_text(seed, 80).replace(" ", "$$$ ")
        )
        for seed in range(90)
    ]
    labels_df = labelled((seed, int(seed % 3 > 0)) for seed in range(90))
    classifier = QualityClassifier.fit(documents(texts), labels_df, steps=150)
    clean_text = generate_text(100, 5000)
    scored_df = classifier.apply(
        documents(
            [clean_text, clean_text + 3 * clean_text.replace(" ", "$$$ "), None, ""]
        )
    )
    (clean_score,), (corrupted_score,), (null_score,), (empty_score,) = (
        collect_by_doc_id(scored_df, "score")
    )
    assert corrupted_score < 0.5 < clean_score
    assert 0 <= null_score == pytest.approx(empty_score)


def test_scores_default_to_one_half_without_labels():
    docs_df = documents(["text", None])
    assert (
        collect_by_doc_id(
            QualityClassifier.fit(docs_df, labelled([])).apply(docs_df),
            "score",
            "predicted",
        )
        == [(0.5, 1)] * 2
    )


def test_classifier_on_held_out_samples(spark, sample_data):
    labels = read_sample_column(sample_data, "labels", "quality")
    predictions = dict(
        collect_rows(
            jobs.quality_scores(spark, sample_data)
            .where("held_out")
            .select("doc_id", "predicted")
        )
    )
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id in predictions
                    if labels.get(doc_id) == label
                ]
            )
            >= min_recall
        )
