"""Tests that the sketch-based Jaccard join finds the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
    read_sample_column,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.arrays import count_occurrences, lengths_to_offsets
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.sketches import SketchedSets, JaccardThreshold


def make_numbered_words(start, count):
    return " ".join(f"w{number}" for number in range(start, start + count))


def make_near_duplicates():
    sizes = [6, 12, 30, 36, 40, 66, 70, 130, 140, 600]
    variants = [
        apply_random_edits(generate_text(size, size), n, n * size // 120 + n % 2)
        for size in sizes
        for n in range(8)
    ]
    prefixes = [
        make_numbered_words(0, count) for count in (19, 24, 31, 52, 68, 90, 200)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *variants,
        *prefixes,
        generate_text(30, 30).upper(),
    ]


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (40, 3), (100, 1)])
def test_components_match_brute_force(small_blocks, percent, width):
    texts = make_near_duplicates()
    actual = collect_by_doc_id(
        JaccardJoin(percent, width).components(documents(texts)),
        "n_shingles",
        "component_id",
    )
    assert actual == brute_force.components(texts, percent, width)


def test_splitting_large_groups_preserves_components(small_blocks, as_if_large):
    near_duplicates = [
        apply_random_edits(generate_text(1, 100), seed, 1 + seed % 9)
        for seed in range(150)
    ]
    chained_texts = [make_numbered_words(9 * step, 70) for step in range(25)]
    shared_prefix_texts = [
        f"{generate_text(2, 60)} {generate_text(seed, 3 + seed % 15)}"
        for seed in range(100, 160)
    ]
    texts = random.Random(0).sample(
        [
            *near_duplicates,
            *chained_texts,
            *shared_prefix_texts,
            *[generate_text(3, 40)] * 65,
        ],
        300,
    )
    actual = collect_by_doc_id(
        JaccardJoin(strip_shingles=3000).components(documents(texts)),
        "n_shingles",
        "component_id",
    )
    assert actual == brute_force.components(texts)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(small_blocks):
    texts = make_near_duplicates()
    sets = list(map(brute_force.shingles, texts))
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    distinct_pairs = combinations(
        [
            i
            for i, canonical_id in enumerate(canonical_ids)
            if i == canonical_id and sets[i]
        ],
        2,
    )
    pairs_df, membership_df = JaccardJoin(strip_shingles=800).pairs(documents(texts))
    assert collect_sorted_rows(pairs_df) == [
        (a, b)
        for a, b in distinct_pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    assert collect_sorted_rows(membership_df) == list(enumerate(canonical_ids))


@pytest.mark.parametrize("percent", [30, 75, 90])
def test_filters_have_no_false_negatives_at_threshold(percent):
    rng = np.random.default_rng(percent)
    threshold = JaccardThreshold(percent)
    for union_size in range(1, 400):
        elements = rng.integers(0, 2**64, union_size, np.uint64)
        symmetric_diff_size = union_size + -union_size * percent // 100
        n_right_only = rng.choice([0, symmetric_diff_size // 2])
        pair = [
            np.sort(elements[n_right_only:]),
            np.sort(elements[: union_size - symmetric_diff_size + n_right_only]),
        ]
        shingles = np.concatenate(pair)
        offsets = lengths_to_offsets([len(shingle_set) for shingle_set in pair])
        segments = threshold.segments(shingles, offsets)
        keys, set_indices = segments.shared(
            count_occurrences(segments.keys) + (segments.keys % 3).astype(int)
        )
        assert set(keys[set_indices == 0]) & set(keys[set_indices == 1])
        sketches = SketchedSets(shingles, offsets, threshold)
        assert sketches.candidates(0, np.array([1])).tolist() == [
            1
        ] and sketches.similar(0, 1)


def test_threshold_is_inclusive_and_group_sizes_are_reported():
    texts = [
        make_numbered_words(0, 7),
        make_numbered_words(0, 8),
        make_numbered_words(0, 8).upper(),
        make_numbered_words(0, 10),
        "",
    ]
    actual = collect_by_doc_id(
        JaccardJoin().components(documents(texts)),
        "component_id",
        "component_size",
        "n_copies",
    )
    assert actual == [(0, 3, 1), (0, 3, 2), (0, 3, 2), (3, 1, 1), (4, 1, 1)]


def test_deduplicate_keeps_one_row_per_group_with_null_or_duplicate_ids():
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    docs = documents(
        [text_a, apply_random_edits(text_a, 0, 1), text_a, text_b, text_b, "x", "", ""],
        [None, 4, 7, 7, 7, None, 9, 9],
    )
    actual = collect_sorted_rows(JaccardJoin().deduplicate(docs))
    assert actual == [
        (None, "x"),
        (4, apply_random_edits(text_a, 0, 1)),
        (7, text_b),
        (9, ""),
        (9, ""),
    ]


def test_near_duplicate_groups_job_on_sample_data(spark, small_data):
    texts = list(read_sample_column(small_data, "documents", "text").values())
    actual = collect_by_doc_id(
        jobs.near_duplicate_groups(spark, small_data), "n_shingles", "component_id"
    )
    assert actual == brute_force.components(texts)
