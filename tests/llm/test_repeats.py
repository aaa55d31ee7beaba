"""Tests that the sharded suffix array finds the same repeats as a brute-force sliding-window search."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.repeats import RepeatFinder
from tillhouse.llm.suffix_array import maximal_repeats


def make_repetitive_texts():
    rng = random.Random(0)
    passage = generate_text(1, 60)
    overlapping_texts = [
        f"{generate_text(seed, seed % 30)} {passage[: 60 + 7 * seed]} {generate_text(-seed, 20)}"
        for seed in range(2, 40)
    ]
    near_duplicates = [
        apply_random_edits(generate_text(50, 200), seed, seed) for seed in range(12)
    ]
    low_entropy_texts = [
        "".join(rng.choices("ab", [12, 1], k=rng.randrange(300))) for _ in range(20)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *near_duplicates,
        *low_entropy_texts,
        passage[:99],
        passage[:100],
        passage[100:],
        *EDGE_CASE_TEXTS,
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=14).map(bytes), max_size=5
    ),
    st.integers(1, 4),
)
def test_reports_each_maximal_repeat_once_with_all_occurrences(strings, min_length):
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = lengths_to_offsets([len(string) for string in strings])
    group_offsets, lengths, string_indices, starts = maximal_repeats(
        data, offsets, min_length
    )
    occurrences = list(zip(string_indices.tolist(), starts.tolist(), strict=True))
    actual = [
        (length, frozenset(occurrences[start:end]))
        for length, start, end in zip(lengths, group_offsets, group_offsets[1:])
    ]
    assert len(actual) == len(set(actual))
    assert set(actual) == brute_force.find_maximal_repeats(strings, min_length)


@pytest.mark.parametrize(
    "finder",
    [RepeatFinder(), RepeatFinder(12), RepeatFinder(40, shard_excerpts=3)],
    ids=str,
)
def test_repeat_removal_matches_brute_force(small_blocks, as_if_large, finder):
    texts = make_repetitive_texts()
    actual = collect_by_doc_id(finder.remove(documents(texts)), "removed", "kept_bytes")
    assert actual == brute_force.remove_repeats(texts, finder.shortest)


def test_finds_all_occurrences_of_each_repeat(small_blocks):
    texts = [
        (text or "").encode()
        for text in make_repetitive_texts()[
            len(EDGE_CASE_TEXTS) : -len(EDGE_CASE_TEXTS)
        ]
    ]
    rows_by_repeat_id = defaultdict(list)
    for row in (
        RepeatFinder(50)
        .occurrences(documents(text.decode() for text in texts))
        .collect()
    ):
        rows_by_repeat_id[row.repeat_id].append(row)
    assert max(map(len, rows_by_repeat_id.values())) > 30
    for rows in rows_by_repeat_id.values():
        [repeat] = {
            texts[row.doc_id][row.start : row.start + row.length] for row in rows
        }
        matching_docs = [
            (doc_id, text) for doc_id, text in enumerate(texts) if repeat in text
        ]
        occurrences = [
            (doc_id, start)
            for doc_id, text in matching_docs
            for start in range(len(text))
            if text.startswith(repeat, start)
        ]
        expected = [
            (*occurrence, occurrence == occurrences[0], len(occurrences))
            for occurrence in occurrences
        ]
        assert (
            sorted(
                (row.doc_id, row.start, row.is_first, row.n_occurrences) for row in rows
            )
            == expected
        )


def test_kept_text_does_not_split_multibyte_characters():
    # In UTF-8, "é" and "ĩ" share their last byte, and "ä" and "ö" share their first byte.
    docs_df = documents(["é0123456789ä", "<ĩ0123456789ö>", None])
    actual = collect_by_doc_id(
        RepeatFinder(10).remove(docs_df), "kept_bytes", "kept_text"
    )
    assert actual[1:] == [(b"<\xc4\xb6>", "<ĩö>"), (b"", None)]


def test_null_ids_sort_last_and_one_duplicate_row_keeps_its_text():
    docs_df = documents(
        ["abcdefgh", "abcdefgh", "ijklmnop", "ijklmnop", "abcdefgh"],
        [None, 5, 3, 3, -2],
    )
    actual = collect_sorted_rows(
        RepeatFinder(8).remove(docs_df).select("doc_id", "kept_text")
    )
    assert actual == [(None, ""), (-2, "abcdefgh"), (3, ""), (3, "ijklmnop"), (5, "")]


def test_repeated_passages_job_on_sample_data(spark, small_data):
    texts = read_sample_column(small_data, "documents", "text").values()
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (removed_spans, kept_bytes) in zip(
            texts, brute_force.remove_repeats(texts, 100), strict=True
        )
    ]
    actual = collect_by_doc_id(
        jobs.repeated_passages(spark, small_data),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert actual == expected
