"""Tests for ragged arrays and key counting across corpus blocks."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import documents, generate_text
from tests.support import collect_rows
from tillhouse.llm import arrays
from tillhouse.llm.arrays import (
    to_list_array,
    encode_varints,
    decode_varints,
    hash_spans,
    lengths_to_offsets,
)
from tillhouse.llm.blocks import Corpus, KeyCounts, scratch_space, lookup_totals


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300), max_size=6),
        min_size=1,
    )
)
def test_varints_round_trip_in_any_slice(sequences):
    flat = np.array([count for counts in sequences for count in counts], np.int64)
    encoded = encode_varints(
        flat, lengths_to_offsets([len(counts) for counts in sequences])
    )
    assert [
        decode_varints(encoded.slice(i, 1)).tolist() for i in range(len(sequences))
    ] == sequences


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from([0, 1]), max_size=26).map(bytes), min_size=1))
def test_hashes_match_iff_spans_are_equal(spans):
    offsets = lengths_to_offsets([len(span) for span in spans * 2])
    hashes = hash_spans(
        np.frombuffer(b"".join(spans * 2), np.uint8), offsets[:-1], np.diff(offsets)
    )
    assert (
        len(set(zip(spans * 2, hashes, strict=True)))
        == len(set(hashes))
        == len(set(spans))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 5), min_size=1))
def test_dense_ranks_are_exact_and_byte_planes_round_trip(values):
    assert arrays.dense_ranks(np.array(values, np.uint64)).tolist() == [
        sorted(set(values)).index(v) for v in values
    ]
    assert (
        arrays.from_byte_planes(
            arrays.as_byte_planes(np.array(values)), len(values)
        ).tolist()
        == values
    )


def test_totals_match_word_counts_and_hot_keys_are_preaggregated_per_block(
    spark, small_blocks
):
    texts = [generate_text(seed, 100) + " hot" * 50 for seed in range(60)]

    def attach_totals(block, block_totals):
        hashes, offsets = block.texts.word_hashes()
        return [
            block.rows["doc_id"],
            to_list_array(lookup_totals(hashes, block_totals), offsets),
        ]

    with scratch_space(spark) as scratch:
        corpus = Corpus.store(documents(texts), "text", scratch.store)
        totals_df = scratch.store(
            corpus.totals(lambda block: KeyCounts.of(block.texts.word_hashes()[0]))
        )
        actual = dict(
            collect_rows(
                corpus.map_with(
                    totals_df, attach_totals, "doc_id long, totals array<long>"
                )
            )
        )
        rows_per_bucket = [
            count for _, count in collect_rows(totals_df.groupBy("bucket").count())
        ]
        assert max(rows_per_bucket) == corpus.blocks.count() > 6
    counts = Counter(
        word for text in texts for word in brute_force.split_lowercase_words(text)
    )
    assert actual == {
        doc_id: [counts[word] for word in brute_force.split_lowercase_words(text)]
        for doc_id, text in enumerate(texts)
    }


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(OSError, match="power cut"), scratch_space(spark) as scratch:
        table_dir = Path(
            urlparse(scratch.store(spark.range(3)).inputFiles()[0]).path
        ).parent
        assert table_dir.exists()
        raise OSError("power cut")
    assert not table_dir.exists() and table_dir.parent.exists()
