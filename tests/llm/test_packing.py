"""Tests that sequence packing includes every token exactly once, leaves no gaps and uses few sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_column,
)
from tests.support import make_df, get_max_partition_share, collect_rows
from tillhouse.llm import jobs
from tillhouse.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tillhouse.llm.patterns import fit_repeats, pack_residuals, plan_patterns
from tillhouse.llm.vocabulary import get_tokenizer_path


def expected_pieces(texts, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def get_sequence_lengths(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def count_sequences(patterns):
    return sum(pattern.repeats for pattern in patterns)


@pytest.mark.parametrize("count", [5_000, 100_000])
def test_plan_is_no_worse_than_best_fit_on_uniform_lengths(count):
    histogram = np.bincount(
        np.random.default_rng(0).integers(1, 2049, count), minlength=2049
    )
    assert count_sequences(plan_patterns(histogram)) <= count_sequences(
        pack_residuals(histogram.tolist())
    )


def test_pieces_round_trip_through_packed_sequences():
    texts = [
        *EDGE_CASE_TEXTS,
        "cat " * 63,
        "cat " * 64,
        *(generate_text(seed, 3 * seed) for seed in range(40)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(
            documents(texts), get_tokenizer_path("word_bpe_49k.json"), 64
        ),
        64,
    )
    get_sequence_lengths(packed_df, 64)
    tokens = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "tokens"))
    )
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            row.length,
            tokens[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed_df.collect()
    ]
    assert sorted(actual) == list(expected_pieces(enumerate(texts), 64))


@pytest.mark.parametrize("seed", range(20))
def test_planned_piece_counts_match_histogram(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 80))
    histogram = rng.integers(0, 10 ** int(rng.integers(1, 12)), capacity + 1)
    histogram *= rng.random(capacity + 1) < 0.6
    histogram[0], planned_counts = 0, Counter()
    for pieces, repeats in plan_patterns(histogram):
        assert (
            repeats > 0 and sum(length * count for length, count in pieces) <= capacity
        )
        for length, count in pieces:
            planned_counts[length] += count * repeats
    assert [
        planned_counts[length] for length in range(capacity + 1)
    ] == histogram.tolist()


def test_least_squares_finds_patterns_missed_by_best_fit():
    histogram = np.bincount([51, 26, 23] * 600 + [45, 28, 27] * 300, minlength=101)
    triples, repeats = fit_repeats(histogram)
    assert dict(zip(map(tuple, triples), np.round(repeats), strict=True)) == {
        (45, 28, 27): 300,
        (51, 26, 23): 600,
    }
    assert (
        count_sequences(plan_patterns(histogram))
        == 900
        < count_sequences(pack_residuals(histogram.tolist()))
    )


def test_duplicate_pieces_do_not_cause_partition_skew(as_if_large):
    pieces_df = make_df(
        "doc_id long, piece int, length long",
        [(n % 2 or None, 0, 5) for n in range(4000)],
    ).repartition(8)
    packed_df = pack_pieces(pieces_df, 20)
    assert get_sequence_lengths(packed_df, 20) == [20] * 1000
    assert get_max_partition_share(packed_df) < 0.3


@pytest.mark.parametrize("length", [None, 0, 21])
def test_invalid_piece_length_raises(length):
    with pytest.raises(ValueError, match="from 1 to 20"):
        pack_pieces(
            make_df("doc_id long, piece int, length long", [(1, 0, length)]), 20
        )


def test_packed_sequences_job_on_sample_data(spark, sample_data):
    packed_df = jobs.packed_sequences(spark, sample_data)
    pieces = expected_pieces(
        read_sample_column(sample_data, "documents", "text").items(), 2048
    )
    assert sorted(collect_rows(packed_df.drop("sequence_id", "offset"))) == [
        (*row[:4], zlib.crc32(row[4])) for row in pieces
    ]
    lengths = get_sequence_lengths(packed_df, 2048)
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1
