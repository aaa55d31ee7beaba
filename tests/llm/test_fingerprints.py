"""Tests for content-defined chunking (against a byte-by-byte gear hash) and containment scores."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import make_df, collect_rows, get_query_plan
from tillhouse.llm.arrays import mix64
from tillhouse.llm.fingerprints import Chunker, containment, spelled
from tillhouse.llm.texts import TextBatch


def expected_chunk_lengths(data, target_size):
    gear_table = mix64(np.arange(256)).tolist()
    base_threshold = 2**16 // (target_size - 16)
    rolling_hash = 0
    length = 0
    for pos, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**16
        length = length + 1
        threshold = (
            0
            if length < 16
            else base_threshold // 4 if length < target_size else base_threshold * 4
        )
        if rolling_hash < threshold or length == 4 * target_size or pos == len(data):
            yield length
            rolling_hash = length = 0


def compute_containment_scores(pairs):
    df = make_df("inner string, outer string", pairs)
    df = Chunker().fingerprint(
        Chunker().fingerprint(df, "inner", "inner"), "outer", "outer"
    )
    return [
        score for (score,) in collect_rows(df.select(containment("inner", "outer")))
    ]


@pytest.mark.parametrize("normal", [32, 48, 512])
def test_boundaries_match_brute_force(normal):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 5000), *EDGE_CASE_TEXTS]
    expected = [
        length
        for text in texts
        for length in expected_chunk_lengths((text or "").encode(), normal)
    ]
    assert (
        np.diff(Chunker(normal).boundaries(TextBatch.of(pa.array(texts)))).tolist()
        == expected
    )


def test_chunk_sizes_cluster_around_target_size():
    lengths = np.diff(
        Chunker(256).boundaries(TextBatch.of(pa.array([generate_text(1, 50_000)])))
    )
    assert 220 < lengths.mean() < 330
    assert lengths.std() < 0.4 * lengths.mean()


def test_containment_measures_overlap_regardless_of_position():
    text = generate_text(1, 1000)
    other = generate_text(2, 1000)
    pairs = [
        (text, text),
        (text, "x" + text),
        (text, other + text),
        (other + text, text),
        (text, other),
    ]
    assert compute_containment_scores(pairs) == pytest.approx(
        [1, 1, 1, 0.5, 0], abs=0.06
    )


def test_multiple_fingerprint_columns_share_one_python_eval_node():
    df = Chunker().fingerprint(
        Chunker().fingerprint(make_df("a string, b string", [("x", "y")]), "a", "c"),
        "b",
        "d",
    )
    assert (
        get_query_plan(df.select(containment("c", "d"))).count(") ArrowEvalPython") == 1
    )


def test_containment_of_empty_texts():
    assert compute_containment_scores(
        [("", None), ("", "a"), ("a", None), ("a", "a")]
    ) == [1, 0, 0, 1]


def test_fingerprints_match_iff_texts_are_equal():
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(1, 100), generate_text(1, 100) + "!"]
    df = (
        Chunker()
        .fingerprint(documents(texts + texts[::-1]))
        .withColumn("spelled", spelled("fingerprint"))
    )
    fingerprints = collect_by_doc_id(df, "spelled")
    assert fingerprints == fingerprints[::-1]
    assert len(set(fingerprints)) == len(texts)
