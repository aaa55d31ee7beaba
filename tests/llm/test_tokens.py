"""Tests that encoding, decoding and token counts match the reference tokenizer libraries on full texts."""

import base64
import hashlib
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_sample_column,
)
from tests.support import make_df
from tillhouse.llm import jobs
from tillhouse.llm.byte_bpe import (
    BYTE_CHARACTERS,
    BytePairCodec,
    to_bytes,
    to_characters,
)
from tillhouse.llm.texts import TextBatch
from tillhouse.llm.token_counts import count_bpe_tokens, count_tokens
from tillhouse.llm.vocabulary import (
    SPLIT_PATTERN,
    WordCache,
    get_tokenizer_path,
    build_word_encoder,
)

UNICODE_SAMPLE = "".join(
    f"a{chr(code_point)} "
    for code_point in range(0, sys.maxunicode // 8, 13)
    if code_point >> 11 != 0x1B
)
TEXTS = [*EDGE_CASE_TEXTS, UNICODE_SAMPLE, generate_text(1, 3000)]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"ab Z1.,'s\n\t\x01é́  　中", "<|endoftext|>"])
).map("".join)


@pytest.fixture(scope="module")
def ranked():
    lines = map(
        bytes.split,
        Path(get_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def test_byte_mapping_matches_byte_level_alphabet_and_round_trips():
    assert set(BYTE_CHARACTERS) == set(pre_tokenizers.ByteLevel.alphabet())
    assert to_characters(b" a\n") == "ĠaĊ"
    assert to_bytes(to_characters(bytes(range(256)))) == bytes(range(256))


def test_ids_and_offsets_match_reference_and_text_round_trips(codec, ranked):
    result_df = codec.decode(codec.encode(documents(TEXTS)))
    for text, row in zip(
        TEXTS,
        collect_by_doc_id(
            result_df, "token_ids", "token_starts", "token_ends", "decoded_text"
        ),
        strict=True,
    ):
        ids, starts, ends, decoded = row
        assert ids == ranked.encode_ordinary(text or "")
        assert (
            list(zip(starts, ends, strict=True))
            == codec.tokenizer.encode(text or "").offsets
        )
        assert decoded == (text or "")


def test_decode_preserves_bytes_of_truncated_character(codec, ranked):
    ids = ranked.encode_ordinary("a🙃")
    tokens_df = make_df(
        "doc_id long, token_ids array<int>", [(0, ids), (1, ids[:-1]), (2, None)]
    )
    decoded = collect_by_doc_id(
        codec.decode(tokens_df), "decoded_bytes", "decoded_text"
    )
    assert decoded == [
        ("a🙃".encode(), "a🙃"),
        (ranked.decode_bytes(ids[:-1]), "a�"),
        (b"", ""),
    ]


@pytest.mark.parametrize("unknown", [None, -1, 10**6])
def test_decode_rejects_unknown_token_id(codec, unknown):
    with pytest.raises(PythonException):
        codec.decode(make_df("token_ids array<int>", [([1, unknown],)])).collect()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encode = build_word_encoder(tokenizer)

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
    def assert_encodings_match(texts):
        ids, offsets = encode(TextBatch.of(pa.array(texts, pa.string())))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_word_encoder_rejects_tokenizer_with_prefix_space():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="independently"):
        build_word_encoder(tokenizer)


def test_cache_overflow_does_not_change_results():
    length_cache = WordCache(
        lambda words: [len(word).to_bytes(4, "little") for word in words], capacity=8
    )
    for seed in range(4):
        assert length_cache(TextBatch.of(pa.array([generate_text(seed, 50)])))[
            0
        ].sum() == len(generate_text(seed, 50))


def test_pairs_merge_by_rank_then_left_to_right():
    assert count_bpe_tokens("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 2
    assert count_bpe_tokens("abc", {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 1
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert count_bpe_tokens("", {}) == 0


def test_token_counts_match_reference_tokenizer():
    path = get_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (len(tokenizer.encode(text or "", add_special_tokens=False)),) for text in TEXTS
    ]
    assert (
        collect_by_doc_id(count_tokens(documents(TEXTS), path), "n_tokens") == expected
    )


def test_count_tokens_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        count_tokens(documents([]), get_tokenizer_path("word_bpe_49k.json"))


def test_token_jobs_on_sample_data(spark, small_data, ranked):
    texts = read_sample_column(small_data, "documents", "text").values()
    expected_ids = [ranked.encode_ordinary(text) for text in texts]

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    round_trips_df = jobs.token_round_trips(spark, small_data)
    assert collect_by_doc_id(
        round_trips_df, "n_tokens", "ids_sha256", "decoded_sha256", "chars_covered"
    ) == [
        (len(ids), hash_text(" ".join(map(str, ids))), hash_text(text), len(text))
        for text, ids in zip(texts, expected_ids)
    ]
    counts = collect_by_doc_id(
        jobs.token_counts(spark, small_data), "n_bytes", "n_tokens", "over_limit"
    )
    assert counts == [
        (len(text.encode()), len(ids), len(ids) > 1024)
        for text, ids in zip(texts, expected_ids)
    ]
