"""Byte-level byte-pair encoding (BPE) and decoding of a text column."""

import base64
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
)
from tillhouse.llm.texts import TextBatch, is_continuation_byte, with_computed_columns
from tillhouse.llm.vocabulary import SPLIT_PATTERN, build_word_encoder

_ENCODED_SCHEMA = "token_ids array<int>, token_starts array<int>, token_ends array<int>"
_DECODED_SCHEMA = "decoded_bytes binary"


def _build_byte_characters() -> str:
    """Build the byte-level alphabet: visible characters map to themselves, others to code points from U+0100."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


BYTE_CHARACTERS = _build_byte_characters()
_BYTE_OF_CHARACTER = {
    ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
}


def to_characters(data: bytes) -> str:
    """Convert bytes to their string representation in a byte-level vocabulary."""
    return data.decode("latin-1").translate(BYTE_CHARACTERS)


def to_bytes(token: str) -> bytes:
    """Convert a token back to raw bytes. This is the inverse of :func:`to_characters`."""
    return token.translate(_BYTE_OF_CHARACTER).encode("latin-1")


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE codec. The fixed-size vocabulary is broadcast, so executors do not need its file."""

    tokenizer: Tokenizer

    @classmethod
    def from_ranks(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a vocabulary file with one base64 token and its rank per line. There are no special tokens.

        Adjacent tokens merge at the rank of the token they form. A ``pattern`` match that is already in the
        vocabulary is emitted as a single token.
        """
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            to_characters(base64.b64decode(token)): int(rank)
            for token, rank in filter(None, lines)
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(ranks, key=ranks.get)
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer)

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``token_ids``, plus each token's code point offsets in ``token_starts`` and ``token_ends``.

        A token containing part of a character spans that whole character. Null or empty text yields no tokens, and
        long text is not truncated. Rows are encoded independently, and existing output columns are replaced.
        """
        codec = self._broadcast(docs)
        return with_computed_columns(
            docs,
            F.make_valid_utf8(text_col),
            _ENCODED_SCHEMA,
            lambda texts: codec.value.encode(texts),
        )

    def decode(self, df: DataFrame, token_ids_col: str = "token_ids") -> DataFrame:
        """Decode each list of token ids into the exact ``decoded_bytes`` and their string form, ``decoded_text``.

        Bytes are concatenated before UTF-8 decoding, so a character split across tokens is restored. A truncated
        character decodes to U+FFFD. A null list is treated as empty, and an unknown or null id raises an error.
        Existing output columns are replaced.
        """
        codec = self._broadcast(df)
        return _with_decoded_text(
            with_computed_columns(
                df,
                token_ids_col,
                _DECODED_SCHEMA,
                lambda id_lists: [codec.value.decode(id_lists)],
            )
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Run :meth:`encode` and then :meth:`decode` in a single Python pass to verify a vocabulary."""
        codec = self._broadcast(docs)

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids, starts, ends = codec.value.encode(texts)
            return [ids, starts, ends, codec.value.decode(ids)]

        return _with_decoded_text(
            with_computed_columns(
                docs,
                F.make_valid_utf8(text_col),
                f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
                encode_and_decode,
            )
        )

    def _broadcast(self, df: DataFrame) -> Broadcast:
        return df.sparkSession.sparkContext.broadcast(_BatchCodec(self.tokenizer))


class _BatchCodec:
    """Encodes and decodes Arrow batches."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in tokenizer.get_vocab().items()
        }
        tokens_by_id = [tokens.get(token_id) for token_id in range(max(tokens) + 1)]
        self._token_bytes = pa.array(tokens_by_id, pa.large_binary())
        self._token_sizes = np.array([len(token or b"") for token in tokens_by_id])
        self._encode_words = build_word_encoder(tokenizer)

    def encode(self, column: pa.Array) -> list[pa.Array]:
        texts = TextBatch.of(column)
        ids, offsets = self._encode_words(texts)
        byte_offsets = lengths_to_offsets(self._token_sizes[ids])
        char_offsets = lengths_to_offsets(~is_continuation_byte(texts.data)).astype(
            np.int32
        )
        text_starts = np.repeat(char_offsets[texts.offsets[:-1]], np.diff(offsets))
        starts = char_offsets[byte_offsets[:-1] + 1] - 1
        ends = char_offsets[byte_offsets[1:]]
        return [
            to_list_array(values, offsets)
            for values in (ids, starts - text_starts, ends - text_starts)
        ]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        tokens = self._token_bytes.take(id_lists.flatten())
        if tokens.null_count:
            raise ValueError("A token id is null or not in the vocabulary.")
        data, byte_offsets = from_binary_array(tokens)
        return to_binary_array(
            data,
            byte_offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )


def _with_decoded_text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )
