"""Tokenizer file lookup and word-level caching to avoid re-tokenizing repeated words."""

import os
from collections.abc import Callable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.arrays import to_binary_array, factorize, from_binary_array
from tillhouse.llm.texts import TextBatch

# Byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORDS_PER_CALL = 256
_SEPARATOR = " \x01"
_MAX_CACHED_WORD_LENGTH = 32
_PROBE_TEXT = "It's  2 cafés,\n\n  one 中文 line\nand... more: 12 345 \t! "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Apply an expensive per-word function to batches of texts, caching up to ``capacity`` results.

    Texts are split into words only at boundaries where ``SPLIT_PATTERN`` is guaranteed to split too: before a
    space or newline that follows a visible character, and before a comma or period that follows a letter.
    ``compute`` takes a list of words and returns one byte string of packed 32-bit integers per word. When the cache
    is broadcast, each worker holds its own copy (at most about 170 MB), which stays warm across tasks.
    """

    def __init__(
        self, compute: Callable[[list[str]], list[bytes]], capacity: int = 1_200_000
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the results in word order, and each text's offset into that array."""
        boundaries = _find_word_boundaries(texts)
        codes, unique_words = factorize(to_binary_array(texts.data, boundaries))
        results = pa.array(
            self._results(unique_words.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        values, offsets = from_binary_array(results.take(codes), np.int32)
        return values, offsets[np.searchsorted(boundaries, texts.offsets)]

    def _results(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > self._capacity:
            # Frequent words tend to be cached first, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        results = list(map(self._known.get, words))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        computed = self._compute(
            [words[i].decode(errors="replace") for i in miss_indices]
        )
        for i, result in zip(miss_indices, computed, strict=True):
            results[i] = result
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[i]] = result
        return results


class _WordTokenizer:
    """Encode words as token IDs, joining them with a separator to batch calls to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._separator = self._ids(_SEPARATOR)

    def __call__(self, words: list[str]) -> list[bytes]:
        # Only batch words with leading whitespace; any other word would merge with the preceding separator.
        batchable = [word for word in words if word[0] in " \n"]
        batches = (
            batchable[start : start + _WORDS_PER_CALL]
            for start in range(0, len(batchable), _WORDS_PER_CALL)
        )
        batch_results = chain.from_iterable(map(self._together, batches))
        return [
            next(batch_results) if word[0] in " \n" else self._ids(word).tobytes()
            for word in words
        ]

    def _together(self, words: list[str]) -> list[bytes]:
        ids = self._ids(_SEPARATOR.join(words) + _SEPARATOR)
        end_offsets = (
            4 * np.flatnonzero(np.isin(ids, self._separator[-1:])) + 4
        ).tolist()
        if len(end_offsets) != len(words):
            return [self._ids(word).tobytes() for word in words]
        packed = ids.tobytes()
        separator_size = self._separator.nbytes
        return [
            packed[start : end - separator_size]
            for start, end in zip([0, *end_offsets], end_offsets)
        ]

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)


def build_word_encoder(tokenizer: Tokenizer) -> WordCache:
    """Build a cached encoder that maps texts to token IDs and offsets.

    No special tokens are added and no truncation or padding is applied. Raises ``ValueError`` if the tokenizer's
    tokens span word boundaries or depend on a word's position in the text.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = WordCache(_WordTokenizer(tokenizer))
    ids, _ = encode(TextBatch.of(pa.array([_PROBE_TEXT])))
    if ids.tolist() != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids:
        raise ValueError(
            "This tokenizer does not encode words independently of each other."
        )
    return encode


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 32) | (data[1:] == 10)) & (data[:-1] > 32)
    # In UTF-8, all non-ASCII whitespace is two bytes with lead byte C2, or three bytes with lead byte E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    is_boundary[1:-1] |= ((data[1:] == ord(",")) | (data[1:] == ord("."))) & (
        data[:-1] - np.uint8(ord("a")) < 26
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
