"""Count byte-level BPE tokens without generating token IDs."""

import json
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillhouse.llm.arrays import segment_sums
from tillhouse.llm.byte_bpe import BYTE_CHARACTERS
from tillhouse.llm.texts import TextBatch, with_computed_columns
from tillhouse.llm.vocabulary import SPLIT_PATTERN, WordCache

_PLAIN_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_PRETOKENIZE_PATTERN = regex.compile(SPLIT_PATTERN)
_BOUNDARY_PATTERN = regex.compile(r"[\s,.]")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column using the byte-level BPE tokenizer defined in a ``tokenizers`` JSON file.

    No special tokens are added and no truncation or padding is applied. A special token that appears in the text
    counts as one token, and null or empty text has 0 tokens. Long text is counted in full, in O(n log n) even if
    it is a single word. Rows are counted independently, and an existing ``n_tokens`` column is overwritten.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        WordCache(_WordTokenCounter(tokenizer_path))
    )

    def count_batch(column: pa.Array) -> list[np.ndarray]:
        return [segment_sums(*counter.value(TextBatch.of(column)))]

    return with_computed_columns(docs, text_col, "n_tokens long", count_batch)


def count_bpe_tokens(piece: str, ranks: dict[tuple[str, str], int]) -> int:
    """Return the token count of ``piece`` after applying all BPE merges, lowest rank first, then leftmost.

    Symbols are stored in a doubly linked list and candidate pairs in a min-heap. Stale heap entries are skipped.
    """
    size = len(piece)
    # The empty string is a sentinel for both ends: it follows the last symbol and, at index -1, precedes the first.
    symbols = [*piece, ""]
    prev_indices = list(range(-1, size))
    next_indices = list(range(1, size + 2))
    get_rank = ranks.get
    heap = [
        (rank, i)
        for i, rank in enumerate(map(get_rank, zip(piece, piece[1:])))
        if rank is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_idx = prev_indices[left]
        next_idx = next_indices[right]
        next_indices[left], prev_indices[next_idx] = next_idx, left
        if (rank := get_rank((symbols[prev_idx], merged))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := get_rank((merged, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return size - num_merges


class _WordTokenCounter:
    """Count the tokens in each word, packing each count as a 32-bit integer for :class:`WordCache`."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or not (
                _PLAIN_BYTE_LEVEL.items() <= pre_tokenizer.items()
                and pre_tokenizer.get("use_regex", True)
            )
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or any(
                token["lstrip"]
                or token["rstrip"]
                or _BOUNDARY_PATTERN.search(token["content"])
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._specials = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self._splitter = Tokenizer.from_file(path).pre_tokenizer

    def __call__(self, words: list[str]) -> list[bytes]:
        return [self._count(word).to_bytes(4, "little") for word in words]

    def _count(self, word: str) -> int:
        parts = self._specials.split(word)
        count = len(parts) - 1
        for part in parts:
            for piece in self._split(part):
                count += count_bpe_tokens(piece, self._ranks)
        return count

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize ``text``. Regex engines disagree on non-ASCII letters, so the tokenizer splits such text."""
        if text.isascii():
            return [
                piece.translate(BYTE_CHARACTERS)
                for piece in _PRETOKENIZE_PATTERN.findall(text)
            ]
        return [piece for piece, _ in self._splitter.pre_tokenize_str(text)]
