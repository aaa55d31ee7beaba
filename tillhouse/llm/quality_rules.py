"""Quality filtering on document statistics, using two fixed thresholds and boosted trees trained on labels."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    factorize,
    count_occurrences,
    to_dense_ids,
    lengths_to_offsets,
    offsets_to_parent_indices,
    segment_sums,
)
from tillhouse.llm.boosting import TreeEnsemble
from tillhouse.llm.examples import fetch_examples
from tillhouse.llm.texts import (
    TextBatch,
    is_continuation_byte,
    is_whitespace,
    with_computed_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Ratio features as (numerator, denominator, monotonic constraint). With -1, a higher ratio never raises the score.
_FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_echoed_words", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_signs", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

# The characters counted by each character-level statistic.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_signs": b"!+/=?@[\\]^_`{}~",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
}


@dataclass(frozen=True)
class QualityRules:
    """Rejects texts that are below ``min_words``, above ``max_repeat_percent``, or scored low by the tree ensemble."""

    forest: TreeEnsemble
    min_words: int = 50
    max_repeat_percent: int = 50

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_rows: int = 20_000,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> Self:
        """Train the ensemble on up to ``max_rows`` labelled documents. Without labels, the ensemble rejects nothing."""

        def extract_features(column: pa.Array) -> list[pa.Array]:
            features = _build_feature_matrix(statistics(TextBatch.of(column)))
            return [
                to_list_array(
                    features.ravel(), np.arange(len(column) + 1) * len(_FEATURES)
                )
            ]

        examples = fetch_examples(
            docs.select(doc_id, text),
            labels.select(doc_id, label),
            lambda df: with_computed_columns(
                df, "text", "features array<double>", extract_features
            ),
            max_rows,
        )
        features = (
            pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(_FEATURES))
        )
        monotonic_constraints = np.array([constraint for _, _, constraint in _FEATURES])
        return cls(
            TreeEnsemble.fit(
                features, examples["label"].to_numpy(), monotonic_constraints
            )
        )

    def apply(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``COUNT_COLUMNS`` from :func:`statistics`, the ensemble's ``rule_score``, ``base_failed`` and ``kept``.

        ``base_failed`` flags rows that violate a fixed threshold. Other rows are ``kept`` if they score at least 0.5.
        A null or empty text has no words and fails, and long texts are not truncated. Rows are scored independently,
        without a shuffle. Existing columns with the same names are replaced.
        """

        def score_batch(column: pa.Array) -> list[np.ndarray]:
            counts = statistics(TextBatch.of(column))
            return [
                *(counts[name] for name in COUNT_COLUMNS),
                self.forest.probabilities(_build_feature_matrix(counts)),
            ]

        scored_df = with_computed_columns(
            docs,
            text,
            "".join(f"{name} long, " for name in COUNT_COLUMNS) + "rule_score double",
            score_batch,
        )
        too_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.max_repeat_percent * F.col("n_words")
        scored_df = scored_df.withColumn(
            "base_failed", (F.col("n_words") < self.min_words) | too_repetitive
        )
        return scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("rule_score") >= 0.5)
        )


def statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    """Compute exact counts for each text, keyed by statistic name.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and ``n_dup_lines`` counts duplicates of
    an earlier line. ``n_repeat_words`` counts words covered by a word trigram that occurs more than once in the text,
    and ``n_echoed_words`` counts words equal to the previous word.
    """
    data, (starts, ends, offsets) = texts.data, texts.words()
    word_bytes = data[~is_whitespace(data)]
    byte_offsets = lengths_to_offsets(ends - starts)
    counts = {"n_words": np.diff(offsets)}
    counts["word_chars"] = np.diff(byte_offsets[offsets]) - segment_sums(
        is_continuation_byte(word_bytes), byte_offsets[offsets]
    )
    for name, chars in _CHARACTER_CLASSES.items():
        mask = word_bytes.tobytes().translate(
            bytes(byte in chars for byte in range(256))
        )
        counts[name] = segment_sums(np.frombuffer(mask, bool), byte_offsets[offsets])

    text_idx = offsets_to_parent_indices(offsets)
    word_ids = to_dense_ids(
        text_idx << 32 | factorize(to_binary_array(word_bytes, byte_offsets))[0]
    )
    counts["n_echoed_words"] = segment_sums(word_ids[:-1] == word_ids[1:], offsets)
    # Word ids are scoped to each text, so a trigram that crosses a text boundary is always unique.
    repeat_starts = np.flatnonzero(
        count_occurrences(
            to_dense_ids(word_ids[:-2] << 32 | word_ids[1:-1]) << 32 | word_ids[2:]
        )
        > 1
    )
    in_repeat = np.zeros(len(word_ids), bool)
    in_repeat[repeat_starts[:, None] + np.arange(3)] = True
    counts["n_repeat_words"] = segment_sums(in_repeat, offsets)

    lines = pc.split_pattern(to_binary_array(data, texts.offsets), b"\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    line_text_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    distinct_line_keys = np.unique(
        line_text_idx << 32 | factorize(lines.flatten().filter(has_word))[0]
    )
    counts["n_lines"] = np.bincount(line_text_idx, minlength=len(texts))
    counts["n_dup_lines"] = counts["n_lines"] - np.bincount(
        distinct_line_keys >> 32, minlength=len(texts)
    )
    return counts


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in _FEATURES
        ]
    )
