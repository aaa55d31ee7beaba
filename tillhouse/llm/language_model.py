"""Document scoring with a word n-gram model trained on the same corpus and smoothed by deleted interpolation.

Let ``f`` be the maximum-likelihood estimate given context ``h``, and ``h'`` that context without its first word:

    p(w | h) = weight * f(w | h) + (1 - weight) * p(w | h')

The recursion ends at the uniform distribution over the vocabulary plus one unknown word (Jelinek and Mercer, 1980).
Contexts with the same length and frequency bucket share a weight. Weights are fitted on leave-one-out counts: each
training document in turn is subtracted from the counts and predicted from the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    as_byte_planes,
    to_list_array,
    count_occurrences,
    from_byte_planes,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    segment_sums,
)
from tillhouse.llm.blocks import (
    Block,
    Corpus,
    KeyCounts,
    to_arrow_layout,
    scratch_space,
    to_arrow_table,
    lookup_totals,
)
from tillhouse.llm.texts import TextBatch
from tillhouse.operators.joins import union_all
from tillhouse.session import materialize

# Sentinel word hashes for the start and end of a text.
_START, _END = np.uint64(1), np.uint64(2)

# Context frequencies are bucketed by bit length.
_NUM_BUCKETS = 64
# For each token, EM only needs the ratio of the two interpolated estimates. Tokens are binned by log2 of that ratio
# on this grid, and each bin is represented by its mean ratio.
_STEPS_PER_OCTAVE, _OCTAVES = 8, 64
_NUM_RATIO_BINS = 2 * _OCTAVES * _STEPS_PER_OCTAVE + 1
_EM_STEPS, _EM_TOLERANCE = 1000, 1e-9

_SCORE_SCHEMA = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score every document with a model trained on the documents that are not ``held_out``.

    Tokens are the ASCII-lowercased words plus one end token. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, the log10 probabilities ``base_score`` (add-one unigram
    model) and ``score`` (interpolated model of this ``order``), and the latter's ``perplexity``.

    Every n-gram in the corpus is counted by its 64-bit hash, and the counts stay distributed. Only one fixed-size
    histogram per order is collected to the driver. A null or empty text has only the end token, and a null
    ``held_out`` is treated as false. Rows are counted and scored independently, including duplicates and rows with
    null ids; other columns are ignored. If there are no training documents, both scores are 0.
    """
    if order < 1:
        raise ValueError("The order is at least 1.")
    orders = range(1, order + 1)
    rows = docs.select(doc_id, text, F.coalesce(held_out, F.lit(False))).toDF(
        "id", "text", "held_out"
    )
    id_type = docs.schema[doc_id].dataType
    with scratch_space(docs.sparkSession) as scratch:
        corpus = Corpus.store(rows, "text", scratch.store)
        totals = [
            scratch.store(
                corpus.totals(partial(_count_ngrams, n)).withColumn("n", F.lit(n))
            )
            for n in orders
        ]
        vocab_size = totals[0].agg(F.sum("n_keys")).first()[0] or 0

        counts_schema = StructType(
            [
                StructField("ids", ArrayType(id_type)),
                *StructType.fromDDL(_TokenCounts.SCHEMA),
            ]
        )
        token_counts = scratch.store(
            corpus.map_with(
                union_all(totals), partial(_TokenCounts.columns, order), counts_schema
            )
        )
        scratch.discard(corpus.blocks, *totals)
        train_docs, train_tokens = token_counts.agg(
            F.sum("train_docs"), F.sum("train_tokens")
        ).first()

        model = _ModelParams(train_docs or 0, train_tokens or 0, vocab_size, weights=[])
        for _ in orders:
            model.weights.append(
                fit_weights(*_build_ratio_histogram(token_counts, model))
            )

        schema = StructType(
            [StructField("id", id_type), *StructType.fromDDL(_SCORE_SCHEMA)]
        )
        scores = materialize(
            token_counts.mapInArrow(
                partial(_score_batches, model, to_arrow_layout(schema)), schema
            )
        )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return scores.withColumn("perplexity", perplexity).withColumnRenamed("id", doc_id)


def fit_weights(histogram: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Fit the higher-order estimate's interpolation weight for each bucket by expectation-maximisation (EM).

    ``histogram[bucket, i]`` counts the held-out tokens whose higher-order to lower-order probability ratio is
    ``ratios[bucket, i]``. A pseudocount of 0.5 on each side keeps the weights away from 0 and 1.
    """
    bucket, ratio_bin = np.nonzero(histogram)
    counts = histogram[bucket, ratio_bin]
    ratio = ratios[bucket, ratio_bin]
    bucket_totals = histogram.sum(1)
    weights = np.full(len(histogram), 0.5)
    for _ in range(_EM_STEPS):
        weighted_ratio = weights[bucket] * ratio
        expected_counts = np.bincount(
            bucket,
            counts * weighted_ratio / (weighted_ratio + 1 - weights[bucket]),
            len(weights),
        )
        previous = weights
        weights = (expected_counts + 0.5) / (bucket_totals + 1)
        if np.abs(weights - previous).max() < _EM_TOLERANCE:
            break
    return weights


class _TokenCounts:
    """A stored block of corpus-wide and per-document counts of the n-gram ending at each token, for each order."""

    SCHEMA = """held_out array<boolean>, lengths array<long>, train_docs long, train_tokens long,
        in_corpus array<binary>, in_text array<binary>"""

    def __init__(self, row: pa.RecordBatch, order: int) -> None:
        self.ids = row["ids"].flatten()
        self.held_out = row["held_out"].flatten().to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"].flatten().to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        self._row, self._order = row, order

    def counts(self, column: str) -> list[np.ndarray]:
        return [
            from_byte_planes(self._row[column][0][n].as_py(), self.offsets[-1])
            for n in range(self._order)
        ]

    @staticmethod
    def columns(order: int, block: Block, totals: pa.Table) -> list:
        ngrams, offsets = _hash_ngrams(block.texts, order)
        held_out = block.rows["held_out"].to_numpy()
        lengths = np.diff(offsets)
        doc_indices = offsets_to_parent_indices(offsets).astype(np.uint64)
        corpus_counts = [
            lookup_totals(keys, totals.filter(pc.equal(totals["n"], n)))
            for n, keys in enumerate(ngrams, 1)
        ]
        doc_counts = [count_occurrences(keys + doc_indices) for keys in ngrams]
        doc_columns = [block.rows["id"].combine_chunks(), held_out, lengths]
        count_columns = [
            pa.array(map(as_byte_planes, counts), pa.binary())
            for counts in (corpus_counts, doc_counts)
        ]
        list_columns = [
            to_list_array(values, np.array([0, len(values)]))
            for values in doc_columns + count_columns
        ]
        return [
            *list_columns[:3],
            [np.sum(~held_out)],
            [lengths[~held_out].sum()],
            *list_columns[3:],
        ]


@dataclass(frozen=True)
class _ModelParams:
    """Model parameters other than the n-gram counts: training data size and the weights of each order fitted so far."""

    train_docs: int
    train_tokens: int
    vocabulary: int
    weights: list[np.ndarray]

    def estimates(
        self, block: _TokenCounts, counts: list[np.ndarray], deleted: bool
    ) -> list[tuple]:
        """Return each token's maximum-likelihood estimate and context bucket (0 if unseen), for each order."""
        context_counts = np.repeat(
            self.train_tokens - deleted * block.lengths, block.lengths
        )
        results = []
        for ngram_counts in counts:
            results.append(
                (
                    ngram_counts / np.maximum(context_counts, 1),
                    np.frexp(np.maximum(context_counts, 0))[1],
                )
            )
            # Every occurrence of an n-gram has a successor, so its count is also the next token's context count.
            context_counts = _lag_by_token(
                ngram_counts, block.offsets, self.train_docs - deleted
            )
        return results

    def mixed(self, estimates: list[tuple]) -> np.ndarray | float:
        """Interpolate the estimates of all orders that have fitted weights."""
        probability = 1 / (self.vocabulary + 1)
        for weights, (estimate, bucket) in zip(self.weights, estimates):
            weight = np.concatenate([[0], weights[1:]])[bucket]
            probability = weight * estimate + (1 - weight) * probability
        return probability


def _hash_ngrams(texts: TextBatch, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash of the n-gram ending at each token for each order, and each text's token offset."""
    word_hashes, offsets = texts.word_hashes()
    ngrams = [np.insert(word_hashes, offsets[1:], _END)]
    offsets = offsets + np.arange(len(offsets))
    while len(ngrams) < order:
        ngrams.append(
            mix64(
                _lag_by_token(ngrams[-1], offsets, _START) * GOLDEN_RATIO_64 + ngrams[0]
            )
        )
    return ngrams, offsets


def _lag_by_token(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _count_ngrams(order: int, block: Block) -> KeyCounts:
    ngrams, offsets = _hash_ngrams(block.texts, order)
    return KeyCounts.of(
        ngrams[-1],
        counted=np.repeat(~block.rows["held_out"].to_numpy(), np.diff(offsets)),
    )


def _iter_token_counts(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[_TokenCounts]:
    return (
        _TokenCounts(batch.slice(i, 1), order)
        for batch in batches
        for i in range(len(batch))
    )


def _build_ratio_histogram(
    token_counts: DataFrame, model: _ModelParams
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate all training tokens into the histogram and mean ratios for the next order's :func:`fit_weights`."""
    schema = "cell int, tokens double, ratios double"
    n_cells = _NUM_BUCKETS * _NUM_RATIO_BINS
    layout = to_arrow_layout(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((2, n_cells))
        for block in _iter_token_counts(batches, len(model.weights) + 1):
            leave_one_out_counts = list(
                map(np.subtract, block.counts("in_corpus"), block.counts("in_text"))
            )
            train_mask = np.repeat(~block.held_out, block.lengths)
            estimates = model.estimates(block, leave_one_out_counts, deleted=True)
            *lower_orders, (estimate, bucket) = [
                (estimate[train_mask], bucket[train_mask])
                for estimate, bucket in estimates
            ]
            ratio = estimate / model.mixed(lower_orders)
            shifted_log_ratio = (
                np.log2(np.clip(ratio, 2.0**-_OCTAVES, 2.0**_OCTAVES)) + _OCTAVES
            )
            cell = bucket * _NUM_RATIO_BINS + (
                shifted_log_ratio * _STEPS_PER_OCTAVE
            ).astype(np.int64)
            partial_sums += np.bincount(cell, minlength=n_cells), np.bincount(
                cell, ratio, n_cells
            )
        nonempty = np.flatnonzero(partial_sums[0])
        yield from to_arrow_table(
            [nonempty, partial_sums[0, nonempty], partial_sums[1, nonempty]], layout
        ).to_batches()

    totals = (
        token_counts.mapInArrow(aggregate_partition, schema)
        .groupBy("cell")
        .sum("tokens", "ratios")
        .toArrow()
    )
    cell, n_tokens, ratio_sums = (column.to_numpy() for column in totals.columns)
    histogram, mean_ratios = np.zeros((2, _NUM_BUCKETS, _NUM_RATIO_BINS))
    histogram.flat[cell], mean_ratios.flat[cell] = n_tokens, ratio_sums / n_tokens
    return histogram, mean_ratios


def _score_batches(
    model: _ModelParams, layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_token_counts(batches, len(model.weights)):
        counts = block.counts("in_corpus")
        base_log_probs = np.log10(
            (counts[0] + 1) / (model.train_tokens + model.vocabulary + 1)
        )
        log_probs = np.log10(model.mixed(model.estimates(block, counts, deleted=False)))
        n_known, base_score, score = (
            segment_sums(values, block.offsets)
            for values in (counts[0] > 0, base_log_probs, log_probs)
        )
        train_tokens = np.full(len(block.ids), model.train_tokens)
        columns = [
            block.ids,
            block.held_out,
            block.lengths,
            n_known,
            train_tokens,
            base_score,
            score,
        ]
        yield from to_arrow_table(columns, layout).to_batches()
