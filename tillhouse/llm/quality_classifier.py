"""A byte-level text quality classifier that is language-agnostic and needs no tokenizer."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tillhouse.llm.byte_network import CHUNK_BYTES, ByteNetwork, split_into_chunks
from tillhouse.llm.examples import fetch_examples
from tillhouse.llm.texts import TextBatch, with_computed_columns


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents from their text alone, using a :class:`ByteNetwork` of about 4,000 parameters."""

    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_rows: int = 8_000,
        max_chunks: int = 16,
        steps: int = 800,
        seed: int = 0,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> Self:
        """Train on up to ``max_rows`` labelled documents, sampling up to ``max_chunks`` evenly spaced chunks of each.

        The default limits cap the training sample at 16 MB. Without labels, every text scores 0.5.
        """

        def sample_chunks(column: pa.Array) -> list[pa.Array]:
            chunks, offsets = split_into_chunks(TextBatch.of(column))
            counts = np.minimum(np.diff(offsets), max_chunks)
            doc_idx = offsets_to_parent_indices(lengths_to_offsets(counts))
            sample_idx = (
                offsets[doc_idx]
                + concat_ranges(0, counts)
                * np.diff(offsets)[doc_idx]
                // counts[doc_idx]
            )
            return [
                to_binary_array(
                    chunks[sample_idx].ravel(), lengths_to_offsets(counts * CHUNK_BYTES)
                )
            ]

        examples = fetch_examples(
            docs.select(doc_id, text),
            labels.select(doc_id, label),
            lambda df: with_computed_columns(
                df, "text", "chunks binary", sample_chunks
            ),
            max_rows,
        )
        data, offsets = from_binary_array(examples["chunks"])
        chunks = data.reshape(-1, CHUNK_BYTES)
        return cls(
            ByteNetwork.fit(
                chunks,
                offsets // CHUNK_BYTES,
                examples["label"].to_numpy(),
                steps,
                seed,
            )
        )

    def apply(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1 computed over the full text, and the ``predicted`` label.

        A null or empty text is scored as one chunk of padding. Rows are scored independently, without a shuffle.
        Existing columns with the same names are replaced.
        """

        def score_batch(column: pa.Array) -> list[np.ndarray]:
            return [
                self.network.probabilities(*split_into_chunks(TextBatch.of(column)))
            ]

        scored_df = with_computed_columns(docs, text, "score double", score_batch)
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
