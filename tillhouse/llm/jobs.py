"""Predefined jobs over the ``documents``, ``labels`` and ``pages`` tables in a data directory.

Jobs return compact digests of the operators' results for comparing runs; call the operators directly for full texts
and tokens. Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the directory in ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.byte_bpe import BytePairCodec
from tillhouse.llm.fingerprints import Chunker
from tillhouse.llm.html_text import extract_main_text
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.language_model import score_documents
from tillhouse.llm.packing import split_into_pieces, pack_pieces
from tillhouse.llm.quality_classifier import QualityClassifier
from tillhouse.llm.quality_rules import COUNT_COLUMNS, QualityRules
from tillhouse.llm.repeats import RepeatFinder
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vocabulary import get_tokenizer_path
from tillhouse.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, table_name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_quality_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    """Fit quality rules on the labelled documents."""
    return QualityRules.fit(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~in_fold(1, 3))
    return QualityClassifier.fit(read_table(spark, data_dir, "documents"), train_labels)


def build_packing_manifest(
    docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset assigned to each document piece, with a checksum of its tokens."""
    pieces = split_into_pieces(
        docs, get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), capacity
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), capacity
    ).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as byte-level BPE tokens and decode them again."""
    codec = BytePairCodec.from_ranks(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return codec.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.coalesce(F.array_max("token_ends"), F.lit(0))
        .cast("long")
        .alias("chars_covered"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(2, 7)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans of 100 or more bytes; return per-document counts and a digest of what remains."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        RepeatFinder()
        .remove(docs)
        .select(
            "doc_id",
            _text_byte_length().alias("n_bytes"),
            (_text_byte_length() - F.length("kept_bytes")).alias("n_removed"),
            F.size("removed").cast("long").alias("n_spans"),
            F.sha2("kept_bytes", 256).alias("kept_sha256"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and apply the quality rules."""
    evaluated = train_quality_rules(spark, data_dir).apply(
        read_table(spark, data_dir, "documents")
    )
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rule_score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the quality classifier, flagging those held out from training."""
    scored = train_quality_classifier(spark, data_dir).apply(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document by its set of content-defined chunks."""
    return (
        Chunker()
        .fingerprint(read_table(spark, data_dir, "documents"))
        .select("doc_id", "fingerprint")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    with_counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    over_limit = F.col("n_tokens") > limit
    return with_counts.select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        over_limit.alias("over_limit"),
    )


def _text_byte_length() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
