"""Edge case tests for every operator: empty input, nulls, duplicate rows, long text and column name collisions."""

from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.support import make_df, collect_rows, get_query_plan
from tillhouse.llm.byte_bpe import BytePairCodec
from tillhouse.llm.fingerprints import Chunker
from tillhouse.llm.html_text import extract_main_text
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.jobs import in_fold, build_packing_manifest
from tillhouse.llm.language_model import score_documents
from tillhouse.llm.quality_classifier import QualityClassifier
from tillhouse.llm.quality_rules import QualityRules
from tillhouse.llm.repeats import RepeatFinder
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vocabulary import get_tokenizer_path


def labels():
    return make_df(
        "doc_id long, quality int",
        [(1, 1), (1, 1), (1, 0), (2, 0), (3, None), (None, 1)],
    )


@cache
def codec():
    return BytePairCodec.from_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


ROW_LEVEL_OPERATORS = {
    "round_trip": lambda docs: codec().round_trip(docs),
    "token_counts": lambda docs: count_tokens(
        docs, get_tokenizer_path("byte_bpe_50k.json")
    ),
    "rules": lambda docs: QualityRules.fit(docs, labels()).apply(docs),
    "classifier": lambda docs: QualityClassifier.fit(docs, labels(), steps=3).apply(
        docs
    ),
    "main_text": lambda docs: extract_main_text(docs, html="text"),
    "fingerprints": Chunker().fingerprint,
}
CORPUS_LEVEL_OPERATORS = {
    "packing": lambda docs: build_packing_manifest(docs).where("piece = 0"),
    "scores": lambda docs: score_documents(docs, in_fold(2, 7)),
    "components": JaccardJoin().components,
    "repeats": RepeatFinder().remove,
}
OPERATORS = ROW_LEVEL_OPERATORS | CORPUS_LEVEL_OPERATORS


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_output_row_per_edge_case_row(name):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    ids = [[None, 1, 2, 3][i % len(EDGE_CASE_TEXTS) % 4] for i in range(len(texts))]
    result_df = OPERATORS[name](
        documents(texts, ids).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
        )
    )
    table = result_df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert Counter(table["doc_id"].to_pylist()) == Counter(ids)
    nullable_columns = {"doc_id", "text", "kept_text", "component_id"}
    assert {
        column for column in table.column_names if table[column].null_count
    } <= nullable_columns


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(name):
    assert collect_rows(OPERATORS[name](documents([]))) == []


@pytest.mark.parametrize("name", ROW_LEVEL_OPERATORS)
def test_row_level_operators_use_one_python_eval_node_and_no_shuffle(spark, name):
    plan = get_query_plan(
        ROW_LEVEL_OPERATORS[name](
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert "Exchange" not in plan
    assert plan.count(") ArrowEvalPython") == 1
