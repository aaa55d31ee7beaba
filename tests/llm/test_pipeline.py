"""Tests that the corpus pipeline removes injected defects, keeps clean documents and handles edge cases."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import make_arrow_table, collect_rows
from tillhouse.llm.__main__ import main
from tillhouse.session import materialize

CLEAN_TEXTS = [generate_text(seed, 300) for seed in range(30)]
# Synthetic low-quality text: prose with symbols inserted between words.
LOW_QUALITY_TEXTS = [
    generate_text(100 + seed, 300).replace(" ", ["$$$ ", " | "][seed % 2])
    for seed in range(20)
]
SHARED_PASSAGE = generate_text(200, 60)
DUPLICATE_TEXTS = [
    CLEAN_TEXTS[0],
    apply_random_edits(CLEAN_TEXTS[1], 0, 2),
    f"{generate_text(201, 200)}:{SHARED_PASSAGE}",
    f"{generate_text(202, 200)};{SHARED_PASSAGE}",
]
TEXTS = [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *DUPLICATE_TEXTS, *EDGE_CASE_TEXTS]
EXPECTED_TEXTS = {
    **dict(enumerate(CLEAN_TEXTS)),
    52: DUPLICATE_TEXTS[2],
    53: f"{generate_text(202, 200)};",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id < len(CLEAN_TEXTS))) for doc_id in range(5, 45)]
    pq.write_table(
        make_arrow_table("doc_id long, text string", enumerate(TEXTS)),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table("doc_id long, quality int", labels),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_packs_only_clean_documents(spark, data_dir):
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == EXPECTED_TEXTS.keys()


def test_stages_preserve_schema_and_deduplicate_rows(spark, data_dir):
    extra_columns = {
        "n_chars": F.length("text").cast("long"),
        "lang": F.lit(None).cast("string"),
    }
    docs_df = documents(
        [*TEXTS, *TEXTS, generate_text(300, 30_000)],
        [*range(len(TEXTS)), *range(len(TEXTS)), None],
    )
    docs_df = docs_df.withColumns(
        {**dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")), **extra_columns}
    )
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
    expected = {**EXPECTED_TEXTS, None: generate_text(300, 30_000)}
    assert docs_df.count() == len(expected)
    passthrough_values = ["mine"] * len(CONFLICTING_COLUMNS)
    assert set(collect_rows(docs_df)) == {
        (doc_id, text, *passthrough_values, len(text), None)
        for doc_id, text in expected.items()
    }


def test_classifier_stage_alone_filters_low_quality_documents(spark, data_dir):
    filtered_df = corpus_pipeline.apply_quality_classifier(
        spark, documents([*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, None]), data_dir
    )
    assert {text for (text,) in collect_rows(filtered_df.select("text"))} - {
        None
    } == set(CLEAN_TEXTS)


def test_passage_removal_drops_emptied_texts_but_keeps_empty_inputs(spark, data_dir):
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, documents([SHARED_PASSAGE, SHARED_PASSAGE, "", None]), data_dir
    )
    assert dict(collect_rows(deduplicated_df)) == {0: SHARED_PASSAGE, 2: "", 3: None}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, data_dir, name, stage):
    assert collect_rows(stage(spark, documents([]), data_dir)) == []


def test_cli_writes_job_output(spark, data_dir, tmp_path):
    main(["token_counts", "--data", data_dir, "--output", str(tmp_path / "counts")])
    assert spark.read.parquet(str(tmp_path / "counts")).count() == len(TEXTS)
