"""Tests that corpus jobs with a SQL specification return the same results as that SQL."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, apply_random_edits, generate_text
from tests.support import make_arrow_table, assert_same_rows, query_duckdb
from tillhouse.llm import jobs
from tillhouse.specifications import get_specification

pytestmark = pytest.mark.parametrize(
    "job", [jobs.near_duplicate_groups, jobs.repeated_passages]
)


def test_matches_specification_on_sample_data(spark, sample_data, job):
    assert_same_rows(
        job(spark, sample_data),
        query_duckdb(sample_data, get_specification(job.__name__)),
    )


def test_matches_specification_on_edge_cases_and_duplicates(spark, tmp_path, job):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            apply_random_edits(generate_text(1, 100), n_edits, n_edits)
            for n_edits in range(8)
        ),
    ]
    pq.write_table(
        make_arrow_table("doc_id long, text string", enumerate(texts)),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(
        job(spark, str(tmp_path)),
        query_duckdb(tmp_path, get_specification(job.__name__)),
    )
