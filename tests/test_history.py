"""Tests for SCD Type 2 history: idempotency, incremental loads and invalid input."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, make_df, collect_sorted_rows
from tillhouse.operators import history
from tillhouse.plans.dimensions import CUSTOMER
from tillhouse.quality.audits import find_invalid_histories
from tillhouse.session import materialize
from tillhouse.sources.inputs import read_input

SHAPE = CUSTOMER.shape
MONDAY = at("2021-02-01")
TUESDAY = at("2021-02-02")
WEDNESDAY = at("2021-02-03")


def members(*rows):
    return make_df("customer_id bigint, country_name string", rows)


def make_customer_updates(*rows):
    return make_df(
        "customer_id bigint, country_name string, start_date timestamp", rows
    )


@pytest.fixture
def stored():
    return history.open_versions(
        members((12, "Spain"), (11, "France"), (13, None)), SHAPE, MONDAY
    )


@pytest.fixture
def broken(spark, awkward_data):
    return read_input(spark, awkward_data, "prior_dim_customer")


def test_upsert_versions_all_incoming_members_and_leaves_others_current(stored):
    assert collect_sorted_rows(
        history.upsert_history(
            stored, members((17, "Peru"), (11, "France")), SHAPE, TUESDAY
        )
    ) == [
        (1, 11, "France", False, MONDAY, TUESDAY),
        (2, 12, "Spain", True, MONDAY, None),
        (3, 13, None, True, MONDAY, None),
        (4, 11, "France", True, TUESDAY, None),
        (5, 17, "Peru", True, TUESDAY, None),
    ]


def test_upsert_with_tracked_columns_versions_only_changes_and_is_idempotent(stored):
    updates_df = members((11, "France"), (12, None), (13, None))
    upserted_df = history.upsert_history(
        stored, updates_df, SHAPE, TUESDAY, tracked=["country_name"]
    )
    assert collect_sorted_rows(upserted_df.where(F.col("start_date") == TUESDAY)) == [
        (4, 12, None, True, TUESDAY, None)
    ]
    assert_same_rows(
        history.upsert_history(
            upserted_df, updates_df, SHAPE, WEDNESDAY, tracked=["country_name"]
        ),
        upserted_df,
    )


def test_upsert_rejects_duplicate_business_keys(stored):
    with pytest.raises(ValueError, match="customer_id 11 is loaded more than once"):
        history.upsert_history(
            stored, members((11, "France"), (11, "Spain")), SHAPE, TUESDAY
        )


def test_version_validity_includes_start_and_excludes_end(stored):
    versions_df = history.upsert_history(
        stored, members((11, "Peru")), SHAPE, TUESDAY
    ).where("customer_id = 11")
    timestamps = at("2021-01-31"), MONDAY, TUESDAY
    countries = [
        collect_sorted_rows(
            history.get_versions_as_of(versions_df, SHAPE, as_of).select("country_name")
        )
        for as_of in timestamps
    ]
    assert countries == [[], [("France",)], [("Peru",)]]


def test_bulk_backfill_matches_incremental_backfill(spark):
    batches = [
        [(1, "France", MONDAY), (2, "Spain", MONDAY)],
        [(1, "Peru", TUESDAY), (2, "Spain", TUESDAY)],
        [(1, "France", WEDNESDAY), (0, "Peru", WEDNESDAY)],
    ]
    incremental_df = empty_df = CUSTOMER.table.empty(spark)
    for batch in batches:
        incremental_df = history.backfill_history(
            incremental_df, make_customer_updates(*batch), SHAPE
        )
    assert incremental_df.count() == 5
    assert_same_rows(
        history.backfill_history(
            empty_df,
            make_customer_updates(*(row for batch in batches for row in batch)),
            SHAPE,
        ),
        incremental_df,
    )


def test_backfill_rejects_out_of_order_updates(stored):
    with pytest.raises(SparkRuntimeException, match="out of order for 11"):
        history.backfill_history(
            stored, make_customer_updates((11, "Peru", "2021-01-01")), SHAPE
        )


def test_repair_passes_audit_and_is_idempotent(broken):
    repaired_df = materialize(history.repair_history(broken, SHAPE).drop("repaired"))
    assert not find_invalid_histories(broken, CUSTOMER).isEmpty()
    assert find_invalid_histories(repaired_df, CUSTOMER).isEmpty()
    assert history.repair_history(repaired_df, SHAPE).where("repaired").isEmpty()


def test_compaction_accounts_for_every_key_and_is_idempotent(broken):
    compacted_df, merged_keys_df = history.compact_history(broken, SHAPE)
    assert_same_rows(
        compacted_df.select(SHAPE.key).union(merged_keys_df.select(SHAPE.key)),
        broken.select(SHAPE.key),
    )
    _, rerun_merged_keys_df = history.compact_history(
        compacted_df.drop("versions"), SHAPE
    )
    assert rerun_merged_keys_df.isEmpty()
