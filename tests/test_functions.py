"""Tests for the business logic functions: segments, dates, money and sales."""

from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from tests.support import at, make_df, line, make_lines_df, collect_rows
from tillhouse.functions import dates, money
from tillhouse.functions.lines import sales
from tillhouse.functions.segments import DOCUMENTED_RULES, PUBLISHED_RULES, segment

# Number of the 125 RFM score combinations that map to each segment under the published rules.
PUBLISHED_CELL_COUNTS = {
    "Champions": 8,
    "Loyal customers": 22,
    "Potential Loyalists": 24,
    "New customers": 12,
    "Promising": 3,
    "Need Attention": 8,
    "Long time big buy": 16,
    "Small basket size": 3,
    "At risk": 10,
    "Others": 19,
}


def count_cells_by_segment(rules):
    scores_df = make_df(
        "r_score int, f_score int, m_score int", product(range(1, 6), repeat=3)
    )
    return Counter(label for (label,) in collect_rows(scores_df.select(segment(rules))))


def apply(column_func, data_type, values):
    result_df = make_df(f"value {data_type}", [(value,) for value in values]).select(
        column_func(F.col("value"))
    )
    return [result for (result,) in collect_rows(result_df)]


def test_published_rules_never_assign_hibernating():
    assert count_cells_by_segment(PUBLISHED_RULES) == PUBLISHED_CELL_COUNTS


def test_documented_rules_split_hibernating_from_at_risk():
    assert count_cells_by_segment(DOCUMENTED_RULES) == {
        **PUBLISHED_CELL_COUNTS,
        "At risk": 4,
        "Hibernating": 6,
    }


def test_utc_day_handles_day_boundaries_and_pre_epoch_timestamps():
    timestamps = [
        "2020-03-01 23:59:59.999999",
        "2020-03-02",
        "1969-12-31 23:59:59.5",
        None,
    ]
    assert apply(dates.utc_day, "timestamp", timestamps) == [
        date(2020, 3, 1),
        date(2020, 3, 2),
        date(1969, 12, 31),
        None,
    ]


def test_timestamps_round_trip_across_session_dst_transitions():
    timestamp_strings = ["2020-09-27 02:30:00", "2021-04-04 02:30:00", None]
    assert apply(dates.parse_utc, "string", timestamp_strings) == [
        at(timestamp_strings[0]),
        at(timestamp_strings[1]),
        None,
    ]
    assert apply(dates.format_utc, "timestamp", timestamp_strings) == timestamp_strings


def test_naive_datetimes_are_treated_as_utc():
    paris_time = datetime(2021, 1, 1, 1, tzinfo=timezone(timedelta(hours=1)))
    assert {
        dates.to_utc(value)
        for value in (date(2021, 1, 1), datetime(2021, 1, 1), paris_time)
    } == {at("2021-01-01")}


def test_first_sunday_of_2021_is_in_iso_week_53():
    attributes_df = (
        make_df("date date", [("2021-01-03",)])
        .withColumns(dates.calendar_attributes("date"))
        .drop("date")
    )
    assert collect_rows(attributes_df) == [(2021, 1, 3, 1, 53, 1)]


def test_to_cents_rounds_half_away_from_zero():
    rounded_amounts = apply(
        money.to_cents, "decimal(18,4)", ["1.005", "-1.005", "1.0049", None]
    )
    assert rounded_amounts == [Decimal("1.01"), Decimal("-1.01"), Decimal("1.00"), None]


def test_only_uppercase_c_prefix_marks_cancellation():
    lines_df = make_lines_df(
        [line(invoice) for invoice in ("C1", "c1", " C1", "1C", "", None)]
    )
    assert collect_rows(sales(lines_df).select("invoice")) == [
        ("c1",),
        (" C1",),
        ("1C",),
        ("",),
    ]
