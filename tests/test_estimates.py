"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    line,
    make_lines_df,
    collect_rows,
    query_duckdb,
    collect_sorted_rows,
)
from tillhouse.reports import estimates, jobs
from tillhouse.specifications import get_specification


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact(data_dir, sql):
    sales_sql = f"SELECT *, date_trunc('month', day)::DATE AS month_start FROM ({get_specification('sold_lines')})"
    return query_duckdb(data_dir, f"WITH sold AS ({sales_sql}) {sql}")


def test_distinct_counts_are_within_five_percent_at_every_grain(spark, data_dir):
    expected = query_exact(
        data_dir,
        """
        SELECT ['month_country', 'month', 'country', 'all'][grouping(month_start, country) + 1],
            month_start, country, count(*), count(DISTINCT customer_id), count(DISTINCT invoice)
        FROM sold WHERE day IS NOT NULL GROUP BY CUBE (month_start, country)
        """,
    )
    for estimated_row, exact_row in zip(
        collect_sorted_rows(jobs.approx_active_customers(spark, data_dir)),
        collect_sorted_rows(expected),
        strict=True,
    ):
        assert estimated_row[:4] == exact_row[:4]
        assert estimated_row[4:] == pytest.approx(exact_row[4:], rel=0.05)


def test_quantiles_are_observed_invoice_values_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT month_start, list(value ORDER BY value)
        FROM (
            SELECT min(month_start) AS month_start, round(coalesce(sum(revenue), 0), 2) AS value
            FROM sold GROUP BY invoice
        )
        GROUP BY month_start
    """
    values_by_month = dict(collect_rows(query_exact(data_dir, sql)))
    estimated_rows = collect_rows(jobs.approx_invoice_quantiles(spark, data_dir))
    assert len(estimated_rows) == len(values_by_month)
    for month, invoice_count, *quantiles in estimated_rows:
        values = values_by_month[month]
        assert invoice_count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values
            assert (
                bisect_left(values, value) <= (probability + 0.005) * invoice_count + 1
            )
            assert (
                bisect_right(values, value) >= (probability - 0.005) * invoice_count - 1
            )


def test_finds_all_frequent_products_and_excludes_rare_products(spark, data_dir):
    exact_counts = dict(
        collect_rows(
            query_exact(
                data_dir,
                "SELECT stock_code, count(stock_code) FROM sold GROUP BY stock_code",
            )
        )
    )
    exact_total = sum(exact_counts.values())
    actual = collect_rows(jobs.approx_frequent_products(spark, data_dir))
    assert (
        {code for code, *_ in actual}
        >= {code for code, count in exact_counts.items() if count > 0.005 * exact_total}
        != set()
    )
    for code, estimated_lines, total_lines in actual:
        assert exact_counts[code] >= 0.004 * exact_total
        assert estimated_lines == pytest.approx(
            exact_counts[code], abs=0.001 * exact_total
        )
        assert total_lines == exact_total


@pytest.mark.parametrize(("min_share", "wanted"), [(0.02, 1), (0.0008, 41)])
def test_sketch_is_sized_from_min_share_for_high_cardinality_input(
    spark, min_share, wanted
):
    # Of 100,000 lines, one stock code has 3,000, forty have 100 each, and the remaining lines have unique codes.
    code = "CASE WHEN id % 100 < 3 THEN 'top' WHEN id % 100 < 7 THEN 'mid' || id % 1000 ELSE 'rare' || id END"
    default_fields = (
        make_lines_df([line()])
        .drop("stock_code")
        .select(F.struct("*"))
        .scalar()
        .alias("line")
    )
    lines_df = (
        spark.range(100_000)
        .select(F.expr(code).alias("stock_code"), default_fields)
        .select("stock_code", "line.*")
    )
    actual = collect_rows(estimates.frequent_products(lines_df, min_share))
    assert len(actual) == wanted
    for code, estimated_lines, _ in actual:
        assert estimated_lines == pytest.approx(
            3_000 if code == "top" else 100, abs=10_000 * min_share
        )


def test_rfm_scores_are_monotonic_in_exact_metrics_and_within_quintile_bounds(
    spark, data_dir
):
    exact_metrics = query_exact(
        data_dir,
        """
        SELECT customer_id, (max(max(day)) OVER () + 1 - max(day))::INT AS recency,
            count(DISTINCT invoice) AS frequency, coalesce(sum(revenue), 0) AS spend,
            round(spend, 2)::DECIMAL(18, 2) AS monetary
        FROM sold WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY customer_id ORDER BY customer_id
        """,
    )
    rfm_scores = (
        jobs.approx_rfm_scores(spark, data_dir).orderBy("customer_id").toArrow()
    )
    assert_same_rows(rfm_scores.select(range(4)), exact_metrics.drop_columns("spend"))
    for score_column, metric_column, sign in [
        ("r_score", "recency", -1),
        ("f_score", "frequency", 1),
        ("m_score", "spend", 1),
    ]:
        signed_values = [
            sign * value for value in exact_metrics[metric_column].to_pylist()
        ]
        value_score_pairs, sorted_values = sorted(
            set(zip(signed_values, rfm_scores[score_column].to_pylist(), strict=True))
        ), sorted(signed_values)
        assert len(value_score_pairs) == len(set(signed_values))
        assert [score for _, score in value_score_pairs] == sorted(
            score for _, score in value_score_pairs
        )
        for signed_value, score in value_score_pairs:
            assert (
                bisect_right(sorted_values, signed_value) / len(sorted_values)
                >= (score - 1) / 5 - 0.01
            )
            assert (
                bisect_left(sorted_values, signed_value) / len(sorted_values)
                <= score / 5 + 0.01
            )
