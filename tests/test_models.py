"""Tests that models outperform simple baselines on a holdout period without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    get_max_partition_share,
    line,
    make_lines_df,
    collect_rows,
    query_duckdb,
    collect_sorted_rows,
)
from tillhouse.models import anomalies, clusters, forecast, jobs, recommendations
from tillhouse.operators.joins import join_many_to_many
from tillhouse.sources.inputs import input_path, read_lines
from tillhouse.specifications import get_specification

CUTOFF = date(2020, 11, 1)


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_sales(data_dir, sql):
    return query_duckdb(
        data_dir, f"WITH sold AS ({get_specification('sold_lines')}) {sql}"
    )


def query_outcomes(data_dir):
    return query_sales(
        data_dir,
        """
        SELECT customer_id, NOT bool_or(ahead) AS churned,
            round(coalesce(sum(revenue) FILTER (ahead), 0), 2)::DECIMAL(18, 2) AS actual_revenue
        FROM (SELECT *, day BETWEEN '2020-11-01' AND '2021-01-29' AS ahead FROM sold)
        WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING min(day) < '2020-11-01'
        """,
    )


def test_clusters_are_compact_and_assign_customers_to_nearest_centroid(
    spark, sample_data
):
    customers_pdf = jobs.rfm_clusters(spark, sample_data).toPandas()
    features = np.log(customers_pdf[["recency", "frequency", "monetary"]].astype(float))
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers_pdf.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers_pdf.cluster).mean() >= 0.95
    assert (
        squared_distances[customers_pdf.index, customers_pdf.cluster].sum()
        <= 0.4 * (features.to_numpy() ** 2).sum()
    )


def test_saved_model_clusters_new_customers_with_similar_ones(tmp_path):
    ddl = "customer_id bigint, recency int, frequency bigint, monetary decimal(18,2)"
    model_path = str(tmp_path / "model")
    training_rows = [
        (1, 2, 50, "9000"),
        (2, 3, 40, "8000"),
        (3, 300, 1, "5"),
        (4, 200, 1, "0.01"),
    ]
    clusters.train(make_df(ddl, training_rows), model_path, clusters=2)
    labels = [
        row[-1]
        for row in collect_sorted_rows(
            clusters.assign_clusters(
                make_df(ddl, [*training_rows, (5, 1, 60, "7000")]), model_path
            )
        )
    ]
    assert labels[0] == labels[1] == labels[4] != labels[2] == labels[3]


def test_training_on_identical_customers_saves_single_cluster_model(tmp_path):
    ddl = "customer_id bigint, recency int, frequency bigint, monetary decimal(18,2)"
    model_path = str(tmp_path / "model")
    clusters.train(make_df(ddl, [(1, 2, 3, "4"), (2, 2, 3, "4")]), model_path)
    assert collect_sorted_rows(
        clusters.assign_clusters(make_df(ddl, [(9, 50, 1, "7")]), model_path).select(
            "cluster"
        )
    ) == [(0,)]


def test_churn_prediction_meets_auc_and_calibration_thresholds(spark, data_dir):
    predictions = jobs.churn_prediction(spark, data_dir).toArrow()
    assert_same_rows(
        predictions.drop_columns("churn_probability"),
        query_outcomes(data_dir).drop_columns("actual_revenue"),
    )
    probability = predictions["churn_probability"].to_numpy()
    churned = predictions["churned"].to_numpy()
    assert ((probability >= 0) & (probability <= 1)).all()
    if len(predictions) >= 500:
        roc_auc = (
            np.sign(probability[churned][:, None] - probability[~churned]).mean() + 1
        ) / 2
        assert roc_auc >= 0.72
        assert probability.mean() == pytest.approx(churned.mean(), abs=0.15)


def test_value_prediction_meets_rank_correlation_and_calibration_thresholds(
    spark, data_dir
):
    predictions = jobs.customer_value_prediction(spark, data_dir).toArrow()
    assert_same_rows(
        predictions.drop_columns("predicted_revenue"),
        query_outcomes(data_dir).drop_columns("churned"),
    )
    revenue_pdf = predictions.to_pandas().astype(float)
    assert revenue_pdf.predicted_revenue.between(0, np.inf, inclusive="left").all()
    if len(predictions) >= 500:
        assert (
            revenue_pdf.predicted_revenue.rank().corr(revenue_pdf.actual_revenue.rank())
            >= 0.4
        )
        assert (
            0.5
            <= revenue_pdf.predicted_revenue.sum() / revenue_pdf.actual_revenue.sum()
            <= 2
        )


def test_forecast_covers_every_country_and_day(spark, data_dir):
    expected = query_sales(
        data_dir,
        """
        SELECT country, day AS forecast_day, round(coalesce(sum(revenue), 0), 2)::DECIMAL(18, 2) AS actual_revenue
        FROM (SELECT DISTINCT country FROM sold WHERE day < '2020-10-01' AND country IS NOT NULL)
        CROSS JOIN (SELECT DATE '2020-10-01' + range::INT AS day FROM range(28))
        LEFT JOIN sold USING (country, day)
        GROUP BY country, day
        """,
    )
    predictions = jobs.revenue_forecast(spark, data_dir).toArrow()
    assert_same_rows(predictions.drop_columns("predicted_revenue"), expected)
    assert np.isfinite(predictions["predicted_revenue"].to_numpy()).all()


def test_forecast_preserves_closed_weekdays_and_is_robust_to_outliers():
    history_dates = [CUTOFF - timedelta(days_ago) for days_ago in range(1, 351)]
    revenue_rows = [
        ("France", day, "1000000" if day == history_dates[30] else "100")
        for day in history_dates
        if day.weekday() != 5
    ]
    forecast_df = forecast.forecast_daily_revenue(
        make_df("country string, day date, revenue decimal(38,4)", revenue_rows),
        CUTOFF,
        7,
    )
    assert [
        revenue for *_, revenue in collect_sorted_rows(forecast_df)
    ] == pytest.approx([100] * 6 + [0], rel=0.05)


def test_forecast_outperforms_trailing_four_week_mean(spark, sample_data):
    sql = "SELECT sum(revenue) / 28 FROM sold WHERE day BETWEEN '2020-09-03' AND '2020-09-30' AND country IS NOT NULL"
    [(baseline,)] = collect_rows(query_sales(sample_data, sql))
    daily_totals_df = (
        jobs.revenue_forecast(spark, sample_data)
        .groupBy("forecast_day")
        .sum("actual_revenue", "predicted_revenue")
    )
    actual, predicted = np.array(
        [totals for _, *totals in collect_rows(daily_totals_df)], dtype=float
    ).T
    assert np.abs(actual - predicted).mean() < np.abs(actual - float(baseline)).mean()


def candidates(purchases, best_sellers):
    """Return each customer's unpurchased products, most popular first, excluding the best sellers."""
    buyer_counts = Counter(code for _, code in purchases)
    ranked_codes = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))[
        best_sellers:
    ]
    return {
        customer: [code for code in ranked_codes if (customer, code) not in purchases]
        for customer in {customer for customer, _ in purchases}
    }


def assert_complete_recommendations(recommended_rows, candidates_by_customer, count):
    recs_by_customer = defaultdict(list)
    for customer, rank, code, *_ in recommended_rows:
        recs_by_customer[customer].append(code)
        assert rank == len(recs_by_customer[customer])
    assert recs_by_customer.keys() <= candidates_by_customer.keys()
    for customer, codes in candidates_by_customer.items():
        assert (
            len(recs_by_customer[customer])
            == len(set(recs_by_customer[customer]) & set(codes))
            == min(count, len(codes))
        )


def test_recommendations_outperform_popularity_baseline(spark, sample_data):
    sql = "SELECT customer_id, stock_code, day FROM sold"
    sales = [
        sale for sale in collect_rows(query_sales(sample_data, sql)) if None not in sale
    ]
    holdout_purchases = {
        (customer, code) for customer, code, day in sales if day >= CUTOFF
    }
    candidates_by_customer = candidates(
        {(customer, code) for customer, code, day in sales if day < CUTOFF},
        best_sellers=25,
    )

    recommended_rows = collect_sorted_rows(
        jobs.product_recommendations(spark, sample_data)
    )
    assert_complete_recommendations(recommended_rows, candidates_by_customer, 10)
    assert all(
        is_hit == ((customer, code) in holdout_purchases)
        for customer, _, code, is_hit in recommended_rows
    )
    baseline_hits = sum(
        (customer, code) in holdout_purchases
        for customer, codes in candidates_by_customer.items()
        for code in codes[:10]
    )
    assert sum(is_hit for *_, is_hit in recommended_rows) >= 1.3 * baseline_hits


def test_hot_product_retains_all_association_rules_without_join_skew(as_if_large):
    related_codes = [f"P{i}" for i in range(200)]
    co_purchase_rows = [
        line(f"{related_code}-{n}", code, customer_id=0)
        for related_code in related_codes
        for n in "123"
        for code in ("H", related_code)
    ]
    # Without H's association rules, the more popular product Q would rank first for buyers of H.
    single_item_rows = [
        line(f"{code}{buyer}", code, customer_id=buyer)
        for buyer, code in enumerate("HQQQ", start=1)
    ]
    recommended_df = recommendations.recommend(
        make_lines_df(co_purchase_rows + single_item_rows), count=200, best_sellers=0
    )
    assert {
        code
        for (code,) in collect_rows(
            recommended_df.where("customer_id = 1").select("stock_code")
        )
    } == set(related_codes)

    rules_df = recommendations.build_association_rules(
        make_lines_df(co_purchase_rows).selectExpr("invoice basket", "stock_code item"),
        3,
    )
    buyers_df = make_df(
        "customer_id bigint, item string", [(buyer, "H") for buyer in range(12_000)]
    )
    assert (
        get_max_partition_share(
            join_many_to_many(buyers_df, rules_df, ["item"]).select("customer_id")
        )
        < 0.5
    )


def test_recommendations_are_complete_for_any_purchase_history_size(as_if_large):
    rng = random.Random(5)
    codes = [f"P{i}" for i in range(14)]
    purchases = {
        (customer, code)
        for customer in range(1, 15)
        for code in rng.sample(codes, customer)
    }
    sales_df = make_lines_df(
        [
            line(str(customer), code, customer_id=customer)
            for customer, code in sorted(purchases)
        ]
    )
    recommended_rows = collect_sorted_rows(
        recommendations.recommend(sales_df, count=3, best_sellers=2, min_baskets=7)
    )
    assert_complete_recommendations(
        recommended_rows, candidates(purchases, best_sellers=2), 3
    )


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (jobs.churn_prediction, "churned"),
        (jobs.customer_value_prediction, "actual_revenue"),
        (jobs.product_recommendations, "bought_later"),
        (jobs.revenue_forecast, "actual_revenue"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, small_data, tmp_path, job, outcome
):
    history_df = read_lines(spark, small_data).where(
        F.col("invoice_date") < at(str(CUTOFF))
    )
    history_df.write.parquet(input_path(str(tmp_path), "invoice_lines"))
    assert_same_rows(
        job(spark, str(tmp_path), CUTOFF).drop(outcome),
        job(spark, small_data, CUTOFF).drop(outcome),
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.rfm_clusters,
        jobs.churn_prediction,
        jobs.customer_value_prediction,
        jobs.invoice_anomaly_scores,
    ],
)
def test_models_handle_single_row_input(spark, tmp_path, job):
    make_lines_df([line(invoice_date="2020-10-30")]).write.parquet(
        input_path(str(tmp_path), "invoice_lines")
    )
    [result] = collect_rows(job(spark, str(tmp_path)))
    assert None not in result
    assert np.isfinite([value for value in result if isinstance(value, float)]).all()


def test_anomaly_scores_use_per_customer_baselines(either_size):
    rng = random.Random(2)
    retail_rows = [
        line(f"shop {n}", customer_id=1, quantity=rng.randint(1, 3)) for n in range(200)
    ]
    wholesale_rows = [
        line(f"bulk {n}", customer_id=2, quantity=rng.randint(400, 600))
        for n in range(60)
    ]
    edge_case_rows = [
        line("bulk order by the shop", customer_id=1, quantity=500),
        line("slipped decimal point", customer_id=2, quantity=500, price="10"),
        line(
            "bare", None, customer_id=None, quantity=None, price=None, invoice_date=None
        ),
    ]
    scored_df = anomalies.score_invoices(
        make_lines_df(retail_rows + wholesale_rows + edge_case_rows)
    )
    review_reasons = dict(
        collect_sorted_rows(scored_df.where("needs_review").select("invoice", "reason"))
    )
    assert review_reasons.keys() == {"bulk order by the shop", "slipped decimal point"}
    assert review_reasons["slipped decimal point"] == "price_deviation"
    assert scored_df.where("anomaly_score BETWEEN 0 AND 1000").count() == 263


def test_injected_price_errors_are_detected_with_few_false_positives(
    spark, sample_data
):
    # Inject synthetic data-entry errors: multiply prices by 10 on about 1% of invoices.
    is_corrupted = F.pmod(F.xxhash64("invoice"), 100) == 0
    lines_df = read_lines(spark, sample_data).withColumn(
        "price", F.col("price") * F.when(is_corrupted, 10).otherwise(1)
    )
    flag_rates_df = (
        anomalies.score_invoices(lines_df)
        .groupBy(is_corrupted)
        .agg(F.avg(F.col("needs_review").cast("int")))
    )
    flag_rates = dict(collect_rows(flag_rates_df))
    assert flag_rates[True] > 0.9
    assert flag_rates[False] < 0.03
