"""Test model accuracy on holdout payments and check for data leakage."""

from itertools import product
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paystrata.models import queries
from paystrata.models.anomalies import score_anomalies
from paystrata.models.categories import predict_categories
from paystrata.models.failure_risk import score_failure_risk
from paystrata.models.forecast import forecast_categories
from paystrata.models.inflation import get_latest_verdicts, score_inflation
from paystrata.models.logistic import fit_classifier
from paystrata.models.queries import FIRST_FORECAST_DAY, FIRST_SCORED_DAY
from paystrata.models.segments import segment_users
from paystrata.sources.inputs import read_input
from tests.builders import at, payment, make_silver_df
from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted_rows

LATEST_REVIEWS_SQL = """(
    SELECT transaction_id, last(is_inflated ORDER BY reviewed_at, review_id) AS reviewed_inflated
    FROM amount_reviews WHERE is_inflated IS NOT NULL GROUP BY 1)"""


@pytest.fixture
def odd_silver(spark, odd_dir):
    return read_input(spark, odd_dir, "silver_txns")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (~labels).sum()


def override_column_from_day(silver_df, start_day, column, value):
    """Set `column` to `value` for rows dated on or after `start_day`."""
    override_expr = F.when(F.col("txn_date") >= start_day, value).otherwise(
        F.col(column)
    )
    return silver_df.withColumn(column, override_expr)


def collect_scores(df):
    """Collect a dict mapping each row's first column to its last column."""
    return {row[0]: row[-1] for row in df.collect()}


def test_failure_risk_outperforms_base_rate(spark, sample_dir):
    scored_pdf = queries.failure_risk_model(spark, sample_dir).dropna().toPandas()
    [(base_rate,)] = (
        connect_duckdb(sample_dir)
        .sql("""SELECT avg((status = 'failed')::INT) FROM silver_txns
        WHERE txn_date < '2025-03-01' AND status <> 'pending'""")
        .fetchall()
    )

    def log_loss(probability):
        return -np.log(
            np.where(scored_pdf.is_failed, probability, 1 - probability)
        ).mean()

    assert area_under_roc(scored_pdf.is_failed, scored_pdf.failure_probability) >= 0.66
    assert log_loss(scored_pdf.failure_probability) < log_loss(base_rate)


def test_failure_risk_scores_all_holdout_payments_without_label_leakage(
    odd_silver, odd_dir
):
    scored_df = score_failure_risk(odd_silver, FIRST_SCORED_DAY)
    expected_sql = """SELECT transaction_id, nullif(status, 'pending') = 'failed' AS is_failed
        FROM silver_txns WHERE txn_date >= '2025-03-01'"""
    valid_df = scored_df.where("failure_probability BETWEEN 0 AND 1").drop(
        "failure_probability"
    )
    assert_matches_sql(valid_df, expected_sql, odd_dir)
    all_failed_df = override_column_from_day(
        odd_silver, FIRST_SCORED_DAY, "status", "failed"
    )
    assert collect_scores(
        score_failure_risk(all_failed_df, FIRST_SCORED_DAY)
    ) == pytest.approx(collect_scores(scored_df))


def test_classifier_learns_rare_risky_value_in_high_cardinality_feature(spark):
    common_df = spark.range(15_000).selectExpr(
        "string(id % 150) AS country", "id % 49 = 0 AS failed"
    )
    risky_df = spark.range(30).selectExpr("'risky'", "id % 10 > 0")
    classifier = fit_classifier(common_df.union(risky_df), ["country"], "failed")
    test_df = spark.createDataFrame(
        [("7",), ("risky",), ("unseen",), (None,)], "country string"
    )
    scores = collect_scores(test_df.withColumn("risk", classifier.probability()))
    assert scores.pop("risky") > 0.5
    assert max(scores.values()) < 0.05


def test_inflation_model_halves_base_rate_brier_score(spark, sample_dir):
    scored_pdf = queries.inflated_amount_model(spark, sample_dir).dropna().toPandas()
    train_source_sql = f"silver_txns JOIN {LATEST_REVIEWS_SQL} USING (transaction_id) WHERE txn_date < '2025-03-01'"
    base_rate_result = connect_duckdb(sample_dir).sql(
        f"SELECT avg(reviewed_inflated::INT) FROM {train_source_sql}"
    )
    [(base_rate,)] = base_rate_result.fetchall()
    labels = scored_pdf.reviewed_inflated
    assert area_under_roc(labels, scored_pdf.inflated_probability) >= 0.93
    assert ((labels - scored_pdf.inflated_probability) ** 2).mean() <= (
        (labels - base_rate) ** 2
    ).mean() / 2


def test_inflation_scores_all_holdout_payments_without_label_leakage(
    spark, odd_silver, odd_dir
):
    reviews_df = read_input(spark, odd_dir, "amount_reviews")
    scored_df = score_inflation(odd_silver, reviews_df, FIRST_SCORED_DAY)
    expected_sql = f"""SELECT transaction_id, reviewed_inflated
        FROM silver_txns LEFT JOIN {LATEST_REVIEWS_SQL} USING (transaction_id)
        WHERE txn_date >= '2025-03-01'"""
    valid_df = scored_df.where("inflated_probability BETWEEN 0 AND 1").drop(
        "inflated_probability"
    )
    assert_matches_sql(valid_df, expected_sql, odd_dir)
    train_df = odd_silver.where(F.col("txn_date") < FIRST_SCORED_DAY)
    train_reviews_df = reviews_df.join(train_df, "transaction_id", "semi")
    rescored_df = score_inflation(odd_silver, train_reviews_df, FIRST_SCORED_DAY)
    assert collect_scores(rescored_df) == pytest.approx(collect_scores(scored_df))


def test_category_predictions_are_accurate_overall_and_for_unseen_merchants(
    spark, sample_dir
):
    connection = connect_duckdb(sample_dir)
    connection.register(
        "predicted", queries.category_imputation(spark, sample_dir).toArrow()
    )
    [(overall_accuracy, unseen_accuracy)] = connection.sql(
        """SELECT avg(hit), avg(hit) FILTER (merchant_name NOT IN (
            SELECT merchant_name FROM silver_txns
            WHERE txn_date < '2025-03-01' AND merchant_name || merchant_category IS NOT NULL))
        FROM (
            SELECT merchant_name, (predicted_category = s.merchant_category)::INT AS hit
            FROM predicted JOIN silver_txns s USING (transaction_id)
            WHERE merchant_name IS NOT NULL)"""
    ).fetchall()
    assert overall_accuracy >= 0.95
    assert unseen_accuracy >= 0.8


def test_predicts_categories_for_holdout_and_unlabelled_rows_without_leakage(
    odd_silver, odd_dir
):
    predictions_df = predict_categories(odd_silver, FIRST_SCORED_DAY)
    expected_sql = """SELECT transaction_id, merchant_category FROM silver_txns
        WHERE txn_date >= '2025-03-01' OR merchant_category IS NULL"""
    valid_df = predictions_df.where("predicted_category IS NOT NULL").drop(
        "predicted_category"
    )
    assert_matches_sql(valid_df, expected_sql, odd_dir)
    relabelled_df = override_column_from_day(
        odd_silver, FIRST_SCORED_DAY, "merchant_category", "unheard of"
    )
    assert collect_scores(
        predict_categories(relabelled_df, FIRST_SCORED_DAY)
    ) == collect_scores(predictions_df)


def test_models_handle_insufficient_training_data(spark):
    silver_df = make_silver_df(spark, payment("only"))
    assert collect_scores(predict_categories(silver_df, FIRST_SCORED_DAY)) == {
        "only": None
    }
    assert collect_scores(score_failure_risk(silver_df, FIRST_SCORED_DAY)) == {
        "only": pytest.approx(0.5)
    }
    assert collect_scores(segment_users(silver_df)) == {"u1": 0}
    assert collect_sorted_rows(
        score_anomalies(silver_df).selectExpr("isnan(anomaly_score)")
    ) == [(False,)]


@pytest.mark.parametrize(
    "query",
    [queries.inflated_amount_model, queries.user_segments, queries.revenue_forecast],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, sample_dir):
    segments_df = queries.user_segments(spark, sample_dir)
    features_sql = """
        SELECT user_id, ln(count(*)) AS log_txn_count, avg(ln(amount_usd)) AS mean_log_amount,
        avg((is_online IS TRUE)::INT) AS online_share, avg((txn_hour < 6)::INT) AS night_share
        FROM silver_txns GROUP BY 1"""
    assert_matches_sql(segments_df.drop("segment"), features_sql, sample_dir)

    users_pdf = segments_df.toPandas()
    features = users_pdf.drop(columns=["user_id", "segment"])
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(users_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[users_pdf.index, users_pdf.segment].sum()
        <= 0.55 * (features**2).sum().sum()
    )


def test_segmentation_finds_five_clusters_in_imbalanced_data(spark):
    amounts = [10] * 200 + [11, 12, 500, 40_000]
    silver_df = make_silver_df(
        spark,
        *(payment("p", amount, user_id=str(i)) for i, amount in enumerate(amounts)),
    )
    segment_sizes_df = segment_users(silver_df).groupBy("segment").count()
    assert sorted(size for _, size in collect_sorted_rows(segment_sizes_df)) == [
        1,
        1,
        1,
        1,
        200,
    ]


def test_forecast_outperforms_category_mean_baseline(spark, sample_dir):
    connection = connect_duckdb(sample_dir)
    connection.register(
        "forecast", queries.revenue_forecast(spark, sample_dir).toArrow()
    )
    [(txn_error_ratio, revenue_error_ratio)] = connection.sql(
        """SELECT sum(abs(forecast_txns - actual_txns)) / sum(abs(payments - actual_txns)),
            sum(abs(forecast_revenue_usd - actual_revenue_usd)) / sum(abs(usd - actual_revenue_usd))
        FROM forecast JOIN (
            SELECT merchant_category AS category, count(*) / 76 AS payments,
                sum(amount_usd) FILTER (status = 'completed') / 76 AS usd
            FROM silver_txns WHERE txn_date BETWEEN '2025-01-01' AND '2025-03-17' GROUP BY 1
        ) ON merchant_category IS NOT DISTINCT FROM category"""
    ).fetchall()
    assert txn_error_ratio <= 0.85
    assert revenue_error_ratio <= 0.95


def test_forecast_covers_every_category_and_day_without_leakage(odd_silver, odd_dir):
    forecast_df = forecast_categories(odd_silver, FIRST_FORECAST_DAY)
    actuals_sql = """
        SELECT category AS merchant_category, day AS txn_date, count(status) AS actual_txns,
            sum(if(status = 'completed', amount_usd, 0)) AS actual_revenue_usd
        FROM (SELECT DISTINCT merchant_category AS category,
                DATE '2025-03-18' + unnest(range(14))::INT AS day
            FROM silver_txns WHERE txn_date < '2025-03-18')
        LEFT JOIN silver_txns ON merchant_category IS NOT DISTINCT FROM category AND txn_date = day
        GROUP BY 1, 2"""
    forecast_rows = collect_sorted_rows(forecast_df)
    assert {row[:4] for row in forecast_rows} == set(
        connect_duckdb(odd_dir).sql(actuals_sql).fetchall()
    )
    assert all(0 <= value < np.inf for row in forecast_rows for value in row[4:])
    train_df = odd_silver.where(F.col("txn_date") < FIRST_FORECAST_DAY)
    train_only_forecast_rows = collect_sorted_rows(
        forecast_categories(train_df, FIRST_FORECAST_DAY)
    )
    assert [row[4:] for row in train_only_forecast_rows] == [
        pytest.approx(row[4:]) for row in forecast_rows
    ]


def test_forecast_is_robust_to_volume_spikes_and_epoch_timestamps(spark):
    baseline_timestamps = [at("2025-01-01", 86_400 * day) for day in range(76)] * 10
    timestamps = [
        *baseline_timestamps,
        *[at("2025-02-14")] * 400,
        *[at("1970-01-01")] * 50,
    ]
    silver_df = make_silver_df(
        spark, *(payment("p", txn_timestamp=ts) for ts in timestamps)
    )
    forecast_df = forecast_categories(silver_df, FIRST_FORECAST_DAY)
    forecast_rows = collect_sorted_rows(
        forecast_df.select("forecast_txns", "forecast_revenue_usd")
    )
    assert forecast_rows == [pytest.approx((10, 100), rel=0.05)] * 14


def test_forecast_uses_history_before_long_gap(spark):
    before_gap = [
        payment("p", txn_timestamp=at("2025-01-01", 86_400 * day)) for day in range(45)
    ] * 20
    after_gap = [
        payment("p", txn_timestamp=at("2025-03-17"), merchant_category="new")
    ] * 5
    forecast_df = forecast_categories(
        make_silver_df(spark, *before_gap, *after_gap), FIRST_FORECAST_DAY
    )
    groceries_df = forecast_df.where("merchant_category = 'groceries'").select(
        "forecast_txns"
    )
    assert collect_sorted_rows(groceries_df) == [pytest.approx((20,), rel=0.1)] * 14


def test_forecast_handles_sparse_history(spark):
    timestamps = map(at, ("2025-02-01", "2025-02-20"))
    silver_df = make_silver_df(
        spark, *(payment("p", txn_timestamp=ts) for ts in timestamps)
    )
    forecast_rows = collect_sorted_rows(
        forecast_categories(silver_df, FIRST_FORECAST_DAY)
    )
    assert len(forecast_rows) == 14
    assert all(0 <= value < np.inf for row in forecast_rows for value in row[4:])


def test_injected_anomalies_rank_highest_with_correct_reasons(spark):
    normal_payments = [
        payment(f"p{i}", 8 + i % 5, user_id=f"u{i % 4}") for i in range(200)
    ]
    anomalies = [
        payment("amount", 900),
        payment("cardholder", country="JP", txn_timestamp=at("2025-03-03 03:00")),
        payment("merchant", is_online=False),
    ]
    ranked_df = score_anomalies(
        make_silver_df(spark, *normal_payments, *anomalies)
    ).orderBy(F.desc("anomaly_score"))
    assert ranked_df.count() == 203
    assert collect_scores(ranked_df.limit(3)) == {
        name: name for name in ("amount", "cardholder", "merchant")
    }


def test_cardholder_surprise_is_equally_high_for_every_new_country(spark):
    countries = ["".join(letters) for letters in product(ascii_uppercase, repeat=2)]
    foreign_payments = [
        payment(code, country=code) for code in countries if code != "US"
    ]
    scored_df = score_anomalies(
        make_silver_df(spark, *[payment("US")] * 200, *foreign_payments)
    )
    scores = collect_scores(scored_df.select("transaction_id", "cardholder_surprise"))
    assert scores.pop("US") < 2
    assert set(scores.values()) == {scores["PK"]} and scores["PK"] > 6


def test_unsupervised_anomaly_scores_agree_with_review_labels(spark, sample_dir):
    labels_df = get_latest_verdicts(read_input(spark, sample_dir, "amount_reviews"))
    scored_df = queries.payment_anomaly_scores(spark, sample_dir)
    labelled_pdf = scored_df.join(labels_df, "transaction_id").toPandas()
    assert (
        area_under_roc(labelled_pdf.reviewed_inflated, labelled_pdf.anomaly_score)
        >= 0.9
    )
