"""Test the predictive models for holdout accuracy, data leakage and prediction completeness."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from marketlens.functions.delivery import APPROVED, DELIVERED, HANDED_OVER, PURCHASED
from marketlens.models.categories import (
    CATEGORY,
    missing_category_model,
    suggest_categories,
)
from marketlens.models.complaints import complaint_topics
from marketlens.models.delivery import delivery_promise_model, late_delivery_risk
from marketlens.models.delivery_features import (
    build_parcels,
    get_scoring_parcels,
    build_order_features,
    get_training_parcels,
    track_records,
)
from marketlens.models.forecast import forecast_states, revenue_forecast
from marketlens.models.review_text import review_text_model
from marketlens.models.training import CUTOFF, area_under_roc, midnight
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import PRODUCTS
from marketlens.sources.stored_table import StoredTable
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    make_df,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores[labels.notna()].rank()
    is_positive = labels.dropna() == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def read_report(spark, path) -> dict:
    return collect_dicts(StoredTable(spark, path).read())[0]


def test_late_delivery_risk_meets_auc_threshold(spark, large_dir, tmp_path):
    risks = late_delivery_risk(spark, large_dir, str(tmp_path)).toPandas()
    auc_score = auc(risks["late_probability"], risks["is_late"])
    assert auc_score >= 0.72
    assert read_report(spark, tmp_path / "late_risk_quality")["auc"] == pytest.approx(
        auc_score, abs=1e-3
    )


def test_delivery_promises_meet_p90_coverage_and_beat_constant_baseline(
    spark, large_dir, tmp_path
):
    promises = (
        delivery_promise_model(spark, large_dir, str(tmp_path)).toPandas().dropna()
    )
    history_sql = (
        f"FROM marketplace_orders WHERE greatest({PURCHASED}, {DELIVERED}) < '{CUTOFF}'"
    )
    days_sql = f"epoch({DELIVERED} - {PURCHASED}) / 86400"
    baseline_days = run_sql(
        large_dir, f"SELECT quantile_cont({days_sql}, 0.9) {history_sql}"
    )[0][0].as_py()

    def pinball_loss(promised_days) -> float:
        residual = promises["actual_days"] - promised_days
        return np.maximum(0.9 * residual, -0.1 * residual).mean()

    coverage = (promises["actual_days"] <= promises["promised_days"]).mean()
    assert 0.86 <= coverage <= 0.95
    assert pinball_loss(promises["promised_days"]) <= 0.85 * pinball_loss(baseline_days)
    assert read_report(spark, tmp_path / "promise_quality") == pytest.approx(
        {
            "examples": len(promises),
            "coverage": coverage,
            "mean_loss": pinball_loss(promises["promised_days"]),
        }
    )


def test_scored_order_outcomes_do_not_leak_into_features(spark, awkward_dir):
    def collect_features(market: Marketplace):
        parcels = build_parcels(market, CUTOFF)
        orders = build_order_features(
            get_scoring_parcels(parcels), track_records(get_training_parcels(parcels))
        )
        return [
            (order["order_id"], *order["features"].tolist())
            for order in orders.collect()
        ]

    market = Marketplace.at(spark, awkward_dir)
    is_scored = col(PURCHASED) >= midnight(CUTOFF)
    outcomes = {
        column: when(is_scored, midnight("2020-01-01")).otherwise(col(column))
        for column in (APPROVED, HANDED_OVER, DELIVERED)
    }
    overrides = {
        "marketplace_orders": market.orders.withColumns(outcomes).drop("order_status"),
        "order_items": market.items.drop("shipping_limit_date"),
    }
    assert_same_rows(
        collect_features(market.replacing(overrides)), collect_features(market)
    )


@pytest.mark.parametrize(
    ("job", "highest"), [(late_delivery_risk, 1), (delivery_promise_model, 1e6)]
)
@pytest.mark.parametrize("tables", ["awkward", "without a past"])
def test_every_new_order_gets_a_prediction(
    spark, awkward_dir, tmp_path, job, highest, tables
):
    single_order = [{"order_id": "o", PURCHASED: datetime(2024, 3, 1)}]
    data_dir = (
        awkward_dir
        if tables == "awkward"
        else write_tables(tmp_path, marketplace_orders=single_order)
    )
    predictions = job(spark, data_dir)
    new_orders = run_sql(
        data_dir,
        f"SELECT order_id FROM marketplace_orders WHERE {PURCHASED} >= '{CUTOFF}'",
    )
    assert_same_rows(predictions.select("order_id"), new_orders)
    assert all(0 <= row[1] <= highest for row in predictions.collect())


def test_review_text_model_meets_auc_threshold(spark, large_dir, tmp_path):
    predictions = review_text_model(spark, large_dir, str(tmp_path)).toPandas()
    auc_score = auc(predictions["low_probability"], predictions["is_low"])
    assert auc_score >= 0.88
    assert read_report(spark, tmp_path / "review_triage_quality")[
        "auc"
    ] == pytest.approx(auc_score, abs=1e-3)


@pytest.mark.parametrize("past_scores", [(1, 5), (5,), ()])
def test_review_text_model_normalizes_case_and_unicode(spark, tmp_path, past_scores):
    # The review texts are synthetic.
    text_by_score = {1: "péssimo", 5: "bom"}
    history = [
        (None, None, score, None, text_by_score[score], datetime(2023, 1, 1))
        for score in past_scores
    ]
    texts = ["péssimo", "PÉSSIMO", "péssimo", "nunca visto", "123 👍", None]
    reviews = [
        (pk, *review)
        for pk, review in enumerate(
            [(None, None, None, None, text) for text in texts] + history
        )
    ]
    predictions = review_text_model(
        spark, write_tables(tmp_path, order_reviews=reviews)
    )
    probabilities = {
        row["review_pk"]: row["low_probability"] for row in collect_dicts(predictions)
    }

    assert sorted(probabilities) == [0, 1, 2, 3]
    assert (
        probabilities[0]
        == probabilities[1]
        == probabilities[2]
        >= probabilities[3]
        >= 0
    )


def test_category_model_meets_accuracy_threshold(spark, large_dir, tmp_path):
    products = missing_category_model(spark, large_dir, str(tmp_path)).toPandas()
    labelled = products.dropna(subset="product_category_name")
    accuracy = (
        labelled["predicted_category"] == labelled["product_category_name"]
    ).mean()

    assert accuracy >= 0.55
    assert products["confidence"].between(0, 1).all()
    assert set(products["predicted_category"]) <= set(labelled["product_category_name"])
    assert read_report(spark, tmp_path / "category_suggestion_quality")[
        "accuracy"
    ] == pytest.approx(accuracy)


@pytest.mark.parametrize("label", [None, "cama", "all by itself"])
def test_product_label_does_not_leak_into_its_prediction(spark, awkward_dir, label):
    products = Marketplace.at(spark, awkward_dir).products
    is_target = col("product_id") == "p7"
    relabelled = products.withColumn(
        CATEGORY, when(is_target, label).otherwise(col(CATEGORY))
    )
    before, after = (
        suggest_categories(df).where(is_target).drop(CATEGORY)
        for df in (products, relabelled)
    )
    assert_same_rows(after, before, tolerance=0)


def test_category_suggestions_are_independent_of_categories_per_pass(
    spark, awkward_dir
):
    products = Marketplace.at(spark, awkward_dir).products
    assert_same_rows(
        suggest_categories(products, categories_per_pass=5),
        suggest_categories(products),
    )


def test_category_suggestion_is_null_only_without_training_examples(spark):
    suggestions = suggest_categories(
        make_df(spark, PRODUCTS, [("known", "cama"), ("bare",)])
    )
    assert_same_rows(
        suggestions, [("known", "cama", None, None), ("bare", None, "cama", 1.0)]
    )


def test_backtest_beats_seasonal_naive_baseline(spark, large_dir):
    forecast = revenue_forecast(spark, large_dir).toPandas()
    backtest = forecast[forecast["phase"] == "backtest"]
    actual = {
        (state, day): revenue
        for day, state, revenue, *_ in collect_sorted_tuples(
            run_reference_sql(large_dir, "revenue_to_date")
        )
    }
    start = backtest["date"].min()
    keys = list(zip(backtest["customer_state"], backtest["date"]))
    baseline = [
        actual[state, start + timedelta((day - start).days % 7 - 7)]
        for state, day in keys
    ]
    revenue = backtest["actual_revenue"].astype(float)

    assert len(forecast) == 56 * len({state for state, _ in actual})
    assert list(backtest["actual_revenue"]) == [actual[key] for key in keys]
    assert (backtest["forecast_revenue"] - revenue).abs().sum() < (
        np.array(baseline, float) - revenue
    ).abs().sum()
    assert backtest["forecast_revenue"].sum() == pytest.approx(revenue.sum(), rel=0.25)


def test_forecast_learns_weekly_seasonality_without_backtest_leakage(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(200)]
    sales = [("SP", day, 700.0 * (day.weekday() == 2)) for day in days]
    sales += [("new", days[-1], 1e-6), (None, days[0], -5.0)]
    forecast = collect_dicts(
        forecast_states(
            spark.createDataFrame(
                sales, "customer_state string, date date, revenue double"
            )
        )
    )

    assert len(forecast) == 3 * 56
    for day in forecast:
        is_peak_day = day["customer_state"] == "SP" and day["date"].weekday() == 2
        assert day["forecast_revenue"] == pytest.approx(
            700 * is_peak_day, rel=0.1, abs=1e-3
        )
        assert (day["actual_revenue"] is None) == (day["phase"] == "future")
        if day["customer_state"] == "new" and day["phase"] == "backtest":
            assert day["forecast_revenue"] == 0


def test_complaint_topics_are_full_phrases_specific_to_low_score_reviews(
    spark, tmp_path
):
    # The review texts are synthetic.
    texts = [(1, "late", "Comprei para o sítio. NÃO RECEBI até hoje!")] * 6 + [
        (5, "fine", "Comprei para o sítio")
    ] * 6
    texts += [
        (2, "fine", f"{product} veio com defeito")
        for product in ("o kit", "a peça", "o modelo azul")
    ] * 4
    due = datetime(2024, 1, 1)
    data_dir = write_tables(
        tmp_path,
        marketplace_orders=[
            ("late", *[None] * 5, due + timedelta(3), due),
            ("fine", *[None] * 5, due, due),
        ],
        order_reviews=[
            (pk, None, order, score, None, text)
            for pk, (score, order, text) in enumerate(texts)
        ],
    )
    assert_same_rows(
        complaint_topics(spark, data_dir).where("dimension != 'category'"),
        [
            ("nao recebi ate hoje", "all", None, 6, 18, 1 / 3, 1.0),
            ("nao recebi ate hoje", "lateness", "late", 6, 6, 1.0, 3.0),
            ("veio com defeito", "all", None, 12, 18, 2 / 3, 1.0),
            ("veio com defeito", "lateness", "on_time", 12, 12, 1.0, 1.5),
        ],
    )


def test_complaint_topics_cover_titles_orphan_reviews_and_fallback_topics(
    spark, tmp_path
):
    # The review texts are synthetic.
    texts = [
        ("o1", None, f"veio com defeito na {letter}{letter}a")
        for letter in "abcdefghij"
    ]
    texts += (
        [("o1", None, "Quebrado!")] * 9
        + [("o1", "Quero trocar", None)] * 8
        + [(None, None, "Nunca chegou")] * 7
    )
    texts += [("o1", None, "sem comentários"), ("o1", None, " "), ("o1", None, None)]
    reviews = [
        (pk, None, order, 1, title, message)
        for pk, (order, title, message) in enumerate(texts)
    ]
    topics = complaint_topics(
        spark,
        write_tables(tmp_path, marketplace_orders=[("o1",)], order_reviews=reviews),
    )
    overall_counts = {
        "veio com defeito na": 10,
        "quebrado": 9,
        "quero trocar": 8,
        "nunca chegou": 7,
    }
    overall_counts |= {"(other)": 1, "(no text)": 2}
    assert_same_rows(
        topics.where("dimension = 'all' OR member = '(unknown order)'").select(
            "topic", "topic_reviews", "low_reviews"
        ),
        [(topic, count, 37) for topic, count in overall_counts.items()]
        + [("nunca chegou", 7, 7)] * 2,
    )


@pytest.mark.parametrize(
    ("labels", "auc"),
    [((0, 0, 0, 1), 1.0), ((0, 1, 0, 1), 3.5 / 4), ((1, 1, 1, None), None)],
)
def test_auc_is_exact_for_tiny_and_tied_probabilities(spark, labels, auc):
    scored = spark.createDataFrame(
        zip((1e-9, 2e-9, 2e-9, 3e-9), labels), "risk double, label int"
    )
    assert area_under_roc(scored, "risk", "label").first().auc == auc


@pytest.mark.parametrize(
    "job", [complaint_topics, missing_category_model, revenue_forecast]
)
def test_empty_input_returns_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
