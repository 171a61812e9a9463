"""Tests that evaluate the models on held-out data.

The reviews in this file are synthetic.
"""

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from stowline.models.delays import score_delays
from stowline.models.sentiment import score_sentiment
from stowline.plans import flights, reviews
from stowline.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    read_table_rows,
)

REVIEW_SCHEMA = (
    "num long, review_headline string, review_body string, sentiment_grcry string"
)


def exact_area_under_roc(scored_labels):
    scores_pdf = pd.DataFrame(scored_labels, columns=["score", "positive"])
    positives = scores_pdf.positive.sum()
    negatives = (~scores_pdf.positive).sum()
    rank_sum = scores_pdf.score.rank()[scores_pdf.positive].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_sentiment_model_meets_auc_threshold_on_holdout_year(spark, sample_dir, caplog):
    labels = dict(
        read_table_rows(sample_dir, "product_reviews", "num", "sentiment_grcry")
    )
    with caplog.at_level("INFO", "stowline"):
        scored_rows = reviews.review_sentiment_model(spark, sample_dir).collect()
    auc = exact_area_under_roc(
        (score, labels[review_id] == "positive")
        for review_id, in_training, score in scored_rows
        if not in_training and labels[review_id] in ("positive", "negaitve")
    )
    assert len(scored_rows) == len(labels) and auc >= 0.8
    assert caplog.records[-1].args[-1] == pytest.approx(auc, abs=0.01)


def test_sentiment_model_uses_full_text_and_only_training_labels(spark):
    train_rows = [(n, "Tasty", "not stale", "positive") for n in range(30)]
    train_rows += [(n, "Stale", "not tasty", "negaitve") for n in range(30, 60)]
    holdout_rows = [
        (60, None, "TASTY", "negaitve"),
        (61, "", "tasty", None),
        (62, None, "padding " * 20_000 + "not tasty", "positive"),
        (63, None, None, "unsure"),
    ]
    scored_df, _ = score_sentiment(
        make_df(spark, REVIEW_SCHEMA, train_rows + holdout_rows), col("num") < 60
    )
    uppercase_score, lowercase_score, padded_score, null_text_score = (
        score for _, _, score in collect_sorted_rows(scored_df)[60:]
    )
    assert uppercase_score == lowercase_score > 0.5 > padded_score
    assert null_text_score == pytest.approx(0.5)


def test_single_class_training_returns_neutral_scores(spark):
    reviews_df = make_df(
        spark, REVIEW_SCHEMA, [(1, "good", "", "positive"), (2, "bad", "", "negaitve")]
    )
    scored_df, auc = score_sentiment(reviews_df, col("num") == 1)
    assert (collect_sorted_rows(scored_df), auc) == (
        [(1, True, 0.5), (2, False, 0.5)],
        None,
    )


def test_delay_model_meets_auc_threshold_without_label_leakage(spark, sample_dir):
    flights_df = load_table(spark, sample_dir, "flights")
    scored_df, reported_auc = score_delays(flights_df, 2017)
    labelled_df = scored_df.where("arrdel15 IN (0, 1)").select(
        "late_score", col("arrdel15") == 1
    )
    auc = exact_area_under_roc(labelled_df.collect())
    assert auc >= 0.58 and reported_auc == pytest.approx(auc, abs=0.01)

    masked_labels_df = flights_df.withColumn(
        "arrdel15", when(col("yr") < 2017, col("arrdel15"))
    )
    assert_same_rows(
        score_delays(masked_labels_df, 2017)[0].drop("arrdel15"),
        scored_df.drop("arrdel15"),
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_models_score_all_edge_case_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    delay_scores = [
        row.late_score for row in flights.flight_delay_model(spark, data_dir).collect()
    ]
    sentiment_scores = [
        row[-1] for row in reviews.review_sentiment_model(spark, data_dir).collect()
    ]
    assert len(delay_scores) == read_table_rows(data_dir, "flights", "yr").count(
        (2017,)
    )
    assert len(sentiment_scores) == len(
        read_table_rows(data_dir, "product_reviews", "num")
    )
    assert all(0 <= score <= 1 for score in delay_scores + sentiment_scores)
