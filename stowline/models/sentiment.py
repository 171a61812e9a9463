"""Train a sentiment classifier on review text and score reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, lower, regexp_extract_all, when

from stowline.models.classifier import Classifier, area_under_roc
from stowline.operators.rowwise import repartition_if_small
from stowline.schemas.reviews import NEGATIVE, POSITIVE
from stowline.sources.storage import materialize

# Match a word with any preceding negation, so "not bitter" is not counted as "bitter".
_TERM_PATTERN = r"(?:(?:not|never|no|\p{L}{2,6}n't) )?[\p{L}\p{N}]++"
_PRIOR_ROWS = 20
_NUM_FEATURES = 1 << 18


def score_sentiment(
    reviews: DataFrame, train_filter: Column
) -> tuple[DataFrame, float | None]:
    """Train on the labelled reviews that match ``train_filter``, then score every review.

    Returns a DataFrame of ``num``, ``in_training`` and ``positive_score``, and the ROC AUC on
    the held-out labelled reviews. Only the headline and body are used as features.
    """
    sentiment = col("sentiment_grcry")
    label = when(sentiment.isin(POSITIVE, NEGATIVE), sentiment == POSITIVE)
    in_training = (train_filter & label.isNotNull()).eqNullSafe(True)
    text = lower(concat_ws("\n", "review_headline", "review_body"))
    terms = regexp_extract_all(text, lit(_TERM_PATTERN), 0)

    model = Classifier.fit(
        reviews.where(in_training), terms, label, _PRIOR_ROWS, _NUM_FEATURES
    )
    scored = materialize(
        model.score(repartition_if_small(reviews), terms, "positive_score").select(
            "num",
            in_training.alias("in_training"),
            "positive_score",
            label.alias("label"),
        )
    )
    auc = area_under_roc(
        scored.where(~col("in_training")), "positive_score", col("label")
    )
    return scored.drop("label"), auc
