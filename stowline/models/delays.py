"""Predict arrival delays for scheduled flights from historical flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, floor, lit, when

from stowline.models.classifier import Classifier, area_under_roc
from stowline.sources.storage import materialize

_OUTPUT_COLUMNS = (
    "flightdate",
    "carrier",
    "flightnum",
    "origin",
    "dest",
    "crsdeptime",
    "arrdel15",
)
_MILES_PER_BUCKET = 500
_PRIOR_ROWS = 100
_NUM_FEATURES = 1 << 16


def score_delays(flights: DataFrame, from_year: int) -> tuple[DataFrame, float | None]:
    """Train on flights before ``from_year`` and add ``late_score`` to those from that year on.

    Returns the scored flights and the ROC AUC over those with a known outcome.
    """
    is_late = when(col("arrdel15").isin(0, 1), col("arrdel15") == 1)
    features = _schedule_features()
    train_df = flights.where(col("yr") < from_year)
    test_df = flights.where(col("yr") >= from_year)
    model = Classifier.fit(train_df, features, is_late, _PRIOR_ROWS, _NUM_FEATURES)
    scored_df = materialize(
        model.score(test_df, features, "late_score").select(
            *_OUTPUT_COLUMNS, "late_score"
        )
    )
    return scored_df, area_under_roc(scored_df, "late_score", is_late)


def _schedule_features() -> Column:
    """Build features using only data known before departure. Null is its own category."""
    features = {
        **{
            name: col(name)
            for name in ("carrier", "origin", "dest", "month", "dayofweek")
        },
        "hour": floor(col("crsdeptime").try_cast("int") / 100) % 24,
        "distance": floor(col("distance") / _MILES_PER_BUCKET),
    }
    return array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )
