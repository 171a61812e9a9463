"""A binary classifier over sets of string features, trained in one pass over the data."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, exp, floor, lit, when

_NUM_SCORE_BINS = 5000

# Declaring the number of classes saves Spark ML a pass to infer it.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Classifier:
    """A naive Bayes classifier smoothed towards the base rate.

    If ``pipeline`` is None, it was not trained on both classes and scores every row 0.5.
    """

    pipeline: PipelineModel | None = None
    base_log_odds: float = 0.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Column,
        label: Column,
        prior_rows: float,
        num_features: int,
    ) -> Classifier:
        """Train on the rows whose boolean ``label`` is not null.

        Each feature gets a pseudocount of ``prior_rows`` rows at the base rate, which limits the
        influence of rare features. This interpretation relies on weighting the classes equally.
        Features are hashed into ``num_features`` buckets, so model size is independent of the data.
        """
        examples = df.select(
            features.alias("_tokens"), label.cast("double").alias("_label")
        )
        examples = examples.dropna(subset="_label").withMetadata(
            "_label", _BINARY_LABEL_METADATA
        )
        base_rate = examples.agg(avg("_label")).first()[0]
        if base_rate in (None, 0, 1):
            return cls()
        class_weight = when(col("_label") == 1, 1 / base_rate).otherwise(
            1 / (1 - base_rate)
        )
        hashing_tf = HashingTF(
            inputCol="_tokens",
            outputCol="_vector",
            numFeatures=num_features,
            binary=True,
        )
        naive_bayes = NaiveBayes(
            featuresCol="_vector",
            labelCol="_label",
            weightCol="_weight",
            smoothing=prior_rows,
            rawPredictionCol="_evidence",
            probabilityCol="",
            predictionCol="",
        )
        pipeline = Pipeline(stages=[hashing_tf, naive_bayes]).fit(
            examples.withColumn("_weight", class_weight)
        )
        return cls(pipeline, math.log(base_rate / (1 - base_rate)))

    def score(self, df: DataFrame, features: Column, output_col: str) -> DataFrame:
        """Add the estimated positive-class probability as ``output_col``. Needs no shuffle."""
        if self.pipeline is None:
            return df.withColumn(output_col, lit(0.5))
        log_odds = col("_evidence")[1] - col("_evidence")[0] + self.base_log_odds
        return (
            self.pipeline.transform(df.withColumn("_tokens", features))
            .withColumn("_evidence", vector_to_array("_evidence"))
            .withColumn(output_col, 1 / (1 + exp(-log_odds)))
            .drop("_tokens", "_vector", "_evidence")
        )


def area_under_roc(df: DataFrame, score_col: str, label: Column) -> float | None:
    """Return the ROC AUC over the labelled rows, or None if either class is missing.

    Uses one pass and no distributed sort: scores are finely binned, and rows in a bin count as tied.
    """
    bins = (
        df.groupBy(floor(col(score_col) * _NUM_SCORE_BINS))
        .agg(count_if(label), count_if(~label))
        .collect()
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(bins):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
