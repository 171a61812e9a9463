"""Document toxicity scoring: train on a bounded labelled sample, then score each full text."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, octet_length, xxhash64

from stowline.llm.documents import doc_id, sanitize_text
from stowline.llm.tasks import BATCH_BYTES, make_text_udf
from stowline.llm.toxicity_model import ToxicityModel, fit_model
from stowline.operators.rowwise import repartition_if_small

TOXICITY_THRESHOLD = 0.3
SAMPLE_DOCUMENTS = 1500
SAMPLE_BYTES = 4 << 20


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on the documents labelled in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Samples by hash at most ``sample_documents`` ids and ``sample_bytes`` of untruncated,
    deduplicated texts per class. Null ids and labels are ignored, and an id with conflicting labels
    is toxic. With no labels, every text gets the same score, below ``TOXICITY_THRESHOLD``.
    """
    labelled_ids = (
        labels.select(doc_id(), col("toxic").cast("boolean"))
        .groupBy("doc_id")
        .agg(bool_or("toxic").alias("toxic"))
        .join(docs.select(doc_id()).distinct(), "doc_id")
    )
    toxic_ids, clean_ids = (
        labelled_ids.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(sample_documents)
        for label in (True, False)
    )
    text_bytes = octet_length("text")
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("toxic").orderBy(xxhash64("text"))
    )
    sample = sorted(
        docs.select(doc_id(), "text")
        .join(broadcast(toxic_ids.unionByName(clean_ids)), "doc_id")
        .select(sanitize_text(), "toxic")
        .where(text_bytes <= sample_bytes)
        .distinct()
        .withColumn("so_far", cumulative_bytes)
        .where(col("so_far") <= sample_bytes)
        .collect()
    )
    return fit_model(
        [row.text for row in sample], np.array([row.toxic for row in sample], bool)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column (0 to 1) that depends only on the text. Scoring needs no shuffle.

    Text that is null, empty or has no letters is scored as clean.
    """
    return repartition_if_small(docs).withColumn(
        "score", _build_score_column(docs.sparkSession, model)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return repartition_if_small(docs).where(
        _build_score_column(docs.sparkSession, model) < threshold
    )


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    scorer = partial(_score_texts, spark.sparkContext.broadcast(model))
    # Each distinct word is scored once per batch, so larger batches are more efficient.
    return make_text_udf(spark, scorer, "double", 4 * BATCH_BYTES)(sanitize_text())


def _score_texts(model: Broadcast[ToxicityModel], texts: pa.Array) -> np.ndarray:
    return model.value.scores(texts)
