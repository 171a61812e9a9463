"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last preserve the document schema. The data directory contains ``documents``, the
toxicity ``labels`` and the ``benchmark``; tokenizer files are read from ``TOKENIZER_DIR``.

    spark-submit --py-files stowline.zip corpus_pipeline.py --data_dir tables/ --output sequences/
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, zeroifnull

from stowline.llm import decontamination, packing, secret_scan, simhash, toxicity
from stowline.llm.queries import (
    load_password_dictionary,
    load_packing_vocabulary,
    load_training_labels,
)
from stowline.session import get_job_session
from stowline.sources.parquet import write_parquet
from stowline.sources.storage import exists, materialize
from stowline.sources.tables import load_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data in ``data_dir`` and drop toxic documents."""
    training_data = load_table(spark, data_dir, "documents"), load_training_labels(
        spark, data_dir
    )
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(*training_data))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, load_table(spark, data_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets without dropping documents, adjusting ``n_chars`` by the change in length."""
    if "n_chars" not in docs.columns:
        return secret_scan.mask_secrets(docs, load_password_dictionary())
    text_length = zeroifnull(length("text"))
    adjusted_df = docs.withColumn("n_chars", col("n_chars") - text_length)
    masked_df = secret_scan.mask_secrets(adjusted_df, load_password_dictionary())
    return masked_df.withColumn("n_chars", col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk with its token ids and sequence position."""
    chunks_df = packing.tokenize_and_split(docs, load_packing_vocabulary(spark))
    return packing.pack(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared scratch directory."""
    docs = load_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def write_sequences(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Run the pipeline and write one Parquet row per training sequence to a new directory."""
    if exists(spark, output):
        raise FileExistsError(f"{output} exists already")
    return write_parquet(packing.build_sequences(run(spark, data_dir)), output)


def main() -> None:
    """Run the pipeline in a dedicated Spark session."""
    parser = argparse.ArgumentParser(description=write_sequences.__doc__)
    parser.add_argument(
        "--data_dir", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    with get_job_session("corpus-pipeline") as spark:
        sequences_df = write_sequences(spark, args.data_dir, args.output)
        print(f"{sequences_df.count()} sequences written to {args.output}")


if __name__ == "__main__":
    main()
